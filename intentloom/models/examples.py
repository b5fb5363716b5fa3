"""Convert labelled messages to training and validation examples with ``label_id``, ``copies`` and ``terms`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.functions.text import term_hashes
from intentloom.models.onnx_export import OnnxExport
from intentloom.names import LABEL, LABEL_ID, TEXT
from intentloom.operators.labels import Labels
from intentloom.operators.sizing import ensure_parallelism
from intentloom.workspace import materialize

_INPUT_COLUMNS = ("terms", "base_scores")


def build_examples(
    messages: DataFrame,
    labels: Labels,
    export: OnnxExport | None = None,
    stored: bool = False,
) -> DataFrame:
    """Build examples from cleaned messages whose label is in ``labels``, adding ``base_scores`` if ``export`` is given.

    Set ``stored`` to materialize examples that will be read several times. Duplicate messages are then aggregated into
    one example weighted by their count, and later reads do not repeat tokenization or ONNX inference.
    """
    if stored:
        messages = ensure_parallelism(
            materialize(messages.groupBy(TEXT, LABEL).agg(F.count("*").alias("copies")))
        )
    else:
        messages = messages.select(TEXT, LABEL, F.lit(1).cast("long").alias("copies"))
    input_columns = dict(
        zip(
            _INPUT_COLUMNS,
            [term_hashes(TEXT), *([export.logits(TEXT)] if export else [])],
        )
    )
    examples = (
        labels.encode(messages, how="inner")
        .withColumns(input_columns)
        .select(LABEL_ID, "copies", *input_columns)
    )
    return materialize(examples) if stored else examples


def get_input_columns(examples: DataFrame) -> list[Column]:
    """Return the columns that a linear classifier uses to score ``examples``."""
    return [F.col(name) for name in _INPUT_COLUMNS if name in examples.columns]
