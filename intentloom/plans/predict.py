"""Batch inference with the live model, and evaluation against labelled messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from intentloom.errors import DataQualityError
from intentloom.models.bundle import ModelBundle
from intentloom.models.scoring import Classifier, predict, with_label_ids
from intentloom.names import LABEL, TEXT
from intentloom.operators.evaluation import ConfusionMatrix
from intentloom.operators.sizing import local_frame, ensure_parallelism
from intentloom.sources.datasets import read_dataset, read_messages, write_messages


def label_dataset(
    spark: SparkSession,
    bundle: str,
    source: str,
    output: str,
    keep: Sequence[str] = (),
    text: str = TEXT,
) -> DataFrame:
    """Score the Parquet dataset at ``source`` and write the results to ``output``.

    The output has the ``keep`` columns (all input columns by default), followed by ``predicted`` and ``rejected``.
    """
    messages = read_dataset(spark, source, [text, *keep])
    predictions = predict(
        ensure_parallelism(messages), ModelBundle(spark, bundle).load_classifier(), text
    )
    if keep:
        predictions = predictions.select(*keep, "predicted", "rejected")
    write_messages(predictions, output)
    return read_messages(spark, output, predictions.schema.toNullable().toDDL())


def label_texts(spark: SparkSession, bundle: str, texts: Sequence[str]) -> list[str]:
    """Predict labels for a few messages to spot-check a bundle. Raises if any message is blank."""
    messages = local_frame(spark, ({TEXT: text} for text in texts), f"{TEXT} string")
    predictions = predict(
        messages, ModelBundle(spark, bundle).load_classifier()
    ).collect()
    if any(row.rejected for row in predictions):
        raise DataQualityError("A message must not be blank")
    return [row.predicted for row in predictions]


def score_by_label(messages: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute per-label metrics on clean labelled messages. A declining F1 indicates the model needs retraining."""
    predictions = with_label_ids(messages.where(classifier.labels.knows()), classifier)
    return (
        ConfusionMatrix(predictions, classifier.labels)
        .per_label()
        .withColumnRenamed("row_name", LABEL)
    )
