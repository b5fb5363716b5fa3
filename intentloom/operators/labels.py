"""Label vocabularies for encoding intents as ids and decoding them back."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.errors import DataQualityError
from intentloom.functions.literals import is_in_set, literal
from intentloom.names import LABEL, LABEL_ID
from intentloom.operators.sizing import SizedTable, collect_at_most, local_frame

MAX_LABELS = 50_000


@dataclass(frozen=True)
class Labels:
    """A model's vocabulary of at most ``MAX_LABELS`` labels. A label's id is its index in ``names``."""

    names: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.names)

    @classmethod
    def of_messages(cls, train: DataFrame, label: str = LABEL) -> Self:
        """Build a vocabulary from the distinct labels of cleaned training messages, in code point order."""
        rows = collect_at_most(train.select(label).distinct(), MAX_LABELS, "labels")
        return cls(tuple(sorted(row[label] for row in rows)))

    @classmethod
    def from_table(cls, vocabulary: DataFrame, label: str = LABEL) -> Self:
        return cls._from_ids(
            collect_at_most(vocabulary.select(LABEL_ID, label), MAX_LABELS, "labels")
        )

    @classmethod
    def from_json(cls, content: Mapping[str, Any]) -> Self:
        return cls._from_ids(
            [(int(label_id), name) for label_id, name in content["id2label"].items()]
        )

    @classmethod
    def _from_ids(cls, id_label_pairs: Sequence[tuple[int, str]]) -> Self:
        sorted_pairs = sorted(id_label_pairs)
        if [label_id for label_id, _ in sorted_pairs] != list(range(len(sorted_pairs))):
            raise DataQualityError("Label ids must run from 0 without gaps or repeats")
        return cls(tuple(name for _, name in sorted_pairs))

    def to_json(self) -> dict[str, dict]:
        """Return the ``label2id`` and ``id2label`` mappings for a labels file."""
        return {
            "label2id": {name: label_id for label_id, name in enumerate(self.names)},
            "id2label": {
                str(label_id): name for label_id, name in enumerate(self.names)
            },
        }

    def array(self) -> Column:
        return literal(self.names, "array<string>")

    def knows(self, label: str = LABEL) -> Column:
        """Return a predicate that is true where the column's value is in this vocabulary."""
        return is_in_set(f"`{label}`", self.names)

    def knows_id(self, label_id: str) -> Column:
        return F.col(label_id).between(0, len(self) - 1)

    def table(
        self, spark: SparkSession, label: str = LABEL, label_id: str = LABEL_ID
    ) -> SizedTable:
        """Return the labels and their ids as a lookup table."""
        rows = ({label: name, label_id: index} for index, name in enumerate(self.names))
        return SizedTable(
            local_frame(spark, rows, f"`{label}` string, `{label_id}` long"), small=True
        )

    def encode(
        self,
        messages: DataFrame,
        output: str = LABEL_ID,
        how: str = "left",
        label: str = LABEL,
    ) -> DataFrame:
        """Add the id of each row's label as ``output``. With a left join, unknown labels get a null id."""
        lookup = self.table(messages.sparkSession, label, output)
        return lookup.join_onto(messages, [label], how).select(
            *messages.columns, output
        )

    def name_of(self, label_id: Column) -> Column:
        """Return the label for ``label_id``, or null if the id is unknown."""
        return F.get(self.array(), label_id.try_cast("int"))


def label_vocabulary(train: DataFrame, label: str = LABEL) -> SizedTable:
    """Build a vocabulary of any size from cleaned training messages, with a 0-based ``label_id`` in code point order."""
    ranked = SizedTable.of(train.select(label).distinct()).with_rank(LABEL_ID, [label])
    return ranked.with_columns({LABEL_ID: F.col(LABEL_ID) - 1})


def encode_labels(
    messages: DataFrame, vocabulary: SizedTable, label: str = LABEL
) -> DataFrame:
    """Add the ``label_id`` for each row's label, or null if the label is not in the vocabulary."""
    return vocabulary.join_onto(messages, [label], "left").select(
        *messages.columns, LABEL_ID
    )


def decode_labels(
    df: DataFrame, vocabulary: SizedTable, label: str = LABEL, label_id: str = LABEL_ID
) -> DataFrame:
    """Add the label for each row's ``label_id``, or null if the id is not in the vocabulary."""
    return vocabulary.join_onto(df, [label_id], "left").select(*df.columns, label)


def unknown_labels(
    messages: DataFrame, labels: Labels, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Return the out-of-vocabulary labels in ``messages``, with their ``n_rows``."""
    return (
        messages.where(~labels.knows(label))
        .groupBy(*by, label)
        .agg(F.count("*").alias("n_rows"))
    )
