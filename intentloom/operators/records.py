"""Serialize messages to topic records and back. Everything except the audit supports both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.functions.payloads import parse_payload, to_payload
from intentloom.names import LABEL, TEXT
from intentloom.operators.cleaning import drop_invalid

UNLABELED_KEY = "unknown_intent"


def encode_labeled(
    messages: DataFrame, text: str = TEXT, label: str = LABEL
) -> DataFrame:
    """Encode messages as records keyed by label, with a JSON value containing the text and label."""
    return _encode_records(messages, F.col(label), [text, label])


def encode_unlabeled(
    messages: DataFrame, key: str = UNLABELED_KEY, text: str = TEXT
) -> DataFrame:
    """Encode messages as records with a constant key and a JSON value containing the text but not the label."""
    return _encode_records(messages, F.lit(key), [text])


def _encode_records(
    messages: DataFrame, key: Column, fields: Sequence[str]
) -> DataFrame:
    return messages.select(
        key.cast("binary").alias("record_key"),
        to_payload(fields).cast("binary").alias("record_value"),
    )


def cast_records_to_text(records: DataFrame) -> DataFrame:
    """Return each record's topic, key and value as strings."""
    return records.select(
        "topic",
        F.col("record_key").cast("string"),
        F.col("record_value").cast("string"),
    )


def with_payload(
    records: DataFrame, fields: Sequence[str] = (TEXT, LABEL)
) -> DataFrame:
    """Add ``fields`` from each record's JSON value as columns. Malformed values yield nulls; no record is dropped."""
    parsed = records.withColumn(
        "_payload", parse_payload(F.col("record_value"), fields)
    )
    # The generator blocks predicate pushdown, so each value is parsed once no matter how often its fields are used.
    return parsed.select(*records.columns, F.inline_outer(F.array("_payload")))


def decode_records(
    records: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode records into lakehouse rows, with ``passthrough_columns`` first. No cleaning is applied."""
    return with_payload(records).select(
        *passthrough_columns,
        F.col("record_key").cast("string").alias("command_key"),
        TEXT,
        LABEL,
        F.col("record_ts").alias("kafka_timestamp"),
    )


def labeled_messages(records: DataFrame) -> DataFrame:
    """Return records that have both a text and a label, with both values stripped."""
    return drop_invalid(with_payload(records))


def audit_records(records: DataFrame) -> DataFrame:
    """Summarize what a load would ingest per topic partition: offsets, empty rows, key/label mismatches, duplicates."""
    # Duplicates are combined map-side and parsed once after the shuffle, which also redistributes a hot partition.
    deduplicated = records.groupBy(
        "topic", "partition_no", "record_key", "record_value"
    ).agg(
        F.count("*").alias("copies"),
        F.min("record_offset").alias("first"),
        F.max("record_offset").alias("last"),
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    key_matches_label = F.col("record_key").cast("string").eqNullSafe(F.col(LABEL))
    return (
        with_payload(deduplicated)
        .groupBy("topic", "partition_no")
        .agg(
            F.sum("copies").alias("n_records"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            count_records_where(F.isnull(TEXT) & F.isnull(LABEL)).alias("n_empty"),
            count_records_where(F.isnotnull(LABEL) & ~key_matches_label).alias(
                "n_key_mismatch"
            ),
            (F.sum("copies") - F.count("*")).alias("n_repeats"),
        )
    )
