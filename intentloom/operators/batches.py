"""Validation of newly labelled message batches before retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloom.names import BATCH_ID, LABEL
from intentloom.operators.cleaning import nullify_invalid, dedup_pairs
from intentloom.operators.findings import report
from intentloom.operators.gates import MIN_CLASS_SIZE
from intentloom.operators.labels import Labels
from intentloom.operators.sizing import SizedTable

ACCEPTED = "accepted"
READABLE = "readable"
EMPTY = "empty"
UNKNOWN_LABEL = "unknown_label"
SMALL_CLASS = "small_class"


def count_batch_pairs(batches: DataFrame) -> DataFrame:
    """Count each trimmed (text, label) pair per batch as ``n_copies``. A batch's invalid rows form one null pair."""
    return dedup_pairs(nullify_invalid(batches), [BATCH_ID])


def validate_labels(
    pairs: DataFrame, labels: Labels, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deduplicated pairs by label into ``n_rows``, ``n_pairs`` and any ``fault`` that blocks retraining."""
    label_stats = pairs.groupBy(*by, LABEL).agg(
        F.sum("n_copies").alias("n_rows"), F.count(LABEL).alias("n_pairs")
    )
    too_small = F.col("n_pairs").between(1, MIN_CLASS_SIZE - 1)
    return label_stats.withColumn(
        "fault", F.when(~labels.knows(), UNKNOWN_LABEL).when(too_small, SMALL_CLASS)
    )


def drop_invalid_labels(pairs: DataFrame, labels: Labels) -> DataFrame:
    """Report the labels that fail validation and drop their rows. Expects materialized, deduplicated pairs."""
    label_stats = SizedTable.of(validate_labels(pairs, labels))
    report(
        label_stats.frame.where("fault IS NOT NULL").select(LABEL, "fault", "n_pairs"),
        "Intents were left out",
    )
    return label_stats.where(F.isnull("fault")).join_onto(pairs, [LABEL], "left_semi")


def validate_batches(label_stats: DataFrame) -> DataFrame:
    """Aggregate per-batch :func:`validate_labels` results into one row per batch with its counts and ``verdict``.

    The verdict is the first that applies: ``empty``, ``unknown_label``, ``small_class`` or ``accepted``.
    """
    verdict = (
        F.when(F.count(LABEL) == 0, EMPTY)
        .when(F.bool_or(F.col("fault") == UNKNOWN_LABEL), UNKNOWN_LABEL)
        .when(F.bool_or(F.col("fault") == SMALL_CLASS), SMALL_CLASS)
        .otherwise(ACCEPTED)
    )
    return label_stats.groupBy(BATCH_ID).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.isnotnull(LABEL), F.col("n_rows")).otherwise(0)).alias(
            "n_valid"
        ),
        F.sum("n_pairs").alias("n_pairs"),
        F.count(LABEL).alias("n_intents"),
        verdict.alias("verdict"),
    )
