"""Clean, validate and split batches of newly labelled messages."""

from pyspark.sql import DataFrame, SparkSession

from intentloom.names import BATCH_ID
from intentloom.operators.batches import (
    count_batch_pairs,
    validate_batches,
    validate_labels,
)
from intentloom.operators.cleaning import dedup_pairs, drop_invalid
from intentloom.operators.gates import check_class_sizes
from intentloom.operators.labels import unknown_labels
from intentloom.operators.splitting import stratified_holdout
from intentloom.queries.tables import intent_labels, table
from intentloom.workspace import materialize


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "retrain_batches")


def drop_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace and drop rows with a null or blank text or label. Fails if no rows remain."""
    return drop_invalid(_read_batches(spark, data_dir), allow_empty=False)


def dedup_batch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text-label pairs within each batch and count their occurrences."""
    return dedup_pairs(drop_invalid(_read_batches(spark, data_dir)), [BATCH_ID])


def unknown_batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's labels that the deployed model cannot learn because its label set is fixed."""
    return unknown_labels(
        drop_invalid(_read_batches(spark, data_dir)),
        intent_labels(spark, data_dir),
        [BATCH_ID],
    )


def undersized_batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's labels with only one distinct text, too few for a train/validation split."""
    return check_class_sizes(drop_invalid(_read_batches(spark, data_dir)), [BATCH_ID])


def validate_retrain_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch is valid for retraining, with the rejection reason if not."""
    pairs = count_batch_pairs(_read_batches(spark, data_dir))
    return validate_batches(
        validate_labels(pairs, intent_labels(spark, data_dir), [BATCH_ID])
    )


def stratified_batch_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each batch into a training set and a stratified validation set of exact size."""
    return stratified_holdout(
        materialize(drop_invalid(_read_batches(spark, data_dir)).distinct()),
        by=[BATCH_ID],
    )
