"""Batch queries that publish messages to topics and ingest topics into the lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from intentloom.names import LABEL, TEST, TEXT
from intentloom.operators.profile import preview
from intentloom.operators.records import audit_records, cast_records_to_text
from intentloom.plans import ingest
from intentloom.queries.tables import (
    get_midpoint_offsets,
    intent_labels,
    new_lakehouse_table,
    create_replay_broker,
    read_split,
    table,
)
from intentloom.sources.inbox import Inbox
from intentloom.sources.topics import LABELED_TOPIC, UNLABELED_TOPIC, FolderBroker
from intentloom.workspace import make_unique_path

PREVIEW_ROWS = 10


def publish_labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test split as JSON records keyed by intent and return the topic's records."""
    broker = FolderBroker(make_unique_path(spark, "topics"))
    ingest.publish_labeled(read_split(spark, data_dir, TEST), broker, LABELED_TOPIC)
    return cast_records_to_text(broker.read(spark, LABELED_TOPIC))


def ingest_topic_to_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled topic into a new lakehouse table, one row per record, and return its rows."""
    target = new_lakehouse_table(spark)
    ingest.ingest_topic(spark, create_replay_broker(data_dir), LABELED_TOPIC, target)
    return target.scan(spark)


def lakehouse_append_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled topic into a new table, then append the unlabelled topic."""
    target = new_lakehouse_table(spark)
    for topic in (LABELED_TOPIC, UNLABELED_TOPIC):
        ingest.ingest_topic(spark, create_replay_broker(data_dir), topic, target)
    return target.scan(spark)


def lakehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten earliest rows of the ingested table."""
    ingested = ingest_topic_to_lakehouse(spark, data_dir)
    return preview(
        ingested, PREVIEW_ROWS, ["kafka_timestamp", "command_key", TEXT, LABEL]
    )


def incremental_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled topic in three runs: up to each partition's midpoint offset, the remainder, then a no-op."""
    broker = create_replay_broker(data_dir)
    target = new_lakehouse_table(spark)
    progress_path = make_unique_path(spark, "progress")
    for end_offsets in (get_midpoint_offsets(spark, data_dir), None, None):
        ingest.ingest_new_records(
            spark, broker, LABELED_TOPIC, target, progress_path, end_offsets
        )
    return target.scan(spark).select(
        "partition_no",
        "record_offset",
        "run_no",
        "command_key",
        TEXT,
        LABEL,
        "kafka_timestamp",
    )


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test split to a topic and ingest it into a new table, verifying that no records are lost."""
    broker = FolderBroker(make_unique_path(spark, "topics"))
    target = new_lakehouse_table(spark)
    ingest.publish_and_ingest(
        read_split(spark, data_dir, TEST), broker, LABELED_TOPIC, target
    )
    return target.scan(spark)


def lakehouse_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty records, key mismatches and duplicates that would be ingested from each topic partition."""
    return audit_records(table(spark, data_dir, "topic_records"))


def topic_to_retrain_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled topic to an inbox as a valid retraining batch."""
    inbox = Inbox(spark, make_unique_path(spark, "inbox"))
    records = create_replay_broker(data_dir).read(spark, LABELED_TOPIC)
    batch_id = ingest.deliver_retrain_batch(
        records, intent_labels(spark, data_dir), inbox
    )
    return inbox.read([batch_id]).select(TEXT, LABEL)
