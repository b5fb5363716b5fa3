"""Streaming queries that process all available input and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.names import SPLIT, TEST
from intentloom.operators.records import cast_records_to_text
from intentloom.queries.tables import (
    SCHEMAS,
    create_deployed_bundle,
    new_lakehouse_table,
    create_replay_broker,
    table_path,
)
from intentloom.sources.datasets import read_messages, stream_messages
from intentloom.sources.topics import LABELED_TOPIC, UNLABELED_TOPIC, FolderBroker
from intentloom.streaming import monitors, relays
from intentloom.streaming.runs import StreamRun, await_all
from intentloom.workspace import make_unique_path


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(make_unique_path(spark, "stream-progress"))


def _read_labeled_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_replay_broker(data_dir).read_stream(spark, LABELED_TOPIC)


def stream_unlabeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream test messages to a topic without their labels and return the topic's records."""
    messages = stream_messages(
        spark, table_path(data_dir, "split_messages"), SCHEMAS["split_messages"]
    )
    broker = FolderBroker(make_unique_path(spark, "topics"))
    query = relays.publish_unlabeled(
        messages.where(F.col(SPLIT) == TEST),
        broker,
        UNLABELED_TOPIC,
        _create_stream_run(spark),
    )
    query.awaitTermination()
    return cast_records_to_text(broker.read(spark, UNLABELED_TOPIC))


def stream_ingest_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each record of the labelled topic exactly once into a new lakehouse table and return its rows."""
    target = new_lakehouse_table(spark)
    relays.ingest_stream(
        spark,
        create_replay_broker(data_dir),
        LABELED_TOPIC,
        target,
        _create_stream_run(spark),
    ).awaitTermination()
    return target.scan(spark)


def stream_classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming inference on the unlabelled topic with the deployed model."""
    broker = create_replay_broker(data_dir)
    bundle_path = create_deployed_bundle(spark, data_dir)
    output_path = make_unique_path(spark, "classified")
    relays.classify_stream(
        spark,
        broker,
        UNLABELED_TOPIC,
        bundle_path,
        output_path,
        _create_stream_run(spark),
    ).awaitTermination()
    return read_messages(spark, output_path, relays.CLASSIFIED_SCHEMA)


def stream_intent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of labelled records per day and intent to monitor class balance."""
    output_path = make_unique_path(spark, "intent-counts")
    monitors.count_intents(
        _read_labeled_stream(spark, data_dir), output_path, _create_stream_run(spark)
    ).awaitTermination()
    return monitors.read_intent_counts(spark, output_path)


def stream_dedup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the labelled stream by text and label."""
    output_path = make_unique_path(spark, "pairs")
    monitors.deduplicate_pairs(
        _read_labeled_stream(spark, data_dir), output_path, _create_stream_run(spark)
    ).awaitTermination()
    return monitors.read_pairs(spark, output_path)


def stream_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that appear in the stream with more than one label."""
    output_path = make_unique_path(spark, "conflicts")
    await_all(
        monitors.monitor_label_conflicts(
            _read_labeled_stream(spark, data_dir),
            output_path,
            _create_stream_run(spark),
        )
    )
    return monitors.read_conflicts(spark, output_path)
