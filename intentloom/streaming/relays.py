"""Stateless streaming jobs that publish messages, ingest a topic into the lakehouse, and classify records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from intentloom.models.bundle import ModelBundle
from intentloom.models.scoring import predict
from intentloom.names import TEXT
from intentloom.operators.records import decode_records, encode_unlabeled, with_payload
from intentloom.sources.lakehouse import LakehouseTable
from intentloom.sources.topics import Broker
from intentloom.streaming.runs import StreamRun

CLASSIFIED_SCHEMA = "partition_no int, record_offset long, record_ts timestamp, predicted string, rejected boolean"


def publish_unlabeled(
    messages: DataFrame, broker: Broker, topic: str, run: StreamRun
) -> StreamingQuery:
    """Publish a stream of messages without their labels to simulate client classification requests."""
    return broker.publish_stream(encode_unlabeled(messages), topic, run)


def ingest_stream(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    table: LakehouseTable,
    run: StreamRun,
) -> StreamingQuery:
    """Append each record in ``topic`` to ``table`` exactly once, including late and malformed records."""
    return table.append_stream(decode_records(broker.read_stream(spark, topic)), run)


def classify_stream(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    bundle_path: str,
    output: str,
    run: StreamRun,
) -> StreamingQuery:
    """Classify each record in ``topic`` with the current model and append predictions to the ``output`` directory.

    Records without valid text are marked as ``rejected`` and do not fail the stream.
    """
    messages = with_payload(broker.read_stream(spark, topic), [TEXT])
    predictions = predict(messages, ModelBundle(spark, bundle_path).load_classifier())
    output_df = predictions.select(
        "partition_no", "record_offset", "record_ts", "predicted", "rejected"
    )
    return run.writer(output_df).start(output, "parquet")
