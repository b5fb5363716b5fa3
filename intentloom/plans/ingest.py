"""Ingest labelled messages through a topic into the lakehouse, and deliver them for retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.errors import VerificationError
from intentloom.operators.batches import drop_invalid_labels
from intentloom.operators.cleaning import dedup_pairs
from intentloom.operators.labels import Labels
from intentloom.operators.records import (
    decode_records,
    encode_labeled,
    labeled_messages,
)
from intentloom.operators.sizing import collect_at_most
from intentloom.sources.inbox import Inbox
from intentloom.sources.lakehouse import LakehouseTable
from intentloom.sources.storage import StoragePath
from intentloom.sources.topics import Broker, Offsets
from intentloom.workspace import materialize, run_concurrently

MAX_TOPIC_PARTITIONS = 100_000

_POSITION_COLUMNS = ["partition_no", "record_offset"]


def publish_labeled(messages: DataFrame, broker: Broker, topic: str) -> None:
    """Publish each message unmodified as a JSON record keyed by its label."""
    broker.publish(encode_labeled(messages), topic)


def ingest_topic(
    spark: SparkSession, broker: Broker, topic: str, table: LakehouseTable
) -> None:
    """Append the whole topic, from earliest to latest offset, to ``table``. Malformed records become all-null rows.

    Not idempotent: a rerun appends everything again. Use :func:`ingest_new_records` for incremental loads.
    """
    table.append(decode_records(broker.read(spark, topic)))


def ingest_new_records(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    table: LakehouseTable,
    progress_dir: str,
    end: Offsets | None = None,
) -> int:
    """Incrementally append new records up to the ``end`` offsets, and return the run number.

    Rows keep their topic partition and offset, and the table is partitioned by ``run_no``. Offsets are committed to
    ``progress_dir`` only after the append. A run that fails before committing is retried under the same run number,
    skipping any records it already wrote.
    """
    broker.require_ranges()
    offset_log = StoragePath(spark, progress_dir)
    commits = offset_log.children()
    last_commit = (
        (offset_log / commits[-1]).read_json()
        if commits
        else {"run_no": 0, "next_offsets": {}}
    )
    run_no = last_commit["run_no"] + 1
    start = {
        int(partition): offset
        for partition, offset in last_commit["next_offsets"].items()
    }

    def read_ingested_offsets() -> DataFrame:
        return (
            table.scan(spark)
            .where(F.col("run_no") == run_no)
            .select(*_POSITION_COLUMNS)
        )

    def read_records(end_offsets: Offsets | None) -> DataFrame:
        return decode_records(
            broker.read(spark, topic, start, end_offsets), _POSITION_COLUMNS
        ).withColumn("run_no", F.lit(run_no))

    records = read_records(end)
    table.ensure(spark, records.schema, ["run_no"])
    if not read_ingested_offsets().isEmpty():
        # A retry must read at least as far as the failed run, or gaps in its partial write would never be filled.
        high_watermarks = _next_offsets(read_ingested_offsets())
        retry_end = end and {
            partition: max(offset, high_watermarks.get(partition, offset))
            for partition, offset in end.items()
        }
        records = read_records(retry_end).join(
            read_ingested_offsets(), _POSITION_COLUMNS, "left_anti"
        )
    table.append(records, ["run_no"])
    commit = {
        "run_no": run_no,
        "topic": topic,
        "next_offsets": {**start, **_next_offsets(read_ingested_offsets())},
    }
    (offset_log / f"{run_no:010d}.json").write_json(commit)
    return run_no


def _next_offsets(positions: DataFrame) -> dict[int, int]:
    end_offsets = positions.groupBy("partition_no").agg(F.max("record_offset") + 1)
    return dict(collect_at_most(end_offsets, MAX_TOPIC_PARTITIONS, "topic partitions"))


def publish_and_ingest(
    messages: DataFrame, broker: Broker, topic: str, table: LakehouseTable
) -> None:
    """Publish ``messages`` to an empty topic and ingest them into a new table. Raises if the row counts differ."""
    spark = messages.sparkSession
    publish_labeled(messages, broker, topic)
    ingest_topic(spark, broker, topic, table)
    n_sent, n_published, n_ingested = run_concurrently(
        spark, messages.count, broker.read(spark, topic).count, table.scan(spark).count
    )
    if not n_sent == n_published == n_ingested:
        raise VerificationError(
            f"{n_sent} messages were sent, {n_published} published and {n_ingested} landed"
        )


def deliver_retrain_batch(records: DataFrame, labels: Labels, inbox: Inbox) -> int:
    """Write the deduplicated text-label pairs in ``records`` to the retraining inbox, and return the batch id.

    Labels that would fail batch validation (unknown, or with only one text) are dropped and reported.
    """
    return inbox.deliver(
        drop_invalid_labels(materialize(dedup_pairs(labeled_messages(records))), labels)
    )
