"""Topics of key/value records, backed by Kafka or a directory of Parquet files.

Both backends use the columns of ``RECORD_SCHEMA``. Offset bounds are mappings from partition to offset: ``start`` is
inclusive and ``end`` is exclusive. An omitted partition defaults to its earliest or latest offset, respectively.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intentloom.errors import ConfigurationError
from intentloom.sources.datasets import stream_messages
from intentloom.sources.storage import StoragePath
from intentloom.streaming.runs import StreamRun

LABELED_TOPIC = "commands-batch"
UNLABELED_TOPIC = "commands-stream"

RECORD_SCHEMA = "topic string, partition_no int, record_offset long, record_key binary, record_value binary, record_ts timestamp"

Offsets = Mapping[int, int]

KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2
_KAFKA_LATEST = -1
_RECORDS_PER_BATCH = 2**30


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. for authentication or ``minPartitions``. Reading an offset range
    requires the ``partitions`` count, because the connector expects an offset for every partition, even empty ones.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def require_ranges(self) -> None:
        """Raise if the broker is not configured to read offset ranges."""
        if self.partitions < 1:
            raise ConfigurationError(
                "Resuming from offsets on Kafka needs the broker option partitions=N"
            )

    def reader_options(
        self, topic: str, start: Offsets | None = None, end: Offsets | None = None
    ) -> dict[str, str]:
        # Records are keyed by label, so partitions can be skewed. Split large ones across tasks.
        options = {
            "maxRecordsPerPartition": "1000000",
            **self._connection(),
            "subscribe": topic,
        }
        options["startingOffsets"] = (
            self._range(topic, start, _KAFKA_EARLIEST) if start else "earliest"
        )
        if end:
            options["endingOffsets"] = self._range(topic, end, _KAFKA_LATEST)
        return options

    def read(
        self,
        spark: SparkSession,
        topic: str,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        return self.as_records(
            spark.read.load(format="kafka", **self.reader_options(topic, start, end))
        )

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": _RECORDS_PER_BATCH,
            **self.reader_options(topic),
        }
        return self.as_records(spark.readStream.load(format="kafka", **options))

    def publish(self, records: DataFrame, topic: str) -> None:
        self.as_kafka_rows(records).write.save(
            format="kafka", mode="append", topic=topic, **self._connection()
        )

    def publish_stream(
        self, records: DataFrame, topic: str, run: StreamRun
    ) -> StreamingQuery:
        return run.writer(self.as_kafka_rows(records)).start(
            format="kafka", topic=topic, **self._connection()
        )

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.selectExpr(
            "topic",
            "partition AS partition_no",
            "offset AS record_offset",
            "key AS record_key",
            "value AS record_value",
            "timestamp AS record_ts",
        )

    @staticmethod
    def as_kafka_rows(records: DataFrame) -> DataFrame:
        return records.selectExpr("record_key AS key", "record_value AS value")

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _range(self, topic: str, offsets: Offsets, default_offset: int) -> str:
        self.require_ranges()
        return json.dumps(
            {
                topic: {
                    **dict.fromkeys(range(self.partitions), default_offset),
                    **offsets,
                }
            }
        )


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by Parquet files, used as a topic archive or a substitute for Kafka.

    Each publish atomically adds a ``<topic>/<first offset>-<id>`` directory. Concurrent publishers to the same topic
    are not supported.
    """

    path: str
    partitions: int = 12
    files_per_batch: int | None = None

    def require_ranges(self) -> None:
        """No-op: this broker always supports offset ranges."""

    def read(
        self,
        spark: SparkSession,
        topic: str,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        all_records = spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        records = all_records.where(F.col("topic") == topic)
        if start:
            records = records.where(_build_offset_filter(">=", start))
        if end:
            records = records.where(_build_offset_filter("<", end))
        return records

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return stream_messages(
            spark, self.path, RECORD_SCHEMA, self.files_per_batch
        ).where(F.col("topic") == topic)

    def publish(
        self, records: DataFrame, topic: str, publish_id: str | None = None
    ) -> None:
        """Append ``records`` to the topic, unless a publish with the same ``publish_id`` has already succeeded."""
        topic_dir = StoragePath(records.sparkSession, self.path) / topic
        publish_id = publish_id or uuid.uuid4().hex
        segments = topic_dir.children()
        if any(name.endswith(f"-{publish_id}") for name in segments):
            return
        first_offset = _get_next_offset(topic_dir / segments[-1]) if segments else 0
        segment_df = records.select(
            F.lit(topic).alias("topic"),
            (F.spark_partition_id() % self.partitions).alias("partition_no"),
            (F.monotonically_increasing_id() + first_offset).alias("record_offset"),
            "record_key",
            "record_value",
            F.current_timestamp().alias("record_ts"),
        )
        (topic_dir / f"{first_offset:020d}-{publish_id}").write_dataset_once(segment_df)

    def publish_stream(
        self, records: DataFrame, topic: str, run: StreamRun
    ) -> StreamingQuery:
        StoragePath(records.sparkSession, self.path).make_folder()
        return run.for_each_batch(
            records,
            lambda batch_df, batch_key: self.publish(batch_df, topic, batch_key),
        )


Broker = KafkaBroker | FolderBroker


def open_broker(address: str, options: Mapping[str, str] | None = None) -> Broker:
    """Return a :class:`KafkaBroker` for ``kafka://host:port[,host:port]``, otherwise a :class:`FolderBroker`."""
    if address.startswith(KAFKA_SCHEME):
        options = dict(options or {})
        partitions = int(options.pop("partitions", 0))
        return KafkaBroker(address.removeprefix(KAFKA_SCHEME), options, partitions)
    return FolderBroker(address)


def _build_offset_filter(op: str, offsets: Offsets) -> str:
    """Build a SQL offset filter from simple comparisons so that Parquet predicate pushdown skips out-of-range data."""
    predicates = [
        f"(partition_no = {part:d} AND record_offset {op} {offset:d})"
        for part, offset in offsets.items()
    ]
    return " OR ".join(
        [f"partition_no NOT IN ({', '.join(map(str, offsets))})", *predicates]
    )


def _get_next_offset(segment: StoragePath) -> int:
    records = segment.spark.read.schema(RECORD_SCHEMA).parquet(str(segment))
    max_offset = records.agg(F.max("record_offset")).first()[0]
    return max(max_offset or 0, int(segment.name.partition("-")[0])) + 1
