"""Helpers for running streaming queries, and the file sink shared by the stateful streams."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from intentloom.sources.storage import StoragePath
from intentloom.workspace import runs_locally

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Unbounded state outgrows the executor heap, so store it in RocksDB unless the session is configured otherwise.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is unset, the query processes all available data and stops. If it is an interval such as
    ``"30 seconds"``, the query keeps running with a processing-time trigger.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, df: DataFrame, mode: str = "append") -> DataStreamWriter:
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and an idempotency key, reused only when that batch is replayed."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = (
                StoragePath(batch_df.sparkSession, self.checkpoint) / "metadata"
            ).read_json()["id"]
            handler(batch_df, f"{query_id}-{batch_id:010d}")

        return self.writer(df, mode).foreachBatch(handle_batch).start()

    def log_updates(
        self, stateful_df: DataFrame, folder: str, large_state: bool = False
    ) -> StreamingQuery:
        """Append the rows of ``stateful_df`` updated by each micro-batch to ``folder`` exactly once."""
        log_dir = StoragePath(stateful_df.sparkSession, folder)
        log_dir.make_folder()

        def write_updates(updates_df: DataFrame, batch_key: str) -> None:
            if not (log_dir / batch_key).write_dataset_once(updates_df):
                # A replayed batch's output already exists, but the batch must still execute to commit its state.
                updates_df.write.save(format="noop", mode="append")

        with _state_store_settings(stateful_df.sparkSession, on_disk=large_state):
            return self.for_each_batch(stateful_df, write_updates, "update")


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def read_updates(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows written to ``folder`` by :meth:`StreamRun.log_updates`."""
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


@contextmanager
def _state_store_settings(spark: SparkSession, on_disk: bool) -> Iterator[None]:
    """Temporarily apply state store defaults. Queries started inside the block copy them at startup.

    The number of state partitions is fixed on a query's first run. On a cluster, use at least one per core, and no
    fewer than Spark's default in case the cluster is still scaling up.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = (
        cores
        if runs_locally(spark)
        else max(cores, int(spark.conf.get(_STATE_PARTITIONS_KEY)))
    )
    defaults = {
        _STATE_PARTITIONS_KEY: partitions,
        **(_ROCKSDB_STATE_SETTINGS if on_disk else {}),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
