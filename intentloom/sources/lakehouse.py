"""Read and write catalog tables. The catalog, storage and credentials are configured on the Spark session."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from intentloom.errors import ConfigurationError
from intentloom.sources.storage import StoragePath
from intentloom.streaming.runs import StreamRun

# Non-transactional providers that store tables as plain directories of files.
_FILE_PROVIDERS = ("parquet", "orc")


@dataclass(frozen=True)
class LakehouseTable:
    """A table named ``[catalog.]namespace.table`` in a format such as ``iceberg`` or ``parquet``.

    ``namespace_location`` overrides the catalog's warehouse directory as the storage location for a new namespace.
    """

    name: str
    provider: str = "parquet"
    namespace_location: str | None = None

    def __post_init__(self) -> None:
        if not all(
            part.isidentifier()
            for part in (*self.name.split("."), *self.provider.split("."))
        ):
            raise ConfigurationError(
                f"{self.name!r} using {self.provider!r} does not name a table and its format"
            )

    def ensure(
        self, spark: SparkSession, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the namespace and the table if they do not exist."""
        if spark.catalog.tableExists(self.name):
            return
        namespace, _, table = self.name.rpartition(".")
        folder = (
            StoragePath(spark, self.namespace_location)
            if self.namespace_location
            else None
        )
        if namespace:
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} {_location_clause(folder)}"
            )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING {self.provider} "
            f"{partition_clause} {_location_clause(folder and folder / table)}"
        )
        if partition_by and folder and self.provider in _FILE_PROVIDERS:
            # A session-scoped catalog has no record of partitions written by earlier sessions, so register them.
            spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``df`` to the table, creating the table if needed. Not idempotent: a repeated call duplicates rows.

        Non-transactional tables do not support concurrent batch appends.
        """
        spark = df.sparkSession
        self.ensure(spark, df.schema, partition_by)
        if self.provider in _FILE_PROVIDERS:
            # Move aside task output left by a killed job, which would otherwise be committed with this write.
            temp_dir = self._location(spark) / "_temporary"
            if temp_dir.exists():
                temp_dir.rename(temp_dir.hidden_sibling("pending"))
        df.select(*spark.table(self.name).columns).write.insertInto(self.name)

    def append_stream(self, df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Append a stream with exactly-once semantics, alongside existing data and batch appends."""
        spark = df.sparkSession
        self.ensure(spark, df.schema)
        if self.provider not in _FILE_PROVIDERS:
            return run.writer(df).toTable(self.name, format=self.provider)

        # Spark's file sink would add a metadata log that hides files from other writers. Instead, stage each
        # micro-batch under its key and move the files into the table. A replayed batch only completes the move.
        location = self._location(spark)

        def write_batch(batch_df: DataFrame, batch_key: str) -> None:
            staging_dir = location / "_landed" / batch_key
            staging_dir.write_dataset_once(batch_df, self.provider)
            for name in staging_dir.children():
                (staging_dir / name).rename(location / name)

        return run.for_each_batch(df, write_batch)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the table's latest state, falling back to its directory if it is not in the session's catalog."""
        if spark.catalog.tableExists(self.name):
            spark.catalog.refreshTable(self.name)
            return spark.table(self.name)
        if self.namespace_location and self.provider in _FILE_PROVIDERS:
            folder = (
                StoragePath(spark, self.namespace_location)
                / self.name.rpartition(".")[2]
            )
            if folder.children():
                return spark.read.load(str(folder), self.provider)
        raise ConfigurationError(f"There is no table {self.name}")

    def _location(self, spark: SparkSession) -> StoragePath:
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        return StoragePath(spark, details["Location"])


def _location_clause(folder: StoragePath | None) -> str:
    if folder is None:
        return ""
    folder.make_folder()
    escaped_uri = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_uri}'"
