"""Size-aware operations on tables that are usually small but unbounded, such as one row per label of a dirty corpus.

Their size is estimated before any broadcast or single-partition sort, and large tables fall back to a distributed plan.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intentloom.errors import SizeLimitError
from intentloom.workspace import checkpoint

SMALL_TABLE_BYTES_KEY = "spark.intentloom.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 2**20
MAX_HOT_KEYS = 2_000
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed DataFrame with a flag for whether it is small enough to process in a single task."""

    frame: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint ``df`` and compare its estimated size with ``spark.intentloom.smallTableBytes``."""
        checkpointed = checkpoint(df)
        row_bytes = (
            f"{_BYTES_PER_FIELD * len(df.columns)}L + octet_length(string(struct(*)))"
        )
        total_bytes = checkpointed.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
            0
        ]
        is_small = total_bytes <= int(
            df.sparkSession.conf.get(
                SMALL_TABLE_BYTES_KEY, str(DEFAULT_SMALL_TABLE_BYTES)
            )
        )
        # Coalesce a small table to one partition so downstream windows and aggregations avoid a shuffle.
        return cls(checkpointed.coalesce(1) if is_small else checkpointed, is_small)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def select(self, *columns: Column | str) -> Self:
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> Self:
        return replace(self, frame=self.frame.where(condition))

    def drop(self, *columns: str) -> Self:
        return replace(self, frame=self.frame.drop(*columns))

    def with_totals(
        self, aggregates: Mapping[str, Column], by: Sequence[str] = ()
    ) -> Self:
        """Add the given aggregates, computed per ``by`` group, to every row."""
        if self.small:
            window = Window.partitionBy(*by)
            return self.with_columns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        summary = self.frame.groupBy(*by).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        if by:
            return replace(self, frame=SizedTable.of(summary).join_onto(self.frame, by))
        values = summary.first()
        return self.with_columns(
            {name: F.lit(values[name]).cast(dtype) for name, dtype in summary.dtypes}
        )

    def with_rank(
        self, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> Self:
        """Add a 1-based row number per group. Large tables are range-partitioned and ranked in parallel."""
        if self.small:
            return self.with_columns(
                {
                    name: F.row_number()
                    .over(Window.partitionBy(*by).orderBy(*order))
                    .cast("long")
                }
            )
        ranged = checkpoint(
            self.frame.repartitionByRange(*by, *order).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        range_keys = [*by, "_range"]
        offset = F.sum("count").over(Window.partitionBy(*by).orderBy("_range")) - F.col(
            "count"
        )
        offsets = SizedTable.of(
            ranged.groupBy(*range_keys)
            .count()
            .select(*range_keys, offset.alias("_earlier"))
        )
        rank = F.col("_earlier") + F.row_number().over(
            Window.partitionBy(*range_keys).orderBy(*order)
        )
        return replace(
            self,
            frame=offsets.join_onto(ranged, range_keys).select(
                *self.frame.columns, rank.alias(name)
            ),
        )

    def join_onto(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to this lookup table, mitigating key skew. The lookup must have one row per join key.

        Small tables are broadcast. Large tables use a shuffle join in which rows with the ``MAX_HOT_KEYS`` most
        frequent keys are salted by input partition id. Only the 8-byte hashes of those keys are broadcast.
        """
        on = list(on)
        if self.small:
            return df.join(F.broadcast(self.frame), on, how)
        counts = df.groupBy(F.xxhash64(*on).alias("_hot")).count()
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Allocate about one salt per partition across all hot keys to limit replication of lookup rows.
        n_salts = F.ceil(
            n_partitions * F.col("count") / F.sum("count").over(Window.partitionBy())
        ).alias("_salts")
        hot_keys = F.broadcast(
            checkpoint(
                counts.orderBy(F.desc("count"))
                .limit(MAX_HOT_KEYS)
                .select("_hot", n_salts)
            )
        )

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                side.join(hot_keys, F.xxhash64(*on) == F.col("_hot"), "left")
                .withColumn("_salt", salt)
                .drop(*hot_keys.columns)
            )

        salt_count = F.coalesce("_salts", F.lit(1))
        lookup = add_salt(
            self.frame, F.explode(F.sequence(F.lit(0), salt_count - 1))
        ).hint("merge")
        return (
            add_salt(df, F.spark_partition_id() % salt_count)
            .join(lookup, [*on, "_salt"], how)
            .drop("_salt")
        )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it would leave at least half the cores idle. Use before expensive work such as inference.

    Short messages compress so well that one file split can hold millions. Large scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a configuration table, such as a vocabulary. Raises instead of truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"More than {limit:,} {description}")
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it launches no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
