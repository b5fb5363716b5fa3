"""Joins and grouped operations that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from intentloom.operators.sizing import local_frame

SHARD = "shard"
IS_PROBE = "visiting"

_MIN_ROWS_PER_SALT = 100
_MAX_TASKS = 200_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join the narrow, materialized ``df`` to ``lookup_df``, which has one row per join key, salting hot keys.

    A key with more rows than an average shuffle partition gets one salt for each partition it would fill. Only the hot
    keys are broadcast, and they cannot outnumber the partitions. Pass ``counts`` to reuse a precomputed ``count`` of
    rows per key.
    """
    on = list(on)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(math.ceil(df.count() / n_partitions), _MIN_ROWS_PER_SALT)
    counts = df.groupBy(*on).count() if counts is None else counts
    hot_keys_df = counts.where(F.col("count") > rows_per_salt).select(
        *on, F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(F.broadcast(hot_keys_df), on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), n_salts)
    )
    replicated_df = lookup_df.join(F.broadcast(hot_keys_df), on, "left").withColumn(
        "_salt", explode_salts(n_salts)
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def salt_by_id(n_salts: Column | str) -> Column:
    """Hash each row's ``id`` to a salt in ``[0, n_salts)``."""
    return F.pmod(F.xxhash64("id"), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Replicate each row once per salt in ``[0, n_salts)``."""
    return F.explode(F.sequence(F.lit(0), n_salts.cast("long") - 1))


def group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by ``block``. Blocks must be bounded in size and numbered from 0.

    Each block gets its own task, because adaptive query execution sizes tasks by bytes and would greatly underestimate
    their run time.
    """
    n_tasks = min(max(n_blocks, 1), _MAX_TASKS)
    with_task_df = df.withColumn("task", (F.col("block") % n_tasks).cast("int"))
    return with_task_df.repartitionById(n_tasks, "task").groupBy("task", "block")


def build_block_layout(
    spark: SparkSession, groups: Sequence[Mapping[str, int]], schema: str
) -> tuple[DataFrame, int]:
    """Return a broadcast lookup table of ``groups`` with their ``first_block`` offsets, and the total block count.

    ``groups`` should be small, and each entry must give its number of ``blocks``.
    """
    offsets = [0, *accumulate(group["blocks"] for group in groups)]
    layout_rows = (
        {**group, "first_block": offset} for group, offset in zip(groups, offsets)
    )
    return (
        F.broadcast(local_frame(spark, layout_rows, f"{schema}, first_block long")),
        offsets[-1],
    )


def probe_shards(
    df: DataFrame,
    shard_sizes: Mapping[int, tuple[int, int]],
    row_limits: tuple[int, int],
    probe_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``probe_fn(members, probes)`` so that each member-probe pair in a shard is processed exactly once.

    ``df`` has the columns ``id``, ``shard`` and the probe flag ``visiting``. ``shard_sizes`` gives each shard's member
    and probe counts, and ``row_limits`` the approximate maximum of each per call. A side over its limit is salted by id.
    """
    shards = []
    for shard, size in shard_sizes.items():
        member_parts, probe_parts = (
            math.ceil(count / limit) for count, limit in zip(size, row_limits)
        )
        if member_parts and probe_parts:
            shards.append(
                {
                    SHARD: shard,
                    "member_parts": member_parts,
                    "visitor_parts": probe_parts,
                    "blocks": member_parts * probe_parts,
                }
            )
    layout_df, n_blocks = build_block_layout(
        df.sparkSession, shards, f"{SHARD} int, member_parts long, visitor_parts long"
    )

    def select_by_side(member_column: str, probe_column: str) -> Column:
        return F.when(F.col(IS_PROBE), F.col(probe_column)).otherwise(
            F.col(member_column)
        )

    salted_df = (
        df.join(layout_df, SHARD)
        .withColumn("own", salt_by_id(select_by_side("member_parts", "visitor_parts")))
        .withColumn(
            "other", explode_salts(select_by_side("visitor_parts", "member_parts"))
        )
    )
    block_id = (
        F.col("first_block")
        + select_by_side("own", "other") * F.col("visitor_parts")
        + select_by_side("other", "own")
    )

    def probe_block(block: pa.Table) -> pa.Table:
        is_probe = block[IS_PROBE].to_numpy()
        return probe_fn(block.filter(~is_probe), block.filter(is_probe))

    return group_by_block(
        salted_df.select(*df.columns, block_id.alias("block")), n_blocks
    ).applyInArrow(probe_block, schema)
