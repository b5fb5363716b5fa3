"""Shards of bounded size by extendible hashing. Built-in functions only.

A shard is the set of rows whose key hash starts with some bits. Starting from a single bucket, a bucket splits on its
next bit only while it is too large. So when a corpus grows, rows move only out of the shards that overflow.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.llm.columns import DOC_ID, TEXT, unique_column_name, text_or_empty
from intentloom.workspace import materialize

SHARD_BYTES = 16 * 2**20
MAX_BROADCAST_BUCKETS = 100_000

_HASH_BITS = 63
_BITS_PER_PASS = 16
_SHARD_COLUMNS = (
    "shard_id",
    "depth",
    "hash_prefix",
    "shard_rows",
    "shard_bytes",
    "oversized",
)


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 size of the row's text, and the columns of its shard in :func:`shard_buckets`."""
    buckets = compute_shard_buckets(docs, max_bytes, key_column, text_column)
    return look_up_shards(docs, buckets, key_column).withColumn(
        "n_bytes", _text_bytes(text_column)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    key_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Write one Parquet file per shard to the new folder ``path``, then their list to ``_buckets``, and return it."""
    buckets = compute_shard_buckets(docs, max_bytes, key_column, text_column)
    placed = look_up_shards(docs, buckets, key_column, columns=("shard_id",))
    placed.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    buckets.write.parquet(f"{path}/_buckets")
    return buckets


def compute_shard_buckets(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """One row per non-empty shard: ``shard_id, depth, hash_prefix, shard_rows, shard_bytes, oversized``.

    ``hash_prefix`` spells the shard's ``depth`` bits, and ``shard_id`` is the number that a 1 followed by them spells.
    A null text has no bytes. Rows with one key, null included, stay together; if they alone exceed ``max_bytes``, as
    one very long text can, they get a shard to themselves, marked ``oversized``. No other shard exceeds the limit.
    Copies of a text under different keys spread like any rows. An empty table has no shards.
    """
    if max_bytes < 1:
        raise ConfigurationError("A shard must be allowed at least one byte")
    pending = materialize(
        docs.select(
            _hash_key(key_column).alias("hash"), _text_bytes(text_column).alias("bytes")
        )
    )
    total = pending.agg(F.sum("bytes")).first()[0] or 0
    # Rows of even size would all be settled a few bits past this depth, so one pass is the rule.
    first = 0
    last = min(math.ceil(total / max_bytes).bit_length() + 3, _HASH_BITS)
    settled = []
    while True:
        buckets = materialize(_split_buckets(pending, first, last, max_bytes))
        settled.append(buckets.where(~F.col("splits")))
        overflowing = buckets.where("splits").select("prefix")
        if overflowing.isEmpty():
            break
        inside = _hash_prefix(F.col("hash"), F.lit(last)) == F.col("prefix")
        pending = materialize(pending.join(overflowing, inside, "left_semi"))
        first = last + 1
        last = min(last + _BITS_PER_PASS, _HASH_BITS)

    shard_id = _shift_left(F.lit(1), F.col("depth")).bitwiseOR(F.col("prefix"))
    described = {
        "shard_id": shard_id,
        "hash_prefix": F.substring(F.bin(shard_id), 2, _HASH_BITS),
        "oversized": F.col("shard_bytes") > max_bytes,
    }
    return (
        reduce(DataFrame.unionByName, settled)
        .withColumns(described)
        .select(*_SHARD_COLUMNS)
    )


def look_up_shards(
    docs: DataFrame,
    buckets: DataFrame,
    key_column: str = DOC_ID,
    columns: tuple[str, ...] = _SHARD_COLUMNS,
    broadcast_buckets: int = MAX_BROADCAST_BUCKETS,
) -> DataFrame:
    """Add ``columns`` of the bucket that each row's key hashes to, or nulls where ``buckets`` has none.

    The directory is indexed by the hash's leading bits, and a shallow bucket fills all the slots that start with its
    prefix. A few very deep buckets share a slot instead of doubling the directory, so it has at most five entries per
    bucket. It is broadcast up to ``broadcast_buckets`` buckets and joined by slot beyond.
    """
    n_buckets, deepest = buckets.agg(F.count("*"), F.max("depth")).first()
    slot_bits = F.lit(min(deepest or 0, n_buckets.bit_length() + 1))
    slot = unique_column_name(docs, "slot")
    bucket = unique_column_name(docs, "bucket")

    depth = F.col("depth")
    prefix = F.col("shard_id").bitwiseXOR(_shift_left(F.lit(1), depth))
    first_slot = _hash_prefix(_shift_left(prefix, _HASH_BITS - depth), slot_bits)
    n_slots = _shift_left(F.lit(1), F.greatest(slot_bits - depth, F.lit(0)))
    directory = buckets.select(
        F.explode(F.sequence(first_slot, first_slot + n_slots - 1)).alias(slot),
        F.struct(prefix.alias("prefix"), *_SHARD_COLUMNS).alias(bucket),
    ).hint("broadcast" if n_buckets <= broadcast_buckets else "merge")

    key_hash = _hash_key(key_column)
    entry = F.col(bucket)
    fits = (_hash_prefix(key_hash, slot_bits) == F.col(slot)) & (
        _hash_prefix(key_hash, entry["depth"]) == entry["prefix"]
    )
    return (
        docs.join(directory, fits, "left")
        .withColumns({name: entry[name] for name in columns})
        .drop(slot, bucket)
    )


def _split_buckets(rows: DataFrame, first: int, last: int, max_bytes: int) -> DataFrame:
    """The final buckets of depths ``first`` to ``last``, and those that still have to split at ``last``."""
    cells = rows.groupBy(_hash_prefix(F.col("hash"), F.lit(last))).agg(
        F.count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    buckets = (
        cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
        .groupBy("depth", _hash_prefix(F.col("low"), F.col("depth")).alias("prefix"))
        .agg(
            F.sum("rows").alias("shard_rows"),
            F.sum("bytes").alias("shard_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    pair = Window.partitionBy("depth", F.shiftright("prefix", 1))

    def splits(size: Column, low: Column, high: Column) -> Column:
        return (size > max_bytes) & (low < high)

    parent_splits = splits(
        F.sum("shard_bytes").over(pair),
        F.min("low").over(pair),
        F.max("high").over(pair),
    )
    decisions = {
        "splits": splits(F.col("shard_bytes"), F.col("low"), F.col("high")),
        "exists": parent_splits | (F.col("depth") == 0),
    }
    return buckets.withColumns(decisions).where(
        F.col("exists") & (~F.col("splits") | (F.col("depth") == last))
    )


def _hash_key(key_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key_column), 64 - _HASH_BITS)


def _text_bytes(text_column: str) -> Column:
    return F.octet_length(text_or_empty(text_column)).cast("long")


def _hash_prefix(key_hash: Column, depth: Column) -> Column:
    return F.call_function("shiftright", key_hash, _HASH_BITS - depth)


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), bits)
