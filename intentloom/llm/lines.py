"""Removal of lines that many documents share, such as menus and footers. Built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloom.llm.columns import (
    ASCII_SPACE,
    DOC_ID,
    TEXT,
    ascii_lower,
    unique_column_name,
    text_or_empty,
)
from intentloom.llm.skew import salted_join
from intentloom.workspace import materialize_with_cleanup, materialize

_KEY_COLUMNS = ["key_high", "key_low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    with_counts: bool = True,
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Rewrite each text without its boilerplate and, ``with_counts``, add ``n_lines`` (before) and ``n_dropped``.

    Texts are cut at line feeds. A line's key is the line without outer ASCII white space and with A to Z lower-cased.
    A key of at least ``min_length`` code points that at least ``min_documents`` ids hold loses all its lines, except in
    the largest of those ids. Keys are compared by 128 hash bits, so lines are never shuffled; texts are at most once.

    A null or empty text is one empty line and stays as it is. A text that loses every line becomes empty. Rows with one
    id count as one document, and each is rewritten by its own text. Rows without an id count for nothing, but lose
    boilerplate like the others. Every row is returned.
    """
    lines = _explode_keyed_lines(docs, min_length, id_column, text_column)
    drops = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_positions_to_drop(materialize(lines), min_documents),
    )
    return _rebuild_texts(docs, drops, with_counts, id_column, text_column)


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    holders = lines.groupBy(*_KEY_COLUMNS).agg(
        F.count_distinct("id").alias("documents"),
        F.max("id").alias("keeper"),
        F.count("*").alias("count"),
    )
    repeated = materialize(holders.where(F.col("documents") >= min_documents))
    return (
        salted_join(
            lines,
            repeated.select(*_KEY_COLUMNS, "keeper"),
            _KEY_COLUMNS,
            counts=repeated,
        )
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )


def _explode_keyed_lines(
    docs: DataFrame, min_length: int, id_column: str, text_column: str
) -> DataFrame:
    text = text_or_empty(text_column)
    return (
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.split(text, "\n").alias("all"),
        )
        .select("id", "text_hash", F.posexplode("all").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(ASCII_SPACE)))
        .where(F.length("line") >= min_length)
        .withColumn("key", ascii_lower(F.col("line")))
        .withColumns({half: F.xxhash64(F.lit(half), "key") for half in _KEY_COLUMNS})
        .select("id", "text_hash", "position", *_KEY_COLUMNS)
    )


def _rebuild_texts(
    docs: DataFrame,
    drops: DataFrame,
    with_counts: bool,
    id_column: str,
    text_column: str,
) -> DataFrame:
    names = [
        unique_column_name(docs, stem)
        for stem in ("id", "text_hash", "positions", "lines")
    ]
    holder, text_hash, positions, lines = map(F.col, names)
    text = text_or_empty(text_column)
    same_row = F.col(id_column).eqNullSafe(holder) & (F.xxhash64(text) == text_hash)
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    rewritten = F.array_join(
        F.transform(kept_positions, lambda position: lines[position]), "\n"
    )
    results = {
        text_column: F.when(positions.isNull(), F.col(text_column)).otherwise(rewritten)
    }
    if with_counts:
        results["n_lines"] = F.size(lines).cast("long")
        results["n_dropped"] = F.coalesce(F.array_size(positions), F.lit(0)).cast(
            "long"
        )
    marked = docs.join(drops.toDF(*names[:3]), same_row, "left").withColumn(
        names[3], F.split(text, "\n")
    )
    return marked.withColumns(results).drop(*names)
