"""Corpus profiling: data quality, class balance, message lengths and previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.functions.text import (
    has_digit,
    has_non_ascii,
    has_slot,
    has_text,
    word_count,
)
from intentloom.names import LABEL, SEED, SPLIT, TEXT
from intentloom.operators.cleaning import nullify_invalid
from intentloom.operators.sizing import SizedTable
from intentloom.operators.templates import Slot, filled_text
from intentloom.workspace import checkpoint

LENGTH_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_FLAG_PREDICATES = {
    "with_slot": has_slot,
    "with_digit": has_digit,
    "with_non_ascii": has_non_ascii,
}


def quality_profile(
    corpus: DataFrame, columns: Sequence[str] = (TEXT, LABEL)
) -> DataFrame:
    """Return ``n_rows``, ``n_missing``, ``n_blank`` (nulls included) and ``n_distinct`` (unstripped) per column."""
    value_counts = (
        corpus.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A null placeholder with a zero count ensures each column gets a row even if the corpus is empty.
    placeholders = corpus.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.isnull("value")).alias("n_missing"),
            count_rows_where(~has_text("value")).alias("n_blank"),
            F.count("value").alias("n_distinct"),
        )
    )


def approx_quality_profile(
    corpus: DataFrame, columns: Sequence[str] = (TEXT, LABEL), sketch_bits: int = 16
) -> DataFrame:
    """Like :func:`quality_profile` with ``approx_distinct`` from a HyperLogLog sketch, so no text is shuffled.

    The default sketch has a standard error of 0.4%.
    """

    def profile_column(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), sketch_bits
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_missing"),
            F.count_if(~has_text(name)).alias("n_blank"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return corpus.agg(F.array(*map(profile_column, columns)).alias("columns")).select(
        F.inline("columns")
    )


def preparation_report(
    corpus: DataFrame,
    slots: Sequence[Slot],
    seed: int = SEED,
    text: str = TEXT,
    label: str = LABEL,
) -> DataFrame:
    """Return a one-row summary of the rows dropped or changed at each preparation stage.

    Only texts containing ``{{`` can change, so only those are grouped both before and after slot filling. The rest
    are shuffled once, at the cost of scanning ``corpus`` twice.
    """
    has_braces = F.isnotnull(text) & F.col(text).contains("{{")
    templates = (
        nullify_invalid(corpus.where(has_braces), (text, label)).groupBy(text).count()
    )
    plain = nullify_invalid(corpus.where(~has_braces), (text, label))
    filled = (
        templates.select(
            filled_text(text, slots, seed), "count", has_slot(text), F.lit(False)
        )
        .union(plain.select(text, F.lit(1), F.lit(False), F.lit(True)))
        .toDF("filled", "count", "templated", "plain")
        .groupBy("filled")
        .agg(
            F.sum("count").alias("n_rows"),
            # Templates are already deduplicated, while a group's plain rows are all duplicates of one text.
            (F.count_if(~F.col("plain")) + F.bool_or("plain").cast("int")).alias(
                "n_texts"
            ),
            F.count_if("templated").alias("n_templated"),
        )
    )
    totals = filled.selectExpr(
        "sum(n_rows) AS n_input",
        "sum(n_rows) FILTER (WHERE filled IS NULL) AS n_invalid",
        "sum(n_texts) FILTER (WHERE filled IS NOT NULL) AS n_clean",
        "sum(n_templated) AS n_templated",
        "count(filled) AS n_final",
    )
    return totals.fillna(0).selectExpr(
        "n_input",
        "n_invalid",
        "n_input - n_invalid - n_clean AS n_duplicates",
        "n_clean",
        "n_templated",
        "n_clean - n_final AS n_new_duplicates",
        "n_final",
    )


def class_counts(messages: DataFrame, label: str = LABEL) -> DataFrame:
    """Return ``n_rows`` per label."""
    return messages.groupBy(label).agg(F.count("*").alias("n_rows"))


def class_balance(messages: DataFrame, label: str = LABEL) -> DataFrame:
    """Return :func:`class_counts` with an ascending ``size_rank`` and ``imbalance_ratio`` (largest / smallest class)."""
    classes = (
        SizedTable.of(class_counts(messages, label))
        .with_rank("size_rank", ["n_rows", label])
        .with_totals({"largest": F.max("n_rows"), "smallest": F.min("n_rows")})
    )
    ratio = F.col("largest") / F.col("smallest")
    return classes.frame.select(
        label, "n_rows", F.col("size_rank").cast("int"), ratio.alias("imbalance_ratio")
    )


def length_summary(messages: DataFrame, text: str = TEXT) -> DataFrame:
    """Return one row of exact word count statistics, with linearly interpolated percentiles."""
    return message_profile(messages, text).drop(*_FLAG_PREDICATES)


def text_flags(messages: DataFrame, text: str = TEXT) -> DataFrame:
    """Return one row counting all messages and those with a template slot, a digit or a non-ASCII character."""
    return message_profile(messages, text).select("n_messages", *_FLAG_PREDICATES)


def message_profile(messages: DataFrame, text: str = TEXT) -> DataFrame:
    """Compute :func:`length_summary` and :func:`text_flags` in one pass. Catalyst prunes unused columns.

    Spark's ``percentile`` keeps one counter per distinct length, so its state does not grow with the row count.
    """
    summary = messages.select(text, word_count(text).alias("words")).agg(
        F.count(text).alias("n_messages"),
        F.avg("words").alias("mean_words"),
        F.stddev_samp("words").alias("std_words"),
        F.min("words").alias("min_words"),
        F.percentile("words", list(LENGTH_PERCENTILES.values())).alias("percentiles"),
        F.max("words").alias("max_words"),
        *(
            F.count_if(predicate(text)).alias(name)
            for name, predicate in _FLAG_PREDICATES.items()
        ),
    )
    percentiles = _percentile_columns(LENGTH_PERCENTILES)
    return summary.select(
        "n_messages",
        "mean_words",
        "std_words",
        "min_words",
        *percentiles,
        "max_words",
        *_FLAG_PREDICATES,
    )


def approx_length_percentiles(
    messages: DataFrame,
    percentiles: Mapping[str, float] = LENGTH_PERCENTILES,
    rank_error: float = 0.001,
    text: str = TEXT,
    label: str = LABEL,
) -> DataFrame:
    """Compute ``n_rows`` and approximate word count percentiles per label, using mergeable sketches."""
    estimates = F.percentile_approx(
        "words", list(percentiles.values()), round(1 / rank_error)
    )
    lengths = messages.select(label, word_count(text).alias("words"))
    summary = lengths.groupBy(label).agg(
        F.count("*").alias("n_rows"), estimates.alias("percentiles")
    )
    return summary.select(label, "n_rows", *_percentile_columns(percentiles))


def _percentile_columns(percentiles: Mapping[str, float]) -> list[Column]:
    return [
        F.get("percentiles", index).alias(name)
        for index, name in enumerate(percentiles)
    ]


def length_histogram(
    messages: DataFrame, bins: int = 16, text: str = TEXT
) -> DataFrame:
    """Return ``n_messages`` for each of ``bins`` equal-width bins between the minimum and maximum word count.

    Empty bins are included, and only the last bin includes its upper edge. A single-value range is widened by 0.5
    on each side. Empty input produces no bins.
    """
    lengths = checkpoint(
        messages.where(F.isnotnull(text))
        .groupBy(word_count(text).alias("words"))
        .count()
    )
    low, high = lengths.agg(F.min("words"), F.max("words")).first()
    all_bins = messages.sparkSession.range(0 if low is None else bins, numPartitions=1)
    start, span = (
        ((low or 0) - 0.5, 1.0) if low == high else (float(low), float(high - low))
    )

    bin_no = F.least(F.floor((F.col("words") - start) * bins / span), F.lit(bins - 1))
    counts = lengths.select(bin_no.alias("bin_no"), "count").union(
        all_bins.select("id", F.lit(0))
    )
    return (
        counts.groupBy(F.col("bin_no").cast("int").alias("bin_no"))
        .sum("count")
        .select(
            "bin_no",
            (start + F.col("bin_no") * span / bins).alias("lower_edge"),
            (start + (F.col("bin_no") + 1) * span / bins).alias("upper_edge"),
            F.col("sum(count)").alias("n_messages"),
        )
    )


def split_summary(splits: DataFrame, label: str = LABEL) -> DataFrame:
    """Return ``n_rows`` and the distinct label count (``n_intents``) per split."""
    return splits.groupBy(SPLIT).agg(
        F.count("*").alias("n_rows"), F.count_distinct(label).alias("n_intents")
    )


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or any ``n`` rows if omitted. Each task keeps only its top ``n``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
