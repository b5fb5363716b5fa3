"""Data quality gates. Each returns its violations, which :mod:`~intentloom.operators.findings` can log or raise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.functions.text import has_slot, extract_slots, value_state
from intentloom.names import LABEL, ROW_ID, SPLIT, SPLITS, TEXT, TRAIN
from intentloom.operators.cleaning import nullify_invalid, drop_invalid, is_complete
from intentloom.operators.findings import require_no_violations, require_columns
from intentloom.operators.templates import Slot, masked_text
from intentloom.session import get_shuffle_partitions

MIN_CLASS_SIZE = 2

_MIN_BUCKET_BITS = 12
_BUCKETS_PER_PARTITION = 4


def check_complete(
    messages: DataFrame, columns: Sequence[str] = (TEXT, LABEL)
) -> DataFrame:
    """Return rows with a null or blank value, adding a ``<column>_state`` for each of ``columns``."""
    require_columns(messages, columns)
    return messages.where(~is_complete(columns)).withColumns(
        {f"{name}_state": value_state(name) for name in columns}
    )


def label_conflicts(
    messages: DataFrame, text: str = TEXT, label: str = LABEL, row_id: str = ROW_ID
) -> DataFrame:
    """Return ``n_rows``, ``first_row_id`` and ``n_intents`` per (text, label) pair for texts with multiple labels.

    ``messages`` is scanned three times, so materialize it first if it is expensive or can change between scans.
    """
    counts = (
        _preaggregate_duplicates(messages, text, label, row_id)
        .repartition(text)
        .withColumn("_hash", F.hash(text))
    )
    # These windows share one shuffle and one sort. Many texts share a prefix, so sorting by hash first is faster.
    ordered_window = Window.partitionBy("_hash", text).orderBy(label)
    text_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pair_window = Window.partitionBy("_hash", text, label)

    has_single_label = (
        F.first(label).over(text_window).eqNullSafe(F.last(label).over(text_window))
    )
    conflicts = counts.withColumn("_one_label", has_single_label).where(
        "NOT _one_label"
    )
    pairs = conflicts.withColumns(
        {
            "n_rows": F.sum("n_rows").over(pair_window),
            "first_row_id": F.min("first_row_id").over(pair_window),
            "_first_of_pair": F.row_number().over(ordered_window)
            == F.rank().over(ordered_window),
        }
    ).where("_first_of_pair")
    return pairs.select(
        text,
        label,
        "n_rows",
        "first_row_id",
        F.count("*").over(text_window).alias("n_intents"),
    )


def _preaggregate_duplicates(
    messages: DataFrame, text: str, label: str, row_id: str
) -> DataFrame:
    """Return text, label, ``n_rows`` and ``first_row_id``, per pair where heavily duplicated and per message elsewhere.

    Pre-aggregation costs an extra shuffle, so it only runs on hash buckets it is estimated to halve. Buckets are
    smaller than shuffle partitions, so a text that could cause skew dominates its bucket. Only bucket ids are broadcast.
    """
    bits = max(
        _MIN_BUCKET_BITS,
        (
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(messages.sparkSession)
        ).bit_length(),
    )
    # Avoid xxhash64: approx_count_distinct uses it internally and needs its bits to vary within a bucket.
    bucket = F.shiftrightunsigned(F.hash(text), 32 - bits)
    is_hot = F.count("*") >= 2 * F.approx_count_distinct(text, rsd=0.2)
    buckets = messages.groupBy(bucket.alias("_bucket")).agg(is_hot.alias("_halved"))
    hot_buckets = F.broadcast(buckets.where("_halved").select("_bucket"))
    in_bucket = bucket == F.col("_bucket")

    hot_rows = messages.join(hot_buckets, in_bucket, "left_semi")
    other_rows = messages.join(hot_buckets, in_bucket, "left_anti")
    pairs = hot_rows.groupBy(text, label).agg(
        F.count("*").alias("n_rows"), F.min(row_id).alias("first_row_id")
    )
    return pairs.union(other_rows.select(text, label, F.lit(1), row_id))


def check_unfilled_slots(
    messages: DataFrame, slots: Sequence[Slot], text: str = TEXT, row_id: str = ROW_ID
) -> DataFrame:
    """Return the template slots that ``slots`` cannot fill, with their counts and first row id."""
    unfilled = messages.where(has_slot(text)).select(
        row_id, F.explode(extract_slots(masked_text(text, slots))).alias("slot")
    )
    return unfilled.groupBy("slot").agg(
        F.count("*").alias("n_occurrences"),
        F.count_distinct(row_id).alias("n_rows"),
        F.min(row_id).alias("first_row_id"),
    )


def check_class_sizes(
    messages: DataFrame, by: Sequence[str] = (), text: str = TEXT, label: str = LABEL
) -> DataFrame:
    """Return labels with only one distinct text (too few for a holdout), along with that text and its ``n_rows``.

    Comparing the min and max text per label detects this without shuffling the messages.
    """
    label_stats = messages.groupBy(*by, label).agg(
        F.min(text).alias(text),
        F.max(text).alias("_highest"),
        F.count("*").alias("n_rows"),
    )
    return label_stats.where(F.col(text) == F.col("_highest")).drop("_highest")


def corpus_gates(
    corpus: DataFrame, slots: Sequence[Slot], text: str = TEXT, label: str = LABEL
) -> DataFrame:
    """Check whether a raw corpus can be split as is, returning ``gate``, ``violations`` and ``passed`` for each gate.

    ``missing`` and ``blank`` count rows. Among the remaining rows, ``conflict`` counts texts with multiple labels,
    ``unfilled`` counts texts with a slot that ``slots`` cannot fill, and ``small_class`` counts single-text labels.
    """
    require_columns(corpus, (text, label))
    flagged = corpus.withColumn("_missing", F.isnull(text) | F.isnull(label))
    per_label = (
        nullify_invalid(flagged, (text, label))
        .groupBy("_missing", label)
        .agg(
            F.count("*").alias("n_rows"), (F.min(text) == F.max(text)).alias("one_text")
        )
    )
    per_text = (
        drop_invalid(corpus, (text, label))
        .groupBy(text)
        .agg((F.min(label) != F.max(label)).alias("conflict"))
    )
    row_gates = _count_gate_violations(
        per_label,
        missing=F.sum(F.when(F.col("_missing"), F.col("n_rows"))),
        blank=F.sum(F.when(~F.col("_missing") & F.isnull(label), F.col("n_rows"))),
        small_class=F.count_if("one_text"),
    )
    is_unfilled = F.col(text).contains("{{") & (
        F.size(extract_slots(masked_text(text, slots))) > 0
    )
    text_gates = _count_gate_violations(
        per_text, conflict=F.count_if("conflict"), unfilled=F.count_if(is_unfilled)
    )
    return row_gates.unionByName(text_gates).withColumn(
        "passed", F.col("violations") == 0
    )


def enforce_corpus_gates(
    corpus: DataFrame, slots: Sequence[Slot], text: str = TEXT, label: str = LABEL
) -> None:
    """Raise :class:`~intentloom.errors.DataQualityError` if the corpus fails any gate, listing every failure."""
    require_no_violations(
        corpus_gates(corpus, slots, text, label).where("NOT passed").drop("passed"),
        "The corpus breaks gates",
    )


def _count_gate_violations(df: DataFrame, **violations: Column) -> DataFrame:
    totals = df.agg(
        *(F.coalesce(count, F.lit(0)).alias(gate) for gate, count in violations.items())
    )
    return totals.unpivot([], list(violations), "gate", "violations")


def check_split_totals(source: DataFrame, splits: DataFrame) -> DataFrame:
    """Reconcile split and source row counts. Return one row of ``n_source`` and ``n_split`` only if they differ."""
    assigned = splits.where(F.col(SPLIT).isin(*SPLITS))
    source_flags = source.selectExpr("true AS in_source").union(
        assigned.selectExpr("false")
    )
    totals = source_flags.selectExpr(
        "count_if(in_source) AS n_source", "count_if(NOT in_source) AS n_split"
    )
    return totals.where("n_source != n_split")


def split_leakage(splits: DataFrame, text: str = TEXT) -> DataFrame:
    """Return texts that appear in more than one split, with ``n_train``, ``n_validation`` and ``n_test``."""
    n_splits = " + ".join(f"int(n_{name} > 0)" for name in SPLITS)
    return _count_rows_per_split(splits, text).where(f"{n_splits} > 1")


def count_split_labels(
    splits: DataFrame, text: str = TEXT, label: str = LABEL
) -> DataFrame:
    """Return ``n_train``, ``n_validation`` and ``n_test`` per stripped label. Incomplete rows count under a null label.

    The checks below take these counts as input, so they share a single pass over the messages.
    """
    return _count_rows_per_split(nullify_invalid(splits, (text, label)), label)


def label_coverage(counts: DataFrame, label: str = LABEL) -> DataFrame:
    """Return ``n_rows`` and ``is_missing`` for every split and label from :func:`count_split_labels`."""
    count_columns = [F.col(f"n_{name}").alias(name) for name in SPLITS]
    unpivoted = counts.where(F.isnotnull(label)).unpivot(
        label, count_columns, SPLIT, "n_rows"
    )
    return unpivoted.select(
        SPLIT, label, "n_rows", (F.col("n_rows") == 0).alias("is_missing")
    )


def labels_missing_from_train(counts: DataFrame, label: str = LABEL) -> DataFrame:
    """Filter the output of :func:`count_split_labels` to labels missing from the train split."""
    return counts.where(F.isnotnull(label) & (F.col(f"n_{TRAIN}") == 0))


def labels_in_train(counts: DataFrame, label: str = LABEL) -> DataFrame:
    """Filter the output of :func:`count_split_labels` to labels present in the train split."""
    return counts.where(F.isnotnull(label) & (F.col(f"n_{TRAIN}") > 0))


def validate_splits(
    counts: DataFrame, expected_labels: int | None = None, label: str = LABEL
) -> DataFrame:
    """Validate the output of :func:`count_split_labels` for training, returning one row per split, even if empty.

    A split has ``passed`` if it has no incomplete rows, its labels match the train split (``same_labels``) and
    its label count equals ``expected_labels``, when given.
    """
    summaries = ", ".join(f"""struct(
            '{name}' AS {SPLIT},
            coalesce(sum(n_{name}), 0) AS n_rows,
            coalesce(sum(n_{name}) FILTER (WHERE NOT valid), 0) AS n_incomplete,
            count_if(valid AND n_{name} > 0) AS n_intents,
            count_if(valid AND (n_{name} > 0) != (n_{TRAIN} > 0)) = 0 AS same_labels
        )""" for name in SPLITS)
    passed = (F.col("n_incomplete") == 0) & F.col("same_labels")
    if expected_labels is not None:
        passed &= F.col("n_intents") == expected_labels
    summary = counts.withColumn("valid", F.isnotnull(label)).selectExpr(
        f"array({summaries}) AS splits"
    )
    return summary.select(F.inline("splits")).withColumn("passed", passed)


def _count_rows_per_split(splits: DataFrame, key: str) -> DataFrame:
    return splits.groupBy(key).agg(
        *(F.count_if(F.col(SPLIT) == name).alias(f"n_{name}") for name in SPLITS)
    )
