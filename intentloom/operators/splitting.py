"""Exact-size stratified splits that avoid a full sort per label.

Each holdout is allocated across labels by the largest remainder method. Every message gets a uniform random draw
derived from its key, and a label's quotas are filled in draw order. Because the draws are uniform, each quota's cutoff
is known in advance to within a few times the square root of the label's row count. Only the messages in that narrow
range are shuffled and ranked; all others are assigned map-side.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.functions import draws
from intentloom.names import LABEL, SEED, SPLIT, TEST, TEXT, TRAIN, VALIDATION
from intentloom.operators.gates import MIN_CLASS_SIZE
from intentloom.operators.sizing import SizedTable

TEST_FRACTION = 0.2
VALIDATION_FRACTION_OF_REST = 0.125
HOLDOUT_FRACTION = 0.2

# Half-width of a boundary bucket, in units of sqrt(label row count). By Hoeffding's bound, a cutoff falls outside it
# about once in 10**13 times; in that case a wider bucket is ranked and the result is still exact.
_BOUNDARY_MARGIN = 4

# Computes a holdout's size from the unassigned row count and the label count.
_HoldoutSize = Callable[[Column, Column], Column]


def split_quotas(
    messages: DataFrame,
    test: float = TEST_FRACTION,
    validation: float = VALIDATION_FRACTION_OF_REST,
    label: str = LABEL,
) -> SizedTable:
    """Compute the ``n_train``, ``n_validation``, ``n_test`` and ``n_total`` row counts for each label.

    Holds out the ``test`` fraction of all rows first, then the ``validation`` fraction of the rest, both rounded up.
    """
    holdout_sizes = {
        TEST: lambda n_rows, _: F.ceil(n_rows * _to_decimal(test)),
        VALIDATION: lambda n_rows, _: F.ceil(n_rows * _to_decimal(validation)),
    }
    return _allocate_quotas(_class_sizes(messages, (), label), holdout_sizes, (), label)


def assign_splits(
    messages: DataFrame,
    quotas: SizedTable,
    seed: int = SEED,
    key: str = TEXT,
    label: str = LABEL,
) -> DataFrame:
    """Add ``split_name`` according to ``quotas``. Messages must be clean and unique on ``key``.

    ``messages`` is scanned several times, so it should be materialized.
    """
    assigned = _assign_by_quota(
        messages, quotas, [TEST, VALIDATION], [label], key, seed
    )
    return assigned.select(*messages.columns, F.col("_side").alias(SPLIT))


def stratified_split(
    messages: DataFrame,
    test: float = TEST_FRACTION,
    validation: float = VALIDATION_FRACTION_OF_REST,
    seed: int = SEED,
    key: str = TEXT,
    label: str = LABEL,
) -> DataFrame:
    """Run :func:`split_quotas` and :func:`assign_splits` in one step."""
    return assign_splits(
        messages, split_quotas(messages, test, validation, label), seed, key, label
    )


def stratified_holdout(
    pairs: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = (),
    text: str = TEXT,
    label: str = LABEL,
) -> DataFrame:
    """Add ``side`` (train or validation) and the label's validation ``quota`` to clean, deduplicated pairs.

    Each ``by`` group holds out ``fraction`` of its rows, rounded to nearest, but at least as many as it has labels.
    Groups containing a single-row label cannot be stratified and are dropped.
    ``pairs`` is scanned several times, so it should be materialized.
    """
    classes = _class_sizes(pairs, by, label).where(F.col("_smallest") >= MIN_CLASS_SIZE)
    sizes = {
        VALIDATION: lambda n_rows, n_labels: F.greatest(
            n_labels, F.bround(n_rows * _to_decimal(fraction))
        )
    }
    assigned = _assign_by_quota(
        pairs,
        _allocate_quotas(classes, sizes, by, label),
        [VALIDATION],
        [*by, label],
        text,
        seed,
    )
    return assigned.select(
        *pairs.columns,
        F.col(f"n_{VALIDATION}").alias("quota"),
        F.col("_side").alias("side"),
    )


def _to_decimal(fraction: float) -> Column:
    """Convert ``fraction`` to a decimal literal, so floating-point error cannot round a whole-number product up."""
    if not 0 <= fraction <= 1:
        raise ConfigurationError(f"A share must lie between 0 and 1, not {fraction}")
    return F.lit(Decimal(str(fraction)))


def _class_sizes(messages: DataFrame, by: Sequence[str], label: str) -> SizedTable:
    classes = SizedTable.of(
        messages.groupBy(*by, label).agg(F.count("*").alias("n_total"))
    )
    aggregates = {
        "_unassigned": F.sum("n_total"),
        "_labels": F.count("*"),
        "_smallest": F.min("n_total"),
    }
    return classes.with_totals(aggregates, by)


def _allocate_quotas(
    classes: SizedTable,
    sizes: Mapping[str, _HoldoutSize],
    by: Sequence[str],
    label: str,
) -> SizedTable:
    """Allocate each holdout in order from the unassigned rows by largest remainder, breaking ties by lowest label."""
    train_col = f"n_{TRAIN}"
    # The product of two row counts can overflow a long, and an earlier holdout can leave zero rows to divide by.
    numerator = f"CAST({train_col} AS DECIMAL(19)) * _held"
    denominator = "greatest(_unassigned, 1)"
    share_cols = {
        "_whole": F.expr(f"{numerator} DIV {denominator}"),
        "_remainder": F.expr(f"{numerator} % {denominator}"),
    }
    gets_extra_row = F.col("_place") <= F.col("_held") - F.col("_given")
    quota = F.col("_whole") + gets_extra_row.cast("int")
    remaining_counts = {
        train_col: F.col(train_col) - quota,
        "_unassigned": F.col("_unassigned") - F.col("_held"),
    }

    quotas = classes.with_columns({train_col: F.col("n_total")})
    for name, size_fn in sizes.items():
        quotas = (
            quotas.with_columns(
                {"_held": size_fn(F.col("_unassigned"), F.col("_labels")).cast("long")}
            )
            .with_columns(share_cols)
            .with_totals({"_given": F.sum("_whole")}, by)
            .with_rank("_place", [F.desc("_remainder"), label], by)
            .with_columns({f"n_{name}": quota, **remaining_counts})
            .drop("_held", *share_cols, "_given", "_place")
        )
    return quotas.drop("_unassigned", "_labels", "_smallest")


def _assign_by_quota(
    df: DataFrame,
    quotas: SizedTable,
    holdouts: Sequence[str],
    stratum: Sequence[str],
    key: str,
    seed: int,
) -> DataFrame:
    """Add ``_side`` by filling each stratum's holdouts sequentially in draw order. Remaining rows go to train."""
    cutoffs = list(accumulate(F.col(f"n_{name}") for name in holdouts))
    bucketed = _with_range_buckets(
        df.withColumn("_draw", draws.uniform(seed, *stratum, key)),
        quotas,
        stratum,
        cutoffs,
    )

    # If a bucket spans no cutoff, all its rows belong to the same split and can share any rank in the bucket.
    spans_cutoff = reduce(
        or_,
        (
            (F.col("_before") < cutoff) & (cutoff < F.col("_through"))
            for cutoff in cutoffs
        ),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*stratum, "_before").orderBy("_draw", key)
    )
    boundary_rows = bucketed.where(spans_cutoff).withColumn(
        "_rank", F.col("_before") + rank_in_bucket
    )
    interior_rows = bucketed.where(~spans_cutoff).withColumn("_rank", F.col("_through"))

    holdout_cases = (
        F.when(F.col("_rank") <= cutoff, name)
        for name, cutoff in zip(holdouts, cutoffs)
    )
    return interior_rows.unionByName(boundary_rows).withColumn(
        "_side", F.coalesce(*holdout_cases, F.lit(TRAIN))
    )


def _with_range_buckets(
    df: DataFrame, quotas: SizedTable, stratum: Sequence[str], cutoffs: Sequence[Column]
) -> DataFrame:
    """Bucket each stratum's draws by range, with a narrow bucket around the expected position of each cutoff rank.

    Adds the stratum's quotas and its cumulative row counts at the bucket's start (``_before``) and end (``_through``).
    """
    n_total, draw = F.col("n_total"), F.col("_draw")
    margin = _BOUNDARY_MARGIN * F.sqrt(n_total)
    bounds = [
        bound / n_total
        for cutoff in cutoffs
        for bound in (cutoff - margin, cutoff + margin)
    ]
    edges = {f"_edge_{i}": bound for i, bound in enumerate(bounds)}
    edge_table = quotas.with_columns(edges)

    counts_below = [
        F.count_if(draw < F.col(edge)).alias(f"_below{edge}") for edge in edges
    ]
    edge_counts = SizedTable.of(
        edge_table.join_onto(df, stratum)
        .groupBy(*edge_table.frame.columns)
        .agg(*counts_below)
    )
    lower_counts = (
        F.when(draw >= F.col(edge), F.col(f"_below{edge}")) for edge in edges
    )
    upper_counts = (
        F.when(draw < F.col(edge), F.col(f"_below{edge}")) for edge in edges
    )
    rank_bounds = {
        "_before": F.greatest(F.lit(0), *lower_counts),
        "_through": F.least(n_total, *upper_counts),
    }
    return edge_counts.join_onto(df, stratum).withColumns(rank_bounds)
