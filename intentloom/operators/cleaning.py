"""Trimming, filtering and deduplication of messages. Texts are always compared by exact match."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.functions.text import has_text, strip
from intentloom.names import LABEL, ROW_ID, TEXT
from intentloom.operators.findings import require_rows


def is_complete(columns: Sequence[str] = (TEXT, LABEL)) -> Column:
    """Return a predicate that is true when none of ``columns`` is null or blank."""
    return reduce(and_, map(has_text, columns))


def strip_columns(
    messages: DataFrame, columns: Sequence[str] = (TEXT, LABEL)
) -> DataFrame:
    """Trim surrounding whitespace. Case, punctuation and typos are preserved, as they also occur at inference time."""
    return messages.withColumns({name: strip(name) for name in columns})


def drop_invalid(
    messages: DataFrame,
    columns: Sequence[str] = (TEXT, LABEL),
    allow_empty: bool = True,
) -> DataFrame:
    """Trim ``columns`` and drop rows where any is null or blank. Fail on an empty result unless ``allow_empty``."""
    valid = strip_columns(messages.where(is_complete(columns)), columns)
    return (
        valid
        if allow_empty
        else require_rows(valid, "No valid rows are left after cleaning")
    )


def nullify_invalid(
    messages: DataFrame, columns: Sequence[str] = (TEXT, LABEL)
) -> DataFrame:
    """Like :func:`drop_invalid`, but null out ``columns`` in invalid rows so one pass can count valid and invalid."""
    is_valid = is_complete(columns)
    return messages.withColumns(
        {name: F.when(is_valid, strip(name)) for name in columns}
    )


def dedup_text(
    messages: DataFrame, order_by: str = ROW_ID, text: str = TEXT
) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest ``order_by``.

    Uses an aggregation rather than a window so that duplicates of a frequent text are combined before the shuffle.
    """
    other_columns = [name for name in messages.columns if name not in (text, order_by)]
    deduplicated = messages.groupBy(text).agg(
        F.min(order_by).alias(order_by),
        *(F.min_by(name, order_by).alias(name) for name in other_columns)
    )
    return deduplicated.select(*messages.columns)


def dedup_pairs(
    messages: DataFrame, by: Sequence[str] = (), text: str = TEXT, label: str = LABEL
) -> DataFrame:
    """Return distinct (text, label) pairs with ``n_copies``. A text with multiple labels keeps one row per label."""
    return messages.groupBy(*by, text, label).agg(F.count("*").alias("n_copies"))
