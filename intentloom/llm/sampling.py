"""Bounded sampling for fitting indexes and rules."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from intentloom.functions.draws import uniform

_SEED = 7


def sample_by_id(df: DataFrame, n_rows: int, expected_size: float) -> DataFrame:
    """Sample about ``expected_size`` of the ``n_rows`` rows by ``id``, or all rows if ``n_rows <= expected_size``."""
    return df.where(uniform(_SEED, "id") * n_rows < expected_size)


def bounded_sample(df: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Sample at most ``size`` of the ``n_rows`` rows in random order. The result is independent of partitioning."""
    return (
        sample_by_id(df, n_rows, size + 6 * math.sqrt(size))
        .orderBy(uniform(_SEED, "id"), "id")
        .limit(size)
    )


def iter_random_blocks(
    df: DataFrame, n_rows: int, initial_size: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield disjoint random blocks that together cover all rows.

    Block sizes double from slightly above ``initial_size`` up to about ``max_size``. The rows selected by
    :func:`bounded_sample` come last.
    """
    position = uniform(_SEED, "id") * n_rows
    end = n_rows + 1
    size = max(initial_size + 6 * math.sqrt(initial_size), 1)
    while end > 0:
        size = min(size, max_size)
        yield df.where((position >= end - size) & (position < end))
        end, size = end - size, 2 * size
