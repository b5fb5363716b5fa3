"""Deterministic pseudo-random values derived from row content.

Unlike ``rand()``, they do not depend on row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def seeded_hash(seed: int, *values: Column | str) -> Column:
    """Return a seeded 64-bit hash of ``values``."""
    return F.xxhash64(F.lit(seed), *values)


def uniform(seed: int, *values: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(seeded_hash(seed, *values), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )


def seeded_randint(bound: Column | int, seed: int, *values: Column | str) -> Column:
    """Return a pseudo-random integer in ``[0, bound)``."""
    return F.pmod(seeded_hash(seed, *values), bound)
