"""Column expressions for arrays of logits."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_logits(logits: Column | str, n_classes: int) -> Column:
    """Check whether ``logits`` contains exactly ``n_classes`` values, all finite. Never returns null."""
    # array_contains returns null if the array has a null but no NaN, so this one check rejects both.
    no_nan_or_null = ~F.array_contains(logits, math.nan)
    all_finite = (F.array_min(logits) > -math.inf) & (F.array_max(logits) < math.inf)
    return F.coalesce(
        (F.size(logits) == n_classes) & no_nan_or_null & all_finite, F.lit(False)
    )


def argmax(logits: Column | str) -> Column:
    """Return the zero-based index of the largest logit, taking the first on ties."""
    return F.array_position(logits, F.array_max(logits)) - 1


def predicted_id(logits: Column | str, n_classes: int) -> Column:
    """Return the predicted label id, or null if ``logits`` is invalid."""
    return F.when(is_valid_logits(logits, n_classes), argmax(logits))


def max_abs_difference(left: Column | str, right: Column | str) -> Column:
    """Return the maximum element-wise absolute difference, in double precision."""
    return F.array_max(
        F.zip_with(left, right, lambda a, b: F.abs(a.cast("double") - b.cast("double")))
    )
