"""Expressions for nested literals and large IN lists."""

import json
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single expression that Catalyst constant-folds, instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_in_set(column: str, values: Collection[str]) -> Column:
    """Check whether ``column`` (a SQL identifier) is in ``values``; null for null input. Spark uses a hash set."""
    # A single SQL IN list needs only one JVM call, and hex literals need no escaping.
    in_list = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(
        f"{column} IN ({in_list})" if values else f"nvl2({column}, false, NULL)"
    )
