"""Helpers for logging data quality findings or failing a job on them."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from intentloom.errors import DataQualityError
from intentloom.workspace import make_unique_path

logger = logging.getLogger(__name__)

_MAX_LISTED_ROWS = 20


def format_findings(findings: DataFrame) -> str | None:
    """Format findings as one line, or return None if empty. If truncated, write all to Parquet and include the path."""
    rows = findings.limit(_MAX_LISTED_ROWS + 1).collect()
    summary = "; ".join(
        sorted(", ".join(map(repr, row)) for row in rows[:_MAX_LISTED_ROWS])
    )
    if len(rows) > _MAX_LISTED_ROWS:
        path = make_unique_path(findings.sparkSession, "findings")
        findings.write.parquet(path)
        summary += f"; and more, all stored in {path}"
    return f"({', '.join(findings.columns)}): {summary}" if rows else None


def report(findings: DataFrame, title: str) -> None:
    """Log a warning if there are findings."""
    if summary := format_findings(findings):
        logger.warning("%s %s", title, summary)


def require_no_violations(violations: DataFrame, title: str) -> None:
    """Raise :class:`DataQualityError` if there are violations."""
    if summary := format_findings(violations):
        raise DataQualityError(f"{title} {summary}")


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The input"
) -> None:
    """Raise :class:`DataQualityError` if ``df`` is missing any of ``columns`` (case-sensitive)."""
    if missing := [name for name in columns if name not in df.columns]:
        raise DataQualityError(f"{source} lacks the columns {missing}")


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`DataQualityError` if it is empty."""
    if df.isEmpty():
        raise DataQualityError(message)
    return df
