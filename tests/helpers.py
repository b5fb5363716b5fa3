"""Helpers for building small test tables and comparing results."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from intentloom.names import MESSAGE_SCHEMA
from intentloom.operators.labels import Labels
from intentloom.operators.sizing import local_frame
from intentloom.queries.tables import SCHEMAS, table_path
from intentloom.sources.topics import RECORD_SCHEMA

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)

# Synthetic message text for three intents.
_TEXT_BY_LABEL = {
    "cancel": "please call it off",
    "refund": "I want my money back",
    "track": "where is the parcel",
}
SHOP_LABELS = Labels(tuple(_TEXT_BY_LABEL))


def make_shop_messages(start: int, stop: int) -> list[tuple[str, str]]:
    """Generate distinct, easy-to-classify messages with labels assigned round-robin."""
    labels = (SHOP_LABELS.names[number % 3] for number in range(start, stop))
    return [
        (f"order {number}: {_TEXT_BY_LABEL[label]}", label)
        for number, label in enumerate(labels, start)
    ]


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return local_frame(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def make_messages_df(spark: SparkSession, messages: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of messages with a sequential ``row_id`` starting at 1."""
    return frame(
        spark,
        ((row_id, *row) for row_id, row in enumerate(messages, 1)),
        f"row_id long, {MESSAGE_SCHEMA}",
    )


def make_topic_record(
    offset: int,
    text: str | None,
    label: str | None,
    partition: int = 0,
    at: datetime = NOON,
) -> tuple:
    value = json.dumps({"instruction": text, "intent": label}).encode()
    return "labelled", partition, offset, label and label.encode(), value, at


def append_records(
    spark: SparkSession, topic_dir: object, records: Iterable[tuple]
) -> None:
    """Append topic records to ``topic_dir`` as a single Parquet file."""
    frame(spark, records, RECORD_SCHEMA).coalesce(1).write.parquet(
        str(topic_dir), "append"
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. The sort key excludes floats, which may have rounding errors."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(row.values() for row in table.to_pylist())


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Iterable]) -> None:
    actual = collect_sorted_rows(result_df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    actual_schema = [
        (field.name, field.type) for field in result_df.limit(0).toArrow().schema
    ]
    assert actual_schema == [(field.name, field.type) for field in expected.schema]
    assert_rows_equal(result_df, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete a stream's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commit_log in checkpoint_dir.rglob("commits"):
        last_commit = max(commit_log.glob("[0-9]*"), key=lambda entry: int(entry.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
