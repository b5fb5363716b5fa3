import re

import pytest
from pyspark.sql import functions as F

from intentloom.errors import DataQualityError, SizeLimitError
from intentloom.operators.findings import format_findings, require_no_violations
from intentloom.operators.labels import (
    Labels,
    decode_labels,
    encode_labels,
    label_vocabulary,
)
from intentloom.operators.sizing import MAX_HOT_KEYS, SizedTable, collect_at_most
from intentloom.workspace import materialize
from tests.helpers import assert_rows_equal, frame, get_physical_plan


def test_table_size_is_measured_in_bytes_not_rows(spark):
    assert SizedTable.of(spark.range(40)).small
    assert not SizedTable.of(
        spark.range(40).select(F.array(F.repeat(F.lit("x"), 2**20)))
    ).small


def test_ranks_and_totals(spark, either_route):
    table = SizedTable.of(spark.range(300).withColumn("group", F.col("id") % 2))
    result = (
        table.with_rank("overall", [F.desc("id")])
        .with_rank("within", ["id"], ["group"])
        .with_totals({"n": F.count("*")})
        .with_totals({"highest": F.max("id")}, ["group"])
    )
    expected = [(i, 300 - i, i // 2 + 1, 300, 298 + i % 2) for i in range(300)]
    assert_rows_equal(
        result.frame.select("id", "overall", "within", "n", "highest"), expected
    )


def test_left_join_preserves_hot_cold_unmatched_and_null_keys(spark, either_route):
    keys = [*[0] * 3000, *range(MAX_HOT_KEYS + 500), -1, None]
    table = SizedTable.of(
        spark.range(MAX_HOT_KEYS + 500).selectExpr("id AS key", "id * 2 AS twice")
    )
    joined_df = table.join_onto(frame(spark, zip(keys), "key long"), ["key"], "left")
    assert_rows_equal(
        joined_df, [(key, None if key in (-1, None) else 2 * key) for key in keys]
    )


def test_large_lookup_join_broadcasts_only_hot_key_hashes(spark):
    messages_df = frame(spark, [("a pasted thread " * 1000, "a")] * 5)
    joined_df = SizedTable(messages_df.limit(1), small=False).join_onto(
        messages_df.drop("intent"), ["instruction"]
    )
    assert set(
        re.findall(
            r"BroadcastExchange.*\n.*?(_hot|instruction)", get_physical_plan(joined_df)
        )
    ) == {"_hot"}


def test_label_lookup_is_hash_based_and_handles_special_characters(spark):
    labels = Labels(("it's \\ ${odd}", *(f"intent {i}" for i in range(20))))
    messages_df = materialize(
        frame(
            spark,
            [("a", labels.names[0]), ("b", "intent 19"), ("c", "new"), ("d", None)],
        )
    )
    encoded_df = labels.encode(messages_df).select("label_id", labels.knows())
    assert_rows_equal(encoded_df, [(0, True), (20, True), (None, False), (None, None)])
    assert "INSET" in get_physical_plan(
        encoded_df
    ) and "BroadcastHashJoin" in get_physical_plan(encoded_df)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError, match="More than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_long_findings_list_is_written_to_parquet_in_full(spark):
    assert format_findings(spark.range(0)) is None
    assert (
        spark.read.parquet(format_findings(spark.range(100)).rpartition(" ")[2]).count()
        == 100
    )
    with pytest.raises(DataQualityError, match=r"Broken \(id\): 0; 1"):
        require_no_violations(spark.range(2), "Broken")


def test_label_encoding_round_trips(spark, either_route):
    messages_df = frame(
        spark, [("one", "b"), ("two", "a"), ("three", "B"), ("four", "new")]
    )
    vocabulary = label_vocabulary(messages_df.where("intent != 'new'"))
    encoded_df = encode_labels(messages_df, vocabulary).drop("intent")
    expected = [
        ("one", 2, "b"),
        ("two", 1, "a"),
        ("three", 0, "B"),
        ("four", None, None),
    ]
    assert_rows_equal(decode_labels(encoded_df, vocabulary), expected)


def test_labels_round_trip_through_json_and_reject_id_gaps(spark):
    labels = Labels(tuple(f"intent {i}" for i in range(12)))
    assert Labels.from_json(labels.to_json()) == labels
    assert labels.to_json()["label2id"]["intent 11"] == 11
    ids_df = frame(spark, zip([-1, 0, 12, 2**40, None]), "id long")
    assert [row[0] for row in ids_df.select(labels.name_of(F.col("id"))).collect()] == [
        None,
        "intent 0",
        None,
        None,
        None,
    ]
    with pytest.raises(DataQualityError):
        Labels.from_json({"id2label": {"0": "a", "2": "b"}})
