import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError, VerificationError
from intentloom.operators.records import decode_records, encode_labeled, with_payload
from intentloom.plans import ingest
from intentloom.queries import topics
from intentloom.queries.tables import new_lakehouse_table
from intentloom.sources.lakehouse import LakehouseTable
from intentloom.sources.topics import (
    RECORD_SCHEMA,
    FolderBroker,
    KafkaBroker,
    open_broker,
)
from tests.brute_force import parse_payload
from tests.helpers import (
    NOON,
    append_records,
    assert_rows_equal,
    frame,
    make_topic_record,
    read_table_rows,
)

NULLABLE_TEXT = st.none() | st.text()


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(NULLABLE_TEXT, NULLABLE_TEXT), min_size=40, max_size=40))
def test_encode_decode_round_trip(spark, messages):
    records_df = encode_labeled(frame(spark, messages)).withColumn(
        "record_ts", F.lit(NOON)
    )
    assert_rows_equal(
        decode_records(records_df),
        [(label, text, label, NOON) for text, label in messages],
    )


def test_malformed_payload_parsing_matches_reference_json_parser(spark):
    # A synthetic payload, corrupted at every position in several ways.
    valid_payload = '{"instruction":"é b","intent":"c"}'
    insertions = [
        "",
        " ",
        '"',
        "\\",
        '\\"',
        "\t",
        "\n",
        "\x7f",
        "}",
        "]",
        ",",
        '","x":"',
    ]
    payloads = {
        (valid_payload[:pos] + insertion + valid_payload[pos + n_deleted :]).encode()
        for pos in range(len(valid_payload) + 1)
        for insertion in insertions
        for n_deleted in (0, 1, len(valid_payload))
    }
    parsed_df = with_payload(frame(spark, zip(payloads), "record_value binary"))
    assert_rows_equal(
        parsed_df, [(payload, *parse_payload(payload).values()) for payload in payloads]
    )


def test_topic_round_trip_preserves_edge_case_messages(spark, odd_data_dir):
    sent_rows = [
        row
        for row in read_table_rows(odd_data_dir, "split_messages")
        if row["split_name"] == "test"
    ]
    ingested_df = topics.topic_round_trip(spark, odd_data_dir).withColumn(
        "kafka_timestamp", F.isnotnull("kafka_timestamp")
    )
    assert_rows_equal(
        ingested_df,
        [(row["intent"], row["instruction"], row["intent"], True) for row in sent_rows],
    )


def test_publish_and_ingest_raises_on_record_count_mismatch(spark, tmp_path):
    messages_df = frame(spark, [("hello", "a")])
    broker = FolderBroker(str(tmp_path))
    ingest.publish_labeled(messages_df, broker, "labelled")
    with pytest.raises(VerificationError, match="1 messages were sent, 2 published"):
        ingest.publish_and_ingest(
            messages_df, broker, "labelled", new_lakehouse_table(spark)
        )


def test_incremental_ingest_loads_new_offsets_exactly_once(spark, tmp_path):
    broker = FolderBroker(f"{tmp_path}/topics", partitions=2)
    table = new_lakehouse_table(spark)
    for texts in ("abcde", "", "fgh"):
        ingest.publish_labeled(
            frame(spark, zip(texts, texts)).repartition(3), broker, "labelled"
        )
        ingest.ingest_new_records(
            spark, broker, "labelled", table, f"{tmp_path}/progress"
        )
    assert_rows_equal(
        table.scan(spark).select("instruction", "run_no"),
        zip("abcdefgh", [1] * 5 + [3] * 3),
    )


@pytest.mark.parametrize("landed_before_the_stop", ["record_offset = 9", "true"])
def test_interrupted_ingest_resumes_without_duplicates(
    spark, tmp_path, monkeypatch, landed_before_the_stop
):
    broker = FolderBroker(f"{tmp_path}/topic")
    table = new_lakehouse_table(spark)
    progress_dir = f"{tmp_path}/progress"
    append_records(
        spark,
        broker.path,
        [make_topic_record(offset, "same", "a") for offset in (3, 4, 9)],
    )
    original_append = LakehouseTable.append

    def append_then_fail(self, df, partition_by):
        original_append(self, df.where(landed_before_the_stop), partition_by)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LakehouseTable, "append", append_then_fail)
        ingest.ingest_new_records(spark, broker, "labelled", table, progress_dir)
    append_records(
        spark,
        broker.path,
        [
            make_topic_record(12, "same", "a"),
            make_topic_record(0, "same", "a", partition=1),
        ],
    )

    assert (
        ingest.ingest_new_records(
            spark, broker, "labelled", table, progress_dir, end={0: 4, 1: 0}
        )
        == 1
    )
    assert (
        ingest.ingest_new_records(spark, broker, "labelled", table, progress_dir) == 2
    )
    offsets_df = table.scan(spark).select("partition_no", "record_offset", "run_no")
    assert_rows_equal(
        offsets_df, [(0, 3, 1), (0, 4, 1), (0, 9, 1), (0, 12, 2), (1, 0, 2)]
    )


def test_append_ignores_task_output_from_killed_job(spark):
    table = new_lakehouse_table(spark)
    table.append(frame(spark, [("first", "a")]))
    # Simulate output left by an application killed after task commit but before job commit.
    orphaned_task_dir = f"{table.namespace_location}/commands/_temporary/0/task_202503031200_0001_m_000000"
    frame(spark, [("killed", "a")]).write.parquet(orphaned_task_dir)
    table.append(frame(spark, [("repeated", "a")]))
    assert_rows_equal(table.scan(spark), [("first", "a"), ("repeated", "a")])


def test_table_name_rejects_sql_injection():
    with pytest.raises(ConfigurationError):
        LakehouseTable("lake.commands; DROP TABLE other")


def test_kafka_offset_range_includes_every_partition():
    # Dummy address; no connection is made.
    broker = open_broker(
        "kafka://broker.invalid:9092", {"partitions": "3", "minPartitions": "64"}
    )
    options = broker.reader_options("labelled", start={1: 40}, end={1: 50})
    assert json.loads(options.pop("startingOffsets")) == {
        "labelled": {"0": -2, "1": 40, "2": -2}
    }
    assert json.loads(options.pop("endingOffsets")) == {
        "labelled": {"0": -1, "1": 50, "2": -1}
    }
    assert (
        options.items()
        >= {
            "kafka.bootstrap.servers": "broker.invalid:9092",
            "minPartitions": "64",
        }.items()
    )
    assert broker.reader_options("labelled") == {
        **options,
        "startingOffsets": "earliest",
    }


def test_incremental_kafka_ingest_requires_partition_count(spark, tmp_path):
    # Dummy address; no connection is made.
    broker = open_broker("kafka://broker.invalid:9092")
    with pytest.raises(ConfigurationError, match="partitions=N"):
        ingest.ingest_new_records(
            spark, broker, "labelled", new_lakehouse_table(spark), str(tmp_path)
        )


def test_kafka_rows_convert_to_records_and_back(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = KafkaBroker.as_records(
        frame(spark, [(b"k", b"v", "labelled", 2, 7, NOON)], kafka_schema)
    )
    assert records_df.dtypes == frame(spark, [], RECORD_SCHEMA).dtypes
    assert_rows_equal(records_df, [("labelled", 2, 7, b"k", b"v", NOON)])
    assert KafkaBroker.as_kafka_rows(records_df).first().asDict() == {
        "key": b"k",
        "value": b"v",
    }
