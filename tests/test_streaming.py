"""Test streaming queries across restarts that replay the last micro-batch and process new input."""

import os
import random
import time
from datetime import date, timedelta
from pathlib import Path

import pytest

from intentloom.operators.records import cast_records_to_text
from intentloom.plans.ingest import ingest_topic
from intentloom.queries.tables import create_deployed_bundle, new_lakehouse_table
from intentloom.sources.datasets import stream_messages
from intentloom.sources.topics import FolderBroker
from intentloom.streaming import monitors, relays
from intentloom.streaming.runs import StreamRun, await_all
from tests.brute_force import UnbatchedScorer
from tests.helpers import (
    NOON,
    append_records,
    assert_rows_equal,
    delete_last_commit,
    frame,
    make_topic_record,
)

INITIAL_RECORDS = [
    make_topic_record(1, "stop it", "a"),
    make_topic_record(2, " stop it", "a"),
    make_topic_record(3, "go on", "a"),
    make_topic_record(4, None, "a"),
]
LATE_RECORDS = [
    make_topic_record(5, "stop it", "b", at=NOON - timedelta(days=400)),
    make_topic_record(6, "go on", "a"),
]
FINAL_RECORDS = [make_topic_record(7, "stop it", "a", at=NOON + timedelta(hours=11))]
ALL_TEXTS = ["stop it", " stop it", "go on", None, "stop it", "go on", "stop it"]


@pytest.fixture
def broker(tmp_path):
    return FolderBroker(f"{tmp_path}/topic", files_per_batch=1)


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def interrupted(spark, broker, run):
    def run_with_replay(start_query):
        append_records(spark, broker.path, INITIAL_RECORDS)
        await_all(start_query())
        delete_last_commit(Path(run.checkpoint))
        append_records(spark, broker.path, LATE_RECORDS)
        append_records(spark, broker.path, FINAL_RECORDS)
        await_all(start_query())

    return run_with_replay


def test_producer_publishes_each_file_exactly_once(spark, tmp_path, broker, run):
    for texts in (["one", None], ["two"]):
        frame(spark, [(text, "secret") for text in texts]).write.parquet(
            f"{tmp_path}/arriving", "append"
        )
        await_all(
            relays.publish_unlabeled(
                stream_messages(spark, f"{tmp_path}/arriving"), broker, "plain", run
            )
        )
        delete_last_commit(Path(run.checkpoint))
    values = ['{"instruction":"one"}', "{}", '{"instruction":"two"}']
    assert_rows_equal(
        cast_records_to_text(broker.read(spark, "plain")),
        [("plain", "unknown_intent", v) for v in values],
    )


def test_producer_publishes_file_with_old_modification_time(
    spark, tmp_path, broker, run
):
    input_dir = tmp_path / "arriving"
    for text, age in (
        ("fresh", timedelta()),
        ("from the archive", timedelta(days=400)),
    ):
        frame(spark, [(text, "a")]).write.parquet(
            str(input_dir / text.replace(" ", "-"))
        )
        for file in (input_dir / text.replace(" ", "-")).iterdir():
            os.utime(file, (0, time.time() - age.total_seconds()))
        await_all(
            relays.publish_unlabeled(
                stream_messages(spark, str(input_dir)), broker, "plain", run
            )
        )
    assert broker.read(spark, "plain").count() == 2


def test_stream_ingests_records_exactly_once_alongside_batch_loads(
    spark, tmp_path, broker, run, interrupted
):
    table = new_lakehouse_table(spark)
    archive = FolderBroker(f"{tmp_path}/archive")
    append_records(spark, archive.path, [make_topic_record(0, "backfill", "a")])
    ingest_topic(spark, archive, "labelled", table)
    interrupted(lambda: relays.ingest_stream(spark, broker, "labelled", table, run))
    ingest_topic(spark, archive, "labelled", table)
    assert_rows_equal(
        table.scan(spark).select("instruction"),
        zip([*ALL_TEXTS, "backfill", "backfill"]),
    )


def test_stream_classifies_exactly_once_and_continues_after_rejected_records(
    spark, tmp_path, tiny_data_dir, broker, run, interrupted
):
    bundle = create_deployed_bundle(spark, tiny_data_dir)
    scorer = UnbatchedScorer(tiny_data_dir, "int8")
    interrupted(
        lambda: relays.classify_stream(
            spark, broker, "labelled", bundle, f"{tmp_path}/out", run
        )
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/out").select(
        "record_offset", "predicted", "rejected"
    )
    assert_rows_equal(
        predictions_df,
        [
            (offset, scorer.label(text), text is None)
            for offset, text in enumerate(ALL_TEXTS, 1)
        ],
    )


def test_late_records_are_counted_once_by_utc_date(
    spark, tmp_path, broker, run, interrupted
):
    auckland_spark = spark.newSession()
    auckland_spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    interrupted(
        lambda: monitors.count_intents(
            broker.read_stream(auckland_spark, "labelled"), f"{tmp_path}/out", run
        )
    )
    expected = [(date(2025, 3, 3), "a", 5), (date(2024, 1, 28), "b", 1)]
    assert_rows_equal(monitors.read_intent_counts(spark, f"{tmp_path}/out"), expected)


def test_deduplication_emits_each_pair_once(spark, tmp_path, broker, run, interrupted):
    interrupted(
        lambda: monitors.deduplicate_pairs(
            broker.read_stream(spark, "labelled"), f"{tmp_path}/out", run
        )
    )
    assert_rows_equal(
        monitors.read_pairs(spark, f"{tmp_path}/out"),
        [("stop it", "a"), ("stop it", "b"), ("go on", "a")],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_state_does_not_store_message_text(spark, tmp_path, broker, run):
    # A synthetic 1 MB text that compresses poorly, plus two pairs that collide when concatenated.
    pairs = [
        (random.Random(0).randbytes(500_000).hex(), "a"),
        ("b:c", "a"),
        ("c", "a:b"),
    ]
    append_records(
        spark,
        broker.path,
        [make_topic_record(offset, *pair) for offset, pair in enumerate(pairs * 2)],
    )
    await_all(
        monitors.deduplicate_pairs(
            broker.read_stream(spark, "labelled"), f"{tmp_path}/out", run
        )
    )
    assert_rows_equal(monitors.read_pairs(spark, f"{tmp_path}/out"), pairs)
    assert (
        sum(
            file.stat().st_size
            for file in Path(run.checkpoint, "state").rglob("*")
            if file.is_file()
        )
        < 250_000
    )


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, tmp_path, broker, run):
    append_records(
        spark,
        broker.path,
        [make_topic_record(offset, "stop it", "a") for offset in range(3_000)],
    )
    query = monitors.deduplicate_pairs(
        broker.read_stream(spark, "labelled"), f"{tmp_path}/out", run
    )
    await_all(query)
    assert_rows_equal(monitors.read_pairs(spark, f"{tmp_path}/out"), [("stop it", "a")])
    assert (
        sum(
            progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
            for progress in query.recentProgress
        )
        < 10
    )


def test_label_conflict_count_includes_earlier_and_later_records(
    spark, tmp_path, broker, run, interrupted
):
    interrupted(
        lambda: monitors.monitor_label_conflicts(
            broker.read_stream(spark, "labelled"), f"{tmp_path}/out", run
        )
    )
    assert_rows_equal(
        monitors.read_conflicts(spark, f"{tmp_path}/out"), [("stop it", 2, 4)]
    )


def test_running_stream_updates_conflicts_with_single_topic_read(
    spark, tmp_path, broker
):
    append_records(spark, broker.path, INITIAL_RECORDS)
    run = StreamRun(f"{tmp_path}/checkpoint", every="100 milliseconds")
    query = monitors.monitor_label_conflicts(
        broker.read_stream(spark, "labelled"), f"{tmp_path}/out", run
    )
    try:
        append_records(spark, broker.path, LATE_RECORDS)
        query.processAllAvailable()
        assert_rows_equal(
            monitors.read_conflicts(spark, f"{tmp_path}/out"), [("stop it", 2, 3)]
        )
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            INITIAL_RECORDS + LATE_RECORDS
        )
    finally:
        query.stop()
