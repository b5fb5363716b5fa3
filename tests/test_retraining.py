from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from intentloom.errors import DataQualityError
from intentloom.models.bundle import ModelBundle
from intentloom.models.features import BIAS_FEATURE
from intentloom.models.learners import GradientDescent, NaiveBayes
from intentloom.models.linear import SparseWeights
from intentloom.models.onnx_export import OnnxExport
from intentloom.models.training import Checkpoint, train_classifier
from intentloom.plans.predict import label_texts
from intentloom.plans.retrain import Retrainer, retrain_and_promote
from intentloom.plans.train import TrainingData
from intentloom.queries import batches_sql, tables, training
from intentloom.sources.inbox import Inbox, validate_batches
from intentloom.streaming.retraining import retrain_on_arrival
from intentloom.streaming.runs import StreamRun, await_all
from tests.brute_force import allocate_largest_remainder
from tests.helpers import (
    assert_rows_equal,
    delete_last_commit,
    frame,
    collect_sorted_rows,
    run_sql,
    make_shop_messages,
)

# Synthetic messages with phrasing that the initial model has not seen.
NEW_MESSAGES = [(f"reimburse invoice {number}", "refund") for number in range(100, 110)]


@pytest.fixture
def retrainer(spark, tmp_path):
    retrainer = Retrainer(spark, f"{tmp_path}/inbox", f"{tmp_path}/bundle")
    retrainer.bundle.publish(
        train_classifier(frame(spark, make_shop_messages(0, 31)), NaiveBayes()), {}
    )
    return retrainer


def _count_trained_messages(bundle):
    return sum(
        row["value"]
        for row in bundle.load_checkpoint().state.to_pylist()
        if row["feature"] == BIAS_FEATURE
    )


def _read_metrics(bundle):
    return (bundle.folder / bundle.manifest()["metrics_path"]).read_json()


def _raise_interrupted(*arguments, **keywords):
    raise InterruptedError


def test_retraining_is_noop_with_empty_inbox(retrainer):
    assert retrainer.apply_newest() is None
    assert retrainer.bundle.versions() == [0]


@pytest.mark.parametrize(
    "learner",
    [NaiveBayes(), GradientDescent(max_epochs=2)],
    ids=lambda learner: learner.name,
)
def test_retraining_learns_new_phrasing_without_forgetting(spark, retrainer, learner):
    retrainer.bundle.publish(
        train_classifier(frame(spark, make_shop_messages(0, 301)), learner), {}
    )
    retrainer.inbox.deliver(frame(spark, NEW_MESSAGES))
    receipt = retrainer.apply_newest().receipt
    assert (
        receipt["verdict"],
        receipt["validation_rows"],
        receipt["model_version"],
    ) == ("accepted", 2, 2)
    assert retrainer.bundle.manifest()["validation_macro_f1"] == 1.0
    assert label_texts(
        spark, str(retrainer.bundle.folder), ["reimburse", "where is the parcel"]
    ) == ["refund", "track"]
    assert retrainer.apply_newest() is None


@pytest.mark.parametrize(
    ("rows", "verdict", "reason"),
    [
        ([], "empty", "no valid rows"),
        ([(" ", "refund")], "empty", "no valid rows"),
        ([*NEW_MESSAGES, ("wrap it", "gift")], "unknown_label", "'gift'"),
        (
            [*NEW_MESSAGES, ("stop", "cancel"), (" stop", "cancel")],
            "small_class",
            "'cancel'",
        ),
    ],
)
def test_invalid_batch_is_quarantined_in_full(spark, retrainer, rows, verdict, reason):
    retrainer.inbox.deliver(frame(spark, rows))
    receipt = retrainer.apply_newest().receipt
    assert receipt["verdict"] == verdict and reason in receipt["reason"]
    assert_rows_equal(
        spark.read.parquet(f"{retrainer.inbox.folder}/_rejected/batch-1").drop(
            "batch_id"
        ),
        rows,
    )
    assert (retrainer.bundle.versions(), retrainer.waiting()) == ([0], [])


@pytest.mark.parametrize(
    ("owner", "step"), [(ModelBundle, "publish"), (Inbox, "mark_processed")]
)
def test_interrupted_run_applies_batch_exactly_once(
    spark, retrainer, monkeypatch, owner, step
):
    retrainer.inbox.deliver(frame(spark, NEW_MESSAGES))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, _raise_interrupted)
        retrainer.apply_newest()
    assert retrainer.inbox.receipts() == []

    retrainer.apply_newest()
    assert [receipt["model_version"] for receipt in retrainer.inbox.receipts()] == [1]
    assert _count_trained_messages(retrainer.bundle) == 31 + 8


def test_batch_is_not_reapplied_when_another_model_is_published_after_interruption(
    spark, retrainer, monkeypatch
):
    retrainer.inbox.deliver(frame(spark, NEW_MESSAGES))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Inbox, "mark_processed", _raise_interrupted)
        retrainer.apply_newest()
    retrainer.bundle.publish(retrainer.bundle.load_checkpoint(), {})
    assert retrainer.apply_newest() is None


def test_stream_applies_complete_batches_exactly_once_across_restarts(
    spark, retrainer, tmp_path
):
    def run_stream():
        run = StreamRun(f"{tmp_path}/checkpoint")
        await_all(
            retrain_on_arrival(
                spark, f"{tmp_path}/inbox", f"{tmp_path}/bundle", run, files_per_batch=1
            )
        )

    run_stream()
    retrainer.inbox.deliver(frame(spark, NEW_MESSAGES).repartition(3))
    run_stream()
    delete_last_commit(tmp_path / "checkpoint")
    retrainer.inbox.deliver(frame(spark, [("wrap it", "gift")]).coalesce(1))
    retrainer.inbox.deliver(frame(spark, make_shop_messages(50, 65)).coalesce(1))
    run_stream()

    receipts = retrainer.inbox.receipts()
    outcomes = [
        (receipt["n_pairs"], receipt["verdict"], receipt["model_version"])
        for receipt in receipts
    ]
    assert outcomes == [
        (10, "accepted", 1),
        (1, "unknown_label", 1),
        (15, "accepted", 2),
    ]
    assert _count_trained_messages(retrainer.bundle) == 31 + 8 + 12


@pytest.mark.parametrize(
    ("batch", "promoted"),
    [
        (NEW_MESSAGES, True),
        ([(text, "refund") for text, _ in make_shop_messages(0, 900)[::3]], False),
        ([("a", "gift")], False),
    ],
    ids=["helpful", "mislabelled", "no usable pair"],
)
def test_model_is_promoted_only_if_it_passes_validation(
    spark, retrainer, tmp_path, batch, promoted
):
    trial = retrain_and_promote(
        frame(spark, batch), frame(spark, make_shop_messages(40, 70)), retrainer.bundle
    )
    assert trial["promoted"] is promoted
    assert retrainer.bundle.manifest()["version"] == promoted
    (trial_path,) = (tmp_path / "bundle" / "trials").iterdir()
    predictions = spark.read.parquet(str(trial_path)).collect()
    agreement = np.mean(
        [row.live_predicted_id == row.new_predicted_id for row in predictions]
    )
    assert agreement == pytest.approx(trial["agreement"])


def test_retraining_keeps_int8_when_it_passes_validation(spark, retrainer):
    retrainer.bundle.publish(retrainer.bundle.load_checkpoint(), {}, "int8")
    retrainer.inbox.deliver(frame(spark, NEW_MESSAGES))
    retrainer.apply_newest()
    assert (
        retrainer.bundle.manifest()["version"],
        retrainer.bundle.manifest()["precision"],
    ) == (2, "int8")
    assert retrainer.bundle.load_classifier().weights.values.dtype == np.int8


def test_retraining_falls_back_to_fp32_when_int8_fails_validation(
    spark, retrainer, monkeypatch
):
    retrainer.bundle.publish(retrainer.bundle.load_checkpoint(), {}, "int8")
    retrainer.inbox.deliver(frame(spark, make_shop_messages(50, 80)))
    monkeypatch.setattr(
        SparseWeights, "quantized", lambda weights: replace(weights, scale=0.0)
    )
    retrainer.apply_newest()
    manifest = retrainer.bundle.manifest()
    assert (manifest["precision"], manifest["validation_macro_f1"]) == ("fp32", 1.0)
    assert _read_metrics(retrainer.bundle)["precisions"]["int8_agreement"] < 0.99


def test_export_runs_once_per_split_and_skips_precision_comparison(
    spark, tiny_data_dir, tmp_path, monkeypatch
):
    retrainer = Retrainer(
        spark, f"{tmp_path}/inbox", tables.create_deployed_bundle(spark, tiny_data_dir)
    )
    retrainer.inbox.deliver(
        frame(spark, [(text, "swap_size") for text, _ in NEW_MESSAGES])
    )
    calls, logits = [], OnnxExport.logits
    monkeypatch.setattr(
        OnnxExport,
        "logits",
        lambda export, text: calls.append(text) or logits(export, text),
    )
    retrainer.apply_newest()
    metrics = _read_metrics(retrainer.bundle)
    assert (
        len(calls),
        retrainer.bundle.manifest()["precision"],
        metrics["precisions_compared"],
    ) == (2, "int8", False)
    assert "fp32" not in str(metrics) and "agreement" not in str(metrics)


@pytest.mark.parametrize(
    ("stored", "missing"),
    [(["instruction"], "intent"), (["Instruction", "intent"], "instruction")],
)
def test_batch_missing_required_column_is_rejected_with_column_name(
    spark, retrainer, stored, missing
):
    batch_df = frame(spark, NEW_MESSAGES).select(*stored)
    path = str(retrainer.inbox.delivery(1))
    with pytest.raises(DataQualityError, match=missing):
        retrainer.inbox.deliver(batch_df)
    batch_df.write.parquet(path)
    row = validate_batches(spark, [path]).first()
    assert (row.n_rows, row[f"has_{missing}"], row.n_valid, row.verdict) == (
        10,
        False,
        None,
        "missing_column",
    )
    receipt = retrainer.apply_newest().receipt
    assert receipt["verdict"] == "missing_column" and missing in receipt["reason"]
    assert retrainer.bundle.versions() == [0]


def test_model_trained_on_four_million_rows_learns_from_small_batch(
    spark, data_dir, tmp_path
):
    data = TrainingData.of(
        tables.table(spark, data_dir, "split_messages"),
        tables.intent_labels(spark, data_dir),
    )
    initial_checkpoint = Checkpoint.untrained(NaiveBayes(), data.labels)
    # Simulate 1,000 copies of each message: 10 variants with distinct order numbers, each weighted by 100.
    variants_df = data.train.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(10)))
    )
    variants_df = variants_df.withColumn(
        "instruction", F.concat_ws(" ", "instruction", F.abs(F.hash("row_id", "copy")))
    )
    live_checkpoint, _ = next(
        initial_checkpoint.epochs(
            initial_checkpoint.examples(variants_df).withColumn("copies", F.lit(100))
        )
    )
    retrainer = Retrainer(spark, f"{tmp_path}/inbox", f"{tmp_path}/bundle")
    retrainer.bundle.publish(live_checkpoint, {})
    assert _count_trained_messages(retrainer.bundle) > 4_000_000

    retrainer.inbox.deliver_all(tables.table(spark, data_dir, "retrain_batches"))
    assert retrainer.apply_newest().receipt["n_pairs"] < 2_000
    assert _read_metrics(retrainer.bundle)["validation"]["accuracy"] > 0.9
    assert (
        retrainer.bundle.load_checkpoint().validate(
            initial_checkpoint.examples(data.validation)
        )["accuracy"]
        > 0.9
    )


@pytest.mark.parametrize(
    "query", [training.retrain_on_new_batch, training.retrain_deployed_export]
)
def test_retraining_on_latest_batch_improves_accuracy(spark, any_data, query):
    rows = query(spark, any_data).collect()
    latest_batch_sql = f"FROM ({batches_sql.DEDUP_BATCH_PAIRS}) WHERE batch_id = (SELECT max(batch_id) FROM retrain_batches)"
    assert sorted(row[:3] for row in rows) == collect_sorted_rows(
        run_sql(any_data, latest_batch_sql).drop_columns("n_copies")
    )
    validation_rows = [row for row in rows if row.side == "validation"]
    quotas = allocate_largest_remainder(
        Counter(row.intent for row in rows), round(len(rows) / 5)
    )
    assert Counter(row.intent for row in validation_rows) == quotas
    before, after = (
        np.mean([row.intent == row[f"predicted_{stage}"] for row in validation_rows])
        for stage in ("before", "after")
    )
    assert after > max(before, 0.9)


def test_rejected_latest_batch_returns_no_rows(spark, odd_data_dir):
    assert training.retrain_on_new_batch(spark, odd_data_dir).isEmpty()
    assert_rows_equal(
        training.gated_retrain(spark, odd_data_dir),
        [(4, 0, 0, None, None, None, False)],
    )


def test_retrain_on_arrival_reports_verdict_for_every_batch(spark, any_data):
    rows = sorted(training.retrain_on_arrival(spark, any_data).collect())
    expected = run_sql(
        any_data, f"{batches_sql.VALIDATE_RETRAIN_BATCHES} ORDER BY batch_id"
    ).to_pylist()
    version = 0
    for row, batch in zip(rows, expected, strict=True):
        accepted = batch["verdict"] == "accepted"
        version += accepted
        n_validation = (
            max(batch["n_intents"], round(batch["n_pairs"] / 5)) if accepted else None
        )
        assert (*row[:4], row.model_version) == (
            batch["batch_id"],
            batch["n_pairs"],
            batch["verdict"],
            n_validation,
            version,
        )
        assert (
            0 < row.validation_macro_f1 <= 1
            if accepted
            else row.validation_macro_f1 is None
        )


def test_promotion_decision_respects_macro_f1_tolerance(spark, data_dir):
    trial = training.gated_retrain(spark, data_dir).first()
    assert trial.n_pairs > 1000 and trial.live_macro_f1 > 0.85
    assert trial.promoted == (trial.live_macro_f1 - trial.new_macro_f1 <= 0.005)
