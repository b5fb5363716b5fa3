import json

import pytest

from intentloom.errors import DataQualityError, VerificationError
from intentloom.models.bundle import ModelBundle
from intentloom.models.learners import GradientDescent, NaiveBayes
from intentloom.models.scoring import evaluate
from intentloom.models.training import Checkpoint, train_classifier
from intentloom.plans import train
from intentloom.plans.train import TrainingData
from intentloom.queries import corpus_sql, training
from intentloom.queries.tables import table
from tests.brute_force import clean_rows, macro_f1, compute_split_sizes
from tests.helpers import (
    frame,
    collect_sorted_rows,
    run_sql,
    make_shop_messages,
    read_table_rows,
)


def _read_valid_rows(data_dir, split):
    rows = clean_rows(read_table_rows(data_dir, "split_messages"))
    train_intents = {row["intent"] for row in rows if row["split_name"] == "train"}
    valid_rows = (
        row
        for row in rows
        if row["split_name"] == split and row["intent"] in train_intents
    )
    return sorted((row["row_id"], row["intent"]) for row in valid_rows)


def _compute_accuracy(rows, column="predicted"):
    return sum(row.intent == row[column] for row in rows) / len(rows)


def _make_shop_splits_df(spark, test_rows):
    splits = {
        "train": make_shop_messages(0, 30),
        "validation": make_shop_messages(30, 39),
        "test": test_rows,
    }
    rows = [(*row, name) for name, split_rows in splits.items() for row in split_rows]
    return frame(spark, rows, "instruction string, intent string, split_name string")


def test_trained_classifier_is_accurate_on_validation_split(spark, any_data):
    rows = training.train_intent_classifier(spark, any_data).collect()
    assert sorted(row[:2] for row in rows) == _read_valid_rows(any_data, "validation")
    assert _compute_accuracy(rows) > 0.9


def test_reloaded_model_predicts_same_labels(spark, any_data):
    rows = training.publish_and_reload_model(spark, any_data).collect()
    assert sorted(row[:2] for row in rows) == _read_valid_rows(any_data, "validation")
    assert all(
        row.agrees and row.predicted_trained == row.predicted_reloaded for row in rows
    )
    assert _compute_accuracy(rows, "predicted_reloaded") > 0.9


def test_training_stops_at_first_epoch_without_improvement(spark, any_data):
    history = sorted(training.train_with_early_stopping(spark, any_data).collect())
    improved = [True] + [
        curr.macro_f1 > prev.macro_f1 + 1e-6 for prev, curr in zip(history, history[1:])
    ]
    (best_row,) = (row for row in history if row.kept)
    assert [row.improved for row in history] == improved
    assert all(improved[:-1]) and (len(history) == 5 or not improved[-1])
    assert best_row.epoch == sum(improved) and best_row.accuracy > 0.9
    assert 0 < history[-1].train_loss < history[0].train_loss


def test_selects_fastest_candidate_within_macro_f1_tolerance(spark, any_data):
    rows = sorted(training.compare_trained_candidates(spark, any_data).collect())
    sizes = tuple(
        len(_read_valid_rows(any_data, split)) for split in ("train", "validation")
    )
    eligible_rows = [
        row
        for row in rows
        if row.macro_f1 >= max(other.macro_f1 for other in rows) - 0.005
    ]
    assert [(row.candidate_no, row.n_train, row.n_validation) for row in rows] == [
        (i, *sizes) for i in (1, 2, 3)
    ]
    assert all(
        min(row.model_size_mb, row.training_seconds, row.latency_ms) > 0 for row in rows
    )
    assert [row for row in rows if row.is_winner] == [
        min(eligible_rows, key=lambda row: row.latency_ms)
    ]


def test_selected_model_is_published_with_metrics_and_reports(
    spark, any_data, tmp_path, caplog
):
    published = train.train_select_publish(
        table(spark, any_data, "split_messages"), str(tmp_path)
    )
    rows = published.test_predictions.collect()
    manifest = published.manifest
    assert sorted(row[:2] for row in rows) == _read_valid_rows(any_data, "test")
    assert _compute_accuracy(rows) > 0.9
    assert "Splits have incomplete rows" in caplog.text

    metrics = json.loads((tmp_path / manifest["metrics_path"]).read_text())
    test_report = json.loads(
        (tmp_path / manifest["metrics_path"]).with_name("test_metrics.json").read_text()
    )
    assert [
        entry["model_name"] for entry in metrics["candidates"] if entry["is_winner"]
    ] == [manifest["model_name"]]
    assert (
        metrics["precisions"]["fp32_agreement"],
        metrics["precisions"]["decision"],
    ) == (1.0, manifest["precision"])
    assert test_report["test_metrics"]["macro_f1"] == pytest.approx(
        macro_f1([(r.intent, r.predicted) for r in rows])
    )
    n_labels = len(ModelBundle(spark, str(tmp_path)).load_labels())
    assert spark.read.parquet(
        f"{tmp_path}/{manifest['candidates_path']}/class_reports"
    ).count() == 3 * (n_labels + 3)
    assert (
        spark.read.parquet(
            f"{tmp_path}/{manifest['candidates_path']}/confusion_matrices"
        ).count()
        == 3 * n_labels**2
    )


def test_single_selected_model_scores_entire_test_split(spark, learnable_data_dir):
    rows = training.train_select_publish(spark, learnable_data_dir).collect()
    assert sorted(row[:2] for row in rows) == _read_valid_rows(
        learnable_data_dir, "test"
    )
    assert len({row.model_name for row in rows}) == 1 and _compute_accuracy(rows) > 0.9


def test_test_split_does_not_leak_into_training(spark, tmp_path):
    bundle = ModelBundle(spark, str(tmp_path))
    for test_rows in (
        make_shop_messages(40, 49),
        [("something else entirely", "track"), ("new", "unheard_of")],
    ):
        train.train_and_publish(
            TrainingData.of(_make_shop_splits_df(spark, test_rows)),
            NaiveBayes(),
            bundle,
        )
    assert bundle.load_checkpoint(0).state.equals(bundle.load_checkpoint(1).state)


def test_strict_validation_rejects_mismatched_label_sets(spark):
    TrainingData.validated(
        _make_shop_splits_df(spark, make_shop_messages(40, 49)), strict=True
    )
    with pytest.raises(DataQualityError, match="'test'"):
        TrainingData.validated(
            _make_shop_splits_df(spark, make_shop_messages(40, 42)), strict=True
        )


def test_verify_checkpoint_raises_on_score_mismatch(spark, tmp_path):
    data = TrainingData.of(_make_shop_splits_df(spark, []))
    initial_checkpoint = Checkpoint.untrained(NaiveBayes(), data.labels)
    fit = train.train_with_early_stopping(
        data, initial_checkpoint, ModelBundle(spark, tmp_path)
    )
    with pytest.raises(VerificationError):
        train.verify_checkpoint(
            data, fit, Checkpoint.untrained(GradientDescent(), data.labels).classifier
        )


def test_trains_classifier_end_to_end_from_raw_corpus(spark, any_data):
    rows = training.corpus_to_classifier(spark, any_data).collect()
    conflict_free_sql = f"FROM ({corpus_sql.DEDUP_FIRST_TEXT}) ANTI JOIN ({corpus_sql.LABEL_CONFLICTS}) USING (instruction)"
    assert sorted(row[:2] for row in rows) == collect_sorted_rows(
        run_sql(any_data, f"SELECT row_id, intent {conflict_free_sql}")
    )
    split_assignments = [(row.intent, row.split_name) for row in rows if row.split_name]
    assert sorted(split_assignments) == sorted(
        compute_split_sizes(intent for intent, _ in split_assignments).elements()
    )
    assert all(
        (row.predicted is not None) == (row.split_name == "test") for row in rows
    )
    assert _compute_accuracy([row for row in rows if row.predicted]) > 0.85


def test_accuracy_is_robust_to_twenty_million_duplicates_of_one_text(
    spark, data_dir, tmp_path
):
    splits_df = table(spark, data_dir, "split_messages")
    duplicates_df = spark.range(20_000_000).selectExpr(
        "id", "'train'", "'hello, about my order'", "'locate_parcel'"
    )
    accuracies = []
    for name, df in {
        "plain": splits_df,
        "flooded": splits_df.union(duplicates_df),
    }.items():
        data = TrainingData.of(df)
        initial_checkpoint = Checkpoint.untrained(GradientDescent(), data.labels)
        fit = train.train_with_early_stopping(
            data, initial_checkpoint, ModelBundle(spark, tmp_path / name)
        )
        accuracies.append(fit.metrics["accuracy"])
    assert accuracies[1] > accuracies[0] - 0.02


@pytest.mark.parametrize(
    ("learner", "n_junk"),
    [(NaiveBayes(), 5_000), (GradientDescent(max_epochs=2), 2_100)],
)
def test_training_tolerates_thousands_of_junk_labels(spark, data_dir, learner, n_junk):
    junk_df = spark.range(n_junk).selectExpr(
        "id", "'train'", "concat('my order ', id)", "concat('junk ', id)"
    )
    data = TrainingData.of(table(spark, data_dir, "split_messages").union(junk_df))
    assert (
        evaluate(
            data.validation,
            train_classifier(data.train, learner, data.labels).classifier,
        )["accuracy"]
        > 0.9
    )
