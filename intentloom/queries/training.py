"""Queries that train, publish and retrain classifiers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.models.bundle import ModelBundle
from intentloom.models.learners import GradientDescent, NaiveBayes
from intentloom.models.scoring import evaluate, predict
from intentloom.models.training import HISTORY_SCHEMA, Checkpoint, train_classifier
from intentloom.names import BATCH_ID, LABEL, ROW_ID, SPLIT, TEST, TEXT, VALIDATION
from intentloom.operators.selection import MODEL
from intentloom.operators.sizing import local_frame
from intentloom.plans import refresh, retrain, train
from intentloom.plans.prepare import CONFLICT, prepare_messages
from intentloom.plans.train import TrainingData
from intentloom.queries import tables
from intentloom.queries.tables import (
    create_deployed_bundle,
    intent_labels,
    read_split,
    table,
    template_slots,
)
from intentloom.sources.datasets import read_split_folder
from intentloom.sources.inbox import Inbox
from intentloom.sources.topics import LABELED_TOPIC
from intentloom.streaming import retraining
from intentloom.streaming.runs import StreamRun
from intentloom.workspace import make_unique_path, run_concurrently

_RETRAINED_SCHEMA = f"{BATCH_ID} long, {TEXT} string, {LABEL} string, side string, predicted_before string, predicted_after string"


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.of(table(spark, data_dir, "split_messages"))


def _publish_initial_model(spark: SparkSession, data_dir: str) -> str:
    """Fit version 0 on the train split with the deployed label vocabulary, publish it, and return the bundle path."""
    data = TrainingData.of(
        table(spark, data_dir, "split_messages"), intent_labels(spark, data_dir)
    )
    path = make_unique_path(spark, "bundle")
    ModelBundle(spark, path).publish(
        train_classifier(data.train, NaiveBayes(), data.labels), {}
    )
    return path


def _get_latest_batch(
    spark: SparkSession, data_dir: str
) -> tuple[int | None, DataFrame]:
    batches = table(spark, data_dir, "retrain_batches")
    latest_batch_id = batches.agg(F.max(BATCH_ID)).first()[0]
    return latest_batch_id, batches.where(F.col(BATCH_ID) == latest_batch_id)


def train_intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the train split and return its predictions for the validation split."""
    data = _load_training_data(spark, data_dir)
    model = train_classifier(data.train, NaiveBayes(), data.labels)
    return predict(data.validation, model.stored_classifier).select(
        ROW_ID, LABEL, "predicted"
    )


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on validation, verify the saved checkpoint, and return the per-epoch history."""
    data = _load_training_data(spark, data_dir)
    checkpoints = ModelBundle(spark, make_unique_path(spark, "checkpoints"))
    result = train.train_with_early_stopping(
        data, Checkpoint.untrained(GradientDescent(), data.labels), checkpoints
    )
    train.verify_checkpoint(data, result, checkpoints.load_classifier())
    return local_frame(spark, result.history, HISTORY_SCHEMA)


def compare_trained_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quality, size and latency of three classifiers fitted on the same data, and flag the best one."""
    candidates = train.train_candidates(
        _load_training_data(spark, data_dir), make_unique_path(spark, "candidates")
    )
    return local_frame(
        spark, (candidate.summary for candidate in candidates), train.COMPARISON_SCHEMA
    )


def train_select_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three candidates, publish the best one, and return the published model's test predictions."""
    published = train.train_select_publish(
        table(spark, data_dir, "split_messages"), make_unique_path(spark, "bundle")
    )
    return published.test_predictions.select(
        ROW_ID, LABEL, F.lit(published.manifest[MODEL]).alias(MODEL), "predicted"
    )


def publish_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model's validation predictions before publishing and after reloading it from its bundle."""
    data = _load_training_data(spark, data_dir)
    path = make_unique_path(spark, "bundle")
    model = train_classifier(data.train, NaiveBayes(), data.labels)
    ModelBundle(spark, path).publish(
        model, {"validation": evaluate(data.validation, model.stored_classifier)}
    )

    reloaded = ModelBundle(spark, path).load_classifier()
    train.verify_rejects_blank(spark, reloaded)
    predictions = predict(
        data.validation, model.stored_classifier, output="predicted_trained"
    )
    return predict(predictions, reloaded, output="predicted_reloaded").selectExpr(
        ROW_ID,
        LABEL,
        "predicted_trained",
        "predicted_reloaded",
        "predicted_trained = predicted_reloaded AS agrees",
    )


def corpus_to_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw corpus, train and publish a classifier, and return split assignments and test predictions."""
    corpus = table(spark, data_dir, "corpus_rows")
    prepared = prepare_messages(
        corpus, make_unique_path(spark, "prepared"), template_slots(spark, data_dir)
    )
    data = TrainingData.of(
        read_split_folder(spark, prepared.splits_folder, corpus.columns)
    )
    published = train.train_and_publish(
        data, NaiveBayes(), ModelBundle(spark, make_unique_path(spark, "bundle"))
    )

    texts = prepared.texts.where(F.col("status") != CONFLICT)
    non_test_rows = texts.where(~F.col(SPLIT).eqNullSafe(TEST)).select(
        ROW_ID, LABEL, SPLIT
    )
    test_rows = published.test_predictions.select(
        ROW_ID, LABEL, F.lit(TEST).alias(SPLIT), "predicted"
    )
    return test_rows.unionByName(non_test_rows, allowMissingColumns=True)


def retrain_on_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally retrain the live model on the latest batch and return the batch's predictions before and after.

    The result is empty if the batch is rejected.
    """
    return _retrain_and_compare_predictions(spark, data_dir, _publish_initial_model)


def retrain_deployed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same as :func:`retrain_on_new_batch`, but with the supplied ONNX export as the live model."""
    return _retrain_and_compare_predictions(spark, data_dir, create_deployed_bundle)


def _retrain_and_compare_predictions(
    spark: SparkSession,
    data_dir: str,
    publish_live_model: Callable[[SparkSession, str], str],
) -> DataFrame:
    inbox_path = make_unique_path(spark, "inbox")
    bundle_path, _ = run_concurrently(
        spark,
        lambda: publish_live_model(spark, data_dir),
        lambda: Inbox(spark, inbox_path).deliver_all(
            _get_latest_batch(spark, data_dir)[1]
        ),
    )
    retrainer = retrain.Retrainer(spark, inbox_path, bundle_path)
    previous_classifier = retrainer.bundle.load_classifier()
    result = retrainer.apply_newest()
    if result is None or result.holdout is None:
        return local_frame(spark, [], _RETRAINED_SCHEMA)
    predictions_before = predict(
        result.holdout, previous_classifier, output="predicted_before"
    )
    predictions_after = predict(
        predictions_before, retrainer.bundle.load_classifier(), output="predicted_after"
    )
    return predictions_after.select(
        BATCH_ID, TEXT, LABEL, "side", "predicted_before", "predicted_after"
    )


def retrain_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all batches to an inbox, run streaming retraining on it, and return each batch's outcome."""
    inbox = Inbox(spark, make_unique_path(spark, "inbox"))
    bundle_path, _ = run_concurrently(
        spark,
        lambda: _publish_initial_model(spark, data_dir),
        lambda: inbox.deliver_all(table(spark, data_dir, "retrain_batches")),
    )
    run = StreamRun(make_unique_path(spark, "stream-progress"))
    retraining.retrain_on_arrival(
        spark, str(inbox.folder), bundle_path, run
    ).awaitTermination()
    return local_frame(spark, inbox.receipts(), retrain.RECEIPT_SCHEMA)


def retrain_from_lakehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three scheduled ingest-and-retrain runs: up to the midpoint offsets, the remainder, then no new data."""
    broker = tables.create_replay_broker(data_dir)
    target = tables.new_lakehouse_table(spark)
    bundle = ModelBundle(spark, create_deployed_bundle(spark, data_dir))
    end_offsets = (tables.get_midpoint_offsets(spark, data_dir), None, None)
    runs = [
        refresh.refresh_model(spark, broker, LABELED_TOPIC, target, bundle, end)
        for end in end_offsets
    ]
    return local_frame(spark, runs, refresh.RUN_SCHEMA)


def gated_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the latest batch and promote the model only if it does not regress on the original validation split."""
    batch_id, batch = _get_latest_batch(spark, data_dir)
    results = []
    if batch_id is not None:
        bundle = ModelBundle(spark, _publish_initial_model(spark, data_dir))
        result = retrain.retrain_and_promote(
            batch, read_split(spark, data_dir, VALIDATION), bundle
        )
        results.append({BATCH_ID: batch_id, **result})
    return local_frame(
        spark, results, f"{BATCH_ID} long, {retrain.PROMOTION_RESULT_SCHEMA}"
    )
