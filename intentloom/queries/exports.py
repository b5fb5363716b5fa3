"""Queries that score exported models and select the variant to deploy from their logits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.functions.logits import predicted_id
from intentloom.models.bundle import ModelBundle, Manifest
from intentloom.models.onnx_export import score_exports
from intentloom.names import (
    ACTUAL_ID,
    LABEL,
    PREDICTED_ID,
    ROW_ID,
    SPLIT,
    TEST,
    TEXT,
    VALIDATION,
)
from intentloom.operators import parity
from intentloom.operators.cleaning import drop_invalid
from intentloom.operators.labels import decode_labels
from intentloom.operators.parity import MODEL_VARIANT, FP32, INT8, SOURCE
from intentloom.operators.records import labeled_messages
from intentloom.operators.sizing import ensure_parallelism
from intentloom.plans import predict, release
from intentloom.queries import tables
from intentloom.queries.tables import N_INTENTS, intent_labels, read_split, table
from intentloom.sources.topics import LABELED_TOPIC
from intentloom.workspace import make_unique_path

_MODEL_VARIANTS = [SOURCE, FP32, INT8]


def _read_validation_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "export_logits").where(F.col(SPLIT) == VALIDATION)


def _read_split_for_scoring(
    spark: SparkSession, data_dir: str, split: str
) -> DataFrame:
    return ensure_parallelism(read_split(spark, data_dir, split))


def decode_logit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored logits into predicted labels. The label is null if the logits are invalid."""
    predictions = parity.with_predictions(
        table(spark, data_dir, "export_logits"), N_INTENTS
    )
    vocabulary = intent_labels(spark, data_dir).table(spark, "predicted", PREDICTED_ID)
    predicted_ids = predictions.select(ROW_ID, MODEL_VARIANT, PREDICTED_ID).distinct()
    return decode_labels(predicted_ids, vocabulary, "predicted", PREDICTED_ID)


def export_alignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation messages with missing or invalid logits for any model variant."""
    return parity.find_unaligned_messages(
        _read_validation_logits(spark, data_dir), _MODEL_VARIANTS, N_INTENTS
    )


def export_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction agreement between each model variant and the variant it was derived from."""
    return parity.prediction_agreement(
        _read_validation_logits(spark, data_dir), _MODEL_VARIANTS, N_INTENTS
    )


def export_acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check FP32 parity with the source model and decide whether the INT8 export can be deployed."""
    gate = parity.acceptance_gate(
        parity.aligned_predictions(
            _read_validation_logits(spark, data_dir), _MODEL_VARIANTS, N_INTENTS
        )
    )
    return gate.select(
        "n_messages",
        "fp32_agreement",
        "int8_agreement",
        "fp32_macro_f1",
        "int8_macro_f1",
        "decision",
    )


def final_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test report for the precision selected on validation. Only that precision is evaluated on test."""
    logits = table(spark, data_dir, "export_logits")
    return release.final_test_report(
        logits, intent_labels(spark, data_dir), make_unique_path(spark, "test-report")
    )


def misclassified_test_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test messages misclassified by the deployed INT8 export, with their actual and predicted labels."""
    labels = intent_labels(spark, data_dir)
    logits = table(spark, data_dir, "export_logits").where(
        (F.col(SPLIT) == TEST) & (F.col(MODEL_VARIANT) == INT8)
    )
    errors = (
        parity.with_predictions(logits, N_INTENTS)
        .where(F.col(PREDICTED_ID) != F.col(ACTUAL_ID))
        .distinct()
    )
    return errors.join(
        table(spark, data_dir, "split_messages").select(ROW_ID, TEXT), ROW_ID, "left"
    ).select(
        ROW_ID,
        TEXT,
        labels.name_of(F.col(ACTUAL_ID)).alias("actual"),
        labels.name_of(F.col(PREDICTED_ID)).alias("predicted"),
    )


def score_export_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation split with each supplied export and return the logits and predicted label ids."""
    messages = drop_invalid(
        _read_split_for_scoring(spark, data_dir, VALIDATION), [TEXT]
    )
    scored = score_exports(messages, tables.model_exports(spark, data_dir))
    return scored.select(
        ROW_ID,
        "export_name",
        "logits",
        predicted_id("logits", N_INTENTS).alias(PREDICTED_ID),
    )


def export_parity_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the FP32 and INT8 exports on the validation split and publish the selected precision."""
    _, comparison = _release_export(
        spark, data_dir, ModelBundle(spark, make_unique_path(spark, "bundle"))
    )
    return comparison.selectExpr(
        "n_messages",
        "int8_agreement AS agreement",
        "fp32_macro_f1",
        "int8_macro_f1",
        "decision",
    )


def released_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export selected on validation, reload it from its bundle, and report per-intent test metrics."""
    published = _release_and_test(
        spark, data_dir, ModelBundle(spark, make_unique_path(spark, "bundle"))
    )
    return published.test_report.select(
        F.lit(published.manifest["precision"]).alias(MODEL_VARIANT), "*"
    )


def deployed_test_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test confusion matrix for the export selected on validation, including zero counts."""
    bundle = ModelBundle(spark, make_unique_path(spark, "bundle"))
    manifest = _release_and_test(spark, data_dir, bundle).manifest
    return release.read_test_confusion(bundle, manifest).select(
        F.lit(manifest["precision"]).alias("export_name"), "*"
    )


def _release_and_test(
    spark: SparkSession, data_dir: str, bundle: ModelBundle
) -> release.Published:
    manifest, _ = _release_export(spark, data_dir, bundle)
    return release.evaluate_published(
        drop_invalid(_read_split_for_scoring(spark, data_dir, TEST)), bundle, manifest
    )


def _release_export(
    spark: SparkSession, data_dir: str, bundle: ModelBundle
) -> tuple[Manifest, DataFrame]:
    validation = _read_split_for_scoring(spark, data_dir, VALIDATION)
    exports = tables.model_exports(spark, data_dir, FP32, INT8)
    return release.release_export(
        validation,
        exports,
        intent_labels(spark, data_dir),
        bundle,
        tables.DEPLOYED_MODEL,
    )


def predict_deployed_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every message with the deployed model, loaded from its bundle. Blank messages are rejected."""
    bundle_path = tables.create_deployed_bundle(spark, data_dir)
    source_path = tables.table_path(data_dir, "split_messages")
    return predict.label_dataset(
        spark,
        bundle_path,
        source_path,
        make_unique_path(spark, "predictions"),
        keep=[ROW_ID],
    )


def evaluate_deployed_on_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model per intent on the labelled topic to check whether it needs retraining."""
    messages = labeled_messages(
        ensure_parallelism(
            tables.create_replay_broker(data_dir).read(spark, LABELED_TOPIC)
        )
    )
    scores = predict.score_by_label(
        messages, tables.load_deployed_classifier(spark, data_dir)
    )
    return scores.select(LABEL, "support", "n_predicted", "n_correct", "f1")
