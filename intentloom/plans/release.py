"""Release a trained model: select its precision on the validation split, publish it and evaluate it once on test."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloom.errors import VerificationError
from intentloom.functions.logits import max_abs_difference, predicted_id
from intentloom.models.bundle import ModelBundle, Manifest
from intentloom.models.onnx_export import OnnxClassifier, OnnxExport
from intentloom.models.scoring import with_label_ids
from intentloom.names import (
    ACTUAL_ID,
    PREDICTED_ID,
    ROW_ID,
    SPLIT,
    TEST,
    TEXT,
    VALIDATION,
)
from intentloom.operators.cleaning import drop_invalid
from intentloom.operators.evaluation import ConfusionMatrix
from intentloom.operators.labels import Labels
from intentloom.operators.parity import (
    MODEL_VARIANT,
    FP32,
    INT8,
    aligned_predictions,
    choose_precision,
    with_predictions,
)
from intentloom.operators.sizing import local_frame
from intentloom.sources.storage import StoragePath
from intentloom.workspace import checkpoint, materialize, run_concurrently

_TEST_CONFUSION_DIR = "test_confusion_matrix"


@dataclass(frozen=True)
class Published:
    """A published model's manifest, stored test predictions and classification report."""

    manifest: Manifest
    test_predictions: DataFrame
    test_report: DataFrame


def release_export(
    validation: DataFrame,
    exports: Mapping[str, OnnxExport],
    labels: Labels,
    bundle: ModelBundle,
    model_name: str,
) -> tuple[Manifest, DataFrame]:
    """Score the validation split with both exports. Publish ``int8`` if it passes the parity check, else ``fp32``.

    Returns the manifest and the single-row result of :func:`~intentloom.operators.parity.choose_precision`, which is
    also recorded in the bundle's metrics along with the ``max_logit_difference`` between the two exports.
    """
    messages = labels.encode(drop_invalid(validation), ACTUAL_ID, "inner")
    scored = materialize(
        messages.withColumns(
            {variant: exports[variant].logits(TEXT) for variant in (FP32, INT8)}
        ).select(
            ACTUAL_ID,
            *(
                predicted_id(variant, len(labels)).alias(f"{variant}_{PREDICTED_ID}")
                for variant in (FP32, INT8)
            ),
            max_abs_difference(FP32, INT8).alias("difference"),
        )
    )
    comparison, max_difference = run_concurrently(
        validation.sparkSession,
        lambda: checkpoint(choose_precision(scored)),
        scored.dropna().agg(F.max("difference").alias("max_logit_difference")).first,
    )
    metrics = comparison.first().asDict() | max_difference.asDict()
    if not metrics["n_messages"] and not scored.isEmpty():
        raise VerificationError(
            f"The exports do not give {len(labels)} finite logits for any validation message"
        )
    classifier = OnnxClassifier(exports[metrics["decision"]], labels)
    return (
        bundle.publish_export(
            classifier, model_name, metrics["decision"], {"precisions": metrics}
        ),
        comparison,
    )


def evaluate_published(
    test: DataFrame, bundle: ModelBundle, manifest: Manifest
) -> Published:
    """Score clean test messages once using only the published artifacts, and write results to the version folder."""
    version_folder = bundle.version_folder(manifest)
    classifier = bundle.load_classifier(manifest["version"])
    predictions = store_predictions(
        with_label_ids(test, classifier), version_folder / "test_predictions"
    )
    decoded = predictions.withColumn(
        "predicted", classifier.labels.name_of(F.col(PREDICTED_ID))
    )
    return Published(
        manifest,
        decoded,
        store_test_report(predictions, classifier.labels, version_folder),
    )


def final_test_report(outputs: DataFrame, labels: Labels, folder: str) -> DataFrame:
    """Select a precision from the stored validation logits, then report test metrics for that precision only.

    The report is written to ``folder`` by :func:`store_test_report`.
    """
    valid_outputs = outputs.where(labels.knows_id(ACTUAL_ID))
    validation = aligned_predictions(
        valid_outputs.where(F.col(SPLIT) == VALIDATION), [FP32, INT8], len(labels)
    )
    comparison = choose_precision(validation).first().asDict()

    test_outputs = valid_outputs.where(
        (F.col(SPLIT) == TEST) & (F.col(MODEL_VARIANT) == comparison["decision"])
    )
    predictions = (
        with_predictions(test_outputs, len(labels))
        .select(ROW_ID, ACTUAL_ID, PREDICTED_ID)
        .distinct()
    )
    report_folder = StoragePath(outputs.sparkSession, folder)
    test_report = store_test_report(
        predictions, labels, report_folder, validation_comparison=comparison
    )
    return test_report.select(F.lit(comparison["decision"]).alias(MODEL_VARIANT), "*")


def read_test_confusion(bundle: ModelBundle, manifest: Manifest) -> DataFrame:
    """Read the full confusion matrix that :func:`evaluate_published` wrote for a model version."""
    return bundle.folder.spark.read.parquet(
        str(bundle.version_folder(manifest) / _TEST_CONFUSION_DIR)
    )


def store_predictions(scored: DataFrame, path: StoragePath) -> DataFrame:
    """Write scored messages to a new dataset and read it back. The text column is dropped if ``row_id`` is present."""
    predictions = (
        scored.drop(SPLIT, TEXT) if ROW_ID in scored.columns else scored.drop(SPLIT)
    )
    predictions.write.parquet(str(path))
    return scored.sparkSession.read.schema(predictions.schema).parquet(str(path))


def store_test_report(
    predictions: DataFrame, labels: Labels, folder: StoragePath, **context: Any
) -> DataFrame:
    """Write ``test_confusion_matrix``, and ``test_metrics.json`` with ``context`` added. Returns the class report."""
    confusion = ConfusionMatrix(predictions, labels)
    class_report = confusion.report()
    rows, metrics, _ = run_concurrently(
        predictions.sparkSession,
        class_report.collect,
        confusion.metrics().first,
        lambda: confusion.matrix().write.parquet(str(folder / _TEST_CONFUSION_DIR)),
    )
    entries = [row.asDict() for row in sorted(rows)]
    (folder / "test_metrics.json").write_json(
        {**context, "test_metrics": metrics.asDict(), "test_report": entries}
    )
    return local_frame(
        predictions.sparkSession, entries, class_report.schema.toNullable().toDDL()
    )
