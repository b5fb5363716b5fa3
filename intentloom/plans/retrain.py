"""Warm-start retraining of the live model on batches of newly labelled messages. The label set stays fixed."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.models.bundle import ModelBundle
from intentloom.models.scoring import with_form_predictions
from intentloom.models.training import select_best_epoch
from intentloom.names import BATCH_ID, LABEL, MISSING_COLUMN, TEXT, TRAIN, VALIDATION
from intentloom.operators.batches import (
    ACCEPTED,
    EMPTY,
    count_batch_pairs,
    validate_batches,
    validate_labels,
)
from intentloom.operators.cleaning import dedup_pairs, drop_invalid
from intentloom.operators.findings import format_findings
from intentloom.operators.parity import (
    FP32,
    INT8,
    Tolerance,
    choose_precision,
    compare_variants,
)
from intentloom.operators.sizing import collect_at_most
from intentloom.operators.splitting import stratified_holdout
from intentloom.plans.release import store_predictions
from intentloom.sources.inbox import Inbox
from intentloom.workspace import checkpoint, materialize, run_concurrently

logger = logging.getLogger(__name__)

RECEIPT_SCHEMA = (
    f"{BATCH_ID} long, n_pairs long, verdict string, "
    "validation_rows long, validation_macro_f1 double, model_version int"
)
PROMOTION_RESULT_SCHEMA = "n_pairs long, n_validation long, live_macro_f1 double, new_macro_f1 double, agreement double, promoted boolean"

# Retraining is expected to change some predictions, so promotion checks quality only, not agreement.
PROMOTION_TOLERANCE = Tolerance(min_agreement=0.0)


@dataclass(frozen=True)
class BatchResult:
    """A processed batch's receipt and, if it was accepted, its text-label pairs with their holdout ``side``."""

    receipt: dict[str, Any]
    holdout: DataFrame | None = None


class Retrainer:
    """Retrains a bundle's model on the batches in an inbox, processing each exactly once.

    A batch is marked as processed only after its model is live. The receipt is also stored in the manifest, so a run
    interrupted between the two steps is recovered without retraining.
    """

    def __init__(self, spark: SparkSession, inbox: str, bundle_path: str):
        self.inbox = Inbox(spark, inbox)
        self.bundle = ModelBundle(spark, bundle_path)

    def waiting(self) -> list[int]:
        """Return the pending batch ids, oldest first, marking the last published batch as processed if needed."""
        pending_ids = self.inbox.waiting()
        receipt = self._last_published_receipt() if pending_ids else None
        if receipt and receipt[BATCH_ID] in pending_ids:
            self.inbox.mark_processed(receipt[BATCH_ID], receipt)
            pending_ids.remove(receipt[BATCH_ID])
        return pending_ids

    def apply_newest(self) -> BatchResult | None:
        """Process the latest pending batch, or return ``None`` if there is none."""
        results = self.apply(self.waiting()[-1:])
        return results[0] if results else None

    def apply(self, batch_ids: Sequence[int]) -> list[BatchResult]:
        """Process pending batches in order. They are validated and split together; only training is sequential."""
        if not batch_ids:
            return []
        pairs, *missing_columns = run_concurrently(
            self.inbox.spark,
            lambda: materialize(count_batch_pairs(self.inbox.read(batch_ids))),
            *(partial(self.inbox.missing_columns, batch_id) for batch_id in batch_ids),
        )
        missing_by_batch = {
            batch_id: columns
            for batch_id, columns in zip(batch_ids, missing_columns)
            if columns
        }
        label_checks = checkpoint(
            validate_labels(pairs, self.bundle.load_labels(), [BATCH_ID])
        )
        verdicts = {
            row[BATCH_ID]: row
            for row in collect_at_most(
                validate_batches(label_checks), len(batch_ids), "batches"
            )
        }
        verdicts |= dict.fromkeys(
            missing_by_batch, {"n_pairs": None, "verdict": MISSING_COLUMN}
        )
        accepted_ids = [
            batch_id for batch_id, row in verdicts.items() if row["verdict"] == ACCEPTED
        ]
        valid_pairs = pairs.where(
            F.col(BATCH_ID).isin(accepted_ids) & F.isnotnull(LABEL)
        ).select(TEXT, LABEL, BATCH_ID)
        holdouts = (
            materialize(
                stratified_holdout(valid_pairs, by=[BATCH_ID]), [BATCH_ID, "side"]
            )
            if accepted_ids
            else None
        )

        results = []
        for batch_id in batch_ids:
            verdict_row = verdicts.get(batch_id, {"n_pairs": 0, "verdict": EMPTY})
            receipt = {BATCH_ID: batch_id, "inbox": self.inbox.folder.uri}
            receipt |= {
                "n_pairs": verdict_row["n_pairs"],
                "verdict": verdict_row["verdict"],
            }
            if batch_id in accepted_ids:
                holdout = holdouts.where(F.col(BATCH_ID) == batch_id)
                result = BatchResult(
                    publish_retrained(self.bundle, holdout, receipt), holdout
                )
            elif batch_id in missing_by_batch:
                result = self._reject(
                    receipt, f"it lacks the columns {missing_by_batch[batch_id]}"
                )
            else:
                violations = label_checks.where(
                    (F.col(BATCH_ID) == batch_id) & F.isnotnull("fault")
                )
                result = self._reject(
                    receipt,
                    format_findings(violations.select(LABEL, "fault"))
                    or "no valid rows",
                )
            self.inbox.mark_processed(batch_id, result.receipt)
            results.append(result)
        return results

    def _last_published_receipt(self) -> dict[str, Any] | None:
        inbox_receipts = (
            receipt
            for receipt in self.bundle.receipts()
            if receipt.get("inbox") == self.inbox.folder.uri
        )
        return next(inbox_receipts, None)

    def _reject(self, receipt: dict[str, Any], reason: str) -> BatchResult:
        logger.warning(
            "Batch %d was rejected as %s: %s",
            receipt[BATCH_ID],
            receipt["verdict"],
            reason,
        )
        self.inbox.set_aside(receipt[BATCH_ID])
        return BatchResult(
            {
                **receipt,
                "reason": reason,
                "model_version": self.bundle.manifest()["version"],
            }
        )


def publish_retrained(
    bundle: ModelBundle, holdout: DataFrame, receipt: dict[str, Any]
) -> dict[str, Any]:
    """Retrain the live model on the train split of ``holdout`` and publish the epoch with the best validation score.

    An ``int8`` model stays quantized only if that precision is still within tolerance. An exported graph has a fixed
    precision, so the comparison is skipped. Returns ``receipt`` with the results added, as stored in the manifest.
    """
    manifest = bundle.manifest()
    live_model = bundle.load_checkpoint(manifest["version"])
    splits = [
        holdout.where(F.col("side") == split_name) for split_name in (TRAIN, VALIDATION)
    ]
    train, validation = run_concurrently(
        holdout.sparkSession, *(partial(live_model.examples, split) for split in splits)
    )
    fit = select_best_epoch(live_model.epochs(train), validation, stop_early=False)

    compare_precisions = manifest["precision"] == INT8 and not live_model.export
    metrics = {
        "validation": fit.metrics,
        "history": fit.history,
        "precisions_compared": compare_precisions,
    }
    precision = manifest["precision"]
    macro_f1 = fit.metrics["macro_f1"]
    if compare_precisions:
        variants = {
            variant: fit.model.at_precision(variant) for variant in (FP32, INT8)
        }
        metrics["precisions"] = (
            choose_precision(with_form_predictions(splits[1], variants))
            .first()
            .asDict()
        )
        precision = metrics["precisions"]["decision"]
        macro_f1 = metrics["precisions"][f"{precision}_macro_f1"]

    score = {"validation_macro_f1": macro_f1}
    receipt = {
        **receipt,
        **score,
        "validation_rows": fit.metrics["n_rows"],
        "model_version": manifest["version"] + 1,
    }
    bundle.publish(
        fit.model,
        metrics,
        precision,
        continues=manifest["version"],
        receipt=receipt,
        **score,
    )
    return receipt


def retrain_and_promote(
    batch: DataFrame,
    validation: DataFrame,
    bundle: ModelBundle,
    tolerance: Tolerance = PROMOTION_TOLERANCE,
) -> dict[str, Any]:
    """Retrain the live model on all of ``batch`` and publish it only if it is within tolerance on ``validation``.

    Rows with unknown labels are ignored. Both models are compared at the live precision, and their validation
    predictions are stored under the bundle's ``trials``. Returns a dict matching ``PROMOTION_RESULT_SCHEMA``.
    """
    manifest = bundle.manifest()
    version = manifest["version"]
    precision = manifest["precision"]
    live_model = bundle.load_checkpoint(version)
    pairs = materialize(
        dedup_pairs(drop_invalid(batch).where(live_model.labels.knows()))
    )
    n_pairs, new_model = run_concurrently(
        batch.sparkSession, pairs.count, lambda: live_model.trained_on(pairs)
    )

    variants = {
        "live": live_model.at_precision(precision),
        "new": new_model.at_precision(precision),
    }
    scored = with_form_predictions(
        drop_invalid(validation).where(live_model.labels.knows()), variants
    )
    trial_path = f"trials/{uuid.uuid4().hex}"
    predictions = store_predictions(scored, bundle.folder / trial_path)
    metrics = (
        compare_variants(predictions, list(variants))
        .withColumn("holds_up", tolerance.admits("live", "new"))
        .first()
    )

    result = {
        "n_pairs": n_pairs,
        "n_validation": metrics.n_messages,
        "live_macro_f1": metrics.live_macro_f1,
        "new_macro_f1": metrics.new_macro_f1,
        "agreement": metrics.new_agreement,
        "promoted": n_pairs > 0 and metrics.holds_up,
    }
    if result["promoted"]:
        bundle.publish(
            new_model,
            result,
            precision,
            continues=version,
            validation_macro_f1=metrics.new_macro_f1,
            trial_path=trial_path,
        )
    return result
