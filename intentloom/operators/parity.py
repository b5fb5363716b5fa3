"""Parity checks between variants of a model, such as the trained original, its export and a quantized version.

The input has one row per ``row_id`` and ``model_form``, possibly duplicated, with ``actual_id`` and ``logits``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.functions.logits import (
    argmax,
    is_valid_logits,
    max_abs_difference,
    predicted_id,
)
from intentloom.names import ACTUAL_ID, PREDICTED_ID, ROW_ID
from intentloom.operators.evaluation import classification_metrics

MODEL_VARIANT = "model_form"
SOURCE = "source"
FP32 = "fp32"
INT8 = "int8"
REJECT = "reject"


@dataclass(frozen=True)
class Tolerance:
    """Thresholds a variant must meet to replace its baseline."""

    min_agreement: float = 0.99
    max_macro_f1_drop: float = 0.005

    def admits(self, baseline: str, variant: str) -> Column:
        """Return whether ``variant`` can replace ``baseline``, given the :func:`compare_variants` row. Never null."""
        f1_drop = F.col(f"{baseline}_macro_f1") - F.col(f"{variant}_macro_f1")
        within_tolerance = (F.col(f"{variant}_agreement") >= self.min_agreement) & (
            f1_drop <= self.max_macro_f1_drop
        )
        return F.coalesce(within_tolerance, F.lit(False))


DEFAULT_TOLERANCE = Tolerance()


def with_predictions(outputs: DataFrame, n_labels: int) -> DataFrame:
    """Replace ``logits`` with ``predicted_id``, which is null unless the logits are ``n_labels`` finite numbers."""
    return outputs.withColumn(PREDICTED_ID, predicted_id("logits", n_labels)).drop(
        "logits"
    )


def align_rows(
    outputs: DataFrame,
    variants: Sequence[str],
    columns: Sequence[str],
    key: str = ROW_ID,
) -> DataFrame:
    """Pivot to one row per ``key`` with ``<variant>_<column>`` columns, which are null where a variant has no row.

    A single aggregation replaces deduplicating each variant and combining them with full outer joins.
    """
    pivot_columns = [
        F.any_value(F.when(F.col(MODEL_VARIANT) == variant, F.col(name)), True).alias(
            f"{variant}_{name}"
        )
        for variant in variants
        for name in columns
    ]
    return outputs.groupBy(key).agg(*pivot_columns)


def find_unaligned_messages(
    outputs: DataFrame, variants: Sequence[str], n_labels: int
) -> DataFrame:
    """Return messages that cannot be matched across ``variants``, with ``<variant>_state`` (ok, unusable or absent)."""
    aligned = align_rows(
        outputs.withColumn("usable", is_valid_logits("logits", n_labels)),
        variants,
        ["usable"],
    )
    states = [
        f"CASE `{variant}_usable` WHEN true THEN 'ok' WHEN false THEN 'unusable' ELSE 'absent' END AS `{variant}_state`"
        for variant in variants
    ]
    return aligned.selectExpr(ROW_ID, *states).where(
        " OR ".join(f"`{variant}_state` != 'ok'" for variant in variants)
    )


def prediction_agreement(
    outputs: DataFrame, variants: Sequence[str], n_labels: int
) -> DataFrame:
    """Compute ``n_pairs`` (rows valid in both), ``agreement`` and ``max_logit_difference`` for consecutive variants."""
    aligned = align_rows(
        outputs.where(
            F.col(MODEL_VARIANT).isin(*variants) & is_valid_logits("logits", n_labels)
        ),
        variants,
        ["logits"],
    )

    def compare_pair(baseline: str, variant: str) -> Column:
        left = f"{baseline}_logits"
        right = f"{variant}_logits"
        is_match = (argmax(left) == argmax(right)).cast("int")
        return F.struct(
            F.lit(baseline).alias("baseline_form"),
            F.lit(variant).alias("variant_form"),
            F.count(is_match).alias("n_pairs"),
            F.avg(is_match).alias("agreement"),
            F.max(max_abs_difference(left, right)).alias("max_logit_difference"),
        )

    comparisons = F.array(*(compare_pair(*pair) for pair in pairwise(variants)))
    return aligned.agg(comparisons.alias("comparisons")).select(F.inline("comparisons"))


def aligned_predictions(
    outputs: DataFrame, variants: Sequence[str], n_labels: int
) -> DataFrame:
    """Build the input for :func:`compare_variants` from stored logits. Only ids are shuffled."""
    predictions = with_predictions(
        outputs.where(F.col(MODEL_VARIANT).isin(*variants)), n_labels
    )
    return align_rows(predictions, variants, [ACTUAL_ID, PREDICTED_ID])


def compare_variants(aligned: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Return one row of metrics over the ``n_messages`` that every variant predicted: ``<variant>_accuracy``,
    ``<variant>_macro_f1``, ``<variant>_weighted_f1`` and ``<variant>_agreement`` with the previous variant, if any.

    ``aligned`` has a ``<variant>_predicted_id`` per variant, and a ``<variant>_actual_id`` each or one ``actual_id``.
    """

    def build_prediction(variant: str, baseline: str) -> Column:
        return F.struct(
            F.lit(variant).alias(MODEL_VARIANT),
            F.col(
                ACTUAL_ID if ACTUAL_ID in aligned.columns else f"{variant}_{ACTUAL_ID}"
            ).alias(ACTUAL_ID),
            F.col(f"{variant}_{PREDICTED_ID}").alias(PREDICTED_ID),
            F.col(f"{baseline}_{PREDICTED_ID}").alias("baseline_id"),
        )

    def pivot_metric(variant: str, metric: str) -> Column:
        return F.max(F.when(F.col(MODEL_VARIANT) == variant, F.col(metric))).alias(
            f"{variant}_{metric}"
        )

    complete = aligned.dropna(
        subset=[f"{variant}_{PREDICTED_ID}" for variant in variants]
    )
    predictions = complete.select(
        F.inline(F.array(*map(build_prediction, variants, [variants[0], *variants])))
    )
    return classification_metrics(
        predictions, [MODEL_VARIANT], baseline="baseline_id"
    ).agg(
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("n_messages"),
        *(pivot_metric(variant, "agreement") for variant in variants[1:]),
        *(
            pivot_metric(variant, metric)
            for variant in variants
            for metric in ("accuracy", "macro_f1", "weighted_f1")
        ),
    )


def choose_precision(
    aligned: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare ``fp32`` and ``int8`` and add a ``decision``: ``int8`` if it is within ``tolerance``, else ``fp32``."""
    decision = F.when(tolerance.admits(FP32, INT8), INT8).otherwise(FP32)
    return compare_variants(aligned, [FP32, INT8]).withColumn("decision", decision)


def acceptance_gate(
    aligned: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Like :func:`choose_precision`, but the decision is ``reject`` unless all ``fp32`` predictions match ``source``."""
    matches_source = F.col(f"{FP32}_agreement").eqNullSafe(1.0)
    decision = (
        F.when(~matches_source, REJECT)
        .when(tolerance.admits(FP32, INT8), INT8)
        .otherwise(FP32)
    )
    return compare_variants(aligned, [SOURCE, FP32, INT8]).withColumn(
        "decision", decision
    )
