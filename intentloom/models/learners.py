"""Training algorithms for linear classifiers. Each can train from scratch or resume from an existing state.

An epoch is a single DataFrame aggregation by feature and label over all examples, each weighted by its exact duplicate
count. The sums use integers, so results do not depend on partitioning or row order.
"""

import math
import sys
from dataclasses import asdict, dataclass
from typing import Any, ClassVar, Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.models.cells import (
    CELL_KEY_COLUMNS,
    FEATURE_GROUP,
    STATE_SCHEMA,
    WeightFunction,
    merge_cells,
    prune_cells_by_support,
)
from intentloom.models.examples import get_input_columns
from intentloom.models.features import BIAS_FEATURE, HashedNgrams
from intentloom.models.linear import LinearClassifier
from intentloom.names import LABEL_ID
from intentloom.workspace import materialize, run_concurrently

MAX_EPOCHS = 5

# Scale factor for summing errors and losses as fixed-point integers.
_FIXED_POINT_SCALE = 2**16

# The updated state and the epoch's mean training loss, if the learner computes one.
EpochResult = tuple[DataFrame, float | None]

# A function that converts state cells to weights, and the per-label shift.
Weighting = tuple[WeightFunction, np.ndarray]


class TrainingState(Protocol):
    """Input to an epoch: the cells as a DataFrame, and a classifier whose weights are packed lazily."""

    frame: DataFrame
    stored_classifier: LinearClassifier


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes. The state holds feature counts per label.

    Incremental training adds the new batch's counts. A batch smaller than ``min_batch_share`` of the data seen so far
    is upweighted to that share, so that new n-grams still affect a large model. With a share of 0, incremental
    training is exactly equivalent to training on all rows at once.
    """

    kind: ClassVar[str] = "naive_bayes"
    max_epochs: ClassVar[int] = 1

    name: str = "naive-bayes"
    features: HashedNgrams = HashedNgrams()
    smoothing: float = 0.1
    min_batch_share: float = 0.02

    def epoch(
        self, examples: DataFrame, model: TrainingState, epoch_number: int
    ) -> EpochResult:
        occurrences = examples.select(
            LABEL_ID,
            "copies",
            F.explode(self.features.of(F.col("terms"))).alias("feature"),
        )
        cells = prune_cells_by_support(
            occurrences.groupBy(*CELL_KEY_COLUMNS).agg(F.sum("copies").alias("support"))
        )
        weight = 1.0
        if n_seen := _count_messages(model.frame):
            cells = materialize(cells)
            weight = max(
                self.min_batch_share * n_seen / max(_count_messages(cells), 1), 1.0
            )
        counts = weight * F.col("support")
        return (
            merge_cells(
                model.frame,
                cells.select(
                    *CELL_KEY_COLUMNS, counts.alias("value"), counts.alias("support")
                ),
            ),
            None,
        )

    def weighting(self, state: DataFrame, n_labels: int) -> Weighting:
        """Return a log-probability weighting, relative to a known feature with a zero count for the label."""
        smoothing = self.smoothing
        totals, n_features = _compute_label_totals(
            state,
            F.when(F.col("feature") != BIAS_FEATURE, F.col("value")).otherwise(0),
            n_labels,
        )
        # With smoothing alone, a label with no messages would have the highest likelihood for every rare word.
        totals[totals == 0] = totals.max()
        shift = -np.log(totals / smoothing + max(n_features - 1, 1))

        def compute_weights(
            features: np.ndarray, label_ids: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            # The bias encodes the class prior, so cancel the shift that scoring adds to it.
            return np.log1p(counts / smoothing) - shift[label_ids] * (
                features == BIAS_FEATURE
            )

        return compute_weights, shift


@dataclass(frozen=True)
class ComplementNaiveBayes(NaiveBayes):
    """Complement naive Bayes (Rennie et al., 2003). Predicts the label whose complement fits a message worst.

    Uses the same counts as :class:`NaiveBayes`. Each estimate draws on most of the corpus, which suits imbalanced data.
    """

    kind: ClassVar[str] = "complement_bayes"

    name: str = "complement-bayes"

    def weighting(self, state: DataFrame, n_labels: int) -> Weighting:
        smoothing = self.smoothing
        totals, n_features = _compute_label_totals(state, F.col("value"), n_labels)

        def compute_weights(
            features: np.ndarray, label_ids: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            feature_indices = np.unique(features, return_inverse=True)[1]
            feature_totals = (
                np.bincount(feature_indices, counts)[feature_indices] + smoothing
            )
            return -np.log1p(-counts / feature_totals)

        return compute_weights, np.log(
            totals.sum() - totals + smoothing * max(n_features, 1)
        )


@dataclass(frozen=True)
class GradientDescent:
    """Softmax regression trained with one full-batch gradient step per epoch.

    Each feature's gradient is normalized by the sum of its absolute errors plus ``damping``, so rare and frequent
    features get comparable updates regardless of dataset size. The learning rate decays with the epoch number. Errors
    below ``tolerance`` are treated as zero, which keeps the gradient and the model sparse for any number of labels.
    """

    kind: ClassVar[str] = "gradient_descent"

    name: str = "softmax-regression"
    features: HashedNgrams = HashedNgrams()
    learning_rate: float = 1.0
    damping: float = 2.0
    tolerance: float = 0.05
    max_epochs: int = MAX_EPOCHS

    def epoch(
        self, examples: DataFrame, model: TrainingState, epoch_number: int
    ) -> EpochResult:
        """Run one gradient step and return the updated state and the mean loss per message before the step."""
        with model.stored_classifier.on_loan() as classifier:
            updated_cells = merge_cells(
                model.frame, self._steps(examples, classifier, epoch_number)
            )
        total_loss, n_messages = updated_cells.agg(
            F.sum("loss"), F.sum("messages")
        ).first()
        return updated_cells.select(*STATE_SCHEMA.names), (
            total_loss / n_messages if n_messages else 0.0
        )

    def _steps(
        self, examples: DataFrame, classifier: LinearClassifier, epoch_number: int
    ) -> DataFrame:
        """Compute each cell's update for one epoch. Bias rows also hold the ``loss`` and ``messages`` totals."""
        scored = examples.withColumn(
            "scores", classifier.scores_of_terms(*get_input_columns(examples))
        )
        scored = scored.withColumnRenamed(LABEL_ID, "actual")
        errors = _with_loss_and_errors(scored, self.tolerance)
        # Every example contributes to the bias cell of its true label, which accumulates message counts and losses.
        features = F.when(F.col("counts"), self.features.of(F.col("terms"))).otherwise(
            F.array(F.lit(BIAS_FEATURE))
        )
        error_sql = f"IF(counts, bigint(error * {_FIXED_POINT_SCALE}), 0) * copies"
        bias_filter = f"FILTER (WHERE own AND feature = {BIAS_FEATURE})"
        cells = prune_cells_by_support(
            errors.withColumn("counts", F.abs("error") >= self.tolerance)
            .withColumn("feature", F.explode(features))
            .groupBy(*CELL_KEY_COLUMNS)
            .agg(
                F.expr(f"sum({error_sql}) / {_FIXED_POINT_SCALE} AS slope"),
                F.expr(f"sum(abs({error_sql})) / {_FIXED_POINT_SCALE} AS support"),
                F.expr(
                    f"coalesce(sum(bigint(loss * {_FIXED_POINT_SCALE}) * copies) {bias_filter}, 0) / {_FIXED_POINT_SCALE} AS loss"
                ),
                F.expr(f"coalesce(sum(copies) {bias_filter}, 0) AS messages"),
            )
        )
        normalizer = (
            F.sum("support").over(Window.partitionBy(FEATURE_GROUP, "feature"))
            + self.damping
        )
        step = F.when(
            normalizer != 0,
            self.learning_rate / epoch_number * F.col("slope") / normalizer,
        ).otherwise(0.0)
        return cells.select(
            *CELL_KEY_COLUMNS, step.alias("value"), "support", "loss", "messages"
        )

    def weighting(self, state: DataFrame, n_labels: int) -> Weighting:
        return (lambda features, label_ids, values: values), np.zeros(n_labels)


Learner = NaiveBayes | GradientDescent

DEFAULT_CANDIDATES: tuple[Learner, ...] = (
    NaiveBayes(),
    GradientDescent(),
    ComplementNaiveBayes(),
)


def learner_settings(learner: Learner) -> dict[str, Any]:
    """Return the settings a manifest must record to resume training, excluding the text feature settings."""
    return {
        "kind": learner.kind,
        **{
            name: value for name, value in asdict(learner).items() if name != "features"
        },
    }


def learner_from_settings(settings: dict[str, Any], features: HashedNgrams) -> Learner:
    kwargs = {**settings, "features": features}
    learner_classes = {
        cls.kind: cls for cls in (NaiveBayes, ComplementNaiveBayes, GradientDescent)
    }
    return learner_classes[kwargs.pop("kind")](**kwargs)


def _with_loss_and_errors(scored: DataFrame, tolerance: float) -> DataFrame:
    """Add the cross-entropy ``loss`` and its negative gradient as ``error``, with one row per candidate label.

    Candidates are the true label (flagged as ``own``) and any label with a probability of at least ``tolerance``.
    """
    min_log_prob = math.log(max(tolerance, sys.float_info.min))
    candidates = f"filter(sequence(0, size(scores) - 1), at -> at = actual OR scores[at] - log_sum >= {min_log_prob}D)"
    return (
        scored.selectExpr("*", "array_max(scores) AS top")
        .selectExpr(
            "*",
            "top + ln(aggregate(scores, 0D, (total, score) -> total + exp(score - top))) AS log_sum",
        )
        .selectExpr(
            "*",
            "log_sum - scores[int(actual)] AS loss",
            f"explode({candidates}) AS {LABEL_ID}",
        )
        .selectExpr(
            "*",
            f"{LABEL_ID} = actual AS own",
            f"int(own) - exp(scores[{LABEL_ID}] - log_sum) AS error",
        )
    )


def _compute_label_totals(
    state: DataFrame, count: Column, n_labels: int
) -> tuple[np.ndarray, int]:
    """Sum ``count`` per label and count the distinct features. Decimals make the sums independent of row order."""
    by_label = state.groupBy(LABEL_ID).agg(F.sum(count.cast("decimal(38, 16)")))
    sums, n_features = run_concurrently(
        state.sparkSession, by_label.collect, state.select("feature").distinct().count
    )
    totals = np.zeros(n_labels)
    for label_id, total in sums:
        totals[label_id] = total
    return totals, n_features


def _count_messages(cells: DataFrame) -> float:
    """Sum the support of the bias cells. Weighted counts are floats, so sum in label order for determinism."""
    biases = (
        cells.where(F.col("feature") == BIAS_FEATURE)
        .select(LABEL_ID, "support")
        .collect()
    )
    return float(np.sum([bias.support for bias in sorted(biases)]))
