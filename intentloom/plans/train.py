"""Train candidate models on prepared splits, select one and publish it."""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.errors import VerificationError
from intentloom.models.bundle import ModelBundle
from intentloom.models.examples import build_examples
from intentloom.models.learners import DEFAULT_CANDIDATES, Learner
from intentloom.models.scoring import (
    Classifier,
    evaluate,
    predict,
    with_form_predictions,
    with_label_ids,
)
from intentloom.models.training import Checkpoint, FitResult, select_best_epoch
from intentloom.names import SPLIT, SPLITS, TEXT, TRAIN
from intentloom.operators import gates
from intentloom.operators.cleaning import drop_invalid
from intentloom.operators.evaluation import ConfusionMatrix
from intentloom.operators.findings import require_no_violations, report
from intentloom.operators.labels import Labels
from intentloom.operators.parity import FP32, INT8, REJECT, SOURCE, acceptance_gate
from intentloom.operators.selection import MODEL, select_model
from intentloom.operators.sizing import local_frame
from intentloom.plans.release import Published, evaluate_published, store_predictions
from intentloom.sources.storage import StoragePath
from intentloom.workspace import checkpoint, run_concurrently

COMPARISON_SCHEMA = (
    f"candidate_no int, {MODEL} string, n_train long, n_validation long, accuracy double, macro_f1 double, "
    "model_size_mb double, training_seconds double, latency_ms double, is_winner boolean"
)


@dataclass(frozen=True)
class TrainingData:
    """The training label vocabulary and the cleaned splits, filtered to those labels."""

    train: DataFrame
    validation: DataFrame
    test: DataFrame
    labels: Labels

    @classmethod
    def of(cls, splits: DataFrame, labels: Labels | None = None) -> Self:
        """Build from a DataFrame with a ``split_name`` column. ``labels`` overrides the train split's vocabulary."""
        valid_rows = drop_invalid(splits)
        if labels is None:
            labels = Labels.of_messages(valid_rows.where(F.col(SPLIT) == TRAIN))
        known_label_rows = valid_rows.where(labels.knows())
        return cls(
            *(known_label_rows.where(F.col(SPLIT) == name) for name in SPLITS), labels
        )

    @classmethod
    def validated(cls, splits: DataFrame, strict: bool = False) -> Self:
        """Like :meth:`of`, but report dropped rows and mismatched label sets. With ``strict``, raise instead."""
        counts = checkpoint(gates.count_split_labels(splits))
        on_violations = require_no_violations if strict else report
        on_violations(
            gates.validate_splits(counts).where("NOT passed"),
            "Splits have incomplete rows or other labels",
        )
        on_violations(
            gates.labels_missing_from_train(counts),
            "Rows were set aside because the train split lacks their intent",
        )
        return cls.of(splits, Labels.of_messages(gates.labels_in_train(counts)))

    @property
    def spark(self) -> SparkSession:
        return self.train.sparkSession

    @cached_property
    def examples(self) -> list[DataFrame]:
        """The train and validation examples, materialized once and reused across candidates and epochs."""
        tasks = (
            partial(build_examples, split, self.labels, stored=True)
            for split in (self.train, self.validation)
        )
        return run_concurrently(self.spark, *tasks)


@dataclass(frozen=True)
class Candidate:
    """A fitted candidate with its bundle, stored validation predictions and ``COMPARISON_SCHEMA`` summary row."""

    fit: FitResult
    bundle: ModelBundle
    predictions: DataFrame
    summary: dict[str, Any]


def train_with_early_stopping(
    data: TrainingData, initial_model: Checkpoint, bundle: ModelBundle
) -> FitResult:
    """Train until an epoch fails to improve. Each improving epoch is saved, so the live version is the best one."""
    train, validation = data.examples
    return select_best_epoch(
        initial_model.epochs(train), validation, on_gain=bundle.publish
    )


def verify_checkpoint(data: TrainingData, fit: FitResult, reloaded: Classifier) -> None:
    """Raise unless the reloaded model reproduces the fitted model's validation metrics."""
    metrics = evaluate(data.validation, reloaded)
    if metrics != fit.metrics:
        raise VerificationError(
            f"The saved checkpoint scores {metrics} instead of {fit.metrics}"
        )


def verify_rejects_blank(spark: SparkSession, classifier: Classifier) -> None:
    """Raise unless ``classifier`` rejects null, empty and whitespace-only messages without predicting a label."""
    blanks = local_frame(
        spark, [{TEXT: text} for text in (None, "", " \t")], f"{TEXT} string"
    )
    if any(
        row.predicted is not None or not row.rejected
        for row in predict(blanks, classifier).collect()
    ):
        raise VerificationError("The model labels blank messages")


def train_candidates(
    data: TrainingData,
    output_dir: str,
    learners: Sequence[Learner] = DEFAULT_CANDIDATES,
) -> list[Candidate]:
    """Fit every learner on the same rows and mark the winner: the fastest within tolerance of the best macro-F1.

    Candidates run sequentially so that contention does not distort their timings. Latency is the cluster's scoring
    time per validation message. Each candidate's checkpoints and validation predictions are written to ``output_dir``,
    along with the combined ``class_reports``, ``confusion_matrices`` and ``comparison.json``.
    """
    spark = data.spark
    n_train = data.examples[0].agg(F.sum("copies")).first()[0]
    candidates = [
        _fit_candidate(
            data, learner, ModelBundle(spark, f"{output_dir}/{learner.name}")
        )
        for learner in learners
    ]
    summaries = [
        {"candidate_no": i, "n_train": n_train, **candidate.summary}
        for i, candidate in enumerate(candidates, start=1)
    ]

    scores = local_frame(spark, summaries, COMPARISON_SCHEMA).fillna({"macro_f1": 0.0})
    winner_no = select_model(scores, "latency_ms", tie_break="candidate_no").first()[
        "candidate_no"
    ]
    summaries = [
        {**summary, "is_winner": summary["candidate_no"] == winner_no}
        for summary in summaries
    ]

    output_path = StoragePath(spark, output_dir)
    predictions = (
        candidate.predictions.withColumn(MODEL, F.lit(candidate.summary[MODEL]))
        for candidate in candidates
    )
    confusion = ConfusionMatrix(
        reduce(DataFrame.unionByName, predictions), data.labels, [MODEL]
    )
    run_concurrently(
        spark,
        lambda: (output_path / "class_reports").write_dataset_once(confusion.report()),
        lambda: (output_path / "confusion_matrices").write_dataset_once(
            confusion.matrix()
        ),
        lambda: (output_path / "comparison.json").write_json(summaries),
    )
    return [
        replace(candidate, summary=summary)
        for candidate, summary in zip(candidates, summaries)
    ]


def _fit_candidate(
    data: TrainingData, learner: Learner, bundle: ModelBundle
) -> Candidate:
    start_time = time.perf_counter()
    fit = train_with_early_stopping(
        data, Checkpoint.untrained(learner, data.labels), bundle
    )
    training_seconds = time.perf_counter() - start_time

    classifier = fit.model.stored_classifier
    scored = with_label_ids(data.validation, classifier)
    predictions = store_predictions(scored, bundle.folder / "validation_predictions")
    # The pass above serves as a warm-up: the model is already on the executors and the code is compiled.
    start_time = time.perf_counter()
    data.validation.select(classifier.label_id(TEXT)).write.save(
        format="noop", mode="append"
    )
    scoring_seconds = time.perf_counter() - start_time
    summary = {
        MODEL: learner.name,
        "n_validation": fit.metrics["n_rows"],
        **{name: fit.metrics[name] for name in ("accuracy", "macro_f1", "weighted_f1")},
        "parameter_count": fit.model.frame.count(),
        "model_size_mb": bundle.model_bytes(bundle.manifest()) / 1e6,
        "training_seconds": training_seconds,
        "latency_ms": 1000 * scoring_seconds / max(fit.metrics["n_rows"], 1),
        "history": fit.history,
    }
    return Candidate(fit, bundle, predictions, summary)


def train_and_publish(
    data: TrainingData, learner: Learner, bundle: ModelBundle
) -> Published:
    """Train one learner with early stopping and publish it. The test split is evaluated only after publishing."""
    initial_model = Checkpoint.untrained(learner, data.labels)
    fit = select_best_epoch(
        initial_model.epochs(initial_model.examples(data.train)),
        initial_model.examples(data.validation),
    )
    metrics = {"validation": fit.metrics, "history": fit.history}
    manifest = bundle.publish(
        fit.model, metrics, validation_macro_f1=fit.metrics["macro_f1"]
    )
    return evaluate_published(data.test, bundle, manifest)


def train_select_publish(
    splits: DataFrame,
    bundle_path: str,
    learners: Sequence[Learner] = DEFAULT_CANDIDATES,
    strict: bool = False,
) -> Published:
    """Train the candidates, publish the winner at the lowest acceptable precision, then evaluate it on the test split."""
    data = TrainingData.validated(splits, strict)
    bundle = ModelBundle(splits.sparkSession, bundle_path)
    candidates_path = f"candidates/{uuid.uuid4().hex}"
    candidates = train_candidates(data, f"{bundle_path}/{candidates_path}", learners)
    winner = next(
        candidate for candidate in candidates if candidate.summary["is_winner"]
    )

    reloaded = winner.bundle.load_classifier()
    variants = {
        SOURCE: winner.fit.model.stored_classifier,
        FP32: reloaded,
        INT8: reloaded.quantized(),
    }
    gate_result = (
        acceptance_gate(with_form_predictions(data.validation, variants))
        .first()
        .asDict()
    )
    if gate_result["decision"] == REJECT:
        raise VerificationError(
            f"The saved winner does not reproduce its validation labels: {gate_result}"
        )

    metrics = {
        "candidates": [candidate.summary for candidate in candidates],
        "precisions": gate_result,
    }
    manifest = bundle.publish(
        winner.fit.model,
        metrics,
        gate_result["decision"],
        validation_macro_f1=gate_result[f"{gate_result['decision']}_macro_f1"],
        candidates_path=candidates_path,
    )
    return evaluate_published(data.test, bundle, manifest)
