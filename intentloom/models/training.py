"""Classifier training, with optional validation after each epoch."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.errors import DataQualityError
from intentloom.models.cells import (
    STATE_SCHEMA,
    collect_chunks,
    pack_cells,
    pack_weights,
    store_chunks,
    unpack_cells,
)
from intentloom.models.examples import build_examples, get_input_columns
from intentloom.models.learners import Learner
from intentloom.models.linear import LinearClassifier, PackedWeights
from intentloom.models.onnx_export import OnnxExport
from intentloom.names import ACTUAL_ID, LABEL_ID, PREDICTED_ID
from intentloom.operators.evaluation import classification_metrics
from intentloom.operators.labels import Labels
from intentloom.operators.parity import INT8
from intentloom.operators.selection import MIN_GAIN

HISTORY_SCHEMA = "epoch int, train_loss double, accuracy double, macro_f1 double, improved boolean, kept boolean"


@dataclass(frozen=True, eq=False)
class Checkpoint:
    """Resumable model state: the learner, its frozen label set and its :mod:`~intentloom.models.cells`.

    If an ``export`` is supplied, it is also frozen and the model learns a residual on its logits, starting from zero.

    Training writes the ``cells`` to a scratch table, so a model must be published to outlive its scratch scope.
    """

    learner: Learner
    labels: Labels
    cells: DataFrame | pa.Table
    export: OnnxExport | None = None

    @classmethod
    def untrained(
        cls, learner: Learner, labels: Labels, export: OnnxExport | None = None
    ) -> Self:
        if not labels:
            raise DataQualityError("There are no labelled messages to train on")
        return cls(learner, labels, STATE_SCHEMA.empty_table(), export)

    @property
    def frame(self) -> DataFrame:
        """The cells as a Spark DataFrame."""
        return (
            SparkSession.active().createDataFrame(self.cells)
            if isinstance(self.cells, pa.Table)
            else self.cells
        )

    @property
    def state(self) -> pa.Table:
        """All cells, sorted and collected to the driver for inspection. Not used for training or publishing."""
        return unpack_cells(collect_chunks(pack_cells(self.frame)), STATE_SCHEMA)

    @cached_property
    def classifier(self) -> LinearClassifier:
        """An in-memory classifier with no file dependencies. Its compressed weights are collected to the driver."""
        return self._classifier(collect_chunks)

    @property
    def stored_classifier(self) -> LinearClassifier:
        """The same classifier, valid within the current scratch scope. Workers read its weights from shared storage."""
        if self._stored.weights.expired:
            del vars(self)["_stored"]
        return self._stored

    @cached_property
    def _stored(self) -> LinearClassifier:
        return self._classifier(store_chunks)

    def _classifier(
        self, materialize_chunks: Callable[[DataFrame], Iterable[bytes]]
    ) -> LinearClassifier:
        state = self.frame
        weight_fn, shift = self.learner.weighting(state, len(self.labels))
        weights = PackedWeights(
            materialize_chunks(pack_weights(state, weight_fn)), shift
        )
        return LinearClassifier(
            self.learner.features, self.labels, weights, self.export
        )

    def at_precision(self, precision: str) -> LinearClassifier:
        """Return the stored classifier in ``fp32`` or ``int8``. A model with an export keeps its graph's precision."""
        classifier = self.stored_classifier
        return (
            classifier.quantized()
            if precision == INT8 and not self.export
            else classifier
        )

    def examples(self, messages: DataFrame) -> DataFrame:
        """Build examples from cleaned messages, dropping unknown labels. Materialize them for multi-epoch training."""
        return build_examples(
            messages, self.labels, self.export, stored=self.learner.max_epochs > 1
        )

    def epochs(self, examples: DataFrame) -> Iterator[tuple[Self, float | None]]:
        """Train from this checkpoint, yielding the model and training loss after each epoch."""
        model = self
        for epoch_number in range(1, self.learner.max_epochs + 1):
            cells, loss = self.learner.epoch(examples, model, epoch_number)
            model = replace(model, cells=cells)
            yield model, loss

    def trained_on(self, messages: DataFrame) -> Self:
        """Run all of the learner's epochs on cleaned messages and return the final model."""
        model = self
        for model, _ in self.epochs(self.examples(messages)):
            pass
        return model

    def validate(self, examples: DataFrame) -> dict[str, float | None]:
        """Compute ``n_rows``, ``accuracy``, ``macro_f1`` and ``weighted_f1`` on ``examples``."""
        with self.stored_classifier.on_loan() as classifier:
            predicted = classifier.label_id_of_terms(*get_input_columns(examples))
            predictions = examples.select(
                F.col(LABEL_ID).alias(ACTUAL_ID),
                predicted.alias(PREDICTED_ID),
                "copies",
            )
            return classification_metrics(predictions, weight="copies").first().asDict()


@dataclass(frozen=True)
class FitResult:
    """The selected model, its validation metrics, and one ``HISTORY_SCHEMA`` entry per completed epoch."""

    model: Checkpoint
    metrics: dict[str, float | None]
    history: list[dict[str, Any]]


def train_classifier(
    messages: DataFrame, learner: Learner, labels: Labels | None = None
) -> Checkpoint:
    """Fit a classifier on cleaned, labelled messages. ``labels`` defaults to the labels found in the data."""
    return Checkpoint.untrained(
        learner, labels or Labels.of_messages(messages)
    ).trained_on(messages)


def select_best_epoch(
    epochs: Iterable[tuple[Checkpoint, float | None]],
    validation_examples: DataFrame,
    stop_early: bool = True,
    on_gain: Callable[[Checkpoint, dict[str, Any]], object] = lambda model, entry: None,
) -> FitResult:
    """Evaluate on ``validation_examples`` after each epoch and select the model with the best macro-F1.

    With ``stop_early``, training stops at the first epoch that fails to improve by more than ``MIN_GAIN``. Otherwise,
    all epochs run and ties go to the earliest. ``on_gain`` is called after each improving epoch to save a checkpoint.
    """
    history, best, threshold = [], None, -math.inf
    for epoch, (model, loss) in enumerate(epochs, start=1):
        metrics = model.validate(validation_examples)
        score = metrics["macro_f1"] or 0.0
        entry = {
            "epoch": epoch,
            "train_loss": loss,
            **metrics,
            "improved": score > threshold,
        }
        history.append(entry)
        if entry["improved"]:
            best = (model, metrics, epoch)
            threshold = score + (MIN_GAIN if stop_early else 0.0)
            on_gain(model, entry)
        elif stop_early:
            break
    model, metrics, best_epoch = best
    return FitResult(
        model,
        metrics,
        [{**entry, "kept": entry["epoch"] == best_epoch} for entry in history],
    )
