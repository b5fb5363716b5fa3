"""Batch and streaming inference for any classifier."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.functions.text import has_text, strip
from intentloom.names import ACTUAL_ID, PREDICTED_ID, TEXT
from intentloom.operators.evaluation import classification_metrics
from intentloom.operators.labels import Labels


class Classifier(Protocol):
    labels: Labels

    def label_id(self, text: Column | str) -> Column:
        """Return the predicted label id for ``text``, or null for null text."""


def predict(
    messages: DataFrame,
    classifier: Classifier,
    text_col: str = TEXT,
    output: str = "predicted",
) -> DataFrame:
    """Add each message's predicted label. Null or blank messages get a null label and are flagged as ``rejected``."""
    label_id = classifier.label_id(F.when(has_text(text_col), strip(text_col)))
    return messages.withColumns(
        {output: classifier.labels.name_of(label_id), "rejected": ~has_text(text_col)}
    )


def with_label_ids(messages: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``actual_id`` and ``predicted_id`` to cleaned, labelled messages for the evaluation operators."""
    return classifier.labels.encode(messages, ACTUAL_ID).withColumn(
        PREDICTED_ID, classifier.label_id(TEXT)
    )


def with_form_predictions(
    messages: DataFrame, variants: Mapping[str, Classifier]
) -> DataFrame:
    """Add ``actual_id`` and a ``<variant>_predicted_id`` per variant of one model, in a single pass to avoid a join."""
    labels = next(iter(variants.values())).labels
    predictions = {
        f"{variant}_{PREDICTED_ID}": classifier.label_id(TEXT)
        for variant, classifier in variants.items()
    }
    return labels.encode(messages, ACTUAL_ID).withColumns(predictions)


def evaluate(messages: DataFrame, classifier: Classifier) -> dict[str, float | None]:
    """Compute ``n_rows``, ``accuracy``, ``macro_f1`` and ``weighted_f1`` on cleaned, labelled messages."""
    return classification_metrics(with_label_ids(messages, classifier)).first().asDict()
