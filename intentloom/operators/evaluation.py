"""Model-agnostic evaluation of classification predictions.

The input has one row per message with ``actual_id`` and ``predicted_id``. ``by`` adds grouping columns, so multiple
models or checkpoints can be evaluated in one pass. Rows without a prediction are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.names import ACTUAL_ID, PREDICTED_ID
from intentloom.operators.labels import Labels
from intentloom.workspace import checkpoint

_COUNT_COLUMNS = ("support", "n_predicted", "n_correct", "n_agreeing")
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1")


def classification_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    baseline: str | None = None,
    weight: str = "1L",
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``macro_f1`` and ``weighted_f1`` over the observed actual and predicted labels.

    If ``baseline`` names a column of another model's predictions, ``agreement`` is the fraction that match.
    ``weight`` names a column with the number of messages each row represents.
    """
    # A filter on the prediction column would be pushed below its projection and run the model twice.
    contributions = predictions.select(
        *by, _label_contributions(weight, baseline)
    ).dropna(subset="label_id")
    label_counts = _sum_label_counts(contributions, by)
    # Decimal sums are independent of row order, so models with identical predictions tie exactly when ranked.
    f1 = "CAST(CAST(2 * n_correct AS DECIMAL(16)) / CAST(support + n_predicted AS DECIMAL(21)) AS DECIMAL(23, 22))"
    metrics = label_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(support), 0) AS n_rows"),
        F.expr("sum(n_correct) / sum(support) AS accuracy"),
        F.expr(f"double(avg({f1})) AS macro_f1"),
        F.expr(f"double(sum({f1} * support)) / sum(support) AS weighted_f1"),
        F.expr("sum(n_agreeing) / sum(support) AS agreement"),
    )
    return metrics if baseline else metrics.drop("agreement")


def _label_contributions(weight: str, baseline: str | None = None) -> Column:
    """Emit count increments for a row's actual and predicted labels. ``label_id`` is null if either is missing."""
    correct = f"IF({ACTUAL_ID} = {PREDICTED_ID}, {weight}, 0L)"
    agreeing = f"IF({PREDICTED_ID} = `{baseline}`, {weight}, 0L)" if baseline else "0L"
    actual = (
        f"nvl2({PREDICTED_ID}, {ACTUAL_ID}, NULL), {weight}, 0L, {correct}, {agreeing}"
    )
    predicted = f"nvl2({ACTUAL_ID}, {PREDICTED_ID}, NULL), 0L, {weight}, 0L, 0L"
    return F.expr(
        f"stack(2, {actual}, {predicted}) AS (label_id, {', '.join(_COUNT_COLUMNS)})"
    )


def _sum_label_counts(contributions: DataFrame, by: Sequence[str]) -> DataFrame:
    return contributions.groupBy(*by, "label_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


class ConfusionMatrix:
    """Confusion matrix over a label vocabulary, with derived metrics and reports.

    The predictions are read once, on construction. Rows with an id outside ``labels`` are ignored.
    """

    def __init__(self, predictions: DataFrame, labels: Labels, by: Sequence[str] = ()):
        self.labels = labels
        self.by = list(by)
        known = predictions.where(
            labels.knows_id(ACTUAL_ID) & labels.knows_id(PREDICTED_ID)
        )
        self.counts = checkpoint(
            known.groupBy(*by, ACTUAL_ID, PREDICTED_ID).agg(
                F.count("*").alias("n_rows")
            )
        )

    def metrics(self) -> DataFrame:
        """Compute :func:`classification_metrics` from the confusion counts."""
        return classification_metrics(self.counts, self.by, weight="n_rows")

    def matrix(self) -> DataFrame:
        """Return ``n_rows`` for every pair of ``actual`` and ``predicted`` labels, including zero counts."""
        zeros = self._each_label(ACTUAL_ID).select(
            "*", self._label_ids(PREDICTED_ID), F.lit(0).alias("n_rows")
        )
        actual = self.labels.name_of(F.col(ACTUAL_ID)).alias("actual")
        predicted = self.labels.name_of(F.col(PREDICTED_ID)).alias("predicted")
        cells = self.counts.unionByName(zeros).select(
            *self.by, actual, predicted, "n_rows"
        )
        return cells.groupBy(*self.by, "actual", "predicted").agg(
            F.sum("n_rows").alias("n_rows")
        )

    def per_label(self) -> DataFrame:
        """Return counts, precision, recall and F1 per label (``row_name``), even if unseen. Undefined scores are 0."""
        zeros = self._each_label("label_id").withColumns(
            dict.fromkeys(_COUNT_COLUMNS, F.lit(0))
        )
        label_counts = _sum_label_counts(
            self.counts.select(*self.by, _label_contributions("n_rows")).unionByName(
                zeros
            ),
            self.by,
        )
        return label_counts.select(
            *self.by,
            self.labels.name_of(F.col("label_id")).alias("row_name"),
            "support",
            "n_predicted",
            "n_correct",
            F.expr("n_correct / greatest(n_predicted, 1) AS precision_score"),
            F.expr("n_correct / greatest(support, 1) AS recall_score"),
            F.expr("2 * n_correct / greatest(support + n_predicted, 1) AS f1"),
        )

    def report(self) -> DataFrame:
        """Return :meth:`per_label` scores and support, plus ``macro avg``, ``weighted avg`` and ``accuracy`` rows.

        This macro average covers the whole vocabulary, so unseen labels lower it.
        """
        averages = {
            "macro avg": "avg({score})",
            "weighted avg": "sum({score} * support) / greatest(sum(support), 1)",
            "accuracy": "sum(n_correct) / greatest(sum(support), 1)",
        }
        summaries = [
            F.struct(
                F.lit(name).alias("row_name"),
                *(
                    F.expr(f"{formula.format(score=score)} AS {score}")
                    for score in _SCORE_COLUMNS
                ),
                F.sum("support").alias("support"),
            )
            for name, formula in averages.items()
        ]
        per_label = self.per_label()
        summary = (
            per_label.groupBy(*self.by)
            .agg(F.array(*summaries).alias("rows"))
            .select(*self.by, F.inline("rows"))
        )
        return per_label.select(*summary.columns).unionByName(summary)

    def _each_label(self, name: str) -> DataFrame:
        groups = (
            self.counts.select(*self.by).distinct()
            if self.by
            else self.counts.sparkSession.range(0, 1, 1, 1)
        )
        return groups.select(*self.by, self._label_ids(name))

    def _label_ids(self, name: str) -> Column:
        return F.expr(f"explode(sequence(0L, {len(self.labels) - 1}L, 1L)) AS {name}")
