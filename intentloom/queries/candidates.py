"""Evaluate and select candidate models from their logged validation predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.operators import selection
from intentloom.operators.evaluation import ConfusionMatrix, classification_metrics
from intentloom.operators.selection import MODEL
from intentloom.queries.tables import intent_labels, table

_CHECKPOINT_KEYS = [MODEL, "epoch"]
_LATENCY_COLUMN = "latency_1_ms"


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged epoch predictions, dropping duplicate rows."""
    return table(spark, data_dir, "epoch_predictions").distinct()


def _selected_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    selected_epochs = selection.early_stop_history(
        epoch_metrics(spark, data_dir)
    ).where("kept")
    return selected_epochs.join(table(spark, data_dir, "candidate_models"), MODEL)


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro-F1 and weighted F1 per candidate and epoch."""
    return classification_metrics(_read_predictions(spark, data_dir), _CHECKPOINT_KEYS)


def early_stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs that each candidate runs under early stopping, flagging the selected one."""
    history = selection.early_stop_history(epoch_metrics(spark, data_dir))
    return history.select(*_CHECKPOINT_KEYS, "macro_f1", "improved", "kept")


def best_epoch_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's best epoch without early stopping, as in retraining."""
    return selection.best_checkpoint(epoch_metrics(spark, data_dir)).select(
        *_CHECKPOINT_KEYS, "macro_f1", "n_epochs"
    )


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates' selected checkpoints by macro-F1, then by latency."""
    ranked = selection.rank_models(
        _selected_checkpoints(spark, data_dir), _LATENCY_COLUMN
    )
    return ranked.select(
        "place",
        *_CHECKPOINT_KEYS,
        "accuracy",
        "macro_f1",
        "weighted_f1",
        _LATENCY_COLUMN,
        "model_size_mb"
    )


def select_winning_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest-latency candidate within tolerance of the best macro-F1."""
    winner = selection.select_model(
        _selected_checkpoints(spark, data_dir), _LATENCY_COLUMN
    )
    return winner.select(
        *_CHECKPOINT_KEYS, "macro_f1", _LATENCY_COLUMN, "best_macro_f1"
    )


def candidate_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of every checkpoint, including zero-count cells."""
    return ConfusionMatrix(
        _read_predictions(spark, data_dir),
        intent_labels(spark, data_dir),
        _CHECKPOINT_KEYS,
    ).matrix()


def candidate_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per intent, with their averages, for every checkpoint."""
    return ConfusionMatrix(
        _read_predictions(spark, data_dir),
        intent_labels(spark, data_dir),
        _CHECKPOINT_KEYS,
    ).report()


def winner_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning checkpoint's classification report, to show where the model to be deployed is weak."""
    winner = select_winning_candidate(spark, data_dir).first() or dict.fromkeys(
        _CHECKPOINT_KEYS
    )
    is_winner = (F.col(MODEL) == winner[MODEL]) & (F.col("epoch") == winner["epoch"])
    predictions = _read_predictions(spark, data_dir).where(is_winner)
    return ConfusionMatrix(
        predictions, intent_labels(spark, data_dir), _CHECKPOINT_KEYS
    ).report()
