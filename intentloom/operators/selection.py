"""Checkpoint and model selection. Inputs have one row per checkpoint or model, never per message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL = "model_name"

MIN_GAIN = 1e-6
WINNER_TOLERANCE = 0.005
_TIE_EPSILON = 1e-12


def early_stop_history(
    metrics: DataFrame, by: Sequence[str] = (MODEL,), min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return the epochs that would have run with early stopping, adding ``improved`` and ``kept`` flags.

    An epoch improves if its ``macro_f1`` exceeds the best so far by more than ``min_gain``. Training stops at the
    first epoch without improvement, and the last improving epoch is kept.
    """
    model_window = Window.partitionBy(*by)
    # Every epoch before the stopping point has improved, so the best score so far is the previous epoch's.
    previous_f1 = F.lag("macro_f1").over(model_window.orderBy("epoch"))
    stop_epoch = F.min(F.when(~F.col("improved"), F.col("epoch"))).over(model_window)
    last_improved_epoch = F.max(F.when(F.col("improved"), F.col("epoch"))).over(
        model_window
    )
    return (
        metrics.withColumn(
            "improved",
            F.coalesce(F.col("macro_f1") > previous_f1 + min_gain, F.lit(True)),
        )
        .withColumn("_stop", stop_epoch)
        .where("_stop IS NULL OR epoch <= _stop")
        .withColumn("kept", F.col("epoch") == last_improved_epoch)
        .drop("_stop")
    )


def best_checkpoint(metrics: DataFrame, by: Sequence[str] = (MODEL,)) -> DataFrame:
    """Return each model's earliest epoch with its highest ``macro_f1``, without early stopping, plus ``n_epochs``."""
    model_window = Window.partitionBy(*by)
    is_best = F.col("macro_f1") >= F.max("macro_f1").over(model_window) - _TIE_EPSILON
    return (
        metrics.withColumns(
            {"n_epochs": F.count("*").over(model_window).cast("int"), "_best": is_best}
        )
        .withColumn(
            "_place",
            F.row_number().over(model_window.orderBy(F.desc("_best"), "epoch")),
        )
        .where("_place = 1")
        .drop("_best", "_place")
    )


def rank_models(models: DataFrame, cost: str) -> DataFrame:
    """Add a 1-based rank (``place``), ordered by descending ``macro_f1``, then ascending ``cost``, then model name."""
    return models.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("macro_f1"), cost, MODEL))
    )


def select_model(
    models: DataFrame,
    cost: str,
    tolerance: float = WINNER_TOLERANCE,
    tie_break: str = MODEL,
) -> DataFrame:
    """Select the lowest-cost model whose ``macro_f1`` is within ``tolerance`` of the highest (``best_macro_f1``)."""
    candidates = models.withColumn(
        "best_macro_f1", F.max("macro_f1").over(Window.partitionBy())
    )
    return (
        candidates.where(F.col("macro_f1") >= F.col("best_macro_f1") - tolerance)
        .orderBy(cost, tie_break)
        .limit(1)
    )
