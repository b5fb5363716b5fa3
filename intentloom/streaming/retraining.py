"""Retrain the model as labelled batches arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intentloom.names import BATCH_ID
from intentloom.plans.retrain import Retrainer
from intentloom.streaming.runs import StreamRun
from intentloom.workspace import scratch_scope


def retrain_on_arrival(
    spark: SparkSession,
    inbox_path: str,
    bundle_path: str,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Monitor ``inbox_path`` and apply each batch to the model at ``bundle_path`` exactly once, oldest first.

    A micro-batch only provides the batch ID high-water mark. Pending inbox batches up to that ID are read in full, even
    if their files span several micro-batches. Replays are idempotent because batches with a receipt are skipped.
    """
    retrainer = Retrainer(spark, inbox_path, bundle_path)

    def apply_pending_batches(batch_df: DataFrame, _batch_key: str) -> None:
        max_batch_id = batch_df.agg(F.max(BATCH_ID)).first()[0]
        if max_batch_id is not None:
            with scratch_scope(spark):
                retrainer.apply(
                    [
                        batch_id
                        for batch_id in retrainer.waiting()
                        if batch_id <= max_batch_id
                    ]
                )

    return run.for_each_batch(
        retrainer.inbox.arrivals(files_per_batch).select(BATCH_ID),
        apply_pending_batches,
    )
