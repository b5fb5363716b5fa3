"""SparkSession creation and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than many of the small stages do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_SHUFFLE_PARTITION = 64 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The caller or cluster configures catalogs, credentials and the shared directory."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale up the initial shuffle partition count to match the on-disk input size, unless it is already set.

    Adaptive query execution coalesces small partitions, but cannot split large ones in an aggregation.
    """
    n_partitions = min(
        input_bytes // _INPUT_BYTES_PER_SHUFFLE_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None and n_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, n_partitions)
