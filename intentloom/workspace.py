"""Intermediate results, persisted to the cluster's shared directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from intentloom.errors import ConfigurationError
from intentloom.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 16

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    shared_dir = _get_shared_folder(spark)
    if not shared_dir:
        if not runs_locally(spark):
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="intentloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_shared_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def resolve_worker_path(path: StoragePath) -> str | None:
    """Return a path every Python worker can open, or None. On a cluster, it must be in a mounted shared directory."""
    shared_dir = _get_shared_folder(path.spark)
    is_shared = shared_dir and path.uri.startswith(
        f"{StoragePath(path.spark, shared_dir).uri}/"
    )
    return path.mounted_path if is_shared or runs_locally(path.spark) else None


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/intentloom/{purpose}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession) -> str:
    """Return a table path from :func:`make_unique_path` that is deleted when the current :func:`scratch_scope` exits."""
    path = make_unique_path(spark, "scratch")
    if (scratch_paths := _scratch_tables.get()) is not None:
        scratch_paths.append(path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, preserving its partitions."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back, so that later scans benefit from column pruning."""
    spark = frame.sparkSession
    path = make_scratch_path(spark)
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables created inside the block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            table_path = StoragePath(spark, path)
            table_path.file_system.delete(table_path.hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
