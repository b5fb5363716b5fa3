"""Read and write versioned Parquet message datasets and their three splits.

::

    _versions/<id>/         Parquet files for one version
    _live/00000002.json     version pointer; the highest-numbered one identifies the current version

A dataset is replaced by writing a new version, validating it, and then committing a pointer file. Data is never moved,
and a failed or interrupted write leaves the previous version current. The readers also accept unversioned Parquet.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError, DataQualityError, VerificationError
from intentloom.names import LABEL, MESSAGE_SCHEMA, SPLIT, SPLITS, TEXT
from intentloom.operators.findings import require_columns
from intentloom.operators.profile import split_summary
from intentloom.operators.sizing import local_frame
from intentloom.sources.csv import LITERAL, read_messages_csv
from intentloom.sources.storage import StoragePath
from intentloom.workspace import run_concurrently

BYTES_PER_BATCH = 2**38

_LIVE = "_live"

# Candidate file and directory names for a split, in lookup order. Writes use the first.
_SPLIT_LOCATIONS = (SPLIT + "={}", "{}", "{}_split.parquet", "{}_split.csv")


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Resolve a dataset or split path to the directory of its current version."""
    dataset = StoragePath(spark, path)
    if dataset.name.startswith(f"{SPLIT}="):
        return f"{resolve_current_path(spark, str(dataset.parent))}/{dataset.name}"
    pointers = (dataset / _LIVE).children()
    return (
        str(dataset / (dataset / _LIVE / pointers[-1]).read_json()["path"])
        if pointers
        else path
    )


def read_dataset(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet with its stored schema. Raises if a ``required`` column is missing (case-sensitive)."""
    df = spark.read.parquet(resolve_current_path(spark, path))
    require_columns(df, required, path)
    return df


def read_messages(
    spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Read Parquet with an explicit schema to avoid reading footers during planning."""
    return spark.read.schema(schema).parquet(resolve_current_path(spark, path))


def stream_messages(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files at or under ``path``.

    A large backlog is split across micro-batches so that a restart does not reprocess all of it.
    """
    location = StoragePath(spark, resolve_current_path(spark, path))
    limits = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The default maxFileAge would skip a newly moved file whose modification time is a week older than the others.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d", **limits
    )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{location.parent}/{{{location.name}}}"
        if location.is_file()
        else str(location)
    )


@contextmanager
def stage_new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory for a new dataset version, committing it on success and deleting it on failure.

    Raises if ``path`` contains anything other than a versioned dataset. If two writers run concurrently, the second
    to commit fails.
    """
    dataset = StoragePath(spark, path)
    if dataset.children():
        raise ConfigurationError(
            f"{path} holds something other than an earlier dataset"
        )
    version = max(
        (int(name.removesuffix(".json")) + 1 for name in (dataset / _LIVE).children()),
        default=0,
    )
    relative_path = f"_versions/{version:08d}-{uuid.uuid4().hex}"
    version_dir = dataset / relative_path
    try:
        yield str(version_dir)
    except Exception:
        version_dir.file_system.delete(version_dir.hadoop_path, True)
        raise
    (dataset / _LIVE / f"{version:08d}.json").write_json({"path": relative_path})


def write_messages(messages: DataFrame, path: str) -> None:
    """Write a new version of a Parquet dataset. The previous version stays readable until the write completes."""
    with stage_new_version(messages.sparkSession, path) as folder:
        messages.write.parquet(folder)


def split_path(folder: str, split: str) -> str:
    """Return the partition path that :func:`write_splits` uses for ``split``."""
    return f"{folder}/{_SPLIT_LOCATIONS[0].format(split)}"


def write_splits(
    splits: DataFrame,
    path: str,
    columns: Sequence[str] = (TEXT, LABEL),
    total: int | None = None,
    check: Callable[[DataFrame], object] = lambda stored: None,
) -> DataFrame:
    """Write all splits in a single pass, verify them by reading them back, and only then commit the new version.

    Returns ``n_rows``, ``n_intents``, ``column_names`` and ``verified`` for each non-empty split, as read back. Raises
    :class:`VerificationError` if a split's columns or row count differ from the input, or if the counts do not sum to
    ``total`` (default: the row count of ``splits``). ``check`` can run extra validation on the stored rows and raise.
    """
    spark = splits.sparkSession
    with stage_new_version(spark, path) as folder:
        counts = store_splits(splits, folder, columns) | (
            {} if total is None else {"total": total}
        )
        stored = spark.read.schema(splits.select(*columns, SPLIT).schema).parquet(
            folder
        )
        return run_concurrently(
            spark,
            lambda: _verify_splits(stored, folder, columns, counts),
            lambda: check(stored),
        )[0]


def _verify_splits(
    stored: DataFrame, folder: str, columns: Sequence[str], expected: Mapping[str, int]
) -> DataFrame:
    spark = stored.sparkSession

    def read_columns(split: str) -> list[str]:
        return spark.read.parquet(split_path(folder, split)).columns

    summary, *split_cols = run_concurrently(
        spark,
        split_summary(stored).collect,
        *(partial(read_columns, s) for s in SPLITS),
    )
    stats_by_split = {row[SPLIT]: row.asDict() for row in summary}
    report = []
    for split, column_names in zip(SPLITS, split_cols):
        row = stats_by_split.get(split, {SPLIT: split, "n_rows": 0, "n_intents": 0})
        verified = column_names == list(columns) and row["n_rows"] == expected[split]
        report.append(
            {**row, "column_names": ",".join(column_names), "verified": verified}
        )
    if (
        not all(row["verified"] for row in report)
        or sum(row["n_rows"] for row in report) != expected["total"]
    ):
        raise VerificationError(
            f"The splits in {folder} differ from the {expected} rows sent: {report}"
        )
    schema = f"{SPLIT} string, n_rows long, n_intents long, column_names string, verified boolean"
    return local_frame(spark, (row for row in report if row["n_rows"]), schema)


def store_splits(
    splits: DataFrame, folder: str, columns: Sequence[str] = (TEXT, LABEL)
) -> dict[str, int]:
    """Write splits as unversioned Parquet to a new directory. Returns per-split and ``total`` input row counts."""
    count_exprs = [F.count_if(F.col(SPLIT) == split).alias(split) for split in SPLITS]
    observation = Observation()
    observed_df = splits.select(*columns, SPLIT).observe(
        observation, F.count("*").alias("total"), *count_exprs
    )
    observed_df.where(F.col(SPLIT).isin(*SPLITS)).write.parquet(
        folder, partitionBy=SPLIT
    )
    for split in SPLITS:
        if not observation.get[split]:
            splits.select(*columns).limit(0).write.parquet(split_path(folder, split))
    return observation.get


def find_splits(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each split in ``folder``: a Parquet dataset, a Parquet file or a CSV file."""
    folder = resolve_current_path(spark, folder)
    existing_names = StoragePath(spark, folder).children()
    paths = {}
    for split in SPLITS:
        candidates = [template.format(split) for template in _SPLIT_LOCATIONS]
        if not (matches := [name for name in candidates if name in existing_names]):
            raise DataQualityError(f"{folder} holds none of {candidates}")
        paths[split] = f"{folder}/{matches[0]}"
    return paths


def read_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    columns: Sequence[str] = (TEXT, LABEL),
) -> DataFrame:
    """Read and union the splits, adding a ``split_name`` column. Raises if a split is missing a column.

    Paths ending in ``.csv`` are read with every field as a literal string; all others are read as Parquet.
    """

    def read_split(split: str, path: str) -> DataFrame:
        is_csv = path.endswith(".csv")
        messages = (
            read_messages_csv(spark, path, columns, LITERAL)
            if is_csv
            else spark.read.parquet(path)
        )
        require_columns(messages, columns, f"The {split} split")
        return messages.select(*columns, F.lit(split).alias(SPLIT))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(read_split, *item) for item in paths.items())
        ),
    )


def read_split_folder(
    spark: SparkSession, folder: str, columns: Sequence[str] = (TEXT, LABEL)
) -> DataFrame:
    """Read the three splits that :func:`find_splits` locates in ``folder`` into one DataFrame."""
    return read_splits(spark, find_splits(spark, folder), columns)
