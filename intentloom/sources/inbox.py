"""Landing directory for batches of newly labelled messages awaiting retraining.

::

    batch_id=7/           one batch: Parquet with text and label, moved here once fully written
    _receipts/7.json      processing result; a batch without a receipt is still pending
    _rejected/batch-7/    quarantined copy of a rejected batch, kept for repair
"""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.names import BATCH_ID, LABEL, MESSAGE_SCHEMA, MISSING_COLUMN, TEXT
from intentloom.operators.batches import EMPTY, READABLE
from intentloom.operators.cleaning import is_complete
from intentloom.operators.findings import require_columns
from intentloom.operators.sizing import local_frame
from intentloom.sources.datasets import read_dataset, stream_messages
from intentloom.sources.storage import StoragePath
from intentloom.workspace import run_concurrently

_BATCH_DIR_PREFIX = f"{BATCH_ID}="


class Inbox:
    """Append-only store of delivered batches and their processing receipts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StoragePath(spark, path)

    def delivery(self, batch_id: int) -> StoragePath:
        return self.folder / f"{_BATCH_DIR_PREFIX}{batch_id}"

    def delivered(self) -> list[int]:
        """Return the IDs of all delivered batches, oldest first."""
        names = (
            name
            for name in self.folder.children()
            if name.startswith(_BATCH_DIR_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_DIR_PREFIX)) for name in names)

    def waiting(self) -> list[int]:
        """Return the IDs of pending batches (those without a receipt), oldest first."""
        receipt_names = set((self.folder / "_receipts").children())
        return [
            batch_id
            for batch_id in self.delivered()
            if self._receipt(batch_id).name not in receipt_names
        ]

    def deliver(self, messages: DataFrame, batch_id: int | None = None) -> int:
        """Write a batch and return its ID, by default the next available one. Raises if a column is missing."""
        require_columns(messages, (TEXT, LABEL), "The batch")
        if batch_id is None:
            batch_id = max(self.delivered(), default=0) + 1
        if not self.delivery(batch_id).write_dataset_once(messages.select(TEXT, LABEL)):
            raise FileExistsError(str(self.delivery(batch_id)))
        return batch_id

    def deliver_all(self, batches: DataFrame) -> None:
        """Write one batch per ``batch_id`` in ``batches`` in a single pass."""
        staging_dir = self.delivery(0).hidden_sibling("pending")
        batches.select(TEXT, LABEL, BATCH_ID).write.partitionBy(BATCH_ID).parquet(
            str(staging_dir)
        )
        staging_inbox = Inbox(self.spark, str(staging_dir))
        for batch_id in staging_inbox.delivered():
            staging_inbox.delivery(batch_id).rename(self.delivery(batch_id))

    def missing_columns(self, batch_id: int) -> list[str]:
        """Return the required columns missing from a batch's files, which :meth:`read` would fill with nulls."""
        batch_dir = self.delivery(batch_id)
        stored_columns = (
            read_dataset(self.spark, str(batch_dir)).columns
            if batch_dir.children()
            else (TEXT, LABEL)
        )
        return [name for name in (TEXT, LABEL) if name not in stored_columns]

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches in full, including the ``batch_id`` partition column."""
        reader = self.spark.read.schema(f"{MESSAGE_SCHEMA}, {BATCH_ID} long").option(
            "basePath", str(self.folder)
        )
        return reader.parquet(*(str(self.delivery(batch_id)) for batch_id in batch_ids))

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the delivered messages with their ``batch_id``."""
        self.folder.make_folder()
        batch_id = F.regexp_extract(
            "_metadata.file_path", rf"/{_BATCH_DIR_PREFIX}(-?\d+)/[^/]+$", 1
        ).try_cast("long")
        messages = stream_messages(
            self.spark, str(self.folder), MESSAGE_SCHEMA, files_per_batch
        )
        return messages.withColumn(BATCH_ID, batch_id)

    def set_aside(self, batch_id: int) -> None:
        batch_dir = self.delivery(batch_id)
        batch_df = (
            read_dataset(self.spark, str(batch_dir))
            if batch_dir.children()
            else self.read([batch_id])
        )
        (self.folder / "_rejected" / f"batch-{batch_id}").write_dataset_once(batch_df)

    def mark_processed(self, batch_id: int, receipt: dict[str, Any]) -> None:
        self._receipt(batch_id).write_json(receipt)

    def receipts(self) -> list[dict[str, Any]]:
        folder = self.folder / "_receipts"
        return sorted(
            ((folder / name).read_json() for name in folder.children()),
            key=lambda r: r[BATCH_ID],
        )

    def _receipt(self, batch_id: int) -> StoragePath:
        return self.folder / "_receipts" / f"{batch_id}.json"


def validate_batches(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Validate Parquet batches and return one report row per path.

    Each row has ``path``, ``n_rows``, ``has_<column>`` for text and label, ``n_valid`` and ``verdict``. The verdict is
    ``missing_column``, with a null ``n_valid``, if either column is missing (case-sensitive), ``empty`` if no row has
    both a non-blank text and a non-blank label, and ``readable`` otherwise.
    """

    def validate_batch(path: str) -> dict[str, Any]:
        batch_df = read_dataset(spark, path)
        flags = {f"has_{name}": name in batch_df.columns for name in (TEXT, LABEL)}
        if not all(flags.values()):
            return {
                "path": path,
                **flags,
                "n_rows": batch_df.count(),
                "verdict": MISSING_COLUMN,
            }
        n_rows, n_valid = batch_df.agg(F.count("*"), F.count_if(is_complete())).first()
        return {
            "path": path,
            **flags,
            "n_rows": n_rows,
            "n_valid": n_valid,
            "verdict": READABLE if n_valid else EMPTY,
        }

    schema = f"path string, n_rows long, has_{TEXT} boolean, has_{LABEL} boolean, n_valid long, verdict string"
    return local_frame(
        spark,
        run_concurrently(spark, *(partial(validate_batch, path) for path in paths)),
        schema,
    )
