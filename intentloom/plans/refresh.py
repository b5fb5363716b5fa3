"""Scheduled model refresh: ingest new labelled records from a topic and retrain on the unprocessed pairs."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.models.bundle import ModelBundle
from intentloom.names import LABEL, MESSAGE_SCHEMA, TEXT
from intentloom.operators.batches import drop_invalid_labels
from intentloom.operators.cleaning import dedup_pairs, drop_invalid
from intentloom.operators.splitting import stratified_holdout
from intentloom.plans.ingest import ingest_new_records
from intentloom.plans.retrain import publish_retrained
from intentloom.sources.lakehouse import LakehouseTable
from intentloom.sources.topics import Broker, Offsets
from intentloom.workspace import materialize, run_concurrently

RUN_SCHEMA = "run_no int, n_landed long, n_pairs long, validation_rows long, validation_macro_f1 double, model_version int"


def refresh_model(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    table: LakehouseTable,
    bundle: ModelBundle,
    end: Offsets | None = None,
) -> dict[str, Any]:
    """Ingest records up to the ``end`` offsets and retrain. Returns a run summary matching ``RUN_SCHEMA``.

    Each new record is appended to ``table`` exactly once. The batch consists of the table's clean, deduplicated pairs
    that no model version has trained on. Labels that are unknown to the model or have only one new text are deferred to
    a later run. The batch is stored in the bundle and counts as processed only once a manifest references it, so a
    failed run leaves its pairs available for the next one.
    """
    run_no = ingest_new_records(
        spark, broker, topic, table, str(bundle.folder / "ingested" / table.name), end
    )
    ingested = table.scan(spark)
    new_pairs = dedup_pairs(drop_invalid(ingested)).join(
        _read_processed_pairs(spark, bundle), [TEXT, LABEL], "left_anti"
    )
    batch = drop_invalid_labels(materialize(new_pairs), bundle.load_labels()).select(
        TEXT, LABEL
    )
    n_ingested, n_pairs = run_concurrently(
        spark, ingested.where(F.col("run_no") == run_no).count, batch.count
    )
    run_summary = {"run_no": run_no, "n_landed": n_ingested, "n_pairs": n_pairs}
    if not n_pairs:
        return {**run_summary, "model_version": bundle.manifest()["version"]}

    pairs_path = f"batches/{uuid.uuid4().hex}"
    stratified_holdout(batch).drop("quota").write.parquet(
        str(bundle.folder / pairs_path)
    )
    holdout = spark.read.schema(f"{MESSAGE_SCHEMA}, side string").parquet(
        str(bundle.folder / pairs_path)
    )
    return publish_retrained(bundle, holdout, {**run_summary, "pairs_path": pairs_path})


def _read_processed_pairs(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    paths = [
        str(bundle.folder / receipt["pairs_path"])
        for receipt in bundle.receipts()
        if "pairs_path" in receipt
    ]
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)
