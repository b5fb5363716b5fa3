"""Schemas and loaders for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.models.bundle import ModelBundle
from intentloom.models.onnx_export import OnnxClassifier, OnnxExport
from intentloom.names import SPLIT
from intentloom.operators.labels import Labels
from intentloom.operators.parity import INT8
from intentloom.operators.sizing import collect_at_most
from intentloom.operators.templates import Slot, slots_from_table
from intentloom.plans.ingest import MAX_TOPIC_PARTITIONS
from intentloom.sources.lakehouse import LakehouseTable
from intentloom.sources.topics import (
    LABELED_TOPIC,
    RECORD_SCHEMA,
    FolderBroker,
    Offsets,
)
from intentloom.workspace import make_unique_path, run_concurrently

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "corpus_files": "file_id long, file_name string, content string",
    "corpus_rows": "row_id long, instruction string, intent string",
    "split_messages": "row_id long, split_name string, instruction string, intent string",
    "retrain_batches": "batch_id long, instruction string, intent string",
    "epoch_predictions": "row_id long, model_name string, epoch int, actual_id long, predicted_id long",
    "export_logits": "row_id long, model_form string, split_name string, actual_id long, logits array<float>",
    "candidate_models": (
        "model_name string, tokenizer string, learning_rate double, model_size_mb double, latency_1_ms double"
    ),
    "intent_labels": "label_id long, intent string",
    "template_slots": "slot_name string, value_prefix string, low long, high long, choices array<string>",
    "token_vocab": "token_id long, tokenizer string, token string",
    "model_exports": "export_name string, tokenizer string, max_length int, graph binary",
}

N_INTENTS = 27
DEPLOYED_MODEL = "intent-encoder"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return table(spark, data_dir, "split_messages").where(F.col(SPLIT) == split)


def intent_labels(spark: SparkSession, data_dir: str) -> Labels:
    return Labels.from_table(table(spark, data_dir, "intent_labels"))


def template_slots(spark: SparkSession, data_dir: str) -> tuple[Slot, ...]:
    return slots_from_table(table(spark, data_dir, "template_slots"))


def create_replay_broker(data_dir: str) -> FolderBroker:
    return FolderBroker(table_path(data_dir, "topic_records"))


def get_midpoint_offsets(spark: SparkSession, data_dir: str) -> Offsets:
    """Return the first offset after the midpoint of each partition's offset range in the labelled topic."""
    offset_expr = F.expr(
        "min(record_offset) + (max(record_offset) - min(record_offset)) DIV 2 + 1"
    )
    offsets = (
        create_replay_broker(data_dir)
        .read(spark, LABELED_TOPIC)
        .groupBy("partition_no")
        .agg(offset_expr)
    )
    return dict(collect_at_most(offsets, MAX_TOPIC_PARTITIONS, "topic partitions"))


def model_exports(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, OnnxExport]:
    return OnnxExport.from_tables(
        table(spark, data_dir, "model_exports"),
        table(spark, data_dir, "token_vocab"),
        names,
    )


def load_deployed_classifier(spark: SparkSession, data_dir: str) -> OnnxClassifier:
    exports, labels = run_concurrently(
        spark,
        lambda: model_exports(spark, data_dir, INT8),
        lambda: intent_labels(spark, data_dir),
    )
    return OnnxClassifier(exports[INT8], labels)


def create_deployed_bundle(spark: SparkSession, data_dir: str) -> str:
    """Write the deployed export, its tokenizer and the labels to a new bundle and return its path."""
    path = make_unique_path(spark, "bundle")
    ModelBundle(spark, path).publish_export(
        load_deployed_classifier(spark, data_dir), DEPLOYED_MODEL, INT8
    )
    return path


def new_lakehouse_table(spark: SparkSession) -> LakehouseTable:
    """Return a handle to a not-yet-created table in a unique namespace under the shared directory."""
    location = make_unique_path(spark, "lakehouse")
    namespace = location.rpartition("/")[2].replace("-", "_")
    return LakehouseTable(f"{namespace}.commands", namespace_location=location)
