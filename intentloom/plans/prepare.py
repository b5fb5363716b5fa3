"""Clean and deduplicate a raw corpus, fill its template slots and write stratified splits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentloom.functions.text import has_slot
from intentloom.names import LABEL, ROW_ID, SEED, SPLIT, TEXT
from intentloom.operators.cleaning import drop_invalid, is_complete
from intentloom.operators.findings import require_no_violations, report, require_columns
from intentloom.operators.gates import (
    enforce_corpus_gates,
    label_coverage,
    split_leakage,
)
from intentloom.operators.sizing import SizedTable
from intentloom.operators.splitting import assign_splits, split_quotas
from intentloom.operators.templates import DEFAULT_SLOTS, Slot, filled_text
from intentloom.sources.csv import CsvSource
from intentloom.sources.datasets import stage_new_version, write_messages, write_splits
from intentloom.workspace import materialize, run_concurrently

SOURCE_TEXT = "source_text"

# Status values assigned to each distinct source text.
KEPT = "kept"
CONFLICT = "conflict"
UNFILLED = "unfilled_slot"
FILLED_CONFLICT = "conflict_after_filling"
FILLED_DUPLICATE = "duplicate_after_filling"


@dataclass(frozen=True)
class PreparedCorpus:
    """The distinct source texts with their ``status`` and ``split_name`` (if kept), and the splits' path and summary."""

    texts: DataFrame
    splits_folder: str
    summary: DataFrame


def assign_text_status(
    corpus: DataFrame, slots: Sequence[Slot], seed: int = SEED
) -> DataFrame:
    """Return one row per distinct clean text (``source_text``) with its filled text, label and ``status``.

    Slot filling can create duplicates. If their labels conflict, none is kept. Otherwise the first is kept, ordered
    by ``row_id``, or by source text if the corpus has no such column.
    """
    row_id_aggs = [F.min(ROW_ID).alias(ROW_ID)] if ROW_ID in corpus.columns else []
    texts = (
        drop_invalid(corpus)
        .groupBy(F.col(TEXT).alias(SOURCE_TEXT))
        .agg(
            F.min(LABEL).alias(LABEL),
            (F.min(LABEL) != F.max(LABEL)).alias("_conflict"),
            *row_id_aggs,
        )
        .withColumn(TEXT, filled_text(SOURCE_TEXT, slots, seed))
    )
    # Source texts are already deduplicated, so each window holds only distinct templates with the same filled text.
    dedup_window = Window.partitionBy(TEXT, "_conflict").orderBy(
        ROW_ID if row_id_aggs else SOURCE_TEXT
    )
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.col("_conflict"), CONFLICT)
        .when(has_slot(TEXT), UNFILLED)
        .when(
            F.min(LABEL).over(unbounded_window) != F.max(LABEL).over(unbounded_window),
            FILLED_CONFLICT,
        )
        .when(F.row_number().over(dedup_window) > 1, FILLED_DUPLICATE)
        .otherwise(KEPT)
    )
    return texts.withColumn("status", status).drop("_conflict")


def get_accepted_messages(
    corpus: DataFrame, slots: Sequence[Slot], seed: int = SEED
) -> DataFrame:
    """Return the filled text and label of each message in ``corpus`` that preparation accepts."""
    return (
        assign_text_status(corpus, slots, seed)
        .where(F.col("status") == KEPT)
        .select(TEXT, LABEL)
    )


def compute_validated_quotas(messages: DataFrame, strict: bool = False) -> SizedTable:
    """Compute quotas for materialized messages. Report labels too rare to cover all splits, or raise if ``strict``."""
    quotas = split_quotas(messages)
    missing_labels = (
        label_coverage(quotas.frame).where("is_missing").select(SPLIT, LABEL)
    )
    (require_no_violations if strict else report)(
        missing_labels, "Intents are missing from a split"
    )
    return quotas


def prepare_messages(
    corpus: DataFrame,
    output: str,
    slots: Sequence[Slot] = DEFAULT_SLOTS,
    seed: int = SEED,
    strict: bool = False,
) -> PreparedCorpus:
    """Prepare raw messages, writing ``splits`` and ``quarantine/records`` under ``output``.

    By default, records that fail validation are quarantined with a ``reason``. With ``strict``, they raise an error
    before anything is written to ``output``. The splits include ``row_id`` if the corpus has it.
    """
    require_columns(corpus, (TEXT, LABEL), "The corpus")
    if strict:
        enforce_corpus_gates(corpus, slots)
    texts = materialize(assign_text_status(corpus, slots, seed))
    if strict:
        require_no_violations(
            texts.where(F.col("status") == FILLED_CONFLICT),
            "Filled texts have several intents",
        )
    accepted = texts.where(F.col("status") == KEPT)
    quotas = compute_validated_quotas(accepted, strict)
    splits, n_accepted = run_concurrently(
        corpus.sparkSession,
        lambda: materialize(assign_splits(accepted, quotas, seed)),
        lambda: quotas.frame.agg(F.sum("n_total")).first()[0] or 0,
    )

    splits_folder = f"{output}/splits"
    columns = [name for name in (ROW_ID, TEXT, LABEL) if name in splits.columns]
    with stage_new_version(
        corpus.sparkSession, f"{output}/quarantine/records"
    ) as quarantine_path:
        summary, _ = run_concurrently(
            corpus.sparkSession,
            lambda: write_splits(
                splits, splits_folder, columns, n_accepted, _require_no_leakage
            ),
            lambda: _rejected_records(corpus, texts).write.parquet(quarantine_path),
        )
    all_texts = splits.unionByName(
        texts.where(F.col("status") != KEPT), allowMissingColumns=True
    )
    return PreparedCorpus(all_texts, splits_folder, summary)


def prepare_corpus(
    source: CsvSource,
    output: str,
    slots: Sequence[Slot] = DEFAULT_SLOTS,
    seed: int = SEED,
    strict: bool = False,
) -> PreparedCorpus:
    """Run :func:`prepare_messages` on a CSV source. Rejected files are listed in ``quarantine/files``."""
    rejected_files = source.rejected()
    if strict:
        require_no_violations(
            rejected_files, "CSV files lack required columns or have broken quotes"
        )
    # Materialize because CSV parsing is expensive and the records are read again for the quarantine output.
    prepared = prepare_messages(
        materialize(source.messages()), output, slots, seed, strict
    )
    write_messages(rejected_files, f"{output}/quarantine/files")
    return prepared


def _require_no_leakage(stored: DataFrame) -> None:
    digests = stored.select(F.unhex(F.md5(TEXT)).alias("text_md5"), SPLIT)
    leaks = split_leakage(digests, "text_md5").withColumn("text_md5", F.hex("text_md5"))
    require_no_violations(leaks, "Texts occur in several splits")


def _rejected_records(corpus: DataFrame, texts: DataFrame) -> DataFrame:
    has_null = F.isnull(TEXT) | F.isnull(LABEL)
    incomplete = corpus.where(~is_complete()).withColumn(
        "reason", F.when(has_null, "missing").otherwise("blank")
    )
    invalid_texts = texts.where(
        F.col("status").isin(CONFLICT, UNFILLED, FILLED_CONFLICT)
    )
    reasons = SizedTable.of(
        invalid_texts.select(
            F.col(SOURCE_TEXT).alias(TEXT), F.col("status").alias("reason")
        )
    )
    return incomplete.unionByName(reasons.join_onto(drop_invalid(corpus), [TEXT]))
