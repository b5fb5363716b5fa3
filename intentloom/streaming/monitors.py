"""Stateful streaming monitors for the labelled topic: class balance, new text/label pairs and label conflicts.

No watermarks are used, so late records are always counted. Message text is never kept in the state store, and hot keys
are pre-aggregated map-side before any shuffle.
Only updated keys are written. Counts never decrease, so a key's maximum logged value is its current value.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intentloom.names import LABEL, MESSAGE_SCHEMA, TEXT
from intentloom.operators.records import labeled_messages
from intentloom.sources.storage import StoragePath
from intentloom.streaming.runs import StreamRun, read_updates


def count_intents(records: DataFrame, output: str, run: StreamRun) -> StreamingQuery:
    """Write running counts of labelled records per UTC day and label to the ``output`` directory."""
    day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(record_ts) / 86400))) AS record_day"
    )
    counts = (
        labeled_messages(records)
        .groupBy(day, LABEL)
        .agg(F.count("*").alias("n_records"))
    )
    return run.log_updates(counts, output)


def read_intent_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts written by :func:`count_intents`."""
    updates = read_updates(
        spark, output, f"record_day date, {LABEL} string, n_records long"
    )
    return updates.groupBy("record_day", LABEL).agg(
        F.max("n_records").alias("n_records")
    )


def deduplicate_pairs(
    records: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Append the first occurrence of each text/label pair to the ``output`` directory.

    The state holds a 32-byte digest per pair, regardless of text length. ``dropDuplicates`` alone would shuffle all
    duplicates of a pair to one task, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                [TEXT, LABEL], use_threads=False
            ).aggregate([]).to_batches()

    pairs = (
        labeled_messages(records)
        .select(TEXT, LABEL)
        .mapInArrow(deduplicate_batches, MESSAGE_SCHEMA)
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(LABEL), LABEL, TEXT), 256))
    distinct_pairs = (
        pairs.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )
    return run.log_updates(distinct_pairs, output, large_state=True)


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the distinct pairs written by :func:`deduplicate_pairs`."""
    return read_updates(spark, output, MESSAGE_SCHEMA)


def monitor_label_conflicts(
    records: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Track texts that appear with more than one label and write them to the ``output`` directory.

    Each micro-batch is read once and its counts per text and label are appended to a log. Conflicts for the batch's
    texts are then aggregated from the log's digest, label and count columns. Earlier texts are not reread, and no
    state store is used.
    """
    log_dir, conflicts_dir = (
        StoragePath(records.sparkSession, output) / name
        for name in ("counts", "conflicts")
    )
    conflicts_dir.make_folder()

    def update_conflicts(batch_df: DataFrame, batch_key: str) -> None:
        pair_counts = batch_df.groupBy(TEXT, LABEL).agg(F.count("*").alias("n_records"))
        (log_dir / batch_key).write_dataset_once(
            pair_counts.withColumn("digest", F.unhex(F.md5(TEXT)))
        )
        schema = f"{MESSAGE_SCHEMA}, n_records long, digest binary"
        log_df, updates_df = (
            read_updates(batch_df.sparkSession, str(p), schema)
            for p in (log_dir, log_dir / batch_key)
        )
        conflict_counts = (
            log_df.join(updates_df.select("digest").distinct(), "digest", "left_semi")
            .groupBy("digest")
            .agg(
                F.count_distinct(LABEL).alias("n_intents"),
                F.sum("n_records").alias("n_records"),
            )
            .where("n_intents > 1")
        )
        conflicts_df = (
            conflict_counts.join(updates_df.select("digest", TEXT), "digest")
            .drop("digest")
            .distinct()
        )
        (conflicts_dir / batch_key).write_dataset_once(conflicts_df)

    return run.for_each_batch(
        labeled_messages(records).select(TEXT, LABEL), update_conflicts
    )


def read_conflicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``n_intents`` and ``n_records`` per text written by :func:`monitor_label_conflicts`."""
    updates = read_updates(
        spark, f"{output}/conflicts", f"{TEXT} string, n_intents long, n_records long"
    )
    return updates.groupBy(TEXT).agg(
        F.max("n_intents").alias("n_intents"), F.max("n_records").alias("n_records")
    )


MONITORS = {
    "counts": count_intents,
    "pairs": deduplicate_pairs,
    "conflicts": monitor_label_conflicts,
}
