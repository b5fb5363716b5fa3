"""Weighted mixing of data sources using capped water-filling.

A word budget is allocated to sources in proportion to their weights. Any source that would exceed ``max_epochs`` is
capped, and its excess is redistributed to the others by weight until every target is feasible. Each source is then
repeated for as many full epochs as fit its target, and a seeded sample of whole documents fills the remainder.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.functions.draws import uniform
from intentloom.llm.columns import DOC_ID, TEXT, unique_column_name, text_or_empty
from intentloom.operators.sizing import SizedTable, local_frame
from intentloom.workspace import materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_BUCKET_ROWS = 256


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that sets each document's copy count from its source and id, so text is never shuffled."""

    sizes: DataFrame
    rules: SizedTable
    seed: int
    id_column: str
    source_column: str

    def decisions(self) -> DataFrame:
        """Return each row's id, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` word count."""
        copies = _copies(F.col("rule"), F.col("draw"))
        return self.rules.join_onto(self.sizes, ["key"]).select(
            F.col("id").alias(self.id_column),
            F.col("source").alias(self.source_column),
            "size",
            "rule.source_size",
            "rule.target",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus by repeating each row of the planned ``docs``, unchanged, per its copy count."""
        key_column, rule_column, copy_column = (
            unique_column_name(docs, name) for name in ("key", "rule", "copy")
        )
        rules = self.rules.select(
            F.col("key").alias(key_column), F.col("rule").alias(rule_column)
        )
        joined = rules.join_onto(
            docs.withColumn(key_column, _source_key(self.source_column)), [key_column]
        )
        copies = _copies(F.col(rule_column), uniform(self.seed, self.id_column)).cast(
            "int"
        )
        return joined.withColumn(
            copy_column, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(key_column, rule_column, copy_column)


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 42,
    id_column: str = DOC_ID,
    source_column: str = "source",
    text_column: str = TEXT,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_ratio`` times the word count of ``docs``, split on ASCII whitespace.

    If ``weights`` is a mapping, unlisted sources get weight 0. A sequence is assigned round-robin to the sources in
    code point order, nulls last. If the budget exceeds the combined caps, every weighted source stops at its cap. A
    source's sampled word count is within half a document of its target, and no document gets more than
    ``ceil(max_epochs)`` copies. The plan depends on ids and ``seed``, not on partitioning or row order.

    Null text has no words, a null source is treated as its own source, and sources with no words are excluded.
    Duplicate rows are all counted; rows with the same source and id (including null) are sampled together. Empty input
    produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in (*weight_values, budget_ratio, max_epochs)
    ):
        raise ConfigurationError(
            "A mix needs weights; they, its budget and its epochs must be finite and not negative"
        )
    doc_sizes = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            _source_key(source_column).alias("key"),
            F.regexp_count(text_or_empty(text_column), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            uniform(seed, id_column).alias("draw"),
        )
    )
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    targets = _water_fill(_assign_weights(sources, weights), budget_ratio, max_epochs)
    return MixPlan(
        doc_sizes,
        _build_sampling_rules(doc_sizes, targets),
        seed,
        id_column,
        source_column,
    )


def _source_key(source_column: str) -> Column:
    """Return a non-null join key that preserves the source's sort order, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col(source_column).cast("string")), F.lit("1")
    )


def _assign_weights(sources: DataFrame, weights: SourceWeights) -> SizedTable:
    if isinstance(weights, Mapping):
        weight_rows = (
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        )
        weight_lookup = local_frame(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        weight_lookup = weight_lookup.select(
            _source_key("source").alias("key"), "weight"
        )
        return SizedTable.of(
            sources.join(weight_lookup, "key", "left").fillna({"weight": 0.0})
        )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    assigned_weight = F.array(*(F.lit(float(weight)) for weight in weights))[
        weight_index
    ]
    return (
        SizedTable.of(sources)
        .with_rank("rank", ["key"])
        .with_columns({"weight": assigned_weight})
    )


def _water_fill(
    sources: SizedTable, budget_ratio: float, max_epochs: float
) -> SizedTable:
    """Add each source's ``target`` by raising the level (words per unit of weight) until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * float(budget_ratio) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.frame.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.with_columns({"target": F.least(weight * level, cap)})
        level = next_level


def _build_sampling_rules(doc_sizes: DataFrame, targets: SizedTable) -> SizedTable:
    """Compute each source's number of full epochs and the random draws that get an extra copy.

    Word counts are aggregated by draw into about √n buckets. Buckets that fit the partial epoch are selected in full.
    Only the boundary bucket is processed row by row, so no single task has to sort or collect a whole source.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.with_columns(
        {
            "epochs": epochs,
            "fraction": F.col("target") - epochs * F.col("source_size"),
            "zones": F.ceil(F.least(F.col("rows") / _MIN_BUCKET_ROWS, F.sqrt("rows"))),
        }
    )
    bucketed = (
        quotas.where(F.col("fraction") > 0)
        .select("key", "fraction", "zones")
        .join_onto(doc_sizes, ["key"])
    )
    bucketed = bucketed.withColumn("zone", F.floor(F.col("draw") * F.col("zones")))
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("zone")
    ) - F.col("words")
    boundary_buckets = (
        bucketed.groupBy("key", "fraction", "zone")
        .agg(F.sum("size").alias("words"))
        .withColumn("missing", F.col("fraction") - preceding_words)
        .where((F.col("missing") > 0) & (F.col("missing") <= F.col("words")))
        .select("key", "zone", "missing")
    )
    boundary_samples = (
        SizedTable.of(boundary_buckets)
        .join_onto(bucketed, ["key", "zone"])
        .groupBy("key", "missing", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("key")
        .applyInArrow(
            _sample_boundary_bucket, "key string, below double, extra array<double>"
        )
    )
    rule = F.struct("source_size", "target", "epochs", "below", "extra").alias("rule")
    return SizedTable.of(
        quotas.frame.join(boundary_samples, "key", "left").select("key", rule)
    )


def _sample_boundary_bucket(zone: pa.Table) -> pa.Table:
    """Greedily select rows that fit, in draw order, then the smallest skipped row if it gets closer to the target."""
    remaining_words = zone["missing"][0].as_py()
    skipped, extra_draws = [], []
    for draw, size in sorted(zip(zone["draw"].to_pylist(), zone["size"].to_pylist())):
        if size > remaining_words:
            skipped.append((size, draw))
            continue
        remaining_words -= size
        if skipped:
            extra_draws.append(draw)
    if skipped and min(skipped)[0] < 2 * remaining_words:
        extra_draws.append(min(skipped)[1])
    threshold = skipped[0][1] if skipped else math.nextafter(draw, 1)
    return pa.table(
        {
            "key": zone["key"][:1],
            "below": [threshold],
            "extra": pa.array([extra_draws], pa.list_(pa.float64())),
        }
    )


def _copies(rule: Column, draw: Column) -> Column:
    has_extra_copy = (draw < rule["below"]) | F.array_contains(rule["extra"], draw)
    return rule["epochs"] + F.when(has_extra_copy, 1).otherwise(0)
