"""Near-duplicate detection for embeddings using a robust-pruned flat graph.

1. Deduplicate identical vectors and assign each distinct vector to its few nearest clusters. Clusters too large for
   one task are split into parts; each part is a shard.
2. Build a graph per shard, then merge each vector's adjacency lists across its shards.
3. For each vector, search the merged graph within every shard of its clusters. Candidates are verified in double
   precision and aggregated locally into counts and a spanning forest, so pairs are never written or shuffled. Vectors
   whose beam is saturated with near-duplicates share a batched range expansion.
4. Audit the link counts of vectors held out of the cluster fit against brute force over all vectors, until enough
   linked vectors have been checked. If recall is too low, retry the search with twice the overlap and beam width.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from intentloom.errors import ConfigurationError, VerificationError
from intentloom.llm.components import UnionFind, connected_components
from intentloom.llm.flat_graph import FlatGraph, fit_centroids, nearest_centroids
from intentloom.llm.sampling import bounded_sample, iter_random_blocks
from intentloom.llm.skew import (
    build_block_layout,
    group_by_block,
    explode_salts,
    salt_by_id,
    salted_join,
)
from intentloom.llm.vectors import (
    EMBEDDING,
    VEC_ID,
    Vectors,
    select_vectors_with_id,
    is_valid_vector,
    most_common_dimension,
)
from intentloom.models.sharing import broadcast_model
from intentloom.workspace import materialize_with_cleanup, materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_ADJACENCY_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "clusters": pa.list_(pa.int64()),
        "neighbours": pa.list_(pa.int64()),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["id", "other", "cluster", "shared", "links"], pa.int64())
)
_SAMPLES_PER_CLUSTER = 8
_MAX_ATTEMPTS = 3
_AUDIT_BATCH_SIZE = 8_192
_MAX_PENDING_COUNTS = 256
_RANGE_EXPANSION_FACTOR = 1.5
_FLOAT32_TOLERANCE = 1e-4
# Pairs that only match under a different floating-point summation order should not count as misses.
_FLOAT64_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GraphSettings:
    """Settings for the graph search and recall audit. Clusters are fitted on at most ``sample_rows`` vectors.

    The audit runs until it has checked ``audit_rows`` distinct vectors, including ``audit_linked`` with a link, or the
    whole table. Its cost grows as links get rarer: if fewer than ``audit_linked`` vectors have a link, it compares
    every pair.
    """

    overlap: int = 3
    shard_rows: int = 2_048
    degree: int = 16
    beam: int = 24
    sample_rows: int = 65_536
    audit_rows: int = 1_000
    min_recall: float = 0.95
    audit_linked: int = 100


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
    id_column: str = VEC_ID,
    vector_column: str = EMBEDDING,
) -> DataFrame:
    """Return one row per integer id with ``n_links``, ``component_id``, ``kept`` and the audited ``sample_recall``.

    Vectors are linked only if their cosine similarity is at least ``threshold``. ``n_links`` counts direct links to
    other rows. ``component_id`` is the smallest id in the connected component, and only that row is marked ``kept``.
    If recall is still below ``min_recall`` after three progressively wider searches, the job fails rather than return
    too few links. Recall is null if no two distinct vectors are linked.

    Vectors that are null, zero, not of the most common dimension, or contain a null or non-finite element have no
    links and are kept. Identical valid vectors are always linked. Duplicate ids resolve to the valid vector with the
    greatest hash, and rows with a null id are dropped. Other input columns are not returned.
    """
    if not 0 < threshold <= 1 or settings.overlap << (_MAX_ATTEMPTS - 1) > 32:
        raise ConfigurationError(
            "The threshold must be above 0 and at most 1, and the overlap at most 8"
        )
    rows = select_vectors_with_id(embeddings, id_column, vector_column)
    length, _ = most_common_dimension(rows)
    digests, distinct = _deduplicate_vectors(rows, length)

    search_results, counts, recall = _search_with_recall_check(
        distinct.select("id", "vector", "count"), length, threshold, settings
    )
    groups = (
        distinct.join(counts, "id", "left")
        .join(
            connected_components(search_results.where(F.col("other").isNotNull())),
            "id",
            "left",
        )
        .select(
            *_DIGEST_COLUMNS,
            (F.coalesce("links", F.lit(0)) + F.col("count") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    valid_rows = salted_join(
        digests.dropna(), groups, _DIGEST_COLUMNS, counts=distinct
    ).drop(*_DIGEST_COLUMNS)
    invalid_rows = digests.where(F.isnull(_DIGEST_COLUMNS[0])).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    result_columns = {
        "kept": F.col("id") == F.col("component_id"),
        "sample_recall": F.lit(recall).cast("double"),
    }
    return (
        valid_rows.unionByName(invalid_rows)
        .withColumns(result_columns)
        .withColumnRenamed("id", id_column)
    )


def _deduplicate_vectors(rows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Return each id's vector digest (null if invalid), and each digest's ``vector``, minimum ``id`` and ``count``."""
    digest = F.struct(
        *(F.xxhash64(F.lit(name), "vector").alias(name) for name in _DIGEST_COLUMNS)
    )
    hashed_rows = rows.withColumn("digest", F.when(is_valid_vector(length), digest))
    digests = materialize(
        hashed_rows.groupBy("id")
        .agg(F.max("digest").alias("digest"))
        .select("id", "digest.*")
    )
    digest_stats = (
        digests.dropna()
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("id").alias("id"), F.count("*").alias("count"))
    )
    valid_vectors = (
        rows.where(is_valid_vector(length))
        .withColumn("digest", digest)
        .select("vector", "digest.*")
    )
    return digests, materialize(
        valid_vectors.groupBy(*_DIGEST_COLUMNS)
        .agg(F.first("vector").alias("vector"))
        .join(digest_stats, _DIGEST_COLUMNS)
    )


def _search_with_recall_check(
    distinct: DataFrame, length: int, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float | None]:
    n_rows = distinct.count()
    n_clusters = (
        math.ceil(n_rows * settings.overlap / settings.shard_rows)
        if n_rows > settings.shard_rows
        else 1
    )
    sample_size = min(max(32 * n_clusters, settings.audit_rows), settings.sample_rows)
    sample = Vectors.of(bounded_sample(distinct, n_rows, sample_size).toArrow(), length)
    exact_counts = _sample_exact_link_counts(
        distinct, n_rows, sample, threshold + _FLOAT64_TOLERANCE, settings
    )
    centres = _cluster_centres(sample, n_clusters, threshold)
    for _ in range(_MAX_ATTEMPTS):
        search_results = materialize_with_cleanup(
            distinct.sparkSession,
            partial(_search, distinct, centres, threshold, settings),
        )
        counts = materialize(_count_links(search_results))
        if not exact_counts:
            return search_results, counts, None
        found_counts = dict(
            counts.where(F.col("id").isin(list(exact_counts))).collect()
        )
        # Large groups can mask missed pairs in link-weighted recall, so mean per-vector recall must pass too.
        recalls = [
            min(found_counts.get(vector_id, 0) / links, 1.0)
            for vector_id, links in exact_counts.items()
        ]
        recall = float(
            min(
                np.mean(recalls),
                np.average(recalls, weights=list(exact_counts.values())),
            )
        )
        if recall >= settings.min_recall:
            return search_results, counts, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise VerificationError(
        f"The graph search found only {recall:.1%} of the audited links"
    )


def _cluster_centres(sample: Vectors, n_clusters: int, threshold: float) -> np.ndarray:
    """Fit k-means centroids, dropping any within ``threshold`` of an earlier one to avoid splitting duplicate groups."""
    if not len(sample):
        return np.ones((1, sample.values.shape[1]), np.float32)
    centres = fit_centroids(
        sample.directions(np.float32),
        min(n_clusters, math.ceil(len(sample) / _SAMPLES_PER_CLUSTER)),
    )
    keep_mask = np.zeros(len(centres), bool)
    for i, centre in enumerate(centres):
        keep_mask[i] = not (keep_mask & (centres @ centre >= threshold)).any()
    return centres[keep_mask]


def _sample_exact_link_counts(
    distinct: DataFrame,
    n_rows: int,
    training_sample: Vectors,
    threshold: float,
    settings: GraphSettings,
) -> dict[int, int]:
    """Return exact link counts for linked vectors, sampling blocks until the audit targets in ``settings`` are met."""
    length = training_sample.values.shape[1]

    def iter_audit_blocks() -> Iterator[Vectors]:
        """Yield held-out vectors first. Centroids are biased towards the training sample, so it is audited last."""
        if len(training_sample) < n_rows:
            for rows in iter_random_blocks(
                distinct, n_rows, settings.audit_rows, _AUDIT_BATCH_SIZE
            ):
                block = Vectors.of(rows.toArrow(), length)
                yield block[~np.isin(block.ids, training_sample.ids)]
        for start in range(0, len(training_sample), _AUDIT_BATCH_SIZE):
            yield training_sample[start : start + _AUDIT_BATCH_SIZE]

    exact_counts, n_audited = {}, 0
    for audited in filter(len, iter_audit_blocks()):
        exact_counts |= _true_counts(distinct, audited, length, threshold)
        n_audited += len(audited)
        if (
            n_audited >= settings.audit_rows
            and len(exact_counts) >= settings.audit_linked
        ):
            break
    return exact_counts


def _true_counts(
    distinct: DataFrame, audited: Vectors, length: int, threshold: float
) -> dict[int, int]:
    """Count each audited vector's links by brute force, excluding its exact duplicates and omitting zero counts."""

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(audited), np.int64)
        directions = audited.directions()
        for batch in batches:
            for start in range(0, len(batch), 1024):
                block = batch.slice(start, 1024)
                candidates = Vectors.of(block, length)
                is_match = (directions @ candidates.directions().T >= threshold) & (
                    audited.ids[:, None] != candidates.ids
                )
                links += is_match @ block["count"].to_numpy()
        yield pa.record_batch({"id": audited.ids, "links": links}).filter(links > 0)

    return dict(
        distinct.mapInArrow(count_partition_links, "id long, links long")
        .groupBy("id")
        .sum("links")
        .collect()
    )


def _search(
    distinct: DataFrame, centres: np.ndarray, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return ``_SEARCH_RESULT_SCHEMA`` rows: forest edges (``id, other``) and counts (``id, cluster, shared, links``)."""
    length = centres.shape[1]
    overlap = min(settings.overlap, len(centres))
    broadcast_centres = broadcast_model(centres, centres.nbytes, "The cluster centres")

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = nearest_centroids(
                Vectors.of(batch, length).directions(np.float32),
                broadcast_centres.value,
                overlap,
            )
            yield batch.append_column(
                "clusters",
                _to_list_array(nearest.ravel(), np.full(len(batch), overlap)),
            )

    def build_shard_graph(block: pa.Table) -> pa.Table:
        if block["low"][0] != block["high"][0]:
            return _ADJACENCY_SCHEMA.empty_table()
        shard = block.sort_by("id")
        shard_vectors = Vectors.of(shard, length)
        points = shard_vectors.directions(np.float32)
        adjacency = FlatGraph.build(
            points, settings.degree, settings.beam, _expansion_threshold(threshold)
        ).adjacency
        is_edge = adjacency < len(shard_vectors)
        neighbours = _to_list_array(
            shard_vectors.ids[adjacency[is_edge]], is_edge.sum(axis=1)
        )
        return pa.table(
            [shard["id"], shard["clusters"], neighbours], schema=_ADJACENCY_SCHEMA
        )

    def search_cogroup(block: pa.Table, adjacency: pa.Table) -> pa.Table:
        with_neighbours = block.sort_by("id").append_column(
            "neighbours", adjacency.sort_by("id")["neighbours"]
        )
        return _search_block(with_neighbours, length, threshold, settings.beam)

    assigned = materialize(
        distinct.mapInArrow(
            assign_clusters, f"{distinct.schema.toDDL()}, clusters array<long>"
        )
    )
    cluster_sizes = (
        assigned.select(F.explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .count()
        .collect()
    )
    # If the sample yields too few clusters, let shards grow up to 16x before splitting clusters into parts.
    mean_cluster_size = sum(size for _, size in cluster_sizes) / len(centres)
    max_shard_rows = 2 * min(
        max(settings.shard_rows, mean_cluster_size), 16 * settings.shard_rows
    )
    part_counts = {
        cluster: math.ceil(size / max_shard_rows) for cluster, size in cluster_sizes
    }
    clusters = [
        {"cluster": cluster, "parts": n, "blocks": math.comb(n + 1, 2)}
        for cluster, n in part_counts.items()
    ]
    layout, n_blocks = build_block_layout(
        distinct.sparkSession, clusters, "cluster long, parts long"
    )

    def group_by_part_pair(rows: DataFrame, *columns: str) -> GroupedData:
        """Group rows into one block per unordered pair of a cluster's parts, including self-pairs."""
        salted_rows = (
            rows.withColumn("cluster", F.explode("clusters"))
            .join(layout, "cluster")
            .withColumn("part", salt_by_id("parts"))
            .withColumn("met", explode_salts(F.col("parts")))
            .withColumns(
                {"low": F.least("part", "met"), "high": F.greatest("part", "met")}
            )
        )
        return group_by_block(
            salted_rows.selectExpr(
                *columns, "first_block + high * (high + 1) DIV 2 + low AS block"
            ),
            n_blocks,
        )

    # The build and search steps use an identical shuffle of the vectors, so Spark writes it only once.
    group_vectors = partial(
        group_by_part_pair,
        assigned,
        *assigned.columns,
        "cluster",
        "part",
        "low",
        "high",
    )
    adjacency_lists = group_vectors().applyInArrow(
        build_shard_graph, from_arrow_schema(_ADJACENCY_SCHEMA)
    )
    merged_neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
        "neighbours"
    )
    grouped_adjacency = group_by_part_pair(
        adjacency_lists.groupBy("id", "clusters").agg(merged_neighbours),
        "id",
        "neighbours",
    )
    return (
        group_vectors()
        .cogroup(grouped_adjacency)
        .applyInArrow(search_cogroup, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    )


def _search_block(
    block: pa.Table, length: int, threshold: float, beam: int
) -> pa.Table:
    accumulator = _MatchAccumulator(block, length, threshold)
    directions = accumulator.vectors.directions(np.float32)
    min_similarity = threshold - _FLOAT32_TOLERANCE
    expansion_threshold = min(min_similarity, _expansion_threshold(threshold))
    parts = block["part"].to_numpy()
    low = block["low"][0].as_py()
    high = block["high"][0].as_py()
    for query_part, target_part in {(low, high), (high, low)}:
        query_indices = np.flatnonzero(parts == query_part)
        target_indices = np.flatnonzero(parts == target_part)
        if not len(target_indices):
            continue
        graph = FlatGraph(
            directions[target_indices],
            _build_local_adjacency(block.take(target_indices)),
        )
        closest = graph.closest(
            directions[query_indices], beam, expansion_threshold, low == high
        )
        is_beam_full = (closest < graph.size).all(axis=1)
        sparse_queries = query_indices[~is_beam_full]
        dense_queries = query_indices[is_beam_full]
        for query, point in graph.expand_each(
            directions[sparse_queries],
            closest[~is_beam_full],
            min_similarity,
            expansion_threshold,
        ):
            accumulator.verify_pairs(sparse_queries[query], target_indices[point])
        for query, point in graph.expand_together(
            directions[dense_queries],
            closest[is_beam_full],
            min_similarity,
            expansion_threshold,
        ):
            accumulator.verify_block(dense_queries[query], target_indices[point])
    return accumulator.findings(block["cluster"][0])


class _MatchAccumulator:
    """Verifies candidate matches, given as row indices in a block, and stores only counts and a spanning forest."""

    def __init__(self, block: pa.Table, length: int, threshold: float):
        self.vectors = Vectors.of(block, length)
        self._threshold = threshold
        self._copies = block["count"].to_numpy()
        self._clusters = (
            pc.list_flatten(block["clusters"]).to_numpy().reshape(len(block), -1)
        )
        self._cluster_set = np.unique(self._clusters, axis=0, return_inverse=True)[1]
        self._forest = UnionFind(len(block))
        self._counts = [
            _SEARCH_RESULT_SCHEMA.empty_table().select(["id", "shared", "links"])
        ]

    def verify_pairs(self, query: np.ndarray, point: np.ndarray) -> None:
        is_match = (
            self.vectors[query].cosines(self.vectors[point]) >= self._threshold
        ) & (query != point)
        query, point = query[is_match], point[is_match]
        self._forest.link(query, point)
        self._count(query, point, self._copies[point])

    def verify_block(self, queries: np.ndarray, points: np.ndarray) -> None:
        """Verify every query against every point, aggregating by cluster set instead of materializing pairs."""
        points = points[np.argsort(self._cluster_set[points])]
        cosines = (
            self.vectors[queries].directions() @ self.vectors[points].directions().T
        )
        is_match = cosines >= self._threshold + _FLOAT64_TOLERANCE
        row, column = np.nonzero(
            ~is_match & (cosines >= self._threshold - _FLOAT64_TOLERANCE)
        )
        self.verify_pairs(queries[row], points[column])
        is_match &= queries[:, None] != points
        self._forest.link_block(queries, points, is_match)
        group_starts = np.flatnonzero(np.diff(self._cluster_set[points], prepend=-1))
        links = np.add.reduceat(is_match * self._copies[points], group_starts, axis=1)
        row, column = np.nonzero(links)
        self._count(queries[row], points[group_starts[column]], links[row, column])

    def findings(self, cluster: pa.Scalar) -> pa.Table:
        link_counts = _sum_link_counts(pa.concat_tables(self._counts))
        link_counts = link_counts.append_column(
            "cluster", pa.repeat(cluster, len(link_counts))
        )
        tables = [
            _SEARCH_RESULT_SCHEMA.empty_table(),
            link_counts,
            self._forest.spanning_links(self.vectors.ids),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _count(self, query: np.ndarray, point: np.ndarray, links: np.ndarray) -> None:
        if not len(query):
            return
        is_shared = (
            self._clusters[query, :, None] == self._clusters[point, None, :]
        ).any(axis=2)
        shared_bitmask = is_shared @ (1 << np.arange(self._clusters.shape[1]))
        self._counts.append(
            _sum_link_counts(
                pa.table(
                    {
                        "id": self.vectors.ids[query],
                        "shared": shared_bitmask,
                        "links": links,
                    }
                )
            )
        )
        if len(self._counts) > _MAX_PENDING_COUNTS:
            self._counts = [_sum_link_counts(pa.concat_tables(self._counts))]


def _count_links(search_results: DataFrame) -> DataFrame:
    """Return ``id, links`` without double-counting matches.

    Matches are counted by the set of clusters they share with the vector. Every cluster in that set was searched for
    the same matches, so take the maximum count across them.
    """
    per_cluster = (
        search_results.where(F.col("other").isNull())
        .repartition("id")
        .groupBy("id", "shared", "cluster")
    )
    max_counts = (
        per_cluster.agg(F.sum("links").alias("links"))
        .groupBy("id", "shared")
        .agg(F.max("links").alias("links"))
    )
    return max_counts.groupBy("id").agg(F.sum("links").alias("links"))


def _build_local_adjacency(shard: pa.Table) -> np.ndarray:
    """Convert merged adjacency lists to padded shard-local indices.

    Edges leaving this shard are dropped; they are traversed in the shard that created them.
    """
    neighbours = shard["neighbours"].combine_chunks()
    target = (
        pc.index_in(neighbours.flatten(), shard["id"]).fill_null(len(shard)).to_numpy()
    )
    source = neighbours.value_parent_indices().to_numpy()[target < len(shard)]
    slot = np.arange(len(source)) - np.searchsorted(source, source)
    adjacency = np.full((len(shard), slot.max(initial=0) + 1), len(shard))
    adjacency[source, slot] = target[target < len(shard)]
    return np.sort(adjacency)


def _expansion_threshold(threshold: float) -> float:
    """Return the minimum cosine similarity for range expansion, widening the angle to bridge gaps at the threshold."""
    return math.cos(_RANGE_EXPANSION_FACTOR * math.acos(threshold))


def _sum_link_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by(["id", "shared"], use_threads=False).aggregate(
        [("links", "sum")]
    )
    return totals.rename_columns({"links_sum": "links"})


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
