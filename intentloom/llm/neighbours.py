"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

The corpus is partitioned by id into shards, each of which holds all hash tables for its own rows. This spreads skewed
buckets across all shards and lets a task deduplicate a query's candidates from different tables before scoring them.
Queries are sent to the shards in blocks, and only each shard's top ``k`` results per query are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.llm.probing import MultiProbeLSH
from intentloom.llm.sampling import bounded_sample
from intentloom.llm.skew import SHARD, IS_PROBE, probe_shards
from intentloom.llm.vectors import (
    EMBEDDING,
    VEC_ID,
    Vectors,
    select_vectors_with_id,
    is_valid_vector,
    most_common_dimension,
)
from intentloom.workspace import materialize

_NEIGHBOUR_SCHEMA = "query_id long, id long, score double"
_BLOCK_COMPONENTS = 2**21
_MIN_SHARD_SIZE = 2_000
_MIN_BUCKET_WIDTH = 0.1
_BISECTION_STEPS = 5


@dataclass(frozen=True)
class SearchSettings:
    """LSH index parameters. The bucket width is tuned on ``audit_queries`` sampled queries to reach ``recall``."""

    tables: int = 48
    slots: int = 14
    probes: int = 64
    recall: float = 0.97
    audit_queries: int = 256
    seed: int = 42


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
    id_column: str = VEC_ID,
    vector_column: str = EMBEDDING,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id, rank, <id_column>, score, sample_recall``.

    Rows with the query's own id are excluded. ``score`` is the exact cosine similarity in double precision, with ties
    broken by the smaller id. ``sample_recall`` is the recall of the index on the sampled queries, measured against a
    brute-force search of the whole corpus. A query whose probes return fewer than ``k`` rows falls back to brute force,
    so it gets fewer than ``k`` results only if the corpus is too small.

    A row is ignored if its id is null, or if its vector is null, zero, not of the corpus's most common dimension, or
    has a null or non-finite component. Duplicate ids count once, with their highest score. Other columns are dropped.
    """
    if k < 1 or not 0 <= settings.recall <= 1:
        raise ConfigurationError(
            "A search needs k of at least 1 and a recall from 0 to 1"
        )
    corpus = select_vectors_with_id(corpus, id_column, vector_column)
    queries = select_vectors_with_id(queries, id_column, vector_column)
    dim, n_rows = most_common_dimension(corpus)
    corpus = corpus.where(is_valid_vector(dim))
    queries = materialize(queries.where(is_valid_vector(dim)))
    n_queries = queries.count()

    sample = Vectors.of(
        bounded_sample(queries, n_queries, settings.audit_queries).toArrow(), dim
    )
    lsh = MultiProbeLSH.draw(
        dim, settings.tables, settings.slots, settings.probes, settings.seed
    )
    lsh, recall = _fit_bucket_width(
        lsh, *_find_exact_neighbours(corpus, sample, k, dim), settings.recall
    )

    results = materialize(_search(corpus, queries, (n_rows, n_queries), lsh, k, dim))
    complete_ids = results.where(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if n_fallback := fallback_queries.count():
        complete_results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        results = complete_results.unionByName(
            _search(corpus, fallback_queries, (n_rows, n_fallback), None, k, dim)
        )
    return results.select(
        "query_id",
        "rank",
        F.col("id").alias(id_column),
        "score",
        F.lit(recall).alias("sample_recall"),
    )


def _search(
    corpus: DataFrame,
    queries: DataFrame,
    row_counts: tuple[int, int],
    lsh: MultiProbeLSH | None,
    k: int,
    dim: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates with their ranks. Search by brute force if ``lsh`` is None."""

    def search_shard(corpus_table: pa.Table, query_table: pa.Table) -> pa.Table:
        shard = Vectors.of(corpus_table, dim)
        query_vectors = Vectors.of(query_table, dim)
        candidates = repeat(slice(None))
        if lsh and len(shard):
            candidates = lsh.candidates(shard.directions(), query_vectors.directions())
        query_idx, corpus_idx, scores = _rerank(shard, query_vectors, candidates, k)
        return pa.table(
            {
                "query_id": query_vectors.ids[query_idx],
                "id": shard.ids[corpus_idx],
                "score": scores,
            }
        )

    def tag_rows(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.select(
            "id", "vector", F.lit(0).alias(SHARD), F.lit(is_probe).alias(IS_PROBE)
        )

    block_rows = _BLOCK_COMPONENTS // max(dim, 64) + 1
    rows_per_core = math.ceil(
        row_counts[0] / corpus.sparkSession.sparkContext.defaultParallelism
    )
    limits = min(block_rows, max(rows_per_core, _MIN_SHARD_SIZE)), 2 * block_rows
    combined = tag_rows(corpus, False).union(tag_rows(queries, True))
    matches = probe_shards(
        combined, {0: row_counts}, limits, search_shard, _NEIGHBOUR_SCHEMA
    )
    return _best(
        matches.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score")),
        k,
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _rerank(
    corpus: Vectors, queries: Vectors, candidates: Iterable[np.ndarray | slice], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, corpus indices and cosine similarities of each query's top ``k`` distinct candidate ids."""
    indices = np.arange(len(corpus))
    # Keep enough rows for k distinct ids to remain after removing duplicates and the query's own id.
    shortlist_size = k + 1 + len(corpus) - len(np.unique(corpus.ids))
    results = [(indices[:0], indices[:0], np.empty(0))]
    for query_idx, rows in zip(range(len(queries)), candidates):
        scores = corpus[rows].cosines(queries[query_idx])
        rows = indices[rows]
        min_score = (
            np.partition(scores, -shortlist_size)[-shortlist_size]
            if len(rows) > shortlist_size
            else -np.inf
        )
        top_idx = np.flatnonzero(
            (scores >= min_score) & (corpus.ids[rows] != queries.ids[query_idx])
        )
        top_idx = top_idx[np.lexsort((corpus.ids[rows[top_idx]], -scores[top_idx]))]
        top_idx = top_idx[
            np.sort(np.unique(corpus.ids[rows[top_idx]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_idx), query_idx), rows[top_idx], scores[top_idx])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _find_exact_neighbours(
    corpus: DataFrame, sample: Vectors, k: int, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned unit vectors of the sampled queries and their exact neighbours, using one corpus scan."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_rows = []
        for batch in batches:
            rows = pa.concat_batches([*top_rows, batch])
            query_idx, corpus_idx, scores = _rerank(
                Vectors.of(rows, dim), sample, repeat(slice(None)), k
            )
            top_rows = [rows.take(np.unique(corpus_idx))]
        if top_rows:
            yield rows.take(corpus_idx).append_column(
                "query_id", pa.array(query_idx)
            ).append_column("score", pa.array(scores))

    schema = f"{corpus.schema.toDDL()}, query_id long, score double"
    ground_truth = _best(corpus.mapInArrow(scan_partition, schema), k).toArrow()
    return (
        sample.directions()[ground_truth["query_id"].to_numpy()],
        Vectors.of(ground_truth, dim).directions(),
    )


def _fit_bucket_width(
    lsh: MultiProbeLSH,
    queries: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
) -> tuple[MultiProbeLSH, float]:
    """Bisect for the smallest bucket width that reaches ``target_recall``. A large enough width gives full recall."""
    if not len(queries):
        return lsh, 1.0
    batches = np.array_split(np.arange(len(queries)), len(queries) // 256 + 1)

    def compute_recall(width: float) -> float:
        trial_lsh = replace(lsh, width=width)
        collisions = (
            trial_lsh.probes(queries[batch])
            == trial_lsh.buckets(neighbours[batch])[..., None]
            for batch in batches
        )
        return sum(int(mask.any(axis=(1, 2)).sum()) for mask in collisions) / len(
            queries
        )

    high = max(
        2 * float(np.median(np.linalg.norm(queries - neighbours, axis=1))),
        _MIN_BUCKET_WIDTH,
    )
    while compute_recall(high) < target_recall:
        high *= 2
    low = high / 2
    for _ in range(_BISECTION_STEPS):
        mid = math.sqrt(low * high)
        low, high = (low, mid) if compute_recall(mid) >= target_recall else (mid, high)
    return replace(lsh, width=high), compute_recall(high)
