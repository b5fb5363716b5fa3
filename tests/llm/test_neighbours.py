from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from intentloom.llm import neighbours, queries
from intentloom.llm.neighbours import SearchSettings, nearest_neighbours
from intentloom.llm.probing import MultiProbeLSH, perturbation_order
from tests.helpers import assert_rows_equal, frame, collect_sorted_rows, read_table_rows
from tests.llm.corpora import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    cosine_similarity_matrix,
    with_conflicting_columns,
)


def _make_clustered_vectors(n_rows, spread):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((n_rows // 10, 32))
    return centroids[
        rng.integers(len(centroids), size=n_rows)
    ] + spread * rng.standard_normal((n_rows, 32))


def _compute_recall(result, vectors, query_ids):
    """Validate the rank and score of every returned neighbour, then return recall@5."""
    similarities = cosine_similarity_matrix(vectors)
    rows = collect_sorted_rows(result)
    hits = 0
    np.fill_diagonal(similarities, -2)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, 6)))
    for i, (query_id, rank, neighbour_id, score, _) in enumerate(rows):
        assert score == pytest.approx(
            similarities[query_id, neighbour_id], abs=1e-12
        ) and (rank == 1 or score <= rows[i - 1][3])
        hits += score >= np.sort(similarities[query_id])[-5] - 1e-12
    return hits / len(rows)


def test_probes_start_at_closest_boundaries_and_cover_each_adjacent_bucket_once():
    perturbations = perturbation_order(3, 1_000)
    assert [
        np.flatnonzero(boundaries).tolist() for boundaries in perturbations[:5]
    ] == [[], [0], [1], [0, 1], [2]]
    assert sorted(map(tuple, perturbations[:, :3] - perturbations[:, :2:-1])) == sorted(
        product((-1, 0, 1), repeat=3)
    )


def test_multiprobe_improves_recall_with_small_candidate_sets():
    vectors = _make_clustered_vectors(2_000, 0.3)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = np.argsort(-cosine_similarity_matrix(vectors))[:200, 1]
    recall_by_probes = {}
    for n_probes in (1, 64):
        lsh = replace(MultiProbeLSH.draw(32, 8, 12, n_probes, 0), width=1.5)
        candidates = list(lsh.candidates(unit_vectors, unit_vectors[:200]))
        recall_by_probes[n_probes] = np.mean(
            [nearest_id in ids for nearest_id, ids in zip(nearest_ids, candidates)]
        )
        assert np.mean([len(ids) for ids in candidates]) < 0.05 * len(vectors)
    assert recall_by_probes[1] < 0.6 and recall_by_probes[64] > 0.95


@pytest.mark.parametrize("spread", [0.3, 100], ids=["clustered", "uniform"])
def test_recall_with_multiple_shards_and_query_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "_BLOCK_COMPONENTS", 64 * 300)
    vectors = _make_clustered_vectors(1_500, spread)
    corpus = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = nearest_neighbours(corpus, corpus.where("vec_id % 2 = 0"))
    assert _compute_recall(result, vectors, range(0, 1_500, 2)) > 0.93


def test_returns_neighbours_when_probes_find_no_candidates(spark):
    vectors = _make_clustered_vectors(300, 100)
    corpus = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    selective_settings = SearchSettings(tables=1, slots=40, probes=1, recall=0)
    assert (
        _compute_recall(
            nearest_neighbours(corpus, corpus.limit(9), settings=selective_settings),
            vectors,
            range(9),
        )
        == 1
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = _make_clustered_vectors(900, 1)
    vectors[::3] = vectors[0]
    corpus = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result = nearest_neighbours(corpus, corpus.where("vec_id = 6")).select(
        "rank", "vec_id"
    )
    assert_rows_equal(result, enumerate([0, 3, 9, 12, 15], 1))


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [
        (0, [1e300, 0.0, 0.0]),
        (1, [-1e-300, 0.0, 0.0]),
        *[(2, [3.0, 4.0, 0.0])] * 7,
    ]
    rows = [*valid_rows, (None, [1.0, 0.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
    corpus = with_conflicting_columns(frame(spark, rows, VECTOR_SCHEMA))
    expected = [
        (0, 1, 2, 0.6),
        (0, 2, 1, -1.0),
        (1, 1, 2, -0.6),
        (1, 2, 0, -1.0),
        (2, 1, 0, 0.6),
        (2, 2, 1, -0.6),
    ]
    assert_rows_equal(
        nearest_neighbours(corpus, corpus).drop("sample_recall"), expected
    )


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_without_queries_or_other_vectors(spark, n_rows, n_queries):
    single_row_df = frame(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert nearest_neighbours(
        single_row_df.limit(n_rows), single_row_df.limit(n_queries)
    ).isEmpty()


def test_recall_on_stored_embeddings(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        _compute_recall(
            queries.multiprobe_neighbours(spark, data_dir),
            vectors,
            range(0, len(rows), 50),
        )
        >= 0.95
    )
