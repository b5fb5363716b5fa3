import math
import re
from unittest.mock import Mock

import numpy as np
import pytest

from intentloom.errors import VerificationError
from intentloom.llm import embedding_dedup, queries
from intentloom.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from intentloom.llm.flat_graph import FlatGraph
from tests.helpers import assert_rows_equal, frame, collect_sorted_rows, read_table_rows
from tests.llm.corpora import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    cosine_similarity_matrix,
    find_connected_components,
    with_conflicting_columns,
)


def _make_unit_vectors(*degrees):
    return np.array(
        [
            [math.cos(math.radians(angle)), math.sin(math.radians(angle)), 0.0]
            for angle in degrees
        ]
    )


def _make_near_duplicate_vectors(n_rows, noise):
    """Generate vectors in equal thirds: one cluster with some exact duplicates, near-duplicate pairs, and singletons."""
    rng, third = np.random.default_rng(0), n_rows // 3
    vectors = rng.standard_normal((n_rows, 48))
    vectors[:third] = vectors[0]
    vectors[third : 2 * third : 2] = vectors[third + 1 : 2 * third : 2]
    vectors[third // 4 :] += noise * rng.standard_normal(vectors[third // 4 :].shape)
    return rng.permutation(vectors)


def _brute_force_dedup(vectors):
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    np.fill_diagonal(adjacency, False)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(row.sum()), components[vec_id], components[vec_id] == vec_id)
        for vec_id, row in enumerate(adjacency)
    ]


def _run_dedup(spark, vectors, **settings):
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return find_near_duplicate_vectors(vectors_df, 0.95, GraphSettings(**settings))


def test_pruning_drops_occluded_neighbours():
    points = _make_unit_vectors(0, 30, 35, 40, -50).astype(np.float32)
    assert FlatGraph.build(points, 4, 8, crowded=0.99).adjacency[0].tolist() == [
        1,
        4,
        5,
        5,
    ]


def test_transitive_duplicates_form_one_component(spark):
    inside_angle, outside_angle = (
        math.degrees(math.acos(0.95 + delta)) for delta in (1e-9, -1e-9)
    )
    result_df = _run_dedup(
        spark,
        _make_unit_vectors(
            30, 15, 0, 100, 100 + inside_angle, 200, 200 + outside_angle
        ),
    )
    expected = [
        (0, 1, 0),
        (1, 2, 0),
        (2, 1, 0),
        (3, 1, 3),
        (4, 1, 3),
        (5, 0, 5),
        (6, 0, 6),
    ]
    assert_rows_equal(result_df.select("vec_id", "n_links", "component_id"), expected)


def test_finds_cluster_larger_than_shard_and_cross_shard_pairs(spark):
    vectors = _make_near_duplicate_vectors(1_500, 0.1)
    assert_rows_equal(
        _run_dedup(spark, vectors, shard_rows=200).drop("sample_recall"),
        _brute_force_dedup(vectors),
    )


@pytest.mark.parametrize(
    "overlap", [3, 1], ids=["usual overlap", "widened by the audit"]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, overlap):
    vectors = _make_near_duplicate_vectors(1_200, 0.22)
    result_rows = collect_sorted_rows(
        _run_dedup(spark, vectors, shard_rows=100, overlap=overlap)
    )
    counts, true_counts = (
        np.array([row[1] for row in rows])
        for rows in (result_rows, _brute_force_dedup(vectors))
    )
    assert (counts <= true_counts).all() and np.mean(
        counts[true_counts > 0] / true_counts[true_counts > 0]
    ) > 0.94
    assert result_rows[0][4] >= 0.95


def test_batched_range_search_covers_per_query_results_without_duplicates():
    vectors = _make_near_duplicate_vectors(1_500, 0.22)
    points = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    graph = FlatGraph.build(points, 16, 24, crowded=0.9)
    search_args = points, graph.closest(points, 24, 0.9, are_points=True), 0.95, 0.9
    pair_counts = np.zeros((len(points), len(points)), int)
    for block in graph.expand_together(*search_args):
        pair_counts[np.ix_(*block)] += 1
    assert pair_counts.max() == 1
    assert all(pair_counts[pairs].all() for pairs in graph.expand_each(*search_args))


def test_dense_arc_links_only_neighbours_within_threshold(spark):
    vectors = _make_unit_vectors(
        *np.linspace(0, 120, 700), *np.linspace(200, 210, 60), 60, 60
    )
    assert_rows_equal(
        _run_dedup(spark, vectors).drop("sample_recall"), _brute_force_dedup(vectors)
    )


def test_index_build_and_search_reuse_vector_shuffle(spark):
    vectors = _make_near_duplicate_vectors(300, 0.1)
    distinct_df = frame(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    ).selectExpr("*", "1L AS count")
    matches_df = embedding_dedup._search(
        distinct_df, vectors[:4].astype(np.float32), 0.95, GraphSettings()
    )
    matches_df.collect()
    final_plan = (
        matches_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = re.findall(
        r"(Reused)?Exchange.*?(shufflepartitionidpassthrough|hashpartitioning)",
        final_plan,
    )
    assert sorted(reused for reused, _ in shuffles) == ["", "", "", "Reused"]


def test_raises_when_recall_stays_zero(spark, monkeypatch):
    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup, "_search", lambda *args: original_search(*args).limit(0)
    )
    with pytest.raises(VerificationError, match="0.0%"):
        _run_dedup(spark, _make_unit_vectors(0, 1))


def test_single_missed_pair_triggers_retry_with_wider_beam(spark, monkeypatch):
    vectors = np.random.default_rng(0).standard_normal((400, 48))
    vectors[1] = vectors[0] + 0.01
    original_search = embedding_dedup._search

    def return_empty_for_default_beam(distinct_df, centroids, threshold, settings):
        matches_df = original_search(distinct_df, centroids, threshold, settings)
        return (
            matches_df.limit(0) if settings.beam == GraphSettings.beam else matches_df
        )

    monkeypatch.setattr(embedding_dedup, "_search", return_empty_for_default_beam)
    assert_rows_equal(
        _run_dedup(spark, vectors, audit_rows=10),
        [(*row, 1.0) for row in _brute_force_dedup(vectors)],
    )


def test_recall_audit_samples_enough_duplicates_held_out_from_clustering(
    spark, monkeypatch
):
    fit_spy = Mock(wraps=embedding_dedup._cluster_centres)
    count_spy = Mock(wraps=embedding_dedup._true_counts)
    monkeypatch.setattr(embedding_dedup, "_cluster_centres", fit_spy)
    monkeypatch.setattr(embedding_dedup, "_true_counts", count_spy)
    vectors = _make_near_duplicate_vectors(900, 0.1)
    _run_dedup(spark, vectors, shard_rows=300, audit_rows=20)
    audited_ids = [
        vec_id
        for call in count_spy.call_args_list
        for vec_id in call.args[1].ids.tolist()
    ]
    duplicate_ids = {
        vec_id for vec_id, n_links, *_ in _brute_force_dedup(vectors) if n_links
    }
    assert set(audited_ids).isdisjoint(fit_spy.call_args.args[0].ids.tolist())
    assert (
        len(duplicate_ids.intersection(audited_ids)) >= 100
        and len(set(audited_ids)) == len(audited_ids) < 450
    )


def test_recall_is_null_without_links_to_audit(spark):
    result_df = _run_dedup(spark, _make_unit_vectors(0, 0, 90)).select(
        "vec_id", "n_links", "sample_recall"
    )
    assert_rows_equal(result_df, [(0, 1, None), (1, 1, None), (2, 0, None)])
    assert dict(result_df.dtypes)["sample_recall"] == "double"


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    valid_rows = [
        (0, [1e300, 0.0, 0.0]),
        (1, [1e-300, 0.0, 0.0]),
        *[(2, [1.0, -0.0, 0.0])] * 3,
        (2, None),
        (3, [1, 0, 0]),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 10))
    vectors_df = with_conflicting_columns(
        frame(
            spark, [*valid_rows, (None, [1.0, 0.0, 0.0]), *invalid_rows], VECTOR_SCHEMA
        )
    )
    expected = [
        *((vec_id, 3, 0, vec_id == 0) for vec_id in range(4)),
        *((vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df).drop("sample_recall"), expected
    )


@pytest.mark.parametrize("rows", [[], [(7, None)]], ids=["no rows", "no usable row"])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_rows_equal(
        find_near_duplicate_vectors(frame(spark, rows, VECTOR_SCHEMA)),
        [(vec_id, 0, vec_id, True, None) for vec_id, _ in rows],
    )


def test_dedup_query_matches_brute_force(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = _brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert_rows_equal(
        queries.embedding_near_dedup(spark, data_dir).drop("sample_recall"), expected
    )
