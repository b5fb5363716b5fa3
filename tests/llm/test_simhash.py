import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.llm import queries, simhash
from intentloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from intentloom.llm.vantage import (
    VantagePointTree,
    build_bands,
    find_pairs_within_distance,
)
from tests.helpers import assert_rows_equal, frame, read_table_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    make_documents_df,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)


def _compute_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def _brute_force_pairs(points, max_distance):
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            ).tolist(),
        )
    )


def _expected_clusters(texts):
    points = np.array([_compute_fingerprint(text) for text in texts], np.uint64)
    components = find_connected_components(
        range(len(texts)), _brute_force_pairs(points, 4)
    )
    return [
        (i, f"{point:016x}", components[i], components[i] == i)
        for i, point in enumerate(points.tolist())
    ]


def _make_fingerprints(n_random):
    """Generate random fingerprints, chains of variants 1 to 6 bits apart, and one dense cluster."""
    rng = random.Random(0)
    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_random))]
    for i in range(n_random):
        base_point = rng.choice(points) if i % 3 else points[5]
        points.append(
            base_point
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(list(dict.fromkeys(points)), np.uint64)


def _find_pairs(points, max_distance):
    batches = (
        batch
        for band in build_bands(max_distance)
        for batch in find_pairs_within_distance(points, points, max_distance, band)
    )
    return {
        (min(pair), max(pair))
        for batch in batches
        for pair in zip(*batch)
        if pair[0] != pair[1]
    }


@pytest.mark.parametrize("reach", [0, 1, 3, 4, 7, 20])
def test_vp_tree_pairs_match_brute_force(reach):
    points = _make_fingerprints(1_500)
    assert _find_pairs(points, reach) == _brute_force_pairs(points, reach)


def test_compares_all_fingerprints_that_collide_in_a_band():
    points = np.unique(_make_fingerprints(1_000) & ~build_bands(4)[0].mask)
    assert _find_pairs(points, 4) == _brute_force_pairs(points, 4)


def test_bands_cover_every_pair_within_max_distance():
    for max_distance in range(65):
        bands = build_bands(max_distance)
        assert sum(band.reach + 1 for band in bands) > max_distance
        assert sorted(
            bit for band in bands for bit in range(64) if int(band.mask) >> bit & 1
        ) == list(range(64))


def test_shard_fan_out_per_fingerprint_is_low():
    points = np.random.default_rng(0).integers(2**64, size=2**16, dtype=np.uint64)
    visits = 0
    for band in build_bands(4):
        masked = points & band.mask
        tree = VantagePointTree.fit(masked, 10)
        visits += sum(
            len(leaf_queries)
            for _, leaf_queries in tree.leaves_near(
                masked, band.reach, tree.leaf_of(masked)
            )
        )
    assert visits < 25 * len(points)


@pytest.mark.parametrize(
    "settings", [{"shingle_words": 0}, {"max_distance": -1}, {"max_distance": 65}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ConfigurationError):
        find_near_duplicate_groups(make_documents_df(spark, ["a text"]), **settings)


def test_triangle_inequality_prunes_most_leaves():
    points = _make_fingerprints(1_500)
    tree = VantagePointTree.fit(points, 8)
    visits = sum(
        len(leaf_queries)
        for _, leaf_queries in tree.leaves_near(points, 4, np.zeros(len(points)))
    )
    assert visits < 0.3 * tree.n_leaves * len(points)


@pytest.mark.parametrize(
    "deepest", [14, 1], ids=["many shards", "shards cut into parts"]
)
def test_preserves_connected_components_across_shard_boundaries(
    spark, monkeypatch, deepest
):
    monkeypatch.setattr(simhash, "_DEEPEST_TOP", deepest)
    points = _make_fingerprints(1_000)
    fingerprints_df = frame(
        spark, enumerate(points.view(np.int64).tolist()), "id long, fingerprint long"
    )
    edges = link_similar_fingerprints(fingerprints_df, 4, shard_size=200).collect()
    ids = range(len(points))
    assert find_connected_components(ids, edges) == find_connected_components(
        ids, _brute_force_pairs(points, 4)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint(b" One\ttwo  THREE ", 4)
        == spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    )


def test_edge_case_long_and_duplicate_texts_match_brute_force(spark):
    rng = random.Random(2)
    original = generate_text(rng, 1_500)
    duplicates = [
        original.upper(),
        *(f"{original} {generate_text(rng, n_extra)}" for n_extra in range(0, 120, 3)),
        *[original] * 150,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 140_000),
        "a b c d a",
        "x " * 70_000,
        *duplicates,
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert_rows_equal(
        groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint")),
        _expected_clusters(texts),
    )


def test_keeps_one_row_per_group_and_preserves_other_columns(spark):
    rows = [
        (3, "the same text"),
        (3, "the same text"),
        (4, "The  same text"),
        (5, "another"),
        (None, "another"),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOC_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])
    assert_preserves_other_columns(docs, deduplicated_df)


def test_returns_no_groups_for_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_near_dedup_query_matches_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert_rows_equal(
        queries.simhash_near_dedup(spark, data_dir), _expected_clusters(texts)
    )
