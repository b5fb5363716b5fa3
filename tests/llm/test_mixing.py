import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from intentloom.errors import ConfigurationError
from intentloom.llm import queries
from intentloom.llm.mixing import plan_mix
from tests.helpers import assert_rows_equal, frame, collect_sorted_rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, text string"


def _make_equal_length_documents(doc_counts):
    """Build the given number of ten-word documents for each source."""
    sources = [source for source, n_docs in doc_counts.items() for _ in range(n_docs)]
    return [(doc_id, source, "word " * 10) for doc_id, source in enumerate(sources)]


def _compute_source_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, share in shares.items()
                if share > 2 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def _assert_matches_targets(decisions, rows):
    word_counts = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in rows
    ]
    source_sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    for doc_id, source, size in word_counts:
        source_sizes[source] += size
        doc_sizes[source][doc_id] += size
    targets = _compute_source_targets(source_sizes)
    expected = [
        (doc_id, source, size, source_sizes[source], float(targets[source]))
        for doc_id, source, size in word_counts
    ]
    assert_rows_equal(
        decisions.select("doc_id", "source", "size", "source_size", "target"), expected
    )
    for row in decisions.collect():
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max(doc_sizes[source].values()) / 2
        for source, target in targets.items()
    )


def test_redistributed_budget_can_trigger_another_source_cap(spark):
    docs = frame(
        spark,
        _make_equal_length_documents({"a": 10, "b": 28, "c": 62, "unweighted": 50}),
        SCHEMA,
    )
    totals = (
        plan_mix(docs, {"a": 1, "b": 1, "c": 1}, max_epochs=2)
        .decisions()
        .groupBy("source", "target")
        .sum("taken")
    )
    assert_rows_equal(
        totals,
        [
            ("a", 200.0, 200),
            ("b", 560.0, 560),
            ("c", 740.0, 740),
            ("unweighted", 0.0, 0),
        ],
    )


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    mix = plan_mix(
        frame(spark, _make_equal_length_documents({"a": 4, None: 6}), SCHEMA),
        {"a": 1, None: 5},
        budget_ratio=9,
        max_epochs=2.5,
    )
    assert_rows_equal(
        mix.decisions().groupBy("source", "target").sum("taken"),
        [("a", 100.0, 100), (None, 150.0, 150)],
    )


def test_matches_targets_with_edge_case_rows_and_skewed_source(spark, either_route):
    rng = random.Random(0)
    sources = [
        "hot",
        "hot",
        "hot",
        "a",
        "B",
        "",
        None,
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ]
    rows = [
        (doc_id, rng.choice(sources), "word " * rng.randrange(60))
        for doc_id in range(3_000)
    ]
    rows += [
        (5_000 + i, "odd", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 20_000])
    ]
    rows += [*rows[:20], (None, "a", "no id"), (6_000, "wordless", None)]
    _assert_matches_targets(
        queries.plan_training_mix(frame(spark, rows, SCHEMA)).decisions(), rows
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = frame(spark, _make_equal_length_documents({"a": 900, "b": 700}), SCHEMA)
    plans = (
        plan_mix(docs, [1]),
        plan_mix(docs.repartition(5), [1]),
        plan_mix(docs, [1], seed=7),
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(plan.decisions()) for plan in plans
    )
    assert baseline == repartitioned != reseeded


def test_apply_replicates_rows_as_planned_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        frame(spark, _make_equal_length_documents({"a": 30, "b": 40}), SCHEMA)
    )
    mix = plan_mix(docs, [3, 1])
    planned_copies = Counter(
        {row.doc_id: row.copies for row in mix.decisions().collect()}
    )
    assert Counter(
        row.doc_id for row in mix.apply(docs).collect()
    ) == planned_copies and set(planned_copies.values()) == {0, 1, 2}
    assert_preserves_other_columns(docs, mix.apply(docs))


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = frame(spark, [], SCHEMA)
    assert plan_mix(docs, [1]).apply(docs).isEmpty()
    with pytest.raises(ConfigurationError):
        plan_mix(docs, {"a": -1})


def test_source_mix_query_matches_targets(spark, data_dir):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_table_rows(data_dir, "documents")
    ]
    _assert_matches_targets(queries.source_mix(spark, data_dir), rows)
