"""Tests for URL classification and rule mining. All URLs are synthetic and are never requested."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from intentloom.llm import queries
from intentloom.llm.queries import URL_RULES
from intentloom.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    MinedRule,
    classify_urls,
    mine_url_rules,
    url_tokens,
)
from tests.helpers import assert_rows_equal, frame, get_physical_plan, read_table_rows
from tests.llm.corpora import assert_preserves_other_columns, with_conflicting_columns

LABELLED_SCHEMA = "page_id long, url string, blocked boolean"


def _make_labelled_urls(seed, n_rows):
    """Generate URLs that are labelled blocked only when they contain both ``free`` and ``prize``."""
    rng = random.Random(seed)
    for page_id in range(n_rows):
        host = rng.choice(["free", "shop", "news"])
        segment = rng.choice(["prize", "help", "about"])
        yield page_id, f"http://{host}.invalid/{segment}/{rng.random():.6f}", (
            host,
            segment,
        ) == ("free", "prize")


def _make_long_labelled_urls(seed, n_rows):
    """Generate URLs with noisy labels and up to 13 frequent tokens each, using nested paths and optional query keys."""
    rng = random.Random(seed)
    for page_id in range(n_rows):
        path = "/".join("abcde"[: rng.randint(3, 5)])
        query_keys = [key for key in "uvwxyz" if rng.random() < 0.75]
        blocked = rng.random() < (0.85 if {"u", "v", "w"} <= set(query_keys) else 0.15)
        yield page_id, f"http://{rng.choice(['shop', 'news'])}.invalid/{path}?{'&'.join(query_keys)}", blocked


def _brute_force_rules(labelled_df, max_rule_tokens):
    baskets = labelled_df.select(url_tokens("url"), "blocked").collect()
    verdicts_by_itemset = defaultdict(list)
    for size in range(1, max_rule_tokens + 1):
        for basket, blocked in baskets:
            for tokens in combinations(sorted(basket), size):
                verdicts_by_itemset[tokens].append(BLOCK if blocked else ALLOW)
    expected = {}
    for tokens, verdicts in verdicts_by_itemset.items():
        for verdict, count in Counter(verdicts).items():
            confidence = count / len(verdicts)
            subsets = (
                subset
                for subset_size in range(1, len(tokens))
                for subset in combinations(tokens, subset_size)
            )
            if (
                count >= 10
                and confidence >= 0.8
                and all(
                    expected.get((subset, verdict), (0,))[0] < confidence
                    for subset in subsets
                )
            ):
                expected[tokens, verdict] = confidence, count / len(baskets)
    return expected


def test_parses_host_and_path_and_applies_longest_listed_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("x://com/de/a\nb#c?d", "com", "/de/a\nb", "com/de/", BLOCK),
        (
            "http://\xc9.example.com/fr/?to=http://example.com/de/",
            "\xc9.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("://", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (
            f"http://{'a.' * 50_000}com/de/",
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            BLOCK,
        ),
    ]
    classified_df = classify_urls(
        frame(spark, [case[:1] for case in cases * 2], "url string"), URL_RULES, []
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases * 2
    )
    assert "Exchange" not in get_physical_plan(classified_df)


def test_prefers_listed_rule_then_first_fully_matching_mined_rule(spark):
    listed_rules = [
        ListedRule(ALLOW, "a.invalid", "/x"),
        ListedRule(ALLOW, "b.invalid"),
        ListedRule(BLOCK, "b.invalid"),
    ]
    mined_rules = [
        MinedRule(("host:a", "query:ok"), ALLOW, 1.0, 0.1),
        MinedRule(("host:a",), BLOCK, 0.9, 0.2),
    ]
    cases = [
        ("http://a.invalid/x", ALLOW, None),
        ("http://a.invalid/y?OK=1", ALLOW, "host:a query:ok"),
        ("http://a.a.invalid/ok", BLOCK, "host:a"),
        ("http://b.invalid/", BLOCK, None),
        ("http://c.invalid/a?ok", ALLOW, None),
    ]
    classified_df = classify_urls(
        frame(spark, [case[:1] for case in cases], "url string"),
        listed_rules,
        mined_rules,
    )
    assert_rows_equal(classified_df.select("url", "verdict", "mined_rule"), cases)


def test_mined_rules_match_brute_force(spark):
    noisy_rows = [
        (page_id, url, blocked ^ (page_id % 11 == 0))
        for page_id, url, blocked in _make_labelled_urls(0, 400)
    ]
    labelled_df = frame(spark, noisy_rows, LABELLED_SCHEMA)
    baskets = [
        (set(tokens), blocked)
        for tokens, blocked in labelled_df.select(
            url_tokens("url"), "blocked"
        ).collect()
    ]
    expected = {}
    for size in (1, 2, 3):
        for tokens in {
            itemset
            for basket, _ in baskets
            for itemset in combinations(sorted(basket), size)
        }:
            labels = [
                blocked for basket, blocked in baskets if basket.issuperset(tokens)
            ]
            for verdict, count in (
                (BLOCK, sum(labels)),
                (ALLOW, len(labels) - sum(labels)),
            ):
                subsets = (
                    subset
                    for subset_size in range(1, size)
                    for subset in combinations(tokens, subset_size)
                )
                max_subset_confidence = max(
                    (expected.get((subset, verdict), (0,))[0] for subset in subsets),
                    default=0,
                )
                if count >= 10 and 0.8 <= count / len(labels) > max_subset_confidence:
                    expected[tokens, verdict] = count / len(labels), count / 400
    rules = mine_url_rules(labelled_df)
    assert {rule[:2]: rule[2:] for rule in rules} == expected
    assert [rule.confidence for rule in rules] == sorted(
        (rule.confidence for rule in rules), reverse=True
    )


def test_short_rules_from_long_urls_match_brute_force(spark):
    labelled_df = frame(spark, _make_long_labelled_urls(0, 300), LABELLED_SCHEMA)
    rules = mine_url_rules(labelled_df, max_rule_tokens=3)
    assert {rule[:2]: rule[2:] for rule in rules} == _brute_force_rules(labelled_df, 3)


def test_token_from_long_allowed_url_does_not_become_block_rule(spark):
    hot_url_rows = [("http://a.b.c.d.e/f/g/h/i/j/free", i < 30) for i in range(1_000)]
    blocked_rows = [(f"http://bad{i}/free", True) for i in range(30)]
    other_rows = [(f"http://other{i}/", i < 540) for i in range(1_970)]
    rules = mine_url_rules(
        frame(
            spark,
            [*hot_url_rows, *blocked_rows, *other_rows],
            "url string, blocked boolean",
        )
    )
    assert [rule[1:] for rule in rules if rule.tokens == ("path:free",)] == [
        (ALLOW, 970 / 1_030, 970 / 3_000)
    ]
    assert (
        classify_urls(frame(spark, [hot_url_rows[0][:1]], "url string"), [], rules)
        .first()
        .verdict
        == ALLOW
    )


def test_rules_of_any_length_match_brute_force(spark):
    labelled_df = frame(spark, _make_long_labelled_urls(1, 300), LABELLED_SCHEMA)
    expected = _brute_force_rules(labelled_df, 13)
    assert max(len(tokens) for tokens, _ in expected) > 4
    assert {rule[:2]: rule[2:] for rule in mine_url_rules(labelled_df)} == expected


def test_blocks_url_that_requires_five_token_rule(spark):
    paths = [segments for size in range(6) for segments in combinations("abcde", size)]
    rows = [
        (f"http://shop.invalid/{'/'.join(segments)}", len(segments) == 5)
        for segments in paths
    ]
    labelled_df = frame(spark, rows * 10, "url string, blocked boolean")
    classified_rows = classify_urls(
        labelled_df, [], mine_url_rules(labelled_df)
    ).collect()
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_rows)


def test_rules_mined_from_sample_classify_unseen_urls(spark):
    rules = mine_url_rules(
        frame(spark, _make_labelled_urls(1, 2_000), LABELLED_SCHEMA), sample_rows=500
    )
    assert [rule.tokens for rule in rules if rule.verdict == BLOCK] == [
        ("host:free", "path:prize")
    ]
    classified_rows = classify_urls(
        frame(spark, _make_labelled_urls(2, 200), LABELLED_SCHEMA), [], rules
    ).collect()
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_rows)


def test_handles_nulls_and_hot_url_with_many_tokens(spark):
    hot_url = "http://hot.invalid/" + "/".join(f"part{i}" for i in range(300))
    rows = [
        *_make_labelled_urls(3, 400),
        *[(1_000, hot_url, True)] * 200,
        (None, None, False),
        (1_001, hot_url, None),
    ]
    labelled_df = frame(spark, rows, LABELLED_SCHEMA)
    classified_rows = classify_urls(
        labelled_df.dropna(subset="blocked"), [], mine_url_rules(labelled_df)
    ).collect()
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_rows)


def test_preserves_other_columns_and_handles_empty_input(spark):
    pages = with_conflicting_columns(
        frame(spark, _make_labelled_urls(4, 30), LABELLED_SCHEMA)
    )
    output_columns = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    assert_preserves_other_columns(
        pages, classify_urls(pages, URL_RULES, mine_url_rules(pages)), output_columns
    )
    assert mine_url_rules(pages.limit(0)) == []
    assert classify_urls(pages.limit(0), URL_RULES, []).isEmpty()


def test_url_verdicts_query_classifies_every_page(spark, data_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, data_dir).collect()
    }
    pages = read_table_rows(data_dir, "pages")
    assert len(rows_by_page_id) == len(pages)
    for page in pages:
        host, path = re.match(r"\w+://([^/]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule, row = (
            max(
                matching_rules,
                key=lambda rule: len(rule.host + rule.path),
                default=None,
            ),
            rows_by_page_id[page["page_id"]],
        )
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert (
            row.verdict == rule.verdict
            if rule
            else row.mined_rule or row.verdict == ALLOW
        )
        assert row.confidence is None or row.confidence == pytest.approx(
            0.9, abs=0.1 + 1e-9
        )
