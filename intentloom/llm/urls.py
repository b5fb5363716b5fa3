"""URL filtering with allowlist and blocklist rules, falling back to association rules mined from labelled URLs.

FP-growth finds the frequent itemsets of URL tokens for each verdict. An itemset becomes a rule if it meets the support
and confidence thresholds and has higher confidence than all its proper subsets. URLs are matched to rules through an
inverted token index.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from intentloom.errors import ConfigurationError
from intentloom.llm.columns import ascii_lower, text_or_empty, with_struct_fields
from intentloom.llm.pattern_growth import ConditionalPatternBase
from intentloom.llm.sampling import sample_by_id
from intentloom.models.sharing import broadcast_model
from intentloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_VERDICT_TYPE = pa.struct(
    {
        **dict.fromkeys(["rule", "verdict", "mined_rule"], pa.string()),
        "confidence": pa.float64(),
    }
)
_MINED_RULE_SCHEMA = pa.schema(
    {
        "ranks": pa.list_(pa.int32()),
        "verdict": pa.string(),
        "n": pa.int64(),
        "confidence": pa.float64(),
    }
)


class ListedRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """An association rule from ``tokens`` to ``verdict``.

    ``support`` is the fraction of labelled URLs with all the tokens and this verdict. ``confidence`` is the fraction
    with this verdict among the URLs that have all the tokens.
    """

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def url_host(url_column: str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(text_or_empty(url_column), _URL_PARTS_PATTERN, 1)
    )


def url_path(url_column: str) -> Column:
    """Extract the path: everything after the host, up to a ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url_column), _URL_PARTS_PATTERN, 2)


def url_tokens(url_column: str) -> Column:
    """Return the distinct host, path and query tokens, each prefixed with its URL component, such as ``host:shop``."""

    def tokenize_component(component: str, regex_group: int) -> Column:
        text = ascii_lower(
            F.regexp_extract(text_or_empty(url_column), _URL_PARTS_PATTERN, regex_group)
        )
        return F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            lambda token: F.concat(F.lit(f"{component}:"), token),
        )

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def mine_url_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_examples: int = 10,
    max_rule_tokens: int | None = None,
    sample_rows: int = 1_000_000,
    url_column: str = "url",
    blocked_column: str = "blocked",
) -> list[MinedRule]:
    """Mine allow and block rules from URLs with a boolean label, sorted by descending confidence and support.

    Mining runs on a seeded sample of about ``sample_rows`` labelled rows, and each rule needs at least ``min_examples``
    supporting rows. Within the sample, support and confidence are exact and count every token of every URL. Every rule
    with higher confidence than all its proper subsets is returned, with no length limit unless ``max_rule_tokens`` is
    set. Run time is exponential in the number of frequent tokens that vary independently.

    Rows with a null label are ignored, and rows are not deduplicated. Returns no rules if there are too few rows.
    """
    if not (0 < min_support <= 1 and 0 <= min_confidence <= 1):
        raise ConfigurationError(
            "Support must be above 0, and support and confidence at most 1"
        )
    examples = labelled_df.where(F.col(blocked_column).isNotNull()).select(
        F.xxhash64("*").alias("id"),
        url_tokens(url_column).alias("tokens"),
        F.col(blocked_column).alias("blocked"),
    )
    examples = materialize(examples)
    examples = sample_by_id(examples, examples.count(), sample_rows)
    n_examples = examples.count()
    min_count = max(min_support * n_examples, min_examples - 0.5, 0.5)
    if n_examples < min_count:
        return []

    token_counts = (
        examples.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    token_counts = token_counts.where(F.col("count") >= min_count).collect()
    vocabulary = [
        row.token
        for row in sorted(token_counts, key=lambda row: (-row["count"], row.token))
    ]

    def mine_pattern_base(prefix_paths: pa.Table) -> pa.Table:
        rank = prefix_paths["rank"][0].as_py()
        paths = prefix_paths["path"].combine_chunks()
        rule_rows = []
        for verdict, opposite_verdict in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
            pattern_base = ConditionalPatternBase.of(
                rank,
                paths,
                prefix_paths[verdict].to_numpy(),
                prefix_paths[opposite_verdict].to_numpy(),
            )
            for ranks, support_count, confidence in pattern_base.rules(
                min_count, min_confidence, max_rule_tokens
            ):
                rule_rows.append(
                    {
                        "ranks": ranks,
                        "verdict": verdict,
                        "n": support_count,
                        "confidence": confidence,
                    }
                )
        return pa.Table.from_pylist(rule_rows, _MINED_RULE_SCHEMA)

    rules_df = (
        _count_prefix_paths(examples, vocabulary)
        .groupBy("rank")
        .applyInArrow(mine_pattern_base, from_arrow_schema(_MINED_RULE_SCHEMA))
    )
    rules = [
        MinedRule(
            tuple(sorted(vocabulary[rank] for rank in ranks)),
            verdict,
            confidence,
            support_count / n_examples,
        )
        for ranks, verdict, support_count, confidence in rules_df.collect()
    ]
    return _prune_redundant_rules(rules)


def _count_prefix_paths(examples: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Count URLs by verdict for each token ``rank`` and its prefix ``path`` of preceding ranks."""
    n_bytes = sum(len(token) + 128 for token in vocabulary)
    broadcast_ranks = broadcast_model(
        {token: rank for rank, token in enumerate(vocabulary)},
        n_bytes,
        "The URL vocabulary",
    )

    def encode_tokens(token_lists: pa.Array) -> pa.Array:
        ranks = broadcast_ranks.value
        baskets = [
            sorted(ranks[token] for token in tokens if token in ranks)
            for tokens in token_lists.to_pylist()
        ]
        return pa.array(baskets, pa.list_(pa.int32()))

    return (
        examples.select(
            F.arrow_udf(encode_tokens, "array<int>")("tokens").alias("basket"),
            "blocked",
        )
        .groupBy("basket")
        .agg(
            F.count_if(~F.col("blocked")).alias(ALLOW),
            F.count_if("blocked").alias(BLOCK),
        )
        .select("*", F.posexplode("basket").alias("place", "rank"))
        .groupBy("rank", F.slice("basket", 1, F.col("place")).alias("path"))
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
    )


def _prune_redundant_rules(rules: Sequence[MinedRule]) -> list[MinedRule]:
    confidence_by_rule = {
        (rule.tokens, rule.verdict): rule.confidence for rule in rules
    }

    def improves_confidence(rule: MinedRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        return all(
            confidence_by_rule.get((subset, rule.verdict), 0) < rule.confidence
            for subset in subsets
        )

    return sorted(
        filter(improves_confidence, rules),
        key=lambda r: (-r.confidence, -r.support, len(r.tokens), r),
    )


class _RuleIndex:
    """An index of listed rules by host and mined rules by token."""

    def __init__(
        self, listed_rules: Iterable[ListedRule], mined_rules: Sequence[MinedRule]
    ):
        self._mined = mined_rules
        self._by_host = defaultdict(list)
        self._by_token = defaultdict(list)
        for rule in listed_rules:
            self._by_host[rule.host].append(rule)
        for rule_id, rule in enumerate(mined_rules):
            for token in rule.tokens:
                self._by_token[token].append(rule_id)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def judge(self, host: str, path: str, tokens: Sequence[str]) -> dict:
        host_labels = host.split(".")[-self._most_labels :]
        domains = (".".join(host_labels[start:]) for start in range(len(host_labels)))
        matching_rules = [
            rule
            for domain in domains
            for rule in self._by_host.get(domain, ())
            if path.startswith(rule.path)
        ]
        if matching_rules:
            rule = max(
                matching_rules,
                key=lambda rule: (
                    len(rule.host + rule.path),
                    len(rule.host),
                    rule.verdict == BLOCK,
                ),
            )
            return {"rule": rule.host + rule.path, "verdict": rule.verdict}
        hit_counts = Counter(
            rule_id for token in tokens for rule_id in self._by_token.get(token, ())
        )
        matching_ids = [
            rule_id
            for rule_id, count in hit_counts.items()
            if count == len(self._mined[rule_id].tokens)
        ]
        if not matching_ids:
            return {"verdict": ALLOW}
        best_rule = self._mined[min(matching_ids)]
        return {
            "verdict": best_rule.verdict,
            "mined_rule": " ".join(best_rule.tokens),
            "confidence": best_rule.confidence,
        }


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and the matched listed ``rule``, or ``mined_rule`` and ``confidence``.

    The longest matching listed rule takes precedence, with ties broken by the longer host, then in favour of ``block``.
    Otherwise the first mined rule whose tokens all appear in the URL applies. URLs that match no rule are allowed. A
    URL that is null or has no ``://`` gets an empty host and path and is allowed. Rows are classified independently,
    without a shuffle.
    """
    n_bytes = sum(len(repr(rule)) + 256 for rule in (*listed_rules, *mined_rules))
    broadcast_index = broadcast_model(
        _RuleIndex(listed_rules, mined_rules), n_bytes, "The URL rules"
    )

    def classify_batch(hosts: pa.Array, paths: pa.Array, tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(
                broadcast_index.value.judge,
                hosts.to_pylist(),
                paths.to_pylist(),
                tokens.to_pylist(),
            ),
            _VERDICT_TYPE,
        )

    classify_udf = F.arrow_udf(
        classify_batch,
        "rule string, verdict string, mined_rule string, confidence double",
    )
    parsed_df = pages.withColumns(
        {"host": url_host(url_column), "path": url_path(url_column)}
    )
    return with_struct_fields(
        parsed_df,
        classify_udf("host", "path", url_tokens(url_column)),
        _VERDICT_TYPE.names,
    )
