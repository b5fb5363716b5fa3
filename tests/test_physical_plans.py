"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloom.operators import gates, profile
from intentloom.operators.cleaning import dedup_pairs, dedup_text
from intentloom.operators.labels import encode_labels, label_vocabulary
from intentloom.operators.records import labeled_messages
from intentloom.operators.splitting import stratified_split
from intentloom.operators.templates import DEFAULT_SLOTS
from intentloom.plans.prepare import assign_text_status
from intentloom.queries import batches, candidates, corpus, exports, splits, tables
from tests.helpers import get_physical_plan

N_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return messages where a third share the same text, with AQE disabled so plans do not change at runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session.range(N_ROWS, numPartitions=4).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, 'hello', concat('message ', id)) AS instruction",
        "IF(id % 3 = 0, 'hot', string(id % 5)) AS intent",
        "IF(id % 2 = 0, 'train', 'test') AS split_name",
    )


def _get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    row_counts, nodes = [], [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


@pytest.mark.parametrize(
    "operator",
    [
        dedup_text,
        dedup_pairs,
        gates.label_conflicts,
        gates.split_leakage,
        profile.quality_profile,
        lambda df: assign_text_status(df, []),
    ],
)
def test_hot_key_duplicates_are_aggregated_before_shuffle(skewed, operator):
    assert max(_get_shuffle_row_counts(operator(skewed))) == pytest.approx(
        2 * N_ROWS / 3, abs=50
    )


def test_label_conflicts_shuffles_and_sorts_texts_once(skewed):
    conflicts_df = gates.label_conflicts(skewed)
    assert sum(_get_shuffle_row_counts(conflicts_df)) < N_ROWS
    plan = get_physical_plan(conflicts_df)
    assert (plan.count(" Sort ["), plan.count(" Range (")) == (1, 3)


@pytest.mark.parametrize(
    "text", ["'hello'", "string(NULL)", "concat('message ', row_id % 500)"]
)
def test_duplicates_with_conflicting_labels_are_aggregated_before_shuffle(skewed, text):
    messages_df = skewed.selectExpr(
        "row_id", f"{text} AS instruction", "string(row_id % 3) AS intent"
    )
    assert (
        max(_get_shuffle_row_counts(gates.label_conflicts(messages_df))) < N_ROWS / 10
    )


@pytest.mark.parametrize(("ending", "n_shuffles"), [("", 1), (" {{Order Number}}", 2)])
def test_preparation_report_deduplicates_and_shuffles_only_templates_twice(
    skewed, ending, n_shuffles
):
    messages_df = skewed.withColumn(
        "instruction", F.concat("instruction", F.lit(ending))
    )
    row_counts = _get_shuffle_row_counts(
        profile.preparation_report(messages_df, DEFAULT_SLOTS)
    )
    assert sum(row_counts) == pytest.approx(n_shuffles * 2 * N_ROWS / 3, abs=50)


def test_stratified_split_of_large_class_shuffles_only_rows_near_boundaries(skewed):
    messages_df = skewed.select("row_id", F.lit("only").alias("intent"))
    assert (
        0
        < sum(_get_shuffle_row_counts(stratified_split(messages_df, key="row_id")))
        < 20 * N_ROWS**0.5
    )


def test_encode_labels_does_not_shuffle_messages(skewed):
    assert (
        _get_shuffle_row_counts(encode_labels(skewed, label_vocabulary(skewed))) == []
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus.read_corpus_csv,
        corpus.incomplete_messages,
        corpus.templated_messages,
        corpus.fill_template_slots,
        batches.drop_invalid_messages,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, tiny_data_dir, query):
    assert not re.search(
        "Exchange|Python", get_physical_plan(query(spark, tiny_data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus.intent_class_balance,
        corpus.word_length_histogram,
        splits.split_label_coverage,
        candidates.candidate_confusion_counts,
        candidates.candidate_class_report,
        exports.export_agreement,
    ],
)
def test_dense_reports_and_comparisons_avoid_cross_joins(spark, tiny_data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(query(spark, tiny_data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [splits.tokenize_messages, splits.token_budget, exports.score_export_logits],
)
def test_text_queries_use_single_arrow_udf_evaluation(spark, tiny_data_dir, query):
    assert re.findall(
        r"\w+EvalPython", get_physical_plan(query(spark, tiny_data_dir))
    ) == ["ArrowEvalPython"]


def test_topic_filter_is_pushed_down_and_payloads_are_parsed_once(spark, tiny_data_dir):
    records_df = tables.create_replay_broker(tiny_data_dir).read(
        spark, "commands-batch"
    )
    plan = get_physical_plan(labeled_messages(records_df).select("intent"))
    assert "EqualTo(topic,commands-batch)" in plan
    assert "ReadSchema: struct<topic:string,record_value:binary>" in plan
    assert plan.count('{"body":[') == 1


def test_text_flag_counts_skips_word_count_statistics(spark, tiny_data_dir):
    plan = get_physical_plan(corpus.text_flag_counts(spark, tiny_data_dir))
    assert "percentile" not in plan
    assert "ReadSchema: struct<instruction:string,intent:string>" in plan
