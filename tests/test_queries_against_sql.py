"""Tests that compare every query expressible in SQL with its reference SQL implementation."""

import pytest

from intentloom.queries import (
    batches,
    batches_sql,
    candidates,
    candidates_sql,
    corpus,
    corpus_sql,
    exports,
    exports_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    corpus.corpus_preview: corpus_sql.CORPUS_PREVIEW,
    corpus.corpus_quality_profile: corpus_sql.CORPUS_QUALITY_PROFILE,
    corpus.incomplete_messages: corpus_sql.INCOMPLETE_MESSAGES,
    corpus.label_conflicts: corpus_sql.LABEL_CONFLICTS,
    corpus.prepare_corpus_gates: corpus_sql.PREPARE_CORPUS_GATES,
    corpus.dedup_first_text: corpus_sql.DEDUP_FIRST_TEXT,
    corpus.templated_messages: corpus_sql.TEMPLATED_MESSAGES,
    corpus.unfilled_slots: corpus_sql.UNFILLED_SLOTS,
    corpus.intent_class_balance: corpus_sql.INTENT_CLASS_BALANCE,
    corpus.word_length_summary: corpus_sql.WORD_LENGTH_SUMMARY,
    corpus.word_length_histogram: corpus_sql.WORD_LENGTH_HISTOGRAM,
    corpus.text_flag_counts: corpus_sql.TEXT_FLAG_COUNTS,
    corpus.split_counts_by_intent: corpus_sql.SPLIT_COUNTS_BY_INTENT,
    splits.replace_message_dataset: splits_sql.REPLACE_MESSAGE_DATASET,
    splits.write_splits_verified: splits_sql.WRITE_SPLITS_VERIFIED,
    splits.load_and_validate_splits: splits_sql.LOAD_AND_VALIDATE_SPLITS,
    splits.split_summary: splits_sql.SPLIT_SUMMARY,
    splits.split_leakage: splits_sql.SPLIT_LEAKAGE,
    splits.split_label_coverage: splits_sql.SPLIT_LABEL_COVERAGE,
    splits.build_label_vocabulary: splits_sql.BUILD_LABEL_VOCABULARY,
    splits.encode_split_labels: splits_sql.ENCODE_SPLIT_LABELS,
    batches.drop_invalid_messages: batches_sql.DROP_INVALID_MESSAGES,
    batches.dedup_batch_pairs: batches_sql.DEDUP_BATCH_PAIRS,
    batches.unknown_batch_labels: batches_sql.UNKNOWN_BATCH_LABELS,
    batches.undersized_batch_labels: batches_sql.UNDERSIZED_BATCH_LABELS,
    batches.validate_retrain_batches: batches_sql.VALIDATE_RETRAIN_BATCHES,
    topics.publish_labeled_records: topics_sql.PUBLISH_LABELED_RECORDS,
    topics.ingest_topic_to_lakehouse: topics_sql.INGEST_TOPIC_TO_LAKEHOUSE,
    topics.lakehouse_append_existing: topics_sql.LAKEHOUSE_APPEND_EXISTING,
    topics.lakehouse_preview: topics_sql.LAKEHOUSE_PREVIEW,
    topics.incremental_topic_ingest: topics_sql.INCREMENTAL_TOPIC_INGEST,
    topics.lakehouse_ingest_audit: topics_sql.LAKEHOUSE_INGEST_AUDIT,
    topics.topic_to_retrain_batch: topics_sql.TOPIC_TO_RETRAIN_BATCH,
    streams.stream_unlabeled_records: streams_sql.STREAM_UNLABELED_RECORDS,
    streams.stream_ingest_lakehouse: streams_sql.STREAM_INGEST_LAKEHOUSE,
    streams.stream_intent_counts: streams_sql.STREAM_INTENT_COUNTS,
    streams.stream_dedup_pairs: streams_sql.STREAM_DEDUP_PAIRS,
    streams.stream_label_conflicts: streams_sql.STREAM_LABEL_CONFLICTS,
    candidates.epoch_metrics: candidates_sql.EPOCH_METRICS,
    candidates.early_stop_history: candidates_sql.EARLY_STOP_HISTORY,
    candidates.best_epoch_checkpoint: candidates_sql.BEST_EPOCH_CHECKPOINT,
    candidates.candidate_leaderboard: candidates_sql.CANDIDATE_LEADERBOARD,
    candidates.select_winning_candidate: candidates_sql.SELECT_WINNING_CANDIDATE,
    candidates.candidate_confusion_counts: candidates_sql.CANDIDATE_CONFUSION_COUNTS,
    candidates.candidate_class_report: candidates_sql.CANDIDATE_CLASS_REPORT,
    candidates.winner_class_report: candidates_sql.WINNER_CLASS_REPORT,
    exports.decode_logit_labels: exports_sql.DECODE_LOGIT_LABELS,
    exports.export_alignment_gaps: exports_sql.EXPORT_ALIGNMENT_GAPS,
    exports.export_agreement: exports_sql.EXPORT_AGREEMENT,
    exports.export_acceptance_gate: exports_sql.EXPORT_ACCEPTANCE_GATE,
    exports.final_test_report: exports_sql.FINAL_TEST_REPORT,
    exports.misclassified_test_messages: exports_sql.MISCLASSIFIED_TEST_MESSAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_data_dir, query):
    assert_matches_sql(query(spark, odd_data_dir), odd_data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [query for query in SQL_BY_QUERY if query is not batches.drop_invalid_messages],
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_data_dir, query):
    assert_matches_sql(
        query(spark, empty_data_dir), empty_data_dir, SQL_BY_QUERY[query]
    )
