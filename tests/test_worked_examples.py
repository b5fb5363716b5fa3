"""Test queries on small synthetic tables against hand-computed results."""

import math

import pytest

from intentloom.queries import batches, corpus, exports, splits, topics
from tests.helpers import NOON, assert_rows_equal
from tests.odd_tables import write_tables

STOCK, SIZE = "ask_stock", "swap_size"

CORPUS = [
    (7, "cancel {{Order Number}} {{Typo}} {{Typo}}", "cancel"),
    (1, " where is it ", "track"),
    (2, "where is it", "cancel"),
    (3, None, "track"),
    (4, "caf\xe9 4", "track"),
    (5, "{{Typo}}", " "),
    (6, "help", "track"),
]
SPLITS = [
    (1, "train", "hello", "a"),
    (2, "train", "hello ", "a"),
    (3, "test", "hello", None),
    (4, "train", "bye", "b"),
    (5, "validation", "Bye", "b"),
    (6, "validation", "thanks", " a"),
    (7, "test", "again", "a"),
]
BATCHES = [
    (1, "x", STOCK),
    (1, " x", STOCK),
    (1, "x", SIZE),
    (1, "y", SIZE),
    (2, "x", "gift"),
    (2, " ", "other"),
]
RECORDS = [
    (0, 10, STOCK, f'{{"instruction":"x","intent":"{STOCK}"}}'),
    (0, 12, STOCK, f'{{"instruction":"x","intent":"{STOCK}"}}'),
    (0, 15, None, f'{{"instruction":" y ","intent":"{STOCK}"}}'),
    (0, 19, STOCK, "not JSON"),
    (1, 3, STOCK, f'{{"instruction":"alone","intent":"{SIZE}"}}'),
    (1, 4, "gift", '{"instruction":"x","intent":"gift"}'),
    (1, 5, "gift", '{"instruction":"y","intent":"gift"}'),
]


def _pad_logits(*leading_logits):
    return [*leading_logits, *[0.0] * (27 - len(leading_logits))]


LOGITS = [
    (5, "source", "validation", 0, _pad_logits(2.0, 1.0)),
    (5, "fp32", "validation", 0, _pad_logits(2.25, 1.0)),
    (5, "int8", "validation", 0, _pad_logits(1.0, 1.5)),
    (6, "source", "validation", 1, _pad_logits(math.nan)),
    (6, "fp32", "validation", 1, _pad_logits(0.0, 3.0)),
    (6, "int8", "validation", 1, _pad_logits(0.0, 3.5)),
    (3, "int8", "test", 0, _pad_logits(1.0, 1.0)),
    *[(7, "int8", "test", 0, _pad_logits(0.0, 1.0))] * 2,
    (7, "fp32", "test", 0, _pad_logits(0.0, 0.0, 1.0)),
    (8, "int8", "test", 99, _pad_logits(1.0)),
]

EXPECTED = {
    corpus.templated_messages: [(7, CORPUS[0][1], 3), (5, "{{Typo}}", 1)],
    corpus.unfilled_slots: [("{{Typo}}", 3, 2, 5)],
    corpus.intent_class_balance: [("cancel", 1, 1, 3.0), ("track", 3, 2, 3.0)],
    # The distinct texts have 1, 2, 3 and 5 words.
    corpus.word_length_summary: [(4, 2.75, math.sqrt(8.75 / 3), 1, 1.15, 2.5, 4.7, 5)],
    corpus.text_flag_counts: [(4, 1, 1, 1)],
    corpus.corpus_preview: [
        *(("corpus", *row) for row in CORPUS[1:6]),
        *(("templated", *CORPUS[i]) for i in (0, 5)),
    ],
    splits.split_summary: [("train", 3, 2), ("validation", 2, 2), ("test", 1, 1)],
    splits.split_leakage: [("hello", 2, 0, 1)],
    splits.split_label_coverage: [
        *(("train", "a", 2, False), ("train", "b", 1, False)),
        *(("validation", "a", 1, False), ("validation", "b", 1, False)),
        *(("test", "a", 1, False), ("test", "b", 0, True)),
    ],
    splits.load_and_validate_splits: [
        ("train", 3, 0, 2, True, False),
        ("validation", 2, 0, 2, True, False),
        ("test", 2, 1, 1, False, False),
    ],
    batches.undersized_batch_labels: [(1, STOCK, "x", 2), (2, "gift", "x", 1)],
    batches.unknown_batch_labels: [(2, "gift", 1)],
    exports.export_alignment_gaps: [(6, "unusable", "ok", "ok")],
    exports.export_agreement: [
        ("source", "fp32", 1, 1.0, 0.25),
        ("fp32", "int8", 2, 0.5, 1.25),
    ],
    exports.misclassified_test_messages: [
        (7, "again", STOCK, SIZE),
        (8, None, None, STOCK),
    ],
    topics.lakehouse_ingest_audit: [
        ("commands-batch", 0, 4, 10, 19, 1, 1, 1),
        ("commands-batch", 1, 3, 3, 5, 0, 1, 0),
    ],
    topics.topic_to_retrain_batch: [("x", STOCK), ("y", STOCK)],
    topics.lakehouse_preview: [
        *[(STOCK, "x", STOCK, NOON)] * 2,
        (None, " y ", STOCK, NOON),
        (STOCK, None, None, NOON),
        (STOCK, "alone", SIZE, NOON),
        ("gift", "x", "gift", NOON),
        ("gift", "y", "gift", NOON),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tiny_data_dir):
    rows_by_table = {
        "corpus_rows": CORPUS,
        "split_messages": SPLITS,
        "retrain_batches": BATCHES,
        "export_logits": LOGITS,
        "intent_labels": [(0, STOCK), (1, SIZE)],
        "topic_records": [("commands-batch", *record, NOON) for record in RECORDS],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tiny_data_dir, rows_by_table)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])
