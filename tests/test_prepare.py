import re

import numpy as np
import pytest
from intentloom.operators.templates import Slot
from intentloom.plans.prepare import (
    prepare_corpus,
    prepare_messages,
    assign_text_status,
)
from intentloom.queries import corpus
from intentloom.queries.tables import table, template_slots
from intentloom.sources.datasets import read_split_folder
from tests.helpers import assert_rows_equal, frame, make_messages_df

SLOTS = [Slot("Sign", ("$",))]
VALID_CSV_ROWS = "".join(f"message {i},a\n" for i in range(20))
DIRTY_CSV_ROWS = "NA,a\n ,a\nboth,a\nboth,b\n{{Typo}},a\npay {{Sign}},a\npay $,a\nowe {{Sign}},a\nowe $,b\n"


def test_deduplication_after_slot_filling_keeps_first_row(spark):
    rows = [
        ("pay {{Sign}}", "a"),
        ("pay $", "a"),
        ("owe $", "a"),
        ("owe $", "b"),
        ("owe {{Sign}}", "c"),
    ]
    status_df = assign_text_status(make_messages_df(spark, rows), SLOTS).select(
        "row_id", "status"
    )
    assert_rows_equal(
        status_df,
        [(1, "kept"), (2, "duplicate_after_filling"), (3, "conflict"), (5, "kept")],
    )


def test_prepared_corpus_profile_matches_written_splits(spark, any_data, tmp_path):
    raw_df = table(spark, any_data, "corpus_rows")
    slots = template_slots(spark, any_data)
    prepared = prepare_messages(raw_df, str(tmp_path), slots)
    texts = [
        row.instruction
        for row in read_split_folder(spark, prepared.splits_folder).collect()
    ]
    word_counts = np.array([len(text.split()) for text in texts])
    length_stats = (
        word_counts.mean(),
        word_counts.std(ddof=1),
        word_counts.min(),
        *np.percentile(word_counts, [5, 50, 95]),
        word_counts.max(),
    )
    flag_counts = (
        0,
        sum(bool(re.search(r"\d", text)) for text in texts),
        sum(not text.isascii() for text in texts),
    )
    assert_rows_equal(
        corpus.prepared_corpus_profile(spark, any_data),
        [(len(texts), *length_stats, *flag_counts)],
    )
