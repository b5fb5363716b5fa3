import random
from collections import Counter

import pytest

import corpus_pipeline
from intentloom.workspace import materialize
from tests.helpers import frame
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _make_document_rows():
    """Build 60 clean documents with a shared footer, followed by exact duplicates, near-duplicates and edge cases."""
    rng = random.Random(0)
    footer = generate_text(rng, 15)
    langs = ["aa", "bb", "cc"] * 20
    bodies = [
        generate_text(rng, 3_000 if i < 2 else 60, lang) for i, lang in enumerate(langs)
    ]
    rows = [
        (i, f"{body}\n{footer}", langs[i], ("web", "books", None)[i % 3], 0)
        for i, body in enumerate(bodies)
    ]
    duplicates = [
        (100, bodies[0], None, "web", None),
        (101, f"{bodies[1]} ung", "bb", "web", 0),
        rows[7],
    ]
    edge_cases = [
        (200 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *duplicates,
        *edge_cases,
        (None, generate_text(rng, 60), "aa", "web", 0),
        (300, generate_text(rng, 200_000), "aa", "long", 0),
    ]


@pytest.fixture(scope="module")
def stages(spark):
    """Return the collected input rows, followed by the output rows of each pipeline stage."""
    results = [with_conflicting_columns(frame(spark, _make_document_rows(), SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.collect() for result in results]


def _get_dropped_doc_ids(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_drops_texts_without_letters_and_keeps_clean_documents(stages):
    assert (
        {200, 201, 202, 203, 208}
        <= set(_get_dropped_doc_ids(stages[0], stages[1]))
        <= set(range(200, 209))
    )


def test_line_dedup_keeps_footer_in_one_document(stages):
    assert not _get_dropped_doc_ids(stages[1], stages[2])
    assert [row.doc_id for row in stages[2] if "\n" in row.text] == [59]
    assert all(row.n_chars == len(row.text) for row in stages[2])


def test_removes_exact_and_near_duplicates(stages):
    assert _get_dropped_doc_ids(stages[2], stages[3]) == {7: 1, 100: 1, 101: 1}


def test_mix_upsamples_rows_and_every_row_is_tokenized(stages):
    assert set(stages[4]) <= set(stages[3]) and max(Counter(stages[4]).values()) == 2
    assert Counter(row.doc_id for row in stages[5]) == Counter(
        row.doc_id for row in stages[4]
    )
    assert all(
        row.round_trip and len(row.token_ids) == 4 * row.n_tokens for row in stages[5]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    frame(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
