import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from intentloom.llm import ppm, queries
from intentloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.helpers import assert_rows_equal, frame, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(random.Random(seed), 30, lang), lang)
    for seed in range(20)
    for lang in ("aa", "bb", "cc")
]
RESULT_COLUMNS = ["lang_pred", "score", "bits_per_byte"]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("", "silent"), ("unlabelled words", None)]
    return fit_language_model(
        frame(
            spark, [*TRAINING_ROWS, *TRAINING_ROWS[:3], *invalid_rows], LABELLED_SCHEMA
        ).repartition(3)
    )


def _iter_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        yield [padded[pos - length : pos] for length in range(order, -1, -1)], padded[
            pos
        ]


def _compute_code_length(training_texts, text, order=3):
    """Compute the code length of ``text`` in bits, byte by byte, using PPM-C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        step for sample in training_texts for step in _iter_contexts(sample, order)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in _iter_contexts(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [2**20, 7])
def test_code_lengths_match_reference_implementation(model, monkeypatch, window):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", window)
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "t", "th"]
    texts += [generate_text(random.Random(99), 9, lang) for lang in model.trees]
    texts_by_lang = {
        lang: [
            text
            for text, label in [*TRAINING_ROWS, *TRAINING_ROWS[:3]]
            if label == lang
        ]
        for lang in ("aa", "bb", "cc")
    }
    expected = [
        [
            _compute_code_length(training_texts, text)
            for training_texts in texts_by_lang.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_grams", [10**6, 600], ids=["whole", "pruned"])
def test_conditional_probabilities_sum_to_one(spark, max_grams):
    fitted_model = fit_language_model(
        frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_grams=max_grams
    )
    assert (
        list(fitted_model.trees) == ["aa", "bb", "cc"]
        and fitted_model.n_grams <= max_grams
    )
    for context in (b"thi", b"zth", b"zzz", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(
            -fitted_model.trees["aa"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_reallocates_unused_ngram_budget_to_large_languages(spark, either_route):
    # Synthetic rare labels, each with one byte of text and therefore four n-grams.
    rare_label_rows = [("x", f"stray{number}") for number in range(57)]
    fitted_model = fit_language_model(
        frame(spark, [*TRAINING_ROWS, *rare_label_rows], LABELLED_SCHEMA),
        max_grams=600 + 4 * len(rare_label_rows),
    )
    assert fitted_model.n_grams == 600 + 4 * len(rare_label_rows)
    baseline_model = fit_language_model(
        frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_grams=600
    )
    texts = pa.array([text for text, _ in TRAINING_ROWS])
    assert fitted_model.code_lengths(texts)[:, :3] == pytest.approx(
        baseline_model.code_lengths(texts)
    )


def test_pruning_moves_counts_to_escape_and_preserves_retained_code_lengths(spark):
    text = "a" * 10 + "b" * 5 + "ccde"
    pruned_model = fit_language_model(
        frame(spark, [(text, "aa")], LABELLED_SCHEMA), order=0, max_grams=2
    )
    escape_prob = (5 + 4) / (5 + len(text))
    expected = [
        _compute_code_length([text], "a", 0),
        _compute_code_length([text], "b", 0),
        math.log2(254 / escape_prob),
    ]
    assert pruned_model.code_lengths(pa.array(["a", "b", "c"]))[:, 0] == pytest.approx(
        expected
    )


def test_pruning_preserves_code_length_of_text_with_only_retained_ngrams(
    spark, either_route
):
    texts = [*["abcd"] * 10, "abcx", "abcy", "abz"]
    pruned_model = fit_language_model(
        frame(spark, [(text, "aa") for text in texts], LABELLED_SCHEMA), max_grams=16
    )
    assert pruned_model.code_lengths(pa.array(["abcd"]))[0, 0] == pytest.approx(
        _compute_code_length(texts, "abcd")
    )


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    rng = random.Random(1)
    mixed_language_text = (
        f"{generate_text(rng, 150_000, 'aa')} {generate_text(rng, 250_000, 'cc')}"
    )
    texts = [None, "", "123 !!! \N{GRINNING FACE}", mixed_language_text, "schung"]
    predictions_df = identify_languages(make_documents_df(spark, texts), model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows_equal(
        predictions_df,
        [
            (0, "und", 0.0),
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "cc", 1.0),
            (4, "bb", 1.0),
        ],
    )
    assert_rows_equal(
        filter_by_language(make_documents_df(spark, texts), model).select("doc_id"),
        [(3,), (4,)],
    )
    assert_rows_equal(
        filter_by_language(make_documents_df(spark, texts), model, ["bb"]).select(
            "doc_id"
        ),
        [(4,)],
    )


def test_ties_break_alphabetically_and_fail_confidence_filter(spark):
    tied_model = fit_language_model(
        frame(spark, [("same words", "y"), ("same words", "x")], LABELLED_SCHEMA)
    )
    assert_rows_equal(
        identify_languages(make_documents_df(spark, ["words"]), tied_model).select(
            "lang_pred", "score"
        ),
        [("x", 0.5)],
    )
    assert filter_by_language(make_documents_df(spark, ["words"]), tied_model).isEmpty()


def test_preserves_other_columns_and_handles_empty_input(spark, model):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["thing"]))
    assert_preserves_other_columns(
        docs_df, identify_languages(docs_df, model), RESULT_COLUMNS
    )
    assert_preserves_other_columns(docs_df, filter_by_language(docs_df, model))
    assert identify_languages(docs_df.limit(0), model).isEmpty()
    empty_model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(docs_df, empty_model).select(RESULT_COLUMNS),
        [("und", 0.0, None)],
    )


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, (text, lang) in enumerate(TRAINING_ROWS)
    ]
    frame(spark, rows, f"doc_id long, {LABELLED_SCHEMA}").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = queries.language_id(spark, str(tmp_path)).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert_rows_equal(
        predictions_df,
        [
            (doc_id, label == "leak", TRAINING_ROWS[doc_id][1])
            for doc_id, _, label in rows
        ],
    )


def test_language_id_query_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = queries.language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
