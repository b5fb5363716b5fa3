import math
import re
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intentloom.functions import draws, logits, text
from tests.helpers import frame

SLOT_PATTERN = re.compile("{{.*?}}")
EDGE_CASE_TEXT = st.text(
    st.sampled_from(
        text.WHITESPACE + "a1{}é\N{ZERO WIDTH SPACE}\N{DEVANAGARI DIGIT ONE}²😀"
    )
)


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=60, max_size=60))
def test_text_expressions_match_python_equivalents(spark, texts):
    expressions = (
        text.strip,
        text.has_text,
        text.word_count,
        text.has_digit,
        text.has_non_ascii,
        text.extract_slots,
    )
    actual = (
        frame(spark, zip(texts), "t string")
        .select(*(expression("t") for expression in expressions))
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (
            t.strip(),
            bool(t.strip()),
            len(t.split()),
            bool(re.search(r"\d", t)),
            not t.isascii(),
            SLOT_PATTERN.findall(t),
        )
        for t in texts
    ]


def test_words_are_delimited_by_all_and_only_whitespace_characters(spark):
    characters = [chr(code) for code in range(0x3100)]
    texts_df = frame(
        spark, ((f"{char}a{char}b{char}",) for char in characters), "t string"
    )
    actual = texts_df.select(text.word_count("t"), F.length(text.strip("t"))).collect()
    assert [tuple(row) for row in actual] == [
        (2, 3) if char.isspace() else (1, 5) for char in characters
    ]


def test_word_count_and_strip_match_python_on_ascii_text(spark):
    texts = ["a", "a b", "a  b", " a b", "a b ", "", " ", "where is it ?", "\x7f", None]
    actual = (
        frame(spark, zip(texts), "t string")
        .select(text.word_count("t"), text.strip("t"))
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (None, None) if t is None else (len(t.split()), t.strip()) for t in texts
    ]


def test_extract_slots_does_not_hang_on_many_unclosed_braces(spark):
    texts_df = frame(spark, [("{{a}}" + "{" * 1_000_000 + "\n{{b}}",)], "t string")
    assert texts_df.select(text.extract_slots("t")).first()[0] == ["{{a}}", "{{b}}"]


def test_term_hashes_ignore_case_and_whitespace_but_not_punctuation(spark):
    texts_df = frame(
        spark, zip(["Where is it?", " WHERE\tIS  IT ?", "where is it"]), "t string"
    )
    first, second, third = (
        row[0] for row in texts_df.select(text.term_hashes("t")).collect()
    )
    assert first == second
    assert first[:3] == third


def test_predicted_id_returns_first_argmax_or_null_for_invalid_logits(spark):
    cases = [
        [1.0, 3.0, 3.0],
        [-0.0, 0.0, -1.0],
        None,
        [1.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0, 0],
    ]
    actual = (
        frame(spark, zip(cases), "scores array<float>")
        .select(logits.predicted_id("scores", 3))
        .collect()
    )
    assert [row[0] for row in actual] == [1, 0, None, None, None, None, None]


def test_uniform_samples_are_evenly_distributed_over_unit_interval(spark):
    bucket_counts = (
        spark.range(20_000)
        .groupBy(F.floor(draws.uniform(1, "id") * 10))
        .count()
        .collect()
    )
    assert sorted(bucket for bucket, _ in bucket_counts) == list(range(10))
    assert all(1800 < count < 2200 for _, count in bucket_counts)
