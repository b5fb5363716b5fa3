import hashlib
import os
import random
import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from intentloom.errors import ConfigurationError
from intentloom.llm import bpe, merging, queries
from intentloom.llm.arrays import unflatten_binary, flatten_binary
from intentloom.llm.bpe import Vocabulary, decode_tokens, encode_texts
from intentloom.llm.pretokens import Pretokenizer
from tests.helpers import assert_rows_equal, frame, get_physical_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''' \n\t\xa0\u3000srvelltdmxS\xe91\xb2!\u4e2d\N{GRINNING FACE}"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "same ranks",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def _encode_texts(vocabulary, texts):
    ids, _, bounds = vocabulary.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(ids, bounds[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARS, min_size=1), min_size=1))
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    content, bounds = flatten_binary(pa.array(texts))
    pieces = unflatten_binary(
        content,
        np.append(pretokenizer.piece_starts(content, bounds[:-1]), len(content)),
    )
    assert pieces.to_pylist() == [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


def test_encoding_matches_tiktoken_with_small_window_and_cache(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", 500)
    monkeypatch.setattr(merging, "_CACHED_PIECES", 2_000)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.choice([0, 1, 3, 8, 400])))
        for _ in range(1_500)
    ]
    assert _encode_texts(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_code_point_classification_matches_tiktoken(vocabulary, library):
    code_points = [
        point
        for point in range(sys.maxunicode + 1)
        if point < 0xD800 or 0xE000 <= point < 0x33000
    ]
    text = "".join(f"{chr(point)}'s" for point in code_points)
    assert _encode_texts(vocabulary, [text]) == [library.encode_ordinary(text)]


@settings(deadline=None, database=None)
@given(st.lists(st.binary()))
def test_round_trip_preserves_arbitrary_bytes(vocabulary, texts):
    ids, offsets, bounds = vocabulary.encode(pa.array(texts, pa.binary()))
    assert (
        vocabulary.decode(
            unflatten_binary(ids, bounds), unflatten_binary(offsets, bounds)
        ).to_pylist()
        == texts
    )


def test_round_trips_edge_case_duplicate_and_long_texts(spark, vocabulary, library):
    rng = random.Random(1)
    long_texts = [
        generate_text(rng, 400_000, "bb"),
        "a" * 20_000,
        " " * 5_000,
        generate_text(rng, 2_000).replace(" ", ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        *long_texts,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        offsets = [0, *accumulate(map(len, library.decode_tokens_bytes(ids)))][:-1]
        expected.append((doc_id, len(ids), ids, offsets, (text or "").encode()))
    encoded_df = encode_texts(make_documents_df(spark, texts), vocabulary)
    assert_rows_equal(
        decode_tokens(encoded_df, vocabulary, offsets_column="token_offsets").drop(
            "text"
        ),
        expected,
    )


@pytest.mark.parametrize("packed", [True, False])
def test_round_trip_option_matches_separate_decode(spark, vocabulary, packed):
    round_trip_df = encode_texts(
        make_documents_df(spark, EDGE_CASE_TEXTS).coalesce(1),
        vocabulary,
        packed,
        round_trip=True,
    )
    assert (
        round_trip_df.collect()
        == decode_tokens(round_trip_df.drop("decoded"), vocabulary).collect()
    )


def test_invalid_ids_and_offsets_decode_to_null(spark, vocabulary, library):
    ids = library.encode_ordinary("hello world")
    rows = [(ids, [0, 5]), ([], []), (ids, [0, 4]), (ids, [0]), (None, None)]
    rows += [([invalid_id], [0]) for invalid_id in (None, -1, 10**6)]
    unpacked_df = frame(spark, rows, "token_ids array<int>, offsets array<int>")
    decoded_rows = decode_tokens(
        unpacked_df, vocabulary, offsets_column="offsets"
    ).collect()
    assert [row.decoded for row in decoded_rows] == [b"hello world", b"", *[None] * 6]
    packed_df = frame(
        spark,
        zip([b"\0\0\0", np.array(ids, "<u4").tobytes(), None]),
        "token_ids binary",
    ).coalesce(1)
    assert [row.decoded for row in decode_tokens(packed_df, vocabulary).collect()] == [
        None,
        b"hello world",
        None,
    ]


def test_preserves_other_columns_and_handles_empty_input(spark, vocabulary):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["some text"]))
    assert_preserves_other_columns(
        docs_df,
        encode_texts(docs_df, vocabulary),
        ["n_tokens", "token_ids", "token_offsets"],
    )
    assert decode_tokens(
        encode_texts(docs_df.limit(0), vocabulary), vocabulary
    ).isEmpty()


def test_vocabulary_requires_all_byte_values():
    with pytest.raises(ConfigurationError):
        Vocabulary([bytes([byte]) for byte in range(255)])


def test_bpe_query_matches_tiktoken_without_shuffle(spark, data_dir, library):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = np.array(library.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)
