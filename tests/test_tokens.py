import json
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from intentloom.errors import ConfigurationError, DataQualityError
from intentloom.functions.text import WHITESPACE
from intentloom.models.wordpiece import WordPiece
from intentloom.operators.tokens import token_budget
from intentloom.queries import splits
from intentloom.sources.storage import StoragePath
from tests.brute_force import clean_rows, vocabulary, encode_wordpiece
from tests.helpers import assert_rows_equal, frame, read_table_rows

TOKENS = {
    "[PAD]": 0,
    "[UNK]": 100,
    "[CLS]": 101,
    "[SEP]": 102,
    "a": 1,
    "ab": 2,
    "##a": 3,
    "##b": 4,
    "$": 5,
    "谢": 600,
}
FRAGMENTS = [
    *"aAbÁ$€¿谢😀\x00",
    *WHITESPACE,
    "a" * 99,
    "[CLS]",
    "\N{SOFT HYPHEN}",
    "\N{COMBINING TILDE}",
    chr(0xE000),
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_batch_tokenization_matches_per_text_reference(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    assert WordPiece(TOKENS).pieces(batch).to_pylist() == [
        None if t is None else encode_wordpiece(t, TOKENS) for t in texts
    ]


def test_vocabulary_requires_special_tokens():
    with pytest.raises(DataQualityError, match="SEP"):
        WordPiece({"[PAD]": 0, "[UNK]": 1, "[CLS]": 2})


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "BertNormalizer", "lowercase": False}},
        {"model": {"type": "BPE", "vocab": TOKENS}},
    ],
)
def test_unsupported_tokenizer_config_is_rejected(spark, tmp_path, change):
    (tmp_path / "tokenizer.json").write_text(
        json.dumps(json.loads(WordPiece(TOKENS).to_json()) | change)
    )
    with pytest.raises(ConfigurationError, match="uncased WordPiece"):
        WordPiece.read(StoragePath(spark, tmp_path))


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([3, 3], (3.0, 8, 0.0)),
        ([3, 5, 5, 40], (39.895, 40, 0.0)),
        ([3, 5, 5, 100], (99.715, 64, 0.25)),
    ],
)
def test_max_length_covers_p999_length_up_to_cap(spark, lengths, expected):
    messages_df = frame(spark, [("a " * (length - 2), "x") for length in lengths])
    budget_df = token_budget(messages_df, {"small": WordPiece(TOKENS)})
    assert_rows_equal(
        budget_df.select("length_p999", "max_length", "truncation_rate"), [expected]
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_data_dir"])
def test_stored_messages_are_truncated_and_padded(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vocab = vocabulary(data_dir, "pieces-a")
    expected = []
    for row in clean_rows(
        read_table_rows(data_dir, "split_messages"), ("instruction",)
    ):
        token_ids = encode_wordpiece(row["instruction"], vocab)
        input_ids = [101, *token_ids[:22], 102]
        padding = [0] * (-len(input_ids) % 8)
        expected.append(
            (
                row["row_id"],
                input_ids + padding,
                [1] * len(input_ids) + padding,
                len(token_ids) + 2,
            )
        )
    assert_rows_equal(splits.tokenize_messages(spark, data_dir), expected)


def test_token_budget_uses_tokenizer_of_each_candidate(spark, any_data):
    rows = clean_rows(read_table_rows(any_data, "split_messages"))
    texts = [row["instruction"] for row in rows if row["split_name"] == "train"]
    estimates = {
        row.model_name: row
        for row in splits.approx_token_budget(spark, any_data).collect()
    }
    expected = []
    for candidate in read_table_rows(any_data, "candidate_models"):
        vocab = vocabulary(any_data, candidate["tokenizer"])
        lengths = np.array([len(encode_wordpiece(text, vocab)) + 2 for text in texts])
        percentile = np.percentile(lengths, 99.9)
        max_length = min(64, 8 * math.ceil(percentile / 8))
        expected.append(
            (
                candidate["model_name"],
                len(texts),
                percentile,
                max_length,
                np.mean(lengths > max_length),
            )
        )

        estimate = estimates[candidate["model_name"]]
        assert (lengths < estimate.length_p999).sum() <= 0.9991 * len(texts) + 1
        assert (lengths <= estimate.length_p999).sum() >= 0.9989 * len(texts) - 1
        assert estimate.n_messages == len(texts)
        assert estimate.max_length == min(64, 8 * math.ceil(estimate.length_p999 / 8))
    assert_rows_equal(splits.token_budget(spark, any_data), expected)
