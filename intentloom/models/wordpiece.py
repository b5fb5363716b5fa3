"""Uncased WordPiece tokenization, done by the ``tokenizers`` library on Arrow batches."""

from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

from intentloom.errors import ConfigurationError, DataQualityError
from intentloom.models.sharing import broadcast_model
from intentloom.operators.sizing import collect_at_most
from intentloom.sources.storage import StoragePath

MAX_VOCABULARY_TOKENS = 2_000_000
MAX_WORD_CHARACTERS = 100

PAD = "[PAD]"
UNK = "[UNK]"
CLS = "[CLS]"
SEP = "[SEP]"
N_SPECIAL_TOKENS = 2

# The characters that are dropped, and those that are words of their own: punctuation, ASCII symbols, CJK ideographs.
_CONTROL_CHAR_PATTERN = r"[\p{Cc}\p{Cf}\x{FFFD}&&[^\t\n\r]]"
_PUNCTUATION_OR_CJK_PATTERN = (
    r"[\p{P}$+<=>^`|~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{2A6DF}\x{2A700}-\x{2CEAF}\x{2F800}-\x{2FA1F}]"
)


class WordPiece:
    """A vocabulary of word pieces, with the markers ``[PAD]``, ``[UNK]``, ``[CLS]`` and ``[SEP]``."""

    def __init__(self, vocabulary: Mapping[str, int]):
        if missing := [
            marker for marker in (PAD, UNK, CLS, SEP) if marker not in vocabulary
        ]:
            raise DataQualityError(f"The token vocabulary lacks {missing}")
        self.vocabulary = dict(vocabulary)

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}

    @classmethod
    def from_table(cls, table: DataFrame, names: Iterable[str]) -> dict[str, Self]:
        """The named tokenizers of a table of ``tokenizer``, ``token`` and ``token_id``."""
        vocabularies = {name: {} for name in names}
        tokens = table.where(F.col("tokenizer").isin(*vocabularies)).select(
            "tokenizer", "token", "token_id"
        )
        for name, token, token_id in collect_at_most(
            tokens, MAX_VOCABULARY_TOKENS, "vocabulary tokens"
        ):
            vocabularies[name][token] = token_id
        return {name: cls(vocabulary) for name, vocabulary in vocabularies.items()}

    @classmethod
    def read(cls, path: StoragePath) -> Self:
        """From a ``tokenizer.json`` or a ``vocab.txt``, or from a folder that holds one."""
        if not path.is_file():
            path = path / (
                "tokenizer.json" if (path / "tokenizer.json").exists() else "vocab.txt"
            )
        if not path.name.endswith(".json"):
            return cls(
                {
                    token.decode(): token_id
                    for token_id, token in enumerate(path.read_bytes().splitlines())
                }
            )
        content = path.read_json()
        is_uncased = (content.get("normalizer") or {}).get("lowercase", True)
        if content["model"].get("type", "WordPiece") != "WordPiece" or not is_uncased:
            raise ConfigurationError(
                f"{path} does not describe an uncased WordPiece tokenizer"
            )
        return cls(content["model"]["vocab"])

    def to_json(self) -> bytes:
        """The content of a ``tokenizer.json``."""
        return self._tokenizer.to_str().encode()

    @property
    def n_bytes(self) -> int:
        return sum(len(token.encode()) + 8 for token in self.vocabulary)

    def ids(self, text: Column | str) -> Column:
        """The token ids of the whole ``text``, without markers; null for null."""
        shared = broadcast_model(self, self.n_bytes, "The tokenizer")

        @F.arrow_udf("array<long>")
        def word_pieces(texts: pa.Array) -> pa.Array:
            return shared.value.pieces(texts)

        return word_pieces(text)

    def length(self, text: Column | str) -> Column:
        """The number of tokens of the whole ``text``, both markers included; null for null."""
        shared = broadcast_model(self, self.n_bytes, "The tokenizer")

        @F.arrow_udf("int")
        def count_word_pieces(texts: pa.Array) -> pa.Array:
            return shared.value.pieces(texts).value_lengths()

        return count_word_pieces(text) + N_SPECIAL_TOKENS

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(
            models.WordPiece(
                self.vocabulary,
                unk_token=UNK,
                max_input_chars_per_word=MAX_WORD_CHARACTERS,
            )
        )
        tokenizer.normalizer = normalizers.Sequence(
            [
                normalizers.Replace(Regex(_CONTROL_CHAR_PATTERN), ""),
                normalizers.NFD(),
                normalizers.Replace(Regex(r"\p{Mn}"), ""),
                normalizers.Lowercase(),
            ]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.Split(Regex(_PUNCTUATION_OR_CJK_PATTERN), "isolated"),
            ]
        )
        tokenizer.post_processor = processors.BertProcessing(
            (SEP, self.vocabulary[SEP]), (CLS, self.vocabulary[CLS])
        )
        return tokenizer

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of one Arrow batch of whole texts, without markers, inside a task.

        No token spans a space, and messages share most of their words. So the batch is cut at spaces, only its
        distinct chunks are tokenized, and their ids are gathered back into texts.
        """
        chunks = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), " ")
        distinct = chunks.flatten().dictionary_encode()
        words = distinct.dictionary.to_pylist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        starts = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        per_chunk = pa.ListArray.from_arrays(
            starts, pa.array(encoding.ids, pa.int64())
        ).take(distinct.indices)
        return pa.ListArray.from_arrays(
            per_chunk.offsets.take(chunks.offsets),
            per_chunk.values,
            mask=texts.is_null(),
        )
