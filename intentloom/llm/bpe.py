"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens."""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.llm.arrays import (
    WINDOW_BYTES,
    unflatten_binary,
    iter_binary_values,
    flatten_binary,
    limit_batch_bytes,
    map_texts,
)
from intentloom.llm.columns import TEXT, with_struct_fields
from intentloom.llm.merging import PACKED_ID_DTYPE, PairMerger
from intentloom.llm.pretokens import Pretokenizer, find_chunk_boundaries
from intentloom.models.sharing import broadcast_model


class Vocabulary:
    """Byte-level BPE vocabulary. A token's index is both its id and its rank, and lower ranks merge first."""

    def __init__(self, tokens: Sequence[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(self.ranks) < len(tokens) or any(
            bytes([byte]) not in self.ranks for byte in range(256)
        ):
            raise ConfigurationError(
                "A byte-level vocabulary holds every single byte, and no token twice"
            )
        self.lengths = np.array([len(token) for token in tokens], np.int32)
        self._tokens = pa.array(tokens, pa.large_binary())
        self._pretokenizer = Pretokenizer()
        self._merger = PairMerger(self.ranks)

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a local file with one base64 token and its rank per line. Executors do not need the file."""
        ranked_tokens = sorted(
            (int(rank), token)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ConfigurationError(f"The ranks in {path} do not count up from 0")
        return cls([base64.b64decode(token) for _, token in ranked_tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids, each token's byte offset in its text, and per-text bounds into both arrays."""
        content, text_bounds = flatten_binary(texts)
        encoded_chunks = [np.empty(0, PACKED_ID_DTYPE)]
        for start, stop in pairwise(find_chunk_boundaries(content, WINDOW_BYTES)):
            inner_bounds = text_bounds[(text_bounds > start) & (text_bounds < stop)]
            encoded_chunks.append(
                self._encode_stretch(
                    content[start:stop], np.append(0, inner_bounds - start)
                )
            )
        ids = np.concatenate(encoded_chunks)
        lengths = self.lengths[ids]
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        bounds = np.searchsorted(starts, text_bounds)
        return (
            ids,
            (starts - np.repeat(text_bounds[:-1], np.diff(bounds))).astype(
                PACKED_ID_DTYPE
            ),
            bounds,
        )

    def _encode_stretch(
        self, content: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        bounds = np.append(
            self._pretokenizer.piece_starts(content, text_starts), len(content)
        )
        pretokens = unflatten_binary(content, bounds).dictionary_encode()
        merged = self._merger.merge(list(iter_binary_values(pretokens.dictionary)))
        return flatten_binary(
            pa.array(merged, pa.large_binary()).take(pretokens.indices)
        )[0].view(PACKED_ID_DTYPE)

    def decode(self, ids: pa.Array, offsets: pa.Array | None = None) -> pa.Array:
        """Decode each row of ids to bytes. Null rows and rows with unknown ids or mismatched offsets yield null."""
        flat_ids, bounds = _flatten_int_arrays(ids)
        is_unknown_id = flat_ids >= len(self.lengths)
        content, starts = flatten_binary(
            self._tokens.take(np.where(is_unknown_id, 0, flat_ids))
        )
        is_valid_row = ids.is_valid().to_numpy(zero_copy_only=False)
        is_valid_row[
            np.searchsorted(bounds, np.flatnonzero(is_unknown_id), side="right") - 1
        ] = False
        if offsets is not None:
            decoded_offsets = (
                starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
            ).astype(PACKED_ID_DTYPE)
            offsets_match = pc.equal(
                unflatten_binary(decoded_offsets, bounds),
                unflatten_binary(*_flatten_int_arrays(offsets)),
            )
            is_valid_row &= offsets_match.to_numpy(zero_copy_only=False)
        return pc.if_else(
            is_valid_row, unflatten_binary(content, starts[bounds]), None
        ).cast(pa.binary())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = TEXT,
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``token_offsets`` (each token's starting byte offset in the UTF-8 text).

    Ids and offsets are int arrays or, if ``packed``, binary values of little-endian uint32, the format that training
    data loaders memory-map. No special tokens are added and texts are never truncated. Null or empty texts have no
    tokens. Each row is encoded independently, including duplicates, with no shuffle.

    ``round_trip`` also adds the ``decoded`` column from :func:`decode_tokens` without a second Python worker per task.
    """
    broadcast_vocab = _broadcast_vocabulary(vocabulary)
    sequence_type = "binary" if packed else "array<int>"
    fields = {
        "n_tokens": "long",
        "token_ids": sequence_type,
        "token_offsets": sequence_type,
    }
    if round_trip:
        fields["decoded"] = "binary"

    def split_into_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if packed:
            return unflatten_binary(values, bounds).cast(pa.binary())
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), values.astype(np.int32)
        )

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets, bounds = broadcast_vocab.value.encode(texts)
        ids = split_into_rows(ids, bounds)
        offsets = split_into_rows(offsets, bounds)
        decoded = [broadcast_vocab.value.decode(ids, offsets)] if round_trip else []
        return pa.StructArray.from_arrays(
            [np.diff(bounds), ids, offsets, *decoded], list(fields)
        )

    result_type = ", ".join(map(" ".join, fields.items()))
    return with_struct_fields(
        docs, map_texts(docs, text_column, encode, result_type), list(fields)
    )


def decode_tokens(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    offsets_column: str | None = None,
) -> DataFrame:
    """Decode packed or unpacked token ids into a binary ``decoded`` column. Partial texts may not be valid UTF-8.

    With ``offsets_column``, each token's offset must match the one recorded during encoding, which detects a wrong
    vocabulary or missing tokens. Rows that fail this check, are null, or contain a null or unknown id decode to null.
    """
    broadcast_vocab = _broadcast_vocabulary(vocabulary)
    limit_batch_bytes(encoded.sparkSession)

    def decode(*columns: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(*columns)

    inputs = [ids_column] if offsets_column is None else [ids_column, offsets_column]
    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")(*inputs))


def _broadcast_vocabulary(vocabulary: Vocabulary) -> Broadcast:
    return broadcast_model(
        vocabulary,
        2 * int(vocabulary.lengths.sum()) + 128 * len(vocabulary.lengths),
        "The vocabulary",
    )


def _flatten_int_arrays(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten packed or list rows into integers and row bounds. Invalid values become an out-of-range sentinel id."""
    if pa.types.is_list(rows.type) or pa.types.is_large_list(rows.type):
        lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
        return rows.flatten().fill_null(-1).to_numpy().astype(
            PACKED_ID_DTYPE
        ), np.append(0, np.cumsum(lengths))
    has_valid_length = (
        pc.binary_length(rows).fill_null(1).to_numpy() % PACKED_ID_DTYPE.itemsize == 0
    )
    content, bounds = flatten_binary(
        rows
        if has_valid_length.all()
        else pc.if_else(has_valid_length, rows, b"\xff" * PACKED_ID_DTYPE.itemsize)
    )
    return content.view(PACKED_ID_DTYPE), bounds // PACKED_ID_DTYPE.itemsize
