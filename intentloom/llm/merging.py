"""Byte pair encoding (BPE) merges.

Within each piece, the lowest-ranked adjacent pair is merged (leftmost on ties) until no pair is in the vocabulary.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from intentloom.llm.arrays import unflatten_binary, iter_binary_values, flatten_binary

PACKED_ID_DTYPE = np.dtype("<u4")

_CACHED_PIECES = 2**18
_SHORT_PIECE_BYTES = 64


class PairMerger:
    """Encodes pieces as packed token ids, with a worker-lifetime cache for short pieces that resets when full."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        # Sentinel (max id + 1), used both as the piece separator and as the rank of out-of-vocabulary pairs.
        self._none = len(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pair_ranks[self._none << 32 | self._none] = self._none
        self._pairs, self._pair_ranks = map(np.array, zip(*sorted(pair_ranks.items())))
        self._cache: dict[bytes, bytes] = {}

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each non-empty piece. A piece in the vocabulary maps directly to its id."""
        if not 0 < len(self._cache) < len(self._ranks) + _CACHED_PIECES:
            self._cache = {
                token: rank.to_bytes(PACKED_ID_DTYPE.itemsize, "little")
                for token, rank in self._ranks.items()
            }
        cached_ids = list(map(self._cache.get, pieces))
        uncached_short = [
            piece
            for piece, ids in zip(pieces, cached_ids)
            if not ids and len(piece) <= _SHORT_PIECE_BYTES
        ]
        merged = dict(zip(uncached_short, self._merge_short(uncached_short)))
        self._cache |= merged
        return [
            ids or merged.get(piece) or self._merge_long(piece)
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        encoded = pa.array(left << 32 | right).dictionary_encode()
        unique_pairs = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self._pairs, unique_pairs)
        return np.where(
            self._pairs[indices] == unique_pairs, self._pair_ranks[indices], self._none
        ).take(encoded.indices.to_numpy())

    def _merge_short(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode pieces as a vectorized batch, applying one merge per piece in each iteration."""
        data, offsets = flatten_binary(pa.array(pieces, pa.large_binary()))
        ids = np.insert(self._byte_ids[data], offsets[1:], self._none)
        ranks = self._rank_of(ids, np.roll(ids, -1))
        keep_mask, active_indices = np.ones(len(ids), bool), np.arange(len(ids))
        sizes = np.diff(offsets) + 1
        while len(sizes):
            best_pairs = np.minimum.reduceat(
                ranks[active_indices] << 32 | np.arange(len(active_indices)),
                np.cumsum(sizes) - sizes,
            )
            can_merge = best_pairs >> 32 != self._none
            merge_positions = best_pairs[can_merge] & 0xFFFFFFFF
            before, left, right, after = (
                active_indices[merge_positions + shift] for shift in (-1, 0, 1, 2)
            )
            ids[left], keep_mask[right] = ranks[left], False
            ranks[before], ranks[left] = self._rank_of(
                ids[before], ids[left]
            ), self._rank_of(ids[left], ids[after])
            active_indices = active_indices[
                np.repeat(can_merge, sizes) & keep_mask[active_indices]
            ]
            sizes = sizes[can_merge] - 1
        ids = ids[keep_mask]
        ends = np.flatnonzero(ids == self._none) - np.arange(len(pieces))
        return list(
            iter_binary_values(
                unflatten_binary(
                    ids[ids != self._none].astype(PACKED_ID_DTYPE), np.append(0, ends)
                )
            )
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one piece using a min-heap of pairs, which keeps runtime near linear even for megabytes of input."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := self._ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start:
                    push_candidate(prev_starts[start], start, end)
                if end < size:
                    push_candidate(start, end, ends[end])
        return np.array(
            [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end],
            PACKED_ID_DTYPE,
        ).tobytes()
