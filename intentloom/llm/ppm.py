"""Prediction by partial matching (PPM method C, with exclusion) using static counts.

An n-gram is a byte and its preceding context, packed into one integer with the last byte least significant. Texts are
left-padded with 0xFF, which never occurs in UTF-8, so their first bytes also have a context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from intentloom.llm.arrays import WINDOW_BYTES, flatten_binary

MAX_ORDER = 6


def ngram_mask(order: int) -> int:
    """Return the bit mask for an n-gram with ``order`` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte of ``texts`` in bounded windows, with the text offsets in each window."""
    content, offsets = flatten_binary(texts)
    padded = np.concatenate([np.full(7, 0xFF, np.uint8), content])
    for start in range(0, len(content), WINDOW_BYTES):
        size = min(WINDOW_BYTES, len(content) - start)
        ngrams = np.ndarray(size, ">i8", padded, start, strides=(1,)) & ngram_mask(
            order
        )
        window_offsets = np.clip(offsets - start, 0, size)
        for context_length in range(order):
            idx = offsets[:-1] + context_length - start
            ngrams[idx[(idx >= 0) & (idx < window_offsets[1:])]] |= ngram_mask(
                order
            ) ^ ngram_mask(context_length)
        yield ngrams, window_offsets


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one order.

    For each context, ``excluded`` is the total count, in the next shorter context, of the bytes that it predicts.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    masses: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM model of one language: byte contexts grouped by order, with next-byte counts for each."""

    def __init__(
        self,
        orders: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        masses: np.ndarray | None = None,
    ):
        """Build the tree from n-gram counts, which must include every suffix of each n-gram.

        A context's mass is its total count plus its number of distinct bytes. If n-grams were pruned, ``masses`` gives
        the mass of each remaining n-gram's context before pruning, and the pruned mass is added to the escape count.
        """
        self._levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            rows = np.flatnonzero(orders == order)
            rows = rows[np.argsort(ngrams[rows])]
            contexts, starts, n_distinct = np.unique(
                ngrams[rows] >> 8, return_index=True, return_counts=True
            )
            suffix_counts = np.ones(len(rows), np.int64)
            if order:
                parent = self._levels[-1]
                suffix_counts = parent.counts[
                    np.searchsorted(parent.grams, ngrams[rows] & ngram_mask(order - 1))
                ]
            totals = np.add.reduceat(counts[rows], starts)
            excluded = np.add.reduceat(suffix_counts, starts)
            mass = totals + n_distinct if masses is None else masses[rows[starts]]
            self._levels.append(
                _ContextLevel(
                    ngrams[rows], counts[rows], contexts, mass, mass - totals, excluded
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each n-gram.

        Coding starts in the longest known context and escapes to a shorter one if the byte is unseen there. The escape
        count is the context's number of distinct bytes plus its pruned mass. After an escape, that context's bytes are
        excluded from lower orders. Below the empty context, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.ones(len(ngrams), bool)
        for order, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(pending)
            context_idx, has_context = _search_sorted(
                level.contexts, (ngrams[rows] & ngram_mask(order)) >> 8
            )
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_ngram = _search_sorted(
                level.grams, ngrams[rows] & ngram_mask(order)
            )
            mass = level.masses[context_idx] - excluded[rows]
            bits[rows] += np.log2(
                mass
                / np.where(
                    has_ngram, level.counts[ngram_idx], level.escapes[context_idx]
                )
            )
            excluded[rows] = level.excluded[context_idx]
            pending[rows[has_ngram]] = False
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
    return idx, sorted_values[idx] == targets
