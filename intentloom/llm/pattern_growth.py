"""FP-growth for association rules that predict one label, with conditional pattern bases stored as matrices.

A pattern's hits are the transactions that contain it and have the target label; its misses contain it and have another
label. An item that eliminates none of a pattern's misses cannot raise its confidence, nor that of any longer pattern.
These branches are pruned, which avoids enumerating every subset of a long, frequently repeated transaction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class ConditionalPatternBase:
    """The prefix paths of ``pattern`` with their hit and miss counts. ``has`` is the path-by-item membership matrix."""

    pattern: tuple[int, ...]
    items: np.ndarray
    has: np.ndarray
    hits: np.ndarray
    misses: np.ndarray

    @classmethod
    def of(
        cls, item: int, paths: pa.ListArray, hits: np.ndarray, misses: np.ndarray
    ) -> Self:
        """Build the conditional pattern base of ``item`` from its prefix paths.

        Paths contain only items at least as frequent as ``item``, so the matrix size is bounded by the total number of
        items across all transactions.
        """
        items, columns = np.unique(paths.flatten().to_numpy(), return_inverse=True)
        membership = np.zeros((len(paths), len(items)), bool)
        membership[paths.value_parent_indices().to_numpy(), columns] = True
        return cls((item,), items, membership, hits, misses)

    def rules(
        self,
        min_hits: float,
        min_confidence: float,
        max_length: int | None,
        best_confidence: float = 0.0,
    ) -> Iterator[tuple[tuple[int, ...], int, float]]:
        """Yield ``(pattern, hits, confidence)`` for candidate rules that meet the thresholds.

        The output includes every qualifying pattern whose confidence exceeds that of all its proper subsets.
        """
        n_hits = int(self.hits.sum())
        n_misses = int(self.misses.sum())
        if n_hits < min_hits or (
            max_length is not None and len(self.pattern) > max_length
        ):
            return
        confidence = n_hits / (n_hits + n_misses)
        if min_confidence <= confidence > best_confidence:
            yield self.pattern, n_hits, confidence
        hits, misses = (
            np.einsum("i,ij->j", counts, self.has)
            for counts in (self.hits, self.misses)
        )
        candidates = np.flatnonzero((hits >= min_hits) & (misses < n_misses))
        # Extend an item only with items that have at least as many misses, so the items it implies are pruned.
        candidates = candidates[np.argsort(-misses[candidates], kind="stable")]
        for i, column in enumerate(candidates):
            rows = np.flatnonzero(self.has[:, column])
            remaining = candidates[:i]
            pattern = (*self.pattern, int(self.items[column]))
            base = ConditionalPatternBase(
                pattern,
                self.items[remaining],
                self.has[rows][:, remaining],
                self.hits[rows],
                self.misses[rows],
            )
            yield from base.rules(
                min_hits, min_confidence, max_length, max(best_confidence, confidence)
            )
