"""Multiprobe LSH with p-stable (Gaussian) projections, based on Datar et al. 2004 and Lv et al. 2007.

In each table, a bucket is a tuple of slots ``floor(dot(a, v) / width + b)``. A neighbour outside the query's bucket is
most likely just across the slot boundaries closest to the query, so those buckets are probed first instead of adding
more tables.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from intentloom.llm.arrays import concatenated_ranges

_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class MultiProbeLSH:
    """Hash functions for all tables, and the probe sequence used for queries. Inputs must be unit vectors."""

    projections: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray
    perturbations: np.ndarray
    width: float = 1.0

    @classmethod
    def draw(
        cls, dim: int, n_tables: int, n_slots: int, n_probes: int, seed: int
    ) -> Self:
        rng = np.random.default_rng(seed)
        coefficients = rng.integers(2**32, size=(n_tables, n_slots + 1)).astype(
            np.float64
        )
        projections = rng.standard_normal((dim, n_tables * n_slots))
        return cls(
            projections,
            rng.random((n_tables, n_slots)),
            coefficients,
            perturbation_order(n_slots, n_probes),
        )

    def _place(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table and its fractional position (0 to 1) within each slot."""
        projected = (unit_vectors @ self.projections).reshape(
            -1, *self.shifts.shape
        ) / self.width + self.shifts
        slots = np.floor(projected)
        return (
            np.einsum("vts,ts->vt", slots, self.mixers[:, 1:]) + self.mixers[:, 0],
            projected - slots,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape ``(n_vectors, n_tables)``."""
        batches = np.array_split(unit_vectors, len(unit_vectors) // 1024 + 1)
        return np.concatenate([self._place(batch)[0] for batch in batches]).astype(
            np.int64
        )

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys to probe, with shape ``(n_queries, n_tables, n_probes)``, the query's own bucket first."""
        base_keys, fractions = self._place(unit_vectors)
        slot_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        near_deltas = np.take_along_axis(
            np.where(fractions < 0.5, -1, 1) * self.mixers[:, 1:], slot_order, axis=2
        )
        key_deltas = np.concatenate([near_deltas, -near_deltas[..., ::-1]], axis=2)
        return (base_keys[..., None] + key_deltas @ self.perturbations.T).astype(
            np.int64
        )

    def candidates(
        self, corpus: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each query, yield the distinct indices of the corpus vectors in any probed bucket of any table."""
        keys = self.buckets(corpus)
        order = np.argsort(keys, axis=None)
        buckets, starts, sizes = np.unique(
            keys.ravel()[order], return_index=True, return_counts=True
        )
        corpus_idx = order // keys.shape[1]
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for probe_keys in self.probes(
                queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            ):
                probe_keys = np.sort(probe_keys, axis=None)
                bucket_idx = np.minimum(
                    np.searchsorted(buckets, probe_keys), len(buckets) - 1
                )
                bucket_idx = bucket_idx[buckets[bucket_idx] == probe_keys]
                is_candidate = np.zeros(len(corpus), bool)
                is_candidate[
                    corpus_idx[
                        concatenated_ranges(starts[bucket_idx], sizes[bucket_idx])
                    ]
                ] = True
                yield np.flatnonzero(is_candidate)


def perturbation_order(n_slots: int, n_probes: int) -> np.ndarray:
    """Return a probe-by-edge matrix of the slot edges each probe crosses, by increasing expected squared distance.

    The ``2 * n_slots`` edges are numbered by distance from the query. Edges ``j`` and ``2 * n_slots - 1 - j`` bound the
    same slot, so no probe crosses both. Each perturbation set popped from the heap generates two more: one with its
    last edge incremented (shift) and one with the next edge appended (expand).
    """
    rank = np.arange(1, n_slots + 1)
    near_cost = rank * (rank + 1) / (4 * (n_slots + 1) * (n_slots + 2))
    cost = np.concatenate([near_cost, (1 - rank / (n_slots + 1) + near_cost)[::-1]])
    perturbations, heap = [()], [(cost[0], (0,))]
    while heap and len(perturbations) < n_probes:
        _, edges = heapq.heappop(heap)
        if not any(2 * n_slots - 1 - edge in edges for edge in edges):
            perturbations.append(edges)
        if edges[-1] + 1 < 2 * n_slots:
            for successor in ((*edges[:-1], edges[-1] + 1), (*edges, edges[-1] + 1)):
                heapq.heappush(heap, (cost[list(successor)].sum(), successor))
    return np.array(
        [[edge in edges for edge in range(2 * n_slots)] for edges in perturbations],
        np.float64,
    )
