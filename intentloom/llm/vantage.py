"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node assigns points within ``radius`` of its vantage point to the inner child and the rest to the outer child. By
the triangle inequality, a query at distance ``d`` from the vantage point can have a neighbour within search radius
``r`` in the inner child only if ``d - r <= radius``, and in the outer child only if ``d + r > radius``. All other
branches are pruned.

Distances between unrelated fingerprints have low variance, so with a search radius of four bits, two thirds of the
queries would traverse both branches of every node. Each tree therefore indexes a single bit band, where a search radius
of one is enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np

FINGERPRINT_BITS = 64

_VANTAGE_TRIALS = 8
_TRIAL_SAMPLE_SIZE = 512
_LEAF_SIZE = 128
_PAIR_BATCH_SIZE = 2**17


def hamming_distance(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(left ^ right)


class Band(NamedTuple):
    """The bits that one tree indexes (``mask``) and the search radius within those bits (``reach``)."""

    mask: np.uint64
    reach: int


def build_bands(max_distance: int) -> list[Band]:
    """Build disjoint bands such that any pair within ``max_distance`` is within the search radius of at least one."""
    n_wide, n_narrow = divmod(max_distance + 1, 2)
    search_radii = [1] * n_wide + [0] * n_narrow
    cumulative_weights = [0, *accumulate(radius + 2 for radius in search_radii)]
    bit_ranges = pairwise(
        FINGERPRINT_BITS * weight // cumulative_weights[-1]
        for weight in cumulative_weights
    )
    return [
        Band(np.uint64(2**high - 2**low), radius)
        for (low, high), radius in zip(bit_ranges, search_radii)
    ]


@dataclass(frozen=True)
class VantagePointTree:
    """A complete binary tree. The root is node 1, and node ``i`` has inner child ``2i`` and outer child ``2i + 1``."""

    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Self:
        """Build a tree of the given depth, splitting each node at the radius that best balances its children.

        The vantage point is the candidate with the highest distance variance, as this prunes the most branches.
        """
        vantage = np.zeros(2**depth, np.uint64)
        radius = np.zeros(2**depth, np.int64)
        rng = np.random.default_rng(0)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node >= len(vantage) or not len(node_points):
                continue
            candidates = node_points[
                rng.integers(len(node_points), size=_VANTAGE_TRIALS)
            ]
            variances = hamming_distance(
                candidates[:, None],
                node_points[rng.integers(len(node_points), size=_TRIAL_SAMPLE_SIZE)],
            ).var(axis=1)
            vantage[node] = candidates[variances.argmax()]
            distances = hamming_distance(node_points, vantage[node])
            radius[node] = np.abs(
                2 * np.cumsum(np.bincount(distances)) - len(node_points)
            ).argmin()
            stack += [
                (2 * node, node_points[distances <= radius[node]]),
                (2 * node + 1, node_points[distances > radius[node]]),
            ]
        return cls(vantage, radius)

    @property
    def n_leaves(self) -> int:
        return len(self.vantage)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                hamming_distance(points, self.vantage[nodes]) > self.radius[nodes]
            )
        return nodes - self.n_leaves

    def leaves_near(
        self, queries: np.ndarray, search_radius: int, first_leaf: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that may have a neighbour in it.

        Each query skips the leaves before its ``first_leaf``.
        """
        stack = [(1, self.n_leaves, np.arange(len(queries)))]
        while stack:
            node, width, query_indices = stack.pop()
            if not len(query_indices):
                continue
            leftmost_leaf = node * width - self.n_leaves
            if width == 1:
                yield leftmost_leaf, query_indices
                continue
            distances = hamming_distance(queries[query_indices], self.vantage[node])
            radius = int(self.radius[node])
            half_width = width // 2
            inner_indices = query_indices[
                (distances <= radius + search_radius)
                & (first_leaf[query_indices] < leftmost_leaf + half_width)
            ]
            stack += [
                (2 * node, half_width, inner_indices),
                (
                    2 * node + 1,
                    half_width,
                    query_indices[distances > radius - search_radius],
                ),
            ]


def min_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which a balanced tree has at most ``leaf_size`` points per leaf."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()


def find_pairs_within_distance(
    members: np.ndarray, queries: np.ndarray, max_distance: int, band: Band
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of member and query indices for pairs whose full fingerprints are within ``max_distance``.

    The result includes every such pair that is within the search radius of ``band``. The search is symmetric when both
    points are members, so such a pair is reported only for the query in the earlier leaf.
    """
    masked_members = members & band.mask
    masked_queries = queries & band.mask
    tree = VantagePointTree.fit(
        np.sort(masked_members), min_tree_depth(len(members), _LEAF_SIZE)
    )
    leaf_ids = tree.leaf_of(masked_members)
    sort_order = np.argsort(leaf_ids)
    leaf_offsets = np.searchsorted(leaf_ids[sort_order], np.arange(tree.n_leaves + 1))
    first_leaf = np.where(np.isin(queries, members), tree.leaf_of(masked_queries), 0)
    for leaf, query_indices in tree.leaves_near(masked_queries, band.reach, first_leaf):
        member_indices = sort_order[leaf_offsets[leaf] : leaf_offsets[leaf + 1]]
        batch_size = max(_PAIR_BATCH_SIZE // max(len(member_indices), 1), 1)
        for start in range(0, len(query_indices), batch_size):
            batch = query_indices[start : start + batch_size]
            matches = np.flatnonzero(
                hamming_distance(members[member_indices, None], queries[batch])
                <= max_distance
            )
            if len(matches):
                yield member_indices[matches // len(batch)], batch[matches % len(batch)]
