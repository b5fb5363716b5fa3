"""A robust-pruned proximity graph over the unit vectors of one shard, based on Subramanya et al. 2019.

Searches are vectorized over batches of queries. Adjacency rows are padded with a sentinel index equal to the number of
points, which every search treats as already visited.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from intentloom.llm.arrays import concatenated_ranges

_ALPHA = 1.2
_NUM_MEDOIDS = 8
_BATCH_SIZE = 256
_MAX_VISITED_CELLS = 2**24
_PAIR_BATCH_SIZE = 2**13
_POINT_BATCH_SIZE = 2**10


def nearest_centroids(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, in ascending index order."""
    chunks = np.array_split(points, len(points) * len(centres) // 2**21 + 1)
    return np.sort(
        np.concatenate(
            [np.argpartition(-chunk @ centres.T, k - 1)[:, :k] for chunk in chunks]
        )
    )


def fit_centroids(
    points: np.ndarray, n_clusters: int, n_iterations: int = 4
) -> np.ndarray:
    """Fit centroids with spherical k-means."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:n_clusters]]
    for _ in range(n_iterations):
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centroids(points, centres, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 1e-6)
    return centres


class FlatGraph:
    """A proximity graph of ``points`` and their neighbour indices, with a few cluster medoids as entry points."""

    def __init__(self, points: np.ndarray, adjacency: np.ndarray):
        self.size = len(points)
        self.points = np.vstack([points, np.zeros_like(points[:1])])
        self.adjacency = adjacency
        self.medoids = np.unique(
            (points @ fit_centroids(points, _NUM_MEDOIDS).T).argmax(axis=0)
        )

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, crowded: float
    ) -> "FlatGraph":
        """Build the graph in batches: search for each point's candidate neighbours, prune them and add reverse edges.

        Neighbours with a cosine similarity of at least ``crowded`` take at most half of a point's edges, so a search
        can always leave a large group of near-duplicates.
        """
        graph = cls(points, np.full((len(points), degree), len(points)))
        non_medoids = np.setdiff1d(np.arange(graph.size), graph.medoids)
        order = np.append(
            graph.medoids, np.random.default_rng(0).permutation(non_medoids)
        )
        for start in range(0, graph.size, graph._batch):
            new_nodes = order[start : start + graph._batch]
            # Points in the same batch are not yet reachable by search, so compare them directly.
            candidates = new_nodes[
                np.argsort(-points[new_nodes] @ points[new_nodes].T)[:, : degree + 1]
            ]
            if start:
                candidates = np.hstack(
                    [
                        candidates[:, : degree // 2],
                        graph._greedy(points[new_nodes], beam)[0],
                    ]
                )
            graph.adjacency[new_nodes] = graph._prune(new_nodes, candidates, crowded)
            graph._link_back(new_nodes, crowded)
        return graph

    def closest(
        self, queries: np.ndarray, beam: int, min_similarity: float, are_points: bool
    ) -> np.ndarray:
        """Return up to ``beam`` points per query that meet ``min_similarity``, padded like adjacency rows.

        The greedy search starts from the medoids, and also from the query's own node if ``are_points`` indicates that
        the queries are the graph's points.
        """
        results = np.empty((len(queries), beam), np.int64)
        for start in range(0, len(queries), self._batch):
            batch = np.arange(start, min(start + self._batch, len(queries)))
            best, cosines = self._greedy(
                queries[batch], beam, batch if are_points else None
            )
            results[batch] = np.where(cosines >= min_similarity, best, self.size)
        return results

    def expand_each(
        self,
        queries: np.ndarray,
        seeds: np.ndarray,
        min_similarity: float,
        expansion_threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique (query, point) index pairs with a cosine similarity of at least ``min_similarity``.

        Each query starts from its :meth:`closest` points and follows, with no depth limit, the incoming and outgoing
        edges of every point that meets ``expansion_threshold``.
        """
        for start in range(0, len(queries), self._batch):
            batch = queries[start : start + self._batch]
            batch_seeds = seeds[start : start + self._batch]
            query, slot = np.nonzero(batch_seeds < self.size)
            visited = np.zeros(len(batch) * self.size, bool)
            frontier = query * self.size + batch_seeds[query, slot]
            visited[frontier] = True
            while len(frontier):
                query, point = np.divmod(frontier[-_PAIR_BATCH_SIZE:], self.size)
                cosines = np.einsum("ij,ij->i", batch[query], self.points[point])
                yield start + query[cosines >= min_similarity], point[
                    cosines >= min_similarity
                ]
                neighbours, degrees = self._around(
                    point[cosines >= expansion_threshold]
                )
                candidates = (
                    np.repeat(
                        query[cosines >= expansion_threshold] * self.size, degrees
                    )
                    + neighbours
                )
                candidates = _distinct(candidates[~visited[candidates]])
                visited[candidates] = True
                frontier = np.append(frontier[:-_PAIR_BATCH_SIZE], candidates)

    def expand_together(
        self,
        queries: np.ndarray,
        seeds: np.ndarray,
        min_similarity: float,
        expansion_threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like :meth:`expand_each`, but for queries in large groups that would all traverse the same edges.

        Each batch of queries shares one traversal. Yields blocks instead of pairs: a batch of queries and the points
        that meet ``min_similarity`` for any of them. Each (query, point) pair appears in at most one block.
        """
        query_order = np.argsort(seeds.min(axis=1))
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = query_order[start : start + _BATCH_SIZE]
            visited = np.zeros(self.size + 1, bool)
            visited[seeds[batch]] = True
            frontier = np.flatnonzero(visited[:-1])
            while len(frontier):
                point = frontier[-_POINT_BATCH_SIZE:]
                cosines = (queries[batch] @ self.points[point].T).max(axis=0)
                if (cosines >= min_similarity).any():
                    yield batch, point[cosines >= min_similarity]
                candidates, _ = self._around(point[cosines >= expansion_threshold])
                candidates = _distinct(candidates[~visited[candidates]])
                visited[candidates] = True
                frontier = np.append(frontier[:-_POINT_BATCH_SIZE], candidates)

    @property
    def _batch(self) -> int:
        return max(min(_BATCH_SIZE, _MAX_VISITED_CELLS // self.size), _NUM_MEDOIDS)

    def _greedy(
        self, queries: np.ndarray, beam: int, query_nodes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``beam`` points and cosine similarities, searching until the beam is fully expanded."""
        best = np.full((len(queries), beam), self.size)
        cosines = np.full((len(queries), beam), -np.inf, np.float32)
        unexpanded = np.zeros((len(queries), beam), bool)
        visited = np.zeros((len(queries), self.size + 1), bool)
        visited[:, self.size] = True
        active, candidates = np.arange(len(queries)), np.tile(
            self.medoids, (len(queries), 1)
        )
        if query_nodes is not None:
            candidates = np.column_stack(
                [
                    candidates,
                    np.where(
                        np.isin(query_nodes, self.medoids), self.size, query_nodes
                    ),
                ]
            )
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            candidate_cosines = np.where(
                unvisited,
                (self.points.take(candidates, axis=0) @ queries[active, :, None])[
                    ..., 0
                ],
                -np.inf,
            )
            merged = [
                np.hstack([current[active], new])
                for current, new in (
                    (best, candidates),
                    (cosines, candidate_cosines),
                    (unexpanded, unvisited),
                )
            ]
            top_indices = (
                np.argsort(-merged[1])[:, :beam]
                + merged[1].shape[1] * np.arange(len(active))[:, None]
            )
            best[active], cosines[active], unexpanded[active] = (
                array.take(top_indices) for array in merged
            )
            active = active[unexpanded[active].any(axis=1)]
            slot = unexpanded[active].argmax(axis=1)
            unexpanded[active, slot] = False
            candidates = self.adjacency[best[active, slot]]
        return best, cosines

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, crowded: float
    ) -> np.ndarray:
        """Apply robust pruning: keep the nearest candidate, drop those ``_ALPHA`` times closer to it, and repeat."""
        degree = self.adjacency.shape[1]
        rows = np.arange(len(nodes))
        candidate_vectors = self.points.take(candidates, axis=0)
        # For unit vectors, one minus the cosine is half the squared distance.
        distances = 1 - (candidate_vectors @ self.points[nodes, :, None])[..., 0]
        distances[(candidates == self.size) | (candidates == nodes[:, None])] = np.inf
        scaled_pair_distances = _ALPHA**2 * (
            1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        )
        neighbours = np.full((len(nodes), degree), self.size)
        for edge in range(degree):
            if edge == degree // 2:
                distances[distances <= 1 - crowded] = np.inf
            nearest = distances.argmin(axis=1)
            neighbours[:, edge] = np.where(
                np.isfinite(distances[rows, nearest]),
                candidates[rows, nearest],
                self.size,
            )
            distances[
                (scaled_pair_distances[rows, nearest] < distances)
                | (candidates == neighbours[:, edge, None])
            ] = np.inf
        return neighbours

    def _link_back(self, new_nodes: np.ndarray, crowded: float) -> None:
        """Add candidate reverse edges from each target to its nearest new source nodes, then re-prune its edges."""
        degree = self.adjacency.shape[1]
        source = np.repeat(new_nodes, degree)
        target = self.adjacency[new_nodes].ravel()
        source = source[target < self.size]
        target = target[target < self.size]
        order = np.lexsort(
            (-np.einsum("ij,ij->i", self.points[source], self.points[target]), target)
        )
        nodes, group_starts, row = np.unique(
            target[order], return_index=True, return_inverse=True
        )
        slot = np.arange(len(order)) - group_starts[row]
        reverse_candidates = np.full((len(nodes), degree // 2), self.size)
        in_bounds = slot < reverse_candidates.shape[1]
        reverse_candidates[row[in_bounds], slot[in_bounds]] = source[order][in_bounds]
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            candidates = np.hstack(
                [self.adjacency[nodes[batch]], reverse_candidates[batch]]
            )
            self.adjacency[nodes[batch]] = self._prune(
                nodes[batch], candidates, crowded
            )

    def _around(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated undirected neighbours of ``points`` and the degree of each point."""
        offsets, targets = self._both_ways
        degrees = offsets[points + 1] - offsets[points]
        return targets[concatenated_ranges(offsets[points], degrees)], degrees

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The undirected graph in CSR format: point ``i`` has neighbours ``targets[offsets[i]:offsets[i + 1]]``."""
        source, slot = np.nonzero(self.adjacency < self.size)
        target = self.adjacency[source, slot]
        edges = _distinct(
            np.append(source * self.size + target, target * self.size + source)
        )
        return (
            np.searchsorted(edges, np.arange(self.size + 1) * self.size),
            edges % self.size,
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]
