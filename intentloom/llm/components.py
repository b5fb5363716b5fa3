"""Connected components over the edges produced by near-duplicate detection."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentloom.functions.draws import seeded_hash
from intentloom.llm.skew import salted_join
from intentloom.workspace import materialize

EDGE_SCHEMA = "id long, other long"
MAX_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorized union-find over the indices ``0 .. size - 1`` that processes edges in batches.

    Merging edges as they are found reduces a cluster of ``n`` near-duplicates to ``n - 1`` edges instead of ``n^2``.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the components of each pair. A component's root is its smallest index."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_block(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union all pairs where ``adjacency`` is true. Merging one edge per column first leaves few to process."""
        has_edge = adjacency.any(axis=0)
        self.link(rows[adjacency.argmax(axis=0)[has_edge]], columns[has_edge])
        row, column = np.nonzero(
            adjacency & (self.roots[rows, None] != self.roots[columns])
        )
        self.link(rows[row], columns[column])

    def spanning_links(self, ids: np.ndarray) -> pa.Table:
        """Return distinct edges from each node to its root, with indices mapped to ``ids`` and self-loops removed."""
        edges = pa.table({"id": ids, "other": ids[self.roots]}).filter(
            ids != ids[self.roots]
        )
        return edges.group_by(edges.column_names, use_threads=False).aggregate([])


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``id, component_id`` for both endpoints of each ``id, other`` edge, using the smallest reachable id.

    The graph is contracted iteratively, removing a constant fraction of its nodes per pass, until at most
    ``max_edges_per_task`` edges remain (16 MB by default). A single task then processes the remaining graph.
    """
    return _contract_components(edges.select("id", "other"), max_edges_per_task, seed=0)


def _contract_components(
    edges: DataFrame, max_edges_per_task: int, seed: int
) -> DataFrame:
    edges = materialize(edges.where(F.col("id") != F.col("other")))
    if edges.count() <= max_edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "id long, component_id long"
            )
        )

    # Each node's leader has the lowest hash among itself and its neighbours. Nodes that share a leader are merged.
    endpoints = F.array("id", "other")
    neighbours = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("near", F.explode("ends"))
    leader = F.min_by("near", seeded_hash(seed, "near")).alias("leader")
    leaders = materialize(
        neighbours.groupBy(F.col("node").alias("id")).agg(
            leader, F.count("*").alias("count")
        )
    )

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        with_leaders = salted_join(df, leaders.drop("count"), ["id"], counts=leaders)
        return with_leaders.select(
            F.col("other").alias("id"), F.col("leader").alias("other")
        )

    contracted = relabel_and_reverse(materialize(relabel_and_reverse(edges)))
    contracted = contracted.select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")
    )
    leader_roots = _contract_components(
        contracted.distinct(), max_edges_per_task, seed + 1
    ).toDF("leader", "root")
    node_roots = salted_join(leaders.drop("count"), leader_roots, ["leader"], "left")
    node_roots = materialize(
        node_roots.select("id", F.coalesce("root", "leader").alias("root"))
    )
    component_ids = materialize(
        node_roots.groupBy("root").agg(
            F.min("id").alias("component_id"), F.count("*").alias("count")
        )
    )
    return salted_join(
        node_roots, component_ids.drop("count"), ["root"], counts=component_ids
    ).select("id", "component_id")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["id"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, indices = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        union_find = UnionFind(len(ids))
        union_find.link(*indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[union_find.roots]})
