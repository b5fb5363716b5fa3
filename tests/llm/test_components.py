import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from intentloom.llm.components import EDGE_SCHEMA, connected_components
from intentloom.llm.skew import salted_join, probe_shards
from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize(
    "task_links", [10_000, 40], ids=["small graph", "contracted first"]
)
def test_finds_components_of_path_star_and_pairs(spark, task_links):
    path_nodes = random.Random(0).sample(range(-50, 150), 120)
    star_edges = [(1_000, leaf) for leaf in range(500, 800)]
    edges = [
        *pairwise(path_nodes),
        *star_edges,
        *star_edges[:5],
        (2_001, 2_000),
        (2_000, 2_001),
        (2**62, -(2**62)),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        connected_components(
            frame(spark, [*edges, (7_000, 7_000)], EDGE_SCHEMA), task_links
        ),
        expected.items(),
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(frame(spark, [], EDGE_SCHEMA)).isEmpty()


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 48)
    skewed_df = session.range(48_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(24_000).selectExpr("id AS key", "id + 1 AS value")
    joined = (
        salted_join(skewed_df, lookup_df, ["key"], "left")
        .select("key", "value", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 48_000 and all(
        value == (key + 1 if key < 24_000 else None) for key, value, _ in joined
    )
    assert max(Counter(partition_id for *_, partition_id in joined).values()) < 4_800


def test_probe_shards_covers_each_pair_once_in_bounded_blocks(spark):
    def cross_join(members: pa.Table, probes: pa.Table) -> pa.Table:
        assert len(members) < 30 and len(probes) < 30
        pairs = product(members["id"].to_pylist(), probes["id"].to_pylist())
        schema = pa.schema({"id": pa.int64(), "other": pa.int64()})
        return pa.Table.from_pylist(
            [{"id": member_id, "other": probe_id} for member_id, probe_id in pairs],
            schema,
        )

    df = spark.range(100).selectExpr("id", "0 AS shard", "id >= 60 AS visiting")
    assert_rows_equal(
        probe_shards(df, {0: (60, 40)}, (15, 15), cross_join, EDGE_SCHEMA),
        product(range(60), range(60, 100)),
    )
