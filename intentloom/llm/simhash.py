"""Near-duplicate document detection using SimHash and an exact search over vantage-point trees.

Identical fingerprints are deduplicated first. One tree is built per band of fingerprint bits. Its top levels, fitted on
a sample of at most two million, assign each distinct fingerprint a home shard and route it as a query to that shard and
to every later shard whose boundary it overlaps. Each shard then builds its own subtree. The sample affects only shard
balance: no pair within the distance threshold is ever missed.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.llm.arrays import iter_binary_values, map_texts
from intentloom.llm.columns import DOC_ID, TEXT, unique_column_name
from intentloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from intentloom.llm.sampling import bounded_sample
from intentloom.llm.skew import SHARD, IS_PROBE, salted_join, probe_shards
from intentloom.llm.vantage import (
    FINGERPRINT_BITS,
    VantagePointTree,
    build_bands,
    min_tree_depth,
    find_pairs_within_distance,
)
from intentloom.workspace import materialize

FINGERPRINTS_PER_SHARD = 2**19

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_MIN_SHARD_SIZE = 2**13
_DEEPEST_TOP = 14
_SAMPLES_PER_SHARD = 128
_PROBES_PER_MEMBER = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the text's shingles, including duplicates."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = FINGERPRINTS_PER_SHARD,
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Return one row per integer id with its ``fingerprint`` (64 bits as a long), ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. Fingerprints are connected when their Hamming distance is
    at most ``max_distance``. ``component_id`` is the smallest id in the connected component; only that document is kept.

    A text shorter than a shingle counts as one shingle. A null text or one without words has fingerprint 0 and is matched
    like any other. Rows sharing an id are treated as one document, using their minimum fingerprint; rows with a null id
    are dropped. Other columns are not returned.
    """
    if shingle_words < 1 or not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ConfigurationError(
            f"A shingle needs at least one word, and the distance must be from 0 to {FINGERPRINT_BITS}"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_binary_values(texts)],
            pa.int64(),
        )

    fingerprint_col = map_texts(docs, text_column, compute_fingerprints, "long").alias(
        "fingerprint"
    )
    rows = docs.where(F.isnotnull(id_column)).select(
        F.col(id_column).cast("long").alias("doc"), fingerprint_col
    )
    doc_fingerprints = materialize(
        rows.groupBy("doc").agg(F.min("fingerprint").alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("id"), F.count("*").alias("count")
        )
    )
    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance, shard_size)
    )
    component_col = F.coalesce("component_id", "id").alias("component_id")
    groups = distinct_fingerprints.join(components, "id", "left").select(
        "fingerprint", component_col
    )
    doc_groups = salted_join(
        doc_fingerprints, groups, ["fingerprint"], counts=distinct_fingerprints
    )
    return doc_groups.selectExpr(
        f"doc AS `{id_column}`",
        "fingerprint",
        "component_id",
        "doc = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = DOC_ID,
    text_column: str = TEXT,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`. Rows with a null id pass through unchanged."""
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column=id_column, text_column=text_column
    )
    temp_column = unique_column_name(docs, "turn")
    id_window = Window.partitionBy(id_column).orderBy(F.xxhash64(text_column))
    deduplicated_by_id = (
        docs.where(F.isnotnull(id_column))
        .withColumn(temp_column, F.row_number().over(id_window))
        .where(F.col(temp_column) == 1)
    )
    retained_ids = groups.where("kept").select(F.col(id_column).alias(temp_column))
    retained_docs = deduplicated_by_id.drop(temp_column).join(
        retained_ids, F.col(id_column) == F.col(temp_column), "left_semi"
    )
    return retained_docs.union(docs.where(F.col(id_column).isNull()))


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return ``id, other`` edges that produce the same connected components as all pairs within ``max_distance``.

    The input is materialized ``id, fingerprint`` rows. Overlap grows with the number of shards, so the shard count is
    kept as low as memory and the available cores allow.
    """
    bands = build_bands(max_distance)
    n_rows = distinct_fingerprints.count()
    rows_per_core = (
        len(bands)
        * n_rows
        // distinct_fingerprints.sparkSession.sparkContext.defaultParallelism
        + 1
    )
    shard_size = min(shard_size, max(rows_per_core, _MIN_SHARD_SIZE))
    depth = min(min_tree_depth(n_rows, shard_size), _DEEPEST_TOP)
    sample = _fingerprints_as_uint64(
        bounded_sample(distinct_fingerprints, n_rows, _SAMPLES_PER_SHARD << depth)
        .select("fingerprint")
        .toArrow()
    )
    routing_trees = [VantagePointTree.fit(sample & band.mask, depth) for band in bands]

    def assign_shards(
        points: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield indices into ``points``, their target shard ids and a probe flag. Shard ids are consecutive across bands."""
        for band_index, (band, tree) in enumerate(zip(bands, routing_trees)):
            home_leaves = tree.leaf_of(points & band.mask)
            yield np.arange(len(points)), (band_index << depth) + home_leaves, False
            for leaf, row_indices in tree.leaves_near(
                points & band.mask, band.reach, home_leaves
            ):
                yield row_indices, np.full(
                    len(row_indices), (band_index << depth) + leaf
                ), True

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, shard_ids, is_probe in assign_shards(
                _fingerprints_as_uint64(batch)
            ):
                yield _with_shard_columns(batch.take(row_indices), shard_ids, is_probe)

    def search_shard(members: pa.Table, probes: pa.Table) -> pa.Table:
        union_find = UnionFind(len(members) + len(probes))
        if len(members):
            band = bands[members[SHARD][0].as_py() >> depth]
            for member_idx, probe_idx in find_pairs_within_distance(
                _fingerprints_as_uint64(members),
                _fingerprints_as_uint64(probes),
                max_distance,
                band,
            ):
                union_find.link(member_idx, len(members) + probe_idx)
        return union_find.spanning_links(
            np.append(members["id"].to_numpy(), probes["id"].to_numpy())
        )

    estimated_counts = np.ones((len(bands) << depth, 2), np.int64)
    for _, shard_ids, is_probe in assign_shards(sample):
        np.add.at(
            estimated_counts[:, int(is_probe)], shard_ids, n_rows // max(len(sample), 1)
        )
    schema = f"id long, fingerprint long, {SHARD} int, {IS_PROBE} boolean"
    routed = distinct_fingerprints.select("id", "fingerprint").mapInArrow(
        route_batches, schema
    )
    limits = 2 * shard_size, _PROBES_PER_MEMBER * shard_size
    return probe_shards(
        routed,
        dict(enumerate(estimated_counts.tolist())),
        limits,
        search_shard,
        EDGE_SCHEMA,
    )


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _with_shard_columns(
    rows: pa.RecordBatch, shard_ids: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    rows_with_shard = rows.append_column(SHARD, pa.array(shard_ids, pa.int32()))
    return rows_with_shard.append_column(IS_PROBE, pa.repeat(is_probe, len(rows)))
