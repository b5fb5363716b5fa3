"""Linear model state, stored as a sparse table with one row (a cell) per observed feature-label pair.

``value`` is a count or a weight, and ``support`` is the amount of training evidence for it. Features are bucketed into
``NUM_FEATURE_GROUPS`` groups, and each group retains its top ``MAX_CELLS_PER_GROUP`` cells by support. This caps a model
at about four million cells regardless of the number of messages and labels. The rarest features, such as order numbers,
are pruned first.

Spark updates and stores the cells, and serializes their weights for scoring on the workers.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from intentloom.models.features import BIAS_FEATURE
from intentloom.names import LABEL_ID
from intentloom.sources.storage import StoragePath
from intentloom.workspace import materialize, make_scratch_path

NUM_FEATURE_GROUPS = 4_096
MAX_CELLS_PER_GROUP = 1_000

CELL_KEY_COLUMNS = ["feature", LABEL_ID]
FEATURE_GROUP = "feature_group"
STATE_SCHEMA = pa.schema(
    {
        "feature": pa.int32(),
        LABEL_ID: pa.int32(),
        "value": pa.float64(),
        "support": pa.float64(),
    }
)
WEIGHT_SCHEMA = pa.schema(
    {"feature": pa.int32(), LABEL_ID: pa.int32(), "value": pa.float32()}
)

# Cells are serialized in 16 chunks. The features in a chunk differ only in this many low bits.
_CHUNK_BITS = 28

# Maps the features, label ids and values of cells to weights. All cells of a feature are passed in the same call.
WeightFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class StoredChunks:
    """Serialized cell chunks in files accessible to every worker. Iteration reads them in feature order."""

    paths: tuple[str, ...]
    n_bytes: int

    def __iter__(self) -> Iterator[bytes]:
        table = pa.concat_tables(
            pq.ParquetFile(path).read(use_threads=False) for path in self.paths
        )
        return (chunk.as_py() for chunk in table.sort_by("feature")["content"])

    def exist(self) -> bool:
        return all(map(os.path.exists, self.paths))


def prune_cells_by_support(cells: DataFrame) -> DataFrame:
    """Keep each group's top cells by support, plus all bias cells, partitioned by ``FEATURE_GROUP``.

    ``cells`` must already be aggregated.
    """
    return _limit_cells_per_group(_repartition_by_group(cells))


def merge_cells(state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Add the ``value`` and ``support`` of ``updates_df`` to ``state_df`` and materialize the result as a scratch table.

    ``updates_df`` must already be pruned by :func:`prune_cells_by_support`. Its other numeric columns are preserved.
    """
    merged_df = updates_df.drop(FEATURE_GROUP).withColumn(
        LABEL_ID, F.col(LABEL_ID).cast("int")
    )
    if not state_df.isEmpty():
        sum_exprs = [
            F.sum(name).alias(name)
            for name in merged_df.columns
            if name not in CELL_KEY_COLUMNS
        ]
        union_df = _repartition_by_group(
            merged_df.unionByName(state_df, allowMissingColumns=True)
        )
        merged_df = _limit_cells_per_group(
            union_df.groupBy(FEATURE_GROUP, *CELL_KEY_COLUMNS).agg(*sum_exprs)
        ).drop(FEATURE_GROUP)
    return materialize(merged_df)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read model state from a Parquet file or directory."""
    return spark.read.schema(from_arrow_schema(STATE_SCHEMA)).parquet(path)


def pack_cells(
    cells: DataFrame, convert: Callable[[pa.Table], pa.Table] = lambda chunk: chunk
) -> DataFrame:
    """Serialize cells into one row per chunk.

    Tasks sort each chunk, apply ``convert`` and losslessly compress the result to a few bytes per cell.
    """

    def pack_chunk(chunk: pa.Table) -> pa.Table:
        sorted_chunk = chunk.sort_by([(name, "ascending") for name in CELL_KEY_COLUMNS])
        return pa.table(
            {
                "feature": chunk["feature"][:1],
                "content": [_compress(convert(sorted_chunk))],
            }
        )

    return cells.groupBy(F.shiftright("feature", _CHUNK_BITS)).applyInArrow(
        pack_chunk, "feature int, content binary"
    )


def pack_weights(state_df: DataFrame, weight_fn: WeightFunction) -> DataFrame:
    """Compute single-precision weights from ``state_df`` and serialize them with :func:`pack_cells`."""

    def compute_weights(chunk: pa.Table) -> pa.Table:
        features, label_ids, values = (column.to_numpy() for column in chunk.columns)
        weights = weight_fn(features, label_ids, values).astype(np.float32)
        return pa.table([features, label_ids, weights], WEIGHT_SCHEMA.names)

    return pack_cells(state_df.select(*CELL_KEY_COLUMNS, "value"), compute_weights)


def collect_chunks(packed: DataFrame) -> list[bytes]:
    """Collect the chunks from :func:`pack_cells` to the driver, in feature order."""
    return [row.content for row in sorted(packed.collect())]


def store_chunks(packed: DataFrame) -> StoredChunks | list[bytes]:
    """Write the chunks from :func:`pack_cells` to a scratch table.

    Falls back to collecting them to the driver if the shared directory is accessible only through Spark.
    """
    scratch_dir = StoragePath(
        packed.sparkSession, make_scratch_path(packed.sparkSession)
    )
    if (mounted_path := scratch_dir.mounted_path) is None:
        return collect_chunks(packed)
    packed.write.parquet(str(scratch_dir), compression="none")
    return StoredChunks(
        tuple(f"{mounted_path}/{name}" for name in scratch_dir.children()),
        scratch_dir.size(),
    )


def unpack_cells(chunks: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    """Deserialize collected or stored chunks into a single table of cells, preserving order."""
    tables = [
        pq.ParquetFile(pa.BufferReader(chunk)).read(use_threads=False)
        for chunk in chunks
    ]
    return pa.concat_tables(tables) if tables else schema.empty_table()


def _compress(cells: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    column_encodings = {"feature": "DELTA_BINARY_PACKED"}
    dictionary_columns = [
        name for name in cells.column_names if name not in column_encodings
    ]
    pq.write_table(
        cells,
        buffer,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=column_encodings,
    )
    return buffer.getvalue().to_pybytes()


def _repartition_by_group(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        FEATURE_GROUP, F.pmod("feature", F.lit(NUM_FEATURE_GROUPS))
    ).repartition(FEATURE_GROUP)


def _limit_cells_per_group(cells: DataFrame) -> DataFrame:
    support_window = Window.partitionBy(FEATURE_GROUP).orderBy(
        F.desc("support"), *CELL_KEY_COLUMNS
    )
    should_keep = (F.col("place") <= MAX_CELLS_PER_GROUP) | (
        F.col("feature") == BIAS_FEATURE
    )
    return (
        cells.withColumn("place", F.row_number().over(support_window))
        .where(should_keep)
        .drop("place")
    )
