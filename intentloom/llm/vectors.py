"""Embedding inputs for the vector operators: ``id, vector`` rows of equal dimension with a defined cosine similarity."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VEC_ID = "vec_id"
EMBEDDING = "embedding"


def is_finite_nonzero(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or contains a null or non-finite component."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return F.coalesce(
        is_finite & ((min_value != 0) | (max_value != 0)) & ~F.exists(vector, F.isnull),
        F.lit(False),
    )


def select_vectors_with_id(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id, vector``, dropping rows with a null id."""
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors_df.where(F.col("id").isNotNull())


def most_common_dimension(rows: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among finite, nonzero vectors and its row count. Ties go to the larger one."""
    dimension_counts_df = (
        rows.where(is_finite_nonzero(F.col("vector")))
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    return tuple(
        dimension_counts_df.orderBy(F.desc("count"), F.desc("length")).first() or (1, 0)
    )


def is_valid_vector(dimension: int) -> Column:
    return is_finite_nonzero(F.col("vector")) & (F.size("vector") == dimension)


@dataclass(frozen=True)
class Vectors:
    """A batch of valid vectors in double precision.

    Each vector is scaled by a power of two, which prevents overflow without changing cosine similarity.
    """

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> Self:
        values = np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
            len(rows), dimension
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            rows["id"].to_numpy(),
            values,
            np.sqrt(np.einsum("ij,ij->i", values, values)),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice | int) -> Self:
        return type(self)(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self, dtype: type = np.float64) -> np.ndarray:
        return (self.values / self.norms[:, None]).astype(dtype, copy=False)

    def cosines(self, other: Self) -> np.ndarray:
        """Compute cosine similarity row-wise, or between every row and a single vector.

        Identical vectors give identical results regardless of their position in the batch.
        """
        return np.einsum("...j,...j->...", self.values, other.values) / (
            self.norms * other.norms
        )
