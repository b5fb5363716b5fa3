"""Helpers for processing text as flat byte arrays in Python tasks, in size-limited batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloom.llm.columns import text_or_empty

WINDOW_BYTES = 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2**21


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MiB unless already configured. Intermediate arrays are many times the batch size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)


def map_texts(
    df: DataFrame, column: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to Arrow batches of the column's UTF-8 bytes, treating null as empty."""
    limit_batch_bytes(df.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        return func(texts)

    return F.arrow_udf(process_batch, result_type)(text_or_empty(column).cast("binary"))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes (zero-copy) and bounds, where value ``i`` is ``bytes[bounds[i]:bounds[i + 1]]``."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_binary(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat elements of any width. Inverse of :func:`flatten_binary`."""
    offsets = bounds.astype(np.int64) * content.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(content))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_binary_values(values: pa.Array) -> Iterator[bytes]:
    content, bounds = flatten_binary(values)
    data = content.tobytes()
    return (data[start:stop] for start, stop in pairwise(bounds.tolist()))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())
