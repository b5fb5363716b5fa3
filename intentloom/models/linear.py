"""Linear classifiers, the deployment format for all models trained in Spark."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from intentloom.functions.text import term_hashes
from intentloom.models.cells import WEIGHT_SCHEMA, StoredChunks, unpack_cells
from intentloom.models.features import HashedNgrams
from intentloom.models.onnx_export import OnnxExport
from intentloom.models.sharing import broadcast_model
from intentloom.names import LABEL_ID
from intentloom.operators.labels import Labels

_INT8_MAX = 127
_CELL_BATCH_SIZE = 2**20


@dataclass(frozen=True, eq=False)
class SparseWeights:
    """Sparse weights sorted by feature. Each weight is its stored value multiplied by ``scale``.

    A message's score is the sum of its feature weights, plus ``shift`` for each feature that has any stored weight.
    """

    features: np.ndarray
    label_ids: np.ndarray
    values: np.ndarray
    shift: np.ndarray
    scale: float = 1.0

    @classmethod
    def of_cells(cls, cells: pa.Table, values: np.ndarray, shift: np.ndarray) -> Self:
        return cls(
            cells["feature"].to_numpy(),
            cells[LABEL_ID].to_numpy(),
            values.astype(np.float32),
            shift,
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        settings = json.loads(table.schema.metadata[b"weights"])
        return cls(
            *(column.to_numpy() for column in table.columns),
            np.array(settings["shift"]),
            settings["scale"]
        )

    def to_table(self) -> pa.Table:
        settings = json.dumps({"shift": self.shift.tolist(), "scale": self.scale})
        columns = {
            "feature": self.features,
            LABEL_ID: self.label_ids,
            "value": self.values,
        }
        return pa.table(columns, metadata={"weights": settings})

    @property
    def n_bytes(self) -> int:
        return self.to_table().nbytes

    def quantized(self) -> Self:
        step = float(np.abs(self.values).max(initial=0)) / _INT8_MAX or 1.0
        return replace(
            self,
            values=np.rint(self.values / step).astype(np.int8),
            scale=self.scale * step,
        )

    def scores(
        self, messages: pa.ListArray, base_logits: pa.ListArray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the (messages, labels) score matrix in blocks of bounded size, adding ``base_logits`` if given."""
        batch_size = max(_CELL_BATCH_SIZE // len(self.shift), 1)
        for start in range(0, max(len(messages), 1), batch_size):
            block = self._block_scores(messages[start : start + batch_size], batch_size)
            if base_logits is not None:
                block += (
                    base_logits[start : start + batch_size]
                    .flatten()
                    .to_numpy()
                    .reshape(block.shape)
                )
            yield block

    def _block_scores(self, messages: pa.ListArray, batch_size: int) -> np.ndarray:
        features = messages.flatten()
        row_ids = np.repeat(
            np.arange(len(messages)), messages.value_lengths().fill_null(0)
        )
        sums = np.zeros((len(messages), len(self.shift)))
        for i in range(0, len(row_ids), batch_size):
            encoded = features[i : i + batch_size].dictionary_encode()
            batch_row_ids = row_ids[i : i + batch_size]
            starts = np.flatnonzero(np.diff(batch_row_ids, prepend=-1))
            weights = self._columns(encoded.dictionary.to_numpy()).take(
                encoded.indices.to_numpy(), axis=1
            )
            sums[batch_row_ids[starts]] += np.add.reduceat(weights, starts, axis=1).T
        return sums

    def _columns(self, features: np.ndarray) -> np.ndarray:
        """Return a dense (labels, features) weight matrix, rounded to float32 so sums are nearly order-independent."""
        starts, stops = (
            np.searchsorted(self.features, features, side) for side in ("left", "right")
        )
        sizes = stops - starts
        indices = np.repeat(stops - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        matrix = np.outer(self.shift, sizes > 0)
        matrix[self.label_ids[indices], np.repeat(np.arange(len(features)), sizes)] += (
            self.scale * self.values[indices]
        )
        return matrix.astype(np.float32).astype(np.float64)


class DeferredWeights(ABC):
    """Lazy proxy for :class:`SparseWeights`, which each worker unpacks the first time it scores with them."""

    n_bytes: int

    @abstractmethod
    def unpacked(self) -> SparseWeights:
        """Load the weights in the calling process."""

    @property
    def values(self) -> np.ndarray:
        return self.unpacked().values

    def to_table(self) -> pa.Table:
        return self.unpacked().to_table()

    def quantized(self) -> "DeferredWeights":
        return _QuantizedWeights(self, self.n_bytes)

    def scores(
        self, messages: pa.ListArray, base_logits: pa.ListArray | None = None
    ) -> Iterator[np.ndarray]:
        return self._for_scoring.scores(messages, base_logits)

    @cached_property
    def _for_scoring(self) -> SparseWeights:
        return self.unpacked()


@dataclass(frozen=True, eq=False)
class PackedWeights(DeferredWeights):
    """Weights backed by chunks of packed cells, either collected to the driver or stored in a scratch table."""

    pieces: Sequence[bytes] | StoredChunks
    shift: np.ndarray

    def unpacked(self) -> SparseWeights:
        cells = unpack_cells(self.pieces, WEIGHT_SCHEMA)
        return SparseWeights.of_cells(cells, cells["value"].to_numpy(), self.shift)

    @property
    def n_bytes(self) -> int:
        return (
            self.pieces.n_bytes
            if isinstance(self.pieces, StoredChunks)
            else sum(map(len, self.pieces))
        )

    @property
    def expired(self) -> bool:
        """Whether the chunks were stored in a scratch table that no longer exists."""
        return isinstance(self.pieces, StoredChunks) and not self.pieces.exist()


@dataclass(frozen=True, eq=False)
class SavedWeights(DeferredWeights):
    """Weights backed by a published Parquet file that every worker can read."""

    path: str
    n_bytes: int

    def unpacked(self) -> SparseWeights:
        return SparseWeights.from_table(
            pq.ParquetFile(self.path).read(use_threads=False)
        )


@dataclass(frozen=True, eq=False)
class _QuantizedWeights(DeferredWeights):
    source: DeferredWeights
    n_bytes: int

    def unpacked(self) -> SparseWeights:
        return self.source.unpacked().quantized()


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """Linear model over hashed features. With an ``export``, its scores are added to that frozen graph's logits."""

    features: HashedNgrams
    labels: Labels
    weights: SparseWeights | DeferredWeights
    export: OnnxExport | None = None

    def quantized(self) -> Self:
        """Return a copy with int8 weights. Quantization may change a few predictions."""
        return replace(self, weights=self.weights.quantized())

    @contextmanager
    def on_loan(self) -> Iterator[Self]:
        """Yield a copy whose broadcast is destroyed on exit, so that broadcasts do not accumulate across epochs.

        Jobs that use the copy must finish inside the ``with`` block.
        """
        classifier = replace(self)
        broadcast = classifier._shared
        try:
            yield classifier
        finally:
            broadcast.destroy()

    @cached_property
    def _shared(self) -> Broadcast:
        return broadcast_model(self.weights, self.weights.n_bytes, "The weights")

    def label_id(self, text: Column | str) -> Column:
        """Return the id of the top-scoring label (the first on ties), or null for null text. Requires no shuffle."""
        return self.label_id_of_terms(
            term_hashes(text), *([self.export.logits(text)] if self.export else [])
        )

    def label_id_of_terms(self, terms: Column, *base_logits: Column) -> Column:
        """Compute :meth:`label_id` from term hashes and the export's logits. Return null if any score is non-finite."""
        broadcast = self._shared

        @F.arrow_udf("long")
        def linear_label_id(*inputs: pa.Array) -> pa.Array:
            blocks = broadcast.value.scores(*inputs)
            ids = np.concatenate(
                [
                    np.where(np.isfinite(rows).all(axis=1), rows.argmax(axis=1), -1)
                    for rows in blocks
                ]
            )
            return pa.array(
                ids, mask=(ids < 0) | inputs[0].is_null().to_numpy(zero_copy_only=False)
            )

        return linear_label_id(self.features.of(terms), *base_logits)

    def scores_of_terms(self, terms: Column, *base_logits: Column) -> Column:
        """Compute one score per label from term hashes and the export's logits."""
        broadcast = self._shared

        @F.arrow_udf("array<float>")
        def linear_scores(*inputs: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [block.astype(np.float32) for block in broadcast.value.scores(*inputs)]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, scores.size + 1, scores.shape[1], np.int32), scores.ravel()
            )

        return linear_scores(self.features.of(terms), *base_logits)
