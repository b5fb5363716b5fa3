"""Inference with a user-supplied ONNX export of an encoder model."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.errors import DataQualityError
from intentloom.models.sharing import check_model_size, broadcast_model
from intentloom.models.wordpiece import CLS, N_SPECIAL_TOKENS, SEP, WordPiece
from intentloom.names import TEXT
from intentloom.operators.labels import Labels
from intentloom.operators.sizing import collect_at_most

MAX_EXPORTS = 100
BATCH_SIZE = 128


class OnnxExport:
    """An ONNX graph that maps token ids to logits, with the tokenizer and maximum sequence length used in training."""

    def __init__(
        self,
        graph: bytes,
        tokenizer: WordPiece,
        max_length: int,
        tokenizer_name: str = "wordpiece",
    ):
        self.graph = graph
        self.tokenizer = tokenizer
        self.max_length = max_length
        self.tokenizer_name = tokenizer_name

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_session", "shared")
        }

    @classmethod
    def from_tables(
        cls, exports: DataFrame, vocabularies: DataFrame, names: Sequence[str] = ()
    ) -> dict[str, Self]:
        """Load the named exports, or all of them if ``names`` is empty.

        ``exports`` must have the columns ``export_name``, ``graph``, ``tokenizer`` and ``max_length``.
        """
        selected = (
            exports.where(F.col("export_name").isin(*names)) if names else exports
        )
        check_model_size(
            selected.agg(F.sum(F.length("graph"))).first()[0] or 0, "The set of exports"
        )
        rows = {
            row.export_name: row
            for row in collect_at_most(selected, MAX_EXPORTS, "model exports")
        }
        if missing := [name for name in names if name not in rows]:
            raise DataQualityError(f"The model exports {missing} are missing")
        tokenizers = WordPiece.from_table(
            vocabularies, {row.tokenizer for row in rows.values()}
        )
        return {
            name: cls(
                bytes(row.graph),
                tokenizers[row.tokenizer],
                row.max_length,
                row.tokenizer,
            )
            for name, row in rows.items()
        }

    @cached_property
    def shared(self) -> Broadcast:
        return broadcast_model(
            self, len(self.graph) + self.tokenizer.n_bytes, "The ONNX model"
        )

    def logits(self, text: Column | str) -> Column:
        """Return the graph's logits for ``text``. Null text is scored as an empty string."""
        broadcast = self.shared

        @F.arrow_udf("array<float>")
        def onnx_logits(texts: pa.Array) -> pa.Array:
            scores = broadcast.value.score(texts)
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * scores.shape[1],
                scores.ravel(),
            )

        return onnx_logits(text)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Compute the logits for one Arrow batch inside a Spark task.

        Duplicate texts are scored once, and texts are batched by token count. This avoids padding, which saves compute
        and keeps a message's scores independent of the lengths of other messages in the batch.
        """
        encoded = texts.dictionary_encode(null_encoding="encode")
        tokens = self.tokenizer.pieces(encoded.dictionary)
        ids = tokens.values.to_numpy()
        offsets = tokens.offsets.to_numpy()
        lengths = np.minimum(np.diff(offsets), self.max_length - N_SPECIAL_TOKENS)
        special_token_ids = (
            self.tokenizer.vocabulary[CLS],
            self.tokenizer.vocabulary[SEP],
        )
        outputs = []
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length, None]
            input_ids = np.pad(
                ids[starts + np.arange(length)],
                ((0, 0), (1, 1)),
                constant_values=special_token_ids,
            )
            outputs += [
                self._run(input_ids[i : i + BATCH_SIZE])
                for i in range(0, len(input_ids), BATCH_SIZE)
            ]
        logits_by_length = (
            np.concatenate(outputs) if outputs else np.zeros((0, 1), np.float32)
        )
        return logits_by_length[
            np.argsort(np.argsort(lengths, kind="stable"))[encoded.indices.to_numpy()]
        ]

    def _run(self, input_ids: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": input_ids,
            "attention_mask": np.ones_like(input_ids),
            "token_type_ids": np.zeros_like(input_ids),
        }
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph, options, providers=["CPUExecutionProvider"]
        )


class OnnxClassifier:
    """Classifier that maps the logits of an ONNX export to labels."""

    def __init__(self, export: OnnxExport, labels: Labels):
        self.export = export
        self.labels = labels

    def label_id(self, text: Column | str) -> Column:
        """Return the argmax of the logits (the first on ties), or null for null text or any non-finite logit."""
        broadcast = self.export.shared
        n_labels = len(self.labels)

        @F.arrow_udf("long")
        def onnx_label_id(texts: pa.Array) -> pa.Array:
            scores = broadcast.value.score(texts)
            if len(texts) and scores.shape[1] != n_labels:
                raise ValueError(
                    f"The graph gives {scores.shape[1]} logits for {n_labels} labels"
                )
            null_mask = texts.is_null().to_numpy(zero_copy_only=False) | ~np.isfinite(
                scores
            ).all(axis=1)
            return pa.array(scores.argmax(axis=1), mask=null_mask)

        return onnx_label_id(text)


def score_exports(
    messages: DataFrame, exports: Mapping[str, OnnxExport], text_col: str = TEXT
) -> DataFrame:
    """Return one row of ``logits`` per cleaned message and ``export_name``, scoring all exports in a single pass."""
    scores = F.array(
        *(
            F.struct(F.lit(name), export.logits(text_col))
            for name, export in exports.items()
        )
    )
    return messages.select(
        "*",
        F.inline(scores.cast("array<struct<export_name string, logits array<float>>>")),
    )
