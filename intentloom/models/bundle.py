"""Publish and load models as self-contained, versioned bundles.

::

    manifests/00000003.json     the highest number is the live model; all its paths are relative to the bundle
    versions/<id>/              that version's model, checkpoint or tokenizer, labels and metrics

The manifest is written last and commits the version, making it live. Files are never overwritten, so a failed publish
leaves the live model unchanged and every earlier version stays loadable. A flat directory with a single
``deployment.json``, as produced by ONNX export scripts, is read as a bundle with that file as its version 0 manifest.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from intentloom.errors import ConfigurationError
from intentloom.models.cells import read_cells
from intentloom.models.features import HashedNgrams
from intentloom.models.learners import (
    GradientDescent,
    learner_from_settings,
    learner_settings,
)
from intentloom.models.linear import (
    DeferredWeights,
    LinearClassifier,
    SavedWeights,
    SparseWeights,
)
from intentloom.models.onnx_export import OnnxClassifier, OnnxExport
from intentloom.models.scoring import Classifier
from intentloom.models.sharing import check_model_size
from intentloom.models.training import Checkpoint
from intentloom.models.wordpiece import WordPiece
from intentloom.operators.labels import Labels
from intentloom.operators.parity import FP32
from intentloom.sources.storage import StoragePath
from intentloom.workspace import resolve_worker_path

Manifest = dict[str, Any]

_FLAT_MANIFEST_FILE = "deployment.json"
_LINEAR_FORMAT = "linear"
_ONNX_FORMAT = "onnx"
_CORRECTED_ONNX_FORMAT = "corrected_onnx"

# Correcting an ONNX model's confidently wrong logits needs a higher learning rate than training from scratch.
_CORRECTION_RATE = 2.0

# Maps each manifest key to a file name and its content, or a function that generates the content in a Spark task.
_Files = dict[str, tuple[str, bytes | DataFrame | Callable[[], bytes]]]


class ModelBundle:
    """The published versions of one model."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = StoragePath(spark, path)

    def versions(self) -> list[int]:
        """Return all published version numbers, oldest first."""
        return list(self._manifests())

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, which defaults to the live version."""
        manifest_paths = self._manifests()
        path = manifest_paths.get(
            max(manifest_paths, default=0) if version is None else version
        )
        if path is None:
            raise ConfigurationError(
                f"No such model has been published in {self.folder}"
            )
        return {
            "version": 0,
            "model_name": "export",
            "model_format": _ONNX_FORMAT,
            "precision": FP32,
            **path.read_json(),
        }

    def receipts(self) -> Iterator[dict[str, Any]]:
        """Iterate over the batch metadata recorded by retrained versions, newest first."""
        manifests = (path.read_json() for path in reversed(self._manifests().values()))
        return (manifest["receipt"] for manifest in manifests if "receipt" in manifest)

    def publish(
        self,
        model: Checkpoint,
        metrics: Mapping[str, Any],
        precision: str = FP32,
        **extra_metadata: Any,
    ) -> Manifest:
        """Publish ``model`` at ``precision`` as the live version, along with its checkpoint so training can resume."""
        files: _Files = {"checkpoint_path": ("checkpoint.parquet", model.frame)}
        metadata = {
            "model_name": model.learner.name,
            "model_format": _LINEAR_FORMAT,
            "precision": precision,
            "learner": learner_settings(model.learner),
            "text_settings": asdict(model.learner.features),
        }
        weights_file = (
            "weights.parquet",
            partial(_to_parquet, model.at_precision(precision).weights),
        )
        if model.export:
            files |= {**_export_files(model.export), "correction_path": weights_file}
            metadata |= _export_metadata(model.export, _CORRECTED_ONNX_FORMAT)
        else:
            files["model_path"] = weights_file
        return self._publish(
            {**metadata, **extra_metadata}, files, model.labels, metrics
        )

    def publish_export(
        self,
        classifier: OnnxClassifier,
        model_name: str,
        precision: str,
        metrics: Mapping[str, Any] | None = None,
    ) -> Manifest:
        """Publish a user-supplied ONNX export as the live version."""
        export = classifier.export
        metadata = {
            "model_name": model_name,
            "precision": precision,
            **_export_metadata(export, _ONNX_FORMAT),
        }
        return self._publish(
            metadata, _export_files(export), classifier.labels, metrics or {}
        )

    def load_classifier(self, version: int | None = None) -> Classifier:
        """Load ``version`` for inference, defaulting to the live version.

        Workers with access to the bundle read its weights directly, so it must not be moved or deleted during scoring.
        """
        manifest = self.manifest(version)
        if manifest["model_format"] == _ONNX_FORMAT:
            return OnnxClassifier(self._export(manifest), self._labels(manifest))
        if manifest["model_format"] != _CORRECTED_ONNX_FORMAT:
            weights = self._weights(manifest["model_path"])
            export = None
        elif "correction_path" in manifest:
            weights = self._weights(manifest["correction_path"])
            export = self._export(manifest)
        else:
            # Older bundles store the correction only as a checkpoint.
            return self.load_checkpoint(manifest["version"]).classifier
        return LinearClassifier(
            HashedNgrams(**manifest["text_settings"]),
            self._labels(manifest),
            weights,
            export,
        )

    def load_checkpoint(self, version: int | None = None) -> Checkpoint:
        """Load ``version`` for training, defaulting to the live version. A plain ONNX export gets an empty correction."""
        manifest = self.manifest(version)
        labels = self._labels(manifest)
        export = (
            None
            if manifest["model_format"] == _LINEAR_FORMAT
            else self._export(manifest)
        )
        if manifest["model_format"] == _ONNX_FORMAT:
            learner = GradientDescent(
                manifest["model_name"], learning_rate=_CORRECTION_RATE
            )
            return Checkpoint.untrained(learner, labels, export)
        learner = learner_from_settings(
            manifest["learner"], HashedNgrams(**manifest["text_settings"])
        )
        cells = read_cells(
            self.folder.spark, str(self._model_file(manifest["checkpoint_path"]))
        )
        return Checkpoint(learner, labels, cells, export)

    def load_labels(self) -> Labels:
        """Load the labels of the live version."""
        return self._labels(self.manifest())

    def version_folder(self, manifest: Manifest) -> StoragePath:
        """Return the directory for a version's artifacts and any later reports on it."""
        return (self.folder / manifest["labels_path"]).parent

    def model_bytes(self, manifest: Manifest) -> int:
        return (self.folder / manifest["model_path"]).size()

    def _publish(
        self,
        metadata: Manifest,
        files: _Files,
        labels: Labels,
        metrics: Mapping[str, Any],
    ) -> Manifest:
        # A model resumed from version N claims N + 1, so it cannot silently supersede a concurrently published version.
        version = metadata.get("continues", max(self.versions(), default=-1)) + 1
        version_dir = f"versions/{version:08d}-{uuid.uuid4().hex[:8]}"
        paths = {key: f"{version_dir}/{name}" for key, (name, _) in files.items()}
        manifest = {"version": version, **metadata, **paths}
        for name, content in dict(files.values()).items():
            if isinstance(content, DataFrame):
                (self.folder / version_dir / name).write_dataset_once(content)
            elif callable(content):
                (self.folder / version_dir / name).write_from_task(content)
            else:
                (self.folder / version_dir / name).write_bytes(content)
        for name, content in (("labels", labels.to_json()), ("metrics", metrics)):
            manifest[f"{name}_path"] = f"{version_dir}/{name}.json"
            (self.folder / manifest[f"{name}_path"]).write_json(content)
        (self.folder / "manifests" / f"{version:08d}.json").write_json(manifest)
        return manifest

    def _manifests(self) -> dict[int, StoragePath]:
        flat_manifest = self.folder / _FLAT_MANIFEST_FILE
        manifests_dir = self.folder / "manifests"
        paths_by_version = {
            int(name.removesuffix(".json")): manifests_dir / name
            for name in manifests_dir.children()
        }
        return (
            {0: flat_manifest, **paths_by_version}
            if flat_manifest.exists()
            else paths_by_version
        )

    def _export(self, manifest: Manifest) -> OnnxExport:
        graph = self._read_model_file(manifest["model_path"])
        tokenizer = WordPiece.read(self.folder / manifest["tokenizer_path"])
        return OnnxExport(
            graph,
            tokenizer,
            int(manifest["max_length"]),
            manifest.get("tokenizer", "wordpiece"),
        )

    def _labels(self, manifest: Manifest) -> Labels:
        return Labels.from_json((self.folder / manifest["labels_path"]).read_json())

    def _weights(self, relative_path: str) -> SparseWeights | SavedWeights:
        file = self._model_file(relative_path)
        if (path := resolve_worker_path(file)) is None:
            return SparseWeights.from_table(
                pq.read_table(pa.BufferReader(file.read_bytes()))
            )
        # Fail fast on a truncated file instead of failing in the first scoring job.
        pq.read_metadata(path)
        return SavedWeights(path, file.size())

    def _read_model_file(self, relative_path: str) -> bytes:
        return self._model_file(relative_path).read_bytes()

    def _model_file(self, relative_path: str) -> StoragePath:
        path = self.folder / relative_path
        check_model_size(path.size(), str(path))
        return path


def _export_files(export: OnnxExport) -> _Files:
    return {
        "model_path": ("model.onnx", export.graph),
        "tokenizer_path": ("tokenizer.json", export.tokenizer.to_json()),
    }


def _export_metadata(export: OnnxExport, model_format: str) -> Manifest:
    return {
        "model_format": model_format,
        "tokenizer": export.tokenizer_name,
        "max_length": export.max_length,
    }


def _to_parquet(weights: DeferredWeights) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(weights.to_table(), buffer, compression="zstd", use_dictionary=False)
    return buffer.getvalue().to_pybytes()
