"""Tests for how much model data is transferred to the driver during training."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from intentloom import workspace
from intentloom.models.bundle import ModelBundle
from intentloom.models.cells import STATE_SCHEMA
from intentloom.models.features import BIAS_FEATURE
from intentloom.models.learners import ComplementNaiveBayes, GradientDescent, NaiveBayes
from intentloom.models.linear import SparseWeights
from intentloom.models.scoring import evaluate
from intentloom.models.training import Checkpoint, train_classifier
from intentloom.plans import train
from intentloom.plans.refresh import refresh_model
from intentloom.plans.retrain import Retrainer
from intentloom.queries import tables, training
from intentloom.sources.storage import StoragePath
from intentloom.sources.topics import FolderBroker
from intentloom.workspace import scratch_scope
from tests.helpers import (
    SHOP_LABELS,
    append_records,
    frame,
    make_topic_record,
    make_shop_messages,
)

# Uncompressed size of just the (feature, label) key of one model parameter.
BYTES_PER_CELL = 8

_DEPLOYED_LABELS = {
    "cancel": "void_purchase",
    "refund": "chase_repayment",
    "track": "locate_parcel",
}


def _make_messages(start, stop):
    """Build synthetic messages with 50 unique tokens each, so a small dataset yields many model parameters."""
    return [
        (
            " ".join([text, *(f"r{message_id}x{i}" for i in range(50))]),
            _DEPLOYED_LABELS[label],
        )
        for message_id, (text, label) in enumerate(
            make_shop_messages(start, stop), start
        )
    ]


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the size in bytes of each result subsequently collected to the driver."""
    sizes, dataframe_cls = [], type(spark.range(0))

    def track_result_size(fetch):
        def fetch_and_measure(df):
            result = fetch(df)
            sizes.append(len(pickle.dumps(result)))
            return result

        return fetch_and_measure

    for method_name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            track_result_size(getattr(dataframe_cls, method_name)),
        )
    return sizes


def test_scheduled_retraining_does_not_collect_checkpoint(
    spark, tiny_data_dir, tmp_path, fetched
):
    broker = FolderBroker(f"{tmp_path}/topic")
    table = tables.new_lakehouse_table(spark)
    bundle = ModelBundle(spark, tables.create_deployed_bundle(spark, tiny_data_dir))
    append_records(
        spark,
        broker.path,
        (
            make_topic_record(offset, *message)
            for offset, message in enumerate(_make_messages(0, 300))
        ),
    )
    refresh_model(spark, broker, "labelled", table, bundle)
    max_bytes = max(fetched)
    assert max_bytes < BYTES_PER_CELL * len(bundle.load_checkpoint().state)
    assert (bundle.folder / bundle.manifest()["checkpoint_path"] / "_SUCCESS").exists()


def test_training_resumes_identically_from_directory_and_single_file_checkpoints(
    spark, tmp_path
):
    bundle = ModelBundle(spark, tmp_path)
    batch_df = frame(spark, _make_messages(30, 60))
    with scratch_scope(spark):
        model = train_classifier(
            frame(spark, _make_messages(0, 30)), GradientDescent(max_epochs=1)
        )
        manifest = bundle.publish(model, {})
        expected = model.trained_on(batch_df).state
        pq.write_table(model.state, tmp_path / "single.parquet")
    single_file_manifest = {
        **manifest,
        "version": 1,
        "checkpoint_path": "single.parquet",
    }
    (bundle.folder / "manifests" / "00000001.json").write_json(single_file_manifest)
    assert all(
        bundle.load_checkpoint(version).trained_on(batch_df).state.equals(expected)
        for version in (0, 1)
    )


def _make_splits_df(spark):
    splits = {
        "train": _make_messages(0, 300),
        "validation": _make_messages(300, 330),
        "test": _make_messages(330, 360),
    }
    rows = [
        (*row, split_name)
        for split_name, messages in splits.items()
        for row in messages
    ]
    return frame(spark, rows, "instruction string, intent string, split_name string")


def test_candidate_training_collects_less_than_uncompressed_state_size(
    spark, tmp_path, fetched
):
    candidates = train.train_candidates(
        train.TrainingData.of(_make_splits_df(spark)), str(tmp_path)
    )
    total_bytes = sum(fetched)
    assert total_bytes < BYTES_PER_CELL * sum(
        len(candidate.fit.model.state) * len(candidate.fit.history)
        for candidate in candidates
    )
    assert all(
        candidate.summary["parameter_count"]
        == len(candidate.bundle.load_checkpoint().state)
        for candidate in candidates
    )


def test_publishing_best_model_does_not_collect_checkpoint(spark, tmp_path, fetched):
    train.train_select_publish(
        _make_splits_df(spark), str(tmp_path), [GradientDescent(max_epochs=1)]
    )
    total_bytes = sum(fetched)
    assert total_bytes < BYTES_PER_CELL * len(
        ModelBundle(spark, tmp_path).load_checkpoint().state
    )


def test_training_epoch_does_not_collect_gradients(spark, tmp_path, fetched):
    data = train.TrainingData.of(_make_splits_df(spark))
    initial_checkpoint = Checkpoint.untrained(GradientDescent(), data.labels)
    fit = train.train_with_early_stopping(
        data, initial_checkpoint, ModelBundle(spark, tmp_path)
    )
    max_bytes = max(fetched)
    assert len(fit.history) > 1 and max_bytes < BYTES_PER_CELL * len(fit.model.state)


def test_export_correction_weights_stay_compressed_during_training_and_loading(
    spark, tiny_data_dir, tmp_path, fetched
):
    retrainer = Retrainer(
        spark, f"{tmp_path}/inbox", tables.create_deployed_bundle(spark, tiny_data_dir)
    )
    retrainer.inbox.deliver(frame(spark, _make_messages(0, 300)))
    retrainer.apply_newest()
    weights = retrainer.bundle.load_classifier().weights
    assert max(fetched) < BYTES_PER_CELL * len(weights.to_table())


@pytest.fixture
def received(fetched, monkeypatch):
    """Extend ``fetched`` to prevent the driver from opening stored weights directly."""
    monkeypatch.delattr(pq, "ParquetFile")
    return fetched


def test_comparing_candidates_does_not_collect_weights(spark, tmp_path, received):
    candidates = train.train_candidates(
        train.TrainingData.of(_make_splits_df(spark)), str(tmp_path)
    )
    assert sum(received) < min(
        candidate.summary["parameter_count"] for candidate in candidates
    )


def test_chunked_naive_bayes_weights_match_full_table_computation(spark):
    features = np.arange(-(2**31), 2**31, 2**26)
    counts = np.random.default_rng(0).uniform(1, 9, (len(features), 3))
    key_columns = [features.repeat(3), np.tile([0, 1, 2], len(features))]
    state = pa.table([*key_columns, counts.ravel(), counts.ravel()], STATE_SCHEMA.names)
    is_term = features != BIAS_FEATURE
    complement_counts = counts.sum(axis=1, keepdims=True) - counts + 0.1
    multinomial_odds = np.where(
        is_term[:, None],
        (counts + 0.1) / (counts[is_term] + 0.1).sum(axis=0),
        1 + counts / 0.1,
    )
    complement_odds = (
        complement_counts.sum(axis=0) * (complement_counts + counts) / complement_counts
    )
    for learner, odds in (
        (NaiveBayes(), multinomial_odds),
        (ComplementNaiveBayes(), complement_odds),
    ):
        weights = Checkpoint(
            learner, SHOP_LABELS, state.cast(STATE_SCHEMA)
        ).stored_classifier.weights.unpacked()
        assert weights.values.reshape(-1, 3) + weights.shift == pytest.approx(
            np.log(odds), abs=1e-5
        )


def test_checkpoint_and_classifier_remain_usable_after_scratch_scope_exits(spark):
    messages_df = frame(spark, make_shop_messages(0, 30))
    model = train_classifier(messages_df, NaiveBayes())
    with scratch_scope(spark):
        stored = model.stored_classifier
        collected = model.classifier
    assert stored.weights.expired
    assert [
        evaluate(messages_df, classifier)["accuracy"]
        for classifier in (collected, model.stored_classifier)
    ] == [1.0, 1.0]


def test_published_weights_match_on_hadoop_and_local_filesystems(
    spark, tmp_path, monkeypatch
):
    def publish_and_read_weights(shared_dir):
        monkeypatch.setattr(workspace, "shared_folder", lambda spark: shared_dir)
        bundle = ModelBundle(spark, f"{shared_dir}/bundle")
        manifest = bundle.publish(
            train_classifier(frame(spark, make_shop_messages(0, 30)), NaiveBayes()),
            {},
            "int8",
        )
        return (bundle.folder / manifest["model_path"]).read_bytes()

    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    assert publish_and_read_weights(
        "viewfs://models/shared/remote"
    ) == publish_and_read_weights(f"{tmp_path}/mounted here")


def test_selecting_and_publishing_best_model_does_not_collect_weights(
    spark, tmp_path, received
):
    train.train_select_publish(
        _make_splits_df(spark), str(tmp_path), [GradientDescent(max_epochs=1)]
    )
    assert sum(received) < ModelBundle(spark, tmp_path).load_checkpoint().frame.count()


def test_epochs_are_validated_saved_and_verified_without_collecting_weights(
    spark, tmp_path, received
):
    data = train.TrainingData.of(_make_splits_df(spark))
    bundle = ModelBundle(spark, tmp_path)
    fit = train.train_with_early_stopping(
        data, Checkpoint.untrained(GradientDescent(), data.labels), bundle
    )
    train.verify_checkpoint(data, fit, bundle.load_classifier())
    assert len(fit.history) > 1 and sum(received) < fit.model.frame.count()


def test_retraining_export_does_not_collect_correction_weights(
    spark, tiny_data_dir, tmp_path, received
):
    retrainer = Retrainer(
        spark, f"{tmp_path}/inbox", tables.create_deployed_bundle(spark, tiny_data_dir)
    )
    retrainer.inbox.deliver(frame(spark, _make_messages(0, 300)))
    received.clear()
    retrainer.apply_newest()
    assert sum(received) < retrainer.bundle.load_checkpoint().frame.count()


@pytest.fixture
def handled(received, monkeypatch):
    """Extend ``received`` to also record the size in bytes of each driver-side file read and each broadcast."""
    original_read = StoragePath.read_bytes
    original_broadcast = SparkContext.broadcast

    def read_and_measure(path):
        received.append(len(content := original_read(path)))
        return content

    def broadcast_and_measure(sc, value):
        received.append(len(pickle.dumps(value)))
        return original_broadcast(sc, value)

    monkeypatch.setattr(StoragePath, "read_bytes", read_and_measure)
    monkeypatch.setattr(SparkContext, "broadcast", broadcast_and_measure)
    return received


def _make_data_dir(output_dir, tiny_data_dir, n_messages):
    """Link the stored export and labels, and write a training split and a retraining batch of ``n_messages`` each."""
    output_dir.mkdir()
    for table_name in ("intent_labels", "model_exports", "token_vocab"):
        (output_dir / f"{table_name}.parquet").symlink_to(
            tables.table_path(tiny_data_dir, table_name)
        )
    split_names = ["train"] * n_messages + ["validation"] * 30
    for table_name, key_columns, messages in (
        (
            "split_messages",
            {"row_id": range(len(split_names)), "split_name": split_names},
            _make_messages(0, len(split_names)),
        ),
        (
            "retrain_batches",
            {"batch_id": [1] * n_messages},
            _make_messages(len(split_names), len(split_names) + n_messages),
        ),
    ):
        texts, labels = zip(*messages)
        pq.write_table(
            pa.table({**key_columns, "instruction": texts, "intent": labels}),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def test_best_checkpoint_is_reloaded_only_on_executors(
    spark, tiny_data_dir, tmp_path, handled
):
    training.train_with_early_stopping(
        spark, _make_data_dir(tmp_path / "tables", tiny_data_dir, 3_000)
    )
    # Each message adds more than 100 model parameters.
    assert max(handled) < 100 * 3_000


def test_cluster_reads_bundles_in_place_only_from_shared_storage(
    spark, tmp_path, monkeypatch
):
    messages_df = frame(spark, make_shop_messages(0, 30))
    model = train_classifier(messages_df, NaiveBayes())
    bundles = [
        ModelBundle(spark, path)
        for path in (workspace.make_unique_path(spark, "bundle"), tmp_path)
    ]
    for bundle in bundles:
        bundle.publish(model, {})
    monkeypatch.setattr(workspace, "runs_locally", lambda spark: False)
    shared, driver_local = (bundle.load_classifier() for bundle in bundles)
    assert isinstance(driver_local.weights, SparseWeights) and not isinstance(
        shared.weights, SparseWeights
    )
    for left, right in (
        (shared, driver_local),
        (shared.quantized(), driver_local.quantized()),
    ):
        assert left.weights.to_table().equals(
            right.weights.to_table(), check_metadata=True
        )
        assert evaluate(messages_df, left) == evaluate(messages_df, right)


def test_truncated_weights_file_fails_to_load(spark, tmp_path):
    bundle = ModelBundle(spark, tmp_path)
    weights_path = (
        tmp_path
        / bundle.publish(Checkpoint.untrained(GradientDescent(), SHOP_LABELS), {})[
            "model_path"
        ]
    )
    # Simulate corruption by truncating the file.
    weights_path.write_bytes(weights_path.read_bytes()[:-20])
    with pytest.raises(pa.ArrowInvalid):
        bundle.load_classifier()


@pytest.mark.parametrize(
    "query",
    [
        training.retrain_deployed_export,
        training.gated_retrain,
        training.publish_and_reload_model,
        training.train_intent_classifier,
    ],
)
def test_scoring_with_new_model_reads_weights_only_on_executors(
    spark, tiny_data_dir, tmp_path, handled, query
):
    result_df = workspace.materialize(
        query(spark, _make_data_dir(tmp_path / "tables", tiny_data_dir, 3_000))
    )
    assert max(handled) < 100 * 3_000 and not result_df.isEmpty()


def test_correction_weights_load_identically_from_file_and_checkpoint(
    spark, tiny_data_dir
):
    bundle = ModelBundle(spark, tables.create_deployed_bundle(spark, tiny_data_dir))
    state = pa.table(
        [[-7, BIAS_FEATURE, 9], [2, 0, 1], [0.3, -1.7, 0.001], [1.0, 2.0, 3.0]],
        schema=STATE_SCHEMA,
    )
    legacy_manifest = {
        **bundle.publish(replace(bundle.load_checkpoint(), cells=state), {}, "int8"),
        "version": 2,
    }
    del legacy_manifest["correction_path"]
    (bundle.folder / "manifests" / "00000002.json").write_json(legacy_manifest)
    from_file, from_checkpoint = (bundle.load_classifier(version) for version in (1, 2))
    assert from_file.weights.values == pytest.approx([0.3, -1.7, 0.001])
    assert from_file.weights.to_table().equals(
        from_checkpoint.weights.to_table(), check_metadata=True
    )
    assert from_file.export.graph == from_checkpoint.export.graph
