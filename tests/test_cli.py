"""End-to-end tests that run the README's CLI commands in sequence."""

import json

import pytest

from intentloom.cli import main
from intentloom.models.bundle import ModelBundle
from intentloom.queries import tables
from intentloom.sources.datasets import write_splits
from intentloom.streaming.monitors import read_pairs
from tests.helpers import frame, make_shop_messages


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path``, checks the exit code and returns stdout."""

    def run_command(command, *extra_args, exit_code=0):
        assert (
            main(
                [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
                + list(extra_args)
            )
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_csv_to_retrained_model_workflow(spark, tmp_path, run):
    lines = [
        f'"{text}, {{{{Person Name}}}}",{label}\n'
        for text, label in make_shop_messages(0, 150)
    ]
    (tmp_path / "corpus.csv").write_text(
        "".join(["instruction,intent\n", *lines, *lines])
    )
    assert "loaded" in run("import @corpus.csv @imported --single-line")
    assert "imbalance_ratio" in run("explore @*.csv @reports")
    assert "|train     |105 " in run("prepare @corpus.csv @prepared --strict")
    assert "as version 0" in run("train @prepared/splits @bundle --strict")
    assert run("classify @bundle", "Where is the parcel?", "my money back").split() == [
        "track",
        "refund",
    ]

    run("predict @bundle @prepared/splits/split_name=test @labelled")
    assert (
        spark.read.parquet(run("locate @labelled").strip())
        .where("predicted = intent")
        .count()
        == 30
    )
    run("produce-stream @prepared/splits/split_name=test @topics @progress/producer")
    run("classify-stream @bundle @topics @classified @progress/classifier")
    assert (
        spark.read.parquet(f"{tmp_path}/classified").where("NOT rejected").count() == 30
    )

    run("produce @prepared/splits/split_name=test @topics")
    assert "|refund|10 " in run("evaluate @bundle @topics")
    assert "batch 1" in run("collect-batch @topics @inbox @bundle")
    assert "gave version 1" in run("retrain @inbox @bundle")
    assert "No batch" in run("retrain @inbox @bundle")
    run("deliver @prepared/splits/split_name=validation @inbox")
    run("retrain-stream @inbox @bundle @progress/retraining")
    frame(spark, [("wrap it", "gift")]).write.parquet(f"{tmp_path}/faulty")
    run("deliver @faulty @inbox")
    run("retrain @inbox @bundle", exit_code=1)
    assert ModelBundle(spark, f"{tmp_path}/bundle").versions() == [0, 1, 2]
    split_paths = (
        "@prepared/splits/split_name=test @prepared/splits/split_name=validation"
    )
    assert "promoted: True" in run(f"retrain-gated {split_paths} @bundle")
    assert "from 30 pairs; version 4" in run(
        "refresh @topics shop.refreshed @bundle --location @lake"
    )

    frame(spark, make_shop_messages(0, 9)).drop("intent").write.parquet(
        f"{tmp_path}/unlabelled"
    )
    assert "missing_column" in run("check-batch @unlabelled @faulty")
    run("deliver @unlabelled @inbox", exit_code=1)
    run(
        "retrain-gated @unlabelled @prepared/splits/split_name=validation @bundle",
        exit_code=1,
    )


def test_topic_to_lakehouse_ingestion(spark, tmp_path, run):
    frame(spark, make_shop_messages(0, 12)).write.parquet(f"{tmp_path}/messages")
    run("produce @messages @topics")
    assert "n_key_mismatch" in run("audit @topics")
    for _ in range(2):
        run("ingest @topics shop.replayed --location @lake")
        run(
            "ingest @topics shop.incremental --location @lake --progress @progress/offsets"
        )
        run("ingest-stream @topics shop.streamed @progress/stream --location @lake")
        run("monitor pairs @topics @pairs @progress/pairs")
    assert "where is the parcel" in run("preview shop.streamed --location @lake")
    assert [
        spark.table(f"shop.{name}").count()
        for name in ("replayed", "incremental", "streamed")
    ] == [24, 12, 12]
    assert read_pairs(spark, f"{tmp_path}/pairs").count() == 12

    # Without a metastore, the next command starts with an empty catalog.
    spark.sql("DROP TABLE shop.incremental")
    assert "where is the parcel" in run("preview shop.incremental --location @lake")
    run("preview shop.unheard_of --location @lake", exit_code=1)
    run("produce @messages @topics")
    run("ingest @topics shop.incremental --location @lake --progress @progress/offsets")
    assert spark.table("shop.incremental").count() == 24


def test_releases_supplied_onnx_exports(spark, tiny_data_dir, tmp_path, run):
    write_splits(
        tables.table(spark, tiny_data_dir, "split_messages"), f"{tmp_path}/splits"
    )
    for name, export in tables.model_exports(spark, tiny_data_dir).items():
        (tmp_path / f"{name}.onnx").write_bytes(export.graph)
        (tmp_path / "tokenizer.json").write_bytes(export.tokenizer.to_json())
    (tmp_path / "labels.json").write_text(
        json.dumps(tables.intent_labels(spark, tiny_data_dir).to_json())
    )
    artifact_args = "--fp32 @fp32.onnx --int8 @int8.onnx --tokenizer @tokenizer.json --labels @labels.json"
    assert "decision" in run(f"release @splits @bundle {artifact_args} --max-length 24")
    bundle = ModelBundle(spark, f"{tmp_path}/bundle")
    report = (
        bundle.version_folder(bundle.manifest()) / "test_metrics.json"
    ).read_json()
    assert report["test_metrics"]["accuracy"] > 0.8
