import pytest

from intentloom.errors import ConfigurationError, DataQualityError, VerificationError
from intentloom.sources import datasets
from intentloom.sources.storage import StoragePath
from tests.helpers import assert_rows_equal, frame

SPLIT_SCHEMA = "instruction string, intent string, split_name string"


def test_refuses_to_overwrite_non_dataset_paths(spark, tmp_path):
    messages = frame(spark, [("hello", "a")])
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ConfigurationError):
            datasets.write_messages(messages, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_retains_previous_version_after_failed_write_and_overwrite(spark, tmp_path):
    path = f"{tmp_path}/messages"
    datasets.write_messages(frame(spark, [("old", "a"), ("older", "b")]), path)
    with pytest.raises(Exception, match="out of luck"):
        datasets.write_messages(
            spark.range(1).selectExpr(
                "string(raise_error('out of luck')) AS instruction"
            ),
            path,
        )
    datasets.write_messages(
        datasets.read_messages(spark, path).where("intent = 'a'"), path
    )

    assert_rows_equal(datasets.read_messages(spark, path), [("old", "a")])
    assert [
        spark.read.parquet(str(version)).count()
        for version in sorted(tmp_path.glob("*/_versions/*"))
    ] == [2, 1]


def test_rerun_replaces_all_previous_splits(spark, tmp_path):
    datasets.write_splits(
        frame(spark, [("old", "a", "train"), ("old", "a", "test")], SPLIT_SCHEMA),
        str(tmp_path),
    )
    rows = [("new", "a", "train"), ("new", "a", "train"), (None, "b", "validation")]
    summary = datasets.write_splits(frame(spark, rows, SPLIT_SCHEMA), str(tmp_path))
    columns = "instruction,intent"
    assert_rows_equal(
        summary, [("train", 2, 1, columns, True), ("validation", 1, 1, columns, True)]
    )
    assert_rows_equal(datasets.read_split_folder(spark, str(tmp_path)), rows)


def test_write_fails_on_unknown_split_name(spark, tmp_path):
    with pytest.raises(VerificationError):
        datasets.write_splits(
            frame(spark, [("hello", "a", "holdout")], SPLIT_SCHEMA), str(tmp_path)
        )


@pytest.mark.parametrize("mishap", ["lost rows", "wrong total", "stop while switching"])
def test_readers_see_previous_splits_after_failed_write(
    spark, tmp_path, monkeypatch, mishap
):
    previous_rows = [("old", "a", "train")]
    original_store_splits = datasets.store_splits
    datasets.write_splits(frame(spark, previous_rows, SPLIT_SCHEMA), str(tmp_path))
    if mishap == "lost rows":
        monkeypatch.setattr(
            datasets,
            "store_splits",
            lambda df, *args: original_store_splits(df.limit(1), *args) | {"train": 2},
        )
    if mishap == "stop while switching":
        monkeypatch.setattr(StoragePath, "rename", None)
    with pytest.raises(
        TypeError if mishap == "stop while switching" else VerificationError
    ):
        new_df = frame(spark, [("new", "a", "train")] * 2, SPLIT_SCHEMA)
        datasets.write_splits(
            new_df, str(tmp_path), total=3 if mishap == "wrong total" else None
        )
    assert_rows_equal(datasets.read_split_folder(spark, str(tmp_path)), previous_rows)
    assert_rows_equal(
        datasets.read_messages(spark, f"{tmp_path}/split_name=train"), [("old", "a")]
    )


def test_reads_csv_split_fields_as_literal_strings(spark, tmp_path):
    (tmp_path / "train_split.csv").write_text("intent,instruction\na,None\nb,\n")
    (tmp_path / "validation_split.csv").write_text("instruction,intent\n007,a\n")
    with pytest.raises(DataQualityError, match="test"):
        datasets.read_split_folder(spark, str(tmp_path))
    frame(spark, [("hello", "a")]).write.parquet(str(tmp_path / "test_split.parquet"))
    expected = [
        ("None", "a", "train"),
        ("", "b", "train"),
        ("007", "a", "validation"),
        ("hello", "a", "test"),
    ]
    assert_rows_equal(datasets.read_split_folder(spark, str(tmp_path)), expected)


def test_rejects_split_with_missing_required_columns(spark, tmp_path):
    frame(spark, [("hello", "a")]).drop("intent").write.parquet(str(tmp_path / "train"))
    with pytest.raises(DataQualityError, match="The train split lacks"):
        datasets.read_splits(spark, {"train": str(tmp_path / "train")})
