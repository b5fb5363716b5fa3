"""Tests that compare batched ONNX inference with an unbatched reference scorer."""

import json
from itertools import product

import pytest
from pyspark.errors import PythonException

from intentloom.errors import DataQualityError
from intentloom.models.bundle import ModelBundle
from intentloom.models.onnx_export import OnnxClassifier
from intentloom.models.scoring import predict
from intentloom.operators.labels import Labels
from intentloom.plans.predict import label_texts
from intentloom.plans.release import release_export
from intentloom.plans.retrain import Retrainer
from intentloom.queries import exports, streams, tables
from tests.brute_force import UnbatchedScorer, clean_rows, macro_f1, parse_payload
from tests.helpers import assert_rows_equal, frame, read_table_rows


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def scorer(folder):
    return UnbatchedScorer(folder, "int8")


def _read_topic_records(folder, topic):
    return [
        row | parse_payload(row["record_value"])
        for row in read_table_rows(folder, "topic_records")
        if row["topic"] == topic
    ]


def _read_validation_rows(folder):
    return [
        row
        for row in read_table_rows(folder, "split_messages")
        if row["split_name"] == "validation"
    ]


def test_every_message_is_classified_or_rejected(spark, folder, scorer):
    labels = {
        row["row_id"]: scorer.label(row["instruction"])
        for row in read_table_rows(folder, "split_messages")
    }
    expected = [(row_id, label, label is None) for row_id, label in labels.items()]
    assert_rows_equal(exports.predict_deployed_intents(spark, folder), expected)


def test_every_streamed_record_is_classified_or_rejected(spark, folder, scorer):
    predictions = [
        (row, scorer.label(row["instruction"]))
        for row in _read_topic_records(folder, "commands-stream")
    ]
    expected = [
        (r["partition_no"], r["record_offset"], r["record_ts"], label, label is None)
        for r, label in predictions
    ]
    assert_rows_equal(streams.stream_classify_messages(spark, folder), expected)


def test_topic_evaluation_metrics_match_reference(spark, folder, scorer):
    known_intent_rows = [
        row
        for row in clean_rows(_read_topic_records(folder, "commands-batch"))
        if row["intent"] in scorer.intents.values()
    ]
    pairs = [
        (row["intent"], scorer.label(row["instruction"])) for row in known_intent_rows
    ]
    expected = []
    for intent in scorer.intents.values():
        support, n_predicted = (labels.count(intent) for labels in zip(*pairs))
        n_correct = pairs.count((intent, intent))
        expected.append(
            (
                intent,
                support,
                n_predicted,
                n_correct,
                2 * n_correct / max(support + n_predicted, 1),
            )
        )
    assert_rows_equal(exports.evaluate_deployed_on_topic(spark, folder), expected)


def test_batched_logits_match_unbatched_logits(spark, any_data):
    expected = []
    for precision in ("fp32", "int8"):
        reference = UnbatchedScorer(any_data, precision)
        for row in clean_rows(_read_validation_rows(any_data), ("instruction",)):
            logits = reference.logits(row["instruction"])
            expected.append(
                (row["row_id"], precision, logits.tolist(), logits.argmax())
            )
    assert_rows_equal(exports.score_export_logits(spark, any_data), expected)


def test_export_parity_compares_fp32_and_int8_on_validation_split(
    spark, any_data, empty_data_dir
):
    scorers = [UnbatchedScorer(any_data, precision) for precision in ("fp32", "int8")]
    rows = [
        row
        for row in clean_rows(_read_validation_rows(any_data))
        if row["intent"] in scorers[0].intents.values()
    ]
    fp32_pairs, int8_pairs = (
        [(row["intent"], reference.label(row["instruction"])) for row in rows]
        for reference in scorers
    )
    agreement = sum(a == b for a, b in zip(fp32_pairs, int8_pairs)) / len(rows)
    decision = (
        "int8"
        if agreement >= 0.99 and macro_f1(fp32_pairs) - macro_f1(int8_pairs) <= 0.005
        else "fp32"
    )
    expected = (
        len(rows),
        agreement,
        macro_f1(fp32_pairs),
        macro_f1(int8_pairs),
        decision,
    )
    assert_rows_equal(exports.export_parity_from_models(spark, any_data), [expected])
    assert_rows_equal(
        exports.export_parity_from_models(spark, empty_data_dir),
        [(0, None, None, None, "fp32")],
    )


def test_flat_export_directory_loads_as_retrainable_bundle(
    spark, tiny_data_dir, tmp_path
):
    classifier = tables.load_deployed_classifier(spark, tiny_data_dir)
    vocabulary = classifier.export.tokenizer.vocabulary
    manifest = {
        "model_path": "model.onnx",
        "tokenizer_path": ".",
        "labels_path": "labels.json",
        "max_length": 24,
    }
    (tmp_path / "deployment.json").write_text(json.dumps(manifest))
    (tmp_path / "labels.json").write_text(json.dumps(classifier.labels.to_json()))
    (tmp_path / "vocab.txt").write_text(
        "\n".join(sorted(vocabulary, key=vocabulary.get))
    )
    (tmp_path / "model.onnx").write_bytes(classifier.export.graph)

    # Synthetic customer messages.
    texts = ["Where did parcel ORD-123456 end up?", "i piked the wrong colour"]
    assert label_texts(spark, str(tmp_path), texts) == list(
        map(UnbatchedScorer(tiny_data_dir, "int8").label, texts)
    )
    with pytest.raises(DataQualityError, match="blank"):
        label_texts(spark, str(tmp_path), ["   "])

    # A synthetic phrase that the ONNX model was not trained on.
    unseen_messages = [(f"zorble the quindle {i}", "swap_size") for i in range(200)]
    assert label_texts(spark, str(tmp_path), ["zorble the quindle"]) != ["swap_size"]
    retrainer = Retrainer(spark, f"{tmp_path}/inbox", str(tmp_path))
    for batch in (unseen_messages[:100], unseen_messages[100:]):
        retrainer.inbox.deliver(frame(spark, batch))
        retrainer.apply_newest()
    assert retrainer.bundle.versions() == [0, 1, 2]
    assert label_texts(spark, str(tmp_path), ["zorble the quindle"]) == ["swap_size"]
    assert (
        retrainer.bundle.load_classifier().export.graph
        == retrainer.bundle.load_classifier(0).export.graph
    )


def test_initial_checkpoint_predictions_match_export(spark, odd_data_dir):
    initial_checkpoint = ModelBundle(
        spark, tables.create_deployed_bundle(spark, odd_data_dir)
    ).load_checkpoint()
    scorer = UnbatchedScorer(odd_data_dir, "int8")
    rows = read_table_rows(odd_data_dir, "split_messages")
    predictions_df = predict(
        tables.table(spark, odd_data_dir, "split_messages"),
        initial_checkpoint.classifier,
    )
    assert_rows_equal(
        predictions_df.select("row_id", "predicted"),
        [(r["row_id"], scorer.label(r["instruction"])) for r in rows],
    )


def test_predict_raises_when_label_count_differs_from_logit_count(spark, tiny_data_dir):
    classifier = OnnxClassifier(
        tables.load_deployed_classifier(spark, tiny_data_dir).export, Labels(("a", "b"))
    )
    with pytest.raises(PythonException, match="27 logits for 2 labels"):
        predict(frame(spark, [("hello", "a")]), classifier).collect()


def test_released_export_report_matches_reference_on_test_split(spark, any_data):
    report = {
        row.row_name: row
        for row in exports.released_export_report(spark, any_data).collect()
    }
    (precision,) = {row.model_form for row in report.values()}
    assert (
        precision == exports.export_parity_from_models(spark, any_data).first().decision
    )

    scorer = UnbatchedScorer(any_data, precision)
    rows = [
        row
        for row in clean_rows(read_table_rows(any_data, "split_messages"))
        if row["split_name"] == "test"
    ]
    pairs = [
        (r["intent"], scorer.label(r["instruction"]))
        for r in rows
        if r["intent"] in scorer.intents.values()
    ]
    assert report["accuracy"].f1 == pytest.approx(
        sum(actual == predicted for actual, predicted in pairs) / len(pairs)
    )
    for intent in scorer.intents.values():
        support, n_predicted = (labels.count(intent) for labels in zip(*pairs))
        f1 = 2 * pairs.count((intent, intent)) / max(support + n_predicted, 1)
        assert (report[intent].support, report[intent].f1) == (
            support,
            pytest.approx(f1),
        )


def test_deployed_confusion_matrix_includes_every_label_pair(
    spark, learnable_data_dir, empty_data_dir
):
    precision = (
        exports.export_parity_from_models(spark, learnable_data_dir).first().decision
    )
    scorer = UnbatchedScorer(learnable_data_dir, precision)
    rows = [
        row
        for row in clean_rows(read_table_rows(learnable_data_dir, "split_messages"))
        if row["split_name"] == "test"
    ]
    pairs = [(row["intent"], scorer.label(row["instruction"])) for row in rows]
    all_label_pairs = list(product(scorer.intents.values(), repeat=2))
    expected = [(precision, *pair, pairs.count(pair)) for pair in all_label_pairs]
    assert_rows_equal(
        exports.deployed_test_confusion(spark, learnable_data_dir), expected
    )
    assert_rows_equal(
        exports.deployed_test_confusion(spark, empty_data_dir),
        [("fp32", *pair, 0) for pair in all_label_pairs],
    )


def test_release_records_max_logit_difference(spark, tiny_data_dir, tmp_path):
    bundle = ModelBundle(spark, tmp_path)
    validation_df = tables.read_split(spark, tiny_data_dir, "validation")
    model_exports = tables.model_exports(spark, tiny_data_dir)
    labels = tables.intent_labels(spark, tiny_data_dir)
    manifest, _ = release_export(
        validation_df, model_exports, labels, bundle, "encoder"
    )
    fp32_scorer, int8_scorer = (
        UnbatchedScorer(tiny_data_dir, precision) for precision in ("fp32", "int8")
    )
    texts = [
        row["instruction"]
        for row in clean_rows(_read_validation_rows(tiny_data_dir))
        if row["intent"] in labels.names
    ]
    recorded_diff = (bundle.folder / manifest["metrics_path"]).read_json()[
        "precisions"
    ]["max_logit_difference"]
    assert recorded_diff == pytest.approx(
        max(
            abs(fp32_scorer.logits(text) - int8_scorer.logits(text)).max()
            for text in texts
        )
    )
