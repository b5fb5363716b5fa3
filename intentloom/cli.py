"""Command-line entry points for the jobs: ``python -m intentloom JOB ...``, or ``__main__.py`` under spark-submit."""

import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from intentloom.errors import DataQualityError, IntentloomError
from intentloom.models.bundle import ModelBundle
from intentloom.models.onnx_export import OnnxExport
from intentloom.models.wordpiece import WordPiece
from intentloom.names import LABEL, SEED, TEXT
from intentloom.operators.batches import ACCEPTED
from intentloom.operators.labels import Labels
from intentloom.operators.parity import FP32, INT8
from intentloom.operators.profile import preview
from intentloom.operators.records import audit_records, labeled_messages
from intentloom.operators.sizing import ensure_parallelism
from intentloom.operators.templates import DEFAULT_SLOTS, Slot, slots_from_table
from intentloom.plans import (
    explore,
    importing,
    ingest,
    predict,
    prepare,
    refresh,
    release,
    retrain,
    train,
)
from intentloom.session import build_session, configure_shuffle_partitions
from intentloom.sources.csv import CsvSource
from intentloom.sources.datasets import (
    resolve_current_path,
    read_dataset,
    read_messages,
    read_split_folder,
    stream_messages,
    write_messages,
)
from intentloom.sources.inbox import Inbox, validate_batches
from intentloom.sources.lakehouse import LakehouseTable
from intentloom.sources.storage import StoragePath
from intentloom.sources.topics import (
    KAFKA_SCHEME,
    LABELED_TOPIC,
    UNLABELED_TOPIC,
    Broker,
    open_broker,
)
from intentloom.streaming import monitors, relays, retraining
from intentloom.streaming.runs import StreamRun, await_all
from intentloom.workspace import materialize, scratch_scope

logger = logging.getLogger("intentloom")

Job = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict[str, Any]]

_JOBS: dict[str, tuple[Job, tuple[Argument, ...]]] = {}
_MAX_DISPLAY_ROWS = 50
_INPUT_ARGUMENTS = ("source", "data", "inbox", "broker")


def _argument(name: str, description: str, **options: Any) -> Argument:
    return name, {"help": description, **options}


def _register_job(name: str, *arguments: Argument) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, arguments
        return job

    return register


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _topic_arguments(default: str) -> tuple[Argument, ...]:
    return (
        _argument("broker", "kafka://host:port, or a folder of records"),
        _argument("--topic", f"topic name (default: {default})", default=default),
        _argument(
            "--broker-option",
            "NAME=VALUE for the Kafka connector",
            type=_parse_setting,
            action="append",
            default=[],
        ),
    )


_CSV_ARGUMENTS = (
    _argument("source", "CSV file, folder or glob"),
    _argument("output", "folder to write to"),
    _argument(
        "--single-line",
        "no field holds a line break, so many tasks may share one file",
        action="store_true",
    ),
)
_CORPUS_ARGUMENTS = (
    *_CSV_ARGUMENTS,
    _argument(
        "--slots", "Parquet table of template slots, instead of the built-in ones"
    ),
    _argument("--seed", "seed of every draw", type=int, default=SEED),
)
_TABLE_ARGUMENTS = (
    _argument("table", "[catalog.]namespace.table"),
    _argument(
        "--provider",
        "table format, such as iceberg (default: parquet)",
        default="parquet",
    ),
    _argument("--location", "folder of the namespace, if not the catalog's warehouse"),
)
_STREAM_ARGUMENTS = (
    _argument("checkpoint", "folder in which the stream keeps its progress"),
    _argument(
        "--every",
        "keep running at this interval, such as '30 seconds', instead of stopping when caught up",
    ),
)
_MESSAGES_ARGUMENT = _argument("source", "Parquet file or folder of messages")
_SPLITS_ARGUMENT = _argument(
    "data", "folder with the train, validation and test splits"
)
_BUNDLE_ARGUMENT = _argument("bundle", "folder of the published model")
_INBOX_ARGUMENT = _argument("inbox", "folder of labelled batches")
_OUTPUT_ARGUMENT = _argument("output", "folder to write to")
_STRICT_ARGUMENT = _argument(
    "--strict", "fail on faulty data instead of setting it aside", action="store_true"
)


def _broker_from_args(args: Namespace) -> Broker:
    return open_broker(args.broker, dict(args.broker_option))


def _table_from_args(args: Namespace) -> LakehouseTable:
    return LakehouseTable(args.table, args.provider, args.location)


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _load_slots(spark: SparkSession, args: Namespace) -> Sequence[Slot]:
    return (
        slots_from_table(spark.read.parquet(args.slots))
        if args.slots
        else DEFAULT_SLOTS
    )


@_register_job("import", *_CSV_ARGUMENTS)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into one message dataset and report the status of each file."""
    file_report = importing.import_csv_files(
        spark, args.source, f"{args.output}/messages", not args.single_line
    )
    write_messages(file_report, f"{args.output}/files")
    read_dataset(spark, f"{args.output}/files").groupBy("status").agg(
        {"*": "count", "n_records": "sum"}
    ).show()


@_register_job("locate", _argument("dataset", "folder that a job has written"))
def _locate(spark: SparkSession, args: Namespace) -> None:
    """Print the path of a dataset's current Parquet folder, for use by other tools."""
    print(resolve_current_path(spark, args.dataset))


@_register_job("explore", *_CORPUS_ARGUMENTS)
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile a CSV corpus: data quality, quality gates, class balance and lengths."""
    corpus = materialize(
        CsvSource.of_files(
            spark, args.source, multi_line=not args.single_line
        ).messages()
    )
    for name, table in explore.explore_corpus(
        corpus, _load_slots(spark, args), args.seed
    ).items():
        write_messages(table, f"{args.output}/{name}")
        print(name)
        read_dataset(spark, f"{args.output}/{name}").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


@_register_job("prepare", *_CORPUS_ARGUMENTS, _STRICT_ARGUMENT)
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate a CSV corpus, fill its template slots and write stratified splits."""
    source = CsvSource.of_files(spark, args.source, multi_line=not args.single_line)
    prepared = prepare.prepare_corpus(
        source, args.output, _load_slots(spark, args), args.seed, args.strict
    )
    prepared.summary.show(truncate=False)


@_register_job("produce", _MESSAGES_ARGUMENT, *_topic_arguments(LABELED_TOPIC))
def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish labelled messages to a topic."""
    ingest.publish_labeled(
        read_messages(spark, args.source), _broker_from_args(args), args.topic
    )


@_register_job(
    "produce-stream",
    _MESSAGES_ARGUMENT,
    *_topic_arguments(UNLABELED_TOPIC),
    *_STREAM_ARGUMENTS,
)
def _produce_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream messages from a folder to a topic, without their labels."""
    await_all(
        relays.publish_unlabeled(
            stream_messages(spark, args.source),
            _broker_from_args(args),
            args.topic,
            _run(args),
        )
    )


@_register_job(
    "ingest",
    *_topic_arguments(LABELED_TOPIC),
    *_TABLE_ARGUMENTS,
    _argument(
        "--progress",
        "folder of offsets; with it, a run loads only what earlier runs have not",
    ),
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's records to a lakehouse table."""
    if args.progress:
        ingest.ingest_new_records(
            spark,
            _broker_from_args(args),
            args.topic,
            _table_from_args(args),
            args.progress,
        )
    else:
        ingest.ingest_topic(
            spark, _broker_from_args(args), args.topic, _table_from_args(args)
        )


@_register_job(
    "ingest-stream",
    *_topic_arguments(LABELED_TOPIC),
    *_TABLE_ARGUMENTS,
    *_STREAM_ARGUMENTS,
)
def _ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into a lakehouse table."""
    await_all(
        relays.ingest_stream(
            spark,
            _broker_from_args(args),
            args.topic,
            _table_from_args(args),
            _run(args),
        )
    )


@_register_job("audit", *_topic_arguments(LABELED_TOPIC))
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Report, per partition, the empty rows, key mismatches and duplicates that ingesting a topic would write."""
    audit_records(_broker_from_args(args).read(spark, args.topic)).orderBy(
        "partition_no"
    ).show(ingest.MAX_TOPIC_PARTITIONS)


@_register_job(
    "preview",
    *_TABLE_ARGUMENTS,
    _argument("--rows", "number of rows (default: 10)", type=int, default=10),
)
def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show sample rows from a lakehouse table."""
    preview(_table_from_args(args).scan(spark), args.rows).show(
        args.rows, truncate=False
    )


@_register_job(
    "monitor",
    _argument("what", "what to watch", choices=monitors.MONITORS),
    *_topic_arguments(LABELED_TOPIC),
    _OUTPUT_ARGUMENT,
    *_STREAM_ARGUMENTS,
)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Monitor a topic's intent counts, distinct pairs or label conflicts."""
    records = _broker_from_args(args).read_stream(spark, args.topic)
    await_all(monitors.MONITORS[args.what](records, args.output, _run(args)))


@_register_job("train", _SPLITS_ARGUMENT, _BUNDLE_ARGUMENT, _STRICT_ARGUMENT)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train three candidate models, publish the best one and evaluate it on the test split."""
    published = train.train_select_publish(
        read_split_folder(spark, args.data), args.bundle, strict=args.strict
    )
    print(
        "Published {model_name} ({precision}) as version {version}".format(
            **published.manifest
        )
    )


@_register_job(
    "release",
    _SPLITS_ARGUMENT,
    _BUNDLE_ARGUMENT,
    _argument("--fp32", "ONNX file at full precision", required=True),
    _argument("--int8", "quantized ONNX file", required=True),
    _argument("--tokenizer", "tokenizer.json or vocab.txt", required=True),
    _argument("--labels", "labels.json", required=True),
    _argument("--max-length", "token limit", type=int, required=True),
    _argument("--name", "name of the model", default="encoder"),
)
def _release(spark: SparkSession, args: Namespace) -> None:
    """Publish the cheaper of two ONNX exports that passes validation, and evaluate it on the test split."""
    tokenizer = WordPiece.read(StoragePath(spark, args.tokenizer))
    files = {FP32: StoragePath(spark, args.fp32), INT8: StoragePath(spark, args.int8)}
    exports = {
        precision: OnnxExport(file.read_bytes(), tokenizer, args.max_length)
        for precision, file in files.items()
    }
    labels = Labels.from_json(StoragePath(spark, args.labels).read_json())
    data = train.TrainingData.of(read_split_folder(spark, args.data), labels)
    bundle = ModelBundle(spark, args.bundle)
    manifest, comparison = release.release_export(
        ensure_parallelism(data.validation), exports, labels, bundle, args.name
    )
    comparison.show(vertical=True)
    release.evaluate_published(
        ensure_parallelism(data.test), bundle, manifest
    ).test_report.show(_MAX_DISPLAY_ROWS, truncate=False)


@_register_job(
    "predict",
    _BUNDLE_ARGUMENT,
    _MESSAGES_ARGUMENT,
    _OUTPUT_ARGUMENT,
    _argument(
        "--keep",
        "input columns to write beside the label (default: all)",
        nargs="+",
        default=[],
    ),
)
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Label stored messages with the live model."""
    predict.label_dataset(spark, args.bundle, args.source, args.output, args.keep)


@_register_job(
    "classify",
    _BUNDLE_ARGUMENT,
    _argument("messages", "one or more messages", nargs="+"),
)
def _classify(spark: SparkSession, args: Namespace) -> None:
    """Print the predicted intent of each message passed on the command line."""
    print(*predict.label_texts(spark, args.bundle, args.messages), sep="\n")


@_register_job(
    "classify-stream",
    _BUNDLE_ARGUMENT,
    *_topic_arguments(UNLABELED_TOPIC),
    _OUTPUT_ARGUMENT,
    *_STREAM_ARGUMENTS,
)
def _classify_stream(spark: SparkSession, args: Namespace) -> None:
    """Classify messages from a topic as they arrive."""
    await_all(
        relays.classify_stream(
            spark,
            _broker_from_args(args),
            args.topic,
            args.bundle,
            args.output,
            _run(args),
        )
    )


@_register_job("evaluate", _BUNDLE_ARGUMENT, *_topic_arguments(LABELED_TOPIC))
def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the live model on a labelled topic, listing intents by ascending F1."""
    classifier = ModelBundle(spark, args.bundle).load_classifier()
    scores = predict.score_by_label(
        labeled_messages(_broker_from_args(args).read(spark, args.topic)), classifier
    )
    scores.orderBy("f1").show(len(classifier.labels), truncate=False)


@_register_job(
    "collect-batch", *_topic_arguments(LABELED_TOPIC), _INBOX_ARGUMENT, _BUNDLE_ARGUMENT
)
def _collect_batch(spark: SparkSession, args: Namespace) -> None:
    """Write a topic's labelled messages to the retraining inbox."""
    records = _broker_from_args(args).read(spark, args.topic)
    labels = ModelBundle(spark, args.bundle).load_labels()
    print(
        "Delivered batch",
        ingest.deliver_retrain_batch(records, labels, Inbox(spark, args.inbox)),
    )


@_register_job(
    "check-batch",
    _argument("deliveries", "Parquet files or folders of labelled messages", nargs="+"),
)
def _check_batch(spark: SparkSession, args: Namespace) -> None:
    """Report whether each batch has both required columns and at least one valid row."""
    validate_batches(spark, args.deliveries).show(len(args.deliveries), truncate=False)


@_register_job("deliver", _MESSAGES_ARGUMENT, _INBOX_ARGUMENT)
def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Write stored labelled messages to the retraining inbox."""
    print(
        "Delivered batch",
        Inbox(spark, args.inbox).deliver(read_dataset(spark, args.source)),
    )


@_register_job("retrain", _INBOX_ARGUMENT, _BUNDLE_ARGUMENT)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Incrementally retrain the live model on the latest pending batch."""
    outcome = retrain.Retrainer(spark, args.inbox, args.bundle).apply_newest()
    if outcome is None:
        print("No batch is waiting")
    elif outcome.receipt["verdict"] == ACCEPTED:
        print("Batch {batch_id} gave version {model_version}".format(**outcome.receipt))
    else:
        raise DataQualityError(
            "Batch {batch_id} was rejected as {verdict}: {reason}".format(
                **outcome.receipt
            )
        )


@_register_job(
    "retrain-gated",
    _MESSAGES_ARGUMENT,
    _argument("validation", "Parquet file or folder of validation messages"),
    _BUNDLE_ARGUMENT,
)
def _retrain_gated(spark: SparkSession, args: Namespace) -> None:
    """Incrementally retrain the live model on stored messages, publishing only if validation does not regress."""
    batch, validation = (
        read_dataset(spark, path, (TEXT, LABEL))
        for path in (args.source, args.validation)
    )
    result = retrain.retrain_and_promote(
        batch, validation, ModelBundle(spark, args.bundle)
    )
    print(
        "Macro-F1 went from {live_macro_f1} to {new_macro_f1}; promoted: {promoted}".format(
            **result
        )
    )


@_register_job(
    "refresh", *_topic_arguments(LABELED_TOPIC), *_TABLE_ARGUMENTS, _BUNDLE_ARGUMENT
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic's new records into a table, and incrementally retrain the live model on its unused pairs."""
    result = refresh.refresh_model(
        spark,
        _broker_from_args(args),
        args.topic,
        _table_from_args(args),
        ModelBundle(spark, args.bundle),
    )
    print(
        "Landed {n_landed} records and learnt from {n_pairs} pairs; version {model_version} is live".format(
            **result
        )
    )


@_register_job("retrain-stream", _INBOX_ARGUMENT, _BUNDLE_ARGUMENT, *_STREAM_ARGUMENTS)
def _retrain_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally retrain the live model on each batch as it arrives."""
    await_all(retraining.retrain_on_arrival(spark, args.inbox, args.bundle, _run(args)))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="intentloom",
        description="Prepare, move and classify labelled support messages.",
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        help="NAME=VALUE for the Spark session",
        type=_parse_setting,
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arguments) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job, job_name=name)
        for argument, options in arguments:
            job_parser.add_argument(argument, **options)
    return parser


def _estimate_input_bytes(spark: SparkSession, args: Namespace) -> int:
    """Estimate the job's input size in storage. For a glob, count its entire base folder."""
    paths = [
        path
        for name in _INPUT_ARGUMENTS
        if (path := vars(args).get(name)) and not path.startswith(KAFKA_SCHEME)
    ]
    base_paths = [
        StoragePath(spark, re.sub(r"[^/]*[*?\[{].*", ".", path)) for path in paths
    ]
    return sum(base_path.size() for base_path in base_paths if base_path.exists())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code, which is 1 on a data or configuration error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(f"intentloom-{args.job_name}", args.master, dict(args.conf))
    configure_shuffle_partitions(spark, _estimate_input_bytes(spark, args))
    try:
        with scratch_scope(spark):
            args.job(spark, args)
    except IntentloomError as error:
        logger.error("%s", error)
        return 1
    return 0
