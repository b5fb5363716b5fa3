"""Builders for small edge-case datasets. All rows, including the corrupted ones, are synthetic test data."""

import csv
import io
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from intentloom.queries.tables import SCHEMAS, table_path

MESSAGES = [
    ("stop it", "ask_stock"),
    ("\tstop it\N{IDEOGRAPHIC SPACE}", "\x1fask_stock"),
    ("Stop it", "ask_stock"),
    ("stop it", "swap_size"),
    ("stop it", "swap_size"),
    ("stop  it", "swap_size"),
    (None, "swap_size"),
    (" \x85", "swap_size"),
    ("", None),
    ("pay €5", None),
    ("pay €5", "\xa0"),
    ("\N{ZERO WIDTH SPACE}", "ask_stock"),
    ("NA", "Ask_Stock"),
    ("caf\xe9 \N{ARABIC-INDIC DIGIT THREE}", "\N{GRINNING FACE}"),
    (
        "cafe\N{COMBINING ACUTE ACCENT} x\N{SUPERSCRIPT TWO}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ),
    ("{{Order Number}} or {{Order Number}}", "locate_parcel"),
    ("{{order number}} {{}} {{{Refund Amount}}} {{order number}}", "locate_parcel"),
    ("{{Order\nNumber}} {{a\rb}} {{ {{Person Name}} }} {{open", "locate_parcel"),
    (
        'quote " backslash \\ bell \x07 escape \x1b\nnext\N{LINE SEPARATOR}line',
        "locate_parcel",
    ),
    ("word\N{EM SPACE}" * 700, "locate_parcel"),
]

PAYLOADS = [
    b'{"instruction":"stop it","intent":"ask_stock"}',
    b'{"instruction":"stop it","intent":"ask_stock"}',
    b' {"intent":"swap_size", "instruction":" stop it\\t"}\n',
    b'{"instruction":"another","intent":"ask_stock","more":{"intent":"swap_size"}}',
    b'{"instruction":5,"intent":true}',
    b'{"instruction":["a", {"b": 1}],"intent":"unheard_of"}',
    b'{"Instruction":"miscased","intent":"ask_stock"}',
    b'{"instruction":null,"intent":null}',
    b'{"instruction":"cut off","intent":"ask_stock"',
    b'{"instruction":"trailing","intent":"ask_stock"} junk',
    b'{"instruction":"forged","intent":"ask_stock"}],"seal":0}',
    b'{"instruction":"one"},{"instruction":"two"}',
    b'[{"instruction":"in a list","intent":"ask_stock"}]',
    b"{'instruction':'single quotes','intent':'ask_stock'}",
    '{"instruction":"é€\\n","intent":"ask_stock"}'.encode(),
    b'"text"',
    b"null",
    b"{}",
    b"",
    None,
    None,
]


def _make_logits(
    top_class: int, *, tied: int | None = None, spoiled: object = 0.0
) -> list:
    return [
        spoiled if i == 26 else 1.5 if i in (top_class, tied) else -i / 8
        for i in range(27)
    ]


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    splits = ("train", "train", "test")
    keys = (b"ask_stock", b"ask_stock", None, b"swap_size")
    predictions_by_model = {
        "encoder-s": [[0, 0, 0, 0], [0, 1, 1, 3], [0, 1, 1, 3], [0, 1, 2, 3]],
        "encoder-m": [[0, 1, 1, 3], [None] * 4, [0, 1, 99, None]],
        "stranger": [[0, 1, 2, 3]],
    }
    invalid_logits = (
        None,
        [],
        [1.0],
        _make_logits(0, spoiled=math.nan),
        _make_logits(0, spoiled=-math.inf),
        _make_logits(0, spoiled=None),
    )
    validation_rows = [
        *(
            (row_id, variant, row_id, _make_logits(row_id, tied=20))
            for row_id in range(3)
            for variant in ("source", "fp32", "int8", "int8")
        ),
        *(
            (3, variant, 3, _make_logits(top_class))
            for variant, top_class in (("source", 3), ("fp32", 3), ("int8", 4))
        ),
        *((10 + i, "int8", 0, logits) for i, logits in enumerate(invalid_logits)),
        (10, "fp32", 0, _make_logits(0)),
        (20, "fp16", 0, _make_logits(0)),
    ]
    test_rows = [
        (row_id, variant, label_id, _make_logits(2))
        for row_id, label_id in ((5, 2), (6, 1), (77, 40))
        for variant in ("fp32", "int8")
    ]
    return {
        "corpus_files": _make_corpus_files(),
        "corpus_rows": [(100 - i, *message) for i, message in enumerate(MESSAGES)],
        "split_messages": [
            (i, splits[i % 3], *message) for i, message in enumerate(MESSAGES * 2)
        ],
        "retrain_batches": [
            *((1, *message) for message in MESSAGES),
            *((2, *message) for message in MESSAGES[:11]),
            *((3, *message) for message in MESSAGES[:5]),
            *((4, *message) for message in MESSAGES[6:11]),
        ],
        "topic_records": [
            (
                topic,
                i // 12,
                5 + 3 * i,
                keys[i % 4],
                value,
                datetime(2025, 3, 9 - i % 2, 23, 59, 59, 999999, UTC),
            )
            for topic in ("commands-batch", "commands-stream")
            for i, value in enumerate(PAYLOADS)
        ],
        "epoch_predictions": [
            (row_id, model, epoch, row_id, predictions[row_id])
            for model, history in predictions_by_model.items()
            for epoch, predictions in enumerate(history, 1)
            for row_id in (0, 1, 2, 3, 3)
        ],
        "export_logits": [
            (row_id, variant, split, label_id, logits)
            for split, outputs in (
                ("validation", validation_rows),
                ("test", test_rows * 2),
            )
            for row_id, variant, label_id, logits in outputs
        ],
    }


def _make_corpus_files() -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("intent", "instruction"), *(message[::-1] for message in MESSAGES)]
    )
    return [
        (1, "odd.csv", "\N{BOM}" + buffer.getvalue()),
        (2, "empty.csv", ""),
        (3, "other.csv", "text,intent\na,b"),
    ]


def _make_training_rows() -> dict[str, list[tuple]]:
    def make_messages(phrases: dict[str, str], numbers: range) -> list[tuple]:
        return [
            (f"{phrase} {number}", label)
            for number in numbers
            for label, phrase in phrases.items()
        ]

    base_phrases = {
        "ask_stock": "is it in stock",
        "locate_parcel": "where is my parcel",
        "swap_size": "a bigger size please",
    }
    unseen_phrases = {
        "ask_stock": "any zorbles left",
        "locate_parcel": "quindle gone astray",
        "swap_size": "blarg too snug",
    }
    splits = {
        "train": range(100),
        "validation": range(100, 150),
        "test": range(150, 200),
    }
    split_rows = [
        (name, *row)
        for name, numbers in splits.items()
        for row in make_messages(base_phrases, numbers) + MESSAGES
    ]
    latest_batch = [
        (5, *row)
        for row in make_messages(unseen_phrases, range(300, 400)) * 2 + MESSAGES[:11]
    ]
    placeholder_collisions = [
        (f"in stock for 5{symbol}", "ask_stock")
        for symbol in ("$", "€", "£", "{{Currency Symbol}}")
    ]
    return {
        "corpus_rows": [
            (i, *row)
            for i, row in enumerate(
                make_messages(base_phrases, range(100))
                + placeholder_collisions
                + MESSAGES
            )
        ],
        "split_messages": [(i, *row) for i, row in enumerate(split_rows)],
        "retrain_batches": _make_edge_case_rows()["retrain_batches"] + latest_batch,
    }


def write_edge_case_tables(output_dir: Path, template_dir: str) -> str:
    """Write a dataset whose variable-size tables contain only edge cases."""
    return write_tables(output_dir, template_dir, _make_edge_case_rows())


def write_empty_tables(output_dir: Path, template_dir: str) -> str:
    """Write a dataset whose variable-size tables are empty."""
    return write_tables(
        output_dir, template_dir, {name: [] for name in _make_edge_case_rows()}
    )


def write_training_tables(output_dir: Path, template_dir: str) -> str:
    """Write a dataset with the edge cases plus enough regular messages to train a model."""
    return write_tables(
        output_dir, template_dir, _make_edge_case_rows() | _make_training_rows()
    )


def write_tables(
    output_dir: Path, template_dir: str, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write ``rows_by_table`` to ``output_dir`` and copy the remaining fixed tables from ``template_dir``."""
    for name, schema in SCHEMAS.items():
        table = pq.read_table(table_path(template_dir, name))
        if name in rows_by_table:
            columns = [field.split()[0] for field in schema.split(", ")]
            table = pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in rows_by_table[name]], table.schema
            )
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)
