"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

import csv
import io
import json
import math
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np
import onnxruntime

from tests.helpers import read_table_rows

csv.field_size_limit(2**30)


def clean_rows(
    rows: Iterable[dict], columns: tuple[str, ...] = ("instruction", "intent")
) -> list[dict]:
    stripped = (
        {**row, **{name: (row[name] or "").strip() for name in columns}} for row in rows
    )
    return [row for row in stripped if all(row[name] for name in columns)]


def parse_csv(content: str) -> tuple[list[str], list[dict]]:
    records = [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\N{BOM}"), newline="")
        )
        if record
    ]
    header = records[0] if records else []
    return header, [dict(zip(header, record)) for record in records[1:]]


def parse_payload(value: bytes | None) -> dict:
    try:
        parsed = json.loads(value or b"")
    except ValueError:
        parsed = None
    fields = {
        name: parsed.get(name) if isinstance(parsed, dict) else None
        for name in ("instruction", "intent")
    }
    return {
        name: (
            field
            if field is None or isinstance(field, str)
            else json.dumps(field, separators=(",", ":"))
        )
        for name, field in fields.items()
    }


def allocate_largest_remainder(sizes: Mapping[str, int], holdout_size: int) -> Counter:
    total = sum(sizes.values())
    quotas = Counter(
        {label: size * holdout_size // total for label, size in sizes.items()}
    )
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * holdout_size % total), label)
    )
    return quotas + Counter(by_remainder[: holdout_size - quotas.total()])


def compute_split_sizes(labels: Iterable[str]) -> Counter:
    """Return the row count for each (label, split) pair."""
    sizes = Counter(labels)
    test = allocate_largest_remainder(sizes, math.ceil(sizes.total() / 5))
    validation = allocate_largest_remainder(
        sizes - test, math.ceil((sizes - test).total() / 8)
    )
    splits = {
        "train": sizes - test - validation,
        "validation": validation,
        "test": test,
    }
    return Counter(
        {
            (label, name): n
            for name, counts in splits.items()
            for label, n in counts.items()
        }
    )


def macro_f1(pairs: list[tuple]) -> float:
    labels = {label for pair in pairs for label in pair}
    return sum(
        2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
        for label in labels
    ) / len(labels)


def vocabulary(data_dir: str, tokenizer: str) -> dict[str, int]:
    rows = read_table_rows(data_dir, "token_vocab")
    return {
        row["token"]: row["token_id"] for row in rows if row["tokenizer"] == tokenizer
    }


def encode_wordpiece(text: str, vocab: Mapping[str, int]) -> list[int]:
    def should_drop(char: str) -> bool:
        is_control = unicodedata.category(char) in ("Cc", "Cf") and char not in "\t\n\r"
        return is_control or char == "\N{REPLACEMENT CHARACTER}"

    def is_cjk_or_punctuation(char: str) -> bool:
        is_cjk = unicodedata.name(char, "").startswith("CJK UNIFIED")
        return (
            is_cjk
            or char in string.punctuation
            or unicodedata.category(char).startswith("P")
        )

    decomposed = unicodedata.normalize(
        "NFD", "".join(char for char in text if not should_drop(char))
    )
    normalized = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).lower()
    words = "".join(
        f" {char} " if is_cjk_or_punctuation(char) else char for char in normalized
    ).split()
    return [
        token_id
        for word in words
        for token_id in _encode_word(word, vocab) or [vocab["[UNK]"]]
    ]


def _encode_word(
    word: str, vocab: Mapping[str, int], prefix: str = ""
) -> list[int] | None:
    match_ends = (
        [end for end in range(1, len(word) + 1) if prefix + word[:end] in vocab]
        if len(word) <= 100
        else []
    )
    if not match_ends:
        return None
    suffix_ids = (
        []
        if match_ends[-1] == len(word)
        else _encode_word(word[match_ends[-1] :], vocab, "##")
    )
    return (
        None
        if suffix_ids is None
        else [vocab[prefix + word[: match_ends[-1]]], *suffix_ids]
    )


class UnbatchedScorer:
    """Runs an exported ONNX model on one message at a time."""

    def __init__(self, data_dir: str, export_name: str):
        (export,) = (
            row
            for row in read_table_rows(data_dir, "model_exports")
            if row["export_name"] == export_name
        )
        self.session = onnxruntime.InferenceSession(export["graph"])
        self.tokens = vocabulary(data_dir, export["tokenizer"])
        self.max_length = export["max_length"]
        self.intents = {
            row["label_id"]: row["intent"]
            for row in read_table_rows(data_dir, "intent_labels")
        }

    def logits(self, text: str) -> np.ndarray:
        ids = np.array(
            [[101, *encode_wordpiece(text, self.tokens)[: self.max_length - 2], 102]]
        )
        return self.session.run(
            None, {"input_ids": ids, "attention_mask": np.ones_like(ids)}
        )[0][0]

    def label(self, text: str | None) -> str | None:
        return (
            self.intents[self.logits(text).argmax()] if text and text.strip() else None
        )
