"""License detection using prioritized regex signatures.

Text is normalized to lowercase words so that punctuation, line breaks and comment markers do not affect matching. A
single-pass keyword prefilter selects the signatures to run. When one detection is contained in another, such as
"general public license" in "lesser general public license", the inner detection is suppressed unless it has a higher
priority.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from intentloom.llm.arrays import iter_binary_values, map_texts
from intentloom.llm.columns import TEXT, with_struct_fields
from intentloom.llm.license_signatures import SIGNATURES, Signature

_SCAN_SCHEMA = (
    "n_words long, detections array<struct<"
    "first_word long, end_word long, signature int, label string, priority int, confidence double, suppressed boolean>>"
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class Detection(NamedTuple):
    """A match over the word span ``[first_word, end_word)``. ``signature`` is the index of the matching signature."""

    first_word: int
    end_word: int
    signature: int
    label: str
    priority: int
    confidence: float
    suppressed: bool = False


class LicenseScanner:
    """Matches text against signatures indexed by keyword. Patterns are compiled lazily."""

    def __init__(self, signatures: Sequence[Signature] = SIGNATURES):
        self._signatures = signatures
        self._gated = defaultdict(list)
        for index, signature in enumerate(signatures):
            for keyword in signature.keywords.split():
                self._gated[keyword.encode()].append(index)
        self._keywords = frozenset(self._gated)
        self._compiled: dict[int, re.Pattern] = {}

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and all detections, ordered by position in the text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidates = {
            index
            for keyword in self._keywords.intersection(words)
            for index in self._gated[keyword]
        }
        normalized = b" ".join([b"", *words, b""]) if candidates else b""
        return len(words), _suppress_contained(
            match for index in candidates for match in self._matches(index, normalized)
        )

    def _matches(self, index: int, normalized: bytes) -> Iterator[Detection]:
        signature = self._signatures[index]
        if index not in self._compiled:
            self._compiled[index] = re.compile(
                f" (?:{signature.pattern})(?= )".encode()
            )
        first_word, offset = 0, 0
        for match in self._compiled[index].finditer(normalized):
            first_word = first_word + normalized.count(b" ", offset, match.start())
            offset = match.start()
            end_word = first_word + match[0].count(b" ")
            yield Detection(
                first_word,
                end_word,
                index,
                signature.label,
                signature.priority,
                signature.confidence,
            )


def _suppress_contained(detections: Iterable[Detection]) -> list[Detection]:
    """Mark detections as suppressed when they are contained in one of equal or higher priority.

    Runs in a single sweep, outer spans first. Ties between identical spans go to the higher priority, then the earlier
    rule.
    """
    max_end_by_priority: dict[int, int] = {}
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, -d.priority, d.signature)
    ):
        if any(
            end >= detection.end_word
            for priority, end in max_end_by_priority.items()
            if priority >= detection.priority
        ):
            detection = detection._replace(suppressed=True)
        else:
            max_end_by_priority[detection.priority] = detection.end_word
        resolved.append(detection)
    return resolved


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    text_column: str = TEXT,
) -> DataFrame:
    """Scan each document for licenses and add ``n_words``, ``detections``, ``licenses`` and ``score`` columns.

    ``detections`` includes suppressed matches. ``licenses`` holds the sorted, distinct labels of the unsuppressed
    detections, and ``score`` is their maximum confidence.

    Words are runs of ASCII alphanumeric or non-ASCII characters, indexed from 0. Null or empty text has no words, no
    licenses and a score of 0. Each row is scanned in full and independently, without a shuffle.
    """
    scanner = LicenseScanner(signatures)
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.scan, iter_binary_values(texts)), arrow_type)

    scanned = with_struct_fields(
        docs,
        map_texts(docs, text_column, scan_batch, _SCAN_SCHEMA),
        ["n_words", "detections"],
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    score = F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0))
    return scanned.withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    return F.array_sort(F.array_distinct(detections["label"]))
