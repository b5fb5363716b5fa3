import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from intentloom.llm import queries
from intentloom.llm.license_signatures import SIGNATURES, Signature
from intentloom.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import assert_rows_equal, get_physical_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
SCANNER = LicenseScanner()

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""


def _get_unsuppressed_labels(text, scanner=SCANNER):
    return sorted(
        {
            detection.label
            for detection in scanner.scan(text.encode())[1]
            if not detection.suppressed
        }
    )


def _expected_base_row(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
            ["cc-by-nc-sa"],
        ),
        ("see https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa"]),
        (
            "Licencia Creative Commons Atribuci\xf3n-NoComercial-SinDerivadas",
            ["cc-by-nc-nd", "creative-commons"],
        ),
        ("under the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General\n * Public License", ["lgpl"]),
        ("GNU Affero General Public License v3.0", ["agpl-3.0"]),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
        ("GPLv2 or later, or the MIT License", ["gpl-2.0-or-later", "mit"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
            " or (at your option) any later version.",
            ["gpl-2.0-or-later"],
        ),
        (
            "All rights reserved. Licensed under the Apache License, Version 2.0.",
            ["apache-2.0", "reserved"],
        ),
        (BSD_TERMS, ["bsd-2-clause"]),
        (
            f"{BSD_TERMS} 3. The name of the holder may not be used to endorse products.",
            ["bsd-3-clause"],
        ),
        ("Tous droits r\xe9serv\xe9s", ["reserved"]),
        ("The general public saw an Apache 2 miles from MIT, by a reserved table.", []),
        ("acc by, cc bye", []),
    ],
)
def test_reports_most_specific_license(text, licenses):
    assert _get_unsuppressed_labels(text) == licenses


def test_suppresses_only_contained_matches_without_higher_priority():
    rules = [
        ("outer", "a b c", 1),
        ("twin", "a b c", 1),
        ("weak", "b", 1),
        ("strong", "b c", 2),
        ("astride", "c d", 0),
    ]
    scanner = LicenseScanner(
        [
            Signature(label, "b c", pattern, priority, 1.0)
            for label, pattern, priority in rules
        ]
    )
    assert _get_unsuppressed_labels("a b c d", scanner) == [
        "astride",
        "outer",
        "strong",
    ]
    assert _get_unsuppressed_labels("a b c d b", scanner) == [
        "astride",
        "outer",
        "strong",
        "weak",
    ]


@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 25))
@settings(
    deadline=None,
    database=None,
    max_examples=15,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for index, signature in enumerate(SIGNATURES[first : first + 25], first):
        text = data.draw(
            st.from_regex(signature.pattern.replace("[^ ]+", "word"), fullmatch=True)
        )
        assert index in [
            detection.signature for detection in SCANNER.scan(text.encode())[1]
        ], signature


def test_counts_phrases_in_edge_case_and_long_texts(spark, tmp_path):
    long_text = (
        f"{generate_text(random.Random(0), 200_000)} ALL_RIGHTS\nreserved"
        + " CC-BY" * 20_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "cc cc by by cc by",
        "cc\xa0by \xe9cc by",
        *["Lesser General Public License"] * 2,
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_scan(spark, str(tmp_path))
    assert_rows_equal(
        result_df.drop("labels", "score"),
        map(_expected_base_row, range(len(texts)), texts),
    )
    expected_label_scores = [
        ("", 0.0),
        ("cc-by,reserved", 0.5),
        ("cc-by", 0.5),
        ("gpl,lgpl", 0.7),
    ]
    assert_rows_equal(
        result_df.select("labels", "score").distinct(), expected_label_scores
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["MIT License"]))
    assert_preserves_other_columns(
        docs_df, scan_licenses(docs_df), ["n_words", "detections", "licenses", "score"]
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_license_query_scans_documents_once_without_shuffle(spark, data_dir):
    result_df = queries.license_scan(spark, data_dir)
    rows = read_table_rows(data_dir, "documents")
    assert_rows_equal(
        result_df.drop("labels", "score"),
        [_expected_base_row(row["doc_id"], row["text"]) for row in rows],
    )
    mit_doc_ids = [(row["doc_id"],) for row in rows if "MIT License" in row["text"]]
    assert_rows_equal(
        result_df.where("array_contains(split(labels, ','), 'mit')").select("doc_id"),
        mit_doc_ids,
    )
    assert re.findall("Exchange|EvalPython", get_physical_plan(result_df)) == [
        "EvalPython"
    ]
