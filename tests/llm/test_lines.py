import random
import re
from collections import defaultdict

import duckdb

from intentloom.llm import queries
from intentloom.llm.lines import drop_repeated_lines
from tests.helpers import assert_rows_equal, frame, get_physical_plan
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    make_documents_df,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter for weekly offers"


def _brute_force_dedup(rows, min_documents, min_length):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents and len(line) >= min_length
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_repeated_line_only_in_highest_doc_id(spark):
    texts = [f"own\n{FOOTER}", f" {FOOTER.upper()}\r\n\nend", FOOTER]
    texts += [f"{FOOTER}\nmid\n{FOOTER}\n", f"{FOOTER}\n{FOOTER}"]
    expected = [
        (0, "own", 2, 1),
        (1, "\nend", 3, 1),
        (2, "", 1, 1),
        (3, "mid\n", 4, 2),
        (4, texts[4], 2, 0),
    ]
    assert_rows_equal(drop_repeated_lines(make_documents_df(spark, texts)), expected)


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short = "\N{GRINNING FACE}" * 39
    long = "\N{GRINNING FACE}" * 40
    accented = "\xe9" * 40
    rows = [
        (doc_id, f"{short}\n{long}\n{accented if doc_id else accented.upper()}")
        for doc_id in range(5)
    ]
    rows += [(doc_id, f"{FOOTER}\n{FOOTER}") for doc_id in (10, 10, 11, 12, 13, None)]
    modified_df = drop_repeated_lines(frame(spark, rows, DOC_SCHEMA)).where(
        "n_dropped > 0"
    )
    assert_rows_equal(
        modified_df.select("doc_id", "n_dropped"), [(doc_id, 1) for doc_id in range(4)]
    )


def test_edge_case_duplicate_and_long_rows_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["abc", "ABC ", "\x0babc", "\xa0abc", "ab", "", "other", "\xc9bc", "\xe9bc"]
    rows = [
        (
            rng.choice([*range(30), None]),
            "\n".join(rng.choices(lines, k=rng.randint(1, 5))),
        )
        for _ in range(60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        *rows[:5],
        (3, "".join(f"abc\nline {i}\n" for i in range(100_000))),
    ]
    assert_rows_equal(
        drop_repeated_lines(frame(spark, rows, DOC_SCHEMA), 3, 3),
        _brute_force_dedup(rows, 3, 3),
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(make_documents_df(spark, [FOOTER] * 6))
    assert_preserves_other_columns(
        docs, drop_repeated_lines(docs), ["n_lines", "n_dropped"]
    )
    assert drop_repeated_lines(docs.limit(0)).isEmpty()


def test_line_dedup_query_matches_duckdb_without_python_udfs(spark, data_dir):
    result = queries.line_dedup(spark, data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(result, connection.sql(queries.LINE_DEDUP_SQL).fetchall())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
