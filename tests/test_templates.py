import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.operators.profile import preparation_report
from intentloom.operators.templates import Slot, fill_templates
from intentloom.queries import corpus
from tests.brute_force import clean_rows
from tests.helpers import frame, collect_sorted_rows, read_table_rows


def _fill_and_collect(spark, texts, *args):
    # Without coalesce, Spark would evaluate these rows during planning and re-parse the slots for every placeholder.
    filled_df = fill_templates(
        frame(spark, zip(texts), "instruction string").coalesce(1), *args
    )
    return [(row.filled, row.n_replaced) for row in filled_df.collect()]


def test_repeated_slot_uses_same_value(spark):
    ((filled, n_replaced),) = _fill_and_collect(
        spark, ["{{Order Number}} or {{Order Number}}"]
    )
    assert re.fullmatch(r"(ORD-\d{6}) or \1", filled)
    assert n_replaced == 2


def test_text_with_half_a_million_slots_is_completely_filled(spark):
    ((filled, n_replaced),) = _fill_and_collect(
        spark, ["{{Currency Symbol}}" * 500_000]
    )
    assert (len(filled), len(set(filled)), n_replaced) == (500_000, 1, 500_000)


def test_values_are_literal_and_only_exact_slots_are_filled(spark):
    slots = [Slot("Sign", ("$1\\",)), Slot("Name (first)", ("Sign",))]
    unmatched_texts = ["{{sign}} {{ Sign }} {{Sign} {{}}", "", " plain "]
    assert _fill_and_collect(spark, unmatched_texts, slots) == [
        (text, 0) for text in unmatched_texts
    ]
    assert _fill_and_collect(
        spark, ["{{Sign}}{{{Sign}}}", "{{{{Name (first)}}}} {{Sign}}", None], slots
    ) == [
        ("$1\\{$1\\}", 2),
        ("{{Sign}} $1\\", 2),
        (None, None),
    ]


def test_values_are_uniform_independent_and_include_both_bounds(spark):
    slots = [
        Slot("A", ("x", "y")),
        Slot("B", ("x", "y")),
        Slot("N", prefix="#", low=-1, high=1),
    ]
    texts = [f"{{{{A}}}}{{{{B}}}}{{{{N}}}} {number}" for number in range(6000)]
    combinations = Counter(
        filled.split()[0] for filled, _ in _fill_and_collect(spark, texts, slots)
    )
    assert set(combinations) == {
        f"{a}{b}#{n}" for a in "xy" for b in "xy" for n in (-1, 0, 1)
    }
    assert all(420 < count < 580 for count in combinations.values())


def test_values_depend_on_seed_not_partitioning(spark):
    messages_df = spark.range(200).select(
        F.concat("id", F.lit(" {{Invoice Number}}")).alias("instruction")
    )
    filled_rows = collect_sorted_rows(fill_templates(messages_df))
    assert (
        collect_sorted_rows(fill_templates(messages_df.repartition(7))) == filled_rows
    )
    assert not set(collect_sorted_rows(fill_templates(messages_df, seed=7))) & set(
        filled_rows
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"name": "a}", "choices": ("x",)},
        {"name": "a"},
        {"name": "a", "low": 2, "high": 1},
    ],
)
def test_slot_rejects_invalid_name_or_values(arguments):
    with pytest.raises(ConfigurationError):
        Slot(**arguments)


def test_corpus_is_filled_with_allowed_values_only(spark, any_data):
    def build_value_pattern(slot):
        return (
            "|".join(map(re.escape, slot["choices"] or ()))
            or rf"{slot['value_prefix']}\d+"
        )

    patterns = {
        "{{" + s["slot_name"] + "}}": build_value_pattern(s)
        for s in read_table_rows(any_data, "template_slots")
    }
    originals = [
        (row["row_id"], row["instruction"])
        for row in read_table_rows(any_data, "corpus_rows")
    ]
    actual = collect_sorted_rows(corpus.fill_template_slots(spark, any_data))
    assert [row[:2] for row in actual] == sorted(
        row for row in originals if row[1] is not None
    )
    for _, original, filled, n_replaced in actual:
        segments = re.split(f"({'|'.join(map(re.escape, patterns))})", original)
        assert re.fullmatch(
            "".join(
                f"(?:{patterns.get(segment, re.escape(segment))})"
                for segment in segments
            ),
            filled,
        )
        assert n_replaced == len(segments) // 2


def test_preparation_report_accounts_for_every_row(spark, any_data):
    rows = read_table_rows(any_data, "corpus_rows")
    valid_rows = clean_rows(rows)
    texts = {row["instruction"] for row in valid_rows}
    n_final = len(
        {
            filled
            for filled, _ in _fill_and_collect(
                spark, texts, corpus.template_slots(spark, any_data)
            )
        }
    )
    assert n_final < len(texts)
    assert corpus.preparation_report(spark, any_data).first().asDict() == {
        "n_input": len(rows),
        "n_invalid": len(rows) - len(valid_rows),
        "n_duplicates": len(valid_rows) - len(texts),
        "n_clean": len(texts),
        "n_templated": sum(bool(re.search("{{.*?}}", text)) for text in texts),
        "n_new_duplicates": len(texts) - n_final,
        "n_final": n_final,
    }


# Synthetic messages, some with deliberately malformed placeholders.
@pytest.mark.parametrize(
    ("labelled", "unlabelled", "expected"),
    [
        ([], [], (0, 0, 0, 0, 0, 0, 0)),
        ([None, "", " "], [None, "x", "{{A}}"], (6, 6, 0, 0, 0, 0, 0)),
        (["x x", " x x", "{{A}} x", "{{A}} x\t", "x {{A}}"], [], (5, 0, 2, 3, 2, 2, 1)),
        (["{{A}}"], ["x", "{{A}}"], (3, 2, 0, 1, 1, 0, 1)),
        (
            ["x {{open", "x {{open", "{{A}} {{open", "x {{B}}", "{{A}} {{B}}", "{A}}"],
            [],
            (6, 0, 1, 5, 3, 2, 3),
        ),
        (
            ["{{Empty}}", "{{Empty}}{{Empty}}", "", "x {{Empty}}", "x "],
            [],
            (5, 1, 0, 4, 3, 1, 3),
        ),
    ],
)
def test_preparation_report_counts_invalid_rows_and_duplicates_after_filling(
    spark, labelled, unlabelled, expected
):
    messages_df = frame(
        spark,
        [(text, "a") for text in labelled] + [(text, None) for text in unlabelled],
    )
    assert collect_sorted_rows(
        preparation_report(messages_df, [Slot("A", ("x",)), Slot("Empty", ("",))])
    ) == [expected]
