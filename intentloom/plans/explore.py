"""Exploratory profiling of a raw corpus before preparation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from intentloom.names import SEED, TEXT
from intentloom.operators import profile
from intentloom.operators.cleaning import strip_columns
from intentloom.operators.gates import corpus_gates
from intentloom.operators.templates import (
    DEFAULT_SLOTS,
    Slot,
    fill_templates,
    templated_rows,
)
from intentloom.plans.prepare import get_accepted_messages
from intentloom.workspace import materialize

N_EXAMPLES = 5


def explore_corpus(
    corpus: DataFrame, slots: Sequence[Slot] = DEFAULT_SLOTS, seed: int = SEED
) -> dict[str, DataFrame]:
    """Profile the raw corpus and the messages that preparation would accept. Returns reports keyed by name."""
    accepted = materialize(get_accepted_messages(corpus, slots, seed))
    template_examples = profile.preview(templated_rows(corpus), N_EXAMPLES, [TEXT])
    return {
        "quality": profile.quality_profile(corpus),
        "gates": corpus_gates(corpus, slots),
        "stages": profile.preparation_report(corpus, slots, seed),
        "filled_examples": fill_templates(
            strip_columns(template_examples), slots, seed
        ).select(TEXT, "filled"),
        "classes": profile.class_balance(accepted).orderBy("size_rank"),
        "messages": profile.message_profile(accepted),
        "length_histogram": profile.length_histogram(accepted).orderBy("bin_no"),
    }
