"""Fill the ``{{Name}}`` slots in templated messages with synthetic values."""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intentloom.errors import ConfigurationError
from intentloom.functions import draws
from intentloom.functions.literals import literal
from intentloom.functions.text import has_slot, extract_slots
from intentloom.names import SEED, TEXT
from intentloom.operators.sizing import collect_at_most

MAX_SLOTS = 10_000


@dataclass(frozen=True)
class Slot:
    """A slot and its allowed values: one of ``choices``, or else ``prefix`` plus a number from ``low`` to ``high``."""

    name: str
    choices: tuple[str, ...] = ()
    prefix: str = ""
    low: int | None = None
    high: int | None = None

    def __post_init__(self) -> None:
        if not self.name or "{" in self.name or "}" in self.name:
            raise ConfigurationError(
                f"The slot name {self.name!r} is empty or holds a brace"
            )
        if not self.choices and (
            self.low is None or self.high is None or self.low > self.high
        ):
            raise ConfigurationError(
                f"The slot {self.name!r} needs choices or a range of numbers"
            )

    @property
    def marker(self) -> str:
        return "{{" + self.name + "}}"

    @property
    def n_values(self) -> int:
        return len(self.choices) or self.high - self.low + 1


# Slots in the customer-support corpus and their synthetic replacement values.
DEFAULT_SLOTS = (
    Slot("Order Number", prefix="ORD-", low=100000, high=999999),
    Slot("Account Type", ("personal account", "business account", "premium account")),
    Slot("Person Name", ("Alex Morgan", "Sam Taylor", "Jamie Smith", "Jordan Lee")),
    Slot("Account Category", ("personal", "business", "student", "premium")),
    Slot("Refund Amount", low=10, high=500),
    Slot("Currency Symbol", ("$", "€", "£")),
    Slot("Delivery City", ("Cairo", "London", "Madrid", "Toronto")),
    Slot("Delivery Country", ("Egypt", "Canada", "Spain", "United Kingdom")),
    Slot("Invoice Number", prefix="INV-", low=100000, high=999999),
)


def slots_from_table(table: DataFrame) -> tuple[Slot, ...]:
    """Read slots from a table with columns ``slot_name``, ``choices``, ``value_prefix``, ``low`` and ``high``."""
    rows = collect_at_most(table, MAX_SLOTS, "template slots")
    return tuple(
        Slot(r.slot_name, tuple(r.choices or ()), r.value_prefix or "", r.low, r.high)
        for r in rows
    )


def templated_rows(messages: DataFrame, text: str = TEXT) -> DataFrame:
    """Return the rows containing any slot, known or unknown, with the slot count in ``n_slots``."""
    return messages.where(has_slot(text)).withColumn(
        "n_slots", F.size(extract_slots(text))
    )


def filled_text(text: str, slots: Sequence[Slot], seed: int = SEED) -> Column:
    """Replace each known slot in ``text`` with an allowed value, leaving the rest unchanged.

    Sampling is seeded by the text and the slot name, so a slot repeated within a message gets the same value
    and results are deterministic regardless of partitioning or row order.
    """
    slot_map = _slot_map_literal(slots)
    pattern = _known_slot_pattern(slots)

    def sample_value(marker: Column, text_hash: Column) -> Column:
        slot = F.try_element_at(slot_map, marker)
        index = draws.seeded_randint(slot["n_values"], seed, text_hash, marker)
        range_value = F.concat(slot["prefix"], (slot["low"] + index).cast("string"))
        return F.when(
            F.size(slot["choices"]) > 0, F.get(slot["choices"], index.cast("int"))
        ).otherwise(range_value)

    def fill_slots(text_hash: Column) -> Column:
        # Substitute in a single pass so that an inserted value cannot form another slot marker.
        segments = F.split(text, pattern)
        markers = F.regexp_extract_all(text, F.lit(pattern), 0)
        parts = F.zip_with(
            segments,
            markers,
            lambda segment, marker: F.concat_ws(
                "", segment, sample_value(marker, text_hash)
            ),
        )
        return F.array_join(parts, "")

    # Bind the hash to a lambda variable; otherwise the whole text would be rehashed for every slot.
    filled = F.get(F.transform(F.array(F.xxhash64(text)), fill_slots), 0)
    return F.when(F.col(text).contains("{{"), filled).otherwise(F.col(text))


def masked_text(text: str, slots: Sequence[Slot]) -> Column:
    """Replace each known slot in ``text`` with ``#``, keeping the parts that slot filling never changes."""
    return F.regexp_replace(text, _known_slot_pattern(slots), "#")


def fill_templates(
    messages: DataFrame,
    slots: Sequence[Slot] = DEFAULT_SLOTS,
    seed: int = SEED,
    text: str = TEXT,
) -> DataFrame:
    """Add ``filled`` and ``n_replaced`` columns, so the original and filled text can be compared without a join."""
    n_replaced = F.regexp_count(text, F.lit(_known_slot_pattern(slots)))
    return messages.withColumns(
        {"filled": filled_text(text, slots, seed), "n_replaced": n_replaced}
    )


def _slot_map_literal(slots: Sequence[Slot]) -> Column:
    entries = {
        slot.marker: {**asdict(slot), "n_values": slot.n_values} for slot in slots
    }
    return literal(
        entries,
        "map<string, struct<choices array<string>, prefix string, low long, n_values long>>",
    )


def _known_slot_pattern(slots: Sequence[Slot]) -> str:
    """Build a regex matching the marker of any of ``slots``. It never matches if ``slots`` is empty."""
    names = "|".join(re.escape(slot.name) for slot in slots) or "(?!)"
    return rf"\{{\{{(?:{names})\}}\}}"
