"""Column expressions for message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F: the characters that Python's str.strip removes.
_WHITESPACE_RANGES = (
    (0x09, 0x0D),
    (0x1C, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(
    chr(code) for first, last in _WHITESPACE_RANGES for code in range(first, last + 1)
)

# A run of non-whitespace. Java matches single characters and one category much faster than a list of ranges.
WORD_PATTERN = r"[^\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}]+"

# A term is a run of letters, marks and digits, or a single punctuation mark or symbol.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[\p{P}\p{S}]"

# A template slot runs from "{{" to the nearest "}}" on the same line. The second alternative consumes the rest of
# the line after an unclosed slot; without it, a long run of opening braces would take quadratic time.
_SLOT_OR_UNCLOSED_PATTERN = r"(\{\{[^\n]*?\}\})|\{\{[^\n]*"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "\x7f")


def strip(value: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``value``.

    ``trim`` with a character set scans the whole string, so check the first and last bytes to skip it where possible.
    """
    text = _to_column(value)
    ends_with_visible_ascii = F.substring(text.cast("binary"), -1, 1).between(
        b"!", b"\x7f"
    )
    return F.when(
        _starts_with_visible_ascii(text) & ends_with_visible_ascii, text
    ).otherwise(F.trim(text, F.lit(WHITESPACE)))


def has_text(value: Column | str) -> Column:
    """Check whether ``value`` contains a non-whitespace character. Returns false for null."""
    text = _to_column(value)
    return text.isNotNull() & (
        _starts_with_visible_ascii(text) | (F.ltrim(text, F.lit(WHITESPACE)) != "")
    )


def value_state(value: Column | str) -> Column:
    """Classify ``value`` as ``missing`` (null), ``blank`` (empty or whitespace only) or ``ok``."""
    return (
        F.when(F.isnull(value), "missing")
        .when(has_text(value), "ok")
        .otherwise("blank")
    )


def word_count(value: Column | str) -> Column:
    """Count whitespace-separated words.

    Most messages are printable ASCII with single spaces between words, so a fast path counts their spaces instead.
    """
    space = F.lit(" ")
    needs_regex = F.concat(space, value, space).contains("  ") | F.regexp_like(
        value, F.lit("[^ -~]")
    )
    n_spaces = F.octet_length(value) - F.octet_length(F.replace(value, space))
    return F.when(needs_regex, F.regexp_count(value, F.lit(WORD_PATTERN))).otherwise(
        n_spaces + 1
    )


def term_hashes(value: Column | str) -> Column:
    """Hash every lowercased term to 32 bits, with no truncation, stop word removal, stemming or spelling correction."""
    return F.transform(
        F.regexp_extract_all(F.lower(value), F.lit(TERM_PATTERN), 0),
        lambda term: F.hash(term),
    )


def has_digit(value: Column | str) -> Column:
    """Check whether ``value`` contains a Unicode decimal digit."""
    return F.regexp_like(value, F.lit(r"\p{Nd}"))


def has_non_ascii(value: Column | str) -> Column:
    """Check whether ``value`` contains a character above U+007F, which takes more than one byte in UTF-8."""
    return F.octet_length(value) > F.length(value)


def has_slot(value: Column | str) -> Column:
    """Check whether ``value`` contains a template slot. The substring check skips the regex for most rows."""
    return F.contains(value, F.lit("{{")) & (F.size(extract_slots(value)) > 0)


def extract_slots(value: Column | str) -> Column:
    """Extract the template slots in ``value`` from left to right, including their braces."""
    return F.array_remove(
        F.regexp_extract_all(value, F.lit(_SLOT_OR_UNCLOSED_PATTERN), 1), ""
    )
