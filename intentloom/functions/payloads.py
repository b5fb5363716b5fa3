"""Serialize and parse the JSON payloads of topic records."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_UNESCAPED_TEXT_PATTERN = (
    r'(?>[^"\\' + "".join(rf"\x{control:02X}" for control in range(0x20)) + "]*)"
)


def to_payload(fields: Sequence[str]) -> Column:
    """Serialize the named columns as a compact JSON object, omitting null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def parse_payload(value: Column, fields: Sequence[str]) -> Column:
    """Parse top-level ``fields`` into a struct of strings, or null unless ``value`` is one well-formed JSON object.

    Initializing a JSON parser costs more than parsing a short message. As a fast path, a value that exactly matches
    the :func:`to_payload` format and contains no escape sequences is split on its quotes instead.
    """
    text = value.cast("string")
    fields_pattern = ",".join(
        f'"{re.escape(field)}":"{_UNESCAPED_TEXT_PATTERN}"' for field in fields
    )
    field_values = [
        F.substring_index(F.substring_index(text, '"', 4 * position), '"', -1).alias(
            field
        )
        for position, field in enumerate(fields, start=1)
    ]
    return F.when(
        text.rlike(rf"\A\{{{fields_pattern}\}}\z"), F.struct(*field_values)
    ).otherwise(_parse_json(text, fields))


def _parse_json(text: Column, fields: Sequence[str]) -> Column:
    """Parse exactly one JSON object, rejecting trailing content.

    ``from_json`` stops after the first object and ignores the rest. Wrapping the value in a single-element array
    inside an envelope forces it to read the whole input, still in one pass. The envelope ends with a checksum of the
    value, so a payload cannot spoof the end of the envelope.
    """
    fields_ddl = ", ".join(f"`{field}` string" for field in fields)
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"body":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        envelope,
        f"body array<struct<{fields_ddl}>>, seal long, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(result: Column) -> Column:
        is_valid = (
            (result["seal"] == checksum)
            & result["broken"].isNull()
            & (F.size(result["body"]) == 1)
        )
        return F.when(is_valid, F.get(result["body"], 0))

    # Bind the result to a lambda variable; otherwise each reference would parse the value again.
    return F.get(F.transform(F.array(parsed), unwrap_envelope), 0)
