"""Serialization of values to compact JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.nested import evaluate_once

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Control characters whose Unicode escapes contain a hex letter (A-F).
_CONTROL_CODES_WITH_HEX_LETTERS = [code for code in range(0x20) if code % 16 >= 10]

# JSON never contains raw control characters, so this is a safe placeholder for escaped backslashes.
_BACKSLASH_PLACEHOLDER = "\x01"


def to_json_text(value: Column | str) -> Column:
    """Serialize a struct or array to compact JSON with explicit nulls and lowercase escapes.

    Timestamps get six fractional digits. For any other format, convert them to strings first.
    """
    return evaluate_once(
        F.to_json(value, _JSON_OPTIONS),
        lambda text: F.when(
            text.contains("\\u00"), _lower_case_escapes(text)
        ).otherwise(text),
    )


def _lower_case_escapes(text: Column) -> Column:
    escaped_backslash = F.lit("\\\\")
    placeholder = F.lit(_BACKSLASH_PLACEHOLDER)
    escapes = F.split(
        F.lit(" ".join(f"\\u{code:04X}" for code in _CONTROL_CODES_WITH_HEX_LETTERS)),
        " ",
    )
    lowercased = F.aggregate(
        escapes,
        F.replace(text, escaped_backslash, placeholder),
        lambda acc, escape: F.replace(
            acc, escape, F.translate(escape, "ABCDEF", "abcdef")
        ),
    )
    return F.replace(lowercased, placeholder, escaped_backslash)
