"""Strict parsing and validation of incoming CSV records.

Spark's CSV parser repairs malformed quoting and parses numbers and timestamps leniently, so it
cannot report why a record is invalid. This module splits records into cells and validates each one.

Only a double-quoted field may contain commas, line breaks and doubled quotes. An unquoted empty
field is null and `""` is the empty string. Nothing is trimmed, and backslashes are literal.
Numbers are plain decimals with an optional sign, and may start or end with the point, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.nested import evaluate_once
from wardbook.functions.times import DATE_PATTERN
from wardbook.model import BIGINT, DATE, DAYS, INT, TEXT, TIME, Field, Table

VIOLATION_SEPARATOR = " breaks rule "

# The quantifiers are possessive so that a long note is matched without backtracking or recursion.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"\r\n]*+),'

_PATTERNS = {
    INT: r"[+-]?\d+",
    BIGINT: r"[+-]?\d+",
    DAYS: r"[+-]?(\d+\.?\d*|\.\d+)",
    DATE: DATE_PATTERN,
    TIME: DATE_PATTERN + r" \d\d?:\d\d(:\d\d)?",
}
_PATTERNS_WITH_FRACTIONS = _PATTERNS | {
    TIME: DATE_PATTERN + r" \d\d?:\d\d(:\d\d(\.\d{1,6})?)?"
}


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of strings, or return null if its quoting is malformed."""

    def parse_field(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unquoted).when(field != "", field)

    return evaluate_once(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN)),
        lambda fields: F.when(
            F.array_join(fields, ",") == record, F.transform(fields, parse_field)
        ),
    )


def parse_typed_row(
    cells_col: str, table: Table, allow_fractional_seconds: bool = False
) -> Column:
    """Cast an array of cells by position to a table's schema; null if the cell count is wrong.

    A cell that is invalid for its column becomes null. With `allow_fractional_seconds`, timestamps
    may have up to six fractional digits.
    """
    patterns = _PATTERNS_WITH_FRACTIONS if allow_fractional_seconds else _PATTERNS
    fields_sql = ", ".join(
        f"{_build_cast_sql(f'{cells_col}[{index}]', field, patterns)} AS {field.name}"
        for index, field in enumerate(table.fields)
    )
    return F.expr(
        f"CASE WHEN array_size({cells_col}) = {len(table.fields)} THEN struct({fields_sql}) END"
    )


def find_rule_violations(cells_col: str, row_col: str, table: Table) -> Column:
    """Return a record's rule violations, given its cells and its `parse_typed_row` result.

    Each entry is a column name, `VIOLATION_SEPARATOR`, and `not_null`, `type` or `length`. A record
    with malformed quoting or the wrong cell count violates only the `shape` rule, on column `*`.
    """

    def violation_literal(column: str, rule: str) -> str:
        return f"'{column}{VIOLATION_SEPARATOR}{rule}'"

    def build_check_sql(index: int, field: Field) -> str:
        on_null = violation_literal(field.name, "not_null") if field.required else "''"
        on_invalid = violation_literal(
            field.name, "length" if field.type == TEXT else "type"
        )
        return f"if({row_col}.{field.name} IS NULL, if({cells_col}[{index}] IS NULL, {on_null}, {on_invalid}), '')"

    checks_sql = ", ".join(
        build_check_sql(index, field) for index, field in enumerate(table.fields)
    )
    return F.expr(
        f"if({row_col} IS NULL, array({violation_literal('*', 'shape')}), array_remove(array({checks_sql}), ''))"
    )


def _build_cast_sql(cell_sql: str, field: Field, patterns: dict) -> str:
    if field.type != TEXT:
        matches_pattern = rf"{cell_sql} RLIKE r'\A{patterns[field.type]}\z'"
        return f"CASE WHEN {matches_pattern} THEN try_cast({cell_sql} AS {field.type.simpleString()}) END"
    if field.max_length is not None:
        return f"CASE WHEN length({cell_sql}) <= {field.max_length} THEN {cell_sql} END"
    return cell_sql
