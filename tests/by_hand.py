"""Row-by-row reference implementation of the library in pure Python, used as a test oracle."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support import select_fields
from wardbook.model import (
    ADMISSION,
    BIGINT,
    DATE,
    DAYS,
    DIAGNOSIS,
    ICU_STAY,
    INT,
    NOTE,
    PATIENT,
    PATIENT_TABLES,
    TABLES,
    TEXT,
    TIME,
    Field,
    DocumentLevel,
)


class InvalidValueError(ValueError):
    """A value does not fit its column."""


def _require(condition: object) -> None:
    if not condition:
        raise InvalidValueError


def _validate_limits(value, field: Field):
    if field.type == DAYS:
        value = Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
        _require(abs(value) < 10**6)
    elif field.type in (INT, BIGINT):
        limit = 2**31 if field.type == INT else 2**63
        _require(-limit <= value < limit)
    elif field.max_length:
        _require(len(value) <= field.max_length)
    return value


def parse_json(text: str | None):
    """Parse JSON text, returning None unless it contains exactly one valid JSON value."""
    try:
        return json.loads(
            text or "", parse_float=Decimal, parse_constant=lambda _: _require(False)
        )
    except ValueError:
        return None


def _parse_json_value(value, field: Field, times_as_sent: bool):
    if value is None:
        _require(not field.required)
        return None
    if field.name == "icd9_code" and type(value) is int:
        value = str(value)
    number_types = {INT: [int], BIGINT: [int], DAYS: [int, Decimal]}
    _require(type(value) in number_types.get(field.type, [str]))
    if field.type not in (DATE, TIME):
        return _validate_limits(value, field)
    time_pattern = (
        r"T([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?" if field.type == TIME else ""
    )
    _require(re.fullmatch(r"\d{4}-\d\d-\d\d" + time_pattern, value))
    parsed = (datetime if field.type == TIME else date).fromisoformat(value)
    return value if times_as_sent else parsed


def _decode(sent, level: DocumentLevel, defaults: bool, times_as_sent: bool) -> dict:
    _require(isinstance(sent, dict))
    document = {}
    for field in level.fields:
        value = sent.get(field.name, field.default if defaults else None)
        document[field.name] = _parse_json_value(value, field, times_as_sent)
    for child in level.children:
        items = sent.get(child.name)
        _require(items is None or isinstance(items, list))
        document[child.name] = items and [
            _decode(x, child, defaults, times_as_sent) for x in items
        ]
    return document


def decode(
    sent, level: DocumentLevel, defaults: bool = True, times_as_sent: bool = False
) -> dict | None:
    """Convert a source object to a typed document, or return None if it is malformed."""
    try:
        return _decode(sent, level, defaults, times_as_sent)
    except ValueError:
        return None


def parse_patient_documents(records, **options) -> dict[int, dict]:
    """Return valid patient documents by ascending record number, including short-form fields."""
    documents = {}
    for record in sorted(records["patient_json"], key=lambda row: row["record_no"]):
        sent = parse_json(record["json_text"])
        if document := decode(sent, PATIENT, **options):
            document["_mode"] = _get_string_field(sent, "_mode")
            for admission, raw in zip(
                document["admissions"] or [], sent.get("admissions") or []
            ):
                raw_notes = raw["notes"] if isinstance(raw.get("notes"), list) else None
                admission["notes"] = raw_notes and [
                    {key: _get_string_field(note, key) for key in ("category", "text")}
                    for note in raw_notes
                ]
            documents[record["record_no"]] = document
    return documents


def add_short_form_fields(document: dict) -> dict:
    """Add null short-form fields to a stored document to match the collection's evolved schema."""
    stored_admissions = document["admissions"]
    admissions = stored_admissions and [
        admission | {"notes": None} for admission in stored_admissions
    ]
    return document | {"admissions": admissions, "_mode": None}


def _get_string_field(sent, key: str) -> str | None:
    return (
        sent[key] if isinstance(sent, dict) and isinstance(sent.get(key), str) else None
    )


def extract_source_notes(records) -> list:
    """Return all items from the note files' JSON envelopes, in source order."""
    return [item for _, item in unwrap_envelopes(records["note_json_files"])]


def unwrap_envelopes(files: list[dict]) -> list[tuple[int, object]]:
    items = []
    for file in sorted(files, key=lambda row: row["file_no"]):
        content = parse_json(file["json_text"])
        wrapper = (
            content[0] if isinstance(content, list) and len(content) == 1 else content
        )
        if isinstance(wrapper, dict) and "jsonb_agg" in wrapper:
            content = wrapper["jsonb_agg"]
        elif isinstance(content, dict):
            content = list(content.values())
        items += (
            [(file["file_no"], item) for item in content]
            if isinstance(content, list)
            else []
        )
    return items


def notes(records, **options) -> list[dict]:
    return list(
        filter(
            None,
            (decode(sent, NOTE, **options) for sent in extract_source_notes(records)),
        )
    )


def numbered(rows: Iterable[dict], offset: int = 0) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, offset + 1)]


def children(document: dict, name: str) -> list[dict]:
    """Flatten the named child array across all admissions in a document."""
    admissions = document["admissions"] or []
    return [item for admission in admissions for item in admission.get(name) or []]


def sizes(document: dict) -> dict:
    return {
        "admission_count": len(document["admissions"] or []),
        "icustay_count": len(children(document, "icustays")),
        "diagnosis_count": len(children(document, "diagnoses_icd")),
        "note_count": len(children(document, "notes")),
    }


def flatten(documents: Iterable[dict]) -> dict[str, list[dict]]:
    """Flatten documents into rows of the four patient tables, without row IDs."""
    tables = {table.name: [] for table in PATIENT_TABLES}
    for document in documents:
        tables["patients"].append(document)
        for admission in document["admissions"] or []:
            keys = {
                "subject_id": document["subject_id"],
                "hadm_id": admission["hadm_id"],
            }
            tables["admissions"].append(admission | keys)
            for name in ("icustays", "diagnoses_icd"):
                tables[name] += [child | keys for child in admission[name] or []]
    return {
        name: [select_fields(row, TABLES[name].columns[1:]) for row in rows]
        for name, rows in tables.items()
    }


def ids(tables) -> list[tuple[str, int]]:
    keyed_tables = [table for table in PATIENT_TABLES if table.natural_key]
    return [
        (table.name, row[table.natural_key])
        for table in keyed_tables
        for row in tables[table.name]
    ]


def filter_documents_with_new_ids(
    documents: Iterable[dict], existing_ids: Iterable[tuple[str, int]] = ()
) -> list[dict]:
    """Drop documents with an ID that already exists, appeared in an earlier one, or is repeated."""
    seen_ids, accepted = set(existing_ids), []
    for document in documents:
        document_ids = ids(flatten([document]))
        if len(set(document_ids) - seen_ids) == len(document_ids):
            accepted.append(document)
        seen_ids.update(document_ids)
    return accepted


def build_code_normalizer(records) -> Callable[[str | None], str | None]:
    mapping = {
        row["raw_code"]: row["icd9_code"] for row in records["icd9_code_mapping"]
    }
    return lambda code: code and mapping.get(strip(code), strip(code))


def strip(code: str) -> str:
    return code.strip(" \t\n\r\v\f")


def build_patient_tables(
    records, documents: list[dict] | None = None
) -> dict[str, list[dict]]:
    source_documents = (
        parse_patient_documents(records).values() if documents is None else documents
    )
    tables = flatten(filter_documents_with_new_ids(source_documents))
    normalize_code = build_code_normalizer(records)
    valid_codes = {None, *(row["icd9_code"] for row in records["d_icd_diagnoses"])}
    normalized_rows = [
        row | {"icd9_code": normalize_code(row["icd9_code"])}
        for row in tables["diagnoses_icd"]
    ]
    tables["diagnoses_icd"] = [
        row for row in normalized_rows if row["icd9_code"] in valid_codes
    ]
    return {name: numbered(rows) for name, rows in tables.items()}


def group_rows(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def titles(records) -> Callable[[str | None], dict]:
    rows_by_code = {row["icd9_code"]: row for row in records["d_icd_diagnoses"]}
    return lambda code: select_fields(
        rows_by_code.get(code, {}), ["short_title", "long_title"]
    )


def build_nested_documents(tables, export: bool = False) -> list[dict]:
    """Build nested patient documents using the migration rules, or the export rules if `export`."""

    def build_sorted_array(
        rows: list[dict], level: DocumentLevel, *sort_keys: str
    ) -> list[dict] | None:
        rows = sorted(
            rows, key=lambda row: [(row[name] is None, row[name]) for name in sort_keys]
        )
        return [select_fields(row, level.schema.names) for row in rows] or (
            None if export else []
        )

    known_codes = {row["icd9_code"] for row in tables["d_icd_diagnoses"]}
    lookup_titles = titles(tables)
    included_rows = [
        row
        for row in tables["diagnoses_icd"]
        if not export or row["icd9_code"] in known_codes
    ]
    diagnoses = group_rows(
        (row | lookup_titles(row["icd9_code"]) for row in included_rows), "hadm_id"
    )
    stays = group_rows(tables["icustays"], "hadm_id")
    admissions = defaultdict(list)
    for row in tables["admissions"]:
        child_arrays = {
            "icustays": build_sorted_array(
                stays[row["hadm_id"]], ICU_STAY, "icustay_id"
            ),
            "diagnoses_icd": build_sorted_array(
                diagnoses[row["hadm_id"]], DIAGNOSIS, "seq_num", "icd9_code"
            ),
        }
        admissions[row["subject_id"]].append(row | child_arrays)
    return [
        select_fields(row, PATIENT.columns)
        | {
            "admissions": build_sorted_array(
                admissions[row["subject_id"]], ADMISSION, "hadm_id"
            )
        }
        for row in tables["patients"]
    ]


def full_time(time: datetime) -> str:
    return time.isoformat(timespec="microseconds")


def shortest_time(time: datetime) -> str:
    return time.isoformat().rstrip("0") if time.microsecond else time.isoformat()


def json_text(value, time_text: Callable[[datetime], str] = full_time) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f'"{k}":{json_text(v, time_text)}' for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(json_text(item, time_text) for item in value) + "]"
    if isinstance(value, date):
        value = time_text(value) if isinstance(value, datetime) else value.isoformat()
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def with_json_admissions(
    document: dict, time_text: Callable[[datetime], str] = full_time
) -> dict:
    if document["admissions"] is None:
        return document
    return document | {"admissions": json_text(document["admissions"], time_text)}


def build_insert_statement(table_name: str, row: dict) -> str:
    def to_sql_literal(value) -> str:
        if isinstance(value, str):
            return "'" + value.replace("'", "''") + "'"
        return "NULL" if value is None else str(value)

    values = ", ".join(map(to_sql_literal, row.values()))
    return f"INSERT INTO {table_name} ({', '.join(row)}) VALUES ({values});"


def parse_csv_cells(text: str) -> list[str | None] | None:
    """Parse a CSV record character by character, returning None if its quoting is invalid."""
    cells, cell, state = [], [], "start"
    for character in text + ",":
        if state == "quoted":
            state = "closed" if character == '"' else state
            cell += [] if character == '"' else [character]
        elif character == ",":
            cells.append(None if state == "start" else "".join(cell))
            cell, state = [], "start"
        elif character == '"' and state != "plain":
            cell += ['"'] if state == "closed" else []
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            cell.append(character)
            state = "plain"
    return cells if state == "start" else None


def _parse_csv_value(cell: str, field: Field):
    if field.type == DATE:
        _require(re.fullmatch(r"\d{4}-\d\d-\d\d", cell))
        return date.fromisoformat(cell)
    if field.type == TIME:
        _require(re.fullmatch(r"\d{4}-\d\d-\d\d \d{1,2}(:\d\d){1,2}", cell))
        return datetime(*map(int, re.findall(r"\d+", cell)))
    if field.type != TEXT:
        _require(re.fullmatch(r"[+-]?\d*\.?\d*", cell) and re.search(r"\d", cell))
    return _validate_limits(int(cell) if field.type in (INT, BIGINT) else cell, field)


def parse_csv_rows(records) -> list[dict]:
    """Return non-header CSV records in order, each with its parsed `row` and any `faults`."""
    parsed_records = []
    for record in records["csv_records"]:
        fields = TABLES[record["target_table"]].fields
        cells = parse_csv_cells(record["csv_text"])
        row, errors = {}, []
        if cells is None or len(cells) != len(fields):
            cells, errors = [], [("shape", "*")]
        for field, cell in zip(fields, cells):
            try:
                row[field.name] = (
                    None if cell is None else _parse_csv_value(cell, field)
                )
            except ValueError:
                errors.append(("length" if field.type == TEXT else "type", field.name))
            if cell is None and field.required:
                errors.append(("not_null", field.name))
        if record["record_no"] != 1:
            parsed_records.append(record | {"row": row, "faults": errors})
    return sorted(
        parsed_records, key=lambda record: (record["delivery_no"], record["record_no"])
    )
