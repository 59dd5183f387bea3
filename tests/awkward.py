"""Generators for small hospital datasets that cover edge cases.

All data is synthetic, including the deliberately corrupted JSON and CSV. Values are sampled from
short lists so that nulls, ties, duplicates and boundary cases occur in many combinations.
"""

from __future__ import annotations

import copy
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests import by_hand
from tests.support import select_fields
from wardbook.model import (
    ADMISSION,
    DATE,
    DAYS,
    NOTE,
    PATIENT,
    TABLES,
    TEXT,
    TIME,
    Field,
    DocumentLevel,
)

HOT_PATIENT, HOT_ADMISSION = 10006, 104697

# 02:30 on this date does not exist in America/New_York because of the DST transition.
_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
_TIMES = [
    _DST_GAP_TIME,
    _DST_GAP_TIME + timedelta(days=2),
    _DST_GAP_TIME + timedelta(days=2, microseconds=1),
    _DST_GAP_TIME + timedelta(days=2, seconds=8.64),
    _DST_GAP_TIME + timedelta(days=30),
    _DST_GAP_TIME + timedelta(days=30, microseconds=500_000),
    datetime(2024, 3, 9),
    datetime(2024, 3, 11),
    datetime(2024, 11, 3, 1, 30, 0, 120),
    datetime(1969, 12, 31, 23, 59, 59),
]
_TEXTS = [
    "",
    'it\'s; "quoted", \\ and \\u001F',
    "line\nbreak\r\nand\ttab \x1f\x0b\x01\x7f",
    "Érosive 😀 \u2028 /",
    " padded ",
    "NULL",
]
_CODES = [
    "401.9",
    "4019",
    "0847",
    "00866",
    "V10",
    "v10",
    "É1",
    "",
    " 4019",
    "zzz",
    "847",
]
_VALUES = {
    "gender": ["M", "F", "f", "", "😀"],
    "dob": [
        datetime(1849, 5, 6),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
        _DST_GAP_TIME,
    ],
    "insurance": ["Private", "Private", "private", "Private ", "Medicare"],
    "discharge_location": ["HOME", "HOME HEALTH CARE", "home", "SNF"],
    "first_careunit": ["MICU", "MICU", "micu", "SICU"],
    "last_careunit": ["MICU", "MICU", "SICU"],
    "dbsource": ["paper", ""],
    "category": [
        "Radiology",
        "Radiology",
        "ECG",
        "Discharge summary",
        "radiology",
        "Nursing",
    ],
    "text": [*_TEXTS, "a\nchest", "Chest", "CHEST", "cHeSt", "orchestra", "cheſt"],
    "icd9_code": _CODES,
}
_VALUES_BY_TYPE = {
    TIME: _TIMES,
    DATE: [date(2024, 3, 9), date(2024, 3, 10), date(1500, 3, 1)],
    DAYS: [
        Decimal(days)
        for days in ("2.0000", "0.0000", "-0.0001", "30.0000", "-999999.9999")
    ],
    TEXT: _TEXTS,
}

# Each value is substituted for a valid one in a JSON field of every type.
_EDGE_CASE_JSON_VALUES = (
    *(
        "true",
        "1.0",
        "1e2",
        '"7"',
        '""',
        "[]",
        "{}",
        "-0",
        "2147483648",
        "9223372036854775808",
    ),
    *(
        "0.00005",
        "-0.00005",
        "999999.99994",
        "999999.99995",
        "12345678901",
        '"' + "é" * 51 + '"',
    ),
    *('"2024-02-30"', '"2024-02-29"', '"0000-01-01T00:00:00"', '"2024-01-01 10:00:00"'),
    *('"2024-01-01T24:00:00"', '"2024-01-01T10:00:60"', '"2024-01-01T10:00:00Z"'),
    *(
        '"2024-01-01T10:00:00.50"',
        '"2024-01-01T10:00:00.1234567"',
        '"2024-01-01T10:00:00\\n"',
    ),
)
_MALFORMED_JSON = (
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "export stopped",
        '{"subject_id": 1',
    ),
    *(
        '{"subject_id": 1} x',
        '{"subject_id": 1}]',
        '{"subject_id": 1},0]',
        "{'subject_id': 1}",
    ),
    *(
        '{"subject_id": 1, "x": NaN}',
        '{"subject_id": 01}',
        '{"subject_id": 1, "x": "a\tb"}',
    ),
)
_EDGE_CASE_CSV_FIELDS = (
    *(
        "",
        '""',
        "seven",
        " 7",
        '"7"',
        "007",
        "1.5",
        "2147483648",
        "9223372036854775808",
        "1e3",
    ),
    *(
        "-0.00005",
        "999999.99995",
        "2024-02-30",
        "2024-03-10",
        "2024-03-10 2:30",
        "x" * 51,
    ),
    *("2024-03-10T02:30:00", "2024-03-10 24:00", 'a"b', '"a"b', '"open', "a,b", "a\nb"),
)


def generate_edge_case_datasets(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = _tables(rng)
    return {
        **tables,
        "patient_docs": _generate_drifted_documents(rng, tables),
        "note_docs": _generate_drifted_notes(rng, tables),
        "icd9_code_mapping": [
            {"raw_code": raw, "icd9_code": code}
            for raw, code in (
                ("847", "0847"),
                ("866", "00866"),
                ("79", "847"),
                ("V10", "V10"),
            )
        ],
        "patient_json": _build_numbered_json_records(
            rng, "record_no", _generate_patient_json(rng)
        ),
        "note_json_files": _build_numbered_json_records(
            rng, "file_no", _generate_note_files(rng)
        ),
        "csv_records": _generate_csv_records(rng),
        "patient_json_files": _build_numbered_json_records(
            rng, "file_no", _generate_patient_files(rng)
        ),
        "diagnosis_backlog": [
            row
            | {
                "row_id": row_id,
                "hadm_id": rng.choice(tables["admissions"][:4])["hadm_id"],
            }
            for row_id, row in enumerate(rng.choices(tables["diagnoses_icd"], k=150))
        ],
    }


def _generate_row(rng: random.Random, fields: tuple[Field, ...], **overrides) -> dict:
    def sample_value(field: Field):
        values = _VALUES.get(field.name) or _VALUES_BY_TYPE.get(
            field.type, [0, 1, 1, 2]
        )
        return rng.choice([*values, None])

    return {field.name: sample_value(field) for field in fields} | overrides


def _tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_table(name: str, keys: list[dict]) -> list[dict]:
        fields = TABLES[name].fields
        return [
            _generate_row(rng, fields, row_id=2 * n, **key)
            for n, key in enumerate(keys, 1)
        ]

    patient_by_admission = {
        HOT_ADMISSION + n: HOT_PATIENT if n % 3 == 0 else rng.randrange(10_001, 10_034)
        for n in range(60)
    }

    def generate_foreign_keys() -> dict:
        hadm_id = HOT_ADMISSION + rng.choice([0, rng.randrange(64), rng.randrange(64)])
        use_random_patient = rng.random() < 0.05 or hadm_id not in patient_by_admission
        subject_id = (
            rng.randrange(10_001, 10_060)
            if use_random_patient
            else patient_by_admission[hadm_id]
        )
        return {"subject_id": subject_id, "hadm_id": hadm_id}

    notes = generate_table("noteevents", [generate_foreign_keys() for _ in range(200)])
    notes[0]["category"] = "Radiology"
    notes[1].update(category="Radiology", text="long note " * 12_000 + "chest")
    return {
        "patients": generate_table(
            "patients", [{"subject_id": n} for n in range(10_001, 10_031)]
        ),
        "d_icd_diagnoses": generate_table(
            "d_icd_diagnoses", [{"icd9_code": code} for code in _CODES[:8]]
        ),
        "admissions": generate_table(
            "admissions",
            [
                {"hadm_id": hadm_id, "subject_id": subject_id}
                for hadm_id, subject_id in patient_by_admission.items()
            ],
        ),
        "icustays": generate_table(
            "icustays",
            [generate_foreign_keys() | {"icustay_id": 900 - n} for n in range(240)],
        ),
        "diagnoses_icd": generate_table(
            "diagnoses_icd", [generate_foreign_keys() for _ in range(400)]
        ),
        "noteevents": notes
        + [note | {"row_id": note["row_id"] + 1} for note in notes[2:12]],
    }


def _generate_drifted_documents(rng: random.Random, tables: dict) -> list[dict]:
    documents = copy.deepcopy(by_hand.build_nested_documents(tables))[2:]
    documents.append(
        _generate_row(rng, PATIENT.fields, subject_id=20_000, admissions=None)
    )
    for document in documents:
        admissions = document["admissions"] or []
        for admission in admissions:
            for name in ("icustays", "diagnoses_icd"):
                rng.shuffle(admission[name])
                admission[name] = admission[name] or rng.choice([[], None])
            if admission["diagnoses_icd"] and rng.random() < 0.15:
                admission["diagnoses_icd"][0]["short_title"] = "Older title"
        if admissions and rng.random() < 0.3:
            admissions.append(admissions[0] | rng.choice([{}, {"hadm_id": None}]))
        rng.shuffle(admissions)
    return documents


def _generate_drifted_notes(rng: random.Random, tables: dict) -> list[dict]:
    notes = [select_fields(note, NOTE.columns) for note in tables["noteevents"][:-5]]
    changes = [{"subject_id": None}, {"hadm_id": None}, {"text": "edited"}, *[{}] * 20]
    return [note | rng.choice(changes) for note in notes] + notes[20:25] + [{}, {}]


def _build_numbered_json_records(
    rng: random.Random, id_column: str, texts: list[str | None]
) -> list[dict]:
    record_ids = rng.sample(range(1, 10**12), len(texts))
    return [
        {id_column: record_id, "json_text": text}
        for record_id, text in zip(record_ids, texts)
    ]


def _generate_source_object(
    rng: random.Random, level: DocumentLevel, id_ranges: dict[str, range]
) -> dict:
    """Generate a source JSON object with missing, unknown and randomly ordered keys."""
    members = _generate_row(
        rng, level.fields, unknown={"subject_id": 1, "gender": "inner"}
    )
    for child in level.children:
        children = [
            _generate_source_object(rng, child, id_ranges)
            for _ in range(rng.randrange(4))
        ]
        members[child.name] = children or rng.choice([[], None])
    if "icd9_code" in members and rng.random() < 0.4:
        members["icd9_code"] = rng.choice([847, 79, 4019, "\t866\n", " "])
    if level is ADMISSION:
        members["notes"] = rng.choice(
            [[{"category": "ECG", "text": "x"}, 5, None], [], "none"]
        )
    if level is PATIENT:
        members["_mode"] = rng.choice(["simple", "complex", 3, None])
    payload = {name: value for name, value in members.items() if rng.random() < 0.85}
    payload |= {
        field.name: rng.choice(id_ranges[field.name])
        for field in level.fields
        if field.required
    }
    return dict(rng.sample(list(payload.items()), len(payload)))


def _serialize_json(rng: random.Random, value) -> str:
    return json.dumps(
        value,
        default=lambda item: (
            float(item) if isinstance(item, Decimal) else item.isoformat()
        ),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )


_SOURCE_ID_RANGES = {
    "subject_id": range(10_025, 10_100),
    "hadm_id": range(HOT_ADMISSION + 45, HOT_ADMISSION + 300),
    "icustay_id": range(850, 3_000),
}


def _generate_patient_json(rng: random.Random) -> list[str | None]:
    texts = [
        _serialize_json(rng, _generate_source_object(rng, PATIENT, _SOURCE_ID_RANGES))
        for _ in range(70)
    ]
    templates = (
        '{"subject_id": VALUE}',
        '{"subject_id": ID, "dob": VALUE}',
        '{"subject_id": ID, "expire_flag": VALUE}',
        '{"subject_id": ID, "admissions": VALUE}',
        '{"subject_id": ID, "admissions": [{"hadm_id": ID, "insurance": VALUE}]}',
        '{"subject_id": ID, "admissions": [{"hadm_id": ID, "diagnoses_icd": [VALUE]}]}',
        '{"subject_id":ID,"admissions":[{"hadm_id":ID,"diagnoses_icd":[{"icd9_code":VALUE}]}]}',
        '{"subject_id": ID, "admissions": [{"hadm_id": ID,'
        ' "icustays": [{"icustay_id": ID, "los": VALUE}]}]}',
    )
    edge_case_values = (*_EDGE_CASE_JSON_VALUES, "null")
    edge_case_texts = [
        template.replace("VALUE", value)
        for template in templates
        for value in edge_case_values
    ]
    return [
        *texts,
        *texts[:3],
        *[
            text.replace("ID", str(500_000 + n))
            for n, text in enumerate(edge_case_texts)
        ],
        *_MALFORMED_JSON,
        '{"Subject_Id": 1}',
        '[{"subject_id": 1}]',
        '\n {"subject_id": 2, "admissions": [{"hadm_id": 3}, {"hadm_id": 3}]} \n',
    ]


def _generate_patient_files(rng: random.Random) -> list[str | None]:
    records = [
        text for text in _generate_patient_json(rng) if text not in _MALFORMED_JSON
    ]
    records += ["null", "3", json.dumps('{"subject_id": 77}')]
    texts = []
    for file_index in range(12):
        file_records = records[file_index::12]
        json_array = f"[{', '.join(file_records)}]"
        object_members = ", ".join(
            f'"p{-n}": {text}' for n, text in enumerate(file_records)
        )
        envelope = f'{{"jsonb_agg": {json_array}}}'
        texts.append(
            (json_array, envelope, f"[{envelope}]", f"{{{object_members}}}")[
                file_index % 4
            ]
        )
    return [*texts, f"[{', '.join(records[::2])}]", texts[1][:-9], *_MALFORMED_JSON]


def _generate_note_files(rng: random.Random) -> list[str | None]:
    envelopes = (
        lambda notes: notes,
        lambda notes: {"jsonb_agg": notes, "other": 1},
        lambda notes: [{"jsonb_agg": notes}],
        lambda notes: {f"n{-n}": note for n, note in enumerate(notes, -12)},
    )
    texts = [
        _serialize_json(
            rng,
            wrap(
                [
                    _generate_source_object(rng, NOTE, _SOURCE_ID_RANGES)
                    for _ in range(size)
                ]
            ),
        )
        for wrap in envelopes
        for size in (0, 1, 5, 40)
    ]
    note = '{"subject_id": 1, "hadm_id": 2}'
    edge_case_notes = [
        f'{{"subject_id": 1, "hadm_id": 2, "{key}": {value}}}'
        for key in ("chartdate", "charttime", "category", "iserror", "text")
        for value in _EDGE_CASE_JSON_VALUES
    ]
    return [
        *texts,
        *texts[2:4],
        texts[3][:-20],
        *_MALFORMED_JSON,
        f"[{', '.join(edge_case_notes)}]",
        f' [null, 3, [{note}], {{"subject_id": 1}}, {note}]',
        f"[{note}] trailing",
        f'{{"jsonb_agg": {note}, "n": {note}}}',
        f'{{"jsonb_agg": null, "n": {note}}}',
        '[{"jsonb_agg": null}]',
        f'[{{"jsonb_agg": {{"n": {{"jsonb_agg": [{note}]}}, "jsonb_agg": [{note}]}}}}]',
        *[
            f'[{{"jsonb_agg": [{note}]}}, {second}]'
            for second in (note, "3", "null", "[]")
        ],
    ]


def _format_csv_field(value) -> str:
    if isinstance(value, str):
        needs_quotes = value == "" or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return "" if value is None else str(value)


def _generate_csv_records(rng: random.Random) -> list[dict]:
    """Generate CSV records for several deliveries.

    Deliveries 1 and 2 are valid; later ones have duplicate keys, orphan rows or edge-case fields.
    """

    def generate_record(name: str, key: int, parent_key: int) -> list[str]:
        table = TABLES[name]
        foreign_keys = {fk.column: parent_key for fk in table.foreign_keys}
        row = _generate_row(
            rng, table.fields, **foreign_keys | dict.fromkeys(table.unique_columns, key)
        )
        return [_format_csv_field(row[column]) for column in table.columns]

    files = {
        (delivery, name): [
            generate_record(name, key, key) for key in range(first_key, first_key + 6)
        ]
        for delivery, first_key in enumerate(range(10, 60, 10), 1)
        for name in TABLES
    }
    files[2, "noteevents"].append(
        generate_record("noteevents", 29, 10)[:-1] + ['"' + 'a""' * 40_000 + '"']
    )
    files[3, "patients"].append(generate_record("patients", 10, 10))
    files[4, "d_icd_diagnoses"].append(generate_record("d_icd_diagnoses", 49, 49)[:-1])
    files[5, "icustays"].append(generate_record("icustays", 30, 50))
    files[6, "patients"] = []
    for name, positions in (("icustays", (0, 3, 5, 9, 11)), ("noteevents", (3, 9, 10))):
        substitutions = [
            (position, value)
            for position in positions
            for value in _EDGE_CASE_CSV_FIELDS
        ]
        files[7, name] = [
            generate_record(name, 1_000 + n, 10) for n in range(len(substitutions))
        ]
        for fields, (position, value) in zip(files[7, name], substitutions):
            fields[position] = value
    return [
        dict(
            delivery_no=delivery,
            target_table=name,
            record_no=n,
            csv_text=",".join(fields),
        )
        for (delivery, name), records in files.items()
        for n, fields in enumerate([['a "damaged header'], *records], 1)
    ]
