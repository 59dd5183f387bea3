"""Fuzz tests comparing the decoders with strict Python parsers on randomly corrupted synthetic input."""

import json
import random
from contextlib import suppress

import pytest

from tests import by_hand
from tests.support import assert_same_rows, select_fields, write_records
from wardbook import Store
from wardbook.functions.csv_values import VIOLATION_SEPARATOR
from wardbook.model import NOTE, TABLES
from wardbook.operators import decoding

CORRUPTION_TOKENS = [
    "",
    "",
    *"'\"\\\t\n\r ,:[]{}0-.e",
    "null",
    "NaN",
    '"a":1,',
    "[],",
    "{},",
    "//",
]


def _generate_corrupted_rows(
    rows: list[dict], text_column: str, id_column: str, count: int
) -> list[dict]:
    rng = random.Random(3)
    originals = [row for row in rows if 30 < len(row[text_column] or "") < 2_000]

    def corrupt_row(row: dict) -> dict:
        non_alpha_positions = [
            pos for pos, char in enumerate(row[text_column]) if not char.isalpha()
        ]
        start = rng.choice(non_alpha_positions) + rng.randrange(2)
        end = start + rng.choice([0, 0, 1, 1, 4])
        return row | {
            text_column: row[text_column][:start]
            + rng.choice(CORRUPTION_TOKENS)
            + row[text_column][end:]
        }

    # Replace escaped emojis: splitting one leaves a lone surrogate, which is valid JSON but invalid Unicode.
    for row in originals:
        row[text_column] = row[text_column].replace("\\ud83d\\ude00", "?")
    corrupted_rows = [
        corrupt_row(rng.choice(originals)) | {id_column: n} for n in range(2, count)
    ]
    return [row for row in corrupted_rows if not _has_duplicate_key(row[text_column])]


def _has_duplicate_key(text: str) -> bool:
    """Check for duplicate object keys, which are undefined in JSON and not allowed in input files."""
    objects = []
    with suppress(ValueError):
        json.loads(text, object_pairs_hook=objects.append)
    return any(len(dict(pairs)) < len(pairs) for pairs in objects)


@pytest.fixture(scope="module")
def damaged(awkward, tmp_path_factory):
    return write_records(
        tmp_path_factory.mktemp("damaged"),
        patient_json=_generate_corrupted_rows(
            awkward["patient_json"], "json_text", "record_no", 10_000
        ),
        note_json_files=_generate_corrupted_rows(
            awkward["note_json_files"], "json_text", "file_no", 10_000
        ),
        csv_records=_generate_corrupted_rows(
            awkward["csv_records"], "csv_text", "record_no", 10_000
        ),
    )


def test_decode_patient_records_matches_reference_parser(spark, damaged):
    raw_df = Store(spark, damaged.path)["patient_json"]
    decoded_df = decoding.filter_valid(
        decoding.decode_patient_records(raw_df, defaults=True)
    )
    expected = by_hand.parse_patient_documents(damaged).items()
    assert_same_rows(
        decoded_df.select("record_no", "document_in_full.*"),
        [document | {"record_no": record_no} for record_no, document in expected],
    )


def test_decode_note_files_matches_reference_parser(spark, damaged):
    decoded_df = decoding.decode_note_files(
        Store(spark, damaged.path)["note_json_files"]
    )
    assert_same_rows(
        decoded_df.filter("position IS NULL").select("file_no", "json_text"),
        [
            file
            for file in damaged["note_json_files"]
            if not isinstance(by_hand.parse_json(file["json_text"]), list | dict)
        ],
    )
    assert_same_rows(
        decoding.filter_valid(decoded_df).select(*NOTE.columns), by_hand.notes(damaged)
    )


def test_decode_csv_records_matches_reference_parser(spark, damaged):
    raw_df = Store(spark, damaged.path)["csv_records"]
    decoded_rows = (
        decoding.decode_csv_records(raw_df, list(TABLES.values())).toArrow().to_pylist()
    )

    def build_result(record: dict, violations: list[str], row: dict) -> dict:
        return select_fields(record, ["record_no", "csv_text"]) | {
            "result": violations or row
        }

    def format_violations(record: dict) -> list[str]:
        return [
            column + VIOLATION_SEPARATOR + rule for rule, column in record["faults"]
        ]

    assert_same_rows(
        [
            build_result(record, record["faults"], record[record["target_table"]])
            for record in decoded_rows
        ],
        [
            build_result(record, format_violations(record), record["row"])
            for record in by_hand.parse_csv_rows(damaged)
        ],
    )
