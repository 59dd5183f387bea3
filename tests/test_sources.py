"""Tests for file and database sources. All file contents are synthetic."""

import json
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import assert_same_rows, select_fields, collect_rows
from wardbook import Store
from wardbook.errors import ConstraintViolationError, MissingInputError
from wardbook.model import DICTIONARY, NOTE, NOTES, PATIENTS, SCHEMAS, TABLES
from wardbook.operators.decoding import decode_csv_records
from wardbook.plans.loading.json_loads import load_note_json
from wardbook.plans.loading.receiving import ingest_files
from wardbook.plans.migration.exports import export_note_json
from wardbook.session import overridden
from wardbook.sources import databases, delivered_files


def _write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_ingests_all_file_types_into_raw_datasets(spark, tmp_path):
    _write(
        tmp_path / "patients/a.json", '{"z": {"subject_id": 1}, "a": {"subject_id": 2}}'
    )
    _write(tmp_path / "patients/b.json", '[{"subject_id": 3')
    _write(tmp_path / "patients/c.json", '[{"jsonb_agg": [{"subject_id": 4}]}]')
    notes = ["header", '1,"two\r\nlines, ""quoted""",x', '2,a"b', "3,"]
    _write(tmp_path / "csv/first/PATIENTS.csv", "header\n1,2\n")
    _write(tmp_path / "csv/second/noteevents.csv", "\r\n".join(notes))
    _write(tmp_path / "csv/second/readme.txt", "not a table")
    _write(tmp_path / "csv/second/patients_2.csv", "header\n3,4\n")

    ingest_files(
        spark,
        str(tmp_path / "store"),
        patient_json=[str(tmp_path / "corrected"), str(tmp_path / "patients")],
        note_json=[_write(tmp_path / "notes.json", "[]")],
        csv=[str(tmp_path / "csv")],
        code_mapping=[
            _write(tmp_path / "codes.json", '{"79": "0079",\n "866": "00866"}')
        ],
    )
    store = Store(spark, tmp_path / "store")
    rejected_files = [
        row["path"].rpartition("/")[2]
        for row in collect_rows(store["refused_csv_files"])
    ]
    assert sorted(rejected_files) == ["patients_2.csv", "readme.txt"]
    store.drop("refused_csv_files")
    assert all(store[name].schema == SCHEMAS[name] for name in store)
    assert {name: sorted(map(tuple, df.collect())) for name, df in store.items()} == {
        "patient_json": [
            (1, '{"subject_id":1}'),
            (2, '{"subject_id":2}'),
            (3, '[{"subject_id": 3'),
            (4, '{"subject_id":4}'),
        ],
        "note_json_files": [(1, "[]")],
        "csv_records": [
            (1, "patients", 1, "header"),
            (1, "patients", 2, "1,2"),
            *[(2, "noteevents", n, text) for n, text in enumerate(notes, 1)],
        ],
        "icd9_code_mapping": [("79", "0079"), ("866", "00866")],
    }


def test_append_continues_sequence_numbers(spark, tmp_path):
    for day, text in enumerate(["[1, 2]", "[3]"]):
        files = [_write(tmp_path / f"{day}.json", text)]
        ingest_files(
            spark, str(tmp_path / "store"), files, note_json=files, append=True
        )
    store = Store(spark, tmp_path / "store")
    assert sorted(store["patient_json"].collect()) == [(1, "1"), (2, "2"), (3, "3")]
    assert sorted(store["note_json_files"].collect()) == [(1, "[1, 2]"), (2, "[3]")]


def test_ingest_raises_when_no_input_path_exists(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ingest_files(spark, str(tmp_path), csv=[str(tmp_path / "nowhere")])


def test_json_lines_preserve_order_across_splits(spark, tmp_path, settings):
    lines = [json.dumps({"subject_id": -i}) for i in range(600)]
    _write(tmp_path / "a.jsonl", "\n".join(lines[:100]) + "\n\n")
    _write(tmp_path / "b.jsonl", "\n".join(lines[100:]))
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    records_df = delivered_files.read_json_lines(spark, str(tmp_path))
    assert sorted(map(tuple, records_df.collect())) == list(enumerate(lines, 1))


def test_note_export_round_trips(spark, awkward, tmp_path):
    export_note_json(spark, awkward.path, tmp_path, array_size=50)
    ingest_files(
        spark, str(tmp_path), note_json=Store(spark, tmp_path).folders("note_export")
    )
    expected = [select_fields(note, NOTE.columns) for note in awkward["noteevents"]]
    assert_same_rows(load_note_json(spark, tmp_path).drop("row_id"), expected)


def test_read_csv_table_maps_columns_by_position(spark, tmp_path):
    text = 'any header\n1,2,3,2024-03-10,2024-03-10 2:30,,"", x\\ ,"7",,"a,\n""b"""\n'
    notes_df = delivered_files.read_csv_table(
        spark, _write(tmp_path / "notes.csv", text), NOTES
    )
    values = (
        1,
        2,
        3,
        date(2024, 3, 10),
        datetime(2024, 3, 10, 2, 30),
        None,
        "",
        " x\\ ",
        7,
        None,
    )
    assert collect_rows(notes_df) == [dict(zip(NOTES.columns, (*values, 'a,\n"b"')))]


@pytest.mark.parametrize("name", TABLES)
def test_read_csv_table_matches_reference_parser(spark, sample, tmp_path, name):
    records = by_hand.group_rows(by_hand.parse_csv_rows(sample), "target_table")[name]
    valid_records = [record for record in records if not record["faults"]]
    path = _write(
        tmp_path / "rows.csv",
        "\n".join(["header", *(row["csv_text"] for row in valid_records)]),
    )
    table_df = delivered_files.read_csv_table(spark, path, TABLES[name])
    assert_same_rows(table_df, [record["row"] for record in valid_records])


def test_fractional_seconds_are_preserved_in_csv_tables_but_rejected_in_deliveries(
    spark, tmp_path
):
    text = "header\n1,2,F,2150-01-02 3:04:05.5,2151-01-02 13:04:05.000001,,,0\n"
    path = _write(tmp_path / "patients.csv", text)
    patient = delivered_files.read_csv_table(spark, path, PATIENTS).first()
    assert patient.dob == datetime(2150, 1, 2, 3, 4, 5, 500_000)
    assert patient.dod == datetime(2151, 1, 2, 13, 4, 5, 1)
    decoded_df = decode_csv_records(
        delivered_files.read_csv_deliveries(spark, path), [PATIENTS]
    )
    assert decoded_df.first().faults == ["dob breaks rule type", "dod breaks rule type"]


def test_read_csv_table_preserves_quoted_line_breaks(spark, tmp_path):
    path = _write(tmp_path / "codes.csv", 'header\r\n1,007,"x\r\ny","a\nb"\r\n')
    codes_df = delivered_files.read_csv_table(spark, path, DICTIONARY)
    assert codes_df.collect() == [(1, "007", "x\r\ny", "a\nb")]


def test_csv_file_over_binary_file_limit_is_read_by_multiple_tasks(
    spark, tmp_path, settings
):
    expected = [(n, str(n), "x\r\ny", 'a,\n"b"\n') for n in range(1_000)]
    text = "header\n" + "".join(
        f'{n},{n},"x\r\ny","a,\n""b""\n"\r\n' for n in range(1_000)
    )
    settings(
        {
            "spark.sql.sources.binaryFile.maxLength": "10000",
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    codes_df = delivered_files.read_csv_table(
        spark, _write(tmp_path / "codes.csv", text), DICTIONARY
    )
    assert sorted(codes_df.collect()) == expected
    assert codes_df.select(F.input_file_name()).distinct().count() > 1


def test_csv_records_are_independent_of_split_boundaries(spark, tmp_path):
    field_pattern = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
    record_pattern = re.compile(
        rf"(?!\Z)({field_pattern}(?:,{field_pattern})*+)(?:\r?\n|\Z)"
    )
    # Generate synthetic malformed CSV text.
    rng = random.Random(3)
    tokens = ['"', '""', ',"', ",", "\n", "\n", "\r\n", "\r", "a", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 900))) for _ in range(30)]
    texts += [
        "\n",
        "a\r",
        "a\r\n",
        'h\n1,"a\r\n' + '2,""\r\n' * 200,
        '"' + "long\n" * 300 + '"\nb',
    ]
    texts += ["\ufeffa\r", "\ufeffa\r\n"]
    for day, text in enumerate(texts):
        _write(tmp_path / f"day {day:02}+50%/patients.csv", text)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        records_df = delivered_files.read_csv_deliveries(spark, str(tmp_path))
    assert sorted(records_df.collect()) == [
        (delivery_no, "patients", record_no, csv_text)
        for delivery_no, text in enumerate(texts, 1)
        for record_no, csv_text in enumerate(
            record_pattern.findall(text.removeprefix("\ufeff")), 1
        )
    ]


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("1,two,F,,,,,0", "subject_id breaks rule type"),
        (",2,F,,,,,0", "row_id breaks rule not_null"),
        ("1,2,MALE,,,,,0", "gender breaks rule length"),
        ("1,2,F,2150,,,,0", "dob breaks rule type"),
        ("1,2,F,2150-01-02 3:04:05.1234567,,,,0", "dob breaks rule type"),
        ("1,2,F", "breaks rule shape"),
    ],
)
def test_read_csv_table_raises_on_invalid_record(spark, tmp_path, record, fault):
    path = _write(tmp_path / "patients.csv", f"header\n7,7,M,,,,,0\n{record}\n")
    with pytest.raises(
        ConstraintViolationError, match=f"patients.csv, record 3: .*{fault}"
    ):
        delivered_files.read_csv_table(spark, path, PATIENTS)


def test_jdbc_reads_are_partitioned_and_parent_tables_written_first(
    spark, awkward, monkeypatch
):
    """Spark's JDBC reader and writer are mocked, so this only verifies the calls made to them."""
    store = Store(spark, awkward.path)
    read_options = {}
    written_tables = []

    def mock_read_jdbc(reader, url, table, properties, **partitioning):
        if not partitioning:
            return spark.sql("SELECT 2, 60")
        read_options[table] = partitioning
        return store[table]

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read_jdbc)
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _, url, table, **__: written_tables.append(table),
    )
    tables = databases.read_database(spark, "jdbc:none", {}, connections=4)
    assert read_options["patients"] == dict(
        column="row_id", lowerBound=2, upperBound=61, numPartitions=4
    )
    assert_same_rows(tables["patients"], awkward["patients"])

    databases.append_to_database(dict(reversed(tables.items())), "jdbc:none", {})
    assert written_tables == list(TABLES)
