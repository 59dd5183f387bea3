import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    assert_same_rows,
    select_fields,
    get_physical_plan,
    collect_rows,
    write_records,
)
from wardbook import Store
from wardbook.model import PATIENT, TABLES
from wardbook.operators import decoding
from wardbook.plans.loading.json_loads import (
    load_note_json,
    load_patient_files,
    load_patient_json,
)


def test_load_patient_json_populates_four_tables(spark, records, tmp_path):
    expected = by_hand.build_patient_tables(records)
    result = load_patient_json(spark, records.path, tmp_path)

    def build_summary_row(name: str, row: dict) -> dict:
        start_time = row.get("dob") or row.get("admittime") or row.get("intime")
        flag = row.get("expire_flag", row.get("hospital_expire_flag"))
        return select_fields(row, result.columns) | dict(
            table_name=name, start_time=start_time, flag=flag
        )

    assert_same_rows(
        result,
        [build_summary_row(name, row) for name in expected for row in expected[name]],
    )
    store = Store(spark, tmp_path)
    for name, rows in expected.items():
        assert store[name].schema == TABLES[name].schema
        assert_same_rows(store[name], rows)

    accepted = by_hand.flatten(
        by_hand.filter_documents_with_new_ids(
            by_hand.parse_patient_documents(records).values()
        )
    )
    rejected_record_count = len(records["patient_json"]) - len(accepted["patients"])
    rejected_diagnosis_count = len(accepted["diagnoses_icd"]) - len(
        expected["diagnoses_icd"]
    )
    assert store["refused_patient_json"].count() == rejected_record_count
    assert store["refused_json_diagnoses"].count() == rejected_diagnosis_count


def test_rejected_records_include_raw_text_and_reason(spark, tmp_path):
    malformed_message = "is not a JSON object of the right shape"
    # Synthetic records: the first is valid and each of the others has one defect.
    reasons = {
        '{"subject_id": 1, "admissions": [{"hadm_id": 5}]}': None,
        '{"subject_id": 2, "admissions": [{"hadm_id": 5}]}': "hadm_id was sent before",
        '{"subject_id": 3, "admissions": [{}]}': "hadm_id is missing",
        '{"subject_id": 4, "admissions": "none"}': f"patient {malformed_message}",
        '{"subject_id": 5, "admissions": [null]}': f"admission {malformed_message}",
        '{"subject_id": 6, "gender": "female"}': "gender does not fit its column",
        '{"subject_id": 7': f"patient {malformed_message}",
    }
    input_records = [
        {"record_no": record_no, "json_text": text}
        for record_no, text in enumerate(reasons)
    ]
    source = write_records(tmp_path, patient_json=input_records).path
    load_patient_json(spark, source, source)
    expected = [
        record | {"reason": reasons[record["json_text"]]}
        for record in input_records[1:]
    ]
    assert_same_rows(Store(spark, source)["refused_patient_json"], expected)


def test_load_note_json_populates_notes_table(spark, records, tmp_path):
    notes = by_hand.notes(records)
    assert_same_rows(
        load_note_json(spark, records.path, tmp_path), by_hand.numbered(notes)
    )

    rejected_by_reason = by_hand.group_rows(
        collect_rows(Store(spark, tmp_path)["refused_note_json"]), "reason"
    )
    unreadable_files = [
        file | {"position": None, "reason": "file is unreadable"}
        for file in records["note_json_files"]
        if not isinstance(by_hand.parse_json(file["json_text"]), list | dict)
    ]
    assert_same_rows(rejected_by_reason.pop("file is unreadable", []), unreadable_files)
    assert sum(map(len, rejected_by_reason.values())) == len(
        by_hand.extract_source_notes(records)
    ) - len(notes)


def test_note_files_are_scanned_once(spark, awkward):
    decoded_df = decoding.decode_note_files(
        Store(spark, awkward.path)["note_json_files"]
    )
    assert get_physical_plan(decoded_df).count("FileScan") == 1


@pytest.mark.parametrize(
    "decode", [decoding.decode_note_files, decoding.decode_patient_files]
)
def test_single_file_is_decoded_across_multiple_partitions(
    spark, tmp_path, settings, decode
):
    text = json.dumps([{"subject_id": n, "hadm_id": n} for n in range(2_000)])
    source = write_records(
        tmp_path, note_json_files=[{"file_no": 1, "json_text": text}]
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    decoded_df = decode(Store(spark, source.path)["note_json_files"])
    rows = decoded_df.select(
        "position", "subject_id", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == [(n, n) for n in range(2_000)]
    assert max(Counter(row.task for row in rows).values()) < 1_000


def test_note_row_ids_skip_rejected_records_in_large_files(spark, tmp_path, settings):
    notes = [{"subject_id": n, "hadm_id": n % 7 or None} for n in range(500)]
    files = [{"file_no": n, "json_text": json.dumps(notes[n:])} for n in (300, 1, 436)]
    source = write_records(tmp_path, note_json_files=files)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        load_note_json(spark, source.path), by_hand.numbered(by_hand.notes(source))
    )


def test_load_patient_files_populates_four_tables(spark, records, tmp_path):
    input_records = by_hand.unwrap_envelopes(records["patient_json_files"])
    decoded = [
        (file_no, by_hand.decode(item, PATIENT)) for file_no, item in input_records
    ]
    documents = [
        document | {"file_no": file_no} for file_no, document in decoded if document
    ]
    file_no_by_subject = {
        row["subject_id"]: row["file_no"]
        for row in by_hand.filter_documents_with_new_ids(documents)
    }
    expected = by_hand.build_patient_tables(records, documents)
    result = load_patient_files(spark, records.path, tmp_path)

    def build_summary_row(name: str, row: dict) -> dict:
        start_time = row.get("dob") or row.get("admittime") or row.get("intime")
        derived_fields = dict(
            table_name=name,
            start_time=start_time,
            file_no=file_no_by_subject[row["subject_id"]],
        )
        return select_fields(row, result.columns) | derived_fields

    assert_same_rows(
        result,
        [build_summary_row(name, row) for name in expected for row in expected[name]],
    )
    store = Store(spark, tmp_path)
    for name, rows in expected.items():
        assert_same_rows(store[name], rows)
    parsed_files = [
        by_hand.parse_json(file["json_text"]) for file in records["patient_json_files"]
    ]
    unreadable_count = sum(
        not isinstance(content, list | dict) for content in parsed_files
    )
    rejected_df = store["refused_patient_json"].filter(
        "file_no IS NOT NULL AND reason IS NOT NULL"
    )
    assert (
        rejected_df.count()
        == len(input_records) - len(file_no_by_subject) + unreadable_count
    )


def test_codes_in_json_folder_are_corrected_only_with_mapping_file(
    spark, awkward, tmp_path
):
    # Synthetic input file: one code has lost its leading zeros and the other is intact.
    diagnoses = [{"icd9_code": 866}, {"icd9_code": "0847"}]
    patient = {
        "subject_id": 1,
        "admissions": [{"hadm_id": 2, "diagnoses_icd": diagnoses}],
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/patients one.json").write_text(
        json.dumps({"jsonb_agg": [patient]})
    )
    (tmp_path / "codes.json").write_text('{"866": "00866"}')
    dictionary_df = spark.createDataFrame([("00866",), ("0847",)], "icd9_code string")
    source = {**Store(spark, awkward.path), "d_icd_diagnoses": dictionary_df}

    def load_codes(**options) -> list[str]:
        loaded_df = load_patient_files(
            spark, source, json_folder=str(tmp_path / "inbox"), **options
        )
        return sorted(
            row["icd9_code"] for row in collect_rows(loaded_df) if row["icd9_code"]
        )

    assert load_codes() == ["0847"]
    assert load_codes(mapping_file=str(tmp_path / "codes.json")) == ["00866", "0847"]
