"""Tests for clinical queries on a small synthetic dataset with hard-coded expected results."""

from datetime import datetime

import pytest

from tests.support import rows, write_records
from wardbook.plans.clinical import document_queries, table_queries

BIRTH_DATE = datetime(2100, 5, 17)
SUMMARY = "Discharge summary"

NOTES = rows(
    "subject_id hadm_id category iserror text",
    (1, 10, SUMMARY, None, "a"),
    (1, 10, SUMMARY, None, "a"),
    (1, 11, SUMMARY, 1, "b"),
    (3, 20, SUMMARY, 2, "filed under another patient"),
    (2, 20, "Radiology", 1, "c"),
    (2, 20, "Radiology", 0, "d"),
    (1, 11, "radiology", 0, "e"),
    (9, 90, "Radiology", 0, "of an unknown patient"),
    (None, None, "ECG", 0, "of nobody"),
)


def admission(hadm_id: int, stay_ids: list[int], codes: list[str]) -> dict:
    return {
        "hadm_id": hadm_id,
        "icustays": [{"icustay_id": stay_id} for stay_id in stay_ids],
        "diagnoses_icd": [
            {"seq_num": n, "icd9_code": code} for n, code in enumerate(codes, 1)
        ],
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    patient_1_admissions = [
        admission(10, [102, 101], ["250", "401.9", "401.9"]),
        admission(11, [], ["401.9"]),
    ]
    patient_2_admissions = [
        admission(10, [201], ["401.9"]),
        admission(20, [202], ["4019"]),
    ]
    patients = rows(
        "subject_id gender dob admissions",
        (2, "M", None, patient_2_admissions),
        (1, "F", BIRTH_DATE, patient_1_admissions),
        (3, None, BIRTH_DATE, None),
        (4, "F", None, [admission(40, [401], [])]),
    )
    return write_records(
        tmp_path_factory.mktemp("clinical"),
        patients=patients,
        patient_docs=patients,
        admissions=rows("subject_id hadm_id", (1, 10), (1, 11), (2, 20), (9, 90)),
        icustays=rows(
            "subject_id hadm_id icustay_id first_careunit last_careunit",
            (1, 10, 101, "MICU", "SICU"),
            (1, 10, 102, "MICU", None),
            (1, 11, 103, "CCU", "CCU"),
            (3, 20, 201, "MICU", "micu"),
            (9, 90, 901, "MICU", "CCU"),
        ),
        diagnoses_icd=rows(
            "subject_id hadm_id icd9_code",
            *[(1, 10, code) for code in ("0389", "0389", "389", None)],
            (2, 20, "0389"),
        ),
        d_icd_diagnoses=rows(
            "icd9_code short_title long_title", ("0389", "Sepsis", None)
        ),
        noteevents=[note for note in NOTES if note["subject_id"]],
        note_docs=NOTES,
    ).path


def test_transfer_requires_different_care_units_and_known_patient(spark, source):
    assert sorted(table_queries.icu_transfers(spark, source).collect()) == [
        (1, "F", BIRTH_DATE, 101, "MICU", "SICU"),
        (3, None, BIRTH_DATE, 201, "MICU", "micu"),
    ]


def test_patient_diagnoses_keeps_duplicates_and_drops_unknown_codes(spark, source):
    result_df = table_queries.patient_diagnoses(spark, source, subject_id=1)
    assert result_df.collect() == [(1, "0389", "Sepsis", None)] * 2


def test_stay_with_mismatched_admission_is_attributed_by_its_subject_id(spark, source):
    result_rows = table_queries.patients_without_icu(spark, source).collect()
    assert sorted(row.subject_id for row in result_rows) == [2, 4]


def test_summary_uses_admission_subject_id_in_tables_and_note_subject_id_in_documents(
    spark, source
):
    table_result_df = table_queries.valid_discharge_summaries(spark, source)
    assert sorted(table_result_df.collect()) == [(1, 10, BIRTH_DATE), (2, 20, None)]
    document_result_df = document_queries.doc_valid_discharge_summaries(spark, source)
    assert sorted(document_result_df.collect()) == [
        (1, 10, BIRTH_DATE),
        (3, 20, BIRTH_DATE),
    ]


def test_repeat_icu_stays_are_counted_across_admissions(spark, source):
    result_df = document_queries.doc_repeat_icu_patients(spark, source)
    assert sorted(result_df.collect()) == [(1, "F", BIRTH_DATE, 2), (2, "M", None, 2)]


def test_doc_admission_notes_keeps_duplicates(spark, source):
    result_df = document_queries.doc_admission_notes(spark, source, hadm_id=10)
    assert result_df.collect() == [(10, 1, SUMMARY, None, "a")] * 2


def test_duplicate_hadm_id_returns_first_stay_and_matching_diagnosis_of_lowest_subject_id(
    spark, source
):
    result_df = document_queries.doc_icu_admissions_with_code(spark, source)
    projected_df = result_df.select(
        "hadm_id", "icustays.icustay_id", "diagnoses_icd.seq_num"
    )
    assert projected_df.collect() == [(10, 102, 2)]


def test_note_requires_patient_document_only_when_gender_is_selected(spark, source):
    assert document_queries.doc_admissions_with_note(spark, source).collect() == [
        (2, "M", 20)
    ]
    result_df = document_queries.doc_admissions_with_any_note(spark, source)
    assert result_df.orderBy("subject_id").collect() == [(None, None), (2, 20), (9, 90)]
