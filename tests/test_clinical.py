"""Tests for behavior the reference SQL does not cover: ordering, parameters, previews and JSON output."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests import by_hand
from tests.awkward import HOT_PATIENT
from tests.support import assert_same_rows, frozen, select_fields, collect_rows
from wardbook import Store
from wardbook.plans.clinical import ad_hoc
from wardbook.plans.clinical import document_queries as documents
from wardbook.plans.clinical import table_queries as tables
from wardbook.plans.plain_sql import load_query_sql


@pytest.mark.parametrize(
    ("query", "sorted_by"),
    [
        (tables.patient_roster, ["patient_id"]),
        (tables.patient_admissions, ["admittime"]),
        (tables.admissions_per_patient, ["patient_id"]),
        (tables.discharged_to, ["patient_id"]),
        (tables.notes_per_admission, ["note_count"]),
        (tables.top_diagnoses, ["diagnosis_count", "long_title"]),
        (documents.doc_patient_roster, ["patient_id"]),
        (documents.doc_patient_admissions, ["admittime"]),
        (documents.doc_admissions_per_patient, ["patient_id"]),
        (documents.doc_discharged_to, ["patient_id"]),
        (documents.doc_notes_per_admission, ["note_count"]),
        (documents.doc_top_diagnoses, ["diagnosis_count", "long_title"]),
    ],
)
def test_sort_order_matches_reference_sql(spark, awkward, query, sorted_by):
    expected = awkward.sql(load_query_sql(query)).select(sorted_by).to_pylist()
    assert [
        select_fields(row, sorted_by)
        for row in collect_rows(query(spark, awkward.path))
    ] == expected


@pytest.mark.parametrize(
    "query", [tables.patient_summary, documents.doc_patient_summary]
)
def test_patient_summary_filters_by_subject_id(spark, awkward, query):
    expected = awkward.sql(
        f"FROM ({load_query_sql(query)}) WHERE subject_id = {HOT_PATIENT}"
    )
    assert_same_rows(query(spark, awkward.path, HOT_PATIENT), expected.to_pylist())


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (tables.notes_in_category, "noteevents"),
        (documents.doc_notes_in_category, "note_docs"),
    ],
)
def test_preview_returns_up_to_ten_matching_notes(spark, records, query, dataset):
    preview_df = query(spark, records.path)
    notes = [
        note for note in records[dataset] if note["category"] == "Discharge summary"
    ]
    row_counts = Counter(map(frozen, collect_rows(preview_df)))
    assert row_counts.total() == min(10, len(notes))
    assert row_counts <= Counter(
        frozen(select_fields(note, preview_df.columns)) for note in notes
    )


def test_documents_without_icu_stay(spark, records):
    expected = [
        by_hand.with_json_admissions(document)
        for document in sorted(
            records["patient_docs"], key=lambda row: row["subject_id"]
        )
        if not by_hand.children(document, "icustays")
    ]
    assert_same_rows(documents.doc_patients_without_icu(spark, records.path), expected)
    assert_same_rows(
        documents.doc_patients_without_icu(spark, records.path, 2), expected[:2]
    )


@pytest.mark.parametrize("word", ["chest", "\\ AND"])
def test_documents_with_keyword(spark, records, word):
    matching_subject_ids = {
        note["subject_id"]
        for note in records["note_docs"]
        if note["category"] == "Radiology"
        and re.search(re.escape(word), note["text"] or "", re.IGNORECASE | re.ASCII)
    }
    expected = [
        row
        for row in records["patient_docs"]
        if row["subject_id"] in matching_subject_ids
    ]
    result_df = documents.doc_patients_with_keyword(spark, records.path, word=word)
    assert_same_rows(result_df, map(by_hand.with_json_admissions, expected))


def _project_document(document: dict, *fields: str) -> dict:
    admissions = document["admissions"] and [
        select_fields(row, fields) for row in document["admissions"]
    ]
    return by_hand.with_json_admissions(
        select_fields(document, ["subject_id"]) | {"admissions": admissions}
    )


def test_projection_preserves_enclosing_arrays(spark, records):
    expected = [
        _project_document(document, "icustays") for document in records["patient_docs"]
    ]
    assert_same_rows(ad_hoc.project_nested_icustays(spark, records.path), expected)


def test_projection_rejects_unknown_path(spark, awkward):
    with pytest.raises(ValueError, match="no field named wards"):
        ad_hoc.project_nested_icustays(spark, awkward.path, "admissions.wards")


def test_search_filters_and_projects(spark, records):
    female_patients = [
        document for document in records["patient_docs"] if document["gender"] == "F"
    ]
    expected = [
        _project_document(document, "hadm_id", "admittime")
        for document in female_patients
    ]
    assert_same_rows(ad_hoc.find_documents(spark, records.path), expected)


@pytest.mark.parametrize("query", [tables.patient_summary, documents.doc_icu_transfers])
def test_accepts_dict_of_dataframes_as_source(spark, awkward, query):
    source_dfs = dict(Store(spark, awkward.path))
    assert_same_rows(
        query(spark, source_dfs), awkward.sql(load_query_sql(query)).to_pylist()
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark, sample):
    patients = sorted(sample["patients"], key=lambda row: row["subject_id"])
    sampled_rows = collect_rows(ad_hoc.sample_patients(spark, sample.path))
    assert len({row["subject_id"] for row in sampled_rows}) == len(sampled_rows) == 100
    assert (
        28 <= sum(patients.index(row) < len(patients) / 2 for row in sampled_rows) <= 72
    )

    repartitioned_source = {
        "patients": Store(spark, sample.path)["patients"].repartition(7)
    }
    assert_same_rows(ad_hoc.sample_patients(spark, repartitioned_source), sampled_rows)
    assert (
        collect_rows(ad_hoc.sample_patients(spark, sample.path, seed=2)) != sampled_rows
    )


def test_sample_returns_all_patients_for_small_input(spark, awkward):
    assert_same_rows(ad_hoc.sample_patients(spark, awkward.path), awkward["patients"])


@pytest.fixture
def run_script(spark, awkward, tmp_path):
    def run(script: str, source: str = awkward.path):
        (tmp_path / "script.sql").write_text(script)
        return ad_hoc.run_sql_script(spark, source, str(tmp_path / "script.sql"))

    return run


def test_script_returns_result_of_last_statement(run_script, awkward):
    result_df = run_script("""-- A comment; it isn't a statement.
        CREATE OR REPLACE TEMP VIEW women AS SELECT * FROM PATIENTS WHERE Gender = 'F';
        SELECT 'a;b -- c' AS `x;y`, /* ; */ 'it\\'s;' AS quoted, count(*) AS n FROM women;
        -- The end.
        """)
    female_count = sum(row["gender"] == "F" for row in awkward["patients"])
    assert collect_rows(result_df) == [
        {"x;y": "a;b -- c", "quoted": "it's;", "n": female_count}
    ]


def test_script_raises_on_failed_statement_or_empty_script(run_script):
    with pytest.raises(PySparkException, match="stop here"):
        run_script("SELECT raise_error('stop here') FROM patients; SELECT 1;")
    with pytest.raises(ValueError, match="no SQL statement"):
        run_script("-- Nothing.\n")


def test_script_cannot_write_to_source(spark, run_script, awkward, tmp_path):
    with Store(spark, tmp_path) as store:
        store.replace("patients", Store(spark, awkward.path)["patients"])
    (data_dir,) = map(Path, store.folders("patients"))
    files_before = set(data_dir.iterdir())
    with pytest.raises(AnalysisException):
        run_script("INSERT INTO patients SELECT * FROM patients;", store.root)
    assert set(data_dir.iterdir()) == files_before
