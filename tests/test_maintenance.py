import copy
import logging
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    assert_same_rows,
    list_data_files,
    select_fields,
    collect_rows,
    write_records,
)
from wardbook import Store
from wardbook.errors import ConstraintViolationError
from wardbook.model import ADMISSIONS, NOTE, PATIENTS, TABLES
from wardbook.plans.maintenance import document_upkeep, inserts, stores, updates
from wardbook.plans.migration.reshaping import migrate_patient_documents


def test_inserted_patients_continue_row_id_sequence(spark, records, tmp_path):
    documents = by_hand.parse_patient_documents(records, defaults=False).values()
    new_documents = by_hand.filter_documents_with_new_ids(
        documents, by_hand.ids(records)
    )
    new_rows = {
        name: by_hand.numbered(
            rows, max((row["row_id"] for row in records[name]), default=0)
        )
        for name, rows in by_hand.flatten(new_documents).items()
    }
    result = inserts.insert_patients_into_tables(spark, records.path, tmp_path)
    expected = [
        row | {"table_name": name} for name, rows in new_rows.items() for row in rows
    ]
    assert_same_rows(result, [select_fields(row, result.columns) for row in expected])
    for name, rows in new_rows.items():
        assert_same_rows(Store(spark, tmp_path)[name], records[name] + rows)


def test_in_place_insert_is_append_only_and_idempotent(spark, awkward, tmp_path):
    store_path = awkward.copy(tmp_path)
    assert (
        inserts.insert_patients_into_tables(spark, store_path, store_path).count() > 0
    )
    assert (
        Store(spark, store_path).folders("patients")[0]
        == f"{store_path}/patients.parquet"
    )
    assert (
        inserts.insert_patients_into_tables(spark, store_path, store_path).count() == 0
    )


def test_document_insert_adds_new_fields_to_schema(spark, records, tmp_path):
    collection = {
        row["subject_id"]: by_hand.add_short_form_fields(row)
        for row in records["patient_docs"]
    }
    existing_ids = set(collection)
    for document in by_hand.parse_patient_documents(records, defaults=False).values():
        collection.setdefault(document["subject_id"], document)

    expected = [
        select_fields(document, ["subject_id", "gender", "dob"])
        | {"inserted": subject_id not in existing_ids, "mode": document["_mode"]}
        | by_hand.sizes(document)
        for subject_id, document in collection.items()
    ]
    result = inserts.insert_patients_into_documents(spark, records.path, tmp_path)
    assert_same_rows(result, expected)
    assert_same_rows(Store(spark, tmp_path)["patient_docs"], collection.values())


def test_document_insert_preserves_portable_format_and_is_idempotent(
    spark, awkward, tmp_path
):
    store_path = awkward.copy(tmp_path)
    migrate_patient_documents(spark, store_path, store_path)
    assert (
        inserts.insert_patients_into_documents(spark, store_path, store_path)
        .filter("inserted")
        .count()
        > 0
    )
    assert (
        inserts.insert_patients_into_documents(spark, store_path, store_path)
        .filter("inserted")
        .isEmpty()
    )
    for document in collect_rows(Store(spark, store_path)["patient_docs"]):
        assert document["_id"] == document["subject_id"]
        assert not isinstance(document["dob"], datetime)


def test_inserts_parent_and_child_rows_with_partial_columns(spark, awkward, tmp_path):
    new_rows = {
        "patients": spark.sql(
            "SELECT 9001 AS row_id, 77 AS subject_id, '1980-01-15' AS dob"
        ),
        "admissions": spark.sql(
            "SELECT 9001 AS row_id, 77 AS subject_id, 78 AS hadm_id"
        ),
    }
    counts_df = inserts.insert_rows(spark, awkward.path, new_rows, tmp_path)
    assert set(counts_df.collect()) == {
        (name, 1, len(awkward[name]) + 1) for name in new_rows
    }
    inserted_values = {
        "row_id": 9001,
        "subject_id": 77,
        "hadm_id": 78,
        "dob": datetime(1980, 1, 15),
    }
    for table in (PATIENTS, ADMISSIONS):
        expected = [*awkward[table.name], select_fields(inserted_values, table.columns)]
        assert_same_rows(Store(spark, tmp_path)[table.name], expected)


def test_constraint_violations_reject_entire_insert(spark, awkward, tmp_path):
    new_rows = {
        "patients": spark.sql(
            "SELECT 10001 AS subject_id, 'female' AS gender, 'soon' AS dob"
        ),
        "admissions": spark.sql(
            "SELECT 9001 row_id, 5 subject_id, id hadm_id FROM range(2)"
        ),
    }
    with pytest.raises(ConstraintViolationError) as exc_info:
        inserts.insert_rows(spark, awkward.path, new_rows, tmp_path)
    assert str(exc_info.value).split("; ") == [
        "admissions.row_id breaks rule unique in 1 rows",
        "admissions.subject_id breaks rule parent in 2 rows",
        "patients.dob breaks rule type in 1 rows",
        "patients.gender breaks rule length in 1 rows",
        "patients.row_id breaks rule not_null in 1 rows",
        "patients.subject_id breaks rule unique in 1 rows",
    ]
    assert list(Store(spark, tmp_path)) == []


def test_update_uses_original_values_and_logs_row_count(
    spark, awkward, tmp_path, caplog
):
    swap_assignments = {
        "first_careunit": F.col("last_careunit"),
        "last_careunit": F.col("first_careunit"),
    }
    with caplog.at_level(logging.INFO, "wardbook"):
        condition = "first_careunit = 'SICU'"
        updates.update_table(
            spark, awkward.path, "icustays", condition, swap_assignments, tmp_path
        )
    stays = awkward["icustays"]
    matching_stays = [stay for stay in stays if stay["first_careunit"] == "SICU"]
    for stay in matching_stays:
        stay.update(first_careunit=stay["last_careunit"], last_careunit="SICU")
    assert_same_rows(Store(spark, tmp_path)["icustays"], stays)
    assert f"updated {len(matching_stays)} rows of icustays" in caplog.text


def test_update_rejects_key_columns_and_length_violations(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="not keys"):
        updates.update_table(
            spark, awkward.path, "icustays", "true", {"hadm_id": 1}, tmp_path
        )
    with pytest.raises(ConstraintViolationError, match="too long for gender"):
        updates.update_table(
            spark, awkward.path, "patients", "true", {"gender": "male"}, tmp_path
        )
    assert list(Store(spark, tmp_path)) == []


def test_upsert_keeps_latest_version_of_each_admission(spark, records, tmp_path):
    incoming_rows = by_hand.flatten(by_hand.parse_patient_documents(records).values())[
        "admissions"
    ]
    merged = {row["hadm_id"]: row | {"action": "keep"} for row in records["admissions"]}
    row_id = max((row["row_id"] for row in merged.values()), default=0)
    for hadm_id, row in sorted({row["hadm_id"]: row for row in incoming_rows}.items()):
        if hadm_id in merged:
            merged[hadm_id] |= row | {"action": "update"}
        else:
            row_id += 1
            merged[hadm_id] = row | {"row_id": row_id, "action": "insert"}

    store_path = records.copy(tmp_path)
    assert_same_rows(
        updates.upsert_admissions(spark, store_path, store_path), merged.values()
    )
    updates.upsert_admissions(spark, store_path, store_path)
    expected = [select_fields(row, ADMISSIONS.columns) for row in merged.values()]
    assert_same_rows(Store(spark, store_path)["admissions"], expected)


def test_refreshes_diagnosis_titles_from_dictionary(spark, records, tmp_path):
    documents = records["patient_docs"]
    lookup_titles = by_hand.titles(records)
    expected = []
    for document in documents:
        changed_count = 0
        for diagnosis in by_hand.children(document, "diagnoses_icd"):
            changed_count += diagnosis != diagnosis | lookup_titles(
                diagnosis["icd9_code"]
            )
            diagnosis |= lookup_titles(diagnosis["icd9_code"])
        output_row = select_fields(
            by_hand.with_json_admissions(document), ["subject_id", "admissions"]
        )
        expected.append(output_row | {"changed": changed_count})

    store_path = records.copy(tmp_path)
    assert_same_rows(
        document_upkeep.refresh_document_titles(spark, store_path, store_path), expected
    )
    assert_same_rows(Store(spark, store_path)["patient_docs"], documents)
    assert (
        document_upkeep.refresh_document_titles(spark, store_path)
        .filter("changed > 0")
        .isEmpty()
    )


def _sort_admissions(document: dict) -> dict:
    document = copy.deepcopy(document)
    for admission in document["admissions"] or []:
        for name in ("icustays", "diagnoses_icd"):
            admission[name] = sorted(admission[name] or [], key=repr)
    return document | {"admissions": sorted(document["admissions"] or [], key=repr)}


def test_sync_modifies_only_changed_documents(spark, records, tmp_path):
    source_docs = {
        row["subject_id"]: row for row in by_hand.build_nested_documents(records)
    }
    existing_docs = {row["subject_id"]: row for row in records["patient_docs"]}
    actions = dict.fromkeys(existing_docs, "delete") | dict.fromkeys(
        source_docs, "insert"
    )
    for key in source_docs.keys() & existing_docs.keys():
        actions[key] = (
            "keep"
            if _sort_admissions(source_docs[key])
            == _sort_admissions(existing_docs[key])
            else "replace"
        )

    assert_same_rows(
        document_upkeep.sync_patient_documents(spark, records.path, tmp_path),
        [{"subject_id": key, "action": action} for key, action in actions.items()],
    )
    merged = [
        existing_docs[key] if actions[key] == "keep" else source_docs[key]
        for key in source_docs
    ]
    assert_same_rows(Store(spark, tmp_path)["patient_docs"], merged)


def test_sync_is_idempotent(spark, awkward, tmp_path):
    store_path = awkward.copy(tmp_path)
    for expected in ({"keep", "insert", "replace", "delete"}, {"keep"}):
        action_rows = collect_rows(
            document_upkeep.sync_patient_documents(spark, store_path, store_path)
        )
        assert {row["action"] for row in action_rows} == expected


def _check_clustering(spark, records, target) -> list[dict]:
    report = collect_rows(
        document_upkeep.cluster_note_documents(spark, records.path, target)
    )
    paths = sorted(
        list_data_files(Store(spark, target), "note_docs"), key=lambda path: path.name
    )
    rows_per_file = [pq.ParquetFile(path).read().to_pylist() for path in paths]
    notes = [note for rows in rows_per_file for note in rows]
    assert_same_rows(notes, records["note_docs"])
    sort_keys = ("subject_id", "hadm_id")
    assert notes == sorted(
        notes, key=lambda note: [(note[k] is not None, note[k]) for k in sort_keys]
    )
    assert report == [
        {"file_no": file_no, "row_count": len(rows)}
        | {f"first_{key}": rows[0][key] for key in sort_keys}
        | {f"last_{key}": rows[-1][key] for key in sort_keys}
        for file_no, rows in enumerate(filter(None, rows_per_file), 1)
    ]
    assert len(report) <= 16
    return report


def test_clustering_rewrites_notes_in_key_order(spark, records, tmp_path):
    _check_clustering(spark, records, tmp_path)


def test_clustering_distributes_skewed_key_across_files(spark, tmp_path):
    notes = [
        select_fields({"subject_id": max(n, 1_000), "hadm_id": 1}, NOTE.columns)
        for n in range(2_000)
    ]
    report = _check_clustering(
        spark, write_records(tmp_path, note_docs=notes), tmp_path / "target"
    )
    assert max(file["row_count"] for file in report) <= len(notes) / 4


def test_in_place_reset_preserves_schemas_and_is_idempotent(spark, awkward, tmp_path):
    store_path = awkward.copy(tmp_path)
    stores.reset_stores(spark, store_path, store_path)
    rerun_report = collect_rows(stores.reset_stores(spark, store_path, store_path))
    assert all(row["rows_before"] == (row["rows_after"] or 0) for row in rerun_report)

    store = Store(spark, store_path)
    assert "patient_docs" not in store and "note_docs" not in store
    assert all(store[name].schema == table.schema for name, table in TABLES.items())
    assert_same_rows(store["d_icd_diagnoses"], awkward["d_icd_diagnoses"])
