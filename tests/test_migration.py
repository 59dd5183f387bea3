import json
from datetime import datetime
from itertools import batched, pairwise

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    list_data_files,
    select_fields,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    read_data_files,
)
from wardbook import Store
from wardbook.errors import CountMismatchError
from wardbook.model import NOTE, PATIENT, TABLES
from wardbook.plans.clinical import document_queries
from wardbook.plans.loading.bulk import bulk_load_tables
from wardbook.plans.migration import document_parts, end_to_end, exports, reshaping
from wardbook.plans.quality.table_checks import check_foreign_keys
from wardbook.sources.datasets import Datasets

NOTE_EXPORT_KEYS = (
    "cgid text hadm_id iserror category chartdate charttime storetime subject_id description"
).split()


def _format_timestamps(document: dict, format_timestamp) -> dict:
    serialized = by_hand.with_json_admissions(document, format_timestamp)
    return {
        key: format_timestamp(v) if isinstance(v, datetime) else v
        for key, v in serialized.items()
    }


def test_migrates_tables_to_patient_documents(spark, records, tmp_path):
    documents = by_hand.build_nested_documents(records)
    result = reshaping.migrate_patient_documents(
        spark, records.path, records.copy(tmp_path)
    )
    assert_same_rows(
        result,
        [_format_timestamps(document, datetime.isoformat) for document in documents],
    )

    stored_df = Store(spark, tmp_path)["patient_docs"]
    assert stored_df.filter("_id = subject_id").count() == len(documents)
    assert "intime:string,outtime:string,los:double" in stored_df.schema.simpleString()
    assert_same_rows(Datasets(spark, tmp_path)["patient_docs"], documents)


def test_query_results_match_for_portable_and_typed_documents(spark, awkward, tmp_path):
    portable_path = tmp_path / "portable"
    typed_path = tmp_path / "typed"
    reshaping.migrate_patient_documents(spark, awkward.path, portable_path)
    reshaping.migrate_patient_documents(spark, awkward.path, typed_path, portable=False)
    for query in (
        document_queries.doc_patient_admissions,
        document_queries.doc_icu_transfers,
    ):
        assert_same_rows(
            query(spark, portable_path), collect_rows(query(spark, typed_path))
        )


def test_nest_and_flatten_round_trip(spark, awkward, tmp_path):
    reshaping.migrate_patient_documents(spark, awkward.path, tmp_path)
    reshaping.flatten_patient_documents(spark, tmp_path, tmp_path)
    for name, rows in by_hand.flatten(by_hand.build_nested_documents(awkward)).items():
        assert_same_rows(Store(spark, tmp_path)[name], by_hand.numbered(rows))


def test_note_migration_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        reshaping.migrate_note_documents(spark, awkward.path, tmp_path)
    notes = [select_fields(note, NOTE.columns) for note in awkward["noteevents"]]
    assert_same_rows(Datasets(spark, tmp_path)["note_docs"], notes)


def test_lookups_use_partition_pruning_and_data_skipping(
    spark, large_sample, tmp_path, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    reshaping.migrate_patient_documents(spark, large_sample.path, tmp_path)
    reshaping.migrate_note_documents(spark, large_sample.path, tmp_path)
    store = Store(spark, tmp_path)
    for name, predicate in (
        ("patient_docs", "subject_id = 15000"),
        ("patient_docs", "gender = 'U'"),
        ("note_docs", "subject_id = 15000"),
        ("note_docs", "hadm_id = 104697"),
    ):
        assert (
            0
            < count_scanned_rows(store[name].filter(predicate))
            < store[name].count() / 10
        ), predicate
    assert "PartitionFilters: []" not in get_physical_plan(
        store["patient_docs"].filter("gender = 'F'")
    )

    def read_subject_ids(path) -> list[int]:
        return pq.ParquetFile(path).read(["subject_id"])["subject_id"].to_pylist()

    for prev_file, next_file in pairwise(list_data_files(store, "patient_docs")):
        assert prev_file.parent != next_file.parent or max(
            read_subject_ids(prev_file)
        ) < min(read_subject_ids(next_file))
    assert (
        sum(
            10001 in read_subject_ids(path)
            for path in list_data_files(store, "note_docs")
        )
        > 1
    )


def test_splits_documents_into_bounded_parts_without_data_loss(
    spark, records, tmp_path
):
    tables = {name: records[name] for name in TABLES}
    tables["diagnoses_icd"] += records["diagnosis_backlog"]
    array_fields = ("icustays", "diagnoses_icd")
    expected = []
    for document in by_hand.build_nested_documents(tables):
        entries = []
        for admission in document["admissions"]:
            child_entries = [
                (admission, name, child)
                for name in array_fields
                for child in admission[name]
            ]
            entries += child_entries or [(admission, None, None)]
        chunks = list(batched(entries, 7)) or [()]
        for part_no, chunk in enumerate(chunks, 1):
            admissions_by_id = {
                a["hadm_id"]: a | {name: [] for name in array_fields}
                for a, _, _ in chunk
            }
            for admission, name, child in chunk:
                if name:
                    admissions_by_id[admission["hadm_id"]][name].append(child)
            part = {
                "admissions": list(admissions_by_id.values()),
                "part_no": part_no,
                "part_count": len(chunks),
            }
            expected.append(document | part)

    result = document_parts.split_oversized_documents(
        spark, records.path, tmp_path, max_entries=7
    )
    assert_same_rows(Store(spark, tmp_path)[document_parts.PARTS_DATASET], expected)
    expected_summary = [
        select_fields(part | admission, result.columns)
        | {
            "icustay_ids": [
                stay["icustay_id"] for stay in admission.get("icustays", [])
            ]
        }
        | {"diagnoses": admission.get("diagnoses_icd", [])}
        for part in expected
        for admission in part["admissions"] or [{}]
    ]
    assert_same_rows(result, expected_summary)


def test_bulk_load_quarantines_orphans_without_data_loss(spark, awkward, tmp_path):
    bulk_load_tables(spark, awkward.path, awkward.copy(tmp_path))
    assert all(row["ok"] for row in collect_rows(check_foreign_keys(spark, tmp_path)))
    store = Store(spark, tmp_path)
    for name, table in TABLES.items():
        rejected_rows = (
            collect_rows(store[f"refused_{name}"]) if table.foreign_keys else []
        )
        assert all(" is not in " in row.pop("reason") for row in rejected_rows)
        assert_same_rows(collect_rows(store[name]) + rejected_rows, awkward[name])


def test_patient_export(spark, records, tmp_path):
    documents = by_hand.build_nested_documents(records, export=True)
    assert_same_rows(
        exports.export_patient_json(spark, records.path, tmp_path),
        [_format_timestamps(document, by_hand.shortest_time) for document in documents],
    )
    lines = "".join(read_data_files(Store(spark, tmp_path), "patient_export")).split(
        "\n"
    )[:-1]
    expected_lines = [
        by_hand.json_text(document, by_hand.shortest_time) for document in documents
    ]
    assert sorted(lines) == sorted(expected_lines)


def test_note_export(spark, records):
    expected = [
        select_fields(note, ["subject_id", "hadm_id"])
        | {
            "document": by_hand.json_text(
                select_fields(note, NOTE_EXPORT_KEYS), by_hand.shortest_time
            )
        }
        for note in records["noteevents"]
    ]
    assert_same_rows(exports.export_note_json(spark, records.path), expected)


@pytest.mark.parametrize(
    ("export", "name"),
    [
        (exports.export_patient_json, "patient_export"),
        (exports.export_note_json, "note_export"),
    ],
)
def test_json_array_export_overwrites_json_lines_export(
    spark, awkward, tmp_path, export, name
):
    jsonl_rows = collect_rows(export(spark, awkward.path, tmp_path))
    lines = "".join(read_data_files(Store(spark, tmp_path), name)).split("\n")[:-1]

    assert_same_rows(export(spark, awkward.path, tmp_path, array_size=8), jsonl_rows)
    arrays = [
        json.loads(text) for text in read_data_files(Store(spark, tmp_path), name)
    ]
    assert len(arrays) > 2
    assert_same_rows(
        [item for array in arrays for item in array], map(json.loads, lines)
    )


def test_end_to_end_migration(spark, records, tmp_path):
    source_rows = by_hand.flatten(by_hand.parse_patient_documents(records).values())
    source_rows["noteevents"] = by_hand.notes(records)
    tables = by_hand.build_patient_tables(records)
    known_ids = set(by_hand.ids(tables))
    notes = [
        note
        for note in source_rows["noteevents"]
        if {("patients", note["subject_id"]), ("admissions", note["hadm_id"])}
        <= known_ids
    ]
    tables["noteevents"] = by_hand.numbered(notes)

    assert_same_rows(
        end_to_end.migrate_end_to_end(spark, records.path, tmp_path),
        [
            dict(
                entity=name,
                offered=len(source_rows[name]),
                table_rows=count,
                document_rows=count,
            )
            for name, count in zip(tables, map(len, tables.values()))
        ],
    )
    outputs = Datasets(spark, tmp_path)
    for name, rows in tables.items():
        assert_same_rows(outputs[name], rows)
    tables["d_icd_diagnoses"] = records["d_icd_diagnoses"]
    assert (
        outputs["patient_docs"].schema.simpleString() == PATIENT.schema.simpleString()
    )
    assert_same_rows(outputs["patient_docs"], by_hand.build_nested_documents(tables))
    assert_same_rows(outputs["note_docs"], notes)


def test_migration_fails_without_publishing_on_count_mismatch(
    spark, awkward, tmp_path, monkeypatch
):
    def create_empty_note_collection(store, tables, portable):
        store.create("note_docs", NOTE.schema)

    monkeypatch.setattr(
        end_to_end, "fill_note_collection", create_empty_note_collection
    )
    with pytest.raises(CountMismatchError, match="noteevents"):
        end_to_end.migrate_end_to_end(spark, awkward.path, tmp_path)
    assert list(Store(spark, tmp_path)) == []
