import shutil

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
)
from wardbook import Store
from wardbook.plans.clinical.document_queries import doc_admission_notes
from wardbook.plans.maintenance.admission_index import (
    extend_admission_index,
    fetch_admission,
    fetch_admission_notes,
    index_admission_ids,
)
from wardbook.plans.maintenance.inserts import insert_patients_into_documents
from wardbook.sources import secondary
from wardbook.sources.datasets import Datasets
from wardbook.sources.folders import FILE_COLUMN
from wardbook.sources.layout import append_rows
from wardbook.sources.rewriting import rewrite_files, read_with_file_paths


def _assert_fetch_equals_search(spark, path, hadm_id: int) -> None:
    store = Store(spark, path)
    matches_hadm_id = F.col("hadm_id") == hadm_id
    admissions_df = store["patient_docs"].select("subject_id", F.inline("admissions"))
    assert_same_rows(
        fetch_admission(spark, path, hadm_id),
        collect_rows(admissions_df.filter(matches_hadm_id)),
    )
    notes_df = store["note_docs"].filter(matches_hadm_id)
    assert_same_rows(
        fetch_admission_notes(spark, path, hadm_id), collect_rows(notes_df)
    )


def test_inserted_documents_are_found_after_reindexing(
    spark, awkward, tmp_path, monkeypatch
):
    store_path = awkward.copy(tmp_path)
    index_before = collect_rows(index_admission_ids(spark, store_path, store_path))
    assert_same_rows(Store(spark, store_path)["note_docs"], awkward["note_docs"])
    insert_patients_into_documents(spark, store_path, store_path)
    female_df = Store(spark, store_path)["patient_docs"].filter("gender = 'F'")
    assert "PartitionFilters: []" not in get_physical_plan(female_df)

    index_after = collect_rows(index_admission_ids(spark, store_path, store_path))
    new_hadm_id = next(row["hadm_id"] for row in index_after if row not in index_before)
    null_subject_hadm_id = next(
        row["hadm_id"] for row in index_after if row["subject_id"] is None
    )
    for hadm_id in (new_hadm_id, null_subject_hadm_id, -12345):
        _assert_fetch_equals_search(spark, store_path, hadm_id)
    monkeypatch.setattr(secondary, "MAX_LISTED_OWNERS", 0)
    _assert_fetch_equals_search(spark, store_path, null_subject_hadm_id)


def test_fetch_scans_few_documents(spark, sample, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    index_df = index_admission_ids(spark, sample.path, tmp_path)
    hadm_id = index_df.filter("size(positions) > 0").agg(F.max("hadm_id")).first()[0]
    scanned_rows = count_scanned_rows(fetch_admission(spark, tmp_path, hadm_id))
    assert 0 < scanned_rows < len(sample["patient_docs"]) / 3


def test_lookups_stay_correct_and_prune_files_as_store_changes(
    spark, sample, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    index_df = index_admission_ids(spark, sample.path, tmp_path / "first")
    root = shutil.copytree(tmp_path / "first", tmp_path / "moved")
    counts_df = index_df.groupBy("hadm_id").agg(
        F.count("*").alias("n"), F.sum("note_count").alias("notes")
    )
    hadm_id = counts_df.filter("n = 1 AND notes > 1").agg(F.max("hadm_id")).first()[0]
    notes_df = Store(spark, sample.path)["note_docs"]

    def verify_and_count_files() -> int:
        lookup_df = doc_admission_notes(spark, root, hadm_id)
        full_scan_rows = collect_rows(
            doc_admission_notes(spark, dict(Store(spark, root)), hadm_id)
        )
        assert full_scan_rows
        assert_same_rows(lookup_df, full_scan_rows)
        return len(lookup_df.inputFiles())

    assert (
        len(Store(spark, root)["note_docs"].inputFiles()) == 8
        and verify_and_count_files() == 1
    )
    assert extend_admission_index(spark, root).isEmpty()
    null_id_df = Datasets(spark, root).lookup("note_docs", "hadm_id", [None])
    assert null_id_df.count() == notes_df.filter("hadm_id IS NULL").count() > 0

    with Store(spark, root) as store:
        append_rows(
            store, "note_docs", notes_df.withColumn("subject_id", -F.col("subject_id"))
        )
    assert verify_and_count_files() == 1 + 8
    new_entries_df = extend_admission_index(spark, root)
    assert new_entries_df.filter(F.col("hadm_id") == hadm_id).count() == 1
    assert (
        new_entries_df.filter("subject_id > 0").isEmpty()
        and verify_and_count_files() == 2
    )

    with Store(spark, root) as store:
        original_notes_df = read_with_file_paths(store, "note_docs").filter(
            f"hadm_id = {hadm_id} AND subject_id > 0"
        )
        files = {row[FILE_COLUMN] for row in original_notes_df.collect()}
        rewrite_files(
            store, "note_docs", files, lambda df: df.withColumn("text", F.lit(""))
        )
    # Directories are pruned by lower bound, so the range adjacent to the rewritten one is listed too.
    assert verify_and_count_files() == 3
    # The incremental index entries now reference two patients, each looked up in both writes they cover.
    extend_admission_index(spark, root)
    assert verify_and_count_files() == 4
    _assert_fetch_equals_search(spark, root, hadm_id)


def test_inserted_documents_are_found_before_indexing(spark, awkward, tmp_path):
    store_path = awkward.copy(tmp_path)
    indexed_ids_df = index_admission_ids(spark, store_path, store_path).select(
        "hadm_id"
    )
    insert_patients_into_documents(spark, store_path, store_path)
    all_ids_df = Store(spark, store_path)["patient_docs"].select(
        F.explode("admissions.hadm_id")
    )
    (new_hadm_id,) = all_ids_df.dropna().subtract(indexed_ids_df).first()
    assert not fetch_admission(spark, store_path, new_hadm_id).isEmpty()
    extend_admission_index(spark, store_path)
    _assert_fetch_equals_search(spark, store_path, new_hadm_id)
