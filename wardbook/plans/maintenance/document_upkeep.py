"""Refresh, sync and cluster the document collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.json_text import to_json_text
from wardbook.functions.nested import flatten_arrays, canonicalize_array_order
from wardbook.model import PATIENT
from wardbook.operators.codes import TITLE_COLUMNS, with_titles
from wardbook.operators.frames import union_by_name
from wardbook.operators.nesting import nest_patients
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.layout import (
    NOTE_KEYS,
    write_note_collection,
    write_patient_collection,
)
from wardbook.sources.store import open_target


def refresh_document_titles(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the denormalized diagnosis titles in `patient_docs` from the dictionary.

    A null or unknown code gets null titles; other fields are unchanged. Only stale titles are
    aggregated, and documents are updated without being exploded and rebuilt. Returns each
    document's count of `changed` diagnoses and its admissions as JSON text.
    """
    datasets = Datasets(spark, source)
    corrections = materialize(_find_title_corrections(datasets), "title-corrections")
    documents = datasets["patient_docs"].join(corrections, "subject_id", "left")

    def update_diagnosis(diagnosis: Column) -> Column:
        titles = F.try_element_at("titles", F.array(diagnosis["icd9_code"]))
        updated = diagnosis
        for name in TITLE_COLUMNS:
            updated = updated.withField(name, titles[name])
        return F.when(titles.isNull(), diagnosis).otherwise(updated)

    def update_admission(admission: Column) -> Column:
        diagnoses = F.transform(admission["diagnoses_icd"], update_diagnosis)
        return admission.withField("diagnoses_icd", diagnoses)

    refreshed = documents.withColumn(
        "admissions", F.transform("admissions", update_admission)
    )
    with open_target(spark, target) as store:
        output_docs = refreshed.drop("titles", "changed")
        write_patient_collection(store, datasets.as_stored("patient_docs", output_docs))
    return refreshed.select(
        "subject_id",
        F.zeroifnull("changed").alias("changed"),
        to_json_text("admissions").alias("admissions"),
    )


def _find_title_corrections(datasets: Datasets) -> DataFrame:
    """Return each stale document's count of stale diagnoses and a code-to-current-titles map."""
    diagnoses = (
        datasets.fields("patient_docs", "subject_id", "admissions.diagnoses_icd")
        .select("subject_id", F.inline(flatten_arrays("admissions.diagnoses_icd")))
        .select("subject_id", "icd9_code", F.struct(*TITLE_COLUMNS).alias("copied"))
    )
    stale = with_titles(diagnoses, datasets["d_icd_diagnoses"]).filter(
        F.col("copied") != F.struct(*TITLE_COLUMNS)
    )
    # Map keys cannot be null, so wrap the nullable code in an array.
    entries = F.collect_set(F.struct(F.array("icd9_code"), F.struct(*TITLE_COLUMNS)))
    return stale.groupBy("subject_id").agg(
        F.count("*").alias("changed"), F.map_from_entries(entries).alias("titles")
    )


def sync_patient_documents(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reconcile `patient_docs` with the tables and return the `action` taken for each patient.

    Documents are compared by value, treating arrays as multisets and null arrays as empty.
    Matching documents are kept exactly as stored; the others are inserted, replaced or deleted.
    """
    datasets = Datasets(spark, source)
    existing_docs = datasets["patient_docs"]
    comparable_docs = datasets.fields("patient_docs", *PATIENT.paths)

    def pack_as_struct(documents: DataFrame, name: str) -> DataFrame:
        return documents.select(
            "subject_id", F.struct(*PATIENT.schema.names).alias(name)
        )

    expected, actual = F.col("wanted"), F.col("found")
    action = (
        F.when(actual.isNull(), "insert")
        .when(expected.isNull(), "delete")
        .when(expected == actual, "keep")
        .when(
            canonicalize_array_order(expected, PATIENT.schema)
            == canonicalize_array_order(actual, PATIENT.schema),
            "keep",
        )
        .otherwise("replace")
    )
    is_changed = F.col("action") != "keep"
    joined = pack_as_struct(nest_patients(datasets), "wanted").join(
        pack_as_struct(comparable_docs, "found"), "subject_id", "full"
    )
    sync_actions = materialize(
        joined.withColumn("action", action).select(
            "subject_id", "action", F.when(is_changed, expected).alias("wanted")
        ),
        "sync-decisions",
    )
    unchanged = existing_docs.join(
        sync_actions.filter(is_changed).select("subject_id"), "subject_id", "left_anti"
    )
    upserts = sync_actions.filter(expected.isNotNull()).select("wanted.*")
    with open_target(spark, target) as store:
        write_patient_collection(
            store,
            datasets.as_stored("patient_docs", union_by_name([unchanged, upserts])),
        )
    return sync_actions.select("subject_id", "action")


def cluster_note_documents(
    spark: SparkSession, source: Source, target: Target = None, max_files: int = 16
) -> DataFrame:
    """Cluster `note_docs` by patient and admission so that lookups read fewer files.

    Returns the note count and the minimum and maximum keys of each written file.
    """
    datasets = Datasets(spark, source)
    notes = datasets.as_stored("note_docs", datasets.with_places("note_docs"))
    with open_target(spark, target) as store:
        write_note_collection(store, notes, "place", files=max_files)

    keys = F.struct(*NOTE_KEYS)
    file_stats = (
        store["note_docs"]
        .groupBy(F.input_file_name().alias("path"))
        .agg(
            F.min(keys).alias("first"),
            F.max(keys).alias("last"),
            F.count("*").alias("row_count"),
        )
    )
    sorted_files = F.sort_array(
        F.collect_list(F.struct("first", "last", "path", "row_count"))
    )
    return (
        file_stats.agg(sorted_files.alias("files"))
        .select(F.posexplode("files").alias("position", "file"))
        .select(
            (F.col("position") + 1).alias("file_no"),
            "file.row_count",
            *[
                F.col("file")[bound][key].alias(f"{bound}_{key}")
                for bound in ("first", "last")
                for key in NOTE_KEYS
            ],
        )
    )
