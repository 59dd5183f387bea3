"""Clinical queries over the document collections.

These follow document database semantics where they differ from SQL: null compares as an ordinary
value and sorts first, notes are matched on their own ids, and diagnosis titles come from the
embedded copies. Each query declares the nested fields it needs, and only those are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.json_text import to_json_text
from wardbook.functions.nested import length, flattened_size
from wardbook.functions.text import contains_in_any_case
from wardbook.model import ADMISSION, PATIENT
from wardbook.operators.codes import TITLE_COLUMNS
from wardbook.operators.counting import COUNTED_PATHS, embedded_counts
from wardbook.operators.join_keys import found_keys
from wardbook.plans.clinical.shared import (
    CARE_UNIT_COLUMNS,
    IDENTITY_COLUMNS,
    format_roster,
    count_notes_per_admission,
    is_valid_discharge_summary,
    report_admission_notes,
    read_patient_rows,
    preview_notes,
    report_stays_within_unit,
    transfer_columns,
)
from wardbook.sources.datasets import Datasets, Source

_CODE_AND_TITLES = ("icd9_code", *TITLE_COLUMNS)


def doc_patient_roster(spark: SparkSession, source: Source) -> DataFrame:
    """List all patient documents by id, with birth date and gender."""
    roster = format_roster(
        Datasets(spark, source).fields("patient_docs", *IDENTITY_COLUMNS)
    )
    return roster.select("patient_id", "date_of_birth", "gender")


def doc_patient_admissions(
    spark: SparkSession, source: Source, subject_id: int = 10006
) -> DataFrame:
    """Look up one patient's admissions with their stays and diagnoses, ordered by `admittime`."""
    document = read_patient_rows(Datasets(spark, source), "patient_docs", subject_id)
    return document.select(F.inline("admissions")).orderBy(
        F.asc_nulls_first("admittime")
    )


def doc_admissions_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Count admissions per patient document in descending order, omitting patients with none."""
    return (
        Datasets(spark, source)
        .fields("patient_docs", "subject_id", "admissions.hadm_id")
        .select("subject_id", length("admissions"))
        .toDF("patient_id", "number_of_admissions")
        .filter(F.col("number_of_admissions") > 0)
        .orderBy(F.desc("number_of_admissions"), "patient_id")
    )


def doc_discharged_to(
    spark: SparkSession, source: Source, location: str = "HOME"
) -> DataFrame:
    """Find the patient documents with an admission discharged to the given location."""
    path = "admissions.discharge_location"
    documents = Datasets(spark, source).fields("patient_docs", *IDENTITY_COLUMNS, path)
    return format_roster(documents.filter(F.array_contains(path, location)))


def doc_insured_by(
    spark: SparkSession, source: Source, insurance: str = "Private"
) -> DataFrame:
    """Return one row of patient details per embedded admission with the given insurance."""
    documents = Datasets(spark, source).fields(
        "patient_docs", *IDENTITY_COLUMNS, "admissions.insurance"
    )
    admissions = documents.select(*IDENTITY_COLUMNS, F.inline("admissions"))
    return admissions.filter(F.col("insurance") == insurance)


def doc_icu_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Find embedded ICU stays whose first and last care units differ, using null-safe equality."""
    stays = _explode_admission_children(
        Datasets(spark, source),
        IDENTITY_COLUMNS,
        "icustays",
        ["icustay_id", *CARE_UNIT_COLUMNS],
    )
    return (
        stays.filter(~F.equal_null(*CARE_UNIT_COLUMNS))
        .select(*transfer_columns())
        .distinct()
    )


def doc_repeat_icu_patients(
    spark: SparkSession, source: Source, more_than: int = 1
) -> DataFrame:
    """Find the patient documents with more than a given number of ICU stays."""
    return (
        Datasets(spark, source)
        .fields("patient_docs", *IDENTITY_COLUMNS, "admissions.icustays.icustay_id")
        .select(
            *IDENTITY_COLUMNS,
            flattened_size("admissions.icustays").alias("icu_stay_count"),
        )
        .filter(F.col("icu_stay_count") > more_than)
    )


def doc_stays_within_unit(
    spark: SparkSession, source: Source, unit: str = "MICU"
) -> DataFrame:
    """List the embedded ICU stays that began and ended in a given care unit."""
    return report_stays_within_unit(
        _explode_admission_children(
            Datasets(spark, source), IDENTITY_COLUMNS, "icustays", CARE_UNIT_COLUMNS
        ),
        unit,
    )


def doc_admission_notes(
    spark: SparkSession, source: Source, hadm_id: int = 104697
) -> DataFrame:
    """Look up all note documents for one admission."""
    return report_admission_notes(Datasets(spark, source), "note_docs", hadm_id)


def doc_notes_in_category(
    spark: SparkSession,
    source: Source,
    category: str = "Discharge summary",
    limit: int | None = 10,
) -> DataFrame:
    """Preview up to `limit` arbitrary note documents in a category, or all if `limit` is None."""
    return preview_notes(Datasets(spark, source)["note_docs"], category, limit)


def doc_notes_per_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Count note documents per admission, in descending order of count."""
    return count_notes_per_admission(Datasets(spark, source)["note_docs"])


def doc_patient_diagnoses(
    spark: SparkSession, source: Source, subject_id: int = 10006
) -> DataFrame:
    """Look up all of one patient's embedded diagnoses, with their denormalized titles."""
    datasets = Datasets(spark, source)
    return _explode_admission_children(
        datasets, ["subject_id"], "diagnoses_icd", _CODE_AND_TITLES, subject_id
    )


def doc_top_diagnoses(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Rank the `k` most frequent combinations of code and titles in the patient documents."""
    return (
        _explode_admission_children(
            Datasets(spark, source), [], "diagnoses_icd", _CODE_AND_TITLES
        )
        .groupBy(*_CODE_AND_TITLES)
        .agg(F.count("*").alias("diagnosis_count"))
        .orderBy(F.desc("diagnosis_count"), *map(F.asc_nulls_last, _CODE_AND_TITLES))
        .select("diagnosis_count", *TITLE_COLUMNS)
        .limit(k)
    )


def doc_icu_admissions_with_code(
    spark: SparkSession, source: Source, code: str = "401.9"
) -> DataFrame:
    """Find embedded admissions with an ICU stay and a given diagnosis code.

    Each row includes the first stay and the first diagnosis with that code. Matches are
    deduplicated by `hadm_id`, keeping the first one in the document with the lowest `subject_id`.
    """
    admissions = (
        Datasets(spark, source)["patient_docs"]
        .select("subject_id", F.posexplode("admissions").alias("position", "admission"))
        .select("subject_id", "position", "admission.*")
    )
    code_position = F.array_position("diagnoses_icd.icd9_code", code).cast("int")
    matched_admission = F.struct(
        *ADMISSION.columns,
        F.get("icustays", 0).alias("icustays"),
        F.get("diagnoses_icd", code_position - 1).alias("diagnoses_icd"),
    )
    return (
        admissions.filter((F.array_size("icustays") > 0) & (code_position > 0))
        .groupBy("hadm_id")
        .agg(
            F.min_by(matched_admission, F.struct("subject_id", "position")).alias(
                "first"
            )
        )
        .select("first.*")
    )


def doc_patients_without_icu(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    """Return full patient documents with no ICU stay, keeping the lowest ids if `limit` is set."""
    documents = Datasets(spark, source)["patient_docs"]
    matching = documents.filter(flattened_size("admissions.icustays") == 0)
    return _format_documents(
        matching if limit is None else matching.orderBy("subject_id").limit(limit)
    )


def doc_admissions_with_note(
    spark: SparkSession, source: Source, category: str = "Radiology"
) -> DataFrame:
    """Find patient-admission pairs with a note in a category, including the patient's gender."""
    pairs = _join_note_pairs_to_patients(
        Datasets(spark, source), F.col("category") == category
    )
    return pairs.select("subject_id", "gender", "hadm_id")


def doc_patients_with_keyword(
    spark: SparkSession,
    source: Source,
    category: str = "Radiology",
    word: str = "chest",
) -> DataFrame:
    """Return full documents of patients with a `category` note containing `word`, ignoring case."""
    datasets = Datasets(spark, source)
    note_condition = (F.col("category") == category) & contains_in_any_case(
        F.col("text"), word
    )
    patient_ids = found_keys(datasets["note_docs"].filter(note_condition), "subject_id")
    return _format_documents(
        datasets["patient_docs"].join(patient_ids, "subject_id", "left_semi")
    )


def doc_valid_discharge_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Find patient-admission pairs with a discharge summary not marked as an error."""
    pairs = _join_note_pairs_to_patients(
        Datasets(spark, source), is_valid_discharge_summary()
    )
    return pairs.select("subject_id", "hadm_id", "dob")


def doc_admissions_with_any_note(
    spark: SparkSession,
    source: Source,
    categories: Sequence[str] = ("Radiology", "ECG"),
) -> DataFrame:
    """Find patient-admission pairs with a note in any of `categories`, including orphaned notes."""
    notes = Datasets(spark, source)["note_docs"].filter(
        F.col("category").isin(*categories)
    )
    return notes.select("subject_id", "hadm_id").distinct()


def doc_patient_summary(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Count embedded admissions, ICU stays and diagnoses per patient, or for one `subject_id`."""
    datasets = Datasets(spark, source)
    documents = read_patient_rows(
        datasets, "patient_docs", subject_id, *IDENTITY_COLUMNS, *COUNTED_PATHS
    )
    totals = embedded_counts("total_admissions", "total_icu_stays", "total_diagnoses")
    return documents.select(*IDENTITY_COLUMNS, *totals)


def _explode_admission_children(
    datasets: Datasets,
    patient_fields: Sequence[str],
    child_array: str,
    child_fields: Sequence[str],
    subject_id: int | None = None,
) -> DataFrame:
    """Explode admissions into one row per ICU stay or diagnosis, including `patient_fields`."""
    paths = [f"admissions.{child_array}.{name}" for name in child_fields]
    return (
        read_patient_rows(datasets, "patient_docs", subject_id, *patient_fields, *paths)
        .select(*patient_fields, F.inline("admissions"))
        .select(*patient_fields, F.inline(child_array))
    )


def _format_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        *PATIENT.columns, to_json_text("admissions").alias("admissions")
    )


def _join_note_pairs_to_patients(
    datasets: Datasets, note_condition: Column
) -> DataFrame:
    pairs = found_keys(
        datasets["note_docs"].filter(note_condition), "subject_id", "hadm_id"
    )
    return pairs.join(datasets.fields("patient_docs", *IDENTITY_COLUMNS), "subject_id")
