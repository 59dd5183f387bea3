"""Helpers shared by the clinical queries over tables and over documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.sources.datasets import Datasets

IDENTITY_COLUMNS = ("subject_id", "gender", "dob")
CARE_UNIT_COLUMNS = ("first_careunit", "last_careunit")


def read_patient_rows(
    data: Datasets, name: str, subject_id: int | None, *paths: str
) -> DataFrame:
    """Read one patient's rows, or all rows if `subject_id` is None, projecting any given `paths`."""
    if subject_id is not None:
        return data.lookup(name, "subject_id", [subject_id], *paths)
    return data.fields(name, *paths) if paths else data[name]


def semi_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in `right_df`, deduplicating its keys first to reduce skew."""
    return rows.join(right_df.select(key).distinct(), key, "left_semi")


def format_roster(patients: DataFrame) -> DataFrame:
    """Select and rename the roster columns, ordered by patient id."""
    renamed = patients.select(*IDENTITY_COLUMNS).toDF(
        "patient_id", "gender", "date_of_birth"
    )
    return renamed.orderBy("patient_id")


def transfer_columns() -> list[Column | str]:
    """Return the output columns of the ICU transfer report."""
    return [
        *IDENTITY_COLUMNS,
        "icustay_id",
        F.col("first_careunit").alias("transfer_from"),
        F.col("last_careunit").alias("transfer_to"),
    ]


def report_stays_within_unit(stays: DataFrame, unit: str) -> DataFrame:
    """Return the stays that began and ended in the given care unit."""
    is_within_unit = (F.col("first_careunit") == unit) & (
        F.col("last_careunit") == unit
    )
    return stays.filter(is_within_unit).select(*IDENTITY_COLUMNS, *CARE_UNIT_COLUMNS)


def report_admission_notes(data: Datasets, name: str, hadm_id: int) -> DataFrame:
    """Return the notes with the given admission id."""
    matching_notes = data.lookup(name, "hadm_id", [hadm_id])
    return matching_notes.select(
        "hadm_id", "subject_id", "category", "description", "text"
    )


def preview_notes(notes: DataFrame, category: str, limit: int | None) -> DataFrame:
    """Return the notes in a category. With a limit, the scan stops once enough rows are found."""
    matching_notes = notes.filter(F.col("category") == category).select(
        "chartdate", "storetime", "category", "description", "text"
    )
    return matching_notes if limit is None else matching_notes.limit(limit)


def count_notes_per_admission(notes: DataFrame) -> DataFrame:
    """Count the notes per admission id, highest count first."""
    return (
        notes.filter(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count("*").alias("note_count"))
        .orderBy(F.desc("note_count"), "hadm_id")
    )


def is_valid_discharge_summary() -> Column:
    """Match discharge summaries whose `iserror` flag is not 1. The flag is null for most notes."""
    return (F.col("category") == "Discharge summary") & ~F.col("iserror").eqNullSafe(1)
