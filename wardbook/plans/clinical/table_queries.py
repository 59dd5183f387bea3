"""Clinical queries over the relational tables.

Labels and codes are matched exactly: case and whitespace are significant, and null never matches.
Existence checks are semi joins against deduplicated keys, so even an admission with a third of all
notes contributes a single row to the join. On a store indexed by `index_tables`, lookups read one
id range and joins read bucketed copies; any other source returns the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.text import contains_usual_spelling
from wardbook.model import ADMISSIONS, PATIENTS
from wardbook.operators.codes import TITLE_COLUMNS, with_titles
from wardbook.operators.counting import sum_per_patient
from wardbook.operators.join_keys import found_keys
from wardbook.plans.clinical.join_indexes import find_admissions_with_note, child_counts
from wardbook.plans.clinical.shared import (
    IDENTITY_COLUMNS,
    format_roster,
    count_notes_per_admission,
    semi_join,
    is_valid_discharge_summary,
    report_admission_notes,
    read_patient_rows,
    preview_notes,
    report_stays_within_unit,
    transfer_columns,
)
from wardbook.sources.datasets import Datasets, Source


def patient_roster(spark: SparkSession, source: Source) -> DataFrame:
    """List all patients ordered by id, with birth date and gender."""
    roster = format_roster(Datasets(spark, source)["patients"])
    return roster.select("patient_id", "date_of_birth", "gender")


def patient_admissions(
    spark: SparkSession, source: Source, subject_id: int = 10006
) -> DataFrame:
    """Look up one patient's admissions, ordered by admission time with nulls last."""
    admissions = read_patient_rows(Datasets(spark, source), "admissions", subject_id)
    return admissions.orderBy(F.asc_nulls_last("admittime"))


def admissions_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Count the admissions per patient, highest count first. Patients with none are omitted."""
    return (
        Datasets(spark, source)["admissions"]
        .groupBy(F.col("subject_id").alias("patient_id"))
        .agg(F.count("*").alias("number_of_admissions"))
        .orderBy(F.desc("number_of_admissions"), "patient_id")
    )


def discharged_to(
    spark: SparkSession, source: Source, location: str = "HOME"
) -> DataFrame:
    """Find the patients with at least one discharge to the given location."""
    data = Datasets(spark, source)
    admissions = data.tallied("admissions", "subject_id", "discharge_location")
    discharges = admissions.filter(F.col("discharge_location") == location)
    return format_roster(semi_join(_read_patients(data), discharges, "subject_id"))


def insured_by(
    spark: SparkSession, source: Source, insurance: str = "Private"
) -> DataFrame:
    """Return one row of patient details per admission with the given insurance."""
    data = Datasets(spark, source)
    admissions = data["admissions"].filter(F.col("insurance") == insurance)
    return admissions.join(_read_patients(data), "subject_id").select(
        *IDENTITY_COLUMNS, "insurance"
    )


def icu_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Find the ICU stays whose first and last care units differ and are both non-null."""
    data = Datasets(spark, source)
    transfers = _read_icu_stays(data).filter(
        F.col("first_careunit") != F.col("last_careunit")
    )
    return transfers.join(_read_patients(data), "subject_id").select(
        *transfer_columns()
    )


def repeat_icu_patients(
    spark: SparkSession, source: Source, more_than: int = 1
) -> DataFrame:
    """Find the patients whose ICU stay count, by the stay's `subject_id`, exceeds `more_than`."""
    data = Datasets(spark, source)
    stay_counts = (
        _read_icu_stays(data)
        .groupBy("subject_id")
        .agg(F.count("*").alias("icu_stay_count"))
    )
    repeat_patients = stay_counts.filter(F.col("icu_stay_count") > more_than)
    return (
        _read_patients(data)
        .join(repeat_patients, "subject_id")
        .select(*IDENTITY_COLUMNS, "icu_stay_count")
    )


def stays_within_unit(
    spark: SparkSession, source: Source, unit: str = "MICU"
) -> DataFrame:
    """List the ICU stays that began and ended in a given care unit, with the patient's details."""
    data = Datasets(spark, source)
    return report_stays_within_unit(
        _read_icu_stays(data).join(_read_patients(data), "subject_id"), unit
    )


def admission_notes(
    spark: SparkSession, source: Source, hadm_id: int = 104697
) -> DataFrame:
    """Look up all notes of one admission. The result is empty if the admission does not exist."""
    data = Datasets(spark, source)
    admission = data.keyed("admissions", "hadm_id").filter(F.col("hadm_id") == hadm_id)
    return report_admission_notes(data, "noteevents", hadm_id).filter(
        admission.exists()
    )


def notes_in_category(
    spark: SparkSession,
    source: Source,
    category: str = "Discharge summary",
    limit: int | None = 10,
) -> DataFrame:
    """Return up to `limit` arbitrary notes in a category, or all of them if `limit` is None."""
    return preview_notes(Datasets(spark, source)["noteevents"], category, limit)


def notes_per_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Count the notes per admission, highest count first. Admissions with none are omitted."""
    return count_notes_per_admission(Datasets(spark, source)["noteevents"])


def patient_diagnoses(
    spark: SparkSession, source: Source, subject_id: int = 10006
) -> DataFrame:
    """Look up one patient's diagnoses with their titles, excluding null and unknown codes."""
    data = Datasets(spark, source)
    diagnoses = read_patient_rows(data, "diagnoses_icd", subject_id)
    diagnoses_with_titles = with_titles(diagnoses, data["d_icd_diagnoses"], "inner")
    return diagnoses_with_titles.select("subject_id", "icd9_code", *TITLE_COLUMNS)


def top_diagnoses(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the `k` most frequent diagnoses, breaking ties by ascending code.

    Codes missing from the dictionary are ranked as one group with null titles. Null codes do not
    add to its count.
    """
    data = Datasets(spark, source)
    code_counts = (
        data["diagnoses_icd"]
        .groupBy("icd9_code")
        .agg(F.count("icd9_code").alias("uses"))
    )
    code_titles = data["d_icd_diagnoses"].select(
        F.col("icd9_code").alias("entry"), *TITLE_COLUMNS
    )
    return (
        code_counts.join(code_titles, F.col("icd9_code") == F.col("entry"), "left")
        .groupBy("entry", *TITLE_COLUMNS)
        .agg(F.sum("uses").alias("diagnosis_count"))
        .orderBy(F.desc("diagnosis_count"), F.asc_nulls_last("entry"))
        .select("diagnosis_count", *TITLE_COLUMNS)
        .limit(k)
    )


def icu_admissions_with_code(
    spark: SparkSession, source: Source, code: str = "401.9"
) -> DataFrame:
    """Find the admissions that have both an ICU stay and a given diagnosis code."""
    data = Datasets(spark, source)
    diagnoses = data.tallied("diagnoses_icd", "hadm_id", "icd9_code").filter(
        F.col("icd9_code") == code
    )
    admissions_with_code = semi_join(
        data.keyed("admissions", "hadm_id"), diagnoses, "hadm_id"
    )
    icu_admissions = semi_join(
        admissions_with_code, data.tallied("icustays", "hadm_id"), "hadm_id"
    )
    return icu_admissions.selectExpr(*ADMISSIONS.columns)


def patients_without_icu(spark: SparkSession, source: Source) -> DataFrame:
    """Find the patients whose `subject_id` does not appear in any ICU stay."""
    data = Datasets(spark, source)
    icu_patient_ids = _read_icu_stays(data).select("subject_id").distinct()
    return (
        _read_patients(data)
        .join(icu_patient_ids, "subject_id", "left_anti")
        .select(*PATIENTS.columns)
    )


def admissions_with_note(
    spark: SparkSession, source: Source, category: str = "Radiology"
) -> DataFrame:
    """Find the admissions that have a note of a given category, with the patient's gender."""
    data = Datasets(spark, source)
    admissions = find_admissions_with_note(data, F.col("category") == category)
    return admissions.join(_read_patients(data), "subject_id").select(
        "subject_id", "gender", "hadm_id"
    )


def patients_with_keyword(
    spark: SparkSession,
    source: Source,
    category: str = "Radiology",
    word: str = "chest",
) -> DataFrame:
    """Find the patients with a note in the given category that contains a keyword.

    The keyword is matched as a substring in its lowercase, capitalized or uppercase form.
    """
    data = Datasets(spark, source)
    is_match = (F.col("category") == category) & contains_usual_spelling(
        F.col("text"), word
    )
    admission_ids = found_keys(data["noteevents"].filter(is_match), "hadm_id")
    admissions = data.keyed("admissions", "hadm_id").join(
        admission_ids, "hadm_id", "left_semi"
    )
    patients = _read_patients(data).join(
        found_keys(admissions, "subject_id"), "subject_id", "left_semi"
    )
    return patients.selectExpr(*PATIENTS.columns)


def valid_discharge_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Find the admissions with a discharge summary that is not flagged as an error."""
    data = Datasets(spark, source)
    admissions = find_admissions_with_note(data, is_valid_discharge_summary())
    return admissions.join(_read_patients(data), "subject_id").select(
        "subject_id", "hadm_id", "dob"
    )


def admissions_with_any_note(
    spark: SparkSession,
    source: Source,
    categories: Sequence[str] = ("Radiology", "ECG"),
) -> DataFrame:
    """Find the admissions of known patients that have a note in any of the given categories."""
    data = Datasets(spark, source)
    admissions = find_admissions_with_note(data, F.col("category").isin(*categories))
    return admissions.join(_read_patients(data), "subject_id", "left_semi")


def patient_summary(
    spark: SparkSession, source: Source, subject_id: int | None = None
) -> DataFrame:
    """Count the admissions, ICU stays and diagnoses per patient, optionally for one patient.

    `total_diagnoses` preserves this report's established semantics: a diagnosis with a sequence
    number counts once per ICU stay of its admission, or once if there are no stays. For the plain
    diagnosis count, see `doc_patient_summary` and `reconcile_nesting`.
    """
    data = Datasets(spark, source)
    totals = {
        "total_admissions": F.lit(1),
        "total_icu_stays": F.col("icustays"),
        "total_diagnoses": F.col("diagnoses") * F.greatest("icustays", F.lit(1)),
    }
    patients = (
        _read_patients(data)
        if subject_id is None
        else read_patient_rows(data, "patients", subject_id)
    )
    return sum_per_patient(
        patients.select(*IDENTITY_COLUMNS), child_counts(data, subject_id), totals
    )


def _read_patients(data: Datasets) -> DataFrame:
    return data.keyed("patients", "subject_id")


def _read_icu_stays(data: Datasets) -> DataFrame:
    return data.keyed("icustays", "subject_id")
