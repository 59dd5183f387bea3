"""Export a cohort's records for a study, with pseudonymized IDs and relative dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.frames import union_tables
from wardbook.session import materialize, run_concurrently
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import open_target

# Higher ages are rare enough to re-identify a patient.
MAX_REPORTED_AGE = 90

_COLUMNS = (
    *("table_name", "patient_key", "admission_key", "stay_key", "gender", "age"),
    *("start_day", "end_day", "seq_num", "icd9_code"),
)


def export_study_extract(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    code: str = "4019",
    secret: str = "study1",
) -> DataFrame:
    """Export all patients ever diagnosed with `code` as four linked tables named `study_<table>`.

    IDs are replaced with SHA-256 digests of `secret:column:id`. Anyone who knows the secret can
    brute-force the IDs, so each real study needs its own long, random secret. Timestamps become
    calendar-day offsets from the patient's first admission, and the birth date becomes the age in
    that year, capped at 90. Stays and diagnoses are linked to patients through their `hadm_id`.
    Returns the rows written to all four tables.
    """
    data = Datasets(spark, source)

    def pseudonymize(column: str, alias: str) -> Column:
        return F.sha2(F.concat(F.lit(f"{secret}:{column}:"), column), 256).alias(alias)

    def to_day_offsets(start: str, end: str) -> list[Column]:
        time_columns = {"start_day": start, "end_day": end}
        return [
            F.datediff(F.col(column).cast("date"), "day_0").alias(alias)
            for alias, column in time_columns.items()
        ]

    cohort = materialize(_select_cohort(data, code), "cohort")
    admissions = data["admissions"].join(cohort, "subject_id")
    admission_lookup = materialize(
        admissions.select("hadm_id", *cohort.columns).distinct(), "owners"
    )
    stays, diagnoses = (
        data[name].drop("subject_id").join(admission_lookup, "hadm_id")
        for name in ("icustays", "diagnoses_icd")
    )

    keys = [
        pseudonymize("subject_id", "patient_key"),
        pseudonymize("hadm_id", "admission_key"),
    ]
    uncapped_age = F.year("day_0") - F.year("dob")
    age = (
        F.when(uncapped_age > MAX_REPORTED_AGE, MAX_REPORTED_AGE)
        .otherwise(uncapped_age)
        .alias("age")
    )
    tables = {
        "patients": data["patients"]
        .join(cohort, "subject_id")
        .select(keys[0], "gender", age),
        "admissions": admissions.select(
            *keys, *to_day_offsets("admittime", "dischtime")
        ),
        "icustays": stays.select(
            *keys,
            pseudonymize("icustay_id", "stay_key"),
            *to_day_offsets("intime", "outtime"),
        ),
        "diagnoses_icd": diagnoses.select(*keys, "seq_num", "icd9_code"),
    }

    def write_table(name: str) -> None:
        # Sort the rows, since their stored order would leak the order of the original IDs.
        store.replace(
            f"study_{name}", tables[name].sortWithinPartitions(*tables[name].columns)
        )

    with open_target(spark, target) as store:
        run_concurrently(spark, [partial(write_table, name) for name in tables])
    return union_tables({name: store[f"study_{name}"] for name in tables}).select(
        *_COLUMNS
    )


def _select_cohort(data: Datasets, code: str) -> DataFrame:
    """Return known patients ever diagnosed with `code`, with first admission date as `day_0`."""
    diagnosis_counts = (
        data["diagnoses_icd"]
        .filter(F.col("icd9_code") == code)
        .groupBy("hadm_id")
        .count()
    )
    return (
        data["admissions"]
        .join(diagnosis_counts, "hadm_id", "left")
        .groupBy("subject_id")
        .agg(
            F.min("admittime").cast("date").alias("day_0"),
            F.count("count").alias("coded"),
        )
        .filter(F.col("coded") > 0)
        .join(data["patients"], "subject_id", "left_semi")
        .drop("coded")
    )
