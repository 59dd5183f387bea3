"""Per-patient counts of admissions, ICU stays and diagnoses, from tables or nested documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.nested import length, flattened_size

# One narrow field per nested array. Counting the elements does not require reading the others.
COUNTED_PATHS = ("admissions.icustays.icustay_id", "admissions.diagnoses_icd.seq_num")


def embedded_counts(
    admissions_col: str, icustays_col: str, diagnoses_col: str
) -> list[Column]:
    """Return element counts for each level of a patient document, aliased to the given names."""
    return [
        length("admissions").alias(admissions_col),
        flattened_size("admissions.icustays").alias(icustays_col),
        flattened_size("admissions.diagnoses_icd").alias(diagnoses_col),
    ]


def count_children_per_admission(
    admissions: DataFrame,
    icustays: DataFrame,
    diagnoses: DataFrame,
    *,
    few: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return each admission's `subject_id` with its `icustays` and `diagnoses` counts.

    With `few`, child rows are filtered to the given admissions by a semi join before aggregation.
    If `weight` is given, that column is summed instead of counting each child row once.
    """
    result = admissions.select("hadm_id", "subject_id")
    for name, children in (("icustays", icustays), ("diagnoses", diagnoses)):
        if few:
            children = children.join(
                admissions.select("hadm_id"), "hadm_id", "left_semi"
            )
        counts = children.groupBy("hadm_id").agg(F.sum(weight or F.lit(1)).alias(name))
        result = result.join(counts, "hadm_id", "left")
    return result.fillna(0, ["icustays", "diagnoses"])


def sum_per_patient(
    patients: DataFrame, per_admission: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each metric over a patient's admissions, or 0 if there are none."""
    sums = per_admission.groupBy("subject_id").agg(
        *[F.sum(value).alias(name) for name, value in metrics.items()]
    )
    return patients.join(sums, "subject_id", "left").fillna(0, list(metrics))
