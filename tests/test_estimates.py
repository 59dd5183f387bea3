"""Tests for approximate and randomized results, checked within a stated error tolerance."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from tests import by_hand
from tests.support import assert_same_rows, collect_rows
from wardbook.plans.analytics.diagnoses import approx_patients_per_code
from wardbook.plans.analytics.icu import approx_icu_los_quantiles
from wardbook.plans.loading.trials import generate_patient_documents
from wardbook.sources import synthetic


@pytest.fixture(params=["awkward", "large_sample", "empty"])
def records(request):
    return request.getfixturevalue(request.param)


def test_approx_patients_per_code_is_within_tolerance(spark, records):
    diagnoses_by_code = by_hand.group_rows(records["diagnoses_icd"], "icd9_code")
    estimates = collect_rows(approx_patients_per_code(spark, records.path))
    assert {row["icd9_code"] for row in estimates} == diagnoses_by_code.keys() - {None}
    for estimate in estimates:
        rows = diagnoses_by_code[estimate["icd9_code"]]
        patient_count = len({row["subject_id"] for row in rows})
        assert estimate["diagnosis_count"] == len(rows)
        assert abs(estimate["approx_patients"] - patient_count) <= 0.1 * patient_count


def test_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    def compute_estimates(diagnoses_df):
        result_df = approx_patients_per_code(spark, {"diagnoses_icd": diagnoses_df})
        return collect_rows(result_df.drop("diagnosis_count"))

    columns = ("id AS subject_id", "string(int(log2(id + 1))) AS icd9_code")
    unique_df = spark.range(100_000, numPartitions=1).selectExpr(*columns)
    assert_same_rows(
        compute_estimates(unique_df.union(unique_df).repartition(5)),
        compute_estimates(unique_df),
    )


def test_quantiles_are_observed_values_within_rank_error(spark, records):
    stays_with_los = [stay for stay in records["icustays"] if stay["los"] is not None]
    stays_by_unit = by_hand.group_rows(stays_with_los, "first_careunit")
    estimates = collect_rows(approx_icu_los_quantiles(spark, records.path))
    assert {row["careunit"] for row in estimates} == stays_by_unit.keys() - {None}
    for estimate in estimates:
        los_values = sorted(stay["los"] for stay in stays_by_unit[estimate["careunit"]])
        assert estimate["stay_count"] == len(los_values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(los_values)), 1)
            assert (
                estimate[column]
                in los_values[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(los_values))
                ]
            )


def test_generated_documents_are_uniform_unique_and_deterministic(spark, large_sample):
    generated = collect_rows(generate_patient_documents(spark, large_sample.path))
    patient_count = len(large_sample["patients"])
    assert [row["subject_id"] for row in generated] == list(
        range(1_000_000, 1_000_000 + patient_count)
    )
    assert (
        collect_rows(generate_patient_documents(spark, {}, count=50)) == generated[:50]
    )
    assert (
        collect_rows(generate_patient_documents(spark, {}, count=50, seed=2))
        != generated[:50]
    )
    assert not any("null" in row["admissions"] for row in generated)

    documents = [
        row | {"admissions": json.loads(row["admissions"])} for row in generated
    ]
    shapes = {(row["mode"], *by_hand.sizes(row).values()) for row in documents}
    assert shapes == {("simple", 1, 0, 0, 0), ("complex", 2, 2, 6, 6)}

    admissions = [admission for row in documents for admission in row["admissions"]]
    stays, diagnoses, notes = (
        [child for admission in admissions for child in admission[name]]
        for name in ("icustays", "diagnoses_icd", "notes")
    )
    assert len({row["hadm_id"] for row in admissions}) == len(admissions)
    assert len({row["icustay_id"] for row in stays}) == len(stays)
    for rows, field, values in (
        (documents, "mode", ("simple", "complex")),
        (documents, "gender", synthetic.GENDERS),
        (admissions, "insurance", synthetic.INSURANCES),
        (admissions, "discharge_location", synthetic.DISCHARGE_LOCATIONS),
        (stays, "first_careunit", synthetic.CARE_UNITS),
        (stays, "last_careunit", synthetic.CARE_UNITS),
        (diagnoses, "icd9_code", synthetic.CODES),
        (notes, "category", synthetic.NOTE_CATEGORIES),
    ):
        value_counts = Counter(row[field] for row in rows)
        assert value_counts.keys() == set(values)
        assert all(
            abs(n - len(rows) / len(values)) <= 3 * len(rows) ** 0.5
            for n in value_counts.values()
        )

    timestamps = [row["dob"] for row in documents]
    timestamps += [
        datetime.strptime(row["admittime"], "%Y-%m-%dT%H:%M:%S") for row in admissions
    ]
    assert {ts.year for ts in timestamps} == set(range(1920, 2011))
    assert {ts.second for ts in timestamps} == {0}
