"""Generate any number of synthetic patient documents for load testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.times import timestamp_literal

FIRST_ID = 1_000_000

# Categorical values, sampled uniformly.
GENDERS = ("M", "F")
INSURANCES = ("Private", "Medicare", "Medicaid")
DISCHARGE_LOCATIONS = ("HOME", "REHAB", "SNF")
CARE_UNITS = ("MICU", "SICU", "CCU")
CODES = ("401.9", "250.00", "414.01")
NOTE_CATEGORIES = ("Radiology", "Discharge summary")
NOTE_TEXTS = (
    "Resting comfortably.",
    "Review in two weeks.",
    "Chest film shows a faint shadow.",
)

# Timestamps have minute precision and range from 1920 through 2010.
_START_DATE = date(1920, 1, 1)
_DATE_RANGE_MINUTES = (date(2011, 1, 1) - _START_DATE).days * 24 * 60


class _SeededSampler:
    """A deterministic sampler that hashes the seed, record and field, so reruns are reproducible."""

    def __init__(self, *seed_columns: Column):
        self._identity = seed_columns

    def within(self, index: Column) -> _SeededSampler:
        return _SeededSampler(*self._identity, index)

    def below(self, field: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(field), *self._identity), F.lit(upper_bound)
        ).cast("int")

    def choice(self, field: str, values: Sequence[str]) -> Column:
        return F.get(F.lit(list(values)), self.below(field, len(values))).alias(field)

    def time(self, field: str) -> Column:
        offset = F.make_dt_interval(mins=self.below(field, _DATE_RANGE_MINUTES))
        return (timestamp_literal(_START_DATE.isoformat()) + offset).alias(field)


def generate_synthetic_patients(
    spark: SparkSession,
    count: int,
    seed: int = 1,
    *,
    simple_share: float = 0.5,
    admissions: int = 2,
    icustays: int = 1,
    diagnoses: int = 3,
    notes: int = 3,
) -> DataFrame:
    """Return `count` patient documents in the short form, with globally unique IDs.

    A `simple` patient has one admission with three empty arrays. A `complex` patient has the given
    number of admissions, each with the given numbers of ICU stays, diagnoses and notes.
    """
    patient_sampler = _SeededSampler(F.lit(seed).cast("long"), F.col("id"))
    is_simple = patient_sampler.below("_mode", 1_000_000) < simple_share * 1_000_000

    def build_array(
        build_element: Callable[[Column], Column], simple_size: int, complex_size: int
    ) -> Column:
        size = F.when(is_simple, simple_size).otherwise(complex_size)
        return F.transform(
            F.array_repeat(F.lit(0), size), lambda _, index: build_element(index)
        )

    def build_admission(index: Column) -> Column:
        sampler = patient_sampler.within(index)
        admission_seq = F.col("id") * max(admissions, 1) + index

        def build_icu_stay(index: Column) -> Column:
            return F.struct(
                (FIRST_ID + admission_seq * icustays + index).alias("icustay_id"),
                sampler.within(index).choice("first_careunit", CARE_UNITS),
                sampler.within(index).choice("last_careunit", CARE_UNITS),
            )

        def build_diagnosis(index: Column) -> Column:
            return F.struct(
                sampler.within(index).choice("icd9_code", CODES),
                F.lit("Trial diagnosis").alias("short_title"),
                F.lit("Diagnosis invented for a load trial").alias("long_title"),
            )

        def build_note(index: Column) -> Column:
            return F.struct(
                sampler.within(index).choice("category", NOTE_CATEGORIES),
                sampler.within(index).choice("text", NOTE_TEXTS),
            )

        return F.struct(
            (FIRST_ID + admission_seq).alias("hadm_id"),
            sampler.time("admittime"),
            sampler.time("dischtime"),
            sampler.choice("insurance", INSURANCES),
            sampler.choice("discharge_location", DISCHARGE_LOCATIONS),
            build_array(build_icu_stay, 0, icustays).alias("icustays"),
            build_array(build_diagnosis, 0, diagnoses).alias("diagnoses_icd"),
            build_array(build_note, 0, notes).alias("notes"),
        )

    return spark.range(count).select(
        (FIRST_ID + F.col("id")).alias("subject_id"),
        patient_sampler.choice("gender", GENDERS),
        patient_sampler.time("dob"),
        F.when(is_simple, "simple").otherwise("complex").alias("_mode"),
        build_array(build_admission, 1, admissions).alias("admissions"),
    )
