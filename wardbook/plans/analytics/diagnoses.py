"""Outcomes, patient counts and frequent itemsets for diagnosis codes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.times import MICROS_PER_DAY, micros_between
from wardbook.operators.codes import with_titles
from wardbook.operators.figures import sum_or_zero
from wardbook.operators.medians import exact_medians
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source


def primary_diagnosis_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report admissions, deaths, median length of stay and ICU usage per primary diagnosis.

    An admission's primary diagnosis is its first row with a non-null code and sequence number 1.
    The median is exact and excludes stays of null or negative length.
    """
    datasets = Datasets(spark, source)
    primary_codes = (
        _get_coded_diagnoses(datasets)
        .filter(F.col("seq_num") == 1)
        .groupBy("hadm_id")
        .agg(F.min_by("icd9_code", "row_id").alias("icd9_code"))
    )
    icu_usage = (
        datasets["icustays"]
        .groupBy("hadm_id")
        .agg(F.count("*").alias("icu_stays"), F.sum("los").alias("icu_days"))
    )
    stay_micros = micros_between(F.col("admittime"), F.col("dischtime")).alias(
        "stay_micros"
    )
    admissions = materialize(
        datasets["admissions"]
        .select("hadm_id", "hospital_expire_flag", stay_micros)
        .join(primary_codes, "hadm_id")
        .join(icu_usage, "hadm_id", "left")
        .drop("hadm_id"),
        "main-diagnoses",
    )
    totals = admissions.groupBy("icd9_code").agg(
        F.count("*").alias("admission_count"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("deaths"),
        sum_or_zero("icu_stays").alias("icu_stays"),
        sum_or_zero("icu_days").cast("decimal(20,4)").alias("icu_days"),
    )
    medians = exact_medians(
        admissions.filter(F.col("stay_micros") >= 0), "icd9_code", "stay_micros"
    )
    return with_titles(
        totals.join(medians, "icd9_code", "left"), datasets["d_icd_diagnoses"]
    ).select(
        "icd9_code",
        "short_title",
        "admission_count",
        "deaths",
        (F.col("median") / MICROS_PER_DAY).alias("median_days"),
        "icu_stays",
        "icu_days",
    )


def approx_patients_per_code(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct patients for each diagnosis code.

    A theta sketch retains the 4,096 lowest patient hashes per code. The count is exact up to that
    size, accurate to a few percent above it, and unaffected by duplicates or row order.
    """
    return (
        _get_coded_diagnoses(Datasets(spark, source))
        .groupBy("icd9_code")
        .agg(
            F.count("*").alias("diagnosis_count"),
            F.theta_sketch_estimate(F.theta_sketch_agg("subject_id")).alias(
                "approx_patients"
            ),
        )
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source: Source,
    min_admissions: int = 5,
    min_support: float = 0.005,
) -> DataFrame:
    """Find frequent itemsets, of any size, of diagnosis codes that co-occur in an admission.

    An itemset is frequent if it appears in at least `min_admissions` admissions and in at least a
    `min_support` fraction of the admissions that have any code.
    """
    codes = (
        _get_coded_diagnoses(Datasets(spark, source))
        .select("hadm_id", "icd9_code")
        .distinct()
    )
    codes = materialize(codes, "admission-codes")
    num_admissions = codes.select("hadm_id").distinct().count()
    min_count = max(
        min_admissions, math.ceil(Fraction(str(min_support)) * num_admissions), 1
    )

    # Frequent itemsets contain only frequent codes, and `min_count` limits how many of those exist.
    # Filtering out infrequent codes therefore also bounds the size of each admission's basket.
    frequent_codes = (
        codes.groupBy("icd9_code").count().filter(F.col("count") >= min_count)
    )
    frequent_codes = materialize(frequent_codes, "frequent-codes")
    baskets = materialize(
        codes.join(frequent_codes, "icd9_code", "left_semi")
        .groupBy("hadm_id")
        .agg(F.collect_list("icd9_code").alias("items")),
        "baskets",
    )
    # FP-growth converts the fraction back to a count; subtracting 0.5 avoids a rounding error.
    basket_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=basket_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        F.sort_array("items").alias("codes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("admission_count"),
        (F.col("freq") / num_admissions).alias("support"),
    )


def _get_coded_diagnoses(datasets: Datasets) -> DataFrame:
    return datasets["diagnoses_icd"].filter(F.col("icd9_code").isNotNull())
