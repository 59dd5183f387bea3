"""Survival analysis from each patient's first admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.sources.datasets import Datasets, Source


def survival_after_admission(
    spark: SparkSession, source: Source, last_date: str = "2159-12-31"
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves from each patient's first admission, by admission type.

    Follow-up ends at death (`dod`) or is censored on the study's `last_date`. Patients with no
    dated admission, or whose follow-up ends before it, are excluded. For each day on which any
    follow-up ends, returns the at-risk, death and censored counts and the survival probability.
    """
    datasets = Datasets(spark, source)
    first_admissions = (
        datasets["admissions"]
        .filter(F.col("admittime").isNotNull())
        .groupBy("subject_id")
        .agg(F.min(F.struct("admittime", "hadm_id", "admission_type")).alias("first"))
    )
    death_date = F.col("dod").cast("date")
    censor_date = F.lit(last_date).cast("date")
    follow_up = (
        datasets["patients"]
        .join(first_admissions, "subject_id")
        .select(
            "first.admission_type",
            F.datediff(
                F.least(death_date, censor_date), F.col("first.admittime").cast("date")
            ).alias("days"),
            F.coalesce(death_date <= censor_date, F.lit(False)).alias("died"),
        )
    )
    # Aggregate from patients to days first, so each admission type fits in one window partition.
    daily_counts = (
        follow_up.filter(F.col("days") >= 0)
        .groupBy("admission_type", F.col("days").alias("follow_up_days"))
        .agg(
            F.count_if("died").alias("deaths"),
            F.count_if(~F.col("died")).alias("censored"),
        )
    )
    type_window = Window.partitionBy("admission_type")
    desc_window, asc_window = (
        type_window.orderBy(direction("follow_up_days"))
        for direction in (F.desc, F.asc)
    )
    at_risk = (
        F.sum(F.col("deaths") + F.col("censored")).over(desc_window).alias("at_risk")
    )
    curves = daily_counts.select(
        "admission_type", "follow_up_days", at_risk, "deaths", "censored"
    )
    return curves.withColumn(
        "survival", F.product(F.expr("1 - deaths / at_risk")).over(asc_window)
    )
