"""ICU length-of-stay and occupancy reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.times import (
    MICROS_PER_DAY,
    add_days,
    days_between,
    micros_between,
)
from wardbook.model import DAYS
from wardbook.sources.datasets import Datasets, Source

# One unit in the last decimal place of `los`, which is 8.64 seconds.
_LOS_PRECISION_MICROS = MICROS_PER_DAY // 10**DAYS.scale

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def icu_stay_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each ICU length of stay from its timestamps and validate the stored `los`."""
    intime = F.col("intime")
    outtime = F.col("outtime")
    error_micros = F.abs(micros_between(outtime, F.col("implied_outtime")))
    return (
        Datasets(spark, source)["icustays"]
        .withColumn("implied_outtime", add_days(intime, F.col("los")))
        .select(
            "icustay_id",
            "los",
            days_between(intime, outtime).alias("computed_los"),
            "implied_outtime",
            (error_micros <= _LOS_PRECISION_MICROS).alias("consistent"),
        )
    )


def icu_daily_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stays and distinct patients in each care unit at every midnight.

    A stay is attributed to its first care unit. Regardless of length, it produces two delta rows:
    +1 on the first day it covers and -1 on the day after the last. Deltas are aggregated by day
    before each window function, so a window partition has at most one row per calendar day.
    """
    start_day = _next_midnight(F.col("intime"))
    end_day = _next_midnight(F.col("outtime"))
    deltas = F.array(
        F.struct(start_day.alias("day"), F.lit(1).alias("stays")),
        F.struct(end_day.alias("day"), F.lit(-1).alias("stays")),
    )
    patient_deltas = (
        Datasets(spark, source)["icustays"]
        .filter(start_day < end_day)
        .select(
            F.col("first_careunit").alias("careunit"), "subject_id", F.inline(deltas)
        )
        .groupBy("careunit", "subject_id", "day")
        .agg(F.sum("stays").alias("stays"))
    )
    open_stays = F.sum("stays").over(
        Window.partitionBy("careunit", "subject_id").orderBy("day")
    )
    is_present = open_stays > 0
    was_present = open_stays - F.col("stays") > 0
    unit_deltas = (
        patient_deltas.withColumn(
            "patients", is_present.cast("int") - was_present.cast("int")
        )
        .groupBy("careunit", "day")
        .agg(F.sum("stays").alias("stays"), F.sum("patients").alias("patients"))
    )
    unit_window = Window.partitionBy("careunit").orderBy("day")
    periods = unit_deltas.withColumns(
        {
            "last_day": F.lead("day").over(unit_window) - 1,
            "stay_count": F.sum("stays").over(unit_window),
            "patient_count": F.sum("patients").over(unit_window),
        }
    )
    return (
        periods.filter(F.col("stay_count") > 0)
        .withColumn("census_day", F.explode(F.sequence("day", "last_day")))
        .withColumn("census_date", F.date_from_unix_date("census_day"))
        .select("careunit", "census_date", "stay_count", "patient_count")
    )


def _next_midnight(timestamp: Column) -> Column:
    """Return the first midnight at or after `timestamp`, in days since the Unix epoch."""
    return F.unix_date((timestamp - F.expr("INTERVAL 1 MICROSECOND")).cast("date")) + 1


def approx_icu_los_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 length of stay for each care unit.

    Each estimate is an observed value with a relative rank error of at most `1 / accuracy`.
    """
    estimates = F.percentile_approx("los", list(_QUANTILES.values()), accuracy)
    return (
        Datasets(spark, source)["icustays"]
        .filter(F.col("first_careunit").isNotNull() & F.col("los").isNotNull())
        .groupBy(F.col("first_careunit").alias("careunit"))
        .agg(
            F.count("*").alias("stay_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
