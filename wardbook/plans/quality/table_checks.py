"""Data quality checks on stored tables: database constraints, timestamp order and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import DIAGNOSES, NOTES, TABLES, Table
from wardbook.operators.comparing import comparable
from wardbook.operators.constraints import count_orphans, count_violations
from wardbook.operators.figures import aggregate_metrics
from wardbook.operators.frames import union_by_name, union_tables
from wardbook.sources.datasets import Datasets, Source


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows separately for each of the eight foreign keys."""
    datasets = Datasets(spark, source)
    return count_orphans(TABLES.values(), datasets, datasets).withColumn(
        "ok", F.col("orphans") == 0
    )


def check_table_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violations of every not-null, length and unique constraint on the six tables."""
    datasets = Datasets(spark, source)
    violations_df = union_by_name(
        count_violations(datasets[name], table) for name, table in TABLES.items()
    )
    return violations_df.withColumn("ok", F.col("violations") == 0)


def check_time_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with inconsistent timestamps, which distort all length-of-stay reports.

    `checked` counts the rows that have the timestamps and parent row needed to evaluate the rule.
    """
    datasets = Datasets(spark, source)
    patient_dates_df = datasets["patients"].select("subject_id", "dob", "dod")
    admission_times_df = datasets["admissions"].select(
        "hadm_id", "admittime", "dischtime"
    )

    def is_before(left_col: str, right_col: str) -> Column:
        return F.col(left_col) < F.col(right_col)

    def evaluate_rules(df: DataFrame, **violation_conditions: Column) -> DataFrame:
        metrics = {
            rule: {
                "checked": F.count(is_violation),
                "violations": F.count_if(is_violation),
            }
            for rule, is_violation in violation_conditions.items()
        }
        return aggregate_metrics(df, metrics).withColumnRenamed("label", "rule")

    return union_tables(
        {
            "patients": evaluate_rules(
                patient_dates_df, died_before_birth=is_before("dod", "dob")
            ),
            "admissions": evaluate_rules(
                datasets["admissions"].join(patient_dates_df, "subject_id", "left"),
                ends_before_start=is_before("dischtime", "admittime"),
                emergency_ends_before_start=is_before("edouttime", "edregtime"),
                starts_before_birth=is_before("admittime", "dob"),
                # Compare as dates because the date of death usually has no time component.
                starts_after_death=F.col("dod").cast("date")
                < F.col("admittime").cast("date"),
            ),
            "icustays": evaluate_rules(
                datasets["icustays"].join(admission_times_df, "hadm_id", "left"),
                ends_before_start=is_before("outtime", "intime"),
                starts_before_admission=is_before("intime", "admittime"),
                ends_after_discharge=is_before("dischtime", "outtime"),
            ),
            "noteevents": evaluate_rules(
                datasets["noteevents"],
                filed_before_charted=is_before("storetime", "charttime"),
            ),
        }
    )


def records_entered_twice(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate diagnoses and notes stored under different row IDs.

    `row_id` is the only key on these two tables, so no constraint prevents duplicates, which then
    inflate every count. Returns one row per duplicate group.
    """
    datasets = Datasets(spark, source)

    def find_duplicates(table: Table) -> DataFrame:
        return (
            datasets[table.name]
            .groupBy(
                *[comparable(column) for column in table.columns if column != "row_id"]
            )
            .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select("subject_id", "hadm_id", "first_row_id", "row_count")
        )

    return union_tables(
        {table.name: find_duplicates(table) for table in (DIAGNOSES, NOTES)}
    )
