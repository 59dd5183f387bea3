"""Migration acceptance test: run five sections of checks and write a validation report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import CountMismatchError
from wardbook.functions.nested import length
from wardbook.operators.counting import COUNTED_PATHS
from wardbook.operators.figures import aggregate_metrics, sum_or_zero
from wardbook.operators.frames import union_by_name
from wardbook.plans.quality.reconciliation import (
    reconcile_counts,
    reconcile_nesting,
    reconcile_nulls,
)
from wardbook.plans.quality.table_checks import check_foreign_keys
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import open_target

# Foreign keys used to nest documents or look up notes.
_INTEGRITY_KEYS = (
    "admissions.subject_id",
    "icustays.hadm_id",
    "diagnoses_icd.hadm_id",
    "noteevents.subject_id",
    "noteevents.hadm_id",
)


def validate_migration(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate the documents against the tables: counts, fields, nesting, nulls and integrity.

    Writes each check's expected and actual values to `validation_report` and returns the failure
    count per section. Does not modify the tables or the documents.
    """
    datasets = Datasets(spark, source)
    foreign_key = F.concat_ws(".", "child_table", "child_column")
    orphan_counts_df = check_foreign_keys(spark, datasets).filter(
        foreign_key.isin(*_INTEGRITY_KEYS)
    )
    section_dfs = [
        _build_check_section(
            "counts",
            reconcile_counts(spark, datasets),
            "entity",
            "table_rows",
            "document_rows",
        ),
        _build_check_section(
            "fields", _count_null_arrays(datasets), "label", F.lit(0), "null_lists"
        ),
        _build_check_section(
            "nesting",
            _count_misnested_records(spark, datasets),
            F.lit("patients"),
            F.lit(0),
            "misnested",
        ),
        _build_check_section(
            "nulls",
            reconcile_nulls(spark, datasets),
            "label",
            "table_nulls",
            "element_nulls",
        ),
        _build_check_section(
            "integrity", orphan_counts_df, foreign_key, F.lit(0), "orphans"
        ),
    ]
    with open_target(spark, target) as store:
        report_df = store.replace_report(
            "validation_report", union_by_name(section_dfs)
        )

    # These two sections count one failure per invalid array or patient; others, per failed check.
    is_record_level = F.col("section").isin("fields", "nesting")
    failure_count = F.when(is_record_level, F.col("found")).otherwise(
        (~F.col("passed")).cast("long")
    )
    return report_df.groupBy("section").agg(
        F.sum(failure_count).alias("failures"), F.bool_and("passed").alias("passed")
    )


def require_equal_counts(summary_df: DataFrame) -> None:
    """Raise `CountMismatchError` if a `validate_migration` result shows missing or extra records."""
    if not summary_df.filter(
        (F.col("section") == "counts") & ~F.col("passed")
    ).isEmpty():
        raise CountMismatchError(
            "the tables and the documents do not hold equally many records"
        )


def _build_check_section(
    section: str,
    metrics_df: DataFrame,
    check_col: Column | str,
    expected_col: Column | str,
    actual_col: str,
) -> DataFrame:
    selected_df = metrics_df.select(F.lit(section), check_col, expected_col, actual_col)
    section_df = selected_df.toDF("section", "check", "expected", "found")
    return section_df.withColumn("passed", F.col("expected") == F.col("found"))


def _count_null_arrays(datasets: Datasets) -> DataFrame:
    """Count null arrays, the only sign of a missing key in a collection with a fixed schema."""
    null_counts = {
        "admissions": F.count_if(F.isnull("admissions")),
        "icustays": sum_or_zero(length(F.filter("admissions.icustays", F.isnull))),
        "diagnoses_icd": sum_or_zero(
            length(F.filter("admissions.diagnoses_icd", F.isnull))
        ),
    }
    documents_df = datasets.fields("patient_docs", *COUNTED_PATHS)
    return aggregate_metrics(
        documents_df,
        {name: {"null_lists": count} for name, count in null_counts.items()},
    )


def _count_misnested_records(spark: SparkSession, datasets: Datasets) -> DataFrame:
    table_patients_df = reconcile_nesting(spark, datasets).filter(
        F.col("table_admissions").isNotNull()
    )
    return table_patients_df.agg(F.count_if(~F.col("ok")).alias("misnested"))
