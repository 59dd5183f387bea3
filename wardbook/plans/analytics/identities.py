"""Reports on records whose `subject_id` differs from that of their parent admission.

The tables attribute such a record to its own patient, while the documents attribute it to the
admission's patient, so these mismatches should be resolved before a migration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.components import connected_components
from wardbook.operators.frames import union_tables
from wardbook.sources.datasets import Datasets, Source


def count_patient_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows whose `subject_id` differs from their admission's, per table and admission."""
    datasets = Datasets(spark, source)
    child_rows = union_tables(
        {
            name: datasets[name].select("hadm_id", "subject_id")
            for name in ("icustays", "diagnoses_icd", "noteevents")
        }
    )
    admissions = datasets["admissions"].select(
        "hadm_id", F.col("subject_id").alias("admitted_subject_id")
    )
    return (
        child_rows.groupBy("table_name", "hadm_id", "subject_id")
        .agg(F.count("*").alias("row_count"))
        .join(admissions, "hadm_id")
        .filter(F.col("subject_id") != F.col("admitted_subject_id"))
        .select(
            "table_name", "hadm_id", "subject_id", "admitted_subject_id", "row_count"
        )
    )


def link_patient_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient ids that are transitively linked by mismatched records.

    `group_id` is the lowest id in each connected component. Unlinked ids are omitted.
    """
    edges = count_patient_mismatches(spark, source)
    components = connected_components(edges, "subject_id", "admitted_subject_id")
    return components.toDF("subject_id", "group_id", "group_size")
