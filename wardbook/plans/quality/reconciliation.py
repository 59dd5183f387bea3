"""Reconcile tables against document collections. Mismatches are returned as rows, not raised."""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.nested import flatten_arrays, length
from wardbook.model import KEYED_TABLES, RECORD_TABLES, Table
from wardbook.operators.comparing import compare_rows
from wardbook.operators.counting import (
    COUNTED_PATHS,
    count_children_per_admission,
    embedded_counts,
    sum_per_patient,
)
from wardbook.operators.figures import (
    combine_metrics,
    aggregate_metrics,
    sum_or_zero,
    row_counts,
)
from wardbook.operators.flattening import DocumentFlattener
from wardbook.operators.frames import union_by_name
from wardbook.operators.sampling import sample_by_key
from wardbook.sources.datasets import Datasets, Source

_TABLE_COUNTS = ("table_admissions", "table_icustays", "table_diagnoses")
_DOCUMENT_COUNTS = ("document_admissions", "document_icustays", "document_diagnoses")

# Per collection, maps each table column to the document field that should have the same null count.
NULL_CHECK_FIELD_MAP = {
    "patient_docs": {
        "patients.dod": "dod",
        "patients.dod_hosp": "dod_hosp",
        "admissions.deathtime": "admissions.deathtime",
        "icustays.outtime": "admissions.icustays.outtime",
        # The title should be null only when the diagnosis code is null.
        "diagnoses_icd.icd9_code": "admissions.diagnoses_icd.long_title",
    },
    "note_docs": {"noteevents.chartdate": "chartdate"},
}


def reconcile_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare table and document counts of patients, admissions, ICU stays, diagnoses and notes."""
    counts_df = combine_metrics(
        count_table_and_document_rows(Datasets(spark, source)), "entity"
    )
    return counts_df.withColumn("ok", F.col("table_rows") == F.col("document_rows"))


def count_table_and_document_rows(datasets: Datasets) -> list[DataFrame]:
    """Return the `table_rows` and `document_rows` metrics for the five entity types."""
    flattener = DocumentFlattener(
        partial(datasets.fields, "patient_docs"), "subject_id"
    )
    return [
        row_counts(
            {table.name: datasets[table.name] for table in RECORD_TABLES}, "table_rows"
        ),
        flattener.totals("document_rows"),
        row_counts({"noteevents": datasets["note_docs"]}, "document_rows"),
    ]


def reconcile_nesting(
    spark: SparkSession, source: Source, sample_size: int | None = None, seed: int = 1
) -> DataFrame:
    """Compare each patient's child row counts in the tables with the nested counts in the document.

    ICU stays and diagnoses are linked through the patient's admissions. If a patient is missing
    from one side, that side's counts are null. Checks all patients unless `sample_size` is set.
    """
    datasets = Datasets(spark, source)
    patients_df = datasets["patients"].select("subject_id")
    documents_df = datasets.fields("patient_docs", "subject_id", *COUNTED_PATHS)
    admissions_df = datasets["admissions"]
    is_sample = sample_size is not None
    if is_sample:
        patients_df = sample_by_key(patients_df, "subject_id", sample_size, seed)
        documents_df = documents_df.join(patients_df, "subject_id", "left_semi")
        admissions_df = admissions_df.join(patients_df, "subject_id", "left_semi")

    child_counts_df = count_children_per_admission(
        admissions_df, datasets["icustays"], datasets["diagnoses_icd"], few=is_sample
    )
    count_exprs = dict(
        zip(_TABLE_COUNTS, (F.lit(1), F.col("icustays"), F.col("diagnoses")))
    )
    table_counts_df = sum_per_patient(patients_df, child_counts_df, count_exprs)
    document_counts_df = documents_df.select(
        "subject_id", *embedded_counts(*_DOCUMENT_COUNTS)
    )
    joined_df = table_counts_df.join(document_counts_df, "subject_id", "full")
    return joined_df.withColumn(
        "ok", F.array(*_TABLE_COUNTS) == F.array(*_DOCUMENT_COUNTS)
    )


def reconcile_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the null counts of six table columns with those of their document fields.

    `element_nulls` counts nested elements and is the metric that must match. `document_nulls`
    is what a document database returns for a null-or-missing query on the path: the number of
    documents with a null at that path, or with no element at that level.
    """
    datasets = Datasets(spark, source)
    metrics_by_table = defaultdict(dict)
    for label in chain(*NULL_CHECK_FIELD_MAP.values()):
        table, column = label.split(".")
        metrics_by_table[table][label] = {"table_nulls": F.count_if(F.isnull(column))}
    metric_dfs = [
        aggregate_metrics(datasets[table], metrics)
        for table, metrics in metrics_by_table.items()
    ]
    for collection, field_map in NULL_CHECK_FIELD_MAP.items():
        metrics = {
            label: _document_null_counts(path) for label, path in field_map.items()
        }
        metric_dfs.append(
            aggregate_metrics(datasets.fields(collection, *field_map.values()), metrics)
        )
    null_counts_df = combine_metrics(metric_dfs, "label")
    return null_counts_df.withColumn(
        "ok", F.col("table_nulls") == F.col("element_nulls")
    )


def _document_null_counts(path: str) -> dict[str, Column]:
    values = _extract_path_values(path)
    null_count = length(F.filter(values, F.isnull))
    return {
        "element_nulls": sum_or_zero(null_count),
        "document_nulls": F.count_if((null_count > 0) | (length(values) == 0)),
    }


def _extract_path_values(path: str) -> Column:
    """Return the values at a dotted path as one array, flattening any nested arrays on the path."""
    root_field, *nested_fields = path.split(".")
    values = F.array(root_field)
    for field in nested_fields:
        values = flatten_arrays(values)[field]
    return values


def reconcile_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the value mismatches between tables and documents for each column.

    Patients, admissions and ICU stays present on both sides are joined on their natural keys. Count
    checks detect lost records; this check detects fields that were modified on only one side.
    """
    datasets = Datasets(spark, source)
    flattener = DocumentFlattener(
        partial(datasets.fields, "patient_docs"), "subject_id"
    )

    def count_mismatches(table: Table) -> DataFrame:
        join_key = table.natural_key
        joined_df = (
            datasets[table.name]
            .alias("row")
            .join(flattener.rows(table).alias("element"), join_key)
        )
        metrics = {
            f"{table.name}.{column}": {
                "compared": F.count("*"),
                "differing": F.count_if(
                    ~F.equal_null(f"row.{column}", f"element.{column}")
                ),
            }
            for column in table.columns
            if column not in table.unique_columns
        }
        return aggregate_metrics(joined_df, metrics)

    return union_by_name(map(count_mismatches, KEYED_TABLES)).withColumn(
        "ok", F.col("differing") == 0
    )


def reconcile_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare all notes by value and return the (patient, admission) pairs with mismatches.

    A missing or duplicated note is unmatched on one side; a modified note is unmatched on both.
    """
    datasets = Datasets(spark, source)
    comparison_df = compare_rows(
        datasets["noteevents"], datasets["note_docs"], by=["subject_id", "hadm_id"]
    )
    return comparison_df.filter(
        (F.col("only_tables") > 0) | (F.col("only_documents") > 0)
    )
