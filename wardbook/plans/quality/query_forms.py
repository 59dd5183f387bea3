"""Run each clinical query against both the tables and the documents, and compare the results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.comparing import compare_rows
from wardbook.operators.frames import union_by_name
from wardbook.plans.clinical import document_queries as documents
from wardbook.plans.clinical import table_queries as tables
from wardbook.session import checkpoint, run_concurrently
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import open_target

Query = Callable[..., DataFrame]

QUERY_PAIRS: tuple[tuple[Query, Query], ...] = (
    (tables.patient_roster, documents.doc_patient_roster),
    (tables.patient_admissions, documents.doc_patient_admissions),
    (tables.admissions_per_patient, documents.doc_admissions_per_patient),
    (tables.discharged_to, documents.doc_discharged_to),
    (tables.insured_by, documents.doc_insured_by),
    (tables.icu_transfers, documents.doc_icu_transfers),
    (tables.repeat_icu_patients, documents.doc_repeat_icu_patients),
    (tables.stays_within_unit, documents.doc_stays_within_unit),
    (tables.admission_notes, documents.doc_admission_notes),
    (tables.notes_in_category, documents.doc_notes_in_category),
    (tables.notes_per_admission, documents.doc_notes_per_admission),
    (tables.patient_diagnoses, documents.doc_patient_diagnoses),
    (tables.top_diagnoses, documents.doc_top_diagnoses),
    (tables.icu_admissions_with_code, documents.doc_icu_admissions_with_code),
    (tables.patients_without_icu, documents.doc_patients_without_icu),
    (tables.admissions_with_note, documents.doc_admissions_with_note),
    (tables.patients_with_keyword, documents.doc_patients_with_keyword),
    (tables.valid_discharge_summaries, documents.doc_valid_discharge_summaries),
    (tables.admissions_with_any_note, documents.doc_admissions_with_any_note),
    (tables.patient_summary, documents.doc_patient_summary),
)


def compare_query_forms(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run the twenty clinical queries against tables and documents, and count mismatched rows.

    Each pair of results is compared as multisets on their shared columns. The comparison is also
    written to the CSV report `query_comparison`.
    """
    data = Datasets(spark, source)
    comparisons = run_concurrently(
        spark, [partial(_compare, spark, data, *pair) for pair in QUERY_PAIRS]
    )
    with open_target(spark, target) as store:
        return store.replace_report("query_comparison", union_by_name(comparisons))


def _compare(
    spark: SparkSession, data: Datasets, query: Query, twin: Query
) -> DataFrame:
    # The preview may return any ten notes, so disable the limit and compare the full results.
    options = {"limit": None} if query is tables.notes_in_category else {}
    counts = compare_rows(query(spark, data, **options), twin(spark, data, **options))
    results_match = (F.col("only_tables") == 0) & (F.col("only_documents") == 0)
    query_name = F.lit(query.__name__)
    # Checkpoint each pair: twenty small plans optimize far faster than one plan of forty queries.
    return checkpoint(
        counts.select(query_name.alias("query_name"), "*", results_match.alias("agree"))
    )
