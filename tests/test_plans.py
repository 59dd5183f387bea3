"""Tests for the physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_max_aggregate_input_rows,
)
from wardbook import Store
from wardbook.operators.frames import union_by_name
from wardbook.operators.nesting import nest_patients
from wardbook.plans.analytics import diagnoses, icu, identities, timelines
from wardbook.plans.clinical import ad_hoc
from wardbook.plans.clinical import document_queries as documents
from wardbook.plans.clinical import table_queries as tables
from wardbook.plans.loading.bulk import bulk_load_tables
from wardbook.plans.migration.reshaping import flatten_patient_documents
from wardbook.plans.plain_sql import load_query_sql
from wardbook.plans.quality import reconciliation
from wardbook.plans.quality.query_forms import QUERY_PAIRS
from wardbook.streaming.note_streams import stream_icu_stay_notes

QUERIES = [
    *[query for pair in QUERY_PAIRS for query in pair],
    ad_hoc.lookup_note_patients,
    icu.icu_daily_census,
    reconciliation.reconcile_nesting,
    reconciliation.reconcile_notes,
]


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("query", QUERIES)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, awkward, query
):
    plan = get_physical_plan(query(spark, awkward.path))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (tables.patient_admissions, "EqualTo(subject_id,10006)"),
        (tables.admission_notes, "EqualTo(hadm_id,104697)"),
        (tables.admissions_with_note, "EqualTo(category,Radiology)"),
        (ad_hoc.find_documents, "EqualTo(gender,F)"),
        (documents.doc_patient_diagnoses, "EqualTo(subject_id,10006)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward, query, pushed):
    assert pushed in get_physical_plan(query(spark, awkward.path))


@pytest.mark.parametrize(
    ("query", "nested_fields"),
    [
        (documents.doc_insured_by, ["insurance"]),
        (
            documents.doc_stays_within_unit,
            ["icustays", "first_careunit", "last_careunit"],
        ),
        (
            documents.doc_patient_summary,
            ["icustays", "icustay_id", "diagnoses_icd", "seq_num"],
        ),
    ],
)
def test_document_queries_prune_nested_columns_and_avoid_shuffles(
    spark, awkward, settings, query, nested_fields
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(query(spark, awkward.path))
    scanned_fields = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert scanned_fields == [
        "subject_id",
        "gender",
        "dob",
        "admissions",
        *nested_fields,
    ]
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, source: nest_patients(source),
        lambda spark, source: tables.patient_summary(spark, source, subject_id=10006),
        lambda spark, source: reconciliation.reconcile_nesting(
            spark, source, sample_size=3
        ),
    ],
    ids=["nesting", "one patient", "spot check"],
)
def test_skewed_orphan_rows_are_filtered_before_aggregation(
    spark, awkward, settings, query
):
    settings({"spark.sql.adaptive.enabled": "false"})
    source = dict(Store(spark, awkward.path))
    orphans_df = spark.range(20_000).selectExpr(
        "id row_id", "id % 2 - 9 hadm_id", "1 seq_num"
    )
    source["diagnoses_icd"] = union_by_name([source["diagnoses_icd"], orphans_df])
    assert (
        0
        < get_max_aggregate_input_rows(query(spark, source))
        <= len(awkward["diagnoses_icd"])
    )


def test_note_lookup_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(50_000, numPartitions=8)
    source = {
        "note_docs": ids_df.selectExpr(
            "if(id % 3 = 0, id, 1) subject_id",
            "hash(id) hadm_id",
            "0 charttime",
            "'' category",
        ),
        "patient_docs": ids_df.selectExpr("id subject_id", "'F' gender", "0 dob"),
    }
    joined_df = ad_hoc.lookup_note_patients(spark, source)
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        timelines.patient_journey,
        timelines.readmissions_within_30_days,
        diagnoses.primary_diagnosis_outcomes,
        identities.link_patient_ids,
        bulk_load_tables,
        flatten_patient_documents,
        stream_icu_stay_notes,
    ],
)
def test_results_match_reference_sql_with_many_partitions(spark, awkward, job):
    assert_same_rows(
        job(spark, awkward.path), awkward.sql(load_query_sql(job)).to_pylist()
    )
