"""Tests for clinical queries on a store with range-partitioned tables and bucketed copies."""

import json
import shutil
from collections import Counter
from functools import partial
from os.path import basename

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_nodes,
    get_metric,
    find_plan_nodes,
    get_physical_plan,
    collect_rows,
)
from wardbook import Store
from wardbook.model import SCHEMAS
from wardbook.plans.clinical import document_queries as documents
from wardbook.plans.clinical import table_queries as tables
from wardbook.plans.clinical.join_indexes import JOIN_INDEXES
from wardbook.plans.loading.bulk import bulk_load_tables
from wardbook.plans.maintenance import table_indexes
from wardbook.plans.maintenance.deletions import delete_patients
from wardbook.plans.maintenance.index_upkeep import keeping_indexes
from wardbook.plans.maintenance.inserts import insert_rows
from wardbook.plans.maintenance.updates import update_table, upsert_admissions
from wardbook.plans.plain_sql import load_query_sql
from wardbook.plans.quality.query_forms import QUERY_PAIRS
from wardbook.session import overridden, run_concurrently
from wardbook.sources.buckets import ROW_COUNT_COLUMN, read_bucketed_copy, value_columns
from wardbook.sources.datasets import Datasets
from wardbook.sources.upkeep import insert_into

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
# Queries that join on bucket keys, mapped to their expected join count.
JOINS = {
    tables.discharged_to: 1,
    tables.icu_transfers: 1,
    tables.repeat_icu_patients: 1,
    tables.patients_without_icu: 1,
    tables.icu_admissions_with_code: 2,
    tables.admissions_with_note: 1,
    tables.valid_discharge_summaries: 1,
    tables.admissions_with_any_note: 1,
    tables.patient_summary: 1,
}


@pytest.fixture(scope="module")
def indexed(spark, sample, tmp_path_factory) -> str:
    """Return the path of an indexed store, relocated so that it is not registered in the catalog."""
    base_dir = tmp_path_factory.mktemp("indexed")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table_indexes.index_tables(spark, sample.path, base_dir / "first", buckets=4)
    return str(shutil.copytree(base_dir / "first", base_dir / "ward's copy"))


@pytest.mark.parametrize(
    "query", [query for query, _ in QUERY_PAIRS if load_query_sql(query)]
)
def test_results_match_sql_on_unindexed_tables(spark, sample, indexed, settings, query):
    settings(NO_BROADCAST_CONF)
    assert_same_rows(
        query(spark, indexed), sample.sql(load_query_sql(query)).to_pylist()
    )


def _count_shuffles_below_joins(rows) -> list[int]:
    joins = find_plan_nodes(rows._jdf.queryExecution().executedPlan(), "Join")
    assert all(
        find_plan_nodes(shuffle, "Join")
        for shuffle in find_plan_nodes(joins[0], "Exchange")
    )
    return [len(find_plan_nodes(join, "Exchange")) for join in joins]


def _assert_joins_match_unindexed_tables(spark, path: str) -> None:
    for query in JOINS:
        assert_same_rows(
            query(spark, path), collect_rows(query(spark, dict(Store(spark, path))))
        )


def _list_copies(spark, path: str) -> set[tuple[str, str]]:
    store = Store(spark, path)
    return {(name, label) for name in store for label in store.copies(name)}


def _get_copy_parts(spark, path: str, name: str, label: str) -> list[int]:
    return list(Store(spark, path).copies(name)[label]["parts"].values())


def _assert_copies_match_rebuild(spark, path: str) -> None:
    store = Store(spark, path)
    builders = {index.label: index.build for index in JOIN_INDEXES}

    def assert_copy_matches(name: str, label: str) -> None:
        copy = store.copies(name)[label]
        actual_counts = Counter()
        expected_df = (
            builders[label](Datasets(spark, dict(store)))
            if label in builders
            else store[name]
        )
        for row in read_bucketed_copy(store, copy).collect():
            actual_counts[
                tuple(row[column] for column in value_columns(copy))
            ] += row.asDict().get(ROW_COUNT_COLUMN, 1)
        assert actual_counts == Counter(
            expected_df.select(value_columns(copy)).collect()
        ), (name, label)

    run_concurrently(
        spark,
        [partial(assert_copy_matches, *copy) for copy in _list_copies(spark, path)],
    )


@pytest.mark.parametrize("query", JOINS)
def test_bucketed_joins_do_not_shuffle(spark, indexed, settings, query):
    settings(NO_BROADCAST_CONF)
    assert _count_shuffles_below_joins(query(spark, indexed)) == [0] * JOINS[query]


def test_patient_summary_prunes_to_one_bucket(spark, sample, indexed):
    summary_df = tables.patient_summary(spark, indexed, 10006)
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(summary_df)
    assert_same_rows(
        summary_df, collect_rows(tables.patient_summary(spark, sample.path, 10006))
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (tables.patient_admissions, "admissions"),
        (tables.admission_notes, "noteevents"),
        (tables.patient_diagnoses, "diagnoses_icd"),
    ],
)
def test_point_lookup_prunes_to_one_file(spark, indexed, query, name):
    assert len(Store(spark, indexed)[name].inputFiles()) == 8
    assert sum(f"/{name}/" in file for file in query(spark, indexed).inputFiles()) == 1


def test_updates_preserve_copies_and_truncation_drops_dependent_copies(
    spark, indexed, tmp_path
):
    path = str(shutil.copytree(indexed, tmp_path / "store"))
    initial_copies = _list_copies(spark, indexed)
    update_table(spark, path, "noteevents", "row_id = 2", {"text": "corrected"}, path)
    assert _list_copies(spark, path) == initial_copies

    assignments = {"discharge_location": "MOON"}
    update_table(spark, path, "admissions", "subject_id = 10006", assignments, path)
    new_patient_df = spark.sql("SELECT 990001 row_id, 77 subject_id")
    insert_rows(spark, path, {"patients": new_patient_df}, path)
    assert tables.discharged_to(spark, path, "MOON").select("patient_id").collect() == [
        (10006,)
    ]
    assert tables.patient_summary(spark, path, 77).count() == 1
    assert _list_copies(spark, path) == initial_copies
    updated_count = tables.patient_admissions(spark, path, 10006).count()
    assert _get_copy_parts(spark, path, "admissions", "hadm_id")[1:] == [
        updated_count,
        -updated_count,
    ]
    assert all(write.layout.keys for write in Store(spark, path).writes("patients"))

    update_table(
        spark, path, "noteevents", "row_id % 2 = 0", {"category": "Radiology"}, path
    )
    assert _list_copies(spark, path) == initial_copies
    assert len(_get_copy_parts(spark, path, "noteevents", "hadm_id")) == 1
    _assert_copies_match_rebuild(spark, path)
    with Store(spark, path) as store:
        store.create("diagnoses_icd", store.schema("diagnoses_icd"))
    dropped_copies = {("diagnoses_icd", "hadm_id"), ("admissions", "child_counts")}
    assert _list_copies(spark, path) == initial_copies - dropped_copies
    _assert_joins_match_unindexed_tables(spark, path)


def test_joins_do_not_shuffle_after_join_index_sources_change(
    spark, indexed, tmp_path, settings
):
    path = str(shutil.copytree(indexed, tmp_path / "store"))
    update_table(
        spark, path, "diagnoses_icd", "row_id % 40 = 0", {"seq_num": None}, path
    )
    random_assignments = {"category": F.when(F.rand() < 0.5, "Radiology")}
    update_table(spark, path, "noteevents", "row_id % 20 = 0", random_assignments, path)
    with Store(spark, path) as store, keeping_indexes(store):
        duplicates_df = (
            store["admissions"]
            .filter("row_id % 30 = 0")
            .withColumn("row_id", -F.col("row_id"))
        )
        insert_into(store, "admissions", duplicates_df)
        insert_into(store, "icustays", store["icustays"].filter("row_id % 30 = 0"))
    assert _list_copies(spark, path) == _list_copies(spark, indexed)
    assert all(
        min(_get_copy_parts(spark, path, "admissions", index.label)) < 0
        for index in JOIN_INDEXES
    )
    _assert_copies_match_rebuild(spark, path)

    settings(NO_BROADCAST_CONF)
    for query, join_count in JOINS.items():
        assert _count_shuffles_below_joins(query(spark, path)) == [0] * join_count
    _assert_joins_match_unindexed_tables(spark, path)


@pytest.mark.parametrize("condition", ["subject_id % 50 = 6", "true"])
def test_delete_preserves_copies_without_retraction_parts(
    spark, sample, indexed, tmp_path, condition
):
    path = str(shutil.copytree(indexed, tmp_path / "store"))
    with Store(spark, path) as store:
        for name in ("patient_docs", "note_docs"):
            store.create(name, Store(spark, sample.path).schema(name))
    delete_patients(spark, path, path, condition)
    assert _list_copies(spark, path) == _list_copies(spark, indexed)
    assert all(
        len(_get_copy_parts(spark, path, *copy)) == 1
        for copy in _list_copies(spark, path)
    )
    _assert_copies_match_rebuild(spark, path)


def test_in_place_upsert_rewrites_one_file_and_preserves_copies(
    spark, indexed, tmp_path
):
    path = str(shutil.copytree(indexed, tmp_path / "store"))
    original_store = Store(spark, indexed)
    reassigned_id = (
        original_store["admissions"]
        .orderBy(F.desc("subject_id"), "hadm_id")
        .first()
        .hadm_id
    )
    record = {
        "subject_id": 10006,
        "admissions": [{"hadm_id": reassigned_id}, {"hadm_id": 7}],
    }
    with Store(spark, path) as store:
        incoming_df = spark.createDataFrame(
            [(1, json.dumps(record))], SCHEMAS["patient_json"]
        )
        store.replace("patient_json", incoming_df)
    merged_df = upsert_admissions(spark, path, path)
    changed_rows = (
        merged_df.filter("action != 'keep'").select("hadm_id", "action").collect()
    )
    assert dict(changed_rows) == {reassigned_id: "update", 7: "insert"}

    admissions_df = Store(spark, path)["admissions"]
    assert_same_rows(admissions_df, collect_rows(merged_df.drop("action")))
    files_before, files_after = (
        map(basename, df.inputFiles())
        for df in (original_store["admissions"], admissions_df)
    )
    assert len(set(files_before) - set(files_after)) == 1
    assert {reassigned_id, 7} <= {
        row.hadm_id for row in tables.patient_admissions(spark, path).collect()
    }
    assert _list_copies(spark, path) == _list_copies(spark, indexed)
    _assert_copies_match_rebuild(spark, path)


def test_drop_table_removes_its_copies_and_noop_update_adds_no_part(
    spark, indexed, tmp_path
):
    path = str(shutil.copytree(indexed, tmp_path / "store"))
    update_table(
        spark, path, "noteevents", "row_id = 2", {"category": F.col("category")}, path
    )
    with Store(spark, path) as store, keeping_indexes(store):
        store.drop("diagnoses_icd")
    dropped_copies = {("diagnoses_icd", "hadm_id"), ("admissions", "child_counts")}
    assert _list_copies(spark, path) == _list_copies(spark, indexed) - dropped_copies
    assert all(
        len(_get_copy_parts(spark, path, *copy)) == 1
        for copy in _list_copies(spark, path)
    )


def test_inserts_append_to_copies_and_avoid_table_shuffles(
    spark, indexed, tmp_path, settings
):
    path = str(shutil.copytree(indexed, tmp_path / "ward's 50% store"))
    new_rows = {}
    for name, df in Store(spark, indexed).items():
        id_columns = {"row_id", "subject_id", "hadm_id", "icustay_id"} & set(df.columns)
        if name in table_indexes.LAYOUTS:
            # Half of the child rows reference an existing admission, and half a new one.
            offset_condition = (
                "true" if name in ("patients", "admissions") else "row_id % 2 = 0"
            )
            offsets = dict.fromkeys(
                id_columns, f"if({offset_condition}, 9000000, 0)"
            ) | {"row_id": "9000000"}
            new_rows[name] = df.withColumns(
                {k: F.expr(f"{k} + {offsets[k]}") for k in id_columns}
            )
    with Store(spark, path) as store:
        for name, df in new_rows.items():
            insert_into(store, name, df)
    join_indexes = {("admissions", "note_kinds"), ("admissions", "child_counts")}
    assert _list_copies(spark, path) == _list_copies(spark, indexed) - join_indexes

    settings(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "4"})
    _assert_joins_match_unindexed_tables(spark, path)
    # Without join indexes, the last four queries shuffle the matched IDs to join them to patients.
    assert [_count_shuffles_below_joins(query(spark, path)) for query in JOINS] == (
        [[0]] * 4 + [[0, 0]] + [[1, 0]] * 3 + [[1, 0, 0]]
    )


def test_small_parts_are_compacted_and_key_over_capacity_drops_its_copy(
    spark, indexed, tmp_path
):
    path = str(shutil.copytree(indexed, tmp_path / "store"))
    stays_df = Store(spark, indexed)["icustays"]
    with Store(spark, path) as store:
        initial_parts_per_copy = [
            set(copy["parts"]) for _, copy in sorted(store.copies("icustays").items())
        ]
        for batch_size in (3, 0, 3, 5, 3):
            insert_into(store, "icustays", stays_df.orderBy("row_id").limit(batch_size))
        for initial_parts, (_, copy) in zip(
            initial_parts_per_copy, sorted(store.copies("icustays").items())
        ):
            assert initial_parts < set(copy["parts"]) and len(copy["parts"]) == 2
            assert {f"{path}/{part}" for part in copy["parts"]} <= set(
                store.paths_in_use()
            )
        for query in (tables.repeat_icu_patients, tables.patient_summary):
            assert_same_rows(
                query(spark, store), collect_rows(query(spark, dict(store)))
            )

        store.copies("icustays")["subject_id"]["room"] = 10
        insert_into(
            store,
            "icustays",
            stays_df.withColumn("subject_id", F.lit(10006).cast("long")),
        )
        assert list(store.copies("icustays")) == ["hadm_id"]


def test_indexed_bulk_load_skips_bucketing_on_skewed_key(
    spark, sample, tmp_path, monkeypatch
):
    source = dict(Store(spark, sample.path))
    skewed_key = F.expr("if(row_id % 3 = 0, 10006, subject_id)")
    source["icustays"] = source["icustays"].withColumn("subject_id", skewed_key)
    monkeypatch.setattr(table_indexes, "ROWS_PER_BUCKET", 100)
    bulk_load_tables(spark, source, tmp_path, index=True)
    store = Store(spark, tmp_path)
    assert list(store.copies("patients")) == ["subject_id"]
    assert list(store.copies("icustays")) == ["hadm_id"]
    unindexed_rows = collect_rows(tables.icu_transfers(spark, dict(store)))
    assert_same_rows(tables.icu_transfers(spark, store), unindexed_rows)


@pytest.mark.parametrize(
    ("query", "notes", "patients"),
    [
        (tables.patients_with_keyword, "noteevents", "patients"),
        (documents.doc_patients_with_keyword, "note_docs", "patient_docs"),
        (documents.doc_valid_discharge_summaries, "note_docs", "patient_docs"),
    ],
)
def test_unmatched_patients_are_not_shuffled(
    spark, sample, settings, query, notes, patients
):
    source = dict(Store(spark, sample.path))
    source[notes] = source[notes].filter("subject_id % 5 = 0")
    expected = collect_rows(query(spark, source))
    bloom_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    settings(
        NO_BROADCAST_CONF | {f"{bloom_prefix}.applicationSideScanSizeThreshold": "0"}
    )
    result_df = query(spark, source)
    assert_same_rows(result_df, expected)
    assert "might_contain" in get_physical_plan(
        result_df
    ) and "text#" not in get_physical_plan(result_df)

    shuffles = get_executed_nodes(query(spark, source), "Exchange")
    (shuffle,) = [node for node in shuffles if "dob#" in node.output().toString()]
    matched_count = len({row["subject_id"] for row in expected})
    assert (
        0
        < matched_count
        <= get_metric(shuffle, "shuffleRecordsWritten")
        <= 1.05 * matched_count
    )
    assert matched_count < len(sample[patients]) / 5
