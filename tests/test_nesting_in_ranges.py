"""Tests for nesting documents within their output range partitions, using synthetic records."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    Records,
    list_data_files,
    measured_work,
    get_physical_plan,
    rows,
    collect_rows,
    write_records,
)
from wardbook import Store
from wardbook.operators import running
from wardbook.plans.migration import document_parts, reshaping
from wardbook.plans.migration.document_parts import (
    PARTS_DATASET,
    split_oversized_documents,
)
from wardbook.plans.migration.reshaping import migrate_patient_documents
from wardbook.session import materialize


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def broken_keys(tmp_path) -> Records:
    """Source tables with null, unmatched and duplicate join keys."""
    return write_records(
        tmp_path / "source",
        patients=rows("subject_id", (1,), (1,), (2,), (3,), (None,)),
        admissions=rows(
            "subject_id hadm_id",
            (1, 10),
            (2, 10),
            (2, 10),
            (2, None),
            (None, 20),
            (9, 30),
        ),
        icustays=rows(
            "subject_id hadm_id icustay_id", (3, 10, 5), (2, None, 6), (2, 20, 7)
        ),
        diagnoses_icd=rows(
            "hadm_id seq_num icd9_code",
            *[(10, None, None), (10, 1, "A"), (None, 1, "A"), (30, 1, "A")],
        ),
        d_icd_diagnoses=rows("icd9_code short_title", ("A", "a"), (None, "none")),
    )


def _summarize_documents(documents_df, *fields: str) -> list[tuple]:
    """Return each document's `fields` and its admissions' IDs, ICU stay IDs and short titles."""

    def summarize_admission(admission: dict) -> tuple:
        stay_ids = [stay["icustay_id"] for stay in admission["icustays"]]
        titles = [diagnosis["short_title"] for diagnosis in admission["diagnoses_icd"]]
        return admission["hadm_id"], stay_ids, titles

    return [
        (
            *map(document.get, fields),
            list(map(summarize_admission, document["admissions"])),
        )
        for document in collect_rows(documents_df.orderBy(*fields))
    ]


@pytest.mark.parametrize("job", [split_oversized_documents, migrate_patient_documents])
def test_diagnosis_titles_are_not_shuffled(spark, sample, job):
    def measure_shuffle_bytes(title_col) -> int:
        source = dict(Store(spark, sample.path))
        source["d_icd_diagnoses"] = source["d_icd_diagnoses"].withColumn(
            "long_title", title_col
        )
        with measured_work(spark) as metrics:
            job(spark, source)
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(
        F.sha2("icd9_code", 512)
    ) < 1.05 * measure_shuffle_bytes(F.lit(""))


def test_full_admission_rows_are_shuffled_once(spark, sample):
    def measure_shuffle_bytes(diagnosis_col) -> int:
        source = dict(Store(spark, sample.path))
        source["admissions"] = source["admissions"].withColumn(
            "diagnosis", diagnosis_col
        )
        with measured_work(spark) as metrics:
            migrate_patient_documents(spark, source)
        return metrics["bytes_shuffled"]

    digest = F.sha2(F.col("row_id").cast("string"), 512)
    digest_bytes = 128
    extra_bytes = measure_shuffle_bytes(digest) - measure_shuffle_bytes(F.lit(""))
    assert extra_bytes < 1.5 * digest_bytes * len(sample["admissions"])


def test_portable_format_does_not_increase_shuffle_size(spark, sample):
    def measure_shuffle_bytes(portable: bool) -> int:
        with measured_work(spark) as metrics:
            migrate_patient_documents(spark, sample.path, portable=portable)
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(True) < 1.01 * measure_shuffle_bytes(False)


def test_entries_per_range_partition_are_bounded_with_full_parts(
    spark, tmp_path, monkeypatch
):
    layout = replace(document_parts._LAYOUT, rows_per_range=200)
    monkeypatch.setattr(document_parts, "_LAYOUT", layout)
    records = write_records(
        tmp_path,
        patients=rows("subject_id", *zip(range(400))),
        admissions=rows("subject_id hadm_id", (7, 70)),
        diagnoses_icd=rows(
            "hadm_id seq_num", *[(70, seq_num) for seq_num in range(6_000)]
        ),
    )
    split_oversized_documents(spark, records.path, tmp_path, max_entries=20)

    def count_entries(file) -> int:
        parts = pq.ParquetFile(file).read()["admissions"].to_pylist()
        return sum(
            len(admission["diagnoses_icd"]) for part in parts for admission in part
        )

    sizes = list(
        map(count_entries, list_data_files(Store(spark, tmp_path), PARTS_DATASET))
    )
    assert sum(sizes) == 6_000 and max(sizes) <= 2 * layout.rows_per_range


def test_large_admission_is_sorted_across_multiple_tasks(
    spark, tmp_path, settings, monkeypatch
):
    session_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    settings(session_conf)
    layout = replace(document_parts._LAYOUT, rows_per_range=500)
    monkeypatch.setattr(document_parts, "_LAYOUT", layout)
    plans, materialized_dfs = [], []

    def spy_materialize(df, label):
        plans.append(get_physical_plan(df))
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(running, "materialize", spy_materialize)
    records = write_records(
        tmp_path,
        patients=rows("subject_id", (7,)),
        admissions=rows("subject_id hadm_id", (7, 70)),
        diagnoses_icd=rows(
            "hadm_id seq_num", *[(70, seq_num) for seq_num in range(4_000)]
        ),
    )
    parts = (
        split_oversized_documents(spark, records.path, tmp_path)
        .orderBy("part_no")
        .collect()
    )
    assert [entry["seq_num"] for part in parts for entry in part["diagnoses"]] == list(
        range(4_000)
    )

    sizes = [
        row["count"] for row in materialized_dfs[0].groupBy("_slice").count().collect()
    ]
    assert sum(sizes) == 4_000 and max(sizes) <= 2 * layout.rows_per_range
    assert not re.search(r"SortMergeJoin .*Inner", plans[0])
    assert {key: spark.conf.get(key) for key in session_conf} == session_conf


def test_split_handles_null_and_duplicate_keys(spark, broken_keys, tmp_path):
    split_oversized_documents(spark, broken_keys.path, tmp_path, max_entries=4)
    assert _summarize_documents(
        Store(spark, tmp_path)[PARTS_DATASET], "subject_id", "part_no", "part_count"
    ) == [
        (None, 1, 1, []),
        *[(1, 1, 1, [(10, [5], ["a", None])])] * 2,
        (2, 1, 2, [(10, [5, 5], ["a"])] * 2),
        (2, 2, 2, [(10, [], ["a", None, None])] * 2),
        (3, 1, 1, []),
    ]


def test_migration_handles_null_and_duplicate_keys(spark, broken_keys, tmp_path):
    migrate_patient_documents(spark, broken_keys.path, tmp_path)
    shared_admission = (10, [5], ["a", None])
    assert _summarize_documents(
        Store(spark, tmp_path)["patient_docs"], "subject_id"
    ) == [
        (None, []),
        (1, [shared_admission]),
        (1, [shared_admission]),
        (2, [shared_admission, shared_admission, (None, [], [])]),
        (3, []),
    ]


def test_partition_count_scales_with_patient_count(
    spark, sample, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(reshaping, "_PATIENTS_PER_TASK", len(sample["patients"]) // 6)
    migrate_patient_documents(spark, sample.path, tmp_path)
    files = list_data_files(Store(spark, tmp_path), "patient_docs")
    assert len({file.parent.parent for file in files}) >= 6
