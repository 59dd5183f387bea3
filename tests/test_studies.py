"""Tests for note search, survival analysis and study extracts, using synthetic records."""

import hashlib
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    rows,
    collect_rows,
    write_records,
)
from wardbook import Store
from wardbook.plans.analytics.survival import survival_after_admission
from wardbook.plans.clinical import note_search
from wardbook.plans.clinical.note_search import (
    POSTINGS,
    index_notes,
    search_note_index,
    search_notes,
)
from wardbook.plans.migration.study_extracts import export_study_extract


def test_search_returns_bm25_scores(spark, tmp_path):
    texts = ["Chest CHEST x-ray", "chesty café", None, "\N{KELVIN SIGN}x"]
    records = write_records(tmp_path, noteevents=rows("text", *zip(texts)))
    result_df = search_notes(
        spark, records.path, searches=["chest, X chest", "kx", "caf", "?", "caf"]
    )

    def bm25(doc_freq: int, term_freq: int, doc_length: int) -> float:
        idf = math.log(1 + (4 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / (7 / 4)))
        )

    assert result_df.drop("subject_id", "hadm_id").collect() == [
        ("caf", 2, 1, pytest.approx(bm25(1, 1, 2))),
        ("chest, X chest", 1, 2, pytest.approx(bm25(1, 2, 4) + bm25(2, 1, 4))),
        ("chest, X chest", 4, 1, pytest.approx(bm25(2, 1, 1))),
    ]


def test_incremental_index_scores_match_full_build(spark, sample, tmp_path):
    searches = ["chest film", "the patient"]
    notes_df = Store(spark, sample.path)["noteevents"]
    expected = search_notes(spark, sample.path, searches=searches).collect()
    for cutoff in (3, 4, 5, 6, 7, 8):
        source = {"noteevents": notes_df.filter(f"row_id % 8 < {cutoff}")}
        totals_df = index_notes(spark, source, str(tmp_path), append=True)
    assert totals_df.first().notes == len(sample["noteevents"])
    assert search_note_index(spark, tmp_path, searches).collect() == expected

    store = Store(spark, tmp_path)
    input_files = search_note_index(spark, tmp_path, ["film"]).inputFiles()
    scanned_files = [file for file in input_files if POSTINGS in file]
    assert len(store.writes(POSTINGS)) <= 3 and len(scanned_files) <= 2 * len(
        store.writes(POSTINGS)
    )
    assert len(store[POSTINGS].inputFiles()) > 3 * len(scanned_files)


def test_postings_partition_size_stays_bounded(spark, tmp_path, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(note_search, "_POSTINGS_PER_TASK", 500)
    texts = [f"common word{i}" for i in range(3_000)]
    records = write_records(tmp_path, noteevents=rows("text", *zip(texts)))
    result_df = search_notes(
        spark, records.path, tmp_path, searches=["common", "word7"]
    )
    assert dict(result_df.groupBy("search_text").count().collect()) == {
        "common": 3_000,
        "word7": 1,
    }

    files = list_data_files(Store(spark, tmp_path), POSTINGS)
    row_counts = [pq.ParquetFile(file).metadata.num_rows for file in files]
    assert sum(row_counts) == 6_000 and max(row_counts) <= 2 * 500


def test_search_handles_empty_notes_and_null_or_duplicate_ids(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    notes = [
        (1, "chest film"),
        (1, "chest film"),
        (None, "film"),
        (2, None),
        (3, ""),
        (4, "?"),
    ]
    records = write_records(
        tmp_path, noteevents=[{"row_id": n, "text": text} for n, text in notes]
    )
    result_df = search_notes(spark, records.path, tmp_path, searches=["film"])
    assert dict(result_df.select("row_id", "matched_words").collect()) == {
        1: 2,
        None: 1,
    }
    assert collect_rows(Store(spark, tmp_path)[note_search.TOTALS]) == [
        {"notes": 6, "words": 5}
    ]


def test_survival_curve_matches_hand_computed_values(spark, tmp_path):
    def december(day: int, hour: int = 0) -> datetime:
        return datetime(2159, 12, day, hour)

    death_times = [
        december(2),
        december(2, 23),
        None,
        december(31, 23),
        datetime(2160, 1, 1),
        december(1),
        december(5),
    ]
    admit_times = [
        december(1, 23),
        december(1),
        december(30),
        december(1),
        december(1),
        december(3),
        None,
    ]
    records = write_records(
        tmp_path,
        patients=rows("subject_id dod", *enumerate(death_times)),
        admissions=rows(
            "subject_id hadm_id admittime admission_type",
            *[(i, i, admit_time, None) for i, admit_time in enumerate(admit_times)],
            (1, 99, december(1), "URGENT"),
        ),
    )
    assert survival_after_admission(spark, records.path).orderBy(
        "follow_up_days"
    ).collect() == [
        (None, 1, 5, 2, 1, pytest.approx(3 / 5)),
        (None, 30, 2, 1, 1, pytest.approx(3 / 10)),
    ]


def test_extract_links_by_pseudonym_and_omits_ids_dates_and_secret(spark, tmp_path):
    def pseudonymize(column: str, value: int) -> str:
        return hashlib.sha256(f"made-up secret:{column}:{value}".encode()).hexdigest()

    records = write_records(
        tmp_path / "in",
        patients=rows(
            "subject_id gender dob", (1, "F", datetime(1850, 6, 1)), (2, "M", None)
        ),
        admissions=rows(
            "subject_id hadm_id admittime dischtime",
            (1, 10, datetime(2150, 3, 1, 23), datetime(2150, 3, 2, 1)),
            (1, 11, None, datetime(2150, 2, 27)),
            (2, 20, datetime(2151, 1, 1), None),
            (3, 30, datetime(2151, 1, 1), None),
        ),
        icustays=rows(
            "subject_id hadm_id icustay_id intime", (2, 10, 5, datetime(2150, 3, 4))
        ),
        diagnoses_icd=rows(
            "subject_id hadm_id icd9_code",
            (2, 11, "4019"),
            (2, 20, "401.9"),
            (3, 30, "4019"),
        ),
    )
    export_study_extract(spark, records.path, tmp_path / "out", secret="made-up secret")
    store = Store(spark, tmp_path / "out")
    patient = {"patient_key": pseudonymize("subject_id", 1)}
    first, second = (
        patient | {"admission_key": pseudonymize("hadm_id", hadm_id)}
        for hadm_id in (10, 11)
    )
    expected = {
        "study_patients": [patient | {"gender": "F", "age": 90}],
        "study_admissions": [
            first | dict(start_day=0, end_day=1),
            second | dict(start_day=None, end_day=-2),
        ],
        "study_icustays": [
            first
            | dict(stay_key=pseudonymize("icustay_id", 5), start_day=3, end_day=None)
        ],
        "study_diagnoses_icd": [second | {"seq_num": None, "icd9_code": "4019"}],
    }
    assert set(store) == set(expected)
    for name in store:
        assert_same_rows(collect_rows(store[name]), expected[name])
        assert all(
            b"made-up secret" not in file.read_bytes()
            for file in list_data_files(store, name)
        )
