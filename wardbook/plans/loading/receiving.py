"""Ingest delivered files into a store for downstream validation and loading."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import MissingInputError
from wardbook.operators.figures import row_counts
from wardbook.sources import delivered_files
from wardbook.sources.files import Location
from wardbook.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_CSV_FILES = "refused_csv_files"

# The column that records input order in each raw dataset.
_SEQUENCE_COLUMNS = {
    "patient_json": "record_no",
    "note_json_files": "file_no",
    "csv_records": "delivery_no",
}


def ingest_files(
    spark: SparkSession,
    target: str,
    patient_json: Sequence[str] = (),
    patient_json_lines: Sequence[str] = (),
    note_json: Sequence[str] = (),
    csv: Sequence[str] = (),
    code_mapping: Sequence[str] = (),
    append: bool = False,
) -> DataFrame:
    """Store delivered files as raw datasets, without validation, and return their row counts.

    Each input is an optional list of candidate files or folders. The first path that exists is
    read, so a corrected delivery can be listed before the one it replaces. Files in the CSV input
    whose names match no table are listed in `refused_csv_files`.

    With `append`, the files are added as a new delivery whose sequence numbers continue from the
    stored maximum. A code mapping always overwrites the stored one.
    """
    if patient_json and patient_json_lines:
        raise ValueError("give patient records either as JSON files or as JSON Lines")
    inputs = (
        ("patient_json", delivered_files.read_json_records, patient_json),
        ("patient_json", delivered_files.read_json_lines, patient_json_lines),
        ("note_json_files", delivered_files.read_json_files, note_json),
        ("csv_records", delivered_files.read_csv_deliveries, csv),
        (REJECTED_CSV_FILES, delivered_files.stray_files, csv),
        ("icd9_code_mapping", delivered_files.read_code_mapping, code_mapping),
    )
    raw_datasets = {
        name: reader(spark, _find_first_existing_path(spark, candidates))
        for name, reader, candidates in inputs
        if candidates
    }
    if not raw_datasets:
        raise ValueError("no files to receive")
    with Store(spark, target) as store:
        for name, rows in raw_datasets.items():
            if append and name in store and name != "icd9_code_mapping":
                store.append(name, _continue_numbering(rows, store, name))
            else:
                store.replace(name, rows)
    if csv and (rejected_count := store[REJECTED_CSV_FILES].count()):
        log.warning(
            "%d files are named after no table; see %s",
            rejected_count,
            REJECTED_CSV_FILES,
        )
    counts = row_counts({name: store[name] for name in raw_datasets}, "row_count")
    return counts.withColumnRenamed("label", "dataset")


def _continue_numbering(rows: DataFrame, store: Store, name: str) -> DataFrame:
    if name not in _SEQUENCE_COLUMNS:
        return rows
    offset = store[name].agg(F.zeroifnull(F.max(_SEQUENCE_COLUMNS[name]))).first()[0]
    return rows.withColumn(
        _SEQUENCE_COLUMNS[name], F.col(_SEQUENCE_COLUMNS[name]) + offset
    )


def _find_first_existing_path(spark: SparkSession, candidates: Sequence[str]) -> str:
    for path in candidates:
        if Location(spark, path).exists():
            return path
    raise MissingInputError(f"none of {', '.join(candidates)} exists")
