"""Load delivered JSON into the relational tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import NOTES, PATIENT, PATIENT_TABLES, SCHEMAS, Table
from wardbook.operators.decoding import decode_patient_files, decode_exploded_records
from wardbook.operators.frames import empty_frame, union_tables
from wardbook.plans.loading.deliveries import (
    REJECTED_RECORDS,
    NoteDelivery,
    PatientDelivery,
    PatientFileDelivery,
    exclude_rejected_records,
)
from wardbook.plans.loading.ledger import RecordLedger
from wardbook.plans.loading.order import parents_first
from wardbook.session import run_concurrently
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.delivered_files import read_code_mapping, read_unwrapped
from wardbook.sources.store import Store, open_target

_REJECTED_DIAGNOSES = "refused_json_diagnoses"
_ROW_KEYS = (
    "table_name",
    "row_id",
    "subject_id",
    "hadm_id",
    "icustay_id",
    "seq_num",
    "icd9_code",
)


def load_patient_json(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite four tables from nested patient JSON, repairing codes and assigning row ids.

    An entire record is rejected if it is malformed or has a duplicate patient, admission or stay
    id. If a repaired code is not in the dictionary, only that diagnosis is rejected. Missing flags
    default to 0. Returns the keys, start time and death flag of every written row.
    """
    with open_target(spark, target) as store:
        load_patient_tables(store, Datasets(spark, source))
    return _read_loaded_rows(store).select(
        *_ROW_KEYS,
        "start_time",
        F.coalesce("expire_flag", "hospital_expire_flag").alias("flag"),
    )


def load_patient_files(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    json_folder: str | None = None,
    mapping_file: str | None = None,
) -> DataFrame:
    """Load patient JSON files in any of four envelope formats, like `load_patient_json`.

    By default, reads the source's `patient_json_files` and repairs codes with its
    `icd9_code_mapping`. With `json_folder`, reads files of any size from that folder and repairs
    codes only if `mapping_file` is given: a JSON object mapping raw codes to corrected codes. The
    dictionary always comes from the source. Rejected rows are stored with their `file_no`. Returns
    the keys, file number and start time of every written row.
    """
    datasets = Datasets(spark, source)
    if mapping_file:
        mapping = read_code_mapping(spark, mapping_file)
    elif json_folder or "icd9_code_mapping" not in datasets:
        mapping = empty_frame(spark, SCHEMAS["icd9_code_mapping"])
    else:
        mapping = datasets["icd9_code_mapping"]
    if json_folder:
        decoded = decode_exploded_records(read_unwrapped(spark, json_folder), PATIENT)
    else:
        decoded = decode_patient_files(datasets["patient_json_files"])
    delivery = PatientFileDelivery(decoded)
    with open_target(spark, target) as store:
        _write_patient_tables(store, delivery, mapping, datasets["d_icd_diagnoses"])
        for name in (REJECTED_RECORDS, _REJECTED_DIAGNOSES):
            store.replace(
                name, store[name].join(delivery.files.drop("subject_id"), "record_no")
            )
    rows = _read_loaded_rows(store).join(
        exclude_rejected_records(delivery.files, store), "subject_id"
    )
    return rows.select(*_ROW_KEYS[:2], "file_no", *_ROW_KEYS[2:], "start_time")


def load_patient_tables(store: Store, datasets: Datasets) -> PatientDelivery:
    """Overwrite the store's four patient tables with the valid data from `patient_json`."""
    delivery = PatientDelivery(datasets["patient_json"], defaults=True)
    _write_patient_tables(
        store, delivery, datasets["icd9_code_mapping"], datasets["d_icd_diagnoses"]
    )
    return delivery


def _write_patient_tables(
    store: Store, delivery: PatientDelivery, mapping: DataFrame, dictionary: DataFrame
) -> None:
    ledger = RecordLedger(delivery, mapping, dictionary)

    def write_table(table: Table) -> None:
        store.replace(table.name, ledger.rows(table))

    def write_rejected_rows() -> None:
        store.replace(REJECTED_RECORDS, delivery.refused_records(ledger.refusals()))
        store.replace(_REJECTED_DIAGNOSES, ledger.unknown_diagnoses())

    write_all_tables = partial(parents_first, store.spark, write_table, PATIENT_TABLES)
    run_concurrently(store.spark, [write_rejected_rows, write_all_tables])


def _read_loaded_rows(store: Store) -> DataFrame:
    table_names = [table.name for table in PATIENT_TABLES]
    store.log_row_counts(table_names)
    rows = union_tables({name: store[name] for name in table_names})
    return rows.withColumn("start_time", F.coalesce("dob", "admittime", "intime"))


def load_note_json(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the notes table from note JSON files and return the written table.

    Row ids follow input order. A missing `iserror` defaults to 0 and a missing `text` to the empty
    string. Notes are not deduplicated, and patient and admission references are not validated.
    """
    delivery = NoteDelivery(Datasets(spark, source)["note_json_files"])
    with open_target(spark, target) as store:
        store.replace(NOTES.name, delivery.numbered(store))
    store.log_row_counts([NOTES.name])
    return store[NOTES.name]
