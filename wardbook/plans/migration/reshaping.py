"""Migrate between the relational tables and the document collections."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wardbook.functions.json_text import to_json_text
from wardbook.functions.nested import convert_leaves
from wardbook.model import DAYS, DICTIONARY, NOTE, PATIENT, PATIENT_TABLES, Table
from wardbook.operators.flattening import DocumentFlattener, RowIdAssigner
from wardbook.operators.frames import union_tables
from wardbook.operators.nesting import nest_patients
from wardbook.operators.portable import portable_values, with_document_id
from wardbook.operators.ranges import KeyRanges
from wardbook.plans.loading.order import parents_first
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.layout import (
    PATIENT_LAYOUT,
    write_note_collection,
    write_patient_collection,
)
from wardbook.sources.store import Store, open_target

# A nesting task receives all its patients' admissions, stays and diagnoses, not just one row each.
_PATIENTS_PER_TASK = 20_000


def migrate_patient_documents(
    spark: SparkSession, source: Source, target: Target = None, portable: bool = True
) -> DataFrame:
    """Overwrite `patient_docs` with one nested document per row of the patients table.

    Parents with no child rows get empty arrays, and diagnoses with a null or unknown code get null
    titles. Documents are stored in the portable format by default; `portable=False` saves later
    Spark queries a conversion. Returns the written documents, with `admissions` as a JSON string.
    """
    with open_target(spark, target) as store:
        rebuild_patient_collection(store, Datasets(spark, source), portable)
    store.log_row_counts(["patient_docs"])
    documents = store["patient_docs"]
    decimal_converters = {DoubleType(): lambda days: days.cast(DAYS)}
    admissions = convert_leaves(
        F.col("admissions"), documents.schema["admissions"].dataType, decimal_converters
    )
    return documents.select(
        *PATIENT.columns, to_json_text(admissions).alias("admissions")
    )


def migrate_note_documents(
    spark: SparkSession, source: Source, target: Target = None, portable: bool = True
) -> DataFrame:
    """Overwrite `note_docs` with one flat document per note, and return the written documents.

    Notes are large and numerous, so they are stored in a separate collection rather than embedded.
    """
    with open_target(spark, target) as store:
        fill_note_collection(store, Datasets(spark, source), portable)
    store.log_row_counts(["note_docs"])
    return store["note_docs"]


def rebuild_patient_collection(
    store: Store, tables: Mapping[str, DataFrame], portable: bool
) -> None:
    """Overwrite the store's patient collection with nested documents built from `tables`."""
    tables = {table.name: tables[table.name] for table in (*PATIENT_TABLES, DICTIONARY)}
    ranges = KeyRanges.of(
        tables["patients"], PATIENT_LAYOUT.keys, _PATIENTS_PER_TASK, bounded=True
    )
    if portable:
        # Convert before nesting: flat rows use codegen, whereas values inside arrays would not.
        documents = with_document_id(
            nest_patients(tables, ranges=ranges, convert=portable_values)
        )
    else:
        documents = nest_patients(tables, ranges=ranges)
    write_patient_collection(store, documents, ranges=ranges)


def fill_note_collection(
    store: Store, tables: Mapping[str, DataFrame], portable: bool
) -> None:
    """Overwrite the store's note collection with the notes in `tables`."""
    notes = tables["noteevents"].select("row_id", *NOTE.columns)
    write_note_collection(
        store, portable_values(notes) if portable else notes, "row_id"
    )


def flatten_patient_documents(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild four relational tables from `patient_docs`, reversing the migration.

    Each array element becomes a row that inherits the IDs of its enclosing patient and admission.
    Row IDs start at 1, ordered by `subject_id` and then array position. Returns the keys of the
    written rows.
    """
    flattener = DocumentFlattener(
        partial(Datasets(spark, source).fields, "patient_docs"), "subject_id"
    )
    id_assigner = RowIdAssigner(flattener.sizes(), "subject_id")
    with open_target(spark, target) as store:

        def write_table(table: Table) -> None:
            store.replace(table.name, id_assigner.apply(table, flattener.rows(table)))

        parents_first(spark, write_table, PATIENT_TABLES)
    return union_tables(
        {table.name: store[table.name] for table in PATIENT_TABLES}
    ).select(
        "table_name",
        "row_id",
        "subject_id",
        "hadm_id",
        "icustay_id",
        "seq_num",
        "icd9_code",
    )
