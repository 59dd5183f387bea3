"""End-to-end migration job: load delivered JSON into tables, then build the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import CountMismatchError
from wardbook.model import DICTIONARY, NOTES
from wardbook.operators.constraints import find_foreign_key_violations
from wardbook.operators.figures import combine_metrics, row_counts
from wardbook.plans.loading.deliveries import NoteDelivery, PatientDelivery
from wardbook.plans.loading.json_loads import load_patient_tables
from wardbook.plans.migration.reshaping import (
    fill_note_collection,
    rebuild_patient_collection,
)
from wardbook.plans.quality.reconciliation import count_table_and_document_rows
from wardbook.session import run_concurrently
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import Store, open_target


def migrate_end_to_end(
    spark: SparkSession, source: Source, target: Target = None, portable: bool = True
) -> DataFrame:
    """Load delivered JSON into five tables, build both collections from them and reconcile counts.

    Patients are loaded as in `load_patient_json`. Notes must also reference a loaded patient and
    admission. Changes are committed to the target only if every stage succeeds and all table and
    document counts match. Returns the input (`offered`), table and document counts per entity.
    """
    data = Datasets(spark, source)
    store = open_target(spark, target)

    def load_patients() -> PatientDelivery:
        return load_patient_tables(store, data)

    def stage_notes() -> NoteDelivery:
        return NoteDelivery(data["note_json_files"])

    def migrate_patients() -> None:
        data.copy_to(store, DICTIONARY.name)
        rebuild_patient_collection(store, store, portable)

    def migrate_notes() -> None:
        orphans = find_foreign_key_violations(notes.well_formed, NOTES, store)
        store.replace(NOTES.name, notes.numbered(store, *orphans))
        fill_note_collection(store, store, portable)

    with store:
        patients, notes = run_concurrently(spark, [load_patients, stage_notes])
        run_concurrently(spark, [migrate_patients, migrate_notes])
        report = store.replace_report(
            "migration_report", _build_entity_counts(store, patients, notes)
        )
        mismatch = report.filter(F.col("table_rows") != F.col("document_rows")).first()
        if mismatch is not None:
            raise CountMismatchError(f"the migration lost or gained rows: {mismatch}")
    return report


def _build_entity_counts(
    store: Store, patients: PatientDelivery, notes: NoteDelivery
) -> DataFrame:
    input_counts = [
        patients.totals("offered"),
        row_counts({NOTES.name: notes.well_formed}, "offered"),
    ]
    return combine_metrics(
        [*input_counts, *count_table_and_document_rows(Datasets(store.spark, store))],
        "entity",
    )
