"""Convert delivered JSON or stored tables to SQL scripts for a relational database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import MissingInputError
from wardbook.functions.sql_text import insert_statement
from wardbook.model import DIAGNOSES, NOTES, PATIENT_TABLES, TABLES
from wardbook.operators.codes import repair_codes
from wardbook.operators.flattening import RowIdAssigner
from wardbook.operators.frames import empty_frame, union_tables
from wardbook.operators.running import with_running_aggregates, total
from wardbook.plans.loading.deliveries import NoteDelivery, PatientDelivery
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.exports import STATEMENTS_PER_SCRIPT, write_scripts
from wardbook.sources.store import open_target


def convert_patient_json_to_sql(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    candidates: Sequence[str] = ("patient_json_corrected", "patient_json"),
    script_size: int = STATEMENTS_PER_SCRIPT,
) -> DataFrame:
    """Write `patient_scripts`, which populate four tables from nested patient JSON.

    Reads the first of `candidates` present in the source, so a corrected delivery takes precedence
    over the original. Every well-formed record is converted, including duplicates: key constraints
    are left to the database. Codes are repaired, missing flags default to 0, and timestamps are
    preserved as delivered. Returns the INSERT statements.
    """
    datasets = Datasets(spark, source)
    records = datasets.first_present(candidates)
    if records is None:
        raise MissingInputError(f"the source has none of {', '.join(candidates)}")
    delivery = PatientDelivery(records, defaults=True, times_as_sent=True)
    rows_by_table = {table: delivery.rows(table) for table in PATIENT_TABLES}
    rows_by_table[DIAGNOSES] = repair_codes(
        rows_by_table[DIAGNOSES], datasets["icd9_code_mapping"]
    )
    with open_target(spark, target) as store:
        id_assigner = RowIdAssigner(delivery.set_aside(store), "record_no")
        tables = {
            table.name: id_assigner.apply(table, rows_by_table[table])
            for table in PATIENT_TABLES
        }
        statements = _build_insert_statements(tables)
        write_scripts(store, "patient_scripts", statements, script_size)
    return statements


def convert_note_json_to_sql(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    candidates: Sequence[str] = ("note_json_files_corrected", "note_json_files"),
    script_size: int = STATEMENTS_PER_SCRIPT,
) -> DataFrame:
    """Write `note_scripts`, which populate the notes table from JSON files.

    Accepts any of four envelope formats. Notes are optional: if the source has none of the
    `candidates`, any existing scripts are dropped and no error is raised. Returns the INSERT
    statements.
    """
    files = Datasets(spark, source).first_present(candidates)
    with open_target(spark, target) as store:
        if files is None:
            statements = _build_insert_statements(
                {NOTES.name: empty_frame(spark, NOTES.schema)}
            )
            store.drop("note_scripts")
        else:
            notes = NoteDelivery(files, times_as_sent=True).numbered(store)
            statements = _build_insert_statements({NOTES.name: notes})
            write_scripts(store, "note_scripts", statements, script_size)
    return statements.drop("table_name")


def dump_tables_to_sql(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    script_size: int = STATEMENTS_PER_SCRIPT,
) -> DataFrame:
    """Dump the rows of all six tables to `table_scripts` and return the INSERT statements."""
    datasets = Datasets(spark, source)
    statements = _build_insert_statements({name: datasets[name] for name in TABLES})
    # Stored row ids may be sparse, so assign statements to scripts by rank.
    ranked = with_running_aggregates(
        statements, ["table_name"], ["row_id"], earlier=total(F.lit(1))
    )
    ranked = ranked.withColumn("row_id", F.col("earlier") + 1)
    with open_target(spark, target) as store:
        write_scripts(store, "table_scripts", ranked, script_size)
    return statements


def _build_insert_statements(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_tables(
        {
            name: df.select(
                "row_id", insert_statement(name, df.schema).alias("statement")
            )
            for name, df in tables.items()
        }
    )
