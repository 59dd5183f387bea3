"""Ingestion of delivered CSV files from the `csv_records` dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import NOTES, TABLES, Table
from wardbook.operators.constraints import (
    find_foreign_key_violations,
    unpivot_keys,
    merge_reasons,
    find_duplicate_keys,
)
from wardbook.operators.decoding import filter_valid, decode_csv_records, refused
from wardbook.operators.frames import union_tables
from wardbook.plans.loading.order import parents_first
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import Store, open_target

_FILE_KEY = ["delivery_no", "target_table"]
_RECORD_KEY = ["delivery_no", "record_no"]


def create_tables(store: Store) -> None:
    """Drop the six tables from a store and recreate them as empty tables with their schemas."""
    for table in TABLES.values():
        store.create(table.name, table.schema)


def load_csv_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Recreate the six tables and load each delivered CSV file on an all-or-nothing basis.

    A record is invalid if it does not match its table's schema, duplicates a key of an earlier
    well-formed record, or references a parent row that was not loaded. One invalid record rejects
    its whole file, which can cascade to files of child tables. `refused_csv_<table>` lists the
    invalid records with their rejection reasons. Returns one report row per file.
    """
    records = Datasets(spark, source)["csv_records"]
    decoded_df = decode_csv_records(records, list(TABLES.values())).drop(
        "csv_text", "faults"
    )
    decoded_df = materialize(decoded_df, "csv-records", partition_by="target_table")
    with open_target(spark, target) as store:
        create_tables(store)
        parents_first(
            spark, lambda table: _load_files(store, decoded_df, table), TABLES.values()
        )
    return _build_file_report(records, store)


def _load_files(store: Store, decoded_df: DataFrame, table: Table) -> None:
    rows = decoded_df.filter(F.col("target_table") == table.name).select(
        *_RECORD_KEY, "reason", f"{table.name}.*"
    )
    well_formed_df = filter_valid(rows)
    violations = [
        refused(rows),
        find_duplicate_keys(
            unpivot_keys(well_formed_df, table.unique_columns, _RECORD_KEY), _RECORD_KEY
        ),
        *find_foreign_key_violations(well_formed_df, table, store),
    ]
    store.replace(f"refused_csv_{table.name}", merge_reasons(violations, _RECORD_KEY))
    rejected_files = store[f"refused_csv_{table.name}"].select("delivery_no").distinct()
    store.append(
        table.name,
        rows.join(rejected_files, "delivery_no", "left_anti").select(*table.columns),
    )


def _build_file_report(records: DataFrame, store: Store) -> DataFrame:
    record_counts = records.groupBy(*_FILE_KEY).agg(
        F.count_if(F.col("record_no") != 1).alias("records")
    )
    rejected_df = union_tables({name: store[f"refused_csv_{name}"] for name in TABLES})
    error_stats = rejected_df.groupBy(
        "delivery_no", F.col("table_name").alias("target_table")
    ).agg(
        F.count("*").alias("bad_records"), F.min("record_no").alias("first_bad_record")
    )
    loaded_rows = F.when(F.col("bad_records") == 0, F.col("records")).otherwise(0)
    report = record_counts.join(error_stats, _FILE_KEY, "left").fillna(
        0, ["bad_records"]
    )
    return report.withColumn("loaded_rows", loaded_rows)


def read_csv_notes(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Parse the delivered note CSV files into typed rows, without checking key constraints.

    Text is preserved verbatim. Malformed records are quarantined individually in
    `refused_csv_records`.
    """
    decoded_df = decode_csv_records(Datasets(spark, source)["csv_records"], [NOTES])
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("csv_text"))
    decoded_df = materialize(
        decoded_df.withColumn("csv_text", rejected_text).drop("faults"), "csv-notes"
    )
    with open_target(spark, target) as store:
        store.replace("refused_csv_records", refused(decoded_df).drop(NOTES.name))
    return filter_valid(decoded_df).select("delivery_no", f"{NOTES.name}.*")
