"""Insert new patients and rows. In-place inserts write only the new rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import ConstraintViolationError
from wardbook.functions.nested import flattened_size
from wardbook.model import PATIENT_TABLES, TABLES, Table
from wardbook.operators.changes import get_max_row_id
from wardbook.operators.constraints import (
    count_orphans,
    count_violations,
    unpivot_keys,
    merge_reasons,
    find_duplicate_keys,
)
from wardbook.operators.counting import COUNTED_PATHS, embedded_counts
from wardbook.operators.decoding import filter_valid, decode_patient_records, refused
from wardbook.operators.figures import combine_metrics, row_counts
from wardbook.operators.flattening import RowIdAssigner
from wardbook.operators.frames import union_by_name, union_tables
from wardbook.plans.loading.deliveries import REJECTED_RECORDS, PatientDelivery
from wardbook.plans.loading.order import parents_first
from wardbook.plans.maintenance.index_upkeep import keeping_indexes
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.layout import write_patient_collection
from wardbook.sources.store import open_target
from wardbook.sources.upkeep import insert_into


def insert_patients_into_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append the patients in `patient_json` to four existing tables, continuing their row ids.

    Values are inserted as delivered. An entire record is rejected if it is malformed or if one of
    its patient, admission or stay ids is already stored or appears earlier in the input, so reruns
    are idempotent. Returns the keys of the inserted rows.
    """
    datasets = Datasets(spark, source)
    delivery = PatientDelivery(datasets["patient_json"], defaults=False)
    key_violations = delivery.repeating_keys(), delivery.colliding_with(datasets)
    inserted = {}
    with open_target(spark, target) as store, keeping_indexes(store):
        id_assigner = RowIdAssigner(
            delivery.set_aside(store, *key_violations), "record_no"
        )

        def append_to_table(table: Table) -> None:
            max_row_id = get_max_row_id(datasets[table.name])
            datasets.copy_to(store, table.name)
            new_rows = id_assigner.apply(table, delivery.rows(table), max_row_id)
            insert_into(store, table.name, new_rows)
            inserted[table] = store[table.name].filter(F.col("row_id") > max_row_id)

        parents_first(spark, append_to_table, PATIENT_TABLES)
    return union_tables(
        {table.name: inserted[table] for table in PATIENT_TABLES}
    ).select("table_name", "row_id", "subject_id", "hadm_id", "icustay_id", "seq_num")


def insert_patients_into_documents(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append the first well-formed record of each new patient to `patient_docs`, as delivered.

    The schema gains the fields `_mode` and `admissions.notes`, which are null for existing
    documents. Returns a summary of every document in the resulting collection.
    """
    datasets = Datasets(spark, source)
    existing_docs = datasets["patient_docs"]
    decoded = decode_patient_records(datasets["patient_json"], defaults=False)
    staged = materialize(
        decoded.select("record_no", "reason", "document_in_full.*"), "documents"
    )
    well_formed = filter_valid(staged)
    rejections = [
        refused(staged),
        find_duplicate_keys(
            unpivot_keys(well_formed, ["subject_id"], ["record_no"]), ["record_no"]
        ),
        well_formed.join(existing_docs, "subject_id", "left_semi").withColumn(
            "reason", F.lit("subject_id is already in patient_docs")
        ),
    ]
    with open_target(spark, target) as store:
        reasons = merge_reasons(rejections, ["record_no"])
        store.replace(
            REJECTED_RECORDS, reasons.join(datasets["patient_json"], "record_no")
        )
        accepted = well_formed.join(
            store[REJECTED_RECORDS].select("record_no"), "record_no", "left_anti"
        )
        new_documents = datasets.as_stored(
            "patient_docs", accepted.drop("record_no", "reason")
        )
        datasets.copy_to(store, "patient_docs")
        write_patient_collection(store, new_documents, append=True)

    documents = Datasets(spark, store).fields(
        "patient_docs",
        *(
            "subject_id",
            "gender",
            "dob",
            "_mode",
            "admissions.notes.category",
            *COUNTED_PATHS,
        ),
    )
    return documents.join(
        accepted.select("subject_id", "record_no"), "subject_id", "left"
    ).select(
        "subject_id",
        "gender",
        "dob",
        F.col("record_no").isNotNull().alias("inserted"),
        F.col("_mode").alias("mode"),
        *embedded_counts("admission_count", "icustay_count", "diagnosis_count"),
        flattened_size("admissions.notes").alias("note_count"),
    )


def insert_rows(
    spark: SparkSession, source: Source, new_rows: Source, target: Target = None
) -> DataFrame:
    """Atomically insert rows with caller-supplied `row_id` values into any of the six tables.

    `new_rows` is keyed by table name, and missing columns are filled with null. Raises
    `ConstraintViolationError` if any row violates a constraint. Returns the inserted and total row
    counts per table.
    """
    datasets = Datasets(spark, source)
    new_datasets = Datasets(spark, new_rows)
    tables = [table for table in TABLES.values() if table.name in new_datasets]
    if not tables:
        raise ValueError("new_rows holds none of the six tables")
    raw_dfs = {
        table.name: _add_missing_columns(new_datasets[table.name], table)
        for table in tables
    }
    typed_dfs = {
        table.name: _cast_to_schema(raw_dfs[table.name], table) for table in tables
    }
    _validate_insert(datasets, raw_dfs, typed_dfs, tables)

    with open_target(spark, target) as store, keeping_indexes(store):

        def append_to_table(table: Table) -> None:
            datasets.copy_to(store, table.name)
            insert_into(store, table.name, typed_dfs[table.name])

        parents_first(spark, append_to_table, tables)
    updated_dfs = {name: store[name] for name in typed_dfs}
    counts = [
        row_counts(typed_dfs, "inserted_rows"),
        row_counts(updated_dfs, "total_rows"),
    ]
    return combine_metrics(counts, "table_name")


def _add_missing_columns(rows: DataFrame, table: Table) -> DataFrame:
    unknown_columns = [name for name in rows.columns if name not in table.columns]
    if unknown_columns:
        raise ValueError(
            f"{table.name} has no column named {', '.join(unknown_columns)}"
        )
    missing_fields = [field for field in table.fields if field.name not in rows.columns]
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.type) for field in missing_fields}
    )


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    return rows.select(
        *[F.col(field.name).try_cast(field.type) for field in table.fields]
    )


def _validate_insert(
    datasets: Datasets,
    raw_dfs: Mapping[str, DataFrame],
    typed_dfs: Mapping[str, DataFrame],
    tables: list[Table],
) -> None:
    """Validate only the new rows, so existing constraint violations do not block an insert."""
    reports = [count_violations(raw_dfs[table.name], table) for table in tables]
    for table in tables:
        for column in table.unique_columns:
            conflicts = typed_dfs[table.name].join(
                datasets[table.name], column, "left_semi"
            )
            reports.append(
                conflicts.select(
                    F.lit(table.name), F.lit("unique"), F.lit(column), F.count("*")
                )
            )
    parents = {
        name: (
            union_by_name([datasets[name], typed_dfs[name]])
            if name in typed_dfs
            else datasets[name]
        )
        for name in {key.parent for table in tables for key in table.foreign_keys}
    }
    if parents:
        orphan_counts = count_orphans(tables, typed_dfs, parents)
        reports.append(
            orphan_counts.select(
                "child_table", F.lit("parent"), "child_column", "orphans"
            )
        )

    violation_counts = union_by_name(
        report.toDF(*reports[0].columns) for report in reports
    )
    violation_text = F.format_string(
        "%s.%s breaks rule %s in %d rows",
        "table_name",
        "column_name",
        "rule",
        "violations",
    )
    message_expr = F.array_join(F.sort_array(F.collect_list(violation_text)), "; ")
    error_message = (
        violation_counts.filter(F.col("violations") > 0).agg(message_expr).first()[0]
    )
    if error_message:
        raise ConstraintViolationError(error_message)
