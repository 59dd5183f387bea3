"""Insert delivered rows into the related tables, validating each record individually."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import TABLES, Table
from wardbook.operators.constraints import (
    find_foreign_key_violations,
    unpivot_keys,
    find_duplicate_keys,
)
from wardbook.operators.decoding import filter_valid, decode_csv_records, refused
from wardbook.operators.frames import union_by_name
from wardbook.plans.loading.order import parents_first
from wardbook.plans.maintenance.index_upkeep import keeping_indexes
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import Store, open_target
from wardbook.sources.upkeep import insert_into

# Columns available when a patient, admission or note is first entered.
DEFAULT_INSERT_COLUMNS = {
    "patients": "row_id subject_id gender dob".split(),
    "admissions": (
        "row_id subject_id hadm_id admittime dischtime admission_type admission_location "
        "discharge_location insurance language religion marital_status ethnicity"
    ).split(),
    "noteevents": "row_id subject_id hadm_id chartdate category description text".split(),
}

_RECORD_KEY = ["delivery_no", "record_no"]


def insert_related_rows(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    columns: Mapping[str, Sequence[str]] = DEFAULT_INSERT_COLUMNS,
) -> DataFrame:
    """Insert the records in `csv_records` that pass validation into the populated tables.

    `columns` maps table names to the columns to insert; those tables' other columns are set to
    null. Returns each record's `outcome`, which is the first match among `malformed`, `duplicate`
    (a key is already stored or appears in an earlier well-formed record), `orphan` (a parent row
    is neither stored nor inserted) and `inserted`. Rejected records are written to
    `refused_insert_<table>` with a reason. Rerunning the job inserts nothing.
    """
    for name, insert_columns in columns.items():
        _validate_column_list(name, insert_columns)
    data = Datasets(spark, source)
    decoded = decode_csv_records(data["csv_records"], list(TABLES.values())).drop(
        "faults"
    )
    decoded = materialize(decoded, "offered-rows", partition_by="target_table")
    outcomes = {}
    with open_target(spark, target) as store, keeping_indexes(store):

        def insert_table_rows(table: Table) -> None:
            data.copy_to(store, table.name)
            candidates = _select_candidate_rows(
                decoded, table, columns.get(table.name, table.columns)
            )
            outcomes[table.name] = _insert_valid_rows(store, table, candidates)

        parents_first(spark, insert_table_rows, TABLES.values())
    return union_by_name(
        outcomes[name].withColumn("target_table", F.lit(name)) for name in TABLES
    ).select("delivery_no", "target_table", "record_no", "row_id", "outcome")


def _validate_column_list(name: str, insert_columns: Sequence[str]) -> None:
    if name not in TABLES or set(insert_columns) - set(TABLES[name].columns):
        raise ValueError(
            f"there is no table {name} with the columns {', '.join(insert_columns)}"
        )
    missing = [
        f.name
        for f in TABLES[name].fields
        if f.required and f.name not in insert_columns
    ]
    if missing:
        raise ValueError(f"{name} cannot do without {', '.join(missing)}")


def _select_candidate_rows(
    decoded: DataFrame, table: Table, insert_columns: Sequence[str]
) -> DataFrame:
    null_columns = {
        f.name: F.lit(None).cast(f.type)
        for f in table.fields
        if f.name not in insert_columns
    }
    table_records = decoded.filter(F.col("target_table") == table.name)
    return table_records.select(
        *_RECORD_KEY, "csv_text", "reason", f"{table.name}.*"
    ).withColumns(null_columns)


def _insert_valid_rows(store: Store, table: Table, candidates: DataFrame) -> DataFrame:
    well_formed = filter_valid(candidates)
    existing_key_conflicts = [
        well_formed.join(store[table.name], key, "left_semi").withColumn(
            "reason", F.lit(f"{key} is already in {table.name}")
        )
        for key in table.unique_columns
    ]
    batch_duplicates = find_duplicate_keys(
        unpivot_keys(well_formed, table.unique_columns, _RECORD_KEY), _RECORD_KEY
    )
    violations_by_outcome = {
        "malformed": [refused(candidates)],
        "duplicate": [*existing_key_conflicts, batch_duplicates],
        "orphan": find_foreign_key_violations(well_formed, table, store),
    }
    ranked_violations = union_by_name(
        violations.select(
            *_RECORD_KEY,
            F.lit(rank).alias("rank"),
            F.lit(outcome).alias("outcome"),
            "reason",
        )
        for rank, outcome in enumerate(violations_by_outcome)
        for violations in violations_by_outcome[outcome]
    )
    first_violation_agg = F.min(F.struct("rank", "outcome", "reason")).alias("first")
    first_violations = ranked_violations.groupBy(*_RECORD_KEY).agg(first_violation_agg)
    rejects_table = f"refused_insert_{table.name}"
    valid_row_id = F.when(F.col("reason").isNull(), F.col("row_id")).alias("row_id")
    reject_columns = (
        *_RECORD_KEY,
        valid_row_id,
        "first.outcome",
        "first.reason",
        "csv_text",
    )
    store.replace(
        rejects_table,
        candidates.join(first_violations, _RECORD_KEY).select(*reject_columns),
    )

    inserted = well_formed.join(store[rejects_table], _RECORD_KEY, "left_anti")
    insert_into(store, table.name, inserted.select(*table.columns))
    inserted_outcomes = inserted.select(
        *_RECORD_KEY, "row_id", F.lit("inserted").alias("outcome")
    )
    return union_by_name([store[rejects_table], inserted_outcomes])
