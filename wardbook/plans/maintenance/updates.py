"""Update and upsert rows in the relational tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.errors import ConstraintViolationError
from wardbook.model import ADMISSIONS, NOTES, TABLES
from wardbook.operators.changes import get_latest_per_key, update_where, upsert
from wardbook.plans.loading.deliveries import PatientDelivery
from wardbook.plans.maintenance.index_upkeep import keeping_indexes
from wardbook.session import fits_broadcast, materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.folders import FILE_COLUMN
from wardbook.sources.layout import append_rows
from wardbook.sources.rewriting import rewrite_files, read_with_file_paths
from wardbook.sources.store import Store, open_target
from wardbook.sources.upkeep import changing_only

log = logging.getLogger(__name__)

# The default update sets one radiology note's text so that it matches the keyword search.
_SAMPLE_CONDITION = "row_id = 2 AND category = 'Radiology'"
_SAMPLE_TEXT = (
    "Patient presents with chest pain. "
    "Chest X-ray ordered to evaluate lung fields and rule out pneumonia."
)


def update_table(
    spark: SparkSession,
    source: Source,
    table: str,
    condition: Column | str,
    assignments: Mapping[str, object],
    target: Target = None,
) -> DataFrame:
    """Apply `UPDATE table SET assignments WHERE condition` and log the number of updated rows.

    An in-place update rewrites only files that contain a matching row, and none if nothing matches.
    Key columns cannot be assigned, and text that exceeds its column's maximum length raises
    `ConstraintViolationError`. Returns the full table after the update, with an `updated` flag.
    """
    definition = TABLES[table]
    key_columns = {
        *definition.unique_columns,
        *(key.column for key in definition.foreign_keys),
    }
    if not assignments.keys() <= set(definition.columns) - key_columns:
        raise ValueError(
            f"only the columns of {table} that are not keys can be assigned"
        )
    condition = F.expr(condition) if isinstance(condition, str) else condition
    data = Datasets(spark, source)
    store = open_target(spark, target)
    apply_update = partial(update_where, condition=condition, assignments=assignments)
    rows = apply_update(data[table])

    length_checks = {
        field.name: F.count_if(F.length(field.name) > field.max_length)
        for field in definition.fields
        if field.name in assignments and field.max_length is not None
    }
    in_place = data.is_in(store)
    existing = (
        read_with_file_paths(store, table)
        if in_place
        else data[table].withColumn(FILE_COLUMN, F.lit(""))
    )
    aggregates = F.count("*"), F.collect_set(FILE_COLUMN), *length_checks.values()
    updated_count, files, *violation_counts = (
        apply_update(existing.filter(condition)).agg(*aggregates).first()
    )
    if any(violation_counts):
        raise ConstraintViolationError(
            f"too long for {', '.join(compress(length_checks, violation_counts))}"
        )
    with store:
        if in_place:
            with keeping_indexes(store), changing_only(store, table, assignments):
                rewrite_files(store, table, files, apply_update)
        else:
            store.replace(table, rows.drop("updated"))
    log.info("updated %d rows of %s", updated_count, table)
    return rows


def update_note_text(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    condition: Column | str = _SAMPLE_CONDITION,
    text: Column | str = _SAMPLE_TEXT,
) -> DataFrame:
    """Set the text of the notes that match `condition`, leaving all other values unchanged."""
    return update_table(spark, source, NOTES.name, condition, {"text": text}, target)


def upsert_admissions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert the latest record for each admission in `patient_json` into the admissions table.

    An in-place upsert rewrites only files that contain an updated admission, and preserves the
    table's layout and bucketed copies. Returns the merged table with each row's `action`: `keep`,
    `update` or `insert`.
    """
    data = Datasets(spark, source)
    delivery = PatientDelivery(data["patient_json"], defaults=True)
    with open_target(spark, target) as store:
        delivery.set_aside(store)
        latest = get_latest_per_key(
            delivery.rows(ADMISSIONS), "hadm_id", ["record_no", "position"]
        )
        merged = upsert(data[ADMISSIONS.name], latest, ADMISSIONS)
        if data.is_in(store):
            changes = merged.filter(F.col("action") != "keep").drop("action")
            _upsert_by_key(store, ADMISSIONS.name, "hadm_id", changes)
        else:
            store.replace(ADMISSIONS.name, merged.drop("action"))
    return merged


def _upsert_by_key(store: Store, name: str, key: str, rows: DataFrame) -> None:
    """Delete stored rows with matching keys and append `rows`, whose partitions may differ."""
    rows = materialize(rows, name)
    keys = materialize(rows.select(key).distinct(), "replaced-keys")
    (files,) = (
        read_with_file_paths(store, name)
        .join(keys, key, "left_semi")
        .agg(F.collect_set(FILE_COLUMN))
        .first()
    )

    def drop_replaced_rows(existing: DataFrame) -> DataFrame:
        remaining = existing.join(keys, key, "left_anti")
        # After a shuffle join, every task would write a small file to every range partition.
        return remaining if fits_broadcast(keys) else remaining.repartition(FILE_COLUMN)

    with keeping_indexes(store):
        rewrite_files(store, name, files, drop_replaced_rows)
        append_rows(store, name, rows)
