"""Delete patients from the tables and collections, cascading to their dependent rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.frames import union_by_name, union_tables
from wardbook.plans.maintenance.index_upkeep import keeping_indexes
from wardbook.session import fits_broadcast, materialize, run_concurrently
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.folders import FILE_COLUMN
from wardbook.sources.rewriting import rewrite_files, read_with_file_paths
from wardbook.sources.store import Store, open_target

log = logging.getLogger(__name__)

# The key columns through which a delete cascades to each dataset.
_DELETE_KEYS = {
    **dict.fromkeys(("patients", "admissions", "patient_docs"), ("subject_id",)),
    **dict.fromkeys(
        ("icustays", "diagnoses_icd", "noteevents", "note_docs"),
        ("subject_id", "hadm_id"),
    ),
}


def delete_patients(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    condition: Column | str = "dod < TIMESTAMP_NTZ '2153-01-01'",
) -> DataFrame:
    """Delete patients whose row or document matches a condition, e.g. to enforce data retention.

    Their rows are removed from five tables and both collections. To avoid orphans, deleting an
    admission also deletes its stays, diagnoses and notes, regardless of their `subject_id`. If the
    target is not the source, all seven datasets are first copied to it.

    Only files containing a deleted row are rewritten, and all changes are committed atomically.
    The old files remain on disk until you remove them; `list_store` with `files` lists them. Any
    bucketed copy containing a deleted row is rewritten without it. Other datasets, such as
    deliveries, exports and search indexes, are not changed. Returns the deleted and kept row counts
    per patient and dataset.
    """
    datasets = Datasets(spark, source)
    with open_target(spark, target) as store, keeping_indexes(store, erase=True):
        run_concurrently(
            spark, [partial(datasets.copy_to, store, name) for name in _DELETE_KEYS]
        )
        ids_to_delete = _find_ids_to_delete(Datasets(spark, store), condition)
        tasks = [
            partial(_delete_from_dataset, store, name, ids_to_delete)
            for name in _DELETE_KEYS
        ]
        deleted_counts = dict(zip(_DELETE_KEYS, run_concurrently(spark, tasks)))

    remaining_rows = {
        name: store[name].selectExpr("subject_id", "1 AS kept") for name in _DELETE_KEYS
    }
    return (
        union_by_name([union_tables(deleted_counts), union_tables(remaining_rows)])
        .groupBy(F.col("table_name").alias("object_name"), "subject_id")
        .agg(
            F.zeroifnull(F.sum("count")).alias("deleted_rows"),
            F.count("kept").alias("kept_rows"),
        )
    )


def _find_ids_to_delete(
    datasets: Datasets, condition: Column | str
) -> dict[str, DataFrame]:
    """Return distinct ids of matching patients and their admissions, from tables and documents."""
    patient_dfs = datasets["patients"], datasets["patient_docs"]
    matches = [df.filter(condition).select("subject_id") for df in patient_dfs]
    patient_ids = materialize(union_by_name(matches).distinct(), "chosen-patients")
    embedded = datasets.fields("patient_docs", "subject_id", "admissions.hadm_id")
    admissions = union_by_name(
        [
            datasets["admissions"].select("subject_id", "hadm_id"),
            embedded.select("subject_id", F.inline("admissions")),
        ]
    )
    admission_ids = (
        admissions.join(patient_ids, "subject_id", "left_semi")
        .select("hadm_id")
        .distinct()
    )
    return {
        "subject_id": patient_ids,
        "hadm_id": materialize(admission_ids, "chosen-admissions"),
    }


def _delete_from_dataset(
    store: Store, name: str, doomed: Mapping[str, DataFrame]
) -> DataFrame:
    """Delete rows matching the ids in `doomed` and return their `count` per patient and file."""
    keys = _DELETE_KEYS[name]
    should_delete = F.coalesce(*[f"doomed_{key}" for key in keys]).isNotNull()

    def mark_deletes(df: DataFrame) -> DataFrame:
        for key in keys:
            ids = doomed[key].toDF(f"doomed_{key}")
            df = df.join(ids, F.col(key) == F.col(f"doomed_{key}"), "left")
        return df

    def apply_deletes(df: DataFrame) -> DataFrame:
        df = mark_deletes(df).filter(~should_delete)
        # After a shuffle join on the ids, repartition by source file. Otherwise every task would
        # write a small file to every range partition.
        return (
            df
            if all(fits_broadcast(doomed[key]) for key in keys)
            else df.repartition(FILE_COLUMN)
        )

    observation = Observation()
    counts = (
        mark_deletes(read_with_file_paths(store, name))
        .filter(should_delete)
        .groupBy("subject_id", FILE_COLUMN)
        .count()
    )
    counts = materialize(
        counts.observe(observation, F.collect_set(FILE_COLUMN).alias("files")),
        "deleted-rows",
    )
    rewrite_files(store, name, observation.get["files"], apply_deletes)
    log.info("replaced %d files of %s", len(observation.get["files"]), name)
    return counts.drop(FILE_COLUMN)
