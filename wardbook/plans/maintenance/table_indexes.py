"""Partition and bucket the loaded tables for the clinical queries, in place of database indexes.

Each table is range-partitioned by its lookup key and gets bucketed copies for joins: a full copy
where a query returns its rows, and otherwise row counts grouped by the few columns that queries
filter on. Pre-aggregating reduces a skewed admission with a third of all notes to a few rows.
Join indexes serve the queries that join from an admission's child rows to its patient.
"""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import DICTIONARY
from wardbook.operators.frames import union_by_name
from wardbook.operators.ranges import range_count
from wardbook.plans.clinical.join_indexes import JOIN_INDEXES, JoinIndex
from wardbook.session import materialize, run_concurrently
from wardbook.sources.buckets import (
    ROW_COUNT_COLUMN,
    BucketedCopy,
    read_bucketed,
    add_delta_part,
)
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.folders import Layout
from wardbook.sources.layout import write_clustered
from wardbook.sources.store import Store, open_target

log = logging.getLogger(__name__)

_PATIENT_LAYOUT = Layout(
    ("subject_id", "row_id"), ("subject_id",), rows_per_range=5_000_000
)
LAYOUTS = {
    **dict.fromkeys(
        ("patients", "admissions", "icustays", "diagnoses_icd"), _PATIENT_LAYOUT
    ),
    "noteevents": Layout(("hadm_id", "row_id"), ("hadm_id",)),
}
# Each spec is (table, bucket key). Count copies also list their additional grouping columns.
FULL_COPY_SPECS = (
    ("patients", "subject_id"),
    ("admissions", "hadm_id"),
    ("icustays", "subject_id"),
)
COUNT_COPY_SPECS = (
    ("admissions", "subject_id", "discharge_location"),
    ("icustays", "hadm_id"),
    ("diagnoses_icd", "hadm_id", "icd9_code", "seq_num"),
    ("noteevents", "hadm_id", "category", "iserror"),
)
ROWS_PER_BUCKET = 2_000_000


def index_tables(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rewrite five tables so that lookups read few files and joins on their keys avoid a shuffle.

    Row values are unchanged. In-place insert, update and delete jobs maintain the layouts and
    copies. A reloaded or truncated table loses its copies until this job is rerun. Each bucket is
    read by a single task, so a copy is skipped if any key value exceeds the bucket row limit.
    Returns the row count of each stored representation of each table.
    """
    with open_target(spark, target) as store:
        write_table_layouts(store, Datasets(spark, source), buckets)

    def build_report_row(name: str, form: str, key: str, df: DataFrame) -> DataFrame:
        count_df = df.agg(*map(F.lit, (name, form, key)), F.count("*"))
        return count_df.toDF("table_name", "form", "key_column", "row_count")

    report_rows = [
        build_report_row(name, "ranges", layout.keys[0], store[name])
        for name, layout in LAYOUTS.items()
    ]
    for name in LAYOUTS:
        for label, copy in store.copies(name).items():
            form = "buckets" if label == copy["key"] else label
            report_rows.append(
                build_report_row(
                    name, form, copy["key"], read_bucketed(store, name, label, [])
                )
            )
    return union_by_name(report_rows)


def write_table_layouts(
    store: Store, data: Datasets, buckets: int | None = None
) -> None:
    """Write the tables in `data` to the store as range partitions, then build bucketed copies."""
    tables = {name: data[name] for name in LAYOUTS}
    steps = [
        partial(write_clustered, store, name, tables[name], LAYOUTS[name])
        for name in tables
    ]
    run_concurrently(
        store.spark, [*steps, partial(data.copy_to, store, DICTIONARY.name)]
    )
    buckets = buckets or range_count(
        store.spark, store.row_count("admissions"), ROWS_PER_BUCKET
    )

    def write_bucketed_copy(
        name: str,
        label: str,
        key: str,
        df: DataFrame,
        source_columns: dict[str, list[str]],
    ) -> None:
        row_limit = max(ROWS_PER_BUCKET, math.ceil(store.row_count(name) / buckets))
        columns = dict(df.dtypes)
        empty_copy = BucketedCopy(
            key=key,
            buckets=buckets,
            columns=columns,
            reads=source_columns,
            room=row_limit,
            parts={},
        )
        if copy := add_delta_part(store, name, empty_copy, df):
            store.copies(name)[label] = copy
        else:
            log.warning(
                "%s gets no copy %s, as one %s has over %d rows",
                name,
                label,
                key,
                row_limit,
            )

    def write_full_copy(name: str, key: str) -> None:
        write_bucketed_copy(
            name, key, key, store[name], {name: store.schema(name).names}
        )

    def write_count_copy(name: str, key: str, *columns: str) -> None:
        counts = (
            store[name].groupBy(key, *columns).agg(F.count("*").alias(ROW_COUNT_COLUMN))
        )
        write_bucketed_copy(
            name, key, key, materialize(counts, "tally"), {name: [key, *columns]}
        )

    def write_join_index(index: JoinIndex) -> None:
        joined = index.build(Datasets(store.spark, store))
        write_bucketed_copy(
            "admissions", index.label, "subject_id", joined, index.reads
        )

    steps = [partial(write_full_copy, *spec) for spec in FULL_COPY_SPECS]
    run_concurrently(
        store.spark,
        steps + [partial(write_count_copy, *spec) for spec in COUNT_COPY_SPECS],
    )
    run_concurrently(
        store.spark, [partial(write_join_index, index) for index in JOIN_INDEXES]
    )
