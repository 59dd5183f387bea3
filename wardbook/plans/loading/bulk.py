"""Bulk loading of the relational tables with foreign key enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import TABLES, Table
from wardbook.operators.constraints import find_foreign_key_violations, merge_reasons
from wardbook.operators.figures import combine_metrics, row_counts
from wardbook.plans.loading.csv_loads import create_tables
from wardbook.plans.loading.order import parents_first
from wardbook.plans.maintenance.table_indexes import write_table_layouts
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import Store, open_target


def bulk_load_tables(
    spark: SparkSession, source: Source, target: Target = None, index: bool = False
) -> DataFrame:
    """Recreate and load the six tables in dependency order, rejecting rows with no loaded parent.

    Rejected rows are written to `refused_<table>` with the foreign keys they violate. With `index`,
    the loaded tables get the same layouts as from `index_tables` before they are published. Returns
    the source, loaded and rejected row counts per table.
    """
    data = Datasets(spark, source)
    source_tables = {name: data[name] for name in TABLES}
    with open_target(spark, target) as store:
        create_tables(store)
        parents_first(
            spark,
            lambda table: _load(store, source_tables[table.name], table),
            TABLES.values(),
        )
        if index:
            write_table_layouts(store, Datasets(spark, store))
    loaded_tables = {name: store[name] for name in TABLES}
    counts = combine_metrics(
        [
            row_counts(source_tables, "offered_rows"),
            row_counts(loaded_tables, "loaded_rows"),
        ],
        "table_name",
    )
    return counts.withColumn(
        "refused_rows", F.col("offered_rows") - F.col("loaded_rows")
    )


def _load(store: Store, rows: DataFrame, table: Table) -> None:
    if not table.foreign_keys:
        store.replace(table.name, rows)
        return
    # Find orphan rows using only the key columns. Once materialized, Spark usually sees that they
    # are small enough to broadcast, so the full rows are copied to the target without a shuffle.
    violations = merge_reasons(
        find_foreign_key_violations(rows, table, store), ["row_id"]
    )
    store.replace_sifted(
        table.name, rows.join(materialize(violations, "orphans"), "row_id", "left")
    )
