"""Store-level maintenance: reset a store before a reload and list its contents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.model import COLLECTIONS, RECORD_TABLES, TABLES
from wardbook.operators.figures import combine_metrics, row_counts
from wardbook.session import run_concurrently
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.rewriting import superseded_paths
from wardbook.sources.store import Store, open_target


def clear_tables(store: Store) -> None:
    """Truncate the five patient record tables, child tables first. Keep the code dictionary."""
    for table in reversed(RECORD_TABLES):
        store.create(table.name, table.schema)


def drop_collections(store: Store) -> None:
    """Drop both document collections if they exist."""
    for name in COLLECTIONS:
        store.drop(name)


def reset_stores(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Truncate the five record tables and drop both collections, keeping the code dictionary.

    If the target differs from the source, all eight datasets are first copied to it. Returns the
    state of each dataset before and after the reset, as read from the target.
    """
    data = Datasets(spark, source)
    names = [*TABLES, *COLLECTIONS]
    with open_target(spark, target) as store:
        run_concurrently(
            spark,
            [partial(data.copy_to, store, name) for name in names if name in data],
        )
    before = Store(spark, store.root)
    with store:
        clear_tables(store)
        drop_collections(store)
    after = Store(spark, store.root)

    counts = [
        row_counts(
            {name: before.get(name, spark.range(0)) for name in names}, "rows_before"
        ),
        row_counts(
            {name: after[name] for name in names if name in after}, "rows_after"
        ),
    ]
    exists_after = F.col("rows_after").isNotNull().alias("exists_after")
    metrics = combine_metrics(counts, "object_name")
    return metrics.select("object_name", "rows_before", exists_after, "rows_after")


def list_store(spark: SparkSession, store: str, files: bool = False) -> DataFrame:
    """List a store's dataset directories and whether each is current or superseded.

    A superseded directory still contains patient data and can be deleted once no job is running.
    If `files` is true, also list superseded files and subdirectories within current directories.
    """
    opened_store = Store(spark, store)
    is_current_by_path = opened_store.inventory() | dict.fromkeys(
        superseded_paths(opened_store) if files else (), False
    )
    return spark.createDataFrame(
        list(is_current_by_path.items()), "folder string, current boolean"
    )
