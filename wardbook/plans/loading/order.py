"""Load related tables in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import SparkSession

from wardbook.model import TABLE_LOAD_STAGES, Table
from wardbook.session import run_concurrently


def parents_first(
    spark: SparkSession, fill: Callable[[Table], None], tables: Collection[Table]
) -> None:
    """Call `fill` for each table after its parents, running independent tables concurrently."""
    for stage in TABLE_LOAD_STAGES:
        run_concurrently(
            spark, [partial(fill, table) for table in stage if table in tables]
        )
