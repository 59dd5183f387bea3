"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.files import Location

Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs compress so well that Spark's default minimum of 1 MB is too much work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Prefilter join inputs of 1 GB+ before the shuffle; an 8 MB Bloom filter fits millions of keys.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "16000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "16000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(64 << 20),
    # Spark caches 100 compiled classes by default, fewer than a single load generates.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column takes longer than running many of the queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended `SPARK_CONFIG`. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("wardbook").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new directory path that is shared by all executors and survives executor loss."""
    return f"{_create_app_dir(get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


@cache
def _create_app_dir(shared: str) -> str:
    """Create this application's subdirectory of the shared directory, to be deleted on exit."""
    app_dir = Location(SparkSession.active(), f"{shared}/wardbook-{uuid.uuid4().hex}")
    app_dir.make_temporary_folder()
    return app_dir.path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
    return sc.getCheckpointDir()


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, enables column pruning in
    later passes, and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    df.write.parquet(scratch_dir, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory; cheaper than `materialize` for small data."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
