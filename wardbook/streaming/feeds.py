"""Shared streaming helpers for using a stored dataset as a source and a store as a sink."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardbook.session import overridden
from wardbook.sources.files import Location
from wardbook.sources.store import Store

log = logging.getLogger(__name__)

DEFAULT_NUM_BATCHES = 3
_MIN_FILES_PER_BATCH = 4

# Cap the micro-batch size so that a failed batch is cheap to retry, however large the dataset.
_MAX_FILES_PER_BATCH = 1_000


def get_state_store_config(num_partitions: int) -> dict[str, str]:
    """Return the state store settings, which Spark fixes when a query first starts.

    Each partition writes state files on every micro-batch, so the partition count used for batch
    jobs is too high.
    """
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def follow(
    store: Store,
    job_name: str,
    rows: DataFrame,
    dedup_key: Column,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return `rows` as a stream of about `num_batches` micro-batches, or more for large inputs.

    A micro-batch contains at least one whole file, so the rows are first staged as enough files in
    the store. Each run appends only rows whose `dedup_key` is not already staged. The staged files
    themselves track progress, so a failure at any point causes no data loss or duplicates.
    """
    staging_dir = Location(store.spark, f"{store.root}/_feeds/{job_name}")
    is_first_run = not staging_dir.names("part-*")
    if not is_first_run:
        staged_keys_df = (
            store.spark.read.schema(rows.schema)
            .parquet(staging_dir.path)
            .select(dedup_key.alias("fed"))
        )
        rows = rows.join(staged_keys_df, dedup_key == F.col("fed"), "left_anti")
    new_row_count = rows.count()
    if new_row_count or is_first_run:
        rows_per_file = new_row_count // (num_batches * _MIN_FILES_PER_BATCH) + 1
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir.path, mode="append"
        )
    log.info(
        "%s is fed %d new rows through %s", job_name, new_row_count, staging_dir.path
    )
    files_per_batch = min(
        math.ceil(len(staging_dir.names("part-*")) / num_batches), _MAX_FILES_PER_BATCH
    )
    reader = store.spark.readStream.schema(rows.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        staging_dir.path
    )


def delivery_dedup_key(sequence_column: str) -> Column:
    """Return a deduplication key made of a JSON payload's sequence number and content hash.

    The number alone is not enough, because a replacement payload may reuse it.
    """
    return F.struct(sequence_column, F.xxhash64("json_text").alias("content"))


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, Store], None],
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch to the store exactly once.

    The store commits a batch's changes atomically with its batch ID. If the query stops before
    Spark checkpoints that batch, the replayed batch is detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        current_store = Store(store.spark, store.root)
        if batch_id <= current_store.last_batches.get(job_name, -1):
            # A stateful query rebuilds its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with current_store:
            process_batch(batch_df, current_store)
            current_store.last_batches[job_name] = batch_id

    checkpoint_path = f"{store.root}/_streams/{job_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch_once)


def run_available_now(
    writer: DataStreamWriter, store: Store, spark_conf: Mapping[str, str] | None = None
) -> Store:
    """Process all available data and return the updated store.

    `spark_conf` applies only to this query, which copies the session configuration on start.
    """
    with overridden(store.spark, spark_conf or {}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return Store(store.spark, store.root)
