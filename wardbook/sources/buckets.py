"""Bucketed copies of a dataset, which can be joined on their bucket key without a shuffle.

The files live in the store. Spark only gets bucketing metadata from a catalog, so each session
registers a copy as an external table on first read. Later inserts are written as delta parts, which
are partitions of that table. Deletes are also written as delta parts and are subtracted within each
bucket on read. A copy is invalidated when one of its source datasets changes, unless the change
goes through `wardbook.sources.upkeep`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.sources.files import Location
from wardbook.sources.store import Store

# Column holding the number of source rows that each pre-aggregated row represents.
ROW_COUNT_COLUMN = "tally"

_PART_COLUMN = "part_no"


class BucketedCopy(TypedDict):
    """Store metadata for a bucketed copy.

    `reads` lists the columns used from each source table. `parts` maps each part's directory to its
    row count, which is negative for deletes. A single task reads an entire bucket, so `room` limits
    how many more rows can be added for any one key.
    """

    key: str
    buckets: int
    columns: dict[str, str]
    reads: dict[str, list[str]]
    room: int
    parts: dict[str, int]


def add_delta_part(
    store: Store, name: str, bucketed_copy: BucketedCopy, rows: DataFrame, sign: int = 1
) -> BucketedCopy | None:
    """Write `rows` as an insert or delete delta; return the metadata, or None if a key exceeds `room`."""
    key_counts_df = rows.groupBy(bucketed_copy["key"]).count()
    row_count, max_rows_per_key = (
        key_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_rows_per_key > bucketed_copy["room"]:
        return None
    if bucketed_copy["parts"] and not row_count:
        return bucketed_copy
    parts = bucketed_copy["parts"] | {
        write_part(store, name, bucketed_copy, rows): sign * row_count
    }
    return bucketed_copy | {
        "parts": parts,
        "room": bucketed_copy["room"] - max_rows_per_key,
    }


def write_part(
    store: Store, name: str, bucketed_copy: BucketedCopy, rows: DataFrame
) -> str:
    """Write one sorted file per bucket and return the directory relative to the store root."""
    part_dir = store.new_folder(name)
    bucket_key = bucketed_copy["key"]
    num_buckets = bucketed_copy["buckets"]
    location = Location(store.spark, part_dir).qualified()
    typed_df = rows.select(
        *[
            F.col(column).cast(data_type)
            for column, data_type in bucketed_copy["columns"].items()
        ]
    )
    writer = (
        typed_df.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    writer.saveAsTable(_table_name([location]), "parquet", path=location)
    return part_dir.removeprefix(f"{store.root}/")


def read_bucketed(
    store: Store, name: str, label: str, columns: list[str]
) -> DataFrame | None:
    """Read the dataset's bucketed copy `label`, or return None if it is absent or lacks a column."""
    bucketed_copy = store.copies(name).get(label)
    if bucketed_copy is None or not set(columns) <= bucketed_copy["columns"].keys():
        return None
    return read_bucketed_copy(store, bucketed_copy)


def read_bucketed_copy(store: Store, bucketed_copy: BucketedCopy) -> DataFrame:
    """Read a copy with deletes applied. Identical rows share a bucket, so no shuffle is needed."""
    parts_df = _read_numbered_parts(store, bucketed_copy, bucketed_copy["parts"])
    delete_parts = [
        part_no
        for part_no, count in enumerate(bucketed_copy["parts"].values())
        if count < 0
    ]
    if not delete_parts:
        return parts_df.drop(_PART_COLUMN)
    weight = (
        F.col(ROW_COUNT_COLUMN)
        if ROW_COUNT_COLUMN in bucketed_copy["columns"]
        else F.lit(1)
    )
    net_count = F.sum(
        F.when(F.col(_PART_COLUMN).isin(delete_parts), -weight).otherwise(weight)
    )
    return resolve_row_counts(
        bucketed_copy,
        parts_df.groupBy(*value_columns(bucketed_copy)).agg(
            net_count.alias(ROW_COUNT_COLUMN)
        ),
    )


def value_columns(bucketed_copy: BucketedCopy) -> list[str]:
    """Return the copy's columns, excluding `ROW_COUNT_COLUMN`."""
    return [column for column in bucketed_copy["columns"] if column != ROW_COUNT_COLUMN]


def resolve_row_counts(bucketed_copy: BucketedCopy, counts_df: DataFrame) -> DataFrame:
    """Keep rows with a positive count, repeating each by its count unless the copy is pre-aggregated."""
    positive_df = counts_df.filter(F.col(ROW_COUNT_COLUMN) > 0)
    if ROW_COUNT_COLUMN in bucketed_copy["columns"]:
        return positive_df
    return positive_df.withColumn(
        ROW_COUNT_COLUMN, F.explode(F.sequence(F.lit(1), ROW_COUNT_COLUMN))
    ).drop(ROW_COUNT_COLUMN)


def read_parts(
    store: Store, bucketed_copy: BucketedCopy, part_dirs: Iterable[str]
) -> DataFrame:
    """Read the given parts of a copy as one bucketed table, without applying deletes."""
    return _read_numbered_parts(store, bucketed_copy, part_dirs).drop(_PART_COLUMN)


def _read_numbered_parts(
    store: Store, bucketed_copy: BucketedCopy, part_dirs: Iterable[str]
) -> DataFrame:
    spark = store.spark
    bucket_key = bucketed_copy["key"]
    locations = [
        Location(spark, f"{store.root}/{part_dir}").qualified()
        for part_dir in part_dirs
    ]
    table_name = _table_name(locations)
    is_partitioned = len(locations) > 1
    if not spark.catalog.tableExists(table_name):
        columns_ddl = ", ".join(map(" ".join, bucketed_copy["columns"].items()))
        partition_clause = (
            f"PARTITIONED BY ({_PART_COLUMN} int)" if is_partitioned else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet {partition_clause}"
            f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {bucketed_copy['buckets']:d} BUCKETS"
            " LOCATION {location}",
            location=locations[0],
        )
    if not is_partitioned:
        return spark.table(table_name)
    # The table's creator may not have added the partitions yet, and it reads as empty without them.
    location_params = {
        f"part{part_no}": location for part_no, location in enumerate(locations)
    }
    partition_specs = [
        f"PARTITION ({_PART_COLUMN} = {part_no}) LOCATION {{{param}}}"
        for part_no, param in enumerate(location_params)
    ]
    spark.sql(
        f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}",
        **location_params,
    )
    return spark.table(table_name)


def _table_name(locations: list[str]) -> str:
    return f"wardbook_{hashlib.sha256(repr(locations).encode()).hexdigest()[:32]}"
