"""Shared column expressions, and helpers that add operator results to documents of any schema."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import materialize, overridden

WHITESPACE = " \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def get_row_key_columns() -> dict[str, Column]:
    """Return the join keys that match results to their source rows, even with duplicate ids."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "version": F.xxhash64(sanitized_text()),
    }


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and a non-null `text` from the documents."""
    columns = {**get_row_key_columns(), "text": sanitized_text()}
    return documents.select(*[value.alias(name) for name, value in columns.items()])


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def has_words(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE)) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it on every lambda call."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping half-open spans and return them sorted."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge(starts, ends)
        ),
    )


def total_span_length(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def generate_temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"spare_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_name = generate_temp_column_name()
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup(
    rows: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup_df` and add the fields of the struct that `build_result` returns.

    `build_result` receives the matching row as a struct, or null if there is none. `join_keys` maps
    the unique key columns of `lookup_df` to expressions over `rows`. The join is null-safe.
    """
    temp_name = generate_temp_column_name()
    match = F.col(temp_name)
    # Compute the keys before the join so their source columns do not have to be shuffled.
    left_keys = {f"{temp_name}_{key}": value for key, value in join_keys.items()}
    join_condition = [
        F.col(column).eqNullSafe(match[key])
        for column, key in zip(left_keys, join_keys)
    ]
    joined = rows.withColumns(left_keys).join(
        lookup_df.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_struct_fields(joined, build_result(match)).drop(temp_name, *left_keys)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to the shared directory and clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(df.sparkSession, cleanup_conf):
        return materialize(df, label)


def release_spark_resources(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection to free unused plans, broadcasts and shuffle state."""
    gc.collect()
    spark._jvm.System.gc()


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null ids and invalid or conflicting labels."""
    label = F.col(column).cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")
