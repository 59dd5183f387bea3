"""Schema-agnostic helpers to create, union and convert DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wardbook.functions.nested import Conversion, convert_leaves, contains_any_type


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    ]
    return spark.range(0).select(*null_columns).limit(0)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), frames
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables, prepending a `table_name` column that identifies each row's source."""
    return union_by_name(
        rows.select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def convert_values(
    rows: DataFrame, conversions: Mapping[DataType, Conversion]
) -> DataFrame:
    """Convert the values of the given types in all columns, including nested fields."""
    return rows.withColumns(
        {
            field.name: convert_leaves(F.col(field.name), field.dataType, conversions)
            for field in rows.schema
            if contains_any_type(field.dataType, conversions)
        }
    )
