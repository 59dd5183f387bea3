"""Checks for rows that violate a table's key and column constraints.

The checks use only key columns and report violations by unique row identifier. A hot key, even one
shared by a third of all rows, is therefore pre-aggregated before any shuffle or split by adaptive
query execution (AQE). Wide rows are joined only once, on a column without skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from wardbook.model import BIGINT, INT, TEXT, ForeignKey, Table
from wardbook.operators.figures import sum_or_zero
from wardbook.operators.frames import union_by_name, union_tables


def unpivot_keys(
    rows: DataFrame, key_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `key_cols` into string `key` and `value` columns, retaining `id_cols`."""
    string_keys = rows.select(
        *id_cols, *[F.col(name).cast("string") for name in key_cols]
    )
    return string_keys.unpivot(list(id_cols), list(key_cols), "key", "value")


def find_duplicate_keys(keys: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return all but the first row (by `id_cols`) for each `key` and `value`, with a `reason`."""
    first_rows = keys.groupBy("key", "value").agg(
        F.min(F.struct(*id_cols)).alias("first")
    )
    duplicates = keys.join(
        first_rows.select("key", "first.*"), ["key", *id_cols], "left_anti"
    )
    return duplicates.withColumn("reason", F.concat("key", F.lit(" was sent before")))


def orphans(rows: DataFrame, foreign_key: ForeignKey, parent: DataFrame) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in the parent table."""
    column = foreign_key.column
    return rows.filter(F.col(column).isNotNull()).join(
        parent.select(column), column, "left_anti"
    )


def find_foreign_key_violations(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return the orphaned rows for each of a table's foreign keys, with a `reason`."""
    return [
        orphans(rows, key, parents[key.parent]).withColumn(
            "reason", F.lit(f"{key.column} is not in {key.parent}")
        )
        for key in table.foreign_keys
    ]


def merge_reasons(violations: Iterable[DataFrame], id_cols: Sequence[str]) -> DataFrame:
    """Group `violations` by `id_cols` and concatenate each row's distinct reasons."""
    reasons = F.array_join(F.sort_array(F.collect_set("reason")), "; ")
    combined = union_by_name(df.select(*id_cols, "reason") for df in violations)
    return combined.groupBy(*id_cols).agg(reasons.alias("reason"))


def count_orphans(
    tables: Iterable[Table],
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the number of `orphans` for every foreign key of the given tables."""

    def count_for_key(table: Table, key: ForeignKey) -> DataFrame:
        value_counts = children[table.name].groupBy(key.column).count()
        return orphans(value_counts, key, parents[key.parent]).select(
            F.lit(table.name).alias("child_table"),
            F.lit(key.column).alias("child_column"),
            F.lit(key.parent).alias("parent_table"),
            sum_or_zero("count").alias("orphans"),
        )

    return union_by_name(
        count_for_key(table, key) for table in tables for key in table.foreign_keys
    )


def count_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Count the `violations` of each not-null, length and unique constraint of a table.

    Columns whose type differs from the table schema are also checked by the `type` rule, which
    flags failed casts and fractional values in integer columns.
    """
    checks = {}
    for field in table.fields:
        value = F.col(field.name)
        if field.required:
            checks["not_null", field.name] = value.isNull()
        if field.max_length is not None:
            checks["length", field.name] = F.length(value) > field.max_length
        source_type = rows.schema[field.name].dataType
        cast_value = value.try_cast(field.type)
        if field.type not in (TEXT, source_type):
            may_truncate = field.type in (INT, BIGINT) and isinstance(
                source_type, FractionalType
            )
            cast_failed = (
                ~cast_value.eqNullSafe(value) if may_truncate else cast_value.isNull()
            )
            checks["type", field.name] = value.isNotNull() & cast_failed

    counts = [
        F.struct(*map(F.lit, rule), F.count_if(violated))
        for rule, violated in checks.items()
    ]
    results = rows.agg(F.inline(F.array(*counts)))
    for column in table.unique_columns:
        key = F.col(column).try_cast(table.schema[column].dataType)
        duplicate_count = F.count(key) - F.count_distinct(key)
        results = results.union(
            rows.agg(F.lit("unique"), F.lit(column), duplicate_count)
        )
    return union_tables({table.name: results.toDF("rule", "column_name", "violations")})
