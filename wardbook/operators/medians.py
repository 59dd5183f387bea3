"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.running import with_running_aggregates, total


def exact_medians(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the `median` of non-null values per key, averaging the middle two for even counts.

    Spark's built-in `median` holds all values of a group in one task's memory. This instead uses a
    running sum that starts at minus the group size and adds two per value in ascending order. The
    middle values are those where the sum reaches, crosses or leaves zero.
    """
    count = F.count("*")
    steps = (
        rows.filter(F.col(value_col).isNotNull())
        .groupingSets([[key], [key, value_col]], key, value_col)
        .agg(
            F.when(F.grouping(value_col) == 1, -count)
            .otherwise(2 * count)
            .alias("step")
        )
    )
    running_sums = with_running_aggregates(
        steps, [key], [value_col], balance=total(F.col("step"))
    )
    middle_rows = running_sums.filter(
        (F.col("balance") <= 0) & (F.col("balance") + F.col("step") >= 0)
    )
    return middle_rows.groupBy(key).agg(F.avg(value_col).alias("median"))
