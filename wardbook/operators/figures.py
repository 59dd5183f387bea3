"""Small reports of labelled metrics, computed in a single scan of each large input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import union_by_name


def aggregate_metrics(
    rows: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate `rows` into one row per `label`. All labels must define the same metrics."""
    structs = [
        F.struct(
            F.lit(label).alias("label"),
            *[value.alias(name) for name, value in metrics.items()],
        )
        for label, metrics in aggregates.items()
    ]
    return rows.agg(F.inline(F.array(*structs)))


def combine_metrics(reports: Iterable[DataFrame], label_col: str) -> DataFrame:
    """Combine several reports into one row per label, summing each metric."""
    combined = union_by_name(reports)
    totals = [F.sum(name).alias(name) for name in combined.columns if name != "label"]
    return combined.groupBy(F.col("label").alias(label_col)).agg(*totals)


def row_counts(frames: Mapping[str, DataFrame], metric_name: str) -> DataFrame:
    """Return the row count of each labelled DataFrame in the column `metric_name`."""
    return union_by_name(
        rows.agg(F.lit(label).alias("label"), F.count("*").alias(metric_name))
        for label, rows in frames.items()
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of `value`, or 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(value))
