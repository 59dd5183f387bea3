"""Skew-resistant running aggregates and consecutive row numbering.

A window function processes each group in a single task. Here a large group is split across tasks:

1. Range partitioning splits the sorted rows into slices of similar size. The rows are materialized
   with their slice id, so that later passes and retried tasks all see the same assignment.
2. A window function runs within each group and slice.
3. Only the first and last group of a slice can span other slices. Their aggregates over preceding
   slices, at most two rows per slice, are joined back and combined with the window results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from wardbook.functions.nested import array_literal
from wardbook.operators.ranges import RANGE_COLUMN
from wardbook.session import materialize

# `monotonically_increasing_id` stores the partition id above these low-order bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be re-aggregated or combined pairwise."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 if there are no preceding values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def lowest(value: Column) -> RunningAggregate:
    """Define a running minimum, which is null if there are no preceding values."""
    return RunningAggregate(value, F.min, F.least)


def highest(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null if there are no preceding values."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows with the same `keys`.

    Rows are sorted by `order` ascending, nulls first. Tied rows land in the same slice, so `order`
    should end with a unique column.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced = materialize(partitioned, "slices")
    num_slices = len(sliced.inputFiles())

    carry_in = dict.fromkeys(aggregates, F.lit(None))
    if num_slices > 1:
        grouped = sliced.withColumn("_group", F.struct(*keys) if keys else F.lit(0))
        carry_in_df = F.broadcast(_compute_slice_carry_in(grouped, aggregates))
        # Hash partitioning would assign several slices to some tasks and leave others empty.
        repartitioned = grouped.repartitionById(num_slices, "_slice")
        sliced = repartitioned.join(carry_in_df, ["_slice", "_group"], "left")
        carry_in = {name: F.col("_carried")[name] for name in aggregates}

    slice_window = _preceding_rows_window(["_slice", *keys], order)
    running_columns = [
        agg.combine(carry_in[name], agg.aggregate(agg.value).over(slice_window)).alias(
            name
        )
        for name, agg in aggregates.items()
    ]
    return sliced.select(*rows.columns, *running_columns)


def with_prefix_sums(partitioned: DataFrame, order: str, **values: Column) -> DataFrame:
    """Add an exclusive prefix sum of each value to rows range-partitioned by their unique `order`.

    Runs as a single job with no shuffle: each range's totals are observed during the write.
    """
    range_window = _preceding_rows_window([RANGE_COLUMN], [order])
    observation = Observation()
    local_sums = {
        name: F.zeroifnull(F.sum(value).over(range_window))
        for name, value in values.items()
    }
    is_last = (
        F.lead(order).over(Window.partitionBy(RANGE_COLUMN).orderBy(order)).isNull()
    )
    totals = F.struct(
        RANGE_COLUMN,
        *[(local_sums[name] + value).alias(name) for name, value in values.items()],
    )
    summed = partitioned.withColumns({**local_sums, "_totals": F.when(is_last, totals)})
    observed = summed.observe(
        observation, F.collect_list("_totals").alias("totals")
    ).drop("_totals")
    materialized = materialize(observed, "running-totals")

    totals_by_range = {row[RANGE_COLUMN]: row for row in observation.get["totals"]}

    def get_range_offset(name: str) -> Column:
        range_totals = (
            totals_by_range[i][name] if i in totals_by_range else 0
            for i in range(max(totals_by_range, default=0))
        )
        return array_literal(list(accumulate(range_totals, initial=0)), "array<long>")[
            F.col(RANGE_COLUMN)
        ]

    return materialized.withColumns(
        {name: F.col(name) + get_range_offset(name) for name in values}
    ).drop(RANGE_COLUMN)


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str = "row_id", after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from `after + 1`, ordered by unique, non-null columns.

    Only the `order` columns are sorted. The numbers are then joined back to the full-width rows.
    """
    row_indexes = with_running_aggregates(
        rows.select(*order), [], order, **{name: total(F.lit(1))}
    )
    return rows.join(
        row_indexes.withColumn(name, F.col(name) + (after + 1)), list(order)
    )


def number_in_groups(
    rows: DataFrame,
    key: str,
    order: Sequence[Column | str],
    name: str,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 0 within each of a few large groups, shuffling rows once.

    `ties` are tie-breakers for `order`. They are not sampled, so their values can be large.
    """
    ordered = rows.repartitionByRange(key, *order).sortWithinPartitions(
        key, *order, *ties
    )
    indexed = materialize(
        ordered.withColumn(name, F.monotonically_increasing_id()), "ordered"
    )
    run_key = F.struct(
        F.col(key).alias("key"), F.shiftright(name, _POSITION_BITS).alias("slice")
    )
    run_stats = indexed.groupBy(run_key.alias("run")).agg(
        F.min(name).alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.zeroifnull(
        F.sum("n").over(_preceding_rows_window(["run.key"], ["first"]))
    )

    temp_column = f"_{uuid.uuid4().hex}"
    offsets = run_stats.select(
        F.struct("run", (preceding_count - F.col("first")).alias("shift")).alias(
            temp_column
        )
    )
    joined = indexed.join(
        materialize(offsets, "shifts"), run_key == F.col(temp_column)["run"]
    )
    return joined.withColumn(name, F.col(name) + F.col(temp_column)["shift"]).drop(
        temp_column
    )


def number_by_position(rows: DataFrame, file: str, name: str = "row_id") -> DataFrame:
    """Assign consecutive row numbers from 1, ordered by `file` and the unique `position` within it.

    Only one bitmask per 64 positions is sorted and joined back, rather than one number per row.
    """
    position_bit = F.expr("shiftleft(1L, position % 64)")
    with_blocks = rows.withColumn("_block", F.expr("position div 64"))
    masks = with_blocks.groupBy(file, "_block").agg(
        F.bit_or(position_bit).alias("_mask")
    )
    offsets = with_running_aggregates(
        masks, [], [file, "_block"], _before=total(F.bit_count("_mask"))
    )
    rank_in_block = F.expr("bit_count(shiftleft(_mask, 63 - position % 64))")
    joined = with_blocks.join(offsets, [file, "_block"])
    return joined.select(*rows.columns, (F.col("_before") + rank_in_block).alias(name))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_carry_in(
    sliced: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the first and last group of each slice over all preceding slices."""
    boundary_groups = sliced.groupBy("_slice").agg(
        F.explode(F.array_distinct(F.array(F.min("_group"), F.max("_group")))).alias(
            "_group"
        )
    )
    partial_aggregates = (
        F.broadcast(boundary_groups)
        .join(sliced, ["_slice", "_group"])
        .groupBy("_slice", "_group")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    group_window = _preceding_rows_window(["_group"], ["_slice"])
    carry_in = [
        agg.aggregate(name).over(group_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return partial_aggregates.select(
        "_slice", "_group", F.struct(*carry_in).alias("_carried")
    )
