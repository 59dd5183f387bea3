"""Range partitioning with reusable boundaries, computed once from the id columns alone.

`repartitionByRange` samples its input, which evaluates the upstream plan twice, and it does not
expose its boundaries. These boundaries come from a scan of the key columns instead. Several tables
can then be co-partitioned, aggregated per range and written to files named by range, all in a
single shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.nested import array_literal

# The column that holds each row's range index.
RANGE_COLUMN = "_range"
# Null ids are partitioned as `LOWEST_ID`.
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

_SAMPLES_PER_RANGE = 60
# Smaller ranges do not justify the overhead of a separate task and file.
_MIN_ROWS_PER_RANGE = 1_500


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges over integer `keys`, defined by their `starts` and the `highest` first key.

    With a composite key, the rows of a skewed first key can span multiple ranges.
    """

    keys: Sequence[str]
    starts: Sequence[Sequence[int]]
    highest: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_range: int,
        num_ranges: int | None = None,
        *,
        bounded: bool = False,
    ) -> KeyRanges:
        """Split `rows` into `num_ranges` ranges of similar size, by default based on the row count.

        If `bounded`, honor `rows_per_range` even if the ranges outnumber the shuffle partitions.
        """
        first_key = _to_sort_key(keys[0])
        size, min_id, max_id = rows.agg(
            F.count("*"), F.min(first_key), F.max(first_key)
        ).collect()[0]
        get_range_count = bounded_range_count if bounded else range_count
        num_ranges = num_ranges or get_range_count(
            rows.sparkSession, size, rows_per_range
        )
        return cls.sampled(rows, keys, size, num_ranges, min_id or 0, max_id or 0)

    @classmethod
    def sampled(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        size: int,
        num_ranges: int,
        min_id: int = LOWEST_ID,
        max_id: int = HIGHEST_ID,
    ) -> KeyRanges:
        """Compute range boundaries from a sample of `rows`, given their row count `size`.

        The number of keys collected to the driver scales only with `num_ranges`.
        """
        starts = {(min_id, *[LOWEST_ID] * (len(keys) - 1))}
        if num_ranges > 1 and size:
            fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / size)
            # PySpark ignores the `seed` keyword unless `fraction` is also passed by keyword.
            sample = (
                rows.select(*map(_to_sort_key, keys))
                .sample(fraction=fraction, seed=0)
                .collect()
            )
            sample = sorted(map(tuple, sample))
            starts |= {
                sample[len(sample) * i // num_ranges]
                for i in range(1, num_ranges)
                if sample
            }
        return cls(keys, sorted(starts), max_id)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add `RANGE_COLUMN` and repartition `rows` into one partition per range.

        Grouping by `RANGE_COLUMN` then needs no further shuffle. Neither does joining two
        DataFrames partitioned this way, as long as `RANGE_COLUMN` is one of the join keys.
        """
        starts = array_literal(self.starts, "array<array<long>>")
        key = F.array(*map(_to_sort_key, self.keys))
        range_index = F.col(RANGE_COLUMN)
        # Binary search, unrolled into plain projections so that it uses codegen and is non-nullable.
        rows = rows.withColumn(RANGE_COLUMN, F.lit(0))
        for bit in reversed(range((len(self.starts) - 1).bit_length())):
            candidate = range_index + (1 << bit)
            at_or_after_start = F.get(starts, candidate) <= key
            rows = rows.withColumn(
                RANGE_COLUMN,
                F.when(at_or_after_start, candidate).otherwise(range_index),
            )
        return rows.repartitionById(len(self.starts), RANGE_COLUMN)

    def id_bounds(self) -> tuple[Column, Column]:
        """Return the inclusive lower and upper bounds on the first key for each row's range.

        Expects rows partitioned by `deal`. A bound is widened for any row that falls outside it.
        """
        lower_bounds = [start[0] for start in self.starts]
        upper_bounds = [
            *(lower - (len(self.keys) == 1) for lower in lower_bounds[1:]),
            self.highest,
        ]
        lower, upper = (
            array_literal(bounds, "array<long>")[F.col(RANGE_COLUMN)]
            for bounds in (lower_bounds, upper_bounds)
        )
        # Rows can be inserted into a live database between computing the bounds and writing.
        key = _to_sort_key(self.keys[0])
        return (
            F.when(key < lower, LOWEST_ID).otherwise(lower),
            F.when(key > upper, HIGHEST_ID).otherwise(upper),
        )


def range_count(spark: SparkSession, size: int, rows_per_range: int) -> int:
    """Return a range count for `size` rows, based on the available cores and shuffle settings."""
    max_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        return max_ranges
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_RANGE
    )
    return min(max_ranges, max(1, parallelism, math.ceil(size / rows_per_range)))


def bounded_range_count(spark: SparkSession, size: int, rows_per_range: int) -> int:
    """Like `range_count`, but exceed the shuffle partition count to honor `rows_per_range`."""
    return max(
        range_count(spark, size, rows_per_range), math.ceil(size / rows_per_range)
    )


def _to_sort_key(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(LOWEST_ID))
