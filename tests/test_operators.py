"""Test the skew-resistant operators against brute-force reference implementations."""

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from wardbook.operators.components import connected_components
from wardbook.operators.intervals import MAX_LISTED, IntervalLookup
from wardbook.operators.join_keys import bloom_filter_condition
from wardbook.operators.medians import exact_medians
from wardbook.operators.running import (
    with_running_aggregates,
    highest,
    lowest,
    number_rows,
    total,
)


@pytest.fixture(autouse=True)
def many_slices(settings):
    """Prevent Spark from coalescing the small test data into one partition."""
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: a third of the rows share one key and time; another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN hash(id) % 50 END AS time",
        "CASE WHEN id % 5 > 0 THEN hash(id, 1) END AS value",
    )


def test_running_aggregates_match_window_functions(skewed):
    value = F.col("value")
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        ["time", "id"],
        sum=total(value),
        min=lowest(value),
        max=highest(value),
    )
    key_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "sum": F.zeroifnull(F.sum(value).over(preceding_window)),
            "min": F.min(value).over(preceding_window),
            "max": F.max(value).over(preceding_window),
        }
    )
    assert_same_rows(result_df, collect_rows(expected_df))

    task_rows = result_df.select(
        "key", "sum", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in task_rows if row.key == "hot"}) >= 4


@pytest.mark.parametrize("count", [0, 1, 9, 5_000])
def test_row_numbers_have_no_gaps(spark, count):
    keys_df = spark.range(count).select(F.xxhash64("id").alias("key"))
    numbered_rows = sorted(
        map(tuple, number_rows(keys_df, ["key"], after=10).collect())
    )
    assert [row_id for _, row_id in numbered_rows] == list(range(11, 11 + count))


def test_medians_are_exact(skewed):
    times_by_key = {}
    for row in skewed.filter("time IS NOT NULL").collect():
        times_by_key.setdefault(row.key, []).append(row.time)
    expected = [
        {"key": key, "median": statistics.median(times)}
        for key, times in times_by_key.items()
    ]
    assert_same_rows(exact_medians(skewed, "key", "time"), expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(1_000, 1_300), 300)
    components = [list(range(-100, 100)), shuffled_nodes, [5_000, 5_001, 5_002, 5_000]]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])]
    edges += [(2_250, spoke) for spoke in range(2_000, 2_500)] + [(9_000, 9_000)]
    components.append(list(range(2_000, 2_500)))

    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
        ),
        [
            {"node": node, "component": min(nodes), "size": len(set(nodes))}
            for nodes in components
            for node in set(nodes)
        ],
    )


def test_interval_lookup_finds_highest_ranked_covering_interval_under_skew(spark):
    rng = random.Random(2)

    def random_timestamp() -> datetime:
        scale = rng.choice([1, 1, 10**3, 10**9, 10**13])
        return datetime(1970, 1, 1) + timedelta(
            microseconds=rng.randint(-40, 40) * scale
        )

    keys = [0] + [1] * MAX_LISTED + [2] * (MAX_LISTED + 1) + [3] * 600
    intervals = []
    for rank, key in zip(rng.sample(range(len(keys)), len(keys)), keys):
        start = random_timestamp()
        ends = [start, start + timedelta(microseconds=rng.randrange(9))] * 9 + [
            random_timestamp()
        ]
        intervals.append((key, start, None if rank < 20 else rng.choice(ends), rank))
    points = [
        (point_id, rng.randrange(5), random_timestamp()) for point_id in range(3_000)
    ]

    def find_max_rank(key: int, ts: datetime) -> int | None:
        ranks = (
            r
            for k, start, end, r in intervals
            if k == key and start <= ts <= (end or ts)
        )
        return max(ranks, default=None)

    intervals_df = spark.createDataFrame(
        [*intervals, (3, None, None, 10**6)],
        "key int, start timestamp_ntz, end timestamp_ntz, rank int",
    )
    points_df = spark.createDataFrame(
        [*points, (-1, 3, None)], "id int, key int, time timestamp_ntz"
    )
    assert_same_rows(
        IntervalLookup(intervals_df, "key", "start", "end", F.col("rank")).match(
            points_df, "id", "time"
        ),
        [
            {"id": point_id, "key": key, "choice": find_max_rank(key, ts)}
            for point_id, key, ts in points
        ]
        + [{"id": -1, "key": 3, "choice": None}],
    )


@pytest.mark.parametrize(
    ("count", "max_bytes", "most_others"),
    [(0, 8_192, 0), (1_000, 8_192, 200), (1_000, 512, 5_000)],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, settings, count, max_bytes, most_others
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = random.Random(1).sample(range(-10_000, 10_000), count)
    keys_df = spark.createDataFrame([(key,) for key in keys + keys[:10]], "id long")
    matches = (
        spark.range(-10_000, 10_000)
        .filter(bloom_filter_condition(keys_df, "id", max_bytes))
        .collect()
    )
    assert set(keys) <= {row.id for row in matches}
    assert len(matches) - count <= most_others
