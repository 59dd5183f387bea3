"""Mitigate key skew by re-segmenting lines that share a segment with many other lines.

Lines generated from one template share the segments in its fixed text, so all of them would be
compared pairwise. However, for *any* split into `max_edits + 1` segments, a similar line leaves at
least one segment unchanged. A skewed group is therefore re-split at boundaries that spread its
variable text across all segments, and this repeats for any subgroups that are still skewed. No
similar pair is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from functools import cache, partial
from itertools import pairwise
from math import comb

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import settle
from wardbook.llm.workers import make_arrow_udf
from wardbook.operators.frames import union_by_name

# Approximate sample size per group for choosing segment boundaries. Only affects performance.
_SAMPLE_LINES, _SAMPLE_CHARS = 128, 1 << 20


def generate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment index, shift) tuples to probe for a matching segment.

    The length difference is how much shorter the segment's line is. At least one unchanged segment
    has no more edits than segments before it, and likewise after it, which bounds the shift.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]


def split_skewed_keys(
    members: DataFrame, lines: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Split each `key` that is a segment of more than `skew_threshold` lines into smaller groups.

    Each member references one of `lines` by `holder`. Its `place` is the line length, negated if
    the line has the segment rather than only probing for it. A group is left unchanged if no split
    would halve its candidate pairs.
    """
    finalized_dfs, skewed_lines = [], None
    while not (skewed_keys := _crowded(members, skew_threshold)).isEmpty():
        skewed_members = members.join(skewed_keys, "key")
        if skewed_lines is None:
            holders = settle(
                skewed_members.select("holder").distinct(), "crowded-holders"
            )
            skewed_lines = lines.join(holders, "holder", "left_semi").select(
                "holder", "line"
            )
            skewed_lines = settle(skewed_lines.distinct(), "crowded-lines")
        boundaries = settle(
            _compute_boundaries(skewed_members, skewed_lines, max_edits + 1),
            "segment-cuts",
        ).dropna()
        finalized_dfs.append(members.join(boundaries, "key", "left_anti"))
        members = _rekey_members(
            members.join(boundaries, "key").join(skewed_lines, "holder"), max_edits
        )
        members = settle(members, "segment-members")
    return union_by_name([*finalized_dfs, members])


def find_selective_boundaries(lines: list[str], segments: int) -> list[int] | None:
    """Return the segment boundaries that best distinguish these equal-length lines.

    The boundaries minimize the maximum number of pairs that share any one segment. Returns None if
    the matching pairs, summed over all segments, still exceed half of all pairs.
    """
    length = len(lines[0])
    total_pairs = comb(len(lines), 2)

    @cache
    def count_matching_pairs(start: int, end: int) -> int:
        return sum(
            comb(n, 2) for n in Counter(line[start:end] for line in lines).values()
        )

    def find_greedy_bounds(max_pairs: int) -> list[int]:
        bounds = [0]
        for remaining_segments in reversed(range(1, segments)):
            ends = range(bounds[-1] + 1, length - remaining_segments)
            offset = bisect_left(
                ends,
                True,
                key=lambda end: count_matching_pairs(bounds[-1], end) <= max_pairs,
            )
            bounds.append(ends.start + offset)
        return [*bounds, length]

    def is_feasible(max_pairs: int) -> bool:
        return all(
            count_matching_pairs(*segment) <= max_pairs
            for segment in pairwise(find_greedy_bounds(max_pairs))
        )

    bounds = find_greedy_bounds(bisect_left(range(total_pairs), True, key=is_feasible))
    matching_pairs = sum(count_matching_pairs(*segment) for segment in pairwise(bounds))
    return bounds if total_pairs and 2 * matching_pairs <= total_pairs else None


def _crowded(members: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the skewed keys, each with the sampling `stride` used to choose its boundaries."""
    stride = F.ceil(
        F.greatest(F.count("*") / _SAMPLE_LINES, -F.sum("place") / _SAMPLE_CHARS)
    )
    by_key = members.filter(F.col("place") < 0).groupBy("key")
    group_sizes = by_key.agg(F.count("*").alias("size"), stride.alias("stride"))
    return settle(
        group_sizes.filter(F.col("size") > skew_threshold).drop("size"),
        "crowded-segments",
    )


def _compute_boundaries(
    members: DataFrame, lines: DataFrame, segments: int
) -> DataFrame:
    is_sampled = (F.col("place") < 0) & (
        F.pmod(F.xxhash64("key", "holder"), "stride") == 0
    )
    sampled_lines = members.filter(is_sampled).join(lines, "holder")
    samples = sampled_lines.groupBy("key").agg(F.collect_list("line").alias("lines"))
    boundaries_udf = make_arrow_udf(
        lines.sparkSession, partial(_choose_boundaries_batch, segments), "array<int>"
    )
    return samples.select("key", boundaries_udf("lines").alias("cuts"))


def _choose_boundaries_batch(segments: int, samples: pa.ListArray) -> pa.ListArray:
    boundaries = [
        find_selective_boundaries(lines, segments) for lines in samples.to_pylist()
    ]
    return pa.array(boundaries, pa.list_(pa.int32()))


def _rekey_members(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign members to subgroup keys derived from their current key's boundaries (`cuts`)."""
    probes = F.array(
        *[F.struct(*map(F.lit, probe)) for probe in generate_probes(max_edits)]
    )
    probes = probes.cast("array<struct<shorter: int, segment: int, moved: int>>")
    length = F.abs("place")
    segment = F.col("segment")
    shift = F.col("moved")
    matching_probes = F.filter(
        probes, lambda probe: probe["shorter"] == length - F.element_at("cuts", -1)
    )
    start = F.get("cuts", segment)
    end = F.get("cuts", segment + 1)
    key = F.xxhash64(
        "key", segment, F.col("line").substr(start + shift + 1, end - start)
    )
    return (
        members.select("*", F.inline(matching_probes))
        .groupBy(key.alias("key"), "holder")
        .agg(F.min(F.when(shift == 0, F.col("place")).otherwise(length)).alias("place"))
    )
