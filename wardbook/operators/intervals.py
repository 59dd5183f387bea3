"""Point-in-interval join that finds each timestamp's best interval without a Cartesian product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.times import epoch_micros
from wardbook.operators.frames import union_by_name
from wardbook.operators.running import with_running_aggregates, highest
from wardbook.session import materialize

# Keys with up to this many intervals use a linear search; keys with more use a sweep line.
MAX_LISTED = 32

# Timestamps are offset to non-negative integers. The maximum marks an open-ended interval.
_AXIS_ORIGIN = 1 << 62
_AXIS_MAX = (1 << 63) - 1
_CELL_COLUMNS = ["level", "cell"]


class IntervalLookup:
    """An index of closed intervals by `key`, built once and reused across batches of points.

    An interval with a null `end` is open-ended, and one with a null `start` matches nothing. Each
    point is matched to the containing interval with the highest `choice`.

    Most keys have few intervals, which are joined to each point as a single array. For hot keys
    that would be quadratic, so each interval is split in two at the position inside it with the
    most trailing zero bits. Each half then extends to the boundary of a power-of-two aligned cell,
    so a running maximum towards that boundary gives the best half for every point in the cell.
    A point probes one cell for each cell size that its key uses, up to 63 in total.
    """

    def __init__(
        self, intervals: DataFrame, key: str, start: str, end: str, choice: Column
    ):
        self._key = key
        spans = intervals.select(
            key,
            _to_axis_position(start).alias("first"),
            F.coalesce(_to_axis_position(end), F.lit(_AXIS_MAX)).alias("last"),
            choice.alias("choice"),
        ).filter(F.col("first") <= F.col("last"))
        differing_bits = F.col("first").bitwiseXOR(F.col("last"))
        spans = spans.withColumn("level", F.length(F.bin(differing_bits)) - 1)

        key_stats = spans.groupBy(key).agg(
            F.count("*").alias("n"),
            F.expr("bit_or(shiftleft(1L, level))").alias("levels"),
        )
        self._crowded = materialize(
            key_stats.filter(F.col("n") > MAX_LISTED).drop("n"), "crowded-keys"
        )
        small_groups = spans.join(self._crowded, key, "left_anti").groupBy(key)
        self._lists = materialize(
            small_groups.agg(
                F.collect_list(F.struct("first", "last", "choice")).alias("spans")
            ),
            "interval-lists",
        )
        self._halves = None
        if not self._crowded.isEmpty():
            halves = self._cut_in_halves(spans.join(self._crowded, key, "left_semi"))
            self._halves = materialize(halves, "interval-halves")

    def match(self, points: DataFrame, id_col: str, time_col: str) -> DataFrame:
        """Return each point's unique `id_col`, key and best `choice` (null if unmatched)."""
        points = points.select(
            id_col, self._key, _to_axis_position(time_col).alias("at")
        )
        if self._halves is None:
            return self._search_lists(points, id_col)
        list_matches = self._search_lists(
            points.join(self._crowded, self._key, "left_anti"), id_col
        )
        return list_matches.unionByName(
            self._sweep(points.join(self._crowded, self._key), id_col)
        )

    def _search_lists(self, points: DataFrame, id_col: str) -> DataFrame:
        candidates = F.filter(
            "spans", lambda span: F.col("at").between(span["first"], span["last"])
        )
        return points.join(self._lists, self._key, "left").select(
            id_col, self._key, F.array_max(candidates["choice"]).alias("choice")
        )

    def _cut_in_halves(self, spans: DataFrame) -> DataFrame:
        halves = _assign_cells(
            spans.withColumn("at", F.explode(F.array("first", "last")))
        )
        return halves.groupBy(self._key, *_CELL_COLUMNS, "position").agg(
            F.max("choice").alias("choice")
        )

    def _sweep(self, points: DataFrame, id_col: str) -> DataFrame:
        levels = F.expr("filter(sequence(0, 62), level -> getbit(levels, level) = 1)")
        probes = _assign_cells(points.withColumn("level", F.explode(levels)))
        # Interval halves have a null id, so they sort before points at the same position.
        events = union_by_name([probes.drop("levels", "at"), self._halves])
        running_max = with_running_aggregates(
            events,
            [self._key, *_CELL_COLUMNS],
            ["position", id_col],
            best=highest(F.col("choice")),
        )
        probe_results = running_max.filter(F.col(id_col).isNotNull())
        return probe_results.groupBy(id_col, self._key).agg(
            F.max("best").alias("choice")
        )


def _to_axis_position(time_col: str) -> Column:
    return epoch_micros(F.col(time_col)) + _AXIS_ORIGIN


def _assign_cells(rows: DataFrame) -> DataFrame:
    """Add the `cell` containing `at` and a `position` that increases towards its split boundary."""
    cell = F.expr("shiftright(at, level)")
    at = F.col("at")
    is_before_split = cell.bitwiseAND(1) == 0
    return rows.withColumns(
        {"cell": cell, "position": F.when(is_before_split, at).otherwise(-at)}
    )
