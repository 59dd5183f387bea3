"""Write and append to datasets in a clustered layout that takes the place of indexes.

Data is range-partitioned by ID, so a lookup opens the files of only one range per write. To keep
appends from accumulating, size-tiered compaction merges writes of similar size. This keeps both the
number of writes and the write amplification logarithmic in the size of the dataset.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.ranges import RANGE_COLUMN, KeyRanges
from wardbook.session import materialize
from wardbook.sources.folders import BOUND_COLUMNS, Layout, WriteEntry
from wardbook.sources.store import Store

NOTE_KEYS = ("subject_id", "hadm_id")
PATIENT_LAYOUT = Layout(("subject_id",), filtered=("subject_id",), split_by="gender")
NOTE_LAYOUT = Layout(NOTE_KEYS, filtered=NOTE_KEYS)

# Number of writes in a tier that triggers compaction; also the size ratio between adjacent tiers.
MIN_WRITES_TO_COMPACT = 4
# Writes with fewer rows than this all belong to the lowest tier.
SMALL_WRITE_ROWS = 4_096


def write_patient_collection(
    store: Store,
    documents_df: DataFrame,
    *,
    append: bool = False,
    ranges: KeyRanges | None = None,
) -> None:
    """Overwrite or append to `patient_docs`, optimized for lookups by `subject_id` and `gender`."""
    write_clustered(
        store,
        "patient_docs",
        documents_df,
        PATIENT_LAYOUT,
        append=append,
        ranges=ranges,
    )


def write_note_collection(
    store: Store,
    notes_df: DataFrame,
    tiebreaker_column: str,
    *,
    append: bool = False,
    files: int | None = None,
) -> None:
    """Overwrite or append to `note_docs`, optimized for lookups by `subject_id` and `hadm_id`.

    `tiebreaker_column` is not stored. It distinguishes notes within an admission so that they can
    span multiple files. `files` caps the file count, which otherwise scales with the note count.
    """
    ranges = KeyRanges.of(
        notes_df, (*NOTE_KEYS, tiebreaker_column), NOTE_LAYOUT.rows_per_range, files
    )
    partitioned_df = ranges.deal(notes_df).drop(tiebreaker_column)
    write_clustered(
        store, "note_docs", partitioned_df, NOTE_LAYOUT, append=append, ranges=ranges
    )


def write_clustered(
    store: Store,
    name: str,
    rows: DataFrame,
    layout: Layout,
    *,
    append: bool = False,
    ranges: KeyRanges | None = None,
) -> None:
    """Overwrite or append to a dataset, clustered for lookups by the first key of `layout`.

    If `ranges` is given, the rows must already be partitioned by it and are not shuffled again.
    """
    if ranges is None:
        ranges = KeyRanges.of(rows, layout.keys, layout.rows_per_range)
        rows = ranges.deal(rows)
    if append:
        store.append(name, _with_bounds(rows, ranges), layout)
        compact_small_writes(store, name, layout)
    else:
        store.replace(name, _with_bounds(rows, ranges), layout)


def append_rows(store: Store, name: str, rows: DataFrame) -> None:
    """Append rows to a dataset using its existing layout, if any."""
    layout = next(
        (write.layout for write in store.writes(name) if write.layout.keys), Layout()
    )
    if layout.keys:
        write_clustered(store, name, materialize(rows, name), layout, append=True)
    else:
        store.append(name, rows)
        compact_small_writes(store, name, layout)


def compact_small_writes(store: Store, name: str, layout: Layout) -> None:
    """Compact similarly sized writes until no tier is full. The largest write is never rewritten."""
    while tier := find_compactable_writes(store.writes(name)):
        rows = store.read(name, store.schema(name), tier)
        if layout.keys:
            with_row_id_df = rows.withColumn("_place", F.monotonically_increasing_id())
            ranges = KeyRanges.of(
                with_row_id_df, (*layout.keys, "_place"), layout.rows_per_range
            )
            rows = _with_bounds(ranges.deal(with_row_id_df).drop("_place"), ranges)
        store.append(name, rows, layout)
        store.retain(name, [write for write in store.writes(name) if write not in tier])


def find_compactable_writes(writes: list[WriteEntry]) -> list[WriteEntry]:
    """Return the writes in the lowest full size tier, if any, always excluding the largest write."""
    managed_writes = sorted(
        (write for write in writes if write.rows is not None),
        key=lambda write: write.rows,
    )
    tiers = defaultdict(list)
    for write in managed_writes[: len(writes) - 1]:
        log_size_ratio = math.log(
            max(write.rows, 1) / SMALL_WRITE_ROWS, MIN_WRITES_TO_COMPACT
        )
        tiers[max(math.floor(log_size_ratio), -1)].append(write)
    return next(
        (tier for tier in tiers.values() if len(tier) >= MIN_WRITES_TO_COMPACT), []
    )


def _with_bounds(partitioned_df: DataFrame, ranges: KeyRanges) -> DataFrame:
    return partitioned_df.withColumns(
        dict(zip(BOUND_COLUMNS, ranges.id_bounds()))
    ).drop(RANGE_COLUMN)
