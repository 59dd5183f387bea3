"""Line-level exact and fuzzy deduplication across the corpus.

Similar lines are found with the partition-based similarity join of Li et al., "Pass-Join" (VLDB
2012). If a line is split into `max_edits + 1` segments, any similar line contains at least one of
them unchanged, at one of a few offsets. Two lines are compared only if a substring at such an
offset (a probe) in one equals a segment of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    has_words,
    select_keyed_texts,
    let,
    get_row_key_columns,
    settle,
    sanitized_text,
    with_lookup,
)
from wardbook.llm.crowded_segments import generate_probes, split_skewed_keys
from wardbook.llm.edit_distance import banded_distance
from wardbook.llm.shared_keys import Entries, link_duplicate_keys, get_linked_entries
from wardbook.llm.words import SpanHasher, concat_texts, sizes_to_offsets, mix64
from wardbook.llm.workers import Batches, map_batches, rebatch_by_group

# Minimum number of characters a line contributes when sizing blocks.
_MIN_WEIGHT = 256
_REMOVED_LINES_TYPE = (
    "array<struct<line_no:int,first_doc_id:bigint,first_line_no:int,edits:int>>"
)


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    block_chars: int = 4 << 20,
    crowd_lines: int = 256,
) -> DataFrame:
    """Remove lines from `text` that are similar to an earlier line, in `doc_id` and line order.

    Lines are split on `\\n`. Two lines are similar if they are equal, or if both have at least
    `min_chars` code points and their Levenshtein distance is at most `max_edits`. Matching uses the
    original input, and lines without words are never removed. Adds `n_lines` (the count before
    removal) and `removed_lines` (each zero-based `line_no`, its earliest match and the `edits`).

    Segments shared by more than `crowd_lines` distinct lines are treated as skewed, and those lines
    are split again where they differ. Groups of any size are compared in blocks of `block_chars`,
    two blocks per task. Neither setting affects the result. Duplicate rows get identical results.
    Rows with a null id are excluded from matching. A null text is returned as an empty string.
    """
    if min_chars <= max_edits:
        raise ValueError(
            "min_chars must be above max_edits, so that no segment is empty"
        )
    texts = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = texts.select("doc_id", "version", exploded_lines).filter(
        has_words(F.col("line"))
    )
    occurrences = settle(
        lines.withColumn("digest", _hash_line("line")).drop("line"), "line-places"
    )

    long_lines = lines.filter(F.length("line") >= min_chars).withColumn(
        "holder", F.xxhash64("line")
    )
    members = _find_segment_members(
        long_lines, occurrences.count(), max_edits, min_chars
    )
    tile_assignments = _assign_tiles(
        split_skewed_keys(members, long_lines, max_edits, crowd_lines), block_chars
    )
    fuzzy_matches = settle(
        _earliest_similar(long_lines, tile_assignments, max_edits), "similar-lines"
    )
    removed_lines = settle(
        _find_lines_to_remove(occurrences, fuzzy_matches), "removed-lines"
    )
    return with_lookup(
        documents, get_row_key_columns(), removed_lines, _strip_removed_lines
    )


def _hash_line(column_name: str) -> Column:
    return F.unhex(F.left(F.sha2(column_name, 256), F.lit(32)))


def _to_code_points(lines: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of all newline-terminated lines, plus line offsets and lengths."""
    code_points = np.frombuffer(
        concat_texts(lines)[0].decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    return code_points, sizes_to_offsets(lengths + 1)[:-1], lengths


def _build_segment_entries(
    batch: pa.RecordBatch, max_edits: int, min_chars: int
) -> Entries:
    """Build a join key per line and probe. `place` is the line length, negated for a segment."""
    code_points, starts, lengths = _to_code_points(batch["line"])
    hasher = SpanHasher(code_points)
    line_ids = batch["holder"].to_numpy()
    n_segments = max_edits + 1
    entries = []
    for length_diff, segment, shift in generate_probes(max_edits):
        is_eligible = lengths - length_diff >= min_chars
        length, offset = lengths[is_eligible] - length_diff, starts[is_eligible] + shift
        start, end = (
            offset + length * bound // n_segments for bound in (segment, segment + 1)
        )
        keys = mix64(
            hasher(start, end) + (length * n_segments + segment).astype(np.uint64)
        )
        sign = -1 if length_diff == shift == 0 else 1
        entries.append(
            np.stack(
                [
                    keys.view(np.int64),
                    line_ids[is_eligible],
                    sign * lengths[is_eligible],
                ]
            )
        )
    return np.hstack(entries)


def _find_segment_members(
    lines: DataFrame, line_count: int, max_edits: int, min_chars: int
) -> DataFrame:
    """Return one row per distinct line (`holder`) and `key` that it shares with another line."""
    build_entries = partial(
        _build_segment_entries, max_edits=max_edits, min_chars=min_chars
    )
    expected_keys = line_count * len(generate_probes(max_edits))
    links = link_duplicate_keys(
        lines.select("holder", "line"), build_entries, expected_keys
    )
    members = (
        get_linked_entries(links)
        .groupBy("key", "holder")
        .agg(F.min("place").alias("place"))
    )
    return settle(members, "segment-members")


def _assign_tiles(members: DataFrame, block_chars: int) -> DataFrame:
    """Replicate each distinct line (`holder`) to every `tile` in which it must be compared.

    A tile pairs one block of the lines that contain a segment (`owns`) with one block of the lines
    that probe for it.
    """
    is_segment = F.col("place") < 0
    weight = F.greatest(F.abs("place"), F.lit(_MIN_WEIGHT))
    grids = members.groupBy("key").agg(
        F.ceil(F.sum(F.when(is_segment, weight)) / block_chars).alias("height"),
        F.ceil(F.sum(weight) / block_chars).alias("width"),
        F.count("*").alias("size"),
    )
    grids = settle(
        grids.filter("height IS NOT NULL AND size > 1").drop("size"), "segment-grids"
    )

    row = F.pmod("holder", "height")
    column = F.pmod("holder", "width")
    row_tiles = F.transform(
        F.expr("sequence(0, width - 1)"), lambda c: F.xxhash64("key", row, c)
    )
    column_tiles = F.transform(
        F.expr("sequence(0, height - 1)"), lambda r: F.xxhash64("key", r, column)
    )
    tiles = F.when(is_segment, F.array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    output_columns = "holder", is_segment.alias("owns"), F.explode(tiles).alias("tile")
    return settle(members.join(grids, "key").select(*output_columns), "line-seats")


def _earliest_similar(lines: DataFrame, seats: DataFrame, max_edits: int) -> DataFrame:
    """Find each distinct line's earliest preceding match per tile, given assignments in `seats`."""
    tiled_lines = (
        lines.groupBy("holder")
        .agg(F.min(F.struct("doc_id", "line_no", "line")).alias("first"))
        .join(seats, "holder")
        .select("tile", "owns", "first.*", _hash_line("first.line").alias("digest"))
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id", "line_no")
    )
    compare = partial(_compare_lines, max_edits=max_edits)
    return map_batches(
        tiled_lines, compare, "digest binary, doc_id long, line_no int, edits int"
    )


def _compare_lines(batches: Batches, max_edits: int) -> Iterator:
    for batch, tiles in rebatch_by_group(batches, "tile"):
        lines = batch["line"].to_pylist()
        sketches = _compute_bigram_sketches(batch["line"])
        owns_segment = batch["owns"].to_numpy(zero_copy_only=False)
        matches = []
        for tile in tiles:
            for later in tile[1:]:
                hamming_distances = np.bitwise_count(
                    sketches[tile.start : later] ^ sketches[later]
                )
                is_candidate = (hamming_distances <= 4 * max_edits) & (
                    owns_segment[later] or owns_segment[tile.start : later]
                )
                for earlier in tile.start + np.flatnonzero(is_candidate):
                    edits = banded_distance(lines[earlier], lines[later], max_edits)
                    if edits is not None:
                        matches.append((later, earlier, edits))
                        break
        later, earlier, edits = np.array(matches, np.int32).reshape(-1, 3).T
        match_columns = [batch[name].take(earlier) for name in ("doc_id", "line_no")]
        yield batch["digest"].take(later), *match_columns, edits


def _compute_bigram_sketches(lines: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit XOR sketch of each line's bigrams. One edit flips at most four bits."""
    code_points, starts, _ = _to_code_points(lines)
    bit_indices = (
        ((np.roll(code_points, 1) << 11) ^ code_points) * np.uint32(0x9E3779B1)
    ) >> 26
    return np.bitwise_xor.reduceat(np.uint64(1) << bit_indices, starts)


def _find_lines_to_remove(
    occurrences: DataFrame, fuzzy_matches: DataFrame
) -> DataFrame:
    """List each document's duplicate lines with their earliest exact or fuzzy match."""
    candidates = occurrences.select(
        "digest", "doc_id", "line_no", F.lit(0).alias("edits")
    )
    earliest_matches = (
        candidates.unionByName(fuzzy_matches)
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "line_no", "edits")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    first_match = F.col("first")
    duplicates = occurrences.join(
        settle(earliest_matches, "first-lines"), "digest"
    ).filter(first_match.dropFields("edits") < F.struct("doc_id", "line_no"))
    removed_lines = F.sort_array(F.collect_set(F.struct("line_no", "first.*"))).cast(
        _REMOVED_LINES_TYPE
    )
    return duplicates.groupBy("doc_id", "version").agg(removed_lines.alias("removed"))


def _strip_removed_lines(match: Column) -> Column:
    removed_lines = F.coalesce(match["removed"], F.array().cast(_REMOVED_LINES_TYPE))

    def build_result(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines["line_no"]
        )
        return F.struct(
            F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            F.size(lines).cast("long").alias("n_lines"),
            removed_lines.alias("removed_lines"),
        )

    return let(F.split(sanitized_text(), "\n"), build_result)
