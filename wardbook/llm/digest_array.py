"""String set membership using sorted digest arrays, memory-mapped on each executor or sharded."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import settle, with_lookup
from wardbook.llm.words import to_list_array
from wardbook.llm.workers import Batches, make_arrow_udf, map_batches
from wardbook.workers import write_shared_file

# Per-entry overhead: an 8-byte digest and a 4-byte string offset.
_BYTES_PER_ENTRY = 12
_MIN_SHARD_BYTES = 1 << 16


def filter_by_membership(
    rows: DataFrame, column: str, entries: DataFrame, max_mapped_bytes: int
) -> DataFrame:
    """Filter each string array in `column` to the values in the `entry` column of `entries`.

    If the entries fit in `max_mapped_bytes`, they are sorted by xxHash64 into one file that is
    distributed to every executor and shared by its workers, so `rows` is not shuffled. Otherwise
    they are partitioned by hash prefix into shards of roughly that size or less. Each shard is
    loaded by one task, which looks up the distinct strings with the same hash prefix.
    """
    spark = rows.sparkSession
    entries = settle(entries.select("entry").dropna().distinct(), "entries")
    total_bytes = (
        entries.agg(F.sum(F.octet_length("entry") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if not total_bytes:
        return rows.withColumn(column, F.array().cast("array<string>"))
    if total_bytes > max_mapped_bytes:
        min_shards = math.ceil(total_bytes / max(max_mapped_bytes, _MIN_SHARD_BYTES))
        return _filter_by_sharded_lookup(rows, column, entries, min_shards)

    sorted_entries = entries.select(
        F.xxhash64("entry").alias("digest"), "entry"
    ).orderBy("digest")
    path = write_shared_file(
        spark, ".arrow", DigestArray.file_content(sorted_entries.toArrow())
    )
    spark.sparkContext.addFile(path)
    probe_udf = make_arrow_udf(
        spark, partial(_probe, path.rpartition("/")[2]), "array<string>"
    )
    return rows.withColumn(
        column, probe_udf(column, F.transform(column, lambda s: F.xxhash64(s)))
    )


class DigestArray:
    """A string set stored as sorted 64-bit `digest` values, each with its full `entry` string."""

    def __init__(self, batch: pa.RecordBatch):
        self._digests = batch["digest"].to_numpy()
        self._entries = batch["entry"]

    @classmethod
    def mapped(cls, path: str) -> DigestArray:
        """Memory-map a file serialised by `file_content`, without reading it eagerly."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    @staticmethod
    def file_content(sorted_entries: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, sorted_entries.schema) as writer:
            writer.write_table(sorted_entries.combine_chunks())
        return sink.getvalue().to_pybytes()

    def holds(self, strings: pa.StringArray, digests: np.ndarray) -> np.ndarray:
        """Return a membership mask, comparing full strings to resolve hash collisions."""
        stored_digests = self._digests
        found = np.zeros(len(digests), bool)
        pending = np.arange(len(digests))
        positions = np.searchsorted(stored_digests, digests)
        while len(pending) and len(stored_digests):
            same_digest = (positions < len(stored_digests)) & (
                stored_digests.take(positions, mode="clip") == digests[pending]
            )
            pending = pending[same_digest]
            positions = positions[same_digest]
            is_equal = pc.equal(self._entries.take(positions), strings.take(pending))
            is_equal = is_equal.to_numpy(zero_copy_only=False)
            found[pending[is_equal]] = True
            pending = pending[~is_equal]
            positions = positions[~is_equal] + 1
        return found


@lru_cache(maxsize=4)
def _load_mapped_array(name: str) -> DigestArray:
    return DigestArray.mapped(SparkFiles.get(name))


def _probe(name: str, lists: pa.ListArray, digests: pa.ListArray) -> pa.ListArray:
    strings = lists.flatten()
    found = _load_mapped_array(name).holds(strings, digests.flatten().to_numpy())
    row_indices = lists.value_parent_indices().to_numpy()
    return to_list_array(row_indices[found], strings.filter(found), len(lists))


def _probe_shard(batches: Batches) -> Iterator:
    """Load a shard's entries, which arrive first in digest order, then probe `is_asked` rows."""
    entry_batches, digest_array = [], None
    for batch in batches:
        probe_start = batch["is_asked"].false_count
        if digest_array is None:
            entry_batches.append(batch[:probe_start])
            if probe_start == len(batch):
                continue
            digest_array = DigestArray(pa.concat_batches(entry_batches))
            entry_batches.clear()
        strings = batch["entry"][probe_start:]
        digests = batch["digest"][probe_start:]
        yield [strings.filter(digest_array.holds(strings, digests.to_numpy()))]


def _find_matches_in_shards(
    strings: DataFrame, entries: DataFrame, min_shards: int
) -> DataFrame:
    """Return each distinct `entry` of `strings` found in `entries`, using `min_shards` or more."""
    shuffle_partitions = int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    prefix_bits = (max(min_shards, shuffle_partitions, 2) - 1).bit_length()
    # Deduplicate to avoid skew: nearly every page looks up its top-level domain, and those rows
    # would all go to one shard.
    probes = strings.select("entry").distinct().withColumn("is_asked", F.lit(True))
    partitioned = (
        probes.unionByName(entries.withColumn("is_asked", F.lit(False)))
        .withColumn("digest", F.xxhash64("entry"))
        .repartitionById(
            1 << prefix_bits,
            F.shiftrightunsigned("digest", 64 - prefix_bits).cast("int"),
        )
        .sortWithinPartitions("is_asked", "digest")
    )
    return settle(
        map_batches(partitioned, _probe_shard, "entry string"), "held-entries"
    )


def _filter_by_sharded_lookup(
    rows: DataFrame, column: str, entries: DataFrame, min_shards: int
) -> DataFrame:
    lists = settle(rows.select(F.col(column).alias("asked")).distinct(), "asked-lists")
    strings = lists.withColumn("entry", F.explode("asked"))
    matched = strings.join(
        _find_matches_in_shards(strings, entries, min_shards), "entry", "left_semi"
    )
    matches_by_list = settle(
        matched.groupBy("asked").agg(F.collect_list("entry").alias("found")), "listed"
    )

    def select_matches(match: Column) -> Column:
        return F.struct(F.coalesce(match["found"], F.array()).alias(column))

    return with_lookup(rows, {"asked": F.col(column)}, matches_by_list, select_matches)
