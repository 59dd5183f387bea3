"""Find keys shared by multiple documents when there is nearly one key per word.

Shuffling one row per key would move several times the size of the corpus, so keys are shuffled in
sorted, compressed blocks at about nine bytes each. Each task also links duplicates locally before
the shuffle (a map-side combine), so a hot key reaches its bucket only once per chunk of a million
keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wardbook.llm.workers import Batches, map_batches

KEYS_PER_CHUNK = 1_000_000

# An int64 array of shape (3, n). Each column is a key, its document id (`holder`) and its position
# in that document (`place`).
Entries = np.ndarray


def link_duplicate_keys(
    rows: DataFrame, entries_of: Callable[[pa.RecordBatch], Entries], expected_keys: int
) -> DataFrame:
    """Link each entry to one with the same key and a lower document id, if there is one.

    Returns `key`, `holder`, `place`, `earlier_holder` and `earlier_place`. Keys must be hashes.
    `expected_keys` only determines the number of buckets, so that each bucket fits in one task.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil(expected_keys / KEYS_PER_CHUNK))
    blocks = map_batches(
        rows,
        partial(_bucket_keys, entries_of=entries_of, buckets=buckets),
        "bucket int, entries binary, links binary",
    )
    return map_batches(
        blocks.repartitionById(buckets, "bucket"),
        _link_bucketed_keys,
        "key long, holder long, place long, earlier_holder long, earlier_place long",
    )


def get_linked_entries(links: DataFrame) -> DataFrame:
    """Return the `key`, `holder` and `place` of both ends of each link, without deduplicating."""
    endpoints = (
        "stack(2, holder, place, earlier_holder, earlier_place) AS (holder, place)"
    )
    return links.selectExpr("key", endpoints)


def _bucket_keys(
    batches: Batches, entries_of: Callable[[pa.RecordBatch], Entries], buckets: int
) -> Iterator:
    for entries in _chunk_entries(map(entries_of, batches)):
        earliest, links = _link(entries)
        key_buckets = (earliest[0].view(np.uint64) >> 32) * np.uint64(buckets) >> 32
        bucket_ids, offsets = np.unique(key_buckets, return_index=True)
        # Links are only passed through the shuffle, so they can go to any bucket.
        yield (
            bucket_ids.astype(np.int32),
            [
                _compress_block(block)
                for block in np.split(earliest, offsets[1:], axis=1)
            ],
            [
                _compress_block(block)
                for block in np.array_split(links, len(bucket_ids), axis=1)
            ],
        )


def _link_bucketed_keys(batches: Batches) -> Iterator:
    blocks = []
    for batch in batches:
        blocks += batch["entries"].to_pylist()
        yield np.hstack(
            [_decompress_block(block, 5) for block in batch["links"].to_pylist()]
        )
    if blocks:
        yield _link(np.hstack([_decompress_block(block, 3) for block in blocks]))[1]


def _chunk_entries(entry_batches: Iterator[Entries]) -> Iterator[Entries]:
    chunk, size = [], 0
    for entries in entry_batches:
        chunk.append(entries)
        size += entries.shape[1]
        if size >= KEYS_PER_CHUNK:
            yield np.hstack(chunk)
            chunk, size = [], 0
    if size:
        yield np.hstack(chunk)


def _link(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Return the entries of each key's lowest document id, sorted by key, and links to them."""
    entries = entries.take(np.argsort(entries[0].view(np.uint64)), axis=1)
    keys, doc_ids, positions = entries
    equals_next = keys[1:] == keys[:-1]
    equals_prev = np.append(False, equals_next)
    dup_idx = np.flatnonzero(np.append(equals_next, False) | equals_prev)

    group_starts = np.flatnonzero(~equals_prev[dup_idx])
    group_sizes = np.diff(group_starts, append=len(dup_idx))
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids[dup_idx], group_starts), group_sizes
    )
    is_later = doc_ids[dup_idx] > min_ids
    masked_positions = np.where(is_later, np.iinfo(np.int64).max, positions[dup_idx])
    min_positions = np.repeat(
        np.minimum.reduceat(masked_positions, group_starts), group_sizes
    )

    links = np.vstack(
        [
            entries.take(dup_idx[is_later], axis=1),
            min_ids[is_later],
            min_positions[is_later],
        ]
    )
    return np.delete(entries, dup_idx[is_later], axis=1), links


def _compress_block(block: np.ndarray) -> bytes:
    """Byte-shuffle and compress a block, grouping the repetitive high-order bytes together."""
    byte_matrix = np.ascontiguousarray(block).reshape(-1, 1).view(np.uint8)
    return zstandard.compress(byte_matrix.T.tobytes(), 1)


def _decompress_block(compressed: bytes, rows: int) -> np.ndarray:
    byte_matrix = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(byte_matrix.T.tobytes(), np.int64).reshape(rows, -1)
