"""Split text files of any size into pieces in parallel, with one task per file block.

A block's initial parser state, such as being inside a string or its bracket depth, depends on the
preceding blocks, so files are read twice. The first pass summarizes each block in one row, and
running sums over those rows give each block's start state. The second pass splits each block
locally. Only its first and last pieces are shuffled, to merge pieces that span block boundaries.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.session import materialize, overridden
from wardbook.workers import MAX_BATCH_BYTES_CONF, Batches, map_batches

# Larger pieces, such as those from a file in the wrong format, are not reassembled.
MAX_PIECE_BYTES = 256 << 20
# Above this block count, start states are attached with a shuffle join instead of a broadcast join.
MAX_BROADCAST_BLOCKS = 1_000_000

_BLOCK_KEYS = ["address", "block"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# A block's content as (offset in block, bytes) pairs, where each chunk ends with the delimiter.
Chunks = Iterator[tuple[int, bytes]]


class FormatSplitter(NamedTuple):
    """Format-specific settings and callbacks for splitting a file.

    Blocks begin after a `delimiter`. `sum_up` reduces a block's chunks to one row with the schema
    `summary`. `settle` adds the `start` state struct to those rows. `cuts` takes a block's chunks
    and start state fields, and yields each chunk with the offsets in it where new pieces begin.
    """

    delimiter: str
    summary: str
    sum_up: Callable[[Chunks], tuple]
    settle: Callable[[DataFrame], DataFrame]
    cuts: Callable[..., Iterator[tuple[bytes, np.ndarray]]]


def before(agg_expr: Column) -> Column:
    """Evaluate an aggregate over the preceding blocks of the same file."""
    window = Window.partitionBy("address").orderBy("block")
    return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def sum_over_preceding_blocks(column: Column | str) -> Column:
    """Sum a column over the preceding blocks of the same file."""
    return F.zeroifnull(before(F.sum(column)))


def aggregate_over_file(agg_expr: Column) -> Column:
    """Evaluate an aggregate over all blocks of the same file."""
    return agg_expr.over(Window.partitionBy("address"))


def split_files(
    spark: SparkSession, path: str, syntax: FormatSplitter, wanted: Column | None = None
) -> DataFrame:
    """Split the files under `path` into pieces. `wanted` filters files by `path` and `length`.

    Each row has the file `path`, a zero-based `piece_no`, the `size`, the `piece` text (null if
    over `MAX_PIECE_BYTES`) and the `start` state of the block where the piece begins. Concatenating
    the pieces reproduces the file without its byte order mark.
    """
    text_df = spark.read.text(path, lineSep=syntax.delimiter, recursiveFileLookup=True)
    fragments_df = text_df.selectExpr(
        "_metadata.file_path AS address",
        "_metadata.file_block_start AS block",
        "_metadata.file_size AS length",
        "CAST(value AS BINARY) AS fragment",
    )
    if wanted is not None:
        fragments_df = (
            fragments_df.withColumn("path", _path()).filter(wanted).drop("path")
        )

    # Spark sizes blocks by core count, so pin the partition count to keep both passes consistent.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with overridden(
        spark, {_MIN_PARTITIONS_CONF: min_partitions, MAX_BATCH_BYTES_CONF: "4m"}
    ):
        start_states_df, block_count = _starts(fragments_df, syntax)
        if block_count <= MAX_BROADCAST_BLOCKS:
            joined_df = fragments_df.join(F.broadcast(start_states_df), _BLOCK_KEYS)
        else:
            numbered_df = fragments_df.withColumn(
                "line", F.monotonically_increasing_id()
            )
            joined_df = numbered_df.join(start_states_df, _BLOCK_KEYS)
            joined_df = (
                joined_df.repartition(*_BLOCK_KEYS)
                .sortWithinPartitions(*_BLOCK_KEYS, "line")
                .drop("line")
            )
        schema = "address string, block long, index long, is_last boolean, piece binary"
        pieces_df = materialize(
            map_batches(joined_df, partial(_split_blocks, syntax), schema), "pieces"
        )
    return _merge_boundary_pieces(pieces_df, start_states_df)


def _starts(fragments_df: DataFrame, syntax: FormatSplitter) -> tuple[DataFrame, int]:
    """Return each block's `start` state and exact size in `bytes`, plus the total block count."""
    schema = f"address string, block long, length long, bytes long, {syntax.summary}"
    summaries_df = map_batches(fragments_df, partial(_summarize_blocks, syntax), schema)
    # Only the file length reveals a missing trailing delimiter. Spark strips any byte order mark.
    lacks_delimiter = (F.col("length") - aggregate_over_file(F.sum("bytes"))).isin(
        -1, len(BOM_UTF8) - 1
    )
    is_unterminated = lacks_delimiter & (
        F.col("block") == aggregate_over_file(F.max("block"))
    )
    start_states_df = syntax.settle(
        summaries_df.withColumn("offset", sum_over_preceding_blocks("bytes"))
    ).select(
        *_BLOCK_KEYS,
        "start",
        (F.col("bytes") - is_unterminated.cast("int")).alias("bytes"),
    )
    observation = Observation()
    start_states_df = materialize(
        start_states_df.observe(observation, F.count("*").alias("blocks")),
        "block-starts",
    )
    return start_states_df, observation.get["blocks"]


def _merge_boundary_pieces(
    pieces_df: DataFrame, start_states_df: DataFrame
) -> DataFrame:
    """Number the pieces within each file and merge those that span block boundaries."""
    blocks_df = pieces_df.filter("is_last").select(
        *_BLOCK_KEYS, sum_over_preceding_blocks("index").alias("earlier")
    )
    blocks_df = materialize(
        blocks_df.join(start_states_df, _BLOCK_KEYS).withColumn("path", _path()),
        "block-offsets",
    )
    numbered_df = pieces_df.join(blocks_df, _BLOCK_KEYS).withColumns(
        {
            "piece_no": F.col("earlier") + F.col("index"),
            "size": F.length("piece").cast("long"),
        }
    )
    is_boundary = (F.col("index") == 0) | F.col("is_last")
    piece_text = F.col("piece").cast("string")
    within_size_limit = (
        F.sum("size").over(Window.partitionBy("path", "piece_no")) <= MAX_PIECE_BYTES
    )
    merged_text = F.array_join(F.sort_array(F.collect_list("part"))["text"], "")
    boundary_df = (
        numbered_df.filter(is_boundary)
        .withColumn(
            "part",
            F.when(within_size_limit, F.struct("block", piece_text.alias("text"))),
        )
        .groupBy("path", "piece_no")
        .agg(
            F.sum("size").alias("size"),
            F.min_by("start", "block").alias("start"),
            F.when(F.count("part") > 0, merged_text).alias("piece"),
        )
    )
    interior_df = numbered_df.filter(~is_boundary).withColumn("piece", piece_text)
    return interior_df.select(*boundary_df.columns).unionByName(boundary_df)


def _path() -> Column:
    return F.url_decode(F.replace("address", F.lit("+"), F.lit("%2B")))


def _iter_blocks(batches: Batches, delimiter: bytes) -> Iterator[tuple[dict, Chunks]]:
    """Yield a (block metadata, chunks) pair for each block in a partition."""

    def iter_segments() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEYS
            ]
            start_indices = np.append(0, np.flatnonzero(pc.or_(*key_changes)) + 1)
            fragment_lists = pa.ListArray.from_arrays(
                [*start_indices, len(batch)], batch["fragment"]
            )
            block_metadata = (
                batch.drop_columns("fragment").take(start_indices).to_pylist()
            )
            yield from zip(
                block_metadata, pc.binary_join(fragment_lists, delimiter).to_pylist()
            )

    def iter_chunks(block: dict, segments: Iterator[tuple[dict, bytes]]) -> Chunks:
        offset = 0
        for _, text in segments:
            yield offset, (
                text if offset + len(text) == block.get("bytes") else text + delimiter
            )
            offset += len(text) + len(delimiter)

    return (
        (block, iter_chunks(block, segments))
        for block, segments in groupby(iter_segments(), itemgetter(0))
    )


def _summarize_blocks(syntax: FormatSplitter, batches: Batches) -> Iterator[list[list]]:
    def track_sizes(chunks: Chunks, sizes: list[int]) -> Chunks:
        for offset, chunk in chunks:
            sizes.append(len(chunk))
            yield offset, chunk

    for block, chunks in _iter_blocks(batches, syntax.delimiter.encode()):
        summary = syntax.sum_up(track_sizes(chunks, sizes := []))
        yield [[value] for value in (*block.values(), sum(sizes), *summary)]


def _split_blocks(syntax: FormatSplitter, batches: Batches) -> Iterator[list]:
    def build_batch(
        block: dict, start_index: int, pieces: pa.Array | list, is_last: bool = False
    ) -> list:
        count = len(pieces)
        key_columns = [pa.repeat(block[name], count) for name in _BLOCK_KEYS]
        return [
            *key_columns,
            np.arange(start_index, start_index + count),
            np.full(count, is_last),
            pieces,
        ]

    for block, chunks in _iter_blocks(batches, syntax.delimiter.encode()):
        index, pending_chunks = 0, []
        for chunk, split_offsets in syntax.cuts(chunks, **block["start"]):
            if len(split_offsets):
                yield build_batch(
                    block,
                    index,
                    [b"".join([*pending_chunks, chunk[: split_offsets[0]]])],
                )
                buffers = [
                    None,
                    pa.py_buffer(split_offsets.astype(np.int32)),
                    pa.py_buffer(chunk),
                ]
                complete_pieces = pa.Array.from_buffers(
                    pa.binary(), len(split_offsets) - 1, buffers
                )
                yield build_batch(block, index + 1, complete_pieces)
                index = index + len(split_offsets)
                pending_chunks = []
                chunk = chunk[split_offsets[-1] :]
            pending_chunks.append(chunk)
        yield build_batch(block, index, [b"".join(pending_chunks)], is_last=True)
