"""Byte-level BPE encoding, using only Spark's higher-order functions, and decoding.

Merging is a fold over the bytes of a word, with the ranks in a literal map. It runs once per
distinct word for words frequent enough to fit in size-bounded lookup tables, and inline for the
rest, so the documents are never shuffled. The most frequent words are cached with their token ids.
The other cached words store only their token boundaries, which takes a quarter of the space.

Map lookups in Spark are linear scans, so each map here is an array of small buckets indexed by the
hash of the key.

Decoding only concatenates the tokens' bytes, which Arrow does for a whole batch at once.
"""

from __future__ import annotations

import base64
import json
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    let,
    release_spark_resources,
    settle,
    generate_temp_column_name,
    sanitized_text,
)
from wardbook.llm.unicode_classes import to_java_regex
from wardbook.llm.workers import make_arrow_udf

# GPT-2-style pre-tokenization pattern, which splits text into separately encoded words. The most
# common alternative comes first; this does not change the matches.
SPLIT_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Above this many bytes, merging one pair at a time is too slow.
LONG_WORD_BYTES = 2_000

# For words up to LONG_WORD_BYTES, a rank and a position are bit-packed into one integer.
_POSITION_BITS = 11
_NO_RANK = 2 ** (31 - _POSITION_BITS) - 1
# Token boundaries are stored as ASCII characters after the word, which is delimited by two bytes
# that never occur in UTF-8.
_MAX_STORED_BYTES = 126
_BEFORE_WORD, _AFTER_WORD = b"\xff", b"\xfe"

# Returns the rank of a word's bytes in the 1-based range [start, end), or null if not a token.
RankLookup = Callable[[Column, Column], Column]
# Returns the hash bucket for a key.
BucketLookup = Callable[[Column], Column]


class _LookupTable(NamedTuple):
    """A hash table materialized as a single row with an array of `size` buckets."""

    row: DataFrame
    size: int


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (which is also the token id), and the split pattern."""

    pieces: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if len({piece for piece in by_rank.values() if len(piece) == 1}) < 256:
            raise ValueError(f"{path} does not have a token for every byte")
        if max(by_rank) >= _NO_RANK:
            raise ValueError(f"{path} has ranks of {_NO_RANK} or more")
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, max_table_bytes: int = 32 << 20
) -> DataFrame:
    """Add a `token_ids` column that matches tiktoken's output without special tokens.

    Each row is encoded independently and in full; null or empty text yields no tokens. Up to
    `max_table_bytes` of cached encodings for the most frequent words are sent to every task; the
    limit only affects performance. Words longer than `LONG_WORD_BYTES` rely on no token outranking
    its own parts, which BPE training guarantees.
    """
    words = F.regexp_extract_all(
        sanitized_text(), F.lit(to_java_regex(vocabulary.pattern)), 0
    )
    rank_table = _build_rank_table(documents.sparkSession, vocabulary)
    followers = _build_next_byte_table(vocabulary)
    occurrences = documents.select(F.explode(words).alias("key"))

    def encode_text(
        rank_map: BucketLookup, cached_ids: BucketLookup, cached_cuts: BucketLookup
    ) -> Column:
        def encode_word(word: Column) -> Column:
            cuts = F.coalesce(
                _look_up_token_boundaries(cached_cuts, word),
                _compute_token_boundaries(word, followers, rank_map),
            )
            return F.coalesce(_look_up(cached_ids, word), _ids(word, cuts, rank_map))

        return F.flatten(F.transform(words, encode_word))

    tables = [
        rank_table,
        *_build_word_tables(occurrences, rank_table, followers, max_table_bytes),
    ]
    # Free memory first: the application holds several copies of the tables while sending them out.
    release_spark_resources(documents.sparkSession)
    return _with_lookup_column(documents, "token_ids", tables, encode_text)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from `token_ids`.

    A null or unknown id decodes to the replacement character U+FFFD, and a null array to null.
    """
    return rows.withColumn(
        "decoded", _build_decode_column(rows.sparkSession, vocabulary.pieces)
    )


def pack_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `packed_ids`: `token_ids` serialized as little-endian 32-bit integers for training."""
    packed_ids = [struct.pack("<I", rank) for rank in range(len(vocabulary.pieces))]
    return rows.withColumn(
        "packed_ids", _build_decode_column(rows.sparkSession, packed_ids)
    )


def _build_decode_column(spark: SparkSession, pieces: Sequence[bytes]) -> Column:
    by_id = pa.array([*pieces, "\N{REPLACEMENT CHARACTER}".encode()])
    return make_arrow_udf(spark, partial(_decode_batch, by_id), "binary", cheap=True)(
        "token_ids"
    )


def _decode_batch(by_id: pa.BinaryArray, lists: pa.ListArray) -> pa.BinaryArray:
    """Concatenate the pieces for each list of ids. Unknown ids map to the last entry of `by_id`."""
    ids = lists.values.cast(pa.int32()).fill_null(-1).view(pa.uint32())
    pieces = by_id.take(
        pc.min_element_wise(ids, pa.scalar(len(by_id) - 1, pa.uint32()))
    )
    decoded = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, pieces), b"")
    return pc.if_else(lists.is_null(), None, decoded) if lists.null_count else decoded


def _build_pieces_literal(pieces: Sequence[bytes]) -> Column:
    """Build an array from one constant-folded JSON string; `lit` would make a call per piece."""
    pieces_json = json.dumps([base64.b64encode(piece).decode() for piece in pieces])
    return F.from_json(F.lit(pieces_json), "array<binary>")


def _build_rank_table(spark: SparkSession, vocabulary: Vocabulary) -> _LookupTable:
    ranked_pieces = F.posexplode(_build_pieces_literal(vocabulary.pieces)).alias(
        "value", "key"
    )
    tokens = (
        spark.range(1, numPartitions=1)
        .select(ranked_pieces)
        .filter(F.length("key") > 0)
    )
    # Keep the load factor low: most pairs are not tokens, and an empty bucket is the fastest miss.
    return _build_bucketed_table(tokens, _collect_as_map(), 2 * len(vocabulary.pieces))


def _build_next_byte_table(vocabulary: Vocabulary) -> Column:
    """Return, for each byte value, the bytes that directly follow it in any token."""
    followers = [set() for _ in range(256)]
    for first, second in {
        pair for piece in vocabulary.pieces for pair in pairwise(piece)
    }:
        followers[first].add(second)
    return _build_pieces_literal(
        [bytes(sorted(next_bytes)) for next_bytes in followers]
    )


def _build_word_tables(
    occurrences: DataFrame, rank_table: _LookupTable, followers: Column, max_bytes: int
) -> list[_LookupTable]:
    """Encode the frequent distinct words (`key`) and return the token id and boundary tables."""
    word, length = F.col("key"), F.octet_length("key")
    word_counts = occurrences.filter(length <= _MAX_STORED_BYTES).groupBy("key").count()
    repeated_words = settle(word_counts.filter(F.col("count") > 1), "word-counts")
    cached_words = repeated_words.filter(
        _build_frequency_filter(repeated_words, 2 * length + 4, max_bytes * 3 // 4)
    )
    with_cuts = _with_lookup_column(
        cached_words,
        "cuts",
        [rank_table],
        partial(_compute_token_boundaries, word, followers),
    )
    with_cuts = settle(with_cuts, "word-cuts")

    # Spend the budget left after the boundaries on ids, at four bytes each plus Spark's overhead.
    boundary_bytes = with_cuts.agg(F.sum(length + F.size("cuts") + 4)).first()[0] or 0
    is_common = _build_frequency_filter(
        with_cuts, 3 * F.size("cuts") + 52, max_bytes - boundary_bytes
    )
    common_words = with_cuts.filter(is_common)
    other_words = with_cuts.filter(~is_common)
    with_ids = _with_lookup_column(
        common_words, "value", [rank_table], partial(_ids, word, F.col("cuts"))
    )
    entry = F.concat(
        _add_delimiters(word),
        F.array_join(F.transform("cuts", lambda pos: F.char(pos)), ""),
    )
    return [
        _build_bucketed_table(
            settle(with_ids, "word-ids"),
            _collect_as_map(),
            common_words.count() // 2 + 1,
        ),
        _build_bucketed_table(
            other_words,
            F.array_join(F.collect_list(entry), ""),
            other_words.count() // 6 + 1,
        ),
    ]


def _build_frequency_filter(
    words: DataFrame, entry_bytes: Column, max_bytes: int
) -> Column:
    """Return a predicate on `count` that selects the most frequent words within `max_bytes`."""
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    bytes_by_count = words.groupBy("count").agg(F.sum(entry_bytes)).collect()
    for count, size in sorted(bytes_by_count, reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return F.col("count") > count
    return F.lit(True)


def _collect_as_map() -> Column:
    return F.map_from_entries(F.collect_list(F.struct("key", "value")))


def _build_bucketed_table(
    entries: DataFrame, bucket_agg: Column, num_buckets: int
) -> _LookupTable:
    """Hash a size-bounded table by `key` into a single array of buckets. Empty buckets are null."""
    bucket_id = F.pmod(F.hash("key"), num_buckets).cast("long").alias("id")
    non_empty_buckets = entries.groupBy(bucket_id).agg(bucket_agg.alias("bucket"))
    buckets = entries.sparkSession.range(num_buckets).join(
        non_empty_buckets, "id", "left"
    )
    indexed_buckets = F.collect_list(
        F.struct(F.col("id").cast("int").alias("id"), "bucket")
    )
    sorted_buckets = F.array_sort(
        indexed_buckets, lambda left, right: left["id"] - right["id"]
    )
    return _LookupTable(
        settle(buckets.agg(sorted_buckets["bucket"].alias("buckets")), "buckets"),
        num_buckets,
    )


def _look_up(buckets: BucketLookup, key: Column) -> Column:
    return buckets(key)[key]


def _add_delimiters(word: Column) -> Column:
    prefix, suffix = (
        F.lit(delimiter).cast("string") for delimiter in (_BEFORE_WORD, _AFTER_WORD)
    )
    return F.concat(prefix, word, suffix)


def _look_up_token_boundaries(buckets: BucketLookup, word: Column) -> Column:
    bucket = buckets(word)
    entry_delimiter = F.lit(_BEFORE_WORD).cast("string")

    def parse_boundaries(remainder: Column) -> Column:
        chars = F.split(
            F.call_function("substring_index", remainder, entry_delimiter, F.lit(1)), ""
        )
        return F.when(
            ~remainder.startswith(entry_delimiter),
            F.transform(chars, lambda char: F.ascii(char)),
        )

    return let(
        F.call_function("substring_index", bucket, _add_delimiters(word), F.lit(-1)),
        parse_boundaries,
    )


def _with_lookup_column(
    rows: DataFrame,
    name: str,
    tables: Sequence[_LookupTable],
    build_column: Callable[..., Column],
) -> DataFrame:
    """Add a column computed by `build_column`, which receives one `BucketLookup` per table.

    The tables are passed as scalar subqueries, which Spark turns into literals when the query
    starts. Each is referenced only once, so the optimizer inlines it instead of copying it into
    every row.
    """
    temp_names = [generate_temp_column_name() for _ in tables]

    def bind_lookups(*lookups: BucketLookup) -> Column:
        if len(lookups) == len(tables):
            return build_column(*lookups)
        size = tables[len(lookups)].size
        return let(
            F.col(temp_names[len(lookups)]),
            lambda buckets: bind_lookups(
                *lookups, lambda key: buckets[F.pmod(F.hash(key), size)]
            ),
        )

    with_tables = rows.withColumns(
        {temp_name: table.row.scalar() for temp_name, table in zip(temp_names, tables)}
    )
    return with_tables.withColumn(name, bind_lookups()).drop(*temp_names)


def _with_rank_lookup(
    word: Column, rank_map: BucketLookup, body: Callable[[Column, RankLookup], Column]
) -> Column:
    """Call `body` with the word's size in bytes and a rank lookup for its byte ranges."""

    def with_bytes(word_bytes: Column) -> Column:
        def get_rank(start: Column, end: Column) -> Column:
            return let(
                word_bytes.substr(start, end - start), partial(_look_up, rank_map)
            )

        return body(F.length(word_bytes), get_rank)

    return let(word.cast("binary"), with_bytes)


def _compute_token_boundaries(
    word: Column, followers: Column, rank_map: BucketLookup
) -> Column:
    """Return the byte positions at which a word's tokens start and end."""

    def apply_merges(size: Column, get_rank: RankLookup) -> Column:
        return (
            F.when(
                get_rank(F.lit(1), size + 1).isNotNull(), F.array(F.lit(1), size + 1)
            )
            .when(size <= LONG_WORD_BYTES, _merge_one_pair_per_step(size, get_rank))
            .otherwise(
                let(
                    _find_safe_split_points(word, followers),
                    lambda split_points: _merge_segments(split_points, get_rank),
                )
            )
        )

    return _with_rank_lookup(word, rank_map, apply_merges)


def _ids(word: Column, cuts: Column, rank_map: BucketLookup) -> Column:
    def look_up_ids(_: Column, get_rank: RankLookup) -> Column:
        return let(cuts, lambda boundaries: _get_span_ranks(boundaries, 1, get_rank))

    return _with_rank_lookup(word, rank_map, look_up_ids)


def _get_span_ranks(cuts: Column, num_parts: int, get_rank: RankLookup) -> Column:
    """Return the rank of every span of `num_parts` adjacent parts."""
    starts = F.slice(cuts, 1, F.size(cuts) - num_parts)
    return F.transform(starts, lambda start, i: get_rank(start, cuts[i + num_parts]))


def _merge_one_pair_per_step(size: Column, get_rank: RankLookup) -> Column:
    """Merge the leftmost lowest-rank pair until none is left, and return the token boundaries.

    Each part is packed into one integer: the high bits hold the rank of its pair with the next
    part, and the low bits its start position. Empty sentinel parts at both ends avoid edge cases;
    the leading one is dropped once no merge remains.
    """
    packed_no_rank = _NO_RANK << _POSITION_BITS

    def pack_part(start: Column, pair_end: Column) -> Column:
        pair_rank = F.coalesce(get_rank(start, pair_end), F.lit(_NO_RANK))
        return F.shiftleft(pair_rank, _POSITION_BITS).bitwiseOR(start)

    def unpack_position(packed: Column) -> Column:
        return packed.bitwiseAND((1 << _POSITION_BITS) - 1)

    def merge_pair(parts: Column, index: Column) -> Column:
        prev_start, start, _, next_start, next_end = (
            unpack_position(F.get(parts, index + n)) for n in range(-1, 4)
        )
        updated = F.array(pack_part(prev_start, next_start), pack_part(start, next_end))
        return F.flatten(
            F.array(
                F.slice(parts, 1, index - 1), updated, F.slice(parts, index + 3, size)
            )
        )

    def step(parts: Column, _: Column) -> Column:
        def merge_min_pair(min_pair: Column) -> Column:
            finished = F.slice(parts, 2, size + 1)
            return F.when(
                min_pair < packed_no_rank, merge_pair(parts, unpack_position(min_pair))
            ).otherwise(finished)

        # Packing the index is cheaper than `array_position`, which returns via a Java exception
        # inside a lambda.
        indexed = F.transform(
            parts,
            lambda packed, index: packed.bitwiseAND(packed_no_rank).bitwiseOR(index),
        )
        is_finished = unpack_position(parts[0]) == 1
        return F.when(is_finished, parts).otherwise(
            let(F.array_min(indexed), merge_min_pair)
        )

    pairs = F.transform(
        F.sequence(F.lit(1), size - 1), lambda start: pack_part(start, start + 2)
    )
    last_part = size + packed_no_rank
    sentinel = size + (packed_no_rank + 1)
    initial_parts = F.flatten(
        F.array(F.array(sentinel), pairs, F.array(last_part, sentinel))
    )
    return F.transform(
        F.aggregate(F.array_repeat(F.lit(0), size), initial_parts, step),
        unpack_position,
    )


def _find_safe_split_points(word: Column, followers: Column) -> Column:
    """Return the word's start, its end, and every position between bytes adjacent in no token."""

    def find_split_points(word_bytes: Column) -> Column:
        def is_split_point(pos: Column) -> Column:
            prev_byte = F.conv(
                F.hex(word_bytes.substr(pos - 1, F.lit(1))), 16, 10
            ).cast("int")
            return (pos == 1) | ~F.contains(
                followers[prev_byte], word_bytes.substr(pos, F.lit(1))
            )

        size = F.length(word_bytes)
        return F.array_append(
            F.filter(F.sequence(F.lit(1), size), is_split_point), size + 1
        )

    return let(word.cast("binary"), find_split_points)


def _merge_segments(split_points: Column, get_rank: RankLookup) -> Column:
    """Merge each segment of a long word independently, since no merge can cross a split point."""

    def merge_segment(start: Column, index: Column) -> Column:
        def get_local_rank(local_start: Column, local_end: Column) -> Column:
            return get_rank(start + local_start - 1, start + local_end - 1)

        cuts = _merge_by_rank(split_points[index + 1] - start, get_local_rank)
        return F.transform(
            F.filter(cuts, lambda cut: cut > 1), lambda cut: start + cut - 1
        )

    token_ends = F.flatten(
        F.transform(F.slice(split_points, 1, F.size(split_points) - 1), merge_segment)
    )
    return F.concat(F.array(F.lit(1)), token_ends)


def _merge_by_rank(size: Column, get_rank: RankLookup) -> Column:
    """Merge all lowest-rank pairs in each step, so long repetitive input needs few steps."""

    def build_state(cuts: Column) -> Column:
        return F.struct(
            cuts.alias("cuts"), _get_span_ranks(cuts, 2, get_rank).alias("ranks")
        )

    def merge_pairs(cuts: Column, ranks: Column, min_rank: Column) -> Column:
        flags = F.transform(
            ranks, lambda pair_rank: F.when(pair_rank == min_rank, "x").otherwise("-")
        )
        # When two pairs overlap, merge only the left one.
        merge_mask = F.replace(F.array_join(flags, ""), F.lit("xx"), F.lit("x-"))
        drop_mask = F.concat(F.lit("-"), merge_mask).cast("binary")
        remaining_cuts = let(
            drop_mask,
            lambda mask: F.filter(
                cuts, lambda _, i: mask.substr(i + 1, F.lit(1)) != b"x"
            ),
        )
        return let(remaining_cuts, build_state)

    def step(state: Column, _: Column) -> Column:
        finished = state.withField("ranks", F.array().cast("array<int>"))
        return let(
            F.array_min(state["ranks"]),
            lambda min_rank: F.when(min_rank.isNull(), finished).otherwise(
                merge_pairs(state["cuts"], state["ranks"], min_rank)
            ),
        )

    initial_state = let(F.sequence(F.lit(1), size + 1), build_state)
    return F.aggregate(F.sequence(F.lit(2), size), initial_state, step)["cuts"]
