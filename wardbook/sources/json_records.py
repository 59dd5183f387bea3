"""Split JSON files of any size into records, block by block.

Prefix sums over quotes and brackets determine whether each block starts inside a string, and at
what nesting depth. They also identify the file's envelope format, and thus the list that holds the
records. That list is split at its top-level commas. Spark's parser then validates each record and
the surrounding envelope.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.json_values import WRAPPER_KEY, parse_strictly, unwrap_envelope
from wardbook.operators.running import with_running_aggregates, total
from wardbook.session import materialize
from wardbook.sources.blocks import (
    Chunks,
    FormatSplitter,
    split_files,
    aggregate_over_file,
    sum_over_preceding_blocks,
)

# Size limit for the envelope around the records, and for retaining the text of a malformed file.
MAX_WHOLE_BYTES = 32 << 20

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_KEY_PATTERN = rf'{_WHITESPACE_PATTERN}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"{_WHITESPACE_PATTERN}:'
_WRAPPER_KEY_PATTERN = "".join(
    rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in WRAPPER_KEY
)
_WRAPPER_RE = re.compile(
    rf'"{_WRAPPER_KEY_PATTERN}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'.encode()
)
_LEADING_WHITESPACE_RE = re.compile(_WHITESPACE_PATTERN.encode())

_QUOTE, _COMMA = b'",'
_IS_STRUCTURAL_CHAR = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
# Each block is summarized for both start states (outside and inside a string), with depths
# relative to the start of the block.
_SUMMARY_SCHEMA = (
    "quotes int, opening struct<at: long, is_object: boolean>, readings"
    " array<struct<change: long, comma_depth: long, key: struct<depth: long, list_at: long>>>"
)


def read_records(
    spark: SparkSession, path: str, wanted: Column | None = None
) -> DataFrame:
    """Read records from files under `path` that match `wanted`, in any of the four envelope formats.

    Each row has its file's `path` and `file_no`, a zero-based `position` within the file, a global
    `record_no` and the raw `json_text`. A file that is not a single valid JSON array or object
    yields one row with `readable` set to false, and its full text if within `MAX_WHOLE_BYTES`.
    """
    pieces_df = split_files(
        spark,
        path,
        FormatSplitter(
            "}",
            _SUMMARY_SCHEMA,
            _summarize_block,
            _resolve_start_states,
            _find_split_offsets,
        ),
        wanted,
    )
    files_df = _validate_files(pieces_df)
    records_df = pieces_df.join(files_df.filter("readable"), "path").select(
        *files_df.columns,
        (F.col("piece_no") - 1).alias("position"),
        _extract_record_text().alias("json_text"),
    )
    retained_text = F.when(F.col("length") <= MAX_WHOLE_BYTES, F.col("piece"))
    malformed_df = (
        pieces_df.join(files_df.filter(~F.col("readable")), "path")
        .groupBy(*files_df.columns)
        .agg(
            F.lit(0).alias("position"),
            _concat_in_order(retained_text).alias("json_text"),
        )
    )
    record_no = (F.col("earlier") + F.col("position") + 1).alias("record_no")
    return (
        records_df.filter(F.col("position").between(0, F.col("records") - 1))
        .unionByName(malformed_df)
        .select("path", "file_no", "position", record_no, "readable", "json_text")
    )


def _extract_record_text() -> Column:
    """Extract the record from a piece, which starts with a comma or the list's opening bracket."""
    member_value = F.regexp_extract("piece", rf"(?s)\A.{_JSON_KEY_PATTERN}(.*)", 1)
    return F.when(F.col("start.is_keyed"), member_value).otherwise(
        F.substr("piece", F.lit(2))
    )


def _concat_in_order(text: Column) -> Column:
    parts = F.collect_list(
        F.when(text.isNotNull(), F.struct("piece_no", text.alias("text")))
    )
    return F.nullif(F.array_join(F.sort_array(parts)["text"], ""), F.lit(""))


def _validate_files(pieces_df: DataFrame) -> DataFrame:
    """Return each file's validity (`readable`), count (`records`) and record offset (`earlier`)."""
    piece_no = F.col("piece_no")
    delimiter = F.left("piece", F.lit(1))
    end_piece_no = F.col("end")
    list_stats_df = pieces_df.groupBy("path").agg(
        F.sum("size").alias("length"),
        F.min(F.when((piece_no > 1) & delimiter.isin("]", "}"), piece_no)).alias("end"),
        F.min(
            F.when(
                (piece_no > 0) & parse_strictly(_extract_record_text()).isNull(),
                piece_no,
            )
        ).alias("first_bad"),
        F.bool_or(
            (piece_no == 1) & F.col("piece").rlike(rf"\A.{_WHITESPACE_PATTERN}\z")
        ).alias("starts_empty"),
    )
    envelopes_df = _with_envelopes(
        materialize(list_stats_df, "record-lists"), pieces_df
    )

    is_empty = F.col("starts_empty") & (end_piece_no == 2)
    all_records_valid = (
        F.isnull("first_bad") | (F.col("first_bad") >= end_piece_no) | is_empty
    )
    is_valid = unwrap_envelope(F.col("shell")).isNotNull() & all_records_valid
    record_count = (
        F.when(~F.col("readable"), 1)
        .when(~is_empty, F.zeroifnull(end_piece_no - 1))
        .otherwise(0)
    )
    files_df = envelopes_df.withColumn(
        "readable", F.coalesce(is_valid, F.lit(False))
    ).select("path", "length", "readable", record_count.alias("records"))
    aggregates = {"file_no": total(F.lit(1)), "earlier": total(F.col("records"))}
    files_df = with_running_aggregates(
        materialize(files_df, "json-verdicts"), [], ["path"], **aggregates
    )
    return materialize(
        files_df.withColumn("file_no", F.col("file_no") + 1), "json-files"
    )


def _with_envelopes(list_stats_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Add each file's envelope (its text without the records) as `shell`, or null if too large."""
    piece_no = F.col("piece_no")
    piece = F.col("piece")
    envelope_parts_df = pieces_df.join(list_stats_df, "path").filter(
        (piece_no <= 1) | (piece_no >= F.col("end"))
    )
    envelope_part = F.when(piece_no == 1, F.left(piece, F.lit(1))).otherwise(piece)
    envelope_parts_df = materialize(
        envelope_parts_df.withColumn("piece", envelope_part), "shells"
    )
    sizes_df = envelope_parts_df.groupBy("path").agg(
        F.expr("sum(if(piece_no = 1, 1, size)) AS shell_size")
    )
    envelope = _concat_in_order(F.when(F.col("shell_size") <= MAX_WHOLE_BYTES, piece))
    return (
        envelope_parts_df.join(sizes_df, "path")
        .groupBy(*list_stats_df.columns)
        .agg(envelope.alias("shell"))
    )


def _find_structural_chars(chunk: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Mask escaped quotes; return the chunk and its structural characters' positions and values."""
    masked_chunk = chunk.replace(b"\\\\", b"??").replace(b'\\"', b"??")
    positions = np.flatnonzero(
        np.frombuffer(masked_chunk.translate(_IS_STRUCTURAL_CHAR), bool)
    )
    return masked_chunk, positions, np.frombuffer(masked_chunk, np.uint8)[positions]


class _BlockScanner:
    """Tracks string state and nesting depth across a block's chunks, from a given start state."""

    def __init__(self, in_string: bool, depth: int = 0):
        self.in_string, self.depth = in_string, depth

    def follow(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens, zeroing those that open or lie inside a string, and their depths."""
        in_string = np.logical_xor.accumulate(tokens == _QUOTE) ^ self.in_string
        tokens = tokens * ~in_string
        depths = np.cumsum(_DEPTH_DELTAS[tokens]) + self.depth
        if len(tokens):
            self.in_string, self.depth = bool(in_string[-1]), int(depths[-1])
        return tokens, depths


def _summarize_block(chunks: Chunks) -> tuple:
    first_token = None
    scans = [(_BlockScanner(in_string), [], []) for in_string in (False, True)]
    for offset, chunk in chunks:
        if first_token is None:
            pos = _LEADING_WHITESPACE_RE.match(chunk).end()
            first_token = offset + pos, chunk.startswith(b"{", pos)
        masked_chunk, positions, all_tokens = _find_structural_chars(chunk)
        may_have_wrapper = (
            WRAPPER_KEY.encode() in masked_chunk or b"\\u00" in masked_chunk
        )
        value_starts = (
            [match.end() for match in _WRAPPER_RE.finditer(masked_chunk)]
            if may_have_wrapper
            else []
        )
        for scanner, comma_depths, wrapper_keys in scans:
            tokens, depths = scanner.follow(all_tokens)
            if _COMMA in tokens:
                comma_depths.append(int(depths[tokens == _COMMA].min()))
            for pos, quote_idx in zip(
                value_starts, np.searchsorted(positions, value_starts) - 1
            ):
                if tokens[quote_idx] and (
                    not wrapper_keys or depths[quote_idx] < wrapper_keys[-1][0]
                ):
                    list_at = (
                        offset + pos if masked_chunk.startswith(b"[", pos) else None
                    )
                    wrapper_keys.append((int(depths[quote_idx]), list_at))
    summaries = [
        (
            scanner.depth,
            min(comma_depths, default=None),
            wrapper_keys[-1] if wrapper_keys else None,
        )
        for scanner, comma_depths, wrapper_keys in scans
    ]
    return int(scans[0][0].in_string), first_token, summaries


def _resolve_start_states(blocks: DataFrame) -> DataFrame:
    offset = F.col("offset")
    depth = F.col("depth")
    summary = F.col("own")
    blocks = (
        blocks.withColumn(
            "in_string", (sum_over_preceding_blocks("quotes") % 2).cast("int")
        )
        .withColumn("own", F.col("readings")[F.col("in_string")])
        .withColumn("depth", sum_over_preceding_blocks(summary["change"]))
        .withColumn("opening", aggregate_over_file(F.min_by("opening", "block")))
    )
    # A wrapper is either the top-level object or the only element of the top-level array.
    has_one_item = (
        aggregate_over_file(F.count_if(depth + summary["comma_depth"] <= 1)) == 0
    )
    wrapper_depth = F.when(F.col("opening.is_object"), 1).when(has_one_item, 2)
    blocks = blocks.withColumn("wrapped", wrapper_depth)
    is_wrapper_key = depth + summary["key"]["depth"] == F.col("wrapped")
    is_wrapped = aggregate_over_file(F.count_if(is_wrapper_key)) > 0
    wrapped_list_offset = aggregate_over_file(
        F.min(F.when(is_wrapper_key, offset + summary["key"]["list_at"]))
    )
    start_state = F.struct(
        F.col("in_string").cast("boolean").alias("in_string"),
        (depth - F.when(is_wrapped, F.col("wrapped")).otherwise(0)).alias("depth"),
        (
            F.when(is_wrapped, wrapped_list_offset).otherwise(F.col("opening.at"))
            - offset
        ).alias("list_at"),
        (F.col("opening.is_object") & ~is_wrapped).alias("is_keyed"),
    )
    return blocks.withColumn("start", start_state)


def _find_split_offsets(
    chunks: Chunks, in_string: bool, depth: int, list_at: int | None, **_: bool
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each chunk with the offsets of the record list's brackets and commas (at depth 1)."""
    scanner = _BlockScanner(in_string, depth)
    for offset, chunk in chunks:
        positions, tokens = _find_structural_chars(chunk)[1:]
        tokens, depths = scanner.follow(tokens)
        is_boundary = np.where(
            tokens == _COMMA, depths == 1, (_DEPTH_DELTAS[tokens] < 0) & (depths == 0)
        )
        list_start = len(chunk) if list_at is None else list_at - offset
        yield chunk, positions[
            is_boundary & (positions > list_start) | (positions == list_start)
        ]
