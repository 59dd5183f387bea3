"""Split CSV files of any size into records, block by block.

A record ends at the first line break outside quotes. An opening quote is only valid at the start of
a field, and an unclosed quote is treated as a literal, so it corrupts only its own record.

Only odd-length runs of quotes affect the quote state. At the start of a field such a run toggles
the state; anywhere else it can only close a quote, so it resets the state to unquoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.sources.blocks import (
    Chunks,
    FormatSplitter,
    before,
    split_files,
    aggregate_over_file,
    sum_over_preceding_blocks,
)


def read_records(
    spark: SparkSession, path: str, wanted: Column | None = None
) -> DataFrame:
    """Return `path`, `record_no` and `csv_text` for files under `path` that match `wanted`."""
    splitter = FormatSplitter(
        "\n",
        "closes boolean, flips int, last_run long",
        _summarize_block,
        _resolve_start_states,
        _find_split_offsets,
    )
    csv_text = F.regexp_replace(F.make_valid_utf8("piece"), r"\r?\n\z", "")
    records_df = split_files(spark, path, splitter, wanted).filter(F.col("size") > 0)
    return records_df.select(
        "path", F.expr("piece_no + 1 AS record_no"), csv_text.alias("csv_text")
    )


def _find_odd_quote_runs(chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each odd-length quote run and whether it is at the start of a field."""
    chars = np.frombuffer(b"\n" + chunk, "S1")
    run_starts, run_ends = (
        np.flatnonzero(np.diff(chars == b'"', append=False)).reshape(-1, 2).T
    )
    run_starts = run_starts[(run_ends - run_starts) % 2 == 1]
    return run_starts, np.isin(chars[run_starts], [b",", b"\n"])


def _compute_quote_states(is_toggle: np.ndarray, inside: int) -> np.ndarray:
    """Return the quote state (1 if inside quotes) at the start and after each run."""
    toggle_counts = np.cumsum(np.append(inside, is_toggle))
    return (
        toggle_counts
        - np.maximum.accumulate(toggle_counts * np.append(False, ~is_toggle))
    ) % 2


def _summarize_block(chunks: Chunks) -> tuple[bool, int, int | None]:
    has_reset = False
    quote_state = 0
    last_run_offset = None
    for offset, chunk in chunks:
        run_starts, is_toggle = _find_odd_quote_runs(chunk)
        has_reset = has_reset or not is_toggle.all()
        quote_state = int(_compute_quote_states(is_toggle, quote_state)[-1])
        last_run_offset = (
            offset + int(run_starts[-1]) if len(run_starts) else last_run_offset
        )
    return has_reset, quote_state, last_run_offset


def _resolve_start_states(blocks: DataFrame) -> DataFrame:
    toggle_counts_df = blocks.withColumn("earlier", sum_over_preceding_blocks("flips"))
    toggles_before_reset = F.max(F.when(F.col("closes"), F.col("earlier")))
    starts_in_quotes = (
        F.col("earlier") - F.zeroifnull(before(toggles_before_reset))
    ) % 2
    file_ends_in_quotes = (
        aggregate_over_file(F.sum("flips"))
        - F.zeroifnull(aggregate_over_file(toggles_before_reset))
    ) % 2 == 1
    unclosed_quote_offset = aggregate_over_file(
        F.max(F.col("offset") + F.col("last_run"))
    ) - F.col("offset")
    start_state = F.struct(
        starts_in_quotes.alias("inside"),
        F.when(file_ends_in_quotes, unclosed_quote_offset).alias("stray"),
    )
    return toggle_counts_df.withColumn("start", start_state)


def _find_split_offsets(
    chunks: Chunks, inside: int, stray: int | None
) -> Iterator[tuple[bytes, np.ndarray]]:
    for offset, chunk in chunks:
        run_starts, is_toggle = _find_odd_quote_runs(chunk)
        quote_states = _compute_quote_states(is_toggle, inside)
        newline_offsets = np.flatnonzero(np.frombuffer(chunk, "S1") == b"\n")
        is_record_end = quote_states[np.searchsorted(run_starts, newline_offsets)] == 0
        if stray is not None:
            is_record_end |= offset + newline_offsets > stray
        yield chunk, newline_offsets[is_record_end] + 1
        inside = quote_states[-1]
