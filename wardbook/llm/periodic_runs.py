"""Detect periodic runs (consecutive repeats) in text and collapse each to a single period.

These repetition loops come from degenerate model output, scrapers and SEO keyword stuffing.
Models trained on them learn to repeat themselves.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import generate_temp_column_name, sanitized_text
from wardbook.llm.tandem_repeats import maximal_repetitions
from wardbook.llm.words import (
    WHITESPACE_TOKEN_TABLE,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    concat_texts,
    sizes_to_offsets,
    run_bounds,
)
from wardbook.llm.workers import make_arrow_udf

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "n_words long, n_dropped long, runs array<struct<start:long,length:long,period:long>>,"
    " text string"
)


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_periods: float = 4
) -> DataFrame:
    """Collapse periodic runs in `text`, and add `n_words`, `runs` and `n_dropped`.

    A run is a maximal repetition: a span of words whose smallest `period` extends to neither
    adjacent word. It qualifies if its `length` is at least `min_words` words and `min_periods`
    periods. Runs may overlap or nest, and are sorted by `start` (a zero-based word index), then by
    period. A word and its preceding whitespace are dropped if it follows the first period within
    any run.

    Each row is processed independently and in full, regardless of its id, with no shuffle. Texts
    without runs, including empty and null ones, are unchanged. A text of n words takes O(n log n)
    comparisons and about 250 bytes of worker memory per word.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    collapse = partial(_collapse_batch, min_words=min_words, min_periods=min_periods)
    result = make_arrow_udf(documents.sparkSession, collapse, _RESULT_SCHEMA)(
        sanitized_text()
    )
    temp_col = generate_temp_column_name()
    new_columns = {
        field: F.col(temp_col)[field] for field in ("n_words", "runs", "n_dropped")
    }
    text = F.coalesce(F.col(temp_col)["text"], "text")
    return (
        documents.withColumn(temp_col, result)
        .withColumns({**new_columns, "text": text})
        .drop(temp_col)
    )


def most_repetitive(runs: Column) -> Column:
    """Return the run with the most periods, or null if there are no runs.

    The comparison uses exact integer arithmetic, and ties go to the first run.
    """

    def select_best(best: Column, run: Column) -> Column:
        has_more_periods = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_periods, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_best)


def _collapse_batch(
    texts: pa.StringArray, min_words: int, min_periods: float
) -> pa.StructArray:
    words = TokenizedTexts.of(texts, WHITESPACE_TOKEN_TABLE)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    # Give each text a disjoint range of token ids so one suffix array covers the whole batch.
    runs = maximal_repetitions(
        text_indices << 32 | words.spellings().dictionary_encode().indices
    )
    runs = runs[:, runs[1] >= np.maximum(min_words, min_periods * runs[2])]
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]

    drop_mask = _spans_to_mask(starts + periods, starts + lengths, len(text_indices))
    n_dropped = np.bincount(text_indices[drop_mask], minlength=len(texts))
    is_changed = n_dropped > 0
    collapsed_texts = _remove_words(
        texts.filter(is_changed), drop_mask[is_changed[text_indices]]
    )
    run_structs = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices[starts]], lengths, periods], _RUN_FIELDS
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            n_dropped,
            to_list_array(text_indices[starts], run_structs, len(texts)),
            collapsed_texts.take(pa.array(np.cumsum(is_changed) - 1, mask=~is_changed)),
        ],
        ["n_words", "n_dropped", "runs", "text"],
    )


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_words(texts: pa.StringArray, drop_mask: np.ndarray) -> pa.StringArray:
    """Remove the words flagged in `drop_mask`, which must not flag the first word of any text."""
    content, offsets = concat_texts(texts)
    _, word_ends = run_bounds(
        np.frombuffer(content.translate(WHITESPACE_TOKEN_TABLE), "S1") != b" "
    )
    drop_starts, drop_ends = run_bounds(drop_mask)
    keep_mask = ~_spans_to_mask(
        word_ends[drop_starts - 1], word_ends[drop_ends - 1], len(content)
    )
    keep_mask[offsets[1:] - 1] = False
    result = to_binary_array(
        np.frombuffer(content, np.uint8)[keep_mask],
        sizes_to_offsets(keep_mask)[offsets],
    )
    return result.cast("string")
