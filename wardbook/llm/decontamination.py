"""Detect documents that overlap a benchmark, so that evaluation data stays out of training sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    SPANS_TYPE,
    select_keyed_texts,
    merge_spans,
    get_row_key_columns,
    settle,
    total_span_length,
    sanitized_text,
    with_struct_fields,
    with_lookup,
)
from wardbook.llm.words import (
    LOWER_ALPHANUMERIC_TOKEN_TABLE,
    TokenizedTexts,
    to_list_array,
    distinct_pairs,
    ranges,
)
from wardbook.llm.workers import make_arrow_udf
from wardbook.llm.wu_manber import WuManberMatcher
from wardbook.operators.frames import union_by_name
from wardbook.operators.running import with_running_aggregates, total


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Search every document for the word n-grams of a benchmark's items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Adds `n_words`, the matched `hit_spans` (half-open, zero-based word offsets), their total length
    `n_hit`, the sorted matching `item_ids`, and `contaminated`, which is true if at least one word
    and at least `min_hit_percent` percent of the words are matched.

    Each broadcast index covers up to `shard_bytes` of benchmark text, plus one item. A benchmark
    within that size needs one pass and no shuffle; a larger one needs one pass per shard.

    Each row is searched independently and in full, regardless of its id. Null and empty texts have
    no words, in both inputs. Duplicate items are listed once. An item with a null id still matches
    but is omitted from `item_ids`.
    """
    first_shard, *other_shards = _split_into_shards(
        benchmark.select("item_id", sanitized_text().alias("text")), shard_bytes
    )
    results = with_struct_fields(
        documents, _build_search_column(first_shard, window_words)
    )
    if other_shards:
        hits = union_by_name(
            _find_shard_hits(documents, shard, window_words) for shard in other_shards
        )
        results = _merge_hits(results, hits)

    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return (
        results.withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
        .withColumn("hit_spans", merge_spans(F.col("hit_spans")))
        .withColumn("n_hit", total_span_length(F.col("hit_spans")))
        .withColumn("contaminated", contaminated)
    )


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    item_bytes = F.octet_length(
        F.concat_ws(" ", F.col("item_id").cast("string"), "text")
    )
    items = items.filter(F.col("text") != "")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    with_offsets = with_running_aggregates(
        items.distinct(), [], ["item_id", "text"], offset=total(item_bytes)
    )
    with_offsets = settle(with_offsets, "benchmark")
    return [
        with_offsets.filter(
            F.col("offset").between(start, start + shard_bytes - 1)
        ).drop("offset")
        for start in range(0, total_bytes, shard_bytes)
    ]


def _build_search_column(shard: DataFrame, window_words: int) -> Column:
    spark = shard.sparkSession
    index = spark.sparkContext.broadcast(_BenchmarkIndex(shard.toArrow(), window_words))
    id_type = shard.schema["item_id"].dataType.simpleString()
    return_schema = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<{id_type}>"
    return make_arrow_udf(
        spark, lambda texts: index.value.search(texts), return_schema
    )(sanitized_text())


def _find_shard_hits(
    documents: DataFrame, shard: DataFrame, window_words: int
) -> DataFrame:
    results = with_struct_fields(
        select_keyed_texts(documents), _build_search_column(shard, window_words)
    )
    return settle(
        results.filter(F.size("hit_spans") > 0).drop("text"), "benchmark-hits"
    )


def _merge_hits(results: DataFrame, hits: DataFrame) -> DataFrame:
    array_columns = ("hit_spans", "item_ids")
    hits_by_document = hits.groupBy("doc_id", "version").agg(
        *[F.flatten(F.collect_set(name)).alias(name) for name in array_columns]
    )

    def append_hits(match: Column) -> Column:
        return F.struct(
            *[F.coalesce(F.concat(c, match[c]), c).alias(c) for c in array_columns]
        )

    return with_lookup(results, get_row_key_columns(), hits_by_document, append_hits)


class _BenchmarkIndex:
    """An inverted index from each distinct word window to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts.of(
            items["text"].combine_chunks(), LOWER_ALPHANUMERIC_TOKEN_TABLE
        )
        windows = words.windows(window_words, or_whole_text=True)
        window_ids = words.numbers(windows)
        _, unique_indices = np.unique(window_ids, return_index=True)
        self._patterns = WuManberMatcher(
            words, windows.firsts[unique_indices], windows.ends[unique_indices]
        )
        pattern_ids, self._items = distinct_pairs(window_ids, windows.owners)
        self._item_bounds = np.searchsorted(
            pattern_ids, np.arange(len(unique_indices) + 1)
        )
        self._item_ids = items["item_id"].combine_chunks()

    def search(self, texts: pa.StringArray) -> pa.StructArray:
        words = TokenizedTexts.of(texts, LOWER_ALPHANUMERIC_TOKEN_TABLE)
        hits, pattern_ids = self._patterns.occurrences(words)
        word_offsets = (
            np.stack([hits.firsts, hits.ends]) - words.bounds[hits.owners]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(list(word_offsets), ["start", "end"])

        row_indices, pattern_ids = distinct_pairs(hits.owners, pattern_ids)
        starts = self._item_bounds[pattern_ids]
        sizes = self._item_bounds[pattern_ids + 1] - starts
        row_indices, item_indices = distinct_pairs(
            np.repeat(row_indices, sizes), self._items[ranges(starts, sizes)]
        )
        columns = {
            "n_words": pa.array(words.counts),
            "hit_spans": to_list_array(hits.owners, spans, len(texts)),
            "item_ids": to_list_array(
                row_indices, self._item_ids.take(item_indices), len(texts)
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))
