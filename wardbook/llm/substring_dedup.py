"""Remove passages duplicated from earlier documents, using a suffix automaton per reference shard.

Matching every document against automata for the whole corpus would take quadratic time. Instead:

1. N-gram hashes identify candidate pairs of a page (a fixed-size block of words) and a page of an
   earlier document.
2. The referenced earlier pages are hash-partitioned into small reference shards.
3. The automata of the hottest shards are broadcast, up to a byte limit. The other shards are
   shuffled and built locally, salted across as many tasks as their load requires.
4. Pages are streamed through the automata. Their matching statistics, computed on the actual words
   rather than on hashes, determine what is removed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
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
from wardbook.llm.shared_keys import Entries, link_duplicate_keys
from wardbook.llm.suffix_automaton import SuffixAutomaton
from wardbook.llm.words import (
    WHITESPACE_TOKEN_TABLE,
    TokenizedTexts,
    concat_texts,
    run_bounds,
)
from wardbook.llm.workers import Batches, make_arrow_udf, map_batches

PAGE_WORDS = 1024
MAX_BROADCAST_SHARDS = 256

_BYTES_PER_WORD = 5
_MATCH_SCHEMA = "doc_id long, version long, start int, end int"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    shard_words: int = 20_000,
    broadcast_bytes: int = 1 << 20,
    task_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove from `text` each passage of at least `min_words` words found in a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Whitespace around a removed passage is preserved. Adds `removed_spans` (half-open, 0-based word
    offsets), `n_removed`, and `n_words` (the count before removal).

    The size parameters only affect performance: `shard_words` is the size of a reference shard,
    `broadcast_bytes` limits the total source text of the broadcast automata, which need about sixty
    times as much memory, and `task_bytes` limits the text that one task streams through a
    non-broadcast automaton.

    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching on both sides. Null text is returned as an empty string. Only a 64-bit
    hash collision can cause a missed duplicate, and collisions never cause false removals.
    """
    texts = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    candidates = settle(_find_candidate_ranges(texts, min_words), "routes")
    passages = settle(_extract_passages(texts, candidates, shard_words), "passages")
    matches = _find_matches(passages, min_words, broadcast_bytes, task_bytes)
    spans = matches.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    spans = settle(
        spans.withColumn("spans", merge_spans(F.col("spans"))), "repeated-spans"
    )

    def build_removal_fields(match: Column) -> Column:
        removed = F.coalesce(match["spans"], F.array().cast(SPANS_TYPE))
        return F.struct(
            removed.alias("removed_spans"),
            total_span_length(removed).alias("n_removed"),
        )

    annotated = with_lookup(
        documents, get_row_key_columns(), spans, build_removal_fields
    )
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession, _remove_spans, "text string, n_words long"
    )
    return with_struct_fields(
        annotated, remove_spans_udf(sanitized_text(), "removed_spans")
    )


def _find_candidate_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Pair word ranges of each page with the ranges of earlier pages that they may duplicate."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    get_entries = partial(_window_entries, size=min_words)
    links = link_duplicate_keys(
        texts.drop("version"), get_entries, text_bytes // _BYTES_PER_WORD
    )
    return links.groupBy(
        F.col("holder").alias("doc_id"),
        F.expr(f"place div {PAGE_WORDS}").alias("page"),
        F.col("earlier_holder").alias("source_id"),
        F.expr(f"earlier_place div {PAGE_WORDS}").alias("source_page"),
    ).agg(
        F.min("place").alias("start"),
        (F.max("place") + min_words).alias("end"),
        F.min("earlier_place").alias("source_start"),
        (F.max("earlier_place") + min_words).alias("source_end"),
    )


def _window_entries(batch: pa.RecordBatch, size: int) -> Entries:
    words = TokenizedTexts.of(batch["text"], WHITESPACE_TOKEN_TABLE)
    windows = words.windows(size)
    positions = windows.firsts - words.bounds[windows.owners]
    doc_ids = batch["doc_id"].to_numpy()[windows.owners]
    return np.stack([words.hashes(windows).view(np.int64), doc_ids, positions])


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, shard_words: int
) -> DataFrame:
    """Extract the passages on both sides of each candidate pair, tagged with a reference shard."""
    sources = candidates.groupBy("source_id", "source_page").agg(
        F.min("source_start").alias("start"), F.max("source_end").alias("end")
    )
    source_words = sources.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 1
    shard = F.pmod(
        F.xxhash64("source_id", "source_page"), math.ceil(source_words / shard_words)
    )

    def select_ranges(df: DataFrame, id_col: str, streamed: bool) -> DataFrame:
        word_range = F.struct(
            shard.alias("shard"), F.lit(streamed).alias("streamed"), "start", "end"
        )
        return df.select(F.col(id_col).alias("doc_id"), word_range.alias("cut"))

    ranges = select_ranges(sources, "source_id", False).union(
        select_ranges(candidates, "doc_id", True)
    )
    ranges_by_doc = ranges.groupBy("doc_id").agg(F.collect_list("cut").alias("cuts"))
    return map_batches(
        texts.join(ranges_by_doc, "doc_id"),
        _slice_passages,
        "shard long, streamed boolean, doc_id long, version long, start long, words binary",
    )


def _slice_passages(batches: Batches) -> Iterator:
    for batch in batches:
        words = TokenizedTexts.of(batch["text"], WHITESPACE_TOKEN_TABLE)
        row_idx = batch["cuts"].value_parent_indices().to_numpy()
        shards, streamed, starts, ends = batch["cuts"].flatten().flatten()
        # Clamp to the end of the text: a range may come from another text with the same id.
        byte_starts, byte_ends = (
            words.starts[
                np.minimum(
                    words.bounds[row_idx] + offsets.to_numpy(),
                    words.bounds[row_idx + 1],
                )
            ]
            for offsets in (starts, ends)
        )
        data = words.data.tobytes()
        passages = [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        key_columns = [batch[name].take(row_idx) for name in ("doc_id", "version")]
        yield shards, streamed, *key_columns, starts, passages


def _find_matches(
    passages: DataFrame, min_words: int, broadcast_bytes: int, task_bytes: int
) -> DataFrame:
    size = F.octet_length("words")
    streamed = F.col("streamed")
    shard_stats = passages.groupBy("shard").agg(
        F.sum(F.when(streamed, size)).alias("demand"),
        F.sum(F.when(~streamed, size)).alias("size"),
    )
    shard_stats = settle(shard_stats, "shards")
    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(shard_stats, broadcast_bytes)
    )

    automata = _broadcast_automata(passages.filter(is_broadcast & ~streamed))
    broadcast_matches = map_batches(
        passages.filter(is_broadcast & streamed),
        partial(_match_with_broadcast, automata=automata, min_words=min_words),
        _MATCH_SCHEMA,
    )

    skewed_shards = shard_stats.filter(F.col("demand") > task_bytes)
    n_salts = F.coalesce(F.ceil(F.col("demand") / task_bytes), F.lit(1))
    row_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    salt = F.explode(
        F.when(streamed, row_salt).otherwise(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = (
        passages.filter(~is_broadcast)
        .join(settle(skewed_shards, "crowded-shards"), "shard", "left")
        .select(*passages.columns, salt.alias("lane"))
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "streamed", "doc_id")
    )
    shuffle_matches = map_batches(
        salted, partial(_build_and_match, min_words=min_words), _MATCH_SCHEMA
    )
    return broadcast_matches.union(shuffle_matches)


def _select_broadcast_shards(shard_stats: DataFrame, budget: int) -> list[int]:
    """Greedily pick the shards with the most streamed text whose sources fit in `budget` bytes."""
    selected = []
    for shard in shard_stats.orderBy(F.desc("demand"), "shard").take(
        MAX_BROADCAST_SHARDS
    ):
        if shard["size"] <= budget:
            selected.append(shard["shard"])
            budget -= shard["size"]
    return selected


def _broadcast_automata(sources: DataFrame) -> Broadcast:
    sorted_sources = sources.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    serialized = map_batches(
        sorted_sources, _build_serialized_automata, "shard long, automaton binary"
    ).collect()
    automata = {shard: pickle.loads(automaton) for shard, automaton in serialized}
    return sources.sparkSession.sparkContext.broadcast(automata)


def _build_serialized_automata(batches: Batches) -> Iterator:
    for shard, sources in groupby(_iter_rows(batches), itemgetter("shard")):
        yield [shard], [pickle.dumps(_build_automaton(sources))]


def _match_with_broadcast(
    batches: Batches, automata: Broadcast, min_words: int
) -> Iterator:
    pairs = (
        (automata.value[passage["shard"]], passage) for passage in _iter_rows(batches)
    )
    return _stream_matches(pairs, min_words)


def _build_and_match(batches: Batches, min_words: int) -> Iterator:
    def iter_pairs() -> Iterator[tuple[SuffixAutomaton, dict]]:
        automaton = SuffixAutomaton()
        groups = groupby(_iter_rows(batches), itemgetter("shard", "lane", "streamed"))
        for (_, _, streamed), passages in groups:
            if streamed:
                yield from ((automaton, passage) for passage in passages)
            else:
                automaton = _build_automaton(passages)

    return _stream_matches(iter_pairs(), min_words)


def _stream_matches(
    pairs: Iterable[tuple[SuffixAutomaton, dict]], min_words: int
) -> Iterator:
    matches = (
        (row["doc_id"], row["version"], row["start"] + start, row["start"] + end)
        for automaton, row in pairs
        for start, end in automaton.maximal_spans(
            row["doc_id"], row["words"].split(), min_words
        )
    )
    while chunk := list(islice(matches, 10_000)):
        yield zip(*chunk)


def _build_automaton(sources: Iterable[dict]) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    for source in sources:
        automaton.add(source["doc_id"], source["words"].split())
    return automaton


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _remove_spans(texts: pa.StringArray, spans: pa.ListArray) -> pa.StructArray:
    content, text_offsets = concat_texts(texts)
    in_word = np.frombuffer(content.translate(WHITESPACE_TOKEN_TABLE), np.uint8) != ord(
        " "
    )
    starts, ends = run_bounds(in_word)
    word_offsets = np.searchsorted(starts, text_offsets)
    cleaned_texts = []
    for row, removed_spans in enumerate(spans.to_pylist()):
        segments, cursor = [], text_offsets[row]
        for span in removed_spans:
            segments.append(content[cursor : starts[word_offsets[row] + span["start"]]])
            cursor = ends[word_offsets[row] + span["end"] - 1]
        cleaned_texts.append(
            b"".join([*segments, content[cursor : text_offsets[row + 1] - 1]])
        )
    columns = [pa.array(cleaned_texts, pa.string()), pa.array(np.diff(word_offsets))]
    return pa.StructArray.from_arrays(columns, ["text", "n_words"])
