"""Full-text search over clinical notes, using an inverted index and BM25 ranking.

A term is a case-insensitive sequence of ASCII letters and digits. The index holds one posting per
term and note, range-partitioned by the term's checksum, so a query reads one partition per term and
never scans the note text. A frequent term may span several partitions. Postings contain no
corpus-level statistics, so appending notes does not invalidate existing rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.nested import evaluate_once, array_literal
from wardbook.operators.figures import sum_or_zero
from wardbook.operators.ranges import KeyRanges
from wardbook.session import materialize, overridden
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.folders import Layout
from wardbook.sources.layout import append_rows, write_clustered
from wardbook.sources.store import Store, open_target

POSTINGS = "note_words"
INDEXED = "indexed_notes"
TOTALS = "note_word_totals"

_WORD_PATTERN = "[A-Za-z0-9]+"
_LAYOUT = Layout(("word_id", "row_id"), rows_per_range=10_000_000)
# Each range is sorted by a single task, at about 130 bytes per row. Indexing therefore uses smaller
# ranges than the layout allows, but keeps the layout's large row groups, which compress better.
_POSTINGS_PER_TASK = 1_000_000
# Exploding the stored term arrays multiplies the row count, so their files must be splittable
# across many tasks.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}
_ID_COLUMNS = ("row_id", "subject_id", "hadm_id")
# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1, _B = 1.2, 0.75


def search_notes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    searches: Sequence[str] = (
        "chest film",
        "left flank tender",
        "Oxygen weaned overnight",
    ),
) -> DataFrame:
    """Index all notes with `index_notes`, then run the queries with `search_note_index`."""
    root = open_target(spark, target).root
    index_notes(spark, source, root)
    return search_note_index(spark, root, searches)


def index_notes(
    spark: SparkSession, source: Source, target: str, append: bool = False
) -> DataFrame:
    """Build an inverted index of the notes and return its total `notes` and `words` counts.

    With `append`, only notes whose `row_id` is not yet indexed are added, so the source may contain
    either just the new notes or all of them. Rebuild the index after notes are updated or deleted.
    """
    notes = Datasets(spark, source)["noteevents"]
    with Store(spark, target) as store:
        append = append and TOTALS in store
        if append:
            new_note_ids = notes.select("row_id").join(
                store[INDEXED], "row_id", "left_anti"
            )
            notes = notes.join(
                materialize(new_note_ids, "unseen-notes"), "row_id", "left_semi"
            )
        else:
            store.create(INDEXED, notes.select("row_id").schema)

        # Tokenize first: lowercasing the full text would map some non-ASCII letters to ASCII.
        tokens = F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN), 0
        )
        note_terms = notes.withColumn(
            "words", F.sort_array(F.transform(tokens, F.lower))
        ).select(
            *_ID_COLUMNS,
            F.size("words").alias("length"),
            _term_frequencies(F.col("words")).alias("entries"),
        )
        observation = Observation()
        metrics = F.count("*").alias("notes"), sum_or_zero("length").alias("words")
        with overridden(spark, _SMALL_ROW_GROUP_OPTIONS):
            note_terms = materialize(
                note_terms.observe(observation, *metrics), "note-words"
            )

        postings = note_terms.select(*_ID_COLUMNS, "length", F.inline("entries"))
        postings = postings.withColumn("word_id", F.crc32("word"))
        ranges = KeyRanges.of(postings, _LAYOUT.keys, _POSTINGS_PER_TASK, bounded=True)
        postings = ranges.deal(postings)
        # A map task that writes to hundreds of shuffle partitions buffers all of its output, so
        # scale the number of input partitions with the number of ranges.
        with overridden(
            spark, {"spark.sql.files.minPartitionNum": str(len(ranges.starts))}
        ):
            write_clustered(
                store, POSTINGS, postings, _LAYOUT, append=append, ranges=ranges
            )
        append_rows(store, INDEXED, note_terms.select("row_id"))
        previous_totals = (
            store[TOTALS] if append else spark.sql("SELECT 0L AS notes, 0L AS words")
        )
        store.replace(
            TOTALS,
            previous_totals.withColumns(
                {n: F.col(n) + v for n, v in observation.get.items()}
            ),
        )
    return store[TOTALS]


def search_note_index(
    spark: SparkSession, source: Source, searches: Sequence[str]
) -> DataFrame:
    """For each query, rank the indexed notes containing any of its terms by descending BM25 score.

    `matched_words` is the number of distinct query terms found in the note.
    """
    data = Datasets(spark, source)
    query_terms = sorted(
        {
            (query, term.lower())
            for query in searches
            for term in re.findall(_WORD_PATTERN, query)
        }
    )
    terms = sorted({term for _, term in query_terms})
    postings = data.lookup(
        POSTINGS, "word_id", [zlib.crc32(term.encode()) for term in terms]
    )
    postings = postings.filter(F.col("word").isin(terms))
    note_count, token_count = data[TOTALS].first()

    query_term_array = array_literal(
        [{"search_text": query, "word": term} for query, term in query_terms],
        "array<struct<search_text: string, word: string>>",
    )
    matching_queries = F.filter(
        query_term_array, lambda pair: pair["word"] == F.col("word")
    )["search_text"]
    idf = F.log(1 + (note_count - F.col("count") + 0.5) / (F.col("count") + 0.5)).alias(
        "rarity"
    )
    term_stats = postings.groupBy("word").count()
    term_stats = term_stats.select(
        "word", idf, F.explode(matching_queries).alias("search_text")
    )

    tf = F.col("frequency")
    mean_length = token_count / max(note_count, 1)
    denominator = tf + _K1 * (1 - _B + _B * F.col("length") / mean_length)
    term_score = F.col("rarity") * (_K1 + 1) * tf / denominator
    # Sum in sorted order so the floating-point score does not depend on the index partitioning.
    score = F.aggregate(F.sort_array(F.collect_list(term_score)), F.lit(0.0), F.try_add)
    return (
        postings.join(materialize(term_stats, "search-terms"), "word")
        .groupBy("search_text", *_ID_COLUMNS)
        .agg(F.count("*").cast("int").alias("matched_words"), score.alias("score"))
        .orderBy("search_text", F.desc("score"), "row_id")
    )


def _term_frequencies(sorted_tokens: Column) -> Column:
    """Run-length encode a sorted array into (`word`, `frequency`) structs, without a shuffle."""
    run_end_markers = F.transform(
        sorted_tokens,
        lambda token, i: F.when(~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i),
    )

    def build_entries(run_ends: Column) -> Column:
        def build_entry(run_end: Column, run_index: Column) -> Column:
            frequency = run_end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
            return F.struct(
                sorted_tokens[run_end].alias("word"), frequency.alias("frequency")
            )

        return F.transform(run_ends, build_entry)

    return evaluate_once(F.array_compact(run_end_markers), build_entries)
