"""Queries that run each operator on a store of `documents`, `labels`, `benchmark` and `pages`.

To keep the reports compact, they hold counts and digests where the operators return text and lists.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import bpe
from wardbook.llm.columns import settle
from wardbook.llm.decontamination import find_contamination
from wardbook.llm.licenses import scan_licenses
from wardbook.llm.line_dedup import remove_repeated_lines
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.quality_classifier import fit_quality_model, score_quality
from wardbook.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    add_text_metrics,
)
from wardbook.llm.sharding import assign_shards, assign_slots, reassign_shard
from wardbook.llm.substring_dedup import remove_repeated_passages
from wardbook.llm.toxicity import fit_toxicity_model, score_toxicity
from wardbook.llm.url_filter import filter_urls, read_blocklist
from wardbook.operators.frames import union_by_name
from wardbook.sources.datasets import Datasets, Source

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Size of the header (id and length) that precedes the text of a stored record.
RECORD_FRAME_BYTES = 16

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Advertising, adult content, gambling and spam sites.
BLOCKED_SITES = (
    "ads-track.example.com",
    "adult-x.example.net",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)


def quality_rule_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of each language's good documents."""
    tables = Datasets(spark, source)
    metrics = add_text_metrics(tables["documents"].select("doc_id", "lang", "text"))
    metrics = settle(metrics.drop("text"), "text-measures")
    verdicts = apply_cutoffs(metrics, calibrate_cutoffs(metrics, tables["labels"]))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def document_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the licenses declared in each document and the sentences that declare them."""
    scanned = scan_licenses(Datasets(spark, source)["documents"])
    return scanned.select("doc_id", "licenses", "license_class", "license_sentences")


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words removed by dropping passages of 13+ words found in an earlier document."""
    cleaned = remove_repeated_passages(
        Datasets(spark, source)["documents"], min_words=13
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    tables = Datasets(spark, source)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(tables["documents"], tables["labels"].filter(~held_out))
    return _select_predictions(score_toxicity(tables["documents"], model), held_out)


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words in each document covered by a 13-gram shared with a benchmark item."""
    tables = Datasets(spark, source)
    contamination = find_contamination(tables["documents"], tables["benchmark"])
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Remove from each text the lines within edit distance 2 of an earlier line."""
    cleaned = remove_repeated_lines(Datasets(spark, source)["documents"])
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document for quality with a model trained on three quarters of the labels."""
    tables = Datasets(spark, source)
    scored = with_quality_score(tables["documents"], tables["labels"])
    return _select_predictions(scored, _in_fold(2, of=4))


def url_verdicts(
    spark: SparkSession,
    source: Source,
    blocked_sites: Sequence[str] = BLOCKED_SITES,
    blocklist_files: str | None = None,
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a blocklist if no rule matches.

    The blocklist combines `blocked_sites`, the entries in the text files at `blocklist_files`, and
    the `entry` column of the source's `blocklist` table, if it exists.
    """
    tables = Datasets(spark, source)
    one_row = spark.range(1, numPartitions=1)
    sites = F.lit(list(blocked_sites)).cast("array<string>")
    blocklists = [one_row.select(F.explode(sites).alias("entry"))]
    if blocklist_files is not None:
        blocklists.append(read_blocklist(spark, blocklist_files))
    if "blocklist" in tables:
        blocklists.append(tables["blocklist"].select("entry"))
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    verdicts = filter_urls(
        tables["pages"].select("page_id", "url"),
        one_row.select(F.inline(rules)).toDF("verdict", "host", "path"),
        union_by_name(blocklists),
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocklist_entry"
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = Datasets(spark, source)["documents"]
    grouped = group_near_duplicates(documents, shingle_words=3, min_similarity=0.85)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def token_digests(
    spark: SparkSession, source: Source, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE; return the token count and digests of ids and text."""
    vocabulary = read_vocabulary(rank_file)
    encoded = bpe.encode(Datasets(spark, source)["documents"], vocabulary)
    return bpe.decode(bpe.pack_ids(encoded, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, source: Source, shards: int = 40) -> DataFrame:
    """Assign each document a slot in one of `shards` equally weighted shards.

    `grown_shard` is the document's shard after adding one more shard. `size` is the byte length of
    the text (0 if null) plus the record header. `law` names the sharding strategy: by key only.
    """
    text = F.coalesce("text", F.lit(""))
    records = Datasets(spark, source)["documents"].select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_FRAME_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = settle(assign_shards(records, shards), "sharded")
    return assign_slots(sharded, order=records.columns).select(
        *records.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        reassign_shard(F.col("doc_id"), F.col("shard"), shards, shards + 1).alias(
            "grown_shard"
        ),
    )


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality `score` from a model trained with a fixed quarter of the labels held out."""
    return score_quality(
        documents, fit_quality_model(documents, labels.filter(~_in_fold(2, of=4)))
    )


def read_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Read a BPE rank file, defaulting to `RANK_FILE` in the `TOKENIZER_DIR` directory."""
    return bpe.Vocabulary.read(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `of`, is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
