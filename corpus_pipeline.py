"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the data source containing
`labels` and `benchmark`. All stages except the last preserve the input columns. Every stage treats
null text as empty, processes text without truncation, and returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import bpe
from wardbook.llm.columns import has_words, settle
from wardbook.llm.decontamination import find_contamination
from wardbook.llm.line_dedup import remove_repeated_lines
from wardbook.llm.near_duplicates import group_near_duplicates
from wardbook.llm.queries import DECISION_THRESHOLD, read_vocabulary, with_quality_score
from wardbook.sources.datasets import Datasets, Source


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents rejected by the quality classifier; keep all if no document is labeled.

    Each row is scored on its text alone, even if its ID is null or duplicated.
    """
    scored_df = with_quality_score(
        _wrap_row_in_struct(docs), Datasets(spark, sf_dir)["labels"]
    )
    return scored_df.filter(F.col("score") >= DECISION_THRESHOLD).select("row.*")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words.

    `n_chars` is recomputed when the text changes. Rows with no removed lines, such as those with a
    null ID or no words, pass through unchanged. Duplicate rows have the same lines removed.
    """
    has_removed_lines = F.size("removed_lines") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", text_length)
    deduped_df = remove_repeated_lines(_wrap_row_in_struct(docs)).filter(
        ~has_removed_lines | has_words(F.col("text"))
    )
    return deduped_df.select(
        F.when(has_removed_lines, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, similarity >= 0.8).

    Rows with a null ID or no words are not clustered and are always kept. Rows that share an ID are
    kept or dropped together.
    """
    clustered_df = group_near_duplicates(
        _wrap_row_in_struct(docs), shingle_words=5, min_similarity=0.8
    )
    return clustered_df.filter("kept").select("row.*")


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, evaluating each row independently."""
    flagged_df = find_contamination(
        _wrap_row_in_struct(docs), Datasets(spark, sf_dir)["benchmark"]
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a `decodes_to_text` round-trip flag per row."""
    vocabulary = read_vocabulary()
    decoded_df = bpe.decode(
        bpe.encode(docs.select("doc_id", "text"), vocabulary), vocabulary
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return decoded_df.select(
        "doc_id", "token_ids", n_tokens, round_trips.alias("decodes_to_text")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, Source], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run all stages on the source's `documents`, materializing each stage's output as Parquet."""
    docs = Datasets(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Copy all input columns into a `row` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
