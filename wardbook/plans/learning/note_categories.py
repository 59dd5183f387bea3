"""Text classification of clinical notes by category."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.plans.learning.holdout import is_held_out
from wardbook.session import materialize
from wardbook.sources.datasets import Datasets, Source, Target
from wardbook.sources.store import open_target

log = logging.getLogger(__name__)

SMOOTHING = 0.1


def classify_note_category(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Predict the category of held-out and unlabeled notes.

    The model is naive Bayes over the distinct words in a note's full text. It covers every category
    in the training set, however rare, and is represented as a count table that notes are joined to.
    A prediction that differs from the stored category suggests a mislabeled note. Writes the
    predictions to `note_categories` and the holdout accuracy to `note_category_quality`.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    notes = Datasets(spark, source)["noteevents"].withColumn(
        "words", F.array_distinct(tokens)
    )
    needs_prediction = is_held_out() | F.col("category").isNull()
    predictions = _predict(
        notes.filter(~needs_prediction), notes.filter(needs_prediction)
    )

    with open_target(spark, target) as store:
        store.replace("note_categories", predictions)
        metrics = store.replace_report(
            "note_category_quality", _evaluate_predictions(store["note_categories"])
        )
    log.info("held-out notes: %s", metrics.first().asDict())
    return store["note_categories"]


def _predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Predict the most likely category that shares a word with a note, else the majority class."""
    word = F.explode("words").alias("word")
    word_counts = train_df.select("category", word).groupBy("word", "category").count()
    # Flag one row per word so the same join can also count a note's in-vocabulary words.
    is_first = F.col("category") == F.min("category").over(Window.partitionBy("word"))
    word_counts = materialize(
        word_counts.withColumn("is_first", is_first), "word-counts"
    )
    vocabulary_size = word_counts.filter("is_first").count()
    note_counts = train_df.groupBy("category").agg(F.count("*").alias("notes"))
    word_totals = word_counts.groupBy("category").agg(F.sum("count").alias("words"))
    category_stats = materialize(
        note_counts.join(word_totals, "category", "left"), "categories"
    )

    candidates = (
        inference_df.select("row_id", word)
        .join(word_counts, "word")
        .groupBy("row_id", "category")
        .agg(
            F.sum(_fixed_point_log(1 + F.col("count") / SMOOTHING)).alias("support"),
            F.count_if("is_first").alias("known"),
        )
        .withColumn("known", F.sum("known").over(Window.partitionBy("row_id")))
    )
    unseen_word_log_prob = _fixed_point_log(
        SMOOTHING / (F.col("words") + SMOOTHING * vocabulary_size)
    )
    score = (
        _fixed_point_log(F.col("notes"))
        + F.col("support")
        + F.col("known") * unseen_word_log_prob
    )
    top_category = F.max_by("category", F.struct(score, "category")).alias("likeliest")
    predictions = (
        candidates.join(category_stats, "category").groupBy("row_id").agg(top_category)
    )
    majority_class = category_stats.agg(
        F.max_by("category", F.struct("notes", "category"))
    ).scalar()
    return inference_df.join(predictions, "row_id", "left").select(
        "row_id", "category", F.coalesce("likeliest", majority_class).alias("predicted")
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as a long, so sums do not depend on row order."""
    return F.round(F.log(value) * 1e6).cast("long")


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    is_correct = (F.col("predicted") == F.col("category")).cast("int")
    return predictions.agg(
        F.count("category").alias("notes"), F.avg(is_correct).alias("accuracy")
    )
