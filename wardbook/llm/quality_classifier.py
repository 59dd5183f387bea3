"""Quality classifier: kernel ridge regression on text statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces the fit
to one fixed-size linear system, whose normal equations are accumulated per partition.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import get_valid_labels, settle, sanitized_text
from wardbook.llm.words import (
    LOWER_WHITESPACE_TOKEN_TABLE,
    TokenizedTexts,
    count_distinct,
    concat_texts,
    mix64,
)
from wardbook.llm.workers import Batches, make_arrow_udf, map_batches

# Each character class contributes one statistic: its fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:?",
    "other_marks": "".join(char for char in string.punctuation if char not in ".,;:?"),
    "line_breaks": "\n",
}
STATISTICS = (
    *CHARACTER_CLASSES,
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "log_words",
    "log_word_length",
)
CALIBRATION_STEPS = 200

_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, feature_count: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), feature_count))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over random features, and an isotonic map from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, texts: pa.StringArray) -> pa.DoubleArray:
        ridge_scores = self.features(compute_text_statistics(texts)) @ self.weights
        # Round for determinism: floating-point error depends on a row's position in the batch.
        return pa.array(np.interp(ridge_scores.round(6), self.knots, self.chances))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    kernel_width: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents with a `quality` label, collecting only bounded aggregates.

    `kernel_width` is measured in standard deviations of each statistic. Isotonic calibration is
    fitted on leave-one-out scores to avoid label leakage. Null and conflicting labels are ignored,
    and duplicate rows count once. If there are no labels, every score is 1.
    """
    statistics_udf = make_arrow_udf(
        documents.sparkSession, _compute_statistics_batch, "array<double>"
    )
    doc_statistics = documents.select(
        "doc_id", statistics_udf(sanitized_text()).alias("statistics")
    )
    examples = doc_statistics.join(
        get_valid_labels(labels, "quality"), "doc_id"
    ).distinct()
    examples = settle(examples.drop("doc_id"), "quality-examples")

    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    ]
    n_examples, label_mean, *stddevs = examples.agg(
        F.count("*"), F.avg("label"), *stddev_exprs
    ).first()
    length_scales = kernel_width * np.array(
        [max(stddev or 0, 0.01) for stddev in stddevs]
    )
    features = FourierFeatures.draw(length_scales, feature_count, seed)
    if not n_examples:
        return QualityModel(features, np.zeros(feature_count), np.zeros(1), np.ones(1))

    # Coalesce because each task emits a full matrix regardless of its row count.
    examples = examples.coalesce(n_examples // _ROWS_PER_TASK + 1)
    gram, moments = _compute_normal_equations(examples, features, label_mean)
    # Avoid `inv`: its threaded LU step can deadlock in a process that has forked to start Spark.
    inverse = np.linalg.pinv(gram + penalty * np.eye(feature_count), hermitian=True)
    weights = inverse @ moments
    scores, counts, positives = _count_leave_one_out_scores(
        examples, features, label_mean, inverse, weights
    )
    return QualityModel(
        features, weights, scores, fit_isotonic_regression(counts, positives)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is of good quality. Requires no shuffle.

    The score depends only on the full text, so identical texts get identical scores. A null or
    empty text is scored with all statistics equal to 0.
    """
    score_udf = make_arrow_udf(documents.sparkSession, model.score, "double")
    return documents.withColumn("score", score_udf(sanitized_text()))


def compute_text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Return a row of `STATISTICS` per text. Ratios are square-rooted to spread small values."""
    content, offsets = concat_texts(texts)
    byte_counts = np.maximum(np.diff(offsets) - 1, 1)
    class_table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        class_table[list(characters.encode())] = class_id
    byte_classes = np.frombuffer(
        bytearray(content.translate(class_table.tobytes())), np.uint8
    )
    byte_classes[offsets[1:] - 1] = 0
    class_ratios = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        / byte_counts
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    ]

    words = TokenizedTexts.of(texts, LOWER_WHITESPACE_TOKEN_TABLE)
    word_counts = words.counts
    unigrams = words.windows(1)
    bigrams = words.windows(2)
    word_hashes = words.hashes(unigrams)
    bigram_hashes = mix64(word_hashes[bigrams.firsts]) + word_hashes[bigrams.firsts + 1]
    word_lengths = np.diff(words.starts) - 1
    word_stats = np.array(
        [
            np.bincount(unigrams.owners[word_lengths <= 3], minlength=len(texts)),
            word_counts - count_distinct(unigrams.owners, word_hashes, len(texts)),
            np.maximum(word_counts - 1, 0)
            - count_distinct(bigrams.owners, bigram_hashes, len(texts)),
            np.bincount(unigrams.owners, word_lengths, len(texts)),
        ]
    ) / np.maximum(word_counts, 1)
    return np.vstack(
        [
            np.sqrt([*class_ratios, *word_stats[:3]]),
            np.log1p([word_counts, word_stats[3]]),
        ]
    ).T


def fit_isotonic_regression(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to `positives / counts` with pool adjacent violators (PAVA)."""
    pools = []
    for count, n_positive in zip(counts.tolist(), positives.tolist()):
        size = 1
        while pools and pools[-1][2] * count >= n_positive * pools[-1][1]:
            size, count, n_positive = (
                a + b for a, b in zip(pools.pop(), (size, count, n_positive))
            )
        pools.append((size, count, n_positive))
    sizes, counts, positives = np.array(pools).T
    return np.repeat(positives / counts, sizes)


def _compute_statistics_batch(texts: pa.StringArray) -> pa.ListArray:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, label_mean: float
) -> tuple[np.ndarray, np.ndarray]:
    feature_count = len(features.phases)

    def compute_partial_sums(batches: Batches) -> Iterator:
        sums = np.zeros((feature_count, feature_count + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            sums += design.T @ np.column_stack([design, labels - label_mean])
        yield np.arange(sums.size), sums.ravel()

    partial_sums = map_batches(
        examples, compute_partial_sums, "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = totals["value"].to_numpy().reshape(feature_count, feature_count + 1)
    return sums[:, :-1], sums[:, -1]


def _count_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    label_mean: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Return the binned leave-one-out scores with the total and positive count for each bin."""

    def compute_loo_scores(batches: Batches) -> Iterator:
        for batch in batches:
            design, labels = _build_design_matrix(batch, features)
            leverage = np.sum(design @ inverse * design, axis=1)
            scores = (design @ weights - leverage * (labels - label_mean)) / (
                1 - leverage
            )
            yield np.round(
                scores.clip(-1, 1) * CALIBRATION_STEPS
            ) / CALIBRATION_STEPS, labels

    scored = map_batches(examples, compute_loo_scores, "score double, label int")
    histogram = (
        scored.groupBy("score")
        .agg(F.count("*"), F.sum("label"))
        .toArrow()
        .sort_by("score")
    )
    return [column.to_numpy() for column in histogram.columns]
