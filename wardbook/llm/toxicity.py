"""Toxicity scoring on deobfuscated text.

The score is a noisy-OR: each learned term in a text has an independent probability of making it
toxic. A few insults therefore weigh as much in a long text as in a short one, and words that merely
co-occur with insults are explained away.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import (
    select_keyed_texts,
    get_valid_labels,
    settle,
    sanitized_text,
    with_struct_fields,
)
from wardbook.llm.deobfuscation import CharacterModel, fit_character_model
from wardbook.llm.words import (
    TokenizedTexts,
    to_list_array,
    distinct_pairs,
    mix64,
    make_token_table,
)
from wardbook.llm.workers import Batches, make_arrow_udf, map_batches

# A term is a whole word with its trailing space, a stem (a word prefix of this many bytes),
# or a stem followed by "2", which marks a stem that occurs more than once.
STEM_BYTES = 5
# Smoothing pseudocount added to each term's number of clean texts.
PRIOR_CLEAN_TEXTS = 0.5
# Number of training copies of each toxic text, each with a different half of its terms dropped.
# Insults tend to co-occur, so dropout makes each one predictive on its own.
DROPOUT_COPIES = 8
EM_ITERATIONS = 300
# With thousands of terms, some reach lower z-scores over the base toxic rate by chance alone.
MIN_Z_SCORE = 4
# Above this many (toxic text, term) pairs, each EM step is aggregated in Spark, not on the driver.
MAX_LOCAL_FIT_PAIRS = 500_000

_LETTER_TOKEN_TABLE = make_token_table(rb"[^a-z\x80-\xff]", lower_case=False)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR term probabilities, the background probability and the deobfuscation model."""

    characters: CharacterModel
    terms: pa.BinaryArray
    chances: np.ndarray
    background: float

    def assess(self, texts: pa.StringArray) -> pa.StructArray:
        restored = self.characters.restore(texts)
        text_indices, term_indices = _find_terms(restored, self.terms)
        scores = _noisy_or(
            text_indices, self.chances[term_indices], self.background, len(texts)
        )
        return pa.StructArray.from_arrays(
            [restored, pa.array(scores)], ["restored_text", "score"]
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> ToxicityModel:
    """Fit the character model on all documents and term probabilities on those labeled `toxic`.

    Examples are deduplicated by text and label. At most `max_training_rows` are sampled by id hash,
    and every term that is significant in the sample is fitted. Null labels and conflicting labels
    for an id are ignored. If there are no toxic examples, every score is 0.
    """
    spark = documents.sparkSession
    characters = fit_character_model(documents)
    broadcast_characters = spark.sparkContext.broadcast(characters)

    texts = select_keyed_texts(documents)
    labeled = _deduplicate_examples(texts, get_valid_labels(labels, "toxic"))
    sample = labeled.orderBy(F.xxhash64("doc_id"), "doc_id", "version").limit(
        max_training_rows
    )
    sample = settle(sample, "toxicity-labels")
    examples = texts.join(F.broadcast(sample), ["doc_id", "version"])

    example_count, base_rate = sample.agg(F.count("*"), F.avg("label")).first()
    count_terms = partial(_count_terms, characters=broadcast_characters)
    counts = map_batches(
        examples, count_terms, "term binary, texts double, toxic double"
    )
    candidates = _select_candidate_terms(counts, base_rate or 0.0)
    terms = candidates["term"].combine_chunks()

    broadcast_terms = spark.sparkContext.broadcast(terms)
    list_terms = partial(
        _list_terms, characters=broadcast_characters, terms=broadcast_terms
    )
    toxic_examples = examples.filter(F.col("label") == 1)
    term_lists = map_batches(
        toxic_examples, list_terms, "version long, terms array<long>"
    ).distinct()
    fits_on_driver = candidates["toxic"].to_numpy().sum() <= MAX_LOCAL_FIT_PAIRS
    aggregate = (
        _make_local_aggregator if fits_on_driver else _make_distributed_aggregator
    )(term_lists, len(terms))
    chances, background = _fit_noisy_or(
        aggregate, candidates["clean"].to_numpy(), example_count
    )
    is_predictive = chances > 0.01
    return ToxicityModel(
        characters, terms.filter(is_predictive), chances[is_predictive], background
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the lowercase `restored_text` and its `score`, from 0 to 1, without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. A null or
    empty text gets the model's background probability.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "restored_text string, score double"
    assess_udf = make_arrow_udf(
        spark, lambda texts: broadcast_model.value.assess(texts), return_type
    )
    return with_struct_fields(documents, assess_udf(sanitized_text()))


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the lowest `doc_id` per text and label, with the count of `rows` for its id and text."""
    row_counts = texts.groupBy("doc_id", "version").agg(F.count("*").alias("rows"))
    grouped = row_counts.join(labels, "doc_id").groupBy("version", "label")
    return grouped.agg(
        F.min("doc_id").alias("doc_id"), F.min_by("rows", "doc_id").alias("rows")
    )


def _select_candidate_terms(batch_counts: DataFrame, base_rate: float) -> pa.Table:
    """Return each `term` with a toxic rate well above `base_rate`, with `toxic`/`clean` counts."""
    sum_exprs = [
        F.round(F.sum(name)).cast("long").alias(name) for name in ("texts", "toxic")
    ]
    totals = batch_counts.groupBy("term").agg(*sum_exprs)
    excess = (F.col("toxic") - base_rate * F.col("texts")) / F.sqrt("texts")
    is_significant = excess > MIN_Z_SCORE * math.sqrt(base_rate * (1 - base_rate))
    has_large_effect = F.col("toxic") > F.col("texts") * (1 + 2 * base_rate) / 3
    candidates = totals.filter((F.col("toxic") > 1) & is_significant & has_large_effect)
    clean_count = (F.col("texts") - F.col("toxic")).alias("clean")
    return candidates.select("term", "toxic", clean_count).toArrow().sort_by("term")


def _extract_terms(texts: pa.StringArray) -> tuple[np.ndarray, pa.BinaryArray]:
    tokenized = TokenizedTexts.of(texts, _LETTER_TOKEN_TABLE)
    words = tokenized.spellings()
    text_indices = np.repeat(np.arange(len(texts)), tokenized.counts)
    encoded = pc.binary_slice(words, 0, STEM_BYTES).dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    stems = encoded.dictionary.take(pairs & 0xFFFFFFFF)
    stem_text_indices = pairs >> 32
    repeated_stems = pc.binary_replace_slice(
        stems.filter(counts > 1), STEM_BYTES, STEM_BYTES, b"2"
    )
    return (
        np.concatenate(
            [text_indices, stem_text_indices, stem_text_indices[counts > 1]]
        ),
        pa.concat_arrays([words, stems, repeated_stems]),
    )


def _find_terms(
    texts: pa.StringArray, terms: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs for the `terms` found in `texts`."""
    text_indices, extracted_terms = _extract_terms(texts)
    term_indices = pc.index_in(extracted_terms, terms).fill_null(-1).to_numpy()
    return distinct_pairs(
        text_indices[term_indices >= 0], term_indices[term_indices >= 0]
    )


def _count_terms(batches: Batches, characters: Broadcast) -> Iterator:
    for batch in batches:
        text_indices, extracted_terms = _extract_terms(
            characters.value.restore(batch["text"])
        )
        encoded = extracted_terms.dictionary_encode()
        text_indices, term_indices = distinct_pairs(
            text_indices, encoded.indices.to_numpy()
        )
        # Weight duplicate rows so they sum to 1, which avoids shuffling text to deduplicate them.
        weights = 1 / batch["rows"].to_numpy()[text_indices]
        toxic_weights = weights * batch["label"].to_numpy()[text_indices]
        yield encoded.dictionary, np.bincount(term_indices, weights), np.bincount(
            term_indices, toxic_weights
        )


def _list_terms(batches: Batches, characters: Broadcast, terms: Broadcast) -> Iterator:
    for batch in batches:
        text_indices, term_indices = _find_terms(
            characters.value.restore(batch["text"]), terms.value
        )
        yield batch["version"], to_list_array(
            text_indices, pa.array(term_indices), len(batch)
        )


def _noisy_or(
    text_indices: np.ndarray, chances: np.ndarray, background: float, text_count: int
) -> np.ndarray:
    log_prob_clean = np.log1p(-background) + np.bincount(
        text_indices, np.log1p(-chances), text_count
    )
    return np.abs(np.expm1(log_prob_clean))


@dataclass(frozen=True)
class _DropoutSample:
    """The (text index, term index) pairs retained in one dropout copy of `count` toxic texts."""

    owners: np.ndarray
    found: np.ndarray
    count: int


# Returns a weight for each text in a dropout sample.
_WeightFn = Callable[[_DropoutSample], np.ndarray]
# Sums those weights per term over the texts that retain it; the last element sums over all texts.
_TermAggregator = Callable[[_WeightFn], np.ndarray]


def _generate_dropout_samples(seen: pa.RecordBatch) -> Iterator[_DropoutSample]:
    """Drop terms by a hash of text, term and copy number, so results do not depend on batching."""
    term_lists = seen["terms"]
    text_indices = term_lists.value_parent_indices().to_numpy()
    term_indices = term_lists.flatten().to_numpy()
    pair_hashes = seen["version"].to_numpy().view(np.uint64)[text_indices] ^ mix64(
        term_indices.view(np.uint64)
    )
    for copy_index in range(DROPOUT_COPIES):
        keep_mask = mix64(pair_hashes + np.uint64(copy_index)) >> 63 == 0
        keep_mask |= (
            np.bincount(text_indices[keep_mask], minlength=len(seen))[text_indices] == 0
        )
        yield _DropoutSample(
            text_indices[keep_mask], term_indices[keep_mask], len(seen)
        )


def _sum_term_weights(
    copies: Iterable[_DropoutSample], term_count: int, weigh: _WeightFn
) -> np.ndarray:
    sums = np.zeros(term_count + 1)
    for sample in copies:
        weights = weigh(sample)
        sums[:-1] += np.bincount(sample.found, weights[sample.owners], term_count)
        sums[-1] += weights.sum()
    return sums


def _make_local_aggregator(seen: DataFrame, term_count: int) -> _TermAggregator:
    batches = seen.toArrow().sort_by("version").combine_chunks().to_batches()
    return partial(
        _sum_term_weights,
        [sample for batch in batches for sample in _generate_dropout_samples(batch)],
        term_count,
    )


def _make_distributed_aggregator(seen: DataFrame, term_count: int) -> _TermAggregator:
    """Like `_make_local_aggregator`, but collect only one total per term to the driver."""
    materialized = settle(seen, "toxicity-terms")

    def aggregate(weigh: _WeightFn) -> np.ndarray:
        def sum_partition_weights(batches: Batches) -> Iterator:
            samples = (
                sample
                for batch in batches
                for sample in _generate_dropout_samples(batch)
            )
            partition_sums = _sum_term_weights(samples, term_count, weigh)
            yield np.flatnonzero(partition_sums), partition_sums[partition_sums != 0]

        partial_sums = map_batches(
            materialized, sum_partition_weights, "place long, weight double"
        )
        totals = (
            partial_sums.groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
        )
        return np.bincount(
            totals["place"].to_numpy(), totals["weight"].to_numpy(), term_count + 1
        )

    return aggregate


def _inverse_likelihood(
    copy: _DropoutSample, chances: np.ndarray, background: float
) -> np.ndarray:
    return 1 / _noisy_or(copy.owners, chances[copy.found], background, copy.count)


def _fit_noisy_or(
    aggregate: _TermAggregator, clean_counts: np.ndarray, example_count: int
) -> tuple[np.ndarray, float]:
    """Fit the term and background probabilities by expectation maximization.

    Each iteration distributes the responsibility for each toxic text across its terms.
    """
    exposures = aggregate(lambda copy: np.ones(copy.count))[:-1]
    exposures = exposures + DROPOUT_COPIES * (clean_counts + PRIOR_CLEAN_TEXTS)
    total_exposures = DROPOUT_COPIES * (example_count + PRIOR_CLEAN_TEXTS)

    chances = np.full(len(clean_counts), 0.1)
    background = 0.01
    for _ in range(EM_ITERATIONS):
        inverse_likelihood_sums = aggregate(
            partial(_inverse_likelihood, chances=chances, background=background)
        )
        chances = chances * inverse_likelihood_sums[:-1] / exposures
        background = background * inverse_likelihood_sums[-1] / total_exposures
    return chances, float(background)
