"""Min-max hash signatures and exact Jaccard clustering for the shingle sets of a batch of texts."""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardbook.llm.words import (
    LOWER_WHITESPACE_TOKEN_TABLE,
    TokenizedTexts,
    distinct_pairs,
    sizes_to_offsets,
    ranges,
    mix64,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, band_keys array<long>"

# Hashes are permuted in chunks small enough to fit in the CPU cache.
_HASHES_PER_CHUNK = 1 << 16


def sketch(
    texts: pa.StringArray, shingle_words: int, bands: int, rows: int
) -> pa.StructArray:
    """Return each text's distinct shingle count, a digest of its words, and its LSH band keys."""
    words = TokenizedTexts.of(texts, LOWER_WHITESPACE_TOKEN_TABLE)
    shingles = words.windows(shingle_words, or_whole_text=True)
    hashes = words.hashes(shingles)

    signatures = min_max_signatures(
        shingles.owners, hashes, len(texts), (bands * rows + 1) // 2
    )
    banded = signatures[:, : bands * rows].reshape(len(texts), bands, rows)
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(rows):
        keys = mix64(keys + banded[:, :, row])

    byte_ranges = pairwise(words.starts[words.bounds].tolist())
    digests = [
        hashlib.sha256(words.data[start:end]).digest()[:16]
        for start, end in byte_ranges
    ]
    key_offsets = np.arange(len(texts) + 1, dtype=np.int32) * bands
    text_ids, _ = distinct_pairs(shingles.owners, words.numbers(shingles))
    columns = {
        "n_shingles": pa.array(np.bincount(text_ids, minlength=len(texts))),
        "digest": pa.array(digests, pa.binary()),
        "band_keys": pa.ListArray.from_arrays(key_offsets, keys.ravel().view(np.int64)),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def min_max_signatures(
    set_ids: np.ndarray, hashes: np.ndarray, n_sets: int, permutations: int
) -> np.ndarray:
    """Return each set's minimum hash under every permutation, followed by its maximum hashes.

    Two sets match on either value with probability equal to their Jaccard similarity, so each
    permutation yields two values; see Ji et al., "Min-Max Hash for Jaccard Similarity" (ICDM 2013).
    """
    seeds = np.frombuffer(
        hashlib.shake_128(b"permutations").digest(8 * permutations), "<u4"
    )
    factors, masks = seeds[::2] | 1, seeds[1::2]
    min_hashes = np.full((n_sets, permutations), np.iinfo(np.uint32).max, np.uint32)
    max_hashes = np.zeros_like(min_hashes)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        chunk = hashes[start : start + _HASHES_PER_CHUNK].astype(np.uint32)
        chunk_ids, offsets = np.unique(
            set_ids[start : start + _HASHES_PER_CHUNK], return_index=True
        )
        chunk_mins, chunk_maxes = np.empty((2, permutations, len(chunk_ids)), np.uint32)
        for mins, maxes, factor, mask in zip(chunk_mins, chunk_maxes, factors, masks):
            permuted = (chunk ^ mask) * factor
            np.minimum.reduceat(permuted, offsets, out=mins)
            np.maximum.reduceat(permuted, offsets, out=maxes)
        min_hashes[chunk_ids] = np.minimum(min_hashes[chunk_ids], chunk_mins.T)
        max_hashes[chunk_ids] = np.maximum(max_hashes[chunk_ids], chunk_maxes.T)
    return np.hstack([min_hashes, max_hashes])


def cluster_similar_texts(
    texts: pa.StringArray, shingle_words: int, similarity: Fraction
) -> np.ndarray:
    """Label each text with the lowest index in its connected component of similar texts.

    Jaccard similarity is computed exactly, without hashing. The symmetric difference of two sets is
    unchanged if each is first replaced by its symmetric difference with a third set. Using the
    majority shingles as that set leaves few shingles to compare between near-duplicates.
    """
    words = TokenizedTexts.of(texts, LOWER_WHITESPACE_TOKEN_TABLE)
    n_texts = len(texts)
    windows = words.windows(shingle_words, or_whole_text=True)
    text_ids, shingles = distinct_pairs(windows.owners, words.numbers(windows))
    sizes = np.bincount(text_ids, minlength=n_texts)

    text_ids, shingles = _differences_from_majority(text_ids, shingles, n_texts)
    diff_sizes = np.bincount(text_ids, minlength=n_texts)
    frequencies = np.bincount(shingles)
    postings = distinct_pairs(shingles, text_ids)[1]
    offsets = sizes_to_offsets(frequencies)

    components = np.arange(n_texts)
    for text_id, diff in enumerate(
        np.split(shingles, sizes_to_offsets(diff_sizes)[1:-1])
    ):
        if not components.any():
            break
        overlap = np.bincount(
            postings[ranges(offsets[diff], frequencies[diff])], minlength=n_texts
        )
        sym_diff = diff_sizes[text_id] + diff_sizes - 2 * overlap
        size_sum = sizes[text_id] + sizes
        is_similar = similarity.denominator * (
            size_sum - sym_diff
        ) >= similarity.numerator * (size_sum + sym_diff)
        to_merge = np.zeros(n_texts, bool)
        to_merge[components[is_similar]] = True
        components[to_merge[components]] = to_merge.argmax()
    return components


def _differences_from_majority(
    text_ids: np.ndarray, shingles: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, shingle) pairs for each text's symmetric difference with the majority set."""
    is_common = 2 * np.bincount(shingles) > n_texts
    common = np.flatnonzero(is_common)
    common_mask = is_common[shingles]
    is_missing = np.ones((n_texts, len(common)), bool)
    is_missing[
        text_ids[common_mask], np.searchsorted(common, shingles[common_mask])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return distinct_pairs(
        np.concatenate([text_ids[~common_mask], missing_rows]),
        np.concatenate([shingles[~common_mask], common[missing_cols]]),
    )
