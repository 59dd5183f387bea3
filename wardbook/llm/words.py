"""Tokenize batches of texts into flat numpy arrays and hash arbitrary word windows."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
# Certain structured strings of about 1,000 bytes collide under every polynomial hash modulo 2**64.
_MAX_PLAIN_WORD_BYTES = 64


def make_token_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps each byte in a regex character class to a space."""
    table = re.sub(separators, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


WHITESPACE_TOKEN_TABLE = make_token_table(rb"\s", lower_case=False)
LOWER_WHITESPACE_TOKEN_TABLE = make_token_table(rb"\s", lower_case=True)
LOWER_ALPHANUMERIC_TOKEN_TABLE = make_token_table(
    rb"[^0-9A-Za-z\x80-\xff]", lower_case=True
)


def concat_texts(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, each newline-terminated, and their offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets, including the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists. The values must be sorted by `parent_indices`."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of integers between 0 and 2**31."""
    packed = distinct(left.astype(np.int64) << 32 | right)
    return packed >> 32, packed & 0xFFFFFFFF


def count_distinct(group_ids: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Count the distinct hashes in each of `count` groups."""
    bits = count.bit_length()
    packed = distinct(group_ids.astype(np.uint64) << (64 - bits) | hashes >> bits)
    return np.bincount((packed >> (64 - bits)).astype(np.int64), minlength=count)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on all 64 input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class SpanHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans of an array in O(1) per span."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverse_powers = _hash_base_powers((len(symbols) | 0xFFFFF) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(powers[: len(symbols)], symbols, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(
            raw_hashes * np.uint64(_HASH_BASE) + (ends - starts).astype(np.uint64)
        )


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@dataclass(frozen=True)
class WordWindows:
    """Windows of consecutive words, as text index, first word index and exclusive end index."""

    owners: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of a batch of texts, each followed by one space.

    Word `i` is `data[starts[i]:starts[i + 1]]`, and text `t` has the words from `bounds[t]` up to
    `bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, token_table: bytes) -> TokenizedTexts:
        content, text_offsets = concat_texts(texts)
        data = np.frombuffer(content.translate(token_table), np.uint8)
        keep_mask = data != _SPACE
        starts, ends = run_bounds(keep_mask)
        keep_mask[ends] = True
        return cls(
            data[keep_mask],
            sizes_to_offsets(ends - starts + 1),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.BinaryArray:
        """Return every word, including its trailing space."""
        return to_binary_array(self.data, self.starts)

    def windows(self, size: int, or_whole_text: bool = False) -> WordWindows:
        """Return all windows of `size` words; with `or_whole_text`, a shorter text is one window."""
        counts = self.counts
        window_counts = np.maximum(
            counts - size + 1, np.minimum(counts, 1) if or_whole_text else 0
        )
        first_words = ranges(self.bounds[:-1], window_counts)
        sizes = np.repeat(np.minimum(counts, size), window_counts)
        return WordWindows(
            np.repeat(np.arange(len(counts)), window_counts),
            first_words,
            first_words + sizes,
        )

    def hashes(self, windows: WordWindows) -> np.ndarray:
        """Return a hash of each window's words that is stable across batches.

        Long words are first replaced with a cryptographic digest of the same length.
        """
        data = self.data.copy()
        long_words = np.flatnonzero(np.diff(self.starts) > _MAX_PLAIN_WORD_BYTES)
        for start, end in zip(
            self.starts[long_words].tolist(), self.starts[long_words + 1].tolist()
        ):
            data.data[start:end] = hashlib.shake_128(data[start:end]).digest(
                end - start
            )
        return SpanHasher(data)(self.starts[windows.firsts], self.starts[windows.ends])

    def numbers(self, windows: WordWindows) -> np.ndarray:
        """Assign zero-based ids that two windows share if and only if they have the same words."""
        word_ids = _dictionary_encode(self.spellings()) + 1
        window_ids = np.zeros(len(windows.firsts), np.int64)
        for offset in range((windows.ends - windows.firsts).max(initial=0)):
            positions = windows.firsts + offset
            next_word_ids = np.where(
                positions < windows.ends, word_ids.take(positions, mode="clip"), 0
            )
            window_ids = _dictionary_encode(pa.array(window_ids << 32 | next_word_ids))
        return window_ids


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
