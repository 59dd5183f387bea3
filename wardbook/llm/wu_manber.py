"""Wu-Manber multi-pattern search (1994), applied to words instead of characters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wardbook.llm.words import SpanHasher, WordWindows, TokenizedTexts, ranges

BLOCK_WORDS = 3
# The text is split into lanes of this many words, so numpy can vectorize the scan across lanes.
LANE_WORDS = 256

BlockHasher = Callable[[np.ndarray, int], np.ndarray]


class WuManberMatcher:
    """Finds every occurrence of a set of distinct patterns, given as spans of `words`.

    A shift cannot exceed the shortest pattern's length, so each length gets its own tables.
    """

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray):
        self._data = words.data.tobytes()
        self._starts = words.starts[starts]
        self._ends = words.starts[ends]
        hasher = _make_block_hasher(words)
        self._tables = [
            _PatternTables(
                hasher, ends, np.flatnonzero(ends - starts == length), int(length)
            )
            for length in np.unique(ends - starts)
        ]

    def occurrences(self, words: TokenizedTexts) -> tuple[WordWindows, np.ndarray]:
        """Return the matching windows of `words`, sorted by position, and their pattern indices."""
        hasher = _make_block_hasher(words)
        text = words.data.tobytes()
        match_chunks = [np.empty((4, 0), np.int64)]
        for tables in self._tables:
            ends, pattern_indices = tables.candidates(hasher, words.bounds[-1])
            starts = ends - tables.length
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            byte_offsets = (
                words.starts[starts],
                self._starts[pattern_indices],
                self._ends[pattern_indices],
            )
            is_equal = [
                text.startswith(self._data[start:end], pos)
                for pos, start, end in zip(
                    *[offsets.tolist() for offsets in byte_offsets]
                )
            ]
            is_match = np.array(is_equal, bool) & (
                ends <= words.bounds[text_indices + 1]
            )
            match_chunks.append(
                np.stack([text_indices, starts, ends, pattern_indices])[:, is_match]
            )
        matches = np.hstack(match_chunks)
        text_indices, starts, ends, pattern_indices = matches[:, np.argsort(matches[1])]
        return WordWindows(text_indices, starts, ends), pattern_indices


def _make_block_hasher(words: TokenizedTexts) -> BlockHasher:
    """Return a function that hashes the block of `size` words before each position in `ends`."""
    span_hasher = SpanHasher(words.data)
    return lambda ends, size: span_hasher(words.starts[ends - size], words.starts[ends])


class _PatternTables:
    """The shift table and hash buckets for the patterns of one length."""

    def __init__(
        self,
        hasher: BlockHasher,
        ends: np.ndarray,
        pattern_indices: np.ndarray,
        length: int,
    ):
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        ends = ends[pattern_indices]
        max_shift = min(length - self._block + 1, 255)
        self._slot_bits = min(24, 8 + len(pattern_indices).bit_length())
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hasher, ends - shift)] = shift

        keys = self._bucket_keys(hasher, ends)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_indices[order]

    def candidates(
        self, hasher: BlockHasher, word_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate end positions and pattern indices, one pair per pattern in a bucket."""
        positions = np.arange(self.length, word_count + 1, LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, word_count + 1)
        candidate_ends = [positions[:0]]
        while len(positions):
            shifts = self._shifts[self._slots(hasher, positions)]
            candidate_ends.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, lane_ends = (
                positions[positions < lane_ends],
                lane_ends[positions < lane_ends],
            )

        ends = np.concatenate(candidate_ends)
        keys = self._bucket_keys(hasher, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        return (
            np.repeat(ends, bucket_sizes),
            self._patterns[ranges(bucket_starts, bucket_sizes)],
        )

    def _slots(self, hasher: BlockHasher, ends: np.ndarray) -> np.ndarray:
        return hasher(ends, self._block) >> (64 - self._slot_bits)

    def _bucket_keys(self, hasher: BlockHasher, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which picks a bucket, with the prefix hash, which narrows it."""
        prefix_hashes = hasher(ends - self.length + self._block, self._block)
        return hasher(ends, self._block) << 32 | prefix_hashes >> 32
