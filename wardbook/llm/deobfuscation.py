"""Restore words obfuscated by leetspeak, spacing or repeated letters.

The text is modelled as the output of a noisy channel. Each byte has a few candidate readings, each
with a cost: the byte itself, a letter it may substitute for, or deletion. Viterbi decoding finds
the lattice path that minimises the channel cost plus the cost under a character language model of
the corpus. Costs are negative log probabilities scaled by 100 and rounded to integers, so sums are
exact and ties are broken the same way in every batch.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.columns import sanitized_text
from wardbook.llm.words import to_binary_array, concat_texts, run_bounds
from wardbook.llm.workers import Batches, map_batches

# Maps each leetspeak character to the letters it may substitute for.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
# Characters that may be inserted between the letters of a word.
SEPARATOR_CHARS = " .-_*~,/"

# An n-gram packs a letter and the three preceding letters of its word, at five bits each. Symbol 0
# is a word boundary, 1 to 26 are a to z, and the remaining symbols represent non-ASCII bytes.
_ORDER, _BITS = 4, 5
_ALPHABET_SIZE = 1 << _BITS
_STATE_BITS = (_ORDER - 1) * _BITS
_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[list(string.ascii_lowercase.encode())] = range(1, 27)
_BYTE_TO_SYMBOL[0x80:0xC0] = 27 + np.arange(64) % 4
_BYTE_TO_SYMBOL[0xC0:] = 31


def _probability_to_cost(probability: float) -> int:
    return round(-100 * math.log(probability))


_INFINITE_COST = np.iinfo(np.int16).max
_SIGN_AS_ITSELF = _probability_to_cost(0.02)
_SIGN_AS_LETTER = _probability_to_cost(0.1)
_DOUBLED = _probability_to_cost(0.002)
_STRETCHED = _probability_to_cost(0.7)
_SPLIT = _probability_to_cost(0.01)
_SPACED_OUT = _probability_to_cost(0.7)
_SKIP_CHOICE = 3
_CHUNK_BYTES = 1 << 16
# Longer ambiguous spans, such as hex dumps, are too rare to benefit from vectorised decoding.
_MAX_LOCKSTEP_BYTES = 256


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's four readings and costs. The last is deletion, with a per-position cost."""
    readings = np.repeat(np.arange(256, dtype=np.uint8)[:, None], 4, axis=1)
    costs = np.tile(
        np.array([0, _INFINITE_COST, _INFINITE_COST, _INFINITE_COST], np.int16),
        (256, 1),
    )
    for leet_char, letters in LEETSPEAK.items():
        readings[ord(leet_char), 1 : 1 + len(letters)] = list(letters.encode())
        costs[ord(leet_char), : 1 + len(letters)] = [
            _SIGN_AS_ITSELF,
            *[_SIGN_AS_LETTER] * len(letters),
        ]
    return readings, costs


_READINGS, _READING_COSTS = _build_channel_model()
# Each byte's readings other than deletion, as (choice index, cost, symbol) tuples.
_EMITTING_CHOICES = [
    [
        (choice, cost, symbols[choice])
        for choice, cost in enumerate(costs)
        if cost != _INFINITE_COST
    ]
    for symbols, costs in zip(
        _BYTE_TO_SYMBOL[_READINGS].tolist(), _READING_COSTS.tolist()
    )
]


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model: the cost of each symbol in each context, 2 MB for any corpus."""

    costs: np.ndarray

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Decode each text in full and return its most likely deobfuscated form, lowercased."""
        lattice = _Lattice(texts)
        ngrams = lattice.grams()
        choices = np.zeros(len(lattice.data), np.uint8)
        starts, sizes = lattice.doubtful_stretches()
        is_long = sizes > _MAX_LOCKSTEP_BYTES
        for start, size in zip(starts[is_long], sizes[is_long]):
            span = slice(start, start + size)
            choices[span] = self._decode_alone(
                lattice, span, int(ngrams[start]) >> _BITS
            )
        starts, sizes = starts[~is_long], sizes[~is_long]
        chunk_bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
        for chunk_starts, chunk_sizes in zip(
            np.split(starts, chunk_bounds), np.split(sizes, chunk_bounds)
        ):
            self._decode(
                lattice,
                chunk_starts,
                chunk_sizes,
                ngrams[chunk_starts] >> _BITS,
                choices,
            )

        restored = lattice.data.copy()
        changed = np.flatnonzero(choices)
        restored[changed] = _READINGS[restored[changed], choices[changed]]
        dropped = changed[choices[changed] == _SKIP_CHOICE]
        dropped = np.sort(np.concatenate([dropped, lattice.bounds[1:] - 1]))
        bounds = lattice.bounds - np.searchsorted(dropped, lattice.bounds)
        return to_binary_array(np.delete(restored, dropped), bounds).view(pa.string())

    def _decode_alone(self, lattice: _Lattice, span: slice, state: int) -> list[int]:
        """Run scalar Viterbi on one span of any length, returning the same choices as `_decode`."""
        ngram_costs, paths = memoryview(self.costs), {state: (0, None)}
        for byte, skip_cost in zip(
            lattice.data[span].data, lattice.silence_costs[span].data
        ):
            next_paths = {}
            for state, (score, backpointer) in sorted(paths.items()):
                transitions = [
                    (
                        choice,
                        cost + ngram_costs[ngram],
                        ngram % (1 << _STATE_BITS) if symbol else 0,
                    )
                    for choice, cost, symbol in _EMITTING_CHOICES[byte]
                    for ngram in [state << _BITS | symbol]
                ]
                if skip_cost != _INFINITE_COST:
                    transitions.append((_SKIP_CHOICE, skip_cost, state))
                for choice, cost, next_state in transitions:
                    if (
                        next_state not in next_paths
                        or score + cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = score + cost, (choice, backpointer)
            paths = next_paths
        choices = []
        backpointer = paths[
            min(sorted(paths), key=lambda end_state: paths[end_state][0])
        ][1]
        while backpointer:
            choice, backpointer = backpointer
            choices.append(choice)
        return choices[::-1]

    def _decode(
        self,
        lattice: _Lattice,
        starts: np.ndarray,
        sizes: np.ndarray,
        state: np.ndarray,
        choices: np.ndarray,
    ) -> None:
        """Run vectorised Viterbi on many spans and write each byte's reading to `choices`."""
        span_ids = active = np.arange(len(starts))
        score = np.zeros(len(starts), np.int64)
        trellis = []
        for step in range(sizes.max(initial=0)):
            positions = starts[span_ids[active]] + step
            costs = _READING_COSTS.take(lattice.data[positions], axis=0)
            costs[:, _SKIP_CHOICE] = lattice.silence_costs[positions]
            path, choice = np.nonzero(costs != _INFINITE_COST)
            parent = active[path]
            positions = positions[path]
            is_emitting = choice != _SKIP_CHOICE

            symbol = _BYTE_TO_SYMBOL[_READINGS[lattice.data[positions], choice]]
            ngram = state[parent] << _BITS | symbol
            score = (
                score[parent] + costs[path, choice] + self.costs[ngram] * is_emitting
            )
            state = np.where(
                is_emitting, ngram % (1 << _STATE_BITS) * (symbol > 0), state[parent]
            )
            best = _argmin_per_group(span_ids[parent] << _STATE_BITS | state, score)
            span_ids = span_ids[parent[best]]
            state = state[best]
            score = score[best]

            is_finished = sizes[span_ids] == step + 1
            finished = np.flatnonzero(is_finished)
            active = np.flatnonzero(~is_finished)
            best_finished = finished[
                _argmin_per_group(span_ids[finished], score[finished])
            ]
            trellis.append((positions[best], choice[best], parent[best], best_finished))

        paths = np.empty(0, np.int64)
        for positions, choice, parent, best_finished in reversed(trellis):
            paths = np.concatenate([paths, best_finished])
            choices[positions[paths]] = choice[paths]
            paths = parent[paths]


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a smoothed character 4-gram model on all texts, ignoring n-grams that look obfuscated."""
    texts = documents.select(sanitized_text().alias("text"))
    partial_counts = map_batches(texts, _count_ngrams, "gram long, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_ALPHABET_SIZE**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    # N-gram 0 is a repeated word boundary: exclude it from the counts and give it zero cost.
    counts[0] = 0
    costs = np.round(
        -100 * np.log(_smooth_witten_bell(counts.reshape([_ALPHABET_SIZE] * _ORDER)))
    ).ravel()
    costs[0] = 0
    return CharacterModel(costs.astype(np.int16))


def _count_ngrams(batches: Batches) -> Iterator:
    counts = np.zeros(_ALPHABET_SIZE**_ORDER, np.int64)
    for batch in batches:
        lattice = _Lattice(batch["text"])
        is_clean = ~lattice.in_context_of(lattice.suspect)
        counts += np.bincount(lattice.grams()[is_clean], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield seen, counts[seen]


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return conditional probabilities along the last axis, interpolated with lower orders."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _ALPHABET_SIZE
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def _argmin_per_group(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the lowest score in each group, taking the first on ties."""
    order = np.argsort(groups << 24 | scores, kind="stable")
    return order[np.diff(groups[order], prepend=-1) != 0]


def _shift_array(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift `values` right by `offset` positions, or left if negative, padding with zeros."""
    padding = np.zeros(abs(offset), values.dtype)
    padded = np.concatenate([padding, values, padding])
    return padded[abs(offset) - offset :][: len(values)]


class _Lattice:
    """The lowercased bytes of a batch and the positions that have more than one reading."""

    def __init__(self, texts: pa.StringArray):
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
        )
        content, self.bounds = concat_texts(normalised)
        self.data = np.frombuffer(content, np.uint8)
        self._symbols = np.frombuffer(
            content.translate(_BYTE_TO_SYMBOL.tobytes()), np.uint8
        )

        def is_one_of(characters: str) -> np.ndarray:
            table = bytes(chr(byte) in characters for byte in range(256))
            return np.frombuffer(content.translate(table), bool)

        is_leet = is_one_of("".join(LEETSPEAK))
        in_word = is_leet | (self._symbols > 0)
        is_repeat = (
            in_word & (self.data < 0x80) & (self.data == _shift_array(self.data, 1))
        )
        is_elongated = is_repeat & (
            _shift_array(is_repeat, 1) | _shift_array(is_repeat, -1)
        )
        is_inner_separator = (
            is_one_of(SEPARATOR_CHARS)
            & _shift_array(in_word, 1)
            & _shift_array(in_word, -1)
        )
        is_spaced_out = (
            is_inner_separator & ~_shift_array(in_word, 2) & ~_shift_array(in_word, -2)
        )

        self.silence_costs = np.full(len(self.data), _INFINITE_COST, np.int16)
        self.silence_costs[is_repeat] = _DOUBLED
        self.silence_costs[is_elongated] = _STRETCHED
        # Otherwise deleting a leetspeak character would cost less than keeping it, and 1000 would
        # become 10.
        self.silence_costs[is_repeat & is_leet] += _SIGN_AS_ITSELF
        self.silence_costs[is_inner_separator & (self.data != ord(" "))] = _SPLIT
        self.silence_costs[is_spaced_out] = _SPACED_OUT
        self.suspect = is_leet | is_elongated | is_spaced_out
        self._doubtful = is_leet | (self.silence_costs != _INFINITE_COST)

    def grams(self) -> np.ndarray:
        """Return the packed n-gram ending at each input byte, with context limited to its word."""
        ngrams = self._symbols.astype(np.int32)
        previous = _shift_array(self._symbols, 1)
        for distance in range(1, _ORDER):
            ngrams |= previous.astype(np.int32) << distance * _BITS
            previous = _shift_array(self._symbols, distance + 1) * (previous > 0)
        return ngrams

    def in_context_of(self, mask: np.ndarray) -> np.ndarray:
        """Extend `mask` to every byte whose n-gram context may contain a masked byte."""
        continues_context = self._doubtful | (self._symbols > 0)
        for _ in range(_ORDER - 1):
            mask = mask | _shift_array(mask & continues_context, 1)
        return mask

    def doubtful_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and sizes of the ambiguous spans. All paths agree outside them."""
        starts, ends = run_bounds(self.in_context_of(self._doubtful))
        return starts, ends - starts
