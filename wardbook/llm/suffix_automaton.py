"""A word-level suffix automaton that tracks the earliest document containing each substring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

# Words are never empty, so this separator prevents matches from spanning passages.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton:
    """Recognizes every word-level substring of its passages, which must be added in `doc_id` order.

    See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
    """

    def __init__(self) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_doc = [0]
        self._last = 0

    def add(self, doc_id: int, words: Sequence[bytes]) -> None:
        transitions = self._moves
        link = self._link
        length = self._length
        for word in (*words, _PASSAGE_SEPARATOR):
            state = self._last
            self._last = new_state = self._new_state({}, 0, length[state] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = link[state]
            if state >= 0:
                link[new_state] = self._exact_successor(state, word)

    def matching_statistics(self, doc_id: int, words: Sequence[bytes]) -> Iterator[int]:
        """Yield the length of the longest match with an earlier document ending at each word."""
        transitions = self._moves
        link = self._link
        length = self._length
        first_doc = self._first_doc
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def maximal_spans(
        self, doc_id: int, words: Sequence[bytes], min_words: int
    ) -> list[list[int]]:
        """Return the merged half-open spans covered by matches of at least `min_words` words."""
        spans = []
        for end, match_length in enumerate(self.matching_statistics(doc_id, words), 1):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is `state`'s plus `word`, cloning if needed."""
        transitions, link = self._moves, self._link
        target = transitions[state][word]
        expected_length = self._length[state] + 1
        if self._length[target] == expected_length:
            return target
        clone = self._new_state(
            dict(transitions[target]),
            link[target],
            expected_length,
            self._first_doc[target],
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        link[target] = clone
        return clone

    def _new_state(
        self, transitions: dict[bytes, int], link: int, length: int, first_doc: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        self._first_doc.append(first_doc)
        return len(self._link) - 1
