"""Minimum-cost paths through a sequence of steps, with lexicographic tie-breaking on audits.

An audit is the sequence of symbols that a path emits; the smallest audit wins a tie. Copying it for
every state at every step would take quadratic time, so audits are persistent: each is a node that
links to its parent and to its ancestors at power-of-two distances (binary lifting). Comparing two
audits takes a logarithmic search.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1


class Move(NamedTuple):
    """A state transition within one step, with its cost and the symbols that it emits."""

    entry: int
    exit: int
    cost: int
    symbols: Sequence[int]


class Audit:
    """An immutable symbol sequence. Audits that share an empty root compare lexicographically."""

    __slots__ = ("symbol", "length", "digest", "ancestors")

    def __init__(self, parent: Audit | None = None, symbol: int = 0):
        self.symbol = symbol
        self.length = parent.length + 1 if parent else 0
        self.digest = (parent.digest * _BASE + symbol + 1) % _MODULUS if parent else 0
        self.ancestors: list[Audit] = []
        while parent:
            level = len(self.ancestors)
            self.ancestors.append(parent)
            parent = parent.ancestors[level] if level < len(parent.ancestors) else None

    def __lt__(self, other: Audit) -> bool:
        length = min(self.length, other.length)
        left = self._prefix(length)
        right = other._prefix(length)
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                if left.ancestors[level].digest != right.ancestors[level].digest:
                    left = left.ancestors[level]
                    right = right.ancestors[level]
        # The hashes indicate that the common prefix ends here, but they may collide. Only a shared
        # node proves equality, so compare symbols directly up to the common ancestor.
        is_less = self.length < other.length
        while left is not right:
            if left.symbol != right.symbol:
                is_less = left.symbol < right.symbol
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def extended(self, symbols: Iterable[int]) -> Audit:
        return reduce(Audit, symbols, self)

    def symbols(self) -> list[int]:
        reversed_symbols, node = [], self
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def _prefix(self, length: int) -> Audit:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


def find_min_cost_paths(
    steps: Iterable[Sequence[Move]], entry: int
) -> dict[int, tuple[int, Audit]]:
    """Return the minimum cost and smallest audit for every final state reachable from `entry`.

    If two paths reach a state at equal cost, neither audit may be a proper prefix of the other.
    """
    best = {entry: (0, Audit())}
    for moves in steps:
        candidates = sorted(
            (best[m.entry][0] + m.cost, m) for m in moves if m.entry in best
        )
        next_best = {}
        for cost, move in candidates:
            current = next_best.get(move.exit)
            if current is None or cost == current[0]:
                audit = best[move.entry][1].extended(move.symbols)
                if current is None or audit < current[1]:
                    next_best[move.exit] = cost, audit
        best = next_best
    return best


def compose_steps(steps: Sequence[Sequence[Move]], n_states: int) -> list[Move]:
    """Compose steps over states in `range(n_states)` into one step with the same tie-breaking.

    Each resulting move emits one symbol, which encodes its audit's rank and its exit state.
    """
    moves = []
    for entry in range(n_states):
        paths = sorted(
            find_min_cost_paths(steps, entry).items(), key=lambda path: path[1][1]
        )
        for rank, (exit_state, (cost, _)) in enumerate(paths):
            moves.append(Move(entry, exit_state, cost, [rank * n_states + exit_state]))
    return moves


def trace_best_path(
    steps: Sequence[Sequence[Move]], entry: int, final_state: int, n_states: int
) -> list[int]:
    """Return the states on the best path from `entry` to `final_state`, including both ends.

    Each step must be a result of `compose_steps`.
    """
    _, audit = find_min_cost_paths(steps, entry)[final_state]
    return [entry, *(symbol % n_states for symbol in audit.symbols())]
