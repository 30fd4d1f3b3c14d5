"""Cheapest repairs of role sequences, computed on a Re-Pair grammar.

Turn sequences repeat the same few patterns. Frequent pairs of neighbouring symbols are
replaced by rules, again and again, and each rule gets one min-plus transfer matrix: for
every state before and after it, the least cost and the edits that reach it. A rule is
evaluated once, from the two matrices below it, for all conversations that contain it.

The repaired roles must read ``(s?(ua)+)?``. The states are: nothing yet, after the
system turn, after a user turn, and after an assistant turn. Edits are written as
letters: D deletes a turn, I inserts an empty one, K keeps and R changes its role.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = "sua"
#: The next state when a user or assistant turn is added: which of the two follows from the state.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

#: Symbols of turns: their role's place in ``ROLES`` or 3, plus 4 if truncated; or a turn that must go.
MUST_GO = 8
TERMINALS = 9
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
REMEMBERED_RULES = 200_000


class Rope:
    """A string of edits that shares its parts with other strings."""

    __slots__ = ("left", "right", "text", "size", "digest", "shift")

    def __init__(self, text: str = "", left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if left is None:
            self.size, self.digest, self.shift = len(text), ord(text or "\0"), _BASE if text else 1
        else:
            self.size = left.size + right.size
            self.digest = (left.digest * right.shift + right.digest) % _MODULUS
            self.shift = left.shift * right.shift % _MODULUS

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        return Rope(left=self, right=other)

    def __lt__(self, other: Rope) -> bool:
        """Compare letter by letter, passing over equal parts by their digests."""
        own, others = [self], [other]
        while own and others:
            a, b = own.pop(), others.pop()
            if a.size == b.size and a.digest == b.digest:
                continue
            if a.size == b.size == 1:
                return a.text < b.text
            longer, rest, same = (a, own, others) if a.size >= b.size else (b, others, own)
            same.append(b if longer is a else a)
            rest += [longer.right, longer.left]
        return bool(others)

    def __str__(self) -> str:
        letters, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if rope.left is None:
                letters.append(rope.text)
            else:
                waiting += [rope.right, rope.left]
        return "".join(letters)


@dataclass(frozen=True, order=True)
class Edits:
    """A way through some turns: cheaper ones are less, then those whose letters come first."""

    cost: int
    letters: Rope


Matrix = dict[tuple[int, int], Edits]
_LETTER = {letter: Rope(letter) for letter in "DIKR"}
NO_EDITS = Edits(0, Rope())


def _then(a: Edits, b: Edits) -> Edits:
    return Edits(a.cost + b.cost, a.letters + b.letters)


def _improve(best: Matrix, way: tuple[int, int], edits: Edits) -> None:
    if way not in best or edits < best[way]:
        best[way] = edits


def multiply(first: Matrix, second: Matrix) -> Matrix:
    best: Matrix = {}
    for (start, middle), before in first.items():
        for (entry, end), after in second.items():
            if middle == entry:
                _improve(best, (start, end), _then(before, after))
    return best


def _insertions() -> Matrix:
    """Up to two inserted turns; three or more only come back to a state at a higher cost."""
    ways: Matrix = {}
    for start in FOLLOWING:
        state, edits = start, NO_EDITS
        for _ in range(3):
            _improve(ways, (start, state), edits)
            state, edits = FOLLOWING[state], _then(edits, Edits(INSERT_COST, _LETTER["I"]))
    return ways


def _turn(symbol: int) -> Matrix:
    """One turn, with the insertions before it."""
    ways = {(state, state): Edits(DELETE_COST, _LETTER["D"]) for state in FOLLOWING}
    if symbol != MUST_GO:
        role, extra = symbol % 4, TRUNCATED_COST * (symbol // 4)
        for state, following in FOLLOWING.items():
            _improve(ways, (state, following), Edits(REROLE_COST + extra, _LETTER["R"]))
            if role < 3 and role == following - 1:
                _improve(ways, (state, following), Edits(extra, _LETTER["K"]))
        if role == 0:
            _improve(ways, (START, SYSTEM), Edits(extra, _LETTER["K"]))
    return multiply(_insertions(), ways)


def finish(ways: dict[int, tuple[int, str]]) -> tuple[int, str]:
    """Cost and edits of the best complete repair, given the best way into each state."""
    closing = {(start, end): edits for (start, end), edits in _insertions().items() if end in (START, ASSISTANT)}
    return min((ways[start][0] + edits.cost, ways[start][1] + str(edits.letters))
               for (start, _), edits in closing.items() if start in ways)


class Grammar:
    """Rules for frequent pairs of symbols, with the transfer matrix of every symbol."""

    def __init__(self):
        self.rules: dict[tuple[int, int], int] = {}
        self.matrices = [_turn(symbol) for symbol in range(TERMINALS)]

    def rule(self, left: int, right: int) -> int:
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(multiply(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def compress(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace pairs that occur more than once until none is left; pairs lie within one owner.

        Where pairs overlap, the more frequent one is replaced first.
        """
        while len(symbols) > 1:
            within = owner[1:] == owner[:-1]
            pairs, at, count = np.unique(symbols[:-1] * len(self.matrices) + symbols[1:], return_inverse=True, return_counts=True)
            count = np.bincount(at, within, len(pairs))
            rank = np.empty(len(pairs), np.int64)
            rank[np.argsort(count, kind="stable")] = np.arange(1, len(pairs) + 1)
            weight = np.where(within & (count[at] > 1), rank[at], 0)
            # In a run of one symbol every second pair is taken.
            change = np.flatnonzero(np.diff(weight, prepend=-1, append=-1))
            first, last = change[:-1], change[1:]
            run = np.repeat(np.arange(len(first)), last - first)
            beside = np.concatenate([[0], weight[first], [0]])
            best = (weight[first] > 0) & (weight[first] > beside[:-2]) & (weight[first] > beside[2:])
            taken = np.flatnonzero(best[run] & ((np.arange(len(weight)) - first[run]) % 2 == 0))
            if not len(taken):
                break
            replaced, which = np.unique(at[taken], return_inverse=True)
            base = len(self.matrices)
            rules = np.array([self.rule(*divmod(pair, base)) for pair in pairs[replaced].tolist()])
            symbols = symbols.copy()
            symbols[taken] = rules[which]
            kept = np.ones(len(symbols), bool)
            kept[taken + 1] = False
            symbols, owner = symbols[kept], owner[kept]
        return symbols, owner

    def solve(self, symbols: np.ndarray, owner: np.ndarray) -> list[Matrix]:
        """The transfer matrix of each owner's whole sequence; owners count up from 0, each with a symbol."""
        if len(self.matrices) > REMEMBERED_RULES:
            self.__init__()
        symbols, owner = self.compress(symbols.astype(np.int64), owner)
        solved: list[Matrix] = []
        for symbol, number in zip(symbols.tolist(), owner.tolist(), strict=True):
            if number == len(solved):
                solved.append(self.matrices[symbol])
            else:
                solved[number] = multiply(solved[number], self.matrices[symbol])
        return solved
