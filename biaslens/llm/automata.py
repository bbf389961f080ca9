"""Regular expressions over bytes as one minimal deterministic automaton.

Enough of the usual syntax for pattern rules: literals, ``\\xHH``, escapes, ``[...]``
classes, groups, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``.  Patterns
are ASCII; a byte of a longer character matches only negated classes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_SPECIAL = set("()|?*+{")


class _Nfa:
    """States with empty moves and one move on a set of bytes; patterns may be read backwards."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.empty: list[list[int]] = []
        self.move: list[tuple[int, int] | None] = []  # (bytes as bits, next state)

    def state(self) -> int:
        self.empty.append([])
        self.move.append(None)
        return len(self.empty) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Add what ``tree`` matches from ``start`` on; returns the state after it."""
        kind = tree[0]
        if kind == "set":
            end = self.state()
            inner = self.state()
            self.empty[start].append(inner)
            self.move[inner] = (tree[1], end)
            return end
        if kind == "seq":
            for part in reversed(tree[1]) if self.backwards else tree[1]:
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in tree[1]:
                first = self.state()
                self.empty[start].append(first)
                self.empty[self.add(part, first)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop, end = self.state(), self.state()
            self.empty[start].append(loop)
            self.empty[self.add(part, loop)].append(loop)
            self.empty[loop].append(end)
            return end
        end = self.state()
        for _ in range(most - least):
            self.empty[start].append(end)
            start = self.add(part, start)
        self.empty[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.empty[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


class _Parser:
    def __init__(self, pattern: str, any_case: bool):
        self.rest, self.any_case = pattern, any_case

    def take(self, n: int = 1) -> str:
        got, self.rest = self.rest[:n], self.rest[n:]
        return got

    def choice(self) -> tuple:
        parts = [self.sequence()]
        while self.rest[:1] == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("any", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.rest and self.rest[0] not in "|)":
            part = self.atom()
            if found := re.match(r"[?*+]|\{(\d+)(,?)(\d*)\}", self.rest):
                self.take(found.end())
                least, comma, most = found.groups()
                if least is None:
                    bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}[found[0]]
                else:
                    bounds = (int(least), int(most) if most else None if comma else int(least))
                part = ("repeat", part, *bounds)
            parts.append(part)
        return ("seq", parts)

    def atom(self) -> tuple:
        if self.rest[0] == "(":
            self.take()
            inner = self.choice()
            if self.take() != ")":
                raise ValueError("a group is not closed")
            return inner
        if self.rest[0] == "[":
            return ("set", self.char_class())
        if self.rest[0] in _SPECIAL:
            raise ValueError(f"unexpected {self.rest[0]!r}")
        return ("set", self.bits(self.char()))

    def char(self) -> int:
        x = self.take()
        if x == "\\":
            x = self.take()
            if x == "x":
                return int(self.take(2), 16)
            if x.isalnum():
                raise ValueError(f"unknown escape {x!r}")
        if ord(x) > 127:
            raise ValueError("patterns are ASCII")
        return ord(x)

    def bits(self, code: int) -> int:
        both = {code}
        if self.any_case and chr(code).isalpha():
            both |= {ord(chr(code).lower()), ord(chr(code).upper())}
        return sum(1 << x for x in both)

    def char_class(self) -> int:
        self.take()
        negated = self.rest[:1] == "^"
        self.take(negated)
        found = 0
        while self.rest[:1] != "]":
            low = high = self.char()
            if self.rest[:1] == "-" and self.rest[1:2] != "]":
                self.take()
                high = self.char()
            for code in range(low, high + 1):
                found |= self.bits(code)
        self.take()
        return (1 << 256) - 1 - found if negated else found


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte]`` is the next state, ``accepts[state]`` the matched patterns as bits.

    State 0 is the first.  ``dead`` is the state that nothing leaves and no pattern accepts, if any.
    """

    moves: np.ndarray
    accepts: np.ndarray
    dead: int


def compile_patterns(patterns: list[tuple[str, bool]], search: bool = False, backwards: bool = False) -> Automaton:
    """One automaton for (pattern, whether letters match in either case) pairs.

    With ``search`` a match may begin at any byte; with ``backwards`` it reads texts
    from their end, so that it accepts where a match begins.
    """
    nfa = _Nfa(backwards)
    begin, ends = nfa.state(), []
    for pattern, any_case in patterns:
        parser = _Parser(pattern, any_case)
        tree = parser.choice()
        if parser.rest:
            raise ValueError("a group is not opened")
        first = nfa.state()
        nfa.empty[begin].append(first)
        ends.append(nfa.add(tree, first))
    # Bytes that no pattern tells apart share their moves.
    kinds: dict[tuple, list[int]] = {}
    sets = sorted({m[0] for m in nfa.move if m})
    for byte in range(256):
        kinds.setdefault(tuple(s >> byte & 1 for s in sets), []).append(byte)
    examples = [group[0] for group in kinds.values()]

    start = nfa.closure({begin})
    number, todo, moves = {start: 0}, [start], []
    for states in todo:  # grows while it is read
        row = []
        for byte in examples:
            to = {m[1] for x in states if (m := nfa.move[x]) and m[0] >> byte & 1}
            after = nfa.closure(to | {begin} if search else to)
            if after not in number:
                number[after] = len(todo)
                todo.append(after)
            row.append(number[after])
        moves.append(row)
    table = np.array(moves)
    accepts = np.array([sum(1 << i for i, end in enumerate(ends) if end in states) for states in todo])

    # Merge states until those left differ in what they accept now or later.
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == group.max() + 1:
            break
        group = finer
    order = np.argsort(np.where(finer[first] == finer[0], -1, np.arange(len(first))), kind="stable")
    rank = np.argsort(order)
    small, accepts = rank[finer[table[first[order]]]], accepts[first[order]]
    full = np.zeros((len(small), 256), dtype=np.int32)
    for kind, group_bytes in enumerate(kinds.values()):
        full[:, group_bytes] = small[:, [kind]]
    still = (full == np.arange(len(full))[:, None]).all(axis=1) & (accepts == 0)
    return Automaton(full, accepts, int(np.argmax(still)) if still.any() else -1)
