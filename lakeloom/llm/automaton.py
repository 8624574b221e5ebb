"""Compile regular expressions into transition arrays.

Supported are literals, classes, groups, alternatives and greedy repetition:
what describes a token.  Each expression becomes a nondeterministic automaton,
subset construction makes one deterministic automaton of all of them, and
states that no continuation tells apart are merged.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser

import numpy as np


class Fragments:
    """Nondeterministic automaton under construction: moves by byte set, and free moves."""

    def __init__(self):
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.free) - 1

    def add(self, parts, start: int, reverse: bool, any_case: bool) -> int:
        """Chain the parsed parts on to ``start``; return the end state."""
        for kind, value in (reversed(list(parts)) if reverse else parts):
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start, reverse, any_case)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(branch, first, reverse, any_case)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, reverse, any_case)
                if most is op.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.free[start].append(loop)
                    self.free[self.add(body, loop, reverse, any_case)].append(loop)
                    self.free[loop].append(end)
                    start = end
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(body, start, reverse, any_case)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.free[start].append(hop := self.state())
                self.moves[hop] = (self.bytes(kind, value, any_case), end)
                start = end
        return start

    def bytes(self, kind, value, any_case: bool) -> frozenset[int]:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.IN and value[0][0] is not op.NEGATE:
            found = set().union(*(range(v[0], v[1] + 1) if k is op.RANGE else {v} for k, v in value))
        else:
            raise ValueError(f"not supported in a rule: {kind}")
        if any_case:
            found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        if max(found) > 127:
            raise ValueError("rules are ASCII")
        return frozenset(found)

    def closure(self, states) -> frozenset[int]:
        seen, queue = set(states), list(states)
        while queue:
            for after in self.free[queue.pop()]:
                if after not in seen:
                    seen.add(after)
                    queue.append(after)
        return frozenset(seen)


def compile_rules(patterns: list[tuple[str, bool]], anywhere: bool, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Transition array (state, byte) and, per state, a bit for each rule that ends there.

    State 0 is the start.  ``anywhere``: rules may begin at any byte; otherwise
    only at the first, and a state without bits that leads to itself is dead.
    """
    nfa = Fragments()
    begin = nfa.state()
    ends = {}
    for number, (pattern, any_case) in enumerate(patterns):
        first = nfa.state()
        nfa.free[begin].append(first)
        ends[nfa.add(parser.parse(pattern), first, reverse, any_case)] = 1 << number
    start = nfa.closure([begin])

    # Bytes that every move treats alike share a column until the end.
    sets = sorted({m[0] for m in nfa.moves if m}, key=sorted)
    kinds: dict[tuple, int] = {}
    column = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    samples = [int(np.flatnonzero(column == k)[0]) for k in range(len(kinds))]

    states, rows, queue = {start: 0}, [], [start]
    for current in queue:
        row = []
        for byte in samples:
            after = nfa.closure([m[1] for s in current if (m := nfa.moves[s]) and byte in m[0]])
            after = after | start if anywhere else after
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(bit for end, bit in ends.items() if end in s) for s in queue])

    # Refine by what follows until no class splits.
    part = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == part.max():
            break
        part = finer
    first = np.unique(part, return_index=True)[1]
    name = np.argsort(np.argsort(np.where(np.arange(len(first)) == part[0], -1, first), kind="stable"))
    order = np.argsort(name)
    return name[part[table[first[order]]]][:, column], accepts[first[order]]


def linked_rows(table: np.ndarray, accepts: np.ndarray) -> list[list]:
    """One list per state whose first 256 entries are the lists of the next states.

    Entry 256 holds the accept bits, entry 257 whether the state is dead.
    """
    rows: list[list] = [[] for _ in table]
    for number, row in enumerate(rows):
        row.extend(rows[after] for after in table[number].tolist())
        row.append(int(accepts[number]))
        row.append(not accepts[number] and bool((table[number] == number).all()))
    return rows


def value_of(pattern: str, any_case: bool, text: str, group: int) -> str:
    """A group of a span that is known to match."""
    return re.fullmatch(pattern, text, re.IGNORECASE | re.ASCII if any_case else re.ASCII).group(group)
