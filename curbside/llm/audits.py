"""Cheapest edits that turn the roles of a conversation into ``(system? (user assistant)+)?``.

The turns are read once. For each state of the role pattern, the cheapest edits so
far are kept as a linked list whose nodes share their beginnings. Every node knows
its ancestors at distances 1, 2, 4, ... and a hash of all edits up to it, so two
equally cheap lists are compared by searching for the place where they part.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5

#: States of the role pattern: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
_TO_USER, _TO_ASSISTANT = (START, SYSTEM, ASSISTANT), (USER,)
#: Edits as they are stored, with the role they give: the letters tell user from assistant.
EDIT_OF = {"K": KEEP, "D": DELETE, "U": REROLE, "A": REROLE, "u": INSERT, "a": INSERT}
_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1


class EditLists:
    """Lists of marks that share their beginnings; a list is named by its last node, the empty one by 0."""

    def __init__(self) -> None:
        self.marks, self.letters = [0], [""]
        self.depths, self.hashes = [0], [0]
        self.ancestors: list[list[int]] = [[]]

    def add(self, node: int, mark: int, letter: str = "") -> int:
        """The list of ``node`` with one more mark."""
        lifts, at = [node], node
        while len(self.ancestors[at]) >= len(lifts):
            at = self.ancestors[at][len(lifts) - 1]
            lifts.append(at)
        self.marks.append(mark)
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * _HASH_BASE + mark + 1) % _HASH_PRIME)
        self.ancestors.append(lifts)
        return len(self.marks) - 1

    def _lifted(self, node: int, depth: int) -> int:
        while (far := self.depths[node] - depth) > 0:
            node = self.ancestors[node][far.bit_length() - 1]
        return node

    def spell(self, node: int) -> list[int]:
        """All marks of a list in order."""
        marks = []
        while node:
            marks.append(self.marks[node])
            node = self.ancestors[node][0]
        return marks[::-1]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))

    def before(self, a: int, b: int) -> bool:
        """Whether list ``a`` sorts before list ``b``, mark by mark."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lifted(a, depth), self._lifted(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for level in range(len(self.ancestors[x]) - 1, -1, -1):
                if level < len(self.ancestors[x]):
                    up_x, up_y = self.ancestors[x][level], self.ancestors[y][level]
                    if self.hashes[up_x] != self.hashes[up_y]:
                        x, y = up_x, up_y
            # Lists are built once each, so equal beginnings are the same node.
            if self.ancestors[x][0] == self.ancestors[y][0]:
                return self.marks[x] < self.marks[y]
        # Different lists with one hash, or one list begins the other: compare every mark.
        return self.spell(a) < self.spell(b)


def _improve(lists: EditLists, best: list, state: int, cost: int, node: int, mark: int, letter: str) -> None:
    """Let ``node`` plus one edit reach ``state`` if that is cheaper, or as cheap and sorts first."""
    held = best[state]
    if held is None or cost < held[0]:
        best[state] = (cost, lists.add(node, mark, letter))
    elif cost == held[0]:
        new = lists.add(node, mark, letter)
        if lists.before(new, held[1]):
            best[state] = (cost, new)


def _step(lists: EditLists, best: list, kind: str) -> list:
    """Add the edits of one turn, after any insertions before it."""
    best = list(best)
    insert = ord(INSERT)
    for sources, state, letter in ((_TO_USER, USER, "u"), (_TO_ASSISTANT, ASSISTANT, "a")):
        for source in sources:
            if best[source]:
                _improve(lists, best, state, best[source][0] + INSERT_COST, best[source][1], insert, letter)
    after: list = [None] * STATES
    fault = TRUNCATED_COST if kind.isupper() else 0
    role = kind.lower()
    for source, held in enumerate(best):
        if not held:
            continue
        cost, node = held
        _improve(lists, after, source, cost + DELETE_COST, node, ord(DELETE), "D")
        if role == "x":
            continue
        follower, letter = (ASSISTANT, "A") if source == USER else (USER, "U")
        if role == letter.lower():
            _improve(lists, after, follower, cost + fault, node, ord(KEEP), "K")
        elif role == "s" and source == START:
            _improve(lists, after, SYSTEM, cost + fault, node, ord(KEEP), "K")
        _improve(lists, after, follower, cost + fault + REROLE_COST, node, ord(REROLE), letter)
    return after


def _options(kinds: str) -> tuple[list[int | None], list[int], list[str]]:
    costs: list[int | None] = []
    edits: list[str] = []
    for entry in range(STATES):
        lists = EditLists()
        best: list = [None] * STATES
        best[entry] = (0, 0)
        for kind in kinds:
            best = _step(lists, best, kind)
        costs += [held[0] if held else None for held in best]
        edits += [lists.text(held[1]) if held else "" for held in best]
    audits = [audit_of(e) for e in edits]
    places = {audit: i for i, audit in enumerate(sorted(set(audits)))}
    return costs, [places[audit] for audit in audits], edits


_remembered = lru_cache(1 << 14)(_options)


def options(kinds: str) -> tuple[list[int | None], list[int], list[str]]:
    """Cheapest edits of a stretch of turns for each state before it (slow index) and after it.

    ``kinds`` has a letter per turn: ``s``, ``u``, ``a`` by role or ``o`` for another role,
    upper case if the text is truncated, or ``x`` for a turn that has to go. Returns the costs
    (None where impossible), the places of the edits in sorted order, and the edits.
    """
    return _remembered(kinds) if len(kinds) <= 64 else _options(kinds)


def audit_of(edits: str) -> str:
    """The initials of the edits."""
    return edits.translate(_AUDIT)


_AUDIT = str.maketrans(EDIT_OF)


def join_stretches(stretches: list[tuple[list[int | None], list[int]]]) -> tuple[list[int], str, int]:
    """Which option to take in each stretch of a conversation, the turns to add at its end, and the cost."""
    lists = EditLists()
    best: list = [None] * STATES
    best[START] = (0, 0)
    for costs, places in stretches:
        after: list = [None] * STATES
        for option in np.flatnonzero([c is not None for c in costs]).tolist():
            entry, state = divmod(option, STATES)
            if best[entry]:
                _improve(lists, after, state, best[entry][0] + costs[option], best[entry][1], places[option], chr(option))
        best = after
    endings = []
    for state, closing in ((START, ""), (SYSTEM, "ua"), (USER, "a"), (ASSISTANT, "")):
        if best[state]:
            endings.append((best[state][0] + INSERT_COST * len(closing), best[state][1], closing))
    cheapest = min(cost for cost, _, _ in endings)
    chosen = None
    for cost, node, closing in endings:
        if cost == cheapest and (chosen is None or lists.before(node, chosen[0])):
            chosen = (node, closing)
    return [ord(c) for c in lists.text(chosen[0])], chosen[1], cheapest
