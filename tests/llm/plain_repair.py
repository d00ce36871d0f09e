"""Conversation repair as plainly as it can be stated, for comparison. It keeps whole edit lists and compares them as text."""

from __future__ import annotations

import hashlib

SPACES = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits of (role, text, fault) rows: cost, initials and the repaired lines."""
    best = {"": (0, "", [])}

    def offer(to: dict, state: str, option: tuple[int, str, list[str]]) -> None:
        if state not in to or option[:2] < to[state][:2]:
            to[state] = option

    def with_insertions(options: dict) -> dict:
        options = dict(options)
        for _ in range(2):
            for state, (cost, audit, lines) in list(options.items()):
                for initial in FOLLOWS[state].replace("s", ""):
                    offer(options, initial, (cost + 5, audit + "I", [*lines, ("user:" if initial == "u" else "assistant:")]))
        return options

    for role, text, fault in rows:
        after: dict = {}
        for state, (cost, audit, lines) in with_insertions(best).items():
            offer(after, state, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            if role[:1] and role[:1] in FOLLOWS[state]:
                offer(after, role[:1], (cost, audit + "K", [*lines, f"{role}:{text}"]))
            for new in ("user", "assistant"):
                if new[0] in FOLLOWS[state]:
                    offer(after, new[0], (cost + 1, audit + "R", [*lines, f"{new}:{text}"]))
        best = after
    return min(option for state, option in with_insertions(best).items() if state in ("", "a"))


def repaired(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, sha256) of the (turn, role, text) rows of a conversation."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        ending = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, audit, lines = cheapest([(role, text, fault) for (_, role, text), fault in zip(rows, faults, strict=True)])
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
