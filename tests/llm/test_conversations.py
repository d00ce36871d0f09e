"""Repair of conversations against a plain version. All chat turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from curbside.llm import conversations
from curbside.llm.conversations import ConversationRepair, repair_report
from plain_repair import repaired

SCHEMA = "conv_id long, turn long, role string, text string, start string, place string"


def made_up_turns(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "One\ntwo. \n", *(f"Answer {i}." for i in range(12))]
    rows = []
    for conv in [*range(n), None]:
        for turn in range(rng.randint(1, 9)):
            row = (conv, rng.choice([turn, turn, turn, None, turn + 3]), rng.choice(roles), rng.choice(texts), "x", "y")
            rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


@pytest.mark.parametrize("stretch_bits", [14, 1])
def test_repair_matches_the_plain_version(spark, monkeypatch, stretch_bits):
    monkeypatch.setattr(conversations, "STRETCH_BITS", stretch_bits)
    rows = made_up_turns(60, 7)
    by_conversation = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conversation[conv].append((turn, role, text))
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {conv: repaired(turns) for conv, turns in by_conversation.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "bot", "Hi."), (2, 0, "assistant", "Sure."), (2, 1, "user", "")]
    repair = ConversationRepair(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    turns = sorted((r.conv_id, r.place, r.step, r.role, r.text, r.edit) for r in repair.repaired_turns().collect())
    assert [(t[0], *t[3:]) for t in turns] == [(1, "system", "Be kind.", "K"), (1, "user", "Hello.", "K"), (1, "assistant", "Hi.", "R")]
    assert {r.conv_id: (r.audit, r.cost) for r in repair.report().collect()} == {1: ("KKDR", 3), 2: ("DD", 4)}


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
