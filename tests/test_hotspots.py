"""Hotspots against plain loops."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from curbside.operators import hotspots
from curbside.operators.hotspots import street_hotspots


def score(m: int, n: int, p: float) -> float:
    if n <= m * p:
        return 0.0
    return n * math.log(n / (m * p)) + ((m - n) * math.log((m - n) / (m * (1 - p))) if m > n else 0.0)


def plain_best(rows: list[tuple], p: float) -> dict:
    streets = defaultdict(dict)
    for precinct, street, block, m, n in rows:
        streets[precinct, street][block] = (m, n)
    best = {}
    for street, blocks in streets.items():
        options = []
        for first in blocks:
            last, m, n = first, 0, 0
            while last in blocks:
                m, n = m + blocks[last][0], n + blocks[last][1]
                if score(m, n, p) > 0:
                    options.append((-round(score(m, n, p), 9), last - first, first, last + 99, m, n))
                last += 100
        if options:
            best[street] = min(options)
    return best


@pytest.mark.parametrize("group_blocks", [1000, 7])
def test_hotspots_match_plain_loops(spark, monkeypatch, group_blocks):
    monkeypatch.setattr(hotspots, "GROUP_BLOCKS", group_blocks)
    rng = np.random.default_rng(3)
    rows = []
    for street in range(12):
        for block in range(9):
            if rng.random() < 0.75:
                m = int(rng.integers(1, 30))
                rows.append(("1" if street % 2 else "2", f"S{street // 2}", block * 100, m, int(rng.binomial(m, 0.8 if (street, block) in ((3, 4), (3, 5)) else 0.25))))
    m, n = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    p = n.sum() / m.sum()
    found = street_hotspots(spark.createDataFrame(rows, "precinct string, street_name string, block_from int, m long, n long")).collect()
    want = plain_best(rows, p)
    got = {(r.precinct, r.street_name): (-round(r.score, 9), r.block_to - 99 - r.block_from, r.block_from, r.block_to, r.m, r.n) for r in found}
    assert got == want

    tickets = np.repeat(np.arange(len(rows)), m)
    highest = []
    for _ in range(400):
        dealt = np.bincount(rng.permutation(tickets)[: n.sum()], minlength=len(rows))
        highest.append(-min(b[0] for b in plain_best([(*r[:4], int(d)) for r, d in zip(rows, dealt, strict=True)], p).values()))
    for r in found:
        assert abs(r.p_value - np.mean(np.array(highest) >= round(r.score, 9))) < 0.09


def test_no_blocks(spark):
    assert street_hotspots(spark.createDataFrame([], "precinct string, street_name string, block_from int, m long, n long")).count() == 0


def test_highest_scores_leave_out_only_what_cannot_win():
    rng = np.random.default_rng(4)
    run, m = np.repeat([1, 2, 3], [1, 12, 7]), rng.integers(1, 40, 20)
    dealt = rng.binomial(m, 0.3, (250, 20))
    stretches = [(a, b) for a in range(20) for b in range(a + 1, 21) if run[a] == run[b - 1]]
    want = [max(score(int(m[a:b].sum()), int(n[a:b].sum()), 0.3) for a, b in stretches) for n in dealt]
    assert hotspots.highest_scores(run, m, dealt, 0.3) == pytest.approx(want)
