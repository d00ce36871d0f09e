"""Stretches of street where tickets have lately risen more than chance explains.

A scan statistic: every run of adjoining blocks is scored by how far its share of
recent tickets lies above the city's. As the best of very many runs always looks high,
the scores are held against those that arise when the recent tickets are dealt out at random.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 999
#: Blocks that one task deals tickets to.
GROUP_BLOCKS = 1_000
#: Draws looked at together, few enough for their counts to stay in the processor's cache.
DRAWS_AT_ONCE = 100
STREET = ["precinct", "street_name"]


def rise_score(m: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of ``n`` recent tickets among ``m``, 0 where no more than ``share`` of them are."""

    def term(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return count * np.log(np.where(count > 0, count, 1) / np.where(count > 0, expected, 1))

    score = term(n, m * share) + term(m - n, m * (1 - share))
    return np.where(n > m * share, score, 0.0)


def scan(run: np.ndarray, m: np.ndarray, n: np.ndarray, seen: Callable[[int, np.ndarray, np.ndarray, np.ndarray], None]) -> None:
    """Go through all stretches, shorter ones first: calls ``seen(blocks, starts, m, n)`` for each length.

    ``run`` numbers the runs of adjoining blocks; ``n`` may have a row per draw.
    """
    m_sums, n_sums = np.append(0, np.cumsum(m)), np.concatenate([np.zeros((*n.shape[:-1], 1), int), np.cumsum(n, axis=-1)], axis=-1)
    starts, length = np.arange(len(run)), 1
    while len(starts):
        ends = starts + length
        seen(length, starts, m_sums[ends] - m_sums[starts], n_sums[..., ends] - n_sums[..., starts])
        length += 1
        starts = starts[starts + length <= len(run)]
        starts = starts[run[starts] == run[starts + length - 1]]


def _runs(blocks: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    blocks = blocks.sort_values([*STREET, "block_from"], ignore_index=True)
    new = (blocks[STREET] != blocks[STREET].shift()).any(axis=1) | (blocks["block_from"].diff() != 100)
    return blocks, new.cumsum().to_numpy()


def best_stretches(blocks: pd.DataFrame, share: float) -> pd.DataFrame:
    """The highest-scoring stretch of each street; of equal ones the shortest, then the lowest."""
    blocks, run = _runs(blocks)
    street = blocks.groupby(STREET, sort=False, dropna=False).ngroup().to_numpy()
    # One row per street, replaced only by a higher score, since shorter stretches come first.
    best = pd.DataFrame({"start": 0, "length": 0, "m": 0, "n": 0, "score": 0.0}, index=range(street[-1] + 1))
    start, blocks_long, tickets, recent, score = (best[c].to_numpy(copy=True) for c in best)

    def seen(length: int, starts: np.ndarray, m: np.ndarray, n: np.ndarray) -> None:
        scores = rise_score(m, n, share)
        # Streets lie one after the other; of equal scores the lowest block comes first.
        at = np.lexsort((starts, -scores, street[starts]))
        at = at[np.append(True, np.diff(street[starts[at]]) > 0)]
        at = at[scores[at] > score[street[starts[at]]]]
        to = street[starts[at]]
        start[to], blocks_long[to], tickets[to], recent[to], score[to] = starts[at], length, m[at], n[at], scores[at]

    scan(run, blocks["m"].to_numpy(), blocks["n"].to_numpy(), seen)
    rose = score > 0
    first, last = start[rose], (start + blocks_long - 1)[rose]
    block_from = blocks["block_from"].to_numpy()
    return blocks.loc[first, STREET].assign(
        block_from=block_from[first], block_to=block_from[last] + 99, m=tickets[rose], n=recent[rose], score=score[rose]
    )


def highest_scores(run: np.ndarray, m: np.ndarray, dealt: np.ndarray, share: float) -> np.ndarray:
    """The highest score of any stretch in each draw; ``dealt`` has a row per draw."""
    tops: list[np.ndarray] = []

    def seen(_: int, __: np.ndarray, m: np.ndarray, n: np.ndarray) -> None:
        # A score is at most (n - m * share)^2 / (m * share * (1 - share)), so few stretches can beat what was seen.
        least = m * share + np.sqrt(top.min() * m * share * (1 - share)) * (1 - 1e-9)
        draw, at = np.nonzero(n > least)
        np.maximum.at(top, draw, rise_score(m[at], n[draw, at], share))

    for i in range(0, len(dealt), DRAWS_AT_ONCE):
        top = np.zeros(len(dealt[i : i + DRAWS_AT_ONCE]))
        scan(run, m, dealt[i : i + DRAWS_AT_ONCE], seen)
        tops.append(top)
    return np.concatenate(tops)


def _dealt(totals: np.ndarray, recent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal ``recent`` tickets of each draw at random to groups that hold ``totals`` tickets."""
    out = np.zeros((len(recent), len(totals)), np.int64)
    left, still = int(totals.sum()), recent.copy()
    for i, total in enumerate(totals.tolist()):
        left -= total
        if left + total < 1_000_000_000:
            out[:, i] = rng.hypergeometric(total, left, still)
        else:
            # The generator takes no larger numbers; the bell curve is as good there.
            share = still / (left + total)
            spread = np.sqrt(total * share * (1 - share) * left / (left + total))
            out[:, i] = np.clip(np.rint(rng.normal(total * share, spread)), np.maximum(0, still - left), np.minimum(total, still))
        still -= out[:, i]
    return out


def street_hotspots(blocks: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The stretch of each street where tickets rose most, with its chance.

    ``blocks`` has ``m`` tickets, ``n`` of them recent, per precinct, street and ``block_from``; streets
    without a rise have no row. ``p_value`` is the chance that the highest score of the whole city is at
    least this one when as many recent tickets are dealt out at random.
    """
    rows, m, n = blocks.agg(F.count(F.lit(1)), F.sum("m"), F.sum("n")).first()
    columns = "precinct string, street_name string, block_from int, block_to int, m long, n long, score double"
    if not rows or not n:
        return blocks.sparkSession.createDataFrame([], f"{columns}, p_value double")
    share = n / m
    groups = -(-rows // GROUP_BLOCKS)
    grouped = blocks.withColumn("group", F.pmod(F.xxhash64(*STREET), F.lit(groups)))
    best = grouped.groupBy("group").applyInPandas(lambda group: best_stretches(group, share), columns)

    # First how many recent tickets each group gets in each draw, then, side by side, where in the group they lie.
    totals = {r["group"]: r["m"] for r in grouped.groupBy("group").agg(F.sum("m").alias("m")).collect()}
    names = sorted(totals)
    shares = _dealt(np.array([totals[g] for g in names]), np.full(draws, n), np.random.default_rng(n))
    recent = blocks.sparkSession.sparkContext.broadcast(dict(zip(names, shares.T, strict=True)))

    def highest(group: pd.DataFrame) -> pd.DataFrame:
        name = group["group"].iloc[0]
        group, run = _runs(group)
        tickets = group["m"].to_numpy()
        # The seed hangs on the data alone, so a repeated task deals alike.
        dealt = _dealt(tickets, recent.value[name], np.random.default_rng(zlib.crc32(str(name).encode())))
        return pd.DataFrame({"draw": np.arange(draws), "score": highest_scores(run, tickets, dealt, share)})

    by_chance = grouped.groupBy("group").applyInPandas(highest, "draw int, score double").groupBy("draw").agg(F.max("score").alias("score"))
    scores = F.array(*[F.lit(float(r["score"])) for r in by_chance.collect()])
    as_high = F.size(F.filter(scores, lambda score: score >= F.col("score")))
    return best.withColumn("p_value", (1 + as_high) / F.lit(draws + 1.0))
