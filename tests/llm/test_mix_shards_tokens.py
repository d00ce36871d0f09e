"""Mixing, sharding, token counts and the pipeline over all of them."""

from __future__ import annotations

import base64
import bisect
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbside.llm import sharding
from curbside.llm.mixing import copies_to_take, mix
from curbside.llm.sharding import assign_shards, shard_starts, with_slots
from curbside.llm.tokens import VOCABULARY, count_tokens, load_encoding, section_counts
from made_up import words


def test_sources_come_near_their_targets(corpus):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(1, 200)), source) for i, source in enumerate(rng.choices(["a", "b", "c", None], [6, 1, 2, 1], k=2000))]
    taken = copies_to_take(corpus(rows))
    totals = taken.groupBy("source").agg(
        F.sum("size").alias("own"), F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    ).collect()
    own = {r.source: r.own for r in totals}
    assert all(r.own == r.source_size and abs(r.taken - r.target) <= 0.01 * r.target for r in totals)
    # Weights 5, 2, 1, 5: b and the null source hit three times their size, a and c share the rest.
    rest = sum(own.values())
    target = {r.source: r.target for r in totals}
    assert sum(target.values()) == pytest.approx(rest)
    assert all(target[s] <= 3 * own[s] * (1 + 1e-9) for s in own)
    assert taken.where("copies NOT BETWEEN 0 AND 3").count() == 0
    again = copies_to_take(corpus(rows).repartition(7)).select("doc_id", "copies")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, taken.select("doc_id", "copies").collect()))


def test_mix_of_odd_and_no_rows(corpus, odd_rows):
    docs = corpus(odd_rows)
    assert copies_to_take(docs).count() == len(odd_rows)
    assert mix(docs).columns == docs.columns
    assert mix(corpus([])).count() == 0


@pytest.mark.parametrize(("n", "large"), [(3000, []), (30_000, [3_000_000]), (30_000, [700_000, 900_000, 800_000])])
def test_largest_shard_is_as_small_as_possible(spark, monkeypatch, n, large):
    rng = random.Random(2)
    groups = sorted((rng.randint(-(1 << 63), (1 << 63) - 1), size) for size in [*(rng.choice([1, 5, 40, 900]) for _ in range(n)), *large])
    seen, totals = [], sharding._totals
    monkeypatch.setattr(sharding, "_totals", lambda *args: seen.extend(found := totals(*args)) or found)

    def fits(capacity: int) -> bool:
        shards, filled = 1, 0
        for _, size in groups:
            if filled + size > capacity:
                shards, filled = shards + 1, 0
            filled += size
        return shards <= 8 and capacity >= max(size for _, size in groups)

    best = bisect.bisect_left(range(1 << 30), True, key=fits)
    starts = shard_starts(spark.createDataFrame(groups, "hash long, size long"), 8)
    sizes = [0] * 8
    for value, size in groups:
        sizes[sum(value >= s for s in starts)] += size
    assert max(sizes) == best
    # Large groups don't make the driver fetch most of the others.
    assert n < 10_000 or len(seen) < n / 2


def test_shards_of_odd_and_no_rows(corpus, odd_rows):
    rows = with_slots(assign_shards(corpus(odd_rows), 3)).collect()
    assert len(rows) == len(odd_rows)
    assert len({r.shard for r in rows if not r.text}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(corpus([]), 8).count() == 0


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def test_section_counts_add_up(corpus, odd_rows, ranks):
    encoding, _ = load_encoding(ranks)
    found = count_tokens(corpus(odd_rows), ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end").alias("end")).collect()
    texts = {i: t or "" for i, t in odd_rows if i not in (None, 7)}
    assert {r.doc_id: (r.n, r.end) for r in found if r.doc_id in texts} == {i: (len(encoding.encode_ordinary(t)), len(t)) for i, t in texts.items()}
    assert count_tokens(corpus([]), ranks).count() == 0


def test_token_over_a_line_end_goes_to_one_section():
    # A made-up vocabulary: all bytes, and two line feeds as one token.
    tokens = [bytes([b]) for b in range(256)] + [b"\n\n"]
    ranks = b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(tokens))
    encoding, _ = load_encoding(ranks)
    text = "größe\n\n\n\nend\n\n"
    total = len(encoding.encode_ordinary(text))
    first, last = (section_counts(text.encode(), ranks, rule) for rule in ("first", "last"))
    assert first[:, 2].sum() == last[:, 2].sum() == total
    assert first[:, 3].sum() == last[:, 3].sum() > 0
    assert first[:, 2].tolist() != last[:, 2].tolist()
    assert first[:, :2].tolist() == [[0, 6], [6, 7], [7, 8], [8, 9], [9, 13], [13, 14]]


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    shards = corpus_pipeline.run(spark, sf_small)
    assert shards.columns == [*docs.columns, "shard"]
    assert 0 < shards.select("doc_id").distinct().count() < docs.count()
