"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from curbside.llm import collocations
from curbside.llm.collocations import find_collocations


def plain_collocations(rows: list[tuple], top: int, least: int) -> set[tuple]:
    counts: dict = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return found


def made_up_texts(n: int) -> list[tuple]:
    rng = random.Random(3)
    common, rare = ["the", "of", "a|b", "É", "\x00", "A"], [f"w{i}" for i in range(30)]
    rows = [(None, "en"), ("", "en"), (" . ,\t", None), ("The of " * 40, "en")]
    for _ in range(n):
        words = []
        while len(words) < 60:
            i = rng.randrange(28)
            words += rng.choice([[rng.choice(common)], [rng.choice(common)], rare[i : i + rng.randint(1, 3)], ["New", "York"]])
            words[-1] += rng.choice(["", "", "", ".", ",\n"])
        rows.append((rng.choice([" ", "  ", "\t"]).join(words), rng.choice(["en", "de", None])))
    return rows * 2


@pytest.mark.parametrize(("top", "first_words", "slice_bytes"), [(2000, 8000, 1 << 20), (6, 4, 50)])
def test_collocations_match_a_count_of_all_phrases(spark, monkeypatch, top, first_words, slice_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 500)
    rows = made_up_texts(90)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, f long").repartition(3)
    found = find_collocations(docs, top=top, least=8, first_words=first_words)
    got = {(r.lang, r.rank, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect()}
    assert got == plain_collocations(rows, top, 8)
    assert len(got) > 15


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("one two", "en"), (None, None)], "text string, lang string")
    assert find_collocations(docs).count() == 0
    assert find_collocations(docs.limit(0)).count() == 0
