"""Quality, toxicity, benchmark leaks and URLs."""

from __future__ import annotations

import random

import pytest

from curbside.llm.decontamination import find_leaks, without_leaks
from curbside.llm.quality import judge_quality
from curbside.llm.toxicity import held_out, learn_toxicity, score_toxicity, without_toxic
from curbside.llm.urls import Rule, judge_urls
from made_up import words


def test_junk_is_rejected_and_plain_text_kept(corpus):
    rng = random.Random(1)
    plain = [(i, words(rng, 120)) for i in range(200)]
    junk = [(1000 + i, words(rng, 120).replace(" ", "### ")) for i in range(20)]
    short = [(2000, words(rng, 49)), (2001, None), (2002, "ab cd ef " * 40)]
    kept = {r.doc_id: (r.kept, r.base_failed) for r in judge_quality(corpus(plain + junk + short)).collect()}
    assert all(kept[i] == (True, False) for i, _ in plain)
    assert all(kept[i] == (False, False) for i, _ in junk)
    assert all(kept[i] == (False, True) for i, _ in short)


def test_quality_measures(corpus):
    text = "a b c x a b c\nü# |\nü# |\n \n a b c"
    row = judge_quality(corpus([(1, text)])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (14, 16, 4, 1, 9)


def test_quality_of_odd_and_no_rows(corpus, odd_rows):
    assert judge_quality(corpus(odd_rows)).count() == len(odd_rows)
    assert judge_quality(corpus([])).count() == 0


def test_toxic_texts_score_high_when_held_out(spark, corpus):
    rng = random.Random(2)
    rows = [(i, words(rng, 60) + (" " + words(rng, 6, "vile") if i % 8 == 0 else "")) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 1500, 2)], "doc_id long, toxic int")
    docs = corpus(rows)
    scored = score_toxicity(docs, learn_toxicity(docs, labels)).where(held_out()).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 8 == 0) for r in scored)
    assert right / len(scored) > 0.97
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert len([i for i in kept if i % 8]) > 0.98 * 1500 * 7 / 8


def test_toxicity_of_odd_and_no_rows(spark, corpus, odd_rows):
    labels = spark.createDataFrame([(4, 1), (5, 0), (10, 1), (11, None), (None, 1)], "doc_id long, toxic int")
    docs = corpus(odd_rows)
    scores = score_toxicity(docs, learn_toxicity(docs, labels))
    assert scores.where("score BETWEEN 0 AND 1").count() == len(odd_rows)
    assert score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).where("score = 0").count() == len(odd_rows)
    assert without_toxic(corpus([]), labels).count() == 0


def test_reordered_items_are_found_and_parts_are_not(spark, corpus):
    rng = random.Random(3)
    item = words(rng, 30).split()
    swapped = " ".join(item[15:] + ["and"] + item[:15])
    noise = words(rng, 500)
    rows = [(1, f"{noise} {' '.join(item).upper()} {noise}"), (2, f"{noise}\n{swapped}"), (3, f"{noise} {' '.join(item[:20])}"), (4, noise), (5, None)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    docs = corpus(rows)
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in find_leaks(docs, benchmark).collect()} == {(1, 7, 1.0, 1), (2, 7, 1.0, 2)}
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [3, 4, 5]
    # A word of the item counts once, however often the document repeats it.
    repeated = corpus([(1, " ".join(item[:8]) + " x " + " ".join(item[:8]) + " x " + " ".join(item[:8]))])
    assert find_leaks(repeated, benchmark).count() == 0


def test_items_shorter_than_a_tile_are_found_whole(spark, corpus):
    benchmark = spark.createDataFrame([(1, "Name four blue things"), (2, "why"), (3, " ")], "item_id long, text string")
    docs = corpus([(1, "name FOUR blue things"), (2, "so name four\nblue things now"), (3, "name four things blue"), (4, "say why"), (5, "")])
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in find_leaks(docs, benchmark).collect()} == {(1, 1, 1.0, 1), (2, 1, 1.0, 1), (4, 2, 1.0, 1)}
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [3, 5]


def test_items_without_an_id_are_found(spark, corpus):
    rng = random.Random(4)
    items = [words(rng, 20), words(rng, 20)]
    docs = corpus([(1, "so " + items[0]), (2, "so " + items[1]), (3, words(rng, 30))])
    benchmark = spark.createDataFrame([(None, items[0]), (5, items[1]), (None, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(1, None), (2, 5)}
    assert [r.doc_id for r in without_leaks(docs, benchmark).collect()] == [3]


def test_leaks_of_odd_and_no_rows(spark, corpus, odd_rows):
    benchmark = spark.createDataFrame([(1, odd_rows[-1][1])], "item_id long, text string")
    assert find_leaks(corpus(odd_rows), benchmark).count() == 1
    assert without_leaks(corpus(odd_rows), benchmark.limit(0)).count() == len(odd_rows)
    assert find_leaks(corpus([]), benchmark).count() == 0


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Org/x?y=1", "a.org", "/x", "org/", "allow"),
        ("http://m.example.org/es/1#top", "m.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://b.com/de/?q=http://c.org/", "b.com", "/de/", "com/de/", "block"),
    ],
)
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    row = judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert tuple(row) == (1, host, path, rule, verdict)


def test_trees_judge_what_no_rule_covers(spark):
    rows = [(i, f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(200)] + [(500, None), (501, "no scheme"), (502, "http://x.net"), (502, "http://x.net")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(got) == len(rows)
    assert {r.verdict for r in got} == {"allow", "block"}
    assert {(r.host, r.path) for r in got if r.page_id in (500, 501)} == {("", "")}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_trees_carry_the_verdicts_of_sections_over_to_other_hosts(spark):
    # Made-up pages: the rules know the sections of one host only.
    rules = (Rule("a.com", "/de/", False), Rule("a.com", "/fr/", True))
    rng = random.Random(6)
    rows = [(i, f"http://{'ab'[i % 2]}.com/{rng.choice(['de', 'fr'])}/{rng.randrange(10**6)}") for i in range(800)]
    rows += [(1000 + i, f"http://c{i}.net/{rng.randrange(10**6)}") for i in range(100)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    elsewhere = [r for r in got if r.page_id < 1000]
    assert sum((r.verdict == "block") == r.path.startswith("/de/") for r in elsewhere) / len(elsewhere) > 0.95
    # Nothing is known about these, so nothing speaks against them.
    assert sum(r.verdict == "allow" for r in got if r.page_id >= 1000) > 95
