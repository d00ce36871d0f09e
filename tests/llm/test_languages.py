"""Language labels. The texts are random words of made-up languages."""

from __future__ import annotations

import itertools
import random

import numpy as np

from curbside.llm.languages import SWITCH, held_out, label_languages, learn_languages

LETTERS = {"aa": "aeoklmn", "bb": "aeitrsz", "gr": "αβγδεικλ"}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 8))) for _ in range(n))


def test_held_out_texts_and_mixed_texts(spark, corpus):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(5, 80)), "s") for i, lang in enumerate(list(LETTERS) * 150)]
    docs = corpus(rows).drop("lang").join(spark.createDataFrame([(i, list(LETTERS)[i % 3]) for i in range(450)], "doc_id long, lang string"), "doc_id")
    model = learn_languages(docs.where(~held_out()))
    labelled = label_languages(docs, model).where(held_out()).collect()
    assert sum(r.lang_pred == r.lang for r in labelled) >= 0.98 * len(labelled)
    mixed = corpus([(1, f"{sentence(rng, 'aa', 40)}. {sentence(rng, 'gr', 30)}! {sentence(rng, 'bb', 60)}")])
    spans = label_languages(mixed, model).first().lang_spans
    assert [s.lang for s in spans] == ["aa", "gr", "bb"]
    assert all(abs(s.n_words - n) <= 3 for s, n in zip(spans, (40, 30, 60), strict=True))


def test_spans_are_the_best_ones(spark):
    rng = random.Random(2)
    model = learn_languages(spark.createDataFrame([(lang, sentence(rng, lang, 300)) for lang in LETTERS], "lang string, text string"))
    for n in (1, 2, 5, 7):
        words = [w for lang in ("aa", "bb", "aa", "bb") for w in sentence(rng, lang, 2).split()][:n]
        path = model.spans(words)
        scores = model.scores[[model.ids[w] for w in words]].astype(float)

        def worth(p, scores=scores):
            return scores[range(len(p)), p].sum() - SWITCH * np.count_nonzero(np.diff(p))

        assert abs(worth(path) - max(worth(np.array(p)) for p in itertools.product(range(3), repeat=n))) < 1e-6


def test_odd_and_no_rows(spark, corpus, odd_rows):
    docs = corpus([*odd_rows, (90, "12 34 ... _"), (91, "\U00020000 word")])
    model = learn_languages(docs)
    found = label_languages(docs, model).collect()
    assert len(found) == len(odd_rows) + 2
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3, 90)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = learn_languages(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in label_languages(docs, nothing).collect()} == {("und", 0.0)}
    assert label_languages(docs.limit(0), model).count() == 0
