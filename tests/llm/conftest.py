"""Small corpora for the corpus operators. All texts are made up."""

from __future__ import annotations

import random

import pytest

from made_up import words

SCHEMA = "doc_id long, text string, source string, lang string, size string, shard string, score string, key string, id string"


@pytest.fixture()
def corpus(spark):
    """Builds documents from ``(doc_id, text[, source])``, with extra columns whose names operators use."""

    def build(rows):
        filled = [(r[0], r[1], r[2] if len(r) > 2 else "s", "en", "x", "x", "x", "x", "x") for r in rows]
        return spark.createDataFrame(filled, SCHEMA)

    return build


@pytest.fixture()
def odd_rows():
    """Null ids and texts, blank, short and long texts, repeated rows."""
    rng = random.Random(5)
    long = words(rng, 60_000)
    plain = [(i, words(rng, 80)) for i in range(10, 20)]
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long), (7, "A b\nC d"), (7, "A b\nC d"), (None, "x y z"), (None, None), *plain]
