"""Random words for tests."""

from __future__ import annotations

import random


def words(rng: random.Random, n: int, stem: str = "") -> str:
    return " ".join(stem + "".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))
