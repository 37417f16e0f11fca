"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "tu", "re", "né", "so"]) for _ in range(rng.randint(2, 4))) for _ in range(n)]


def sentence(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from (id, text) or (id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build
