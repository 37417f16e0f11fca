"""The tree of shared openings against a brute-force version."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketspread.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node long, depth string"


def brute_tree(conversations):
    """Each distinct opening of {conv_id: [(role, text), ...]}, worked out by itself."""
    begins = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            begins.setdefault(tuple(turns[:depth]), []).append(c)
    out = set()
    for opening, members in begins.items():
        below = [o for o in begins if o[: len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(x) == len(o) + 1 and x[: len(o)] == o for x in below)]
        saved = sum((len(begins[o]) - 1) * len(o[-1][1]) for o in below if o)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(opening))
        parent = min(begins[opening[:-1]]) if opening else None
        out.add((min(members), len(opening), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(conversations):
    return [(c, k, role, text, 7, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("band", [1, 3, 8])
def test_tree_matches_brute_force(spark, band):
    rng = random.Random(band)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "bb", "é𝄞"])) for _ in range(rng.choice([0, 1, 2, 4, 7]))] for c in range(60)}
    conversations |= {100 + c: conversations[c][:3] for c in range(20)} | {200: [("user", "long")] * 30, 201: [("user", "long")] * 29 + [("user", "end")]}
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    got = prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), band=band).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_tree(conversations)


def test_tree_of_odd_rows(spark):
    # Turns without a number come first, null roles and texts are empty, and rows without a conversation do not count.
    odd = [(1, 5, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "a"), (3, None, None, None)]
    got = prefix_tree(spark.createDataFrame([(*r, 0, "x") for r in odd], SCHEMA))
    want = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("", "")]}
    assert set(map(tuple, got.collect())) == brute_tree(want)
    assert prefix_tree(got.selectExpr("conv_id", "0 AS turn", "'' AS role", "'' AS text").limit(0)).count() == 0
