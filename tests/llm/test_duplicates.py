"""Near and exact duplicates, and repeated passages, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from corpus_pipeline import remove_near_copies
from marketspread.llm.exact_dedup import deduplicate, new_index
from marketspread.llm.line_dedup import drop_repeated_passages
from marketspread.llm.near_dedup import drop_near_duplicates, near_duplicates
from marketspread.llm.signatures import SLOTS, super_minhash
from tests.llm.conftest import sentence, words


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def brute_components(rows, percent=85):
    sets = [shingle_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for k in range(i):
            if a and sets[k] and 100 * len(a & sets[k]) >= percent * len(a | sets[k]):
                parent[find(i)] = find(k)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)}


def test_near_duplicates_match_brute_force(documents):
    rng, rows = random.Random(1), []
    for family in range(12):
        base = words(family, rng.choice([3, 30, 80, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            rows.append((len(rows) * 3 % 1009, " ".join(copy)))
    rows += [(2000, ""), (2001, " \t\n"), (2002, "One"), (2003, "one"), (2004, sentence(99, 40_000)), (2005, sentence(99, 40_000) + " end")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert got == brute_components(rows)


def test_corpus_keeps_no_copies_at_four_fifths(spark, documents):
    rows = []
    for k in range(30):
        # 100 shingles each; 90 in common are 0.82 of all, 86 are 0.75.
        same = words(k, 104)
        rows += [(3 * k, " ".join(same)), (3 * k + 1, " ".join(same[:94] + words(1000 + k, 10))), (3 * k + 2, " ".join(words(2000 + k, 14) + same[14:]))]
    kept = {r.doc_id for r in remove_near_copies(spark, documents(rows), "").collect()}
    assert kept == {d for d, (_, least) in brute_components(rows, 80).items() if d == least} and not any(d % 3 == 1 for d in kept)


@pytest.mark.parametrize("block", [700, 100_000])
def test_near_duplicates_in_a_bucket_without_a_common_hub(documents, monkeypatch, block):
    # A chain: each text is close to the next one only, so that no hub links them all.
    monkeypatch.setattr("marketspread.llm.near_dedup.BLOCK_SHINGLES", block)
    base = words(5, 400)
    rows = [(k, " ".join(base[5 * k : 5 * k + 200])) for k in range(30)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert got == brute_components(rows)


def test_near_duplicates_in_a_large_bucket_of_several_groups(documents):
    # Copies of one text with up to 12 edits each: some are linked, others too far from all.
    rng, base = random.Random(7), words(7, 150)
    edited = lambda text, n: [rng.choice("abc") * 9 + str(rng.random()) if k in places else w for places in [rng.sample(range(len(text)), n)] for k, w in enumerate(text)]
    second = edited(base, 6)
    rows = [(k, " ".join(edited(rng.choice([base, base, second]), rng.randrange(12)))) for k in range(300)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    want = brute_components(rows)
    assert got == want and 20 < len({c for _, c in want.values()}) < 280


def test_near_duplicates_of_odd_rows(spark, documents):
    odd = documents([(None, None), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (5, None), (6, "A b c  d e f")])
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert got == {(None, None, True), (None, 4, False), (4, 4, True), (5, 5, True), (6, 4, False)}
    assert [(r.doc_id, (r.text or "").lower().split()) for r in drop_near_duplicates(odd).orderBy("doc_id").collect()] == [(None, []), (4, list("abcdef")), (5, [])]
    clashing = odd.selectExpr("*", "1 AS row", "2 AS doc", "3 AS id", "4 AS node")
    assert drop_near_duplicates(clashing).columns == clashing.columns and drop_near_duplicates(clashing).count() == 3
    assert near_duplicates(odd.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    sets = [values[:1000], values[200:1200], values[:1]]
    signatures = super_minhash(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    assert signatures.shape == (3, SLOTS) and (signatures < 2**64 - 1).all()
    assert abs((signatures[0] == signatures[1]).mean() - 800 / 1200) < 0.15


def test_exact_duplicates(spark, documents):
    index = new_index(spark, "test_digests")
    first = documents([(3, "a  b"), (1, "a\nb"), (2, "a b "), (5, None), (4, ""), (None, "c"), (7, "A b"), (1, "a b")])
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in deduplicate(first, index).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {
        (3, 1, 3, False, sha("a b")),
        (1, 1, 3, True, sha("a b")),
        (2, 2, 1, True, sha("a b ")),
        (5, 4, 2, False, sha("")),
        (4, 4, 2, True, sha("")),
        (None, None, 1, True, sha("c")),
        (7, 7, 1, True, sha("A b")),
    }
    size = index.read().count()
    again = {(r.doc_id, r.keep_id) for r in deduplicate(documents([(0, "a b"), (9, "new")]), index).collect()}
    assert again == {(0, 1), (9, 9)} and index.read().count() == size + 1
    assert deduplicate(documents([]), index).count() == 0


def brute_passages(rows, least):
    """Windows of lines, forwards and backwards, that were there before."""
    docs = {d: [(k, line.split()) for k, line in enumerate(t.split("\n")) if line.split()] for d, t in rows}
    windows = []
    for doc in sorted(docs):
        for step in (1, -1):
            lines = docs[doc][::step]
            for i in range(len(lines)):
                n, k = 0, i
                while k < len(lines) and n < least:
                    n, k = n + len(lines[k][1]), k + 1
                if n >= least:
                    part = sorted(lines[i:k])
                    windows.append(((doc, part[0][0]), part[-1][0], tuple(tuple(w) for _, w in part)))
    first = {}
    for place, _, content in sorted(windows):
        first.setdefault(content, place)
    gone = {(place[0], k) for place, last, content in windows if first[content] != place for k in range(place[1], last + 1)}
    return {d: "\n".join(line for k, line in enumerate(t.split("\n")) if (d, k) not in gone) for d, t in rows}


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(3)
    lines = [sentence(k, rng.choice([2, 6, 15, 60])) for k in range(40)]
    rows = []
    for doc in range(40):
        start = rng.randrange(30)
        body = lines[start : start + rng.randint(1, 8)] + [sentence(1000 + doc, 9), "", *lines[rng.randrange(38) :][:2]]
        rows.append((doc, "\n".join(body)))
    got = {r.doc_id: r.text for r in drop_repeated_passages(documents(rows), min_words=20).collect()}
    assert got == brute_passages(rows, 20)


def test_repeated_passages_within_lines(documents):
    """Every run of words that was there before goes, wherever lines begin and end."""
    least, rng = 20, random.Random(5)
    passages = [words(k, rng.choice([12, 19, 20, 21, 35, 90])) for k in range(12)] + [["la"] * 45]
    rows = []
    for doc in range(60):
        body = words(1000 + doc, 7)
        for _ in range(3):
            body += rng.choice(passages) + words(rng.randrange(10**6), rng.randrange(4))
        rows.append((doc, "".join(w + rng.choice([" "] * 6 + ["\n", "  ", " \n\n"]) for w in body)))
    seen, want = set(), {}
    for doc, text in rows:
        body, gone = text.split(), set()
        for k in range(len(body) - least + 1):
            part = tuple(body[k : k + least])
            gone.update(range(k, k + least) if part in seen else ())
            seen.add(part)
        want[doc] = [w for k, w in enumerate(body) if k not in gone], len(gone)
    got = drop_repeated_passages(documents(rows), min_words=least).collect()
    assert {r.doc_id: (r.text.split(), r.n_removed_words) for r in got} == want


def test_lines_around_a_repeated_passage(documents):
    long = sentence(1, 50)
    rows = [(1, long), (2, f"a b {long} c\nd"), (3, f"e\n{long.replace(' ', chr(10))} f"), (4, f"g\n\n{long}  \nh\n"), (5, f"{long}\n")]
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_passages(documents(rows)).collect()}
    assert got == {1: (long, 0), 2: ("a b c\nd", 0), 3: ("e\nf", 49), 4: ("g\n\nh\n", 1), 5: ("", 1)}


def test_repeated_passages_of_odd_rows(documents):
    long = sentence(1, 60)
    rows = [(2, long), (1, f"x\n{long}"), (3, None), (4, ""), (None, long), (5, "short line"), (6, "short line")]
    got = {(r.doc_id, r.text, r.n_removed) for r in drop_repeated_passages(documents(rows)).collect()}
    assert got == {(1, f"x\n{long}", 0), (2, "", 1), (None, "", 1), (3, None, 0), (4, "", 0), (5, "short line", 0), (6, "short line", 0)}
    assert drop_repeated_passages(documents([])).count() == 0
