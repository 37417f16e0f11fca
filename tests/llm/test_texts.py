"""Personal data, benchmark passages, toxicity and licence notices."""

from __future__ import annotations

import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from marketspread.llm import license_scan, toxicity
from marketspread.llm.decontamination import PassageIndex, drop_contaminated, find_benchmark_passages
from marketspread.llm.personal_data import find_personal_data, redact
from tests.llm.conftest import sentence, words

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def brute_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            out += [(m.start(), m.end(), kind)] if good else []
    return sorted(out, key=lambda s: (s[0], list(BASE).index(s[2])))


def test_personal_data_matches_brute_force(documents):
    # Made-up addresses and numbers, whole and mutilated.
    parts = ["a.b@c-d.example", "x@y", "@z.example", "q@a.b_c@d.e", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "00000000000000", "+1 (555) 010-9999", "+12", "+1 2.3.4.5 678901", "é𝄞", " ", ". ", "-", "7", "ab"]
    rng = random.Random(0)
    rows = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for k in range(400)]
    rows += [(1000, "a" * 200_000 + "@x"), (1001, "7" * 100_000), (1002, "1." * 50_000), (1003, None), (1003, "x@y.z")]
    got = {}
    for r in find_personal_data(documents(rows)).collect():
        got[r.doc_id, r.text] = [(s.start, s.end, s.kind) for s in r.personal_data]
    for doc, text in rows:
        assert got[doc, text] == brute_spans(text or ""), text[:300]


def test_account_numbers_and_redaction(documents):
    # The account numbers are the standard's published examples.
    rows = [(1, "Konto GB82 WEST 1234 5698 7654 32, mail a@b.example."), (2, "GB82 WEST 1234 5698 7654 33"), (3, None), (4, "none")]
    got = {r.doc_id: r for r in find_personal_data(documents(rows)).collect()}
    assert [(s.kind, s.score) for s in got[1].personal_data] == [("iban", 1.0), ("email", 0.7)] and not got[2].personal_data
    clean = {r.doc_id: r.text for r in redact(documents(rows)).collect()}
    assert clean == {1: "Konto <iban>, mail <email>.", 2: rows[1][1], 3: None, 4: "none"}


def test_account_numbers_before_capitals_and_numbers(documents):
    # The account numbers are the standard's published examples.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    rows = [(k, f"IBAN: {n} {after}") for k, n in enumerate(numbers) for after in ("BIC: COBADEFFXXX", "2024 EUR", "")]
    for r in find_personal_data(documents(rows)).collect():
        assert [r.text[s.start : s.end] for s in r.personal_data if s.kind == "iban"] == [numbers[r.doc_id]], r.text


def brute_hits(text, items, width=10):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    text, hit, names = find(text), set(), set()
    for item, body in items:
        body = find(body)
        for k in range(max(1, len(body) - width + 1) if body else 0):
            part = body[k : k + width]
            for at in range(len(text) - len(part) + 1):
                if text[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    names |= {str(item)} if item is not None else set()
    return len(text), len(hit), sorted(names)


def test_benchmark_passages_match_brute_force(spark, documents, monkeypatch):
    items = [(k, sentence(k, n)) for k, n in enumerate([30, 12, 10, 4, 1, 25])] + [(7, None), (8, "!"), (None, sentence(70, 15))]
    rng, rows = random.Random(2), []
    for doc in range(80):
        text = words(100 + doc, 30)
        body = (rng.choice(items)[1] or "").split()
        at = rng.randrange(20)
        text[at:at] = body[rng.randrange(4) :]
        rows.append((doc, rng.choice([" ", ", ", "\n-"]).join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in text)))
    rows += [(500, None), (501, ""), (502, "  ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (16_000_000, 100):
        monkeypatch.setattr("marketspread.llm.decontamination.BLOCK_CHARS", block)
        found = find_benchmark_passages(documents(rows), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {d: brute_hits(t, items) for d, t in rows}
    texts = dict(rows)
    for r in found:
        assert sum(len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", texts[r.doc_id][s.start : s.end])) for s in r.spans) == r.n_hit
    clean = {r.doc_id for r in drop_contaminated(documents(rows), benchmark).collect()}
    assert clean == {r.doc_id for r in found if not r.n_hit}
    assert find_benchmark_passages(documents(rows), benchmark.limit(0)).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize("width", [1, 2, 3, 7, 10])
def test_passages_of_any_width_match_brute_force(width):
    """Few different words, so that passages overlap, repeat and meet the ends of items and texts."""
    rng = random.Random(width)
    draw = lambda most: " ".join(rng.choice("abc") for _ in range(rng.randrange(most)))
    for _ in range(150):
        items = tuple((str(k), draw(3 * width)) for k in range(4))
        text = draw(60).split()
        hit, names = set(), set()
        for name, body in items:
            own = body.split()
            size = min(width, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for at in range(len(text) - size + 1):
                    if text[at : at + size] == own[k : k + size]:
                        hit.update(range(at, at + size))
                        names.add(name)
        found = PassageIndex(items, width).find([w.encode() for w in text])
        assert (set(np.flatnonzero(found[0]).tolist()), found[1]) == (hit, names) if found else not hit


def test_lexicon_matches_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for k, y in enumerate(b, 1):
                row.append(min(last[k] + 1, row[-1] + 1, last[k - 1] + (x != y)))
        return row[-1]

    terms = ["banana", "bandana", "cabbage", "fig"]
    lexicon, rng = toxicity.Lexicon(terms, ["plum"]), random.Random(0)
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "n"])
        word = "".join(word)
        near = min(distance(word, t) for t in terms)
        want = "exact" if near == 0 else "close" if near == 1 and len(word) >= toxicity.FUZZY_LENGTH else None
        assert lexicon.match(word) == want, word
    assert lexicon.match("plumber") == "exact" and lexicon.match("plu") is None


def test_toxicity_on_held_out_rows(spark, documents):
    # Fruit stands for abuse; the texts are made up for the test.
    rng, rows, labels = random.Random(4), [], []
    for doc in range(600):
        text, toxic = words(doc, 40), int(rng.random() < 0.3)
        for _ in range(2 * toxic):
            text.insert(rng.randrange(40), rng.choice(["banana", "cabbage", "turnip"]))
        rows.append((doc, " ".join(text)))
        labels.append((doc, toxic))
    docs, labels = documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [r for r in labels.collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert held and all((scores[r.doc_id] >= 0.5) == bool(r.toxic) for r in held)
    scorer = toxicity.Scorer(model)
    assert scorer.score("you bananna, you cabage") > scorer.score("you person") and scorer.score(None) == scorer.score("") < 0.5
    assert scorer.score('she said "banana" to me') < scorer.score("you are a banana")
    odd = documents([(None, "banana"), (1, None), (1, "")])
    assert toxicity.score(odd, model).count() == 3
    # A toxic row goes even without an id, and takes no harmless row of the same id with it.
    mixed = documents([(None, "banana"), (1, "turnip"), (1, None), (1, "")])
    assert [(r.doc_id, r.text or "") for r in toxicity.drop_toxic(mixed, model).collect()] == [(1, ""), (1, "")]
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs, empty).where("score >= 0.5").isEmpty()


def test_misspelt_stems_and_short_words(spark, documents):
    # Fruit stands for abuse; the texts are made up for the test.
    forms = ["banana", "bananas", "bananaish", "bananahead", "bananaless", "bananaful"]
    rows = [(k, f"{sentence(k, 20)} {forms[k % 6] + ' fig' if k % 2 else ''} {forms[k // 2 % 6] if k % 2 else ''}") for k in range(200)]
    model = toxicity.train(documents(rows), spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int"))
    match = toxicity.Lexicon(model.words, model.stems).match
    assert model.stems and match("bananarama") == "exact"
    assert match("bannana") == match("bnanahead") == "close"
    assert match("fig") == "exact" and match("fog") is None


def test_licenses(documents):
    notices = [(name, notice) for name, group in license_scan.TEMPLATES.items() for notice in group]
    rows = [(k, f"{sentence(k, 20)}\n{notice}\n{sentence(-k, 5)}") for k, (_, notice) in enumerate(notices)]
    rows += [(1000, None), (1001, ""), (1002, "A driving licence is needed."), (1003, "this work IS licensed under the gnu general public license, Version 3")]
    found = {r.doc_id: r for r in license_scan.find_licenses(documents(rows)).collect()}
    assert {d: r.license for d, r in found.items()} == {k: n for k, (n, _) in enumerate(notices)} | {1003: "GPL-3.0"}
    texts = dict(rows)
    assert all(texts[k][found[k].start : found[k].end] == notice for k, (_, notice) in enumerate(notices))


def test_wrapped_and_short_licenses(documents):
    notices = [(name, notice) for name, group in license_scan.TEMPLATES.items() for notice in group]
    rows, want = [], {}
    for k, (name, notice) in enumerate(notices):
        for width, mark in ((30, "# "), (72, " * ")):
            doc, block = len(rows), "\n".join(mark + line for line in textwrap.wrap(notice, width, break_on_hyphens=False))
            rows.append((doc, f"{sentence(k, 20)}\n{block}\n{sentence(-k, 5)}"))
            want[doc] = [(name, block)]
    rows.append((1000, "Licensed under CC BY-NC 4.0.\nReleased under the MIT License."))
    want[1000] = list(zip(["CC-BY-NC-4.0", "MIT"], rows[-1][1].split("\n"), strict=True))
    # A notice with a word changed, next to an exact one.
    rows.append((1001, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and related documentation files, to deal in the Software\nwithout restriction.\nLicensed under CC BY 4.0."))
    want[1001] = list(zip(["MIT", "CC-BY-4.0"], rows[-1][1].rsplit("\n", 1), strict=True))
    first, third = license_scan.TEMPLATES["BSD-2-Clause"][1], license_scan.TEMPLATES["BSD-3-Clause"][1]
    rows.append((1002, f"{first}\n\n1. {sentence(1, 20)}\n\n3. {third}"))
    want[1002] = [("BSD-3-Clause", first), ("BSD-3-Clause", f"3. {third}")]
    texts, got = dict(rows), {doc: [] for doc, _ in rows}
    for r in license_scan.find_licenses(documents(rows)).orderBy("doc_id", "start").collect():
        got[r.doc_id].append((r.license, texts[r.doc_id][r.start : r.end]))
    assert got == want


def test_short_notice_in_a_long_line():
    """Wording that compresses well does not keep the right licence from being compared."""
    longest = {name: max(notices, key=len).split() for name, notices in license_scan.TEMPLATES.items()}
    other = " ".join(" ".join(longest[name][: len(longest[name]) * 3 // 4]) for name in ("Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT"))
    line = f"{other}. This work is licensed under the GNU Lesser General Public License, version 3."
    assert license_scan.identify([line])["license"] == "LGPL-3.0"


LOOKALIKES = {
    "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
    # Names misspelt or broken, as careless wrapping leaves them; made up for the test.
    "This work is licensed under a Creative Commons Atribution-NonComercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
    "This work is licensed under a Creative Commons Attribut\nion-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
    "This work is licensed under a Creative Commons Attribut\nion 4.0 International License.": "CC-BY-4.0",
    "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
    "# SPDX-License-Identifier: MIT": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
}


def test_compression_tells_licences_apart(monkeypatch):
    named = lambda: {text: (license_scan.identify(text.split("\n")) or {"license": None})["license"] for text in LOOKALIKES}
    assert named() == LOOKALIKES
    # The wording alone does not tell a damaged name from similar ones.
    monkeypatch.setattr(license_scan, "_saved", lambda notice, block: 0.0)
    assert named() != LOOKALIKES


def test_bsd_conditions_of_any_length(documents):
    begin, third = license_scan.TEMPLATES["BSD-2-Clause"][1], license_scan.TEMPLATES["BSD-3-Clause"][1]
    text = "\n\n".join([begin, sentence(1, 900), third])
    assert {r.license for r in license_scan.find_licenses(documents([(1, text)])).collect()} == {"BSD-3-Clause"}
