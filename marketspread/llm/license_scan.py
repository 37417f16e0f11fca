"""Licence notices in documents, ranked by how well a licence's wording compresses them."""

from __future__ import annotations

import difflib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Creative Commons variants by their short names.
_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# What each version of them is called.
_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
# The GNU licences: their names, and where a program says so at length, the words for it.
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
# Licence: notices by which works are put under it.
TEMPLATES = {
    f"CC-{short}-{version}": (
        f"Licensed under CC {short} {version}.",
        f"Licensed under CC-{short}-{version}.",
        f"This work is licensed under the Creative Commons {long} License, version {version}.",
        f"This work is licensed under a Creative Commons {long} {version} {scope} License.",
    )
    for short, long in _VARIANTS.items()
    for version, scope in _VERSIONS.items()
} | {
    name: (
        f"This work is licensed under the GNU {long}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {long} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"SPDX-License-Identifier: {name}-only",
        f"SPDX-License-Identifier: {name}-or-later",
    )
    for name, (long, version) in _GNU.items()
} | {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Released under the Apache License 2.0.",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "CC0-1.0": (
        "This work is released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    "MPL-2.0": (
        "This work is licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}
# Of the lines of a notice, at least one has one of these.
SIGNS = r"(?i)licen[cs]e|redistribut|hereby|copyright|software|\bcc0\b"
# Share of a notice's words that must stand in the candidate, in order.
MIN_SHARE = 0.85
# Savings this close to the best one count as equal to it; then the wording decides.
CLOSE = 0.05

RESULT = "id long, license string, start long, end long, saved double, same double, missing array<string>, added array<string>"
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_NOTICES = [
    (name, notice, words, Counter(words))
    for name, notices in TEMPLATES.items()
    for notice in (*notices, f"SPDX-License-Identifier: {name}")
    for words in [_WORD.findall(notice.lower())]
]
_LONGEST = max(len(words) for _, _, words, _ in _NOTICES)


def _size(text: bytes, dictionary: bytes | None) -> int:
    data = {"dict_data": zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if dictionary else {}
    return len(zstandard.ZstdCompressor(level=19, write_content_size=False, **data).compress(text))


def _saved(notice: str, block: str) -> float:
    """The part of a block's compressed size that knowing the notice saves."""
    text = block.lower().encode()
    return 1 - _size(text, notice.lower().encode()) / _size(text, None)


def identify(lines: list[str], at: int = 0) -> dict | None:
    """The licence of the notice that line `at` is part of, the lines of the notice, how much its wording saves in compression, and what differs; None if there is none.

    The lines are compressed with each notice as a dictionary.  Of those that
    save most and are confirmed by their exact wording, the one with the fewest
    differences wins.  So a name that is misspelt or broken over two lines is
    still told from similar ones.
    """
    found = [(w, k) for k, line in enumerate(lines) for w in _WORD.findall(line.lower())]
    there, block = Counter(w for w, _ in found), "\n".join(lines)
    # Notices without enough of their words here could not be confirmed.
    near = [n for n in _NOTICES if sum(min(c, there[w]) for w, c in n[3].items()) >= MIN_SHARE * len(n[2])]
    ranked = sorted(((_saved(notice, block), len(wanted), name, notice, wanted) for name, notice, wanted, _ in near), reverse=True)
    best = None
    for saved, length, name, notice, wanted in ranked:
        if best and saved < best[0] - CLOSE:
            break
        if hit := _confirmed(wanted, found, at, len(lines) > 1):
            exact = length - 2 * len(hit["missing"]) - len(hit["added"])
            if not best or exact > best[1]:
                best = best[0] if best else saved, exact, {"license": name, **hit}, notice
    if not best:
        return None
    _, _, hit, notice = best
    return {**hit, "saved": _saved(notice, "\n".join(lines[hit["first"] : hit["last"] + 1]))}


def _confirmed(wanted: list[str], found: list[tuple[str, int]], at: int, wrapped: bool) -> dict | None:
    """Where a notice's words are among (word, line), and what differs; None unless they make up a notice around line `at`.

    Words are compared without regard to case.  Numbers in the notice must all
    be there, so that versions are not confused.  In several lines, no more
    other words may stand within a notice than it has itself.
    """
    words = [w for w, _ in found]
    parts = [p for p in difflib.SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if p.size]
    extra = lambda: parts[-1].b + parts[-1].size - parts[0].b - sum(p.size for p in parts)
    while wrapped and len(parts) > 1 and extra() > len(wanted):
        # A word of the text around the notice, taken for its first or last one.
        parts.pop(0 if parts[0].size < parts[-1].size else -1)
    same = sum(p.size for p in parts) / len(wanted)
    matched = {k for p in parts for k in range(p.a, p.a + p.size)}
    missing = [w for k, w in enumerate(wanted) if k not in matched]
    if same < MIN_SHARE or any(w[0].isdigit() for w in missing):
        return None
    used = {k for p in parts for k in range(p.b, p.b + p.size)}
    first, last = found[min(used)][1], found[max(used)][1]
    if not first <= at <= last:
        return None
    return {"first": first, "last": last, "same": same, "missing": missing, "added": [words[k] for k in range(min(used), max(used)) if k not in used]}


def _around(lines: list[str], at: int, least: int) -> tuple[int, int]:
    """The lines of a paragraph around one of them, from `least` on, as far as the longest notice could reach."""
    ends = []
    for step, limit in ((-1, least - 1), (1, len(lines))):
        k, room = at, _LONGEST
        while k + step != limit and room > 0 and (n := len(_WORD.findall(lines[k + step]))):
            k, room = k + step, room - n
        ends.append(k)
    return ends[0], ends[1]


def _notices(text: str, known: dict[str, dict | None]) -> list[dict]:
    """All notices of a text, each in one line or wrapped over several."""
    signs, lines, free, hits = re.compile(SIGNS), text.split("\n"), 0, []
    starts = [0]
    for line in lines:
        starts.append(starts[-1] + len(line) + 1)
    for at, line in enumerate(lines):
        if at < free or not signs.search(line):
            continue
        if line not in known:
            if len(known) > 10_000:
                known.clear()
            known[line] = identify([line])
        begin, end = _around(lines, at, free)
        alone, wrapped = known[line], identify(lines[begin : end + 1], at - begin) if end > begin else None
        if wrapped and wrapped["first"] < wrapped["last"]:
            hit, first, last = wrapped, begin + wrapped["first"], begin + wrapped["last"]
        else:
            hit, first, last = alone, at, at
        if hit:
            free = last + 1
            hits.append({**hit, "start": starts[first], "end": starts[last + 1] - 1})
    for hit, after in pairwise(hits):
        # Both BSD licences begin alike; the third condition, however long the first two are, tells them apart.
        begin = text[hit["start"] : hit["end"]]
        if (hit["license"], after["license"]) == ("BSD-2-Clause", "BSD-3-Clause") and "Redistribution" in begin:
            hit |= {"license": "BSD-3-Clause"}
    return hits


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, dict | None] = {}
    types = pa.schema(
        [("id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.float64()), ("same", pa.float64())]
        + [(n, pa.list_(pa.string())) for n in ("missing", "added")]
    )
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        found = [{"id": doc, **{k: v for k, v in hit.items() if k not in ("first", "last")}} for doc, text in rows for hit in _notices(text, known)]
        yield pa.RecordBatch.from_pylist(found, types)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice that puts a document under a known licence, in one line or wrapped over several.

    Returns the id, `license`, the place of its lines (`start`, `end`; code points),
    `saved` (the part of its compressed size that the licence's wording saves),
    `same` (the part of the notice's words found in order), and the words
    `missing` and `added`.  Null and empty texts, and texts without a notice,
    have no rows; repeated rows have repeated results.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike(SIGNS))
    return source.mapInArrow(_scan, RESULT).withColumnRenamed("id", id_column)
