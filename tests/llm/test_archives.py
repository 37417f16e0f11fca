"""Web archives: exact round trips, repeated content, and damaged files."""

from __future__ import annotations

import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from marketspread.llm import web_archive
from marketspread.llm.queries import archived_pages
from marketspread.llm.staging import staged_path
from marketspread.llm.web_archive import page_number, read_archives, read_written, write_archives
from tests.conftest import data_dir
from tests.llm.conftest import sentence

SCHEMA = "page_id long, url string, html string, type string"


def described(rows):
    """What each page's record should say."""
    last = {}
    for page, _, html, *_ in rows:
        if page is not None:
            last[html] = max(page, last.get(html, page))
    out = []
    for page, _, html, *_ in rows:
        payload = (html or "").encode()
        original = last.get(html) if len(payload) >= 1000 and page is not None and page < last[html] else None
        out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "response" if original is None else "revisit", original))
    return sorted(out, key=str)


@pytest.mark.parametrize("archive", [3000, 16 << 20])
def test_round_trip(spark, monkeypatch, archive):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", archive)
    rng = random.Random(0)
    bodies = [f"<p>{sentence(k, rng.choice([1, 150, 400]))}</p>" for k in range(40)] + [None, "", "x" * 999, "x" * 1000, "é" * 500, "\r\n\r\n" * 300, sentence(9, 60_000)]
    rows = [(k * 7 % 307 - 20, f"http://a.example/{k}?q=ü y", rng.choice(bodies), "t") for k in range(300)]
    rows += [(2**63 - 1, None, "x" * 1000, None), (-(2**63), "http://a.example/\r\nWARC-Type: x", "x" * 1000, ""), (None, None, "x" * 1000, ""), (None, "u", None, "")]
    path = staged_path(spark, "archives")
    written = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    found = read_written(spark, path).withColumns({"page": page_number(F.col("record_id")), "original": page_number(F.col("refers_to"))}).collect()
    assert written.agg(F.sum("records")).first()[0] == len(rows) == len(found) and not any(r.error for r in found)
    assert sorted(((r.page, r.payload_bytes, r.payload_digest, r.type, r.original) for r in found), key=str) == described(rows)
    texts = {r[0]: (r[2] or "").encode() for r in rows}
    assert all(r.payload == texts[r.page] for r in found if r.type == "response" and r.page is not None)
    none = staged_path(spark, "none")
    assert write_archives(spark.createDataFrame([], SCHEMA), none).count() == read_written(spark, none).count() == 0


def test_damaged_and_foreign_archives(spark, tmp_path):
    # The records are made up for the test.
    good = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    records = [good, good.replace(b": 3", b": 4"), b"no header", good.replace(b"WARC-Date", b"Date"), good.replace(b"Content-Length", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length"), good]
    frames = b"".join(map(zstandard.compress, records))
    dictionary = zstandard.train_dictionary(1000, [good + bytes([k, k + 1, k + 2]) * 9 for k in range(200)])
    packed = zstandard.compress(dictionary.as_bytes())
    with_dictionary = zstandard.ZstdCompressor(dict_data=dictionary).compress(good)
    files = {
        "plain": frames,
        "cut": zstandard.compress(good) + zstandard.compress(good)[:-9],
        "broken": zstandard.compress(good) + b"garbage",
        "dictionary": b"\x5d\x2a\x4d\x18" + len(packed).to_bytes(4, "little") + packed + with_dictionary + b"\x50\x2a\x4d\x18\x01\0\0\0x" + with_dictionary,
    }
    found = {}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
        found[name] = [(r.payload, bool(r.error)) for r in read_archives(spark, str(tmp_path / name)).orderBy("start").collect()]
    sound, wrong = (b"abc", False), (None, True)
    assert found == {"plain": [sound, *[wrong] * 4, sound], "cut": [sound, wrong], "broken": [sound, wrong], "dictionary": [sound, sound]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_registered_archives(spark, name):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{data_dir(name)}/pages.parquet").collect()]
    got = archived_pages(spark, data_dir(name)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == described(rows)
