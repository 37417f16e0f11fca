"""Passages of benchmark items inside documents, found with one Aho-Corasick automaton."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspread.llm.filtering import keep_rows

# Bytes that belong to words, after A-Z became a-z: digits, a-z and all beyond ASCII.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# Characters of benchmark text that one automaton takes; it needs about 35 bytes for each.
BLOCK_CHARS = 16_000_000
_UNKNOWN = "\0\0\0"

RESULT = "id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class PassageIndex:
    """Finds windows of `width` consecutive words of benchmark items in one scan of a text.

    Words become numbers, spelled as three characters from separate ranges.
    The automaton holds only every item's pieces of half a window, one after
    the other: each window covers one of them whole.  Where a piece occurs, the
    words around it decide, so every benchmark word is stored once, not once
    for each window that holds it.
    """

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], width: int):
        self.width, self.names = width, [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.codes: dict[bytes, str] = {}
        half = (width + 1) // 2
        # Zeros around the items stand for their ends: no word has the number 0.
        words, owners, needed = [np.zeros(width, np.int32)], [np.zeros(width, np.int32)], [np.zeros(width, np.int32)]
        pieces: dict[str, list[int]] = {}
        at = width
        for k, (_, text) in enumerate(items):
            own = _words(text)
            for word in own:
                if word not in self.numbers:
                    n = self.numbers[word] = len(self.numbers) + 1
                    self.codes[word] = chr(0x100 + (n >> 12)) + chr(0x40 + (n >> 6 & 63)) + chr(0x80 + (n & 63))
            for first in range(0, max(len(own) - half, 0) + 1 if own else 0, half):
                pieces.setdefault("".join(self.codes[w] for w in own[first : first + half]), []).append(at + first)
            size = len(own) + width
            words.append(np.fromiter((*(self.numbers[w] for w in own), *[0] * width), np.int32, size))
            owners.append(np.full(size, k, np.int32))
            needed.append(np.full(size, min(width, len(own)), np.int32))
            at += size
        self.words, self.owners, self.needed = np.concatenate(words), np.concatenate(owners), np.concatenate(needed)
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece) // 3, np.array(places, np.int32)))
        self.automaton.make_automaton()

    def find(self, text: list[bytes]) -> tuple[np.ndarray, set[str]] | None:
        """Which words are hit, and the names of the items that hit them; None without any hit."""
        if not len(self.automaton):
            return None
        found = list(self.automaton.iter("".join(map(self.codes.get, text, repeat(_UNKNOWN)))))
        if not found:
            return None
        width = self.width
        # Words that no item has get a number that none has, and so do the places around the text.
        numbers = np.full(len(text) + 2 * width, -1, np.int32)
        numbers[width:-width] = np.fromiter(map(self.numbers.get, text, repeat(-1)), np.int32, len(text))
        hit, items = np.zeros(len(text), np.int8), set()
        for end, (size, places) in found:
            first, reach = end // 3 + 1 - size, width - size
            around = numbers[first + width - reach : first + 2 * width]
            same = self.words[places[:, None] + np.arange(-reach, width)] == around
            left = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1)
            whole = left + right >= self.needed[places]
            if whole.any():
                hit[first - left[whole].max() : first + right[whole].max()] = 1
                items.update(self.names[k] for k in set(self.owners[places[whole]].tolist()) if self.names[k] is not None)
        return (hit, items) if hit.any() else None


@functools.lru_cache(maxsize=1)
def _index(items: tuple[tuple[str | None, str | None], ...], width: int) -> PassageIndex:
    """Built once for each worker process, as long as there is one block."""
    return PassageIndex(items, width)


def _original_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as places in the original text, in code points."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(b" " + text.translate(_FOLD) + b" ", np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside.view(np.int8)))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    points = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
    return [
        {"start": int(points[edges[2 * a]]), "end": int(points[edges[2 * b - 1]])} for a, b in zip(runs[::2], runs[1::2], strict=True)
    ]


def _scanner(blocks: list[Broadcast], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            hits: dict[int, tuple[np.ndarray, set[str]]] = {}
            counts = [0] * len(texts)
            for block in blocks:
                index = _index(block.value, width)
                for row, text in enumerate(texts):
                    words = text.translate(_FOLD).split()
                    counts[row] = len(words)
                    found = index.find(words)
                    if found:
                        hit, items = hits.setdefault(row, (np.zeros(len(words), np.int8), set()))
                        hit |= found[0]
                        items.update(found[1])
            none = (np.zeros(0, np.int8), set())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array([int(hits.get(r, none)[0].sum()) for r in range(len(texts))], pa.int64()),
                    pa.array([sorted(hits.get(r, none)[1]) for r in range(len(texts))], pa.list_(pa.string())),
                    pa.array(
                        [_original_spans(t, hits[r][0]) if r in hits else [] for r, t in enumerate(texts)],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                    ),
                ],
                ["id", "n_words", "n_hit", "items", "spans"],
            )

    return scan


def _blocks(benchmark: DataFrame) -> list[Broadcast]:
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // BLOCK_CHARS) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    return [benchmark.sparkSession.sparkContext.broadcast(tuple(map(tuple, items.where(part == k).collect()))) for k in range(count)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", width: int = 10) -> DataFrame:
    """Which words of each document lie in a window of `width` consecutive words of a benchmark item.

    `benchmark` has `item_id` and `text`.  Words are runs of ASCII letters,
    digits and characters beyond ASCII; A-Z count as a-z.  An item of fewer
    words is one window.  Each text is scanned once for every block of
    `BLOCK_CHARS` characters of benchmark text, mostly one; a block is what is
    sent to the executors at once.

    Returns one row per input row: the id, `n_words`, `n_hit`, `items` (ids of
    the items with a window in the text, as sorted strings) and `spans` (where
    the hit runs are in the original, in code points, `end` exclusive).  Null
    and empty texts have no words and no hits; an item without words has no
    windows, and one without an id marks words but is not named.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    return source.mapInArrow(_scanner(_blocks(benchmark), width), RESULT).withColumnRenamed("id", id_column)


def hit_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts, a digest of the items found, and whether there is any hit."""
    return found.select(
        id_column,
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents without those that hold a benchmark passage, all columns as they were."""
    blocks = _blocks(benchmark)

    def judge() -> Callable[[pa.Array], pa.Array]:
        scan = _scanner(blocks, width)
        return lambda texts: pc.equal(next(scan(iter([pa.RecordBatch.from_arrays([texts, texts], ["id", "text"])]))).column(2), 0)

    return keep_rows(docs, judge)
