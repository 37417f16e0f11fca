"""Ranked word search over an index of block-compressed lists, with Block-Max MaxScore.

An index is a folder:

`segments/`  One row for some two million words of documents: `ids` (of the
             documents), `terms` (sorted hashes), `counts` (documents that hold
             each term), `tops` (each term's greatest weight in a document),
             and the lists, cut into blocks of `BLOCK` documents: `blocks`
             (first block of each term), `firsts` and `lasts` (documents),
             `lows` and `highs` (weights), `shapes` and `data`.
`totals/`    One row: the number of documents with a term, and of their terms.

In `data` a document is its distance from the first of the block, and a weight
its distance from the lowest, each in as many bytes as the block needs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketspread.llm.shingles import WordHasher, row_words, text_chunks

SEGMENT_WORDS = 1 << 21
BLOCK = 64
# Queries that are sent to the executors at once; more are searched in turns.
QUERIES_AT_ONCE = 20_000

# Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
_TERMS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)

_INTS = ("terms", "counts", "tops", "blocks", "firsts", "lasts", "lows", "highs", "shapes")
SEGMENT = "ids array<long>, terms array<long>, " + ", ".join(f"{c} array<int>" for c in _INTS[1:]) + ", data binary"

# The 20 best documents for each benchmark item.
RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), totals AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS terms FROM words),
lengths AS (SELECT doc_id, 75 + (25 * count(*) * any_value(docs)) // any_value(terms) AS m FROM words, totals GROUP BY doc_id),
holds AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM holds, totals GROUP BY term),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m))) AS BIGINT) AS score
    FROM asked JOIN weights USING (term) JOIN holds USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
), ranked AS (
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 20
"""


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) -> number of texts with a term, and of their terms."""
    docs = terms = 0
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            inside = np.append(False, _TERMS[data] != 32)
            begins = inside[1:] & ~inside[:-1]
            # The first byte of a text begins a term whatever stands before it.
            starts = offsets[:-1][np.diff(offsets) > 0]
            begins[starts] = inside[starts + 1]
            before = np.append(0, np.cumsum(begins))
            found = before[offsets[1:]] - before[offsets[:-1]]
            docs, terms = docs + np.count_nonzero(found), terms + int(found.sum())
    yield pa.RecordBatch.from_arrays([pa.array([docs], pa.int64()), pa.array([terms], pa.int64())], ["docs", "terms"])


def _bytes_for(largest: np.ndarray) -> np.ndarray:
    return 1 + (largest > 0xFF) + (largest > 0xFFFF)


def _segment(ids: pa.Array, words: np.ndarray, sizes: np.ndarray, docs: int, terms: int) -> pa.RecordBatch:
    """The index of documents with these word hashes, `sizes` of them in each."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(words, kind="stable")
    words, doc = words[order], doc[order]
    runs = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])))
    tf = np.diff(np.append(runs, len(words)))
    words, doc = words[runs], doc[runs]
    scale = 75 + 25 * sizes.astype(np.int64) * docs // terms
    weight = 1_000_000_000 * tf // (1000 * tf + 12 * scale[doc])

    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    counts = np.diff(np.append(first, len(words)))
    cuts = np.flatnonzero((np.arange(len(words)) - np.repeat(first, counts)) % BLOCK == 0)
    ends = np.append(cuts[1:], len(words))
    lows, highs = np.minimum.reduceat(weight, cuts), np.maximum.reduceat(weight, cuts)
    doc_bytes, weight_bytes = _bytes_for(doc[ends - 1] - doc[cuts]), _bytes_for(highs - lows)
    block = np.repeat(np.arange(len(cuts)), ends - cuts)
    values = np.stack((doc - doc[cuts][block], weight - lows[block]), axis=1).astype("<u4").view(np.uint8).reshape(-1, 8)
    used = np.zeros((len(cuts), 8), bool)
    used[:, :3] = np.arange(3) < doc_bytes[:, None]
    used[:, 4:7] = np.arange(3) < weight_bytes[:, None]
    lists = [words[first], counts, np.maximum.reduceat(weight, first), np.searchsorted(cuts, np.append(first, len(words)))]
    lists += [doc[cuts], doc[ends - 1], lows, highs, 4 * doc_bytes + weight_bytes]
    columns = [ids, *[pa.array(x, pa.int64() if k == 0 else pa.int32()) for k, x in enumerate(lists)]]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.RecordBatch.from_arrays([*columns, pa.array([values[used[block]].tobytes()], pa.binary())], ["ids", *_INTS, "data"])


def _indexer(docs: int, terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) -> segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = WordHasher(_TERMS), [], 0

        def joined() -> pa.RecordBatch:
            ids, words, sizes = zip(*parts, strict=True)
            return _segment(pa.concat_arrays(ids), np.concatenate(words), np.concatenate(sizes), docs, terms)

        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                words, _, sizes = row_words(hasher, data, offsets)
                some = sizes > 0
                if some.any():
                    parts.append((batch.column(0).slice(first, len(sizes)).filter(pa.array(some)), words.view(np.int64), sizes[some]))
                    held += len(words)
                if held >= SEGMENT_WORDS:
                    yield joined()
                    parts, held = [], 0
        if parts:
            yield joined()

    return run


def write_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Index the whole texts and write the folder described above.

    Each task indexes its own documents, so nothing is shuffled.  Documents
    without a term, such as null and empty texts, are not in the index.  Rows
    that repeat an id are separate documents.  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    totals = source.select("text").mapInArrow(_lengths, "docs long, terms long")
    totals = totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("docs", "terms")])
    totals.write.parquet(f"{path}/totals")
    docs_, terms = docs.sparkSession.read.parquet(f"{path}/totals").first()
    # Spark reads thousands of rows of a file at once, so each segment has its own: a task holds one, however large the index.
    source.mapInArrow(_indexer(docs_, terms), SEGMENT).write.option("maxRecordsPerFile", 1).parquet(f"{path}/segments")


class Segment:
    """One row of the index, whose blocks are opened when first needed."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        for name in ("ids", *_INTS):
            setattr(self, name, batch.column(name)[row].values.to_numpy(zero_copy_only=False))
        self.data = np.frombuffer(batch.column("data")[row].as_buffer(), np.uint8)
        sizes = np.full(len(self.shapes), BLOCK)
        sizes[self.blocks[1:] - 1] = (self.counts - 1) % BLOCK + 1
        self.at = np.append(0, np.cumsum(sizes * (self.shapes // 4 + self.shapes % 4)))
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and weights of a block."""
        if block not in self.opened:
            width, rest = divmod(int(self.shapes[block]), 4)
            rows = self.data[self.at[block] : self.at[block + 1]].reshape(-1, width + rest)
            number = lambda part: sum(part[:, k].astype(np.int64) << (8 * k) for k in range(part.shape[1]))
            self.opened[block] = number(rows[:, :width]) + self.firsts[block], number(rows[:, width:]) + self.lows[block]
        return self.opened[block]

    def open_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.lists:
            parts = [self.open(b) for b in range(self.blocks[term], self.blocks[term + 1])]
            self.lists[term] = tuple(map(np.concatenate, zip(*parts, strict=True)))
        return self.lists[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the `k` best, and of those that may tie with the last.

        Lists are taken by falling bounds.  They are essential, and read in
        full, as long as the bounds of the rest together reach the k-th best
        score so far.  After that no new document can enter: for the
        candidates left, a block is opened only if its greatest weight could
        still lift one of them to that score.
        """
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        at, weights = at[here], weights[here]
        bounds = weights * self.tops[at]
        order = np.argsort(-bounds, kind="stable")
        at, weights, bounds = at[order], weights[order], bounds[order]
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores, least, essential = np.zeros(len(self.ids), np.int64), 1, 0
        while essential < len(at) and rest[essential] >= least:
            docs, found = self.open_list(at[essential])
            scores[docs] += weights[essential] * found
            essential += 1
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        docs = np.flatnonzero(scores + rest[essential] >= least)
        scores = scores[docs]
        for n in range(essential, len(at)):
            first, last = self.blocks[at[n]], self.blocks[at[n] + 1]
            block = first + np.searchsorted(self.lasts[first:last], docs)
            inside = block < last
            block = np.where(inside, block, first)
            inside &= self.firsts[block] <= docs
            stays = scores + np.where(inside, weights[n] * self.highs[block], 0) + rest[n + 1] >= least
            docs, scores, block, inside = docs[stays], scores[stays], block[stays], inside[stays]
            for b in np.unique(block[inside]):
                held, found = self.open(b)
                mine = np.flatnonzero(inside & (block == b))
                place = np.searchsorted(held, docs[mine])
                scores[mine] += np.where(held[place] == docs[mine], weights[n] * found[place], 0)
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        good = scores >= least
        return docs[good], scores[good]


def _query_terms(texts: list[str | None]) -> list[Counter]:
    hasher, out = WordHasher(_TERMS), []
    for _, data, offsets in text_chunks(pa.array(texts, pa.string())):
        words, first, sizes = row_words(hasher, data, offsets)
        out += [Counter(words[a : a + n].view(np.int64).tolist()) for a, n in zip(first, sizes, strict=True)]
    return out


def _holders(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(terms, counts) -> how many documents hold each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column(0), batch.column(1), strict=True):
                terms, counts = terms.values.to_numpy(), counts.values.to_numpy()
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                total += np.where(terms[at] == wanted, counts[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(total)], ["term", "n"])

    return run


def _searcher(queries: list[tuple[int, np.ndarray, np.ndarray]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Segments -> (number of the query, document, score) of each segment's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = Segment(batch, row)
                for number, terms, weights in queries:
                    docs, scores = segment.best(terms, weights, k)
                    ids = batch.column("ids")[row].values.take(pa.array(docs))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), number)), ids, pa.array(scores)], ["number", "doc_id", "score"])

    return run


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 20, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The `k` best documents of an index for each query: (query's id, `rank`, `doc_id`, `score`).

    A term that few documents hold weighs more; so does one that occurs often
    in a document that is short.  Repeated terms of a query count each time.
    Scores are whole numbers above 0, equal ones rank by `doc_id`, null ids
    last.  Every segment is searched where it is stored, and the segments' best
    are merged.  Queries without a known term have no rows; rows that repeat a
    query's id are separate queries.  Queries are sent to all executors,
    `QUERIES_AT_ONCE` at a time.
    """
    segments, totals = spark.read.parquet(f"{path}/segments"), spark.read.parquet(f"{path}/totals").first()
    asked = queries.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    turns = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    schema = asked.select("id").schema.add("number", "long")
    results = []
    for turn in range(turns):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(turns)) == turn).collect()
        terms = _query_terms([r.text for r in rows])
        wanted = np.array(sorted(set().union(*terms)), np.int64)
        holders = segments.select("terms", "counts").mapInArrow(_holders(wanted), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        weight = {r.term: math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * r.n + 1))) for r in holders.where("n > 0").collect()}
        known = [{t: n * weight[t] for t, n in count.items() if t in weight} for count in terms]
        sent = [(n, np.array(list(q), np.int64), np.array(list(q.values()), np.int64)) for n, q in enumerate(known) if q]
        found = segments.mapInArrow(_searcher(sent, k), "number long, doc_id long, score long")
        best = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(r.id, n) for n, r in enumerate(rows)], schema)
        results.append(found.join(names, "number").select(F.col("id").alias(id_column), "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
