"""Token ids of documents in compressed binary blocks with an index for reading single documents.

Layout of a folder:

`blocks/`      Parquet rows of about `BLOCK_IDS` ids: `part` and `block` (their
               order), `doc_ids`, `n_tokens`, `offsets` (where each document's
               frame begins in `payload`, and its end), `n_ids` (of the block),
               `before` (ids of the part's earlier blocks),
               `payload` (one zstandard frame per document) and `dictionary`
               (SHA-256 of the dictionary, empty without one).
`dictionary/`  one row: the shared zstandard dictionary, its hash, and `width`,
               the bytes of an id (little-endian, 2 or 4).
`parts/`       `part` and `start`: the ids of all documents before this part.

Documents stand in ascending order of id, null ids first, then by text.
"""

from __future__ import annotations

import functools
import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 20
# Words whose ids a worker remembers.
REMEMBERED = 800_000
# The dictionary is trained on this many documents, of at most so many characters, and has this size.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 10_000, 64 << 10

BLOCKS = (
    "part int, block int, doc_ids array<long>, n_tokens array<long>, offsets array<long>, n_ids long, before long, "
    "payload binary, dictionary string"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"

_BEFORE_WORD = re.compile(r"(?= \S)")
# Byte-level models write a byte as the character of its number where that is printable,
# and the other bytes, in order, as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_LETTERS[32])
_SPACE_RUN_OR_NUL = re.compile(r" \s|\0")


class Encoder:
    """Encodes whole texts with a byte-level tokenizer, remembering the ids of words.

    Such a tokenizer always begins a new piece at a space before a character
    that is no white space, and the ids of a piece depend on nothing else.  So
    a text's ids are those of its parts between such spaces, and each distinct
    part is encoded once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # What looks like a control token inside a text is text.
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._code = "H" if self.width == 2 else "I"
        self._codes = [self._packed([k]) for k in range(self.tokenizer.get_vocab_size())]
        self._marks = {mark: self._packed(self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ",."}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of `width` bytes."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [self._parts(text) for text in texts]
        self._learn(set().union(*parts).difference(self.known))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def _learn(self, new: set[str]) -> None:
        """Encode parts not seen before; a plain word goes straight to the model, without its comma or full stop."""
        known, codes, tokenize = self.known, self._codes, self.tokenizer.model.tokenize
        rest = []
        for part in new:
            end = self._marks.get(part[-1:])
            word = part[:-1] if end else part
            ids = known.get(word) if end else None
            if ids is None:
                if not self._is_word(word):
                    rest.append(part)
                    continue
                ids = known[word] = b"".join([codes[token.id] for token in tokenize(self._letters(word))])
            if end:
                known[part] = ids + end
        whole = [part[1:] if part[:1] == "\0" else " " + part for part in rest]
        for part, encoded in zip(rest, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True):
            known[part] = self._packed(encoded.ids)

    @staticmethod
    def _letters(word: str) -> str:
        """A word and the space before it as a byte-level model spells them; ASCII letters stand for themselves."""
        if word.isascii():
            return _SPACE + word
        return _SPACE + word.encode().decode("latin-1").translate(_BYTE_LETTERS)

    @staticmethod
    def _is_word(part: str) -> bool:
        """Letters of the Latin alphabets only, which every version of Unicode agrees on."""
        return part.isalpha() and (part.isascii() or max(part) < "\u0250")

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    @staticmethod
    def _parts(text: str) -> list[str]:
        """The parts of a text: as they are after a NUL, or without their first space."""
        if _SPACE_RUN_OR_NUL.search(text):
            return ["\0" + part for part in _BEFORE_WORD.split(text)]
        first, *rest = text.split(" ")
        return ["\0" + first, *rest]


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int) -> tuple[bytes, int]:
    """(dictionary, width of an id) from the ids of a fixed sample of short documents; empty if there are too few."""
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).withColumn("mark", F.xxhash64("id", "text"))
    marks = short.select("mark").distinct().orderBy("mark").limit(SAMPLE_DOCS)
    short = short.join(F.broadcast(marks), "mark").dropDuplicates(["mark"])  # at most SAMPLE_DOCS marks
    encoder = Encoder(tokenizer_json)
    end = end_id.to_bytes(encoder.width, "little")
    samples = [ids + end for ids in encoder.encode([r.text for r in short.select("text").collect()])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes(), encoder.width
    except (zstandard.ZstdError, ValueError):  # too few or too small samples for a dictionary
        return b"", encoder.width


def _hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest() if dictionary else ""


def _dictionary(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _writer(tokenizer_json: str, dictionary: bytes, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(part: int, number: int, before: int, rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
        sizes = [n for _, n, _ in rows]
        offsets = np.append(0, np.cumsum([len(frame) for *_, frame in rows]))
        values = [part, number, [i for i, *_ in rows], sizes, offsets, sum(sizes), before, b"".join(f for *_, f in rows), _hash(dictionary)]
        longs = pa.list_(pa.int64())
        types = [pa.int32(), pa.int32(), longs, longs, longs, pa.int64(), pa.int64(), pa.binary(), pa.string()]
        names = ["part", "block", "doc_ids", "n_tokens", "offsets", "n_ids", "before", "payload", "dictionary"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        compressor = zstandard.ZstdCompressor(level=3, **_dictionary(dictionary))
        end = end_id.to_bytes(encoder.width, "little")
        part, number, before, rows, held = TaskContext.get().partitionId(), 0, 0, [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                texts = [t or "" for t in some.column(1).to_pylist()]
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids += end
                    rows.append((doc, len(ids) // encoder.width, compressor.compress(ids)))
                    held += rows[-1][1]
                    if held >= BLOCK_IDS:
                        yield block(part, number, before, rows)
                        number, before, rows, held = number + 1, before + held, [], 0
        if rows:
            yield block(part, number, before, rows)

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, id_column: str = "doc_id") -> None:
    """Encode every text, append `end_id`, and write the folder described above.

    `tokenizer_json` is the content of a byte-level tokenizer's file.  A null
    or empty text has the end id alone.  Rows that repeat an id are separate
    documents, side by side.  Other columns are not stored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    dictionary, width = train_dictionary(docs, tokenizer_json, end_id)
    stored = spark.createDataFrame([(dictionary, _hash(dictionary), width)], "dictionary binary, hash string, width int")
    stored.coalesce(1).write.parquet(f"{path}/dictionary")
    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(_writer(tokenizer_json, dictionary, end_id), BLOCKS).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def _opener(dictionary: bytes, width: int, wanted: set[int] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(**_dictionary(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != _hash(dictionary):
                    raise ValueError("a block was written with another dictionary")
                starts = np.append(0, np.cumsum(row["n_tokens"])) + row["start"]
                out = []
                for k, doc in enumerate(row["doc_ids"]):
                    if wanted is None or doc in wanted:
                        ids = np.frombuffer(opener.decompress(row["payload"][row["offsets"][k] : row["offsets"][k + 1]]), f"<u{width}")
                        out.append({"doc_id": doc, "start": int(starts[k]), "n_tokens": len(ids), "ids": ids.astype("<u4").tobytes()})
                types = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
                yield pa.RecordBatch.from_pylist(out, pa.schema(types))

    return read


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids): `ids` as little-endian 32-bit integers, `start` the ids of all documents before.

    With `doc_ids`, only blocks that hold one of them are opened, and of these
    only the frames asked for.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in doc_ids])))
    # One small row for each partition of the writing job.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    found = blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("before"))
    found = found.select("start", "doc_ids", "n_tokens", "offsets", "payload", "dictionary")
    return found.mapInArrow(_opener(bytes(stored.dictionary), stored.width, set(doc_ids) if doc_ids is not None else None), DOCUMENTS)
