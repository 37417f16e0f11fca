"""Web archives of zstandard-compressed WARC records: one frame for each record, after a shared dictionary.

An archive begins with a skippable frame that holds the dictionary for all
other frames, plain or compressed itself.  Pages whose content is stored
already are written as `revisit` records, which name the record that has it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Skippable frames have one of 16 magic numbers; the one of dictionaries is this.
DICTIONARY_FRAME, SKIPPABLE = 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
FRAME, SLICE = b"\x28\xb5\x2f\xfd", 1 << 16
# A new archive is begun after this many compressed bytes, since archives are read whole.
ARCHIVE_BYTES = 16 << 20
# Payloads of fewer bytes are stored each time.
REVISIT_BYTES = 1000
# The dictionary is trained on this many pages, of at most so many characters.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 10_000, 64 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "archive string, start long, type string, record_id string, refers_to string, uri string, date string, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def record_id(page: int | None, text: str = "") -> str:
    """A URN that spells the page's number in its first and last digits; a page without one gets a URN of its text."""
    if page is None:
        return uuid.uuid5(uuid.NAMESPACE_URL, text).urn
    digits = f"{page % 2**64:016x}"
    return f"urn:uuid:{digits[:8]}-{digits[8:12]}-8000-8000-00000000{digits[12:]}"


def page_number(urn: Column) -> Column:
    """The number in a URN of `record_id`, else null."""
    digits = F.concat(F.substring(urn, 10, 8), F.substring(urn, 19, 4), F.substring(urn, 42, 4))
    return F.when(F.substring(urn, 24, 18) == "8000-8000-00000000", F.conv(digits, 16, -10).cast("long"))


def _record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A whole record; with an `original`, one that refers to that page's record instead of repeating the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{record_id(page, f'{url} {digest}')}>", "WARC-Date": date}
    if url is not None:
        # A line break in an address would begin another header.
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if original is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<{record_id(original)}>", "WARC-Profile": SAME_PAYLOAD}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(pages: DataFrame, date: str) -> bytes:
    """Trained on records of a fixed sample of pages; empty if there are too few."""
    short = pages.where(F.length("html").between(1, SAMPLE_CHARS)).withColumn("mark", F.xxhash64("html", "url", "page"))
    marks = short.select("mark").distinct().orderBy("mark").limit(SAMPLE_PAGES)
    sample = short.join(F.broadcast(marks), "mark").dropDuplicates(["mark"]).collect()  # at most SAMPLE_PAGES marks
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [_record(r.page, r.url, r.html.encode(), None, date) for r in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too small samples for a dictionary
        return b""


def _writer(path: str, dictionary: bytes, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(page, url, html, original) -> names of the written archives, with the numbers of their records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = pyarrow.fs.FileSystem.from_uri(path)
        system.create_dir(folder)
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        begin = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, held = [begin], 0

        def stored() -> pa.RecordBatch:
            # A task that is repeated writes other names; only those it returns count.
            name = f"{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
                out.write(b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(frames) - 1], pa.int64())], ["archive", "records"])

        for batch in batches:
            for page, url, html, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                frames.append(compressor.compress(_record(page, url, (html or "").encode(), original, date)))
                held += len(frames[-1])
                if held >= ARCHIVE_BYTES:
                    yield stored()
                    frames, held = [begin], 0
        if len(frames) > 1:
            yield stored()

    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id") -> DataFrame:
    """Write a record for every row of `pages` (id, `url`, `html`), and return (archive, records) for the files.

    `path` is a folder that the executors reach, as a URI or an absolute path;
    its archives are below `path/warc`, their list in `path/list`.  `date` is
    when the pages were fetched.  A null `html` is an empty page, a null `url`
    is left out.  Of pages with the same content of `REVISIT_BYTES` bytes or
    more, the one with the greatest id has it, and the others refer to that;
    those without an id have their own.  Other columns are not stored.
    """
    source = pages.select(F.col(id_column).cast("long").alias("page"), "url", "html")
    # Smaller payloads and pages without an id have no digest, and so meet no other.
    digest = F.when((F.octet_length("html") >= REVISIT_BYTES) & F.col("page").isNotNull(), F.sha1(F.encode("html", "UTF-8")))
    same = source.groupBy(digest.alias("digest")).agg(F.max("page").alias("original"), F.count("*").alias("n"))
    same = same.where("n > 1 AND digest IS NOT NULL").drop("n")
    # Pages that meet no other have keys of their own, to be spread over the tasks.
    rows = source.withColumn("digest", F.coalesce(digest, F.col("page").cast("string"))).join(same, "digest", "left")
    rows = rows.select("page", "url", "html", F.when(F.col("page") < F.col("original"), F.col("original")))
    rows.mapInArrow(_writer(f"{path}/warc", _dictionary(source, date), date), "archive string, records long").write.parquet(f"{path}/list")
    return pages.sparkSession.read.parquet(f"{path}/list")


def _frames(data: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """(start, content, error) of each frame of an archive; nothing follows a frame that cannot be read."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        start, magic = at, int.from_bytes(data[at : at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            at += 8 + size
            if at > len(data):
                yield start, None, "the archive ends within a skippable frame"
            elif magic == DICTIONARY_FRAME and start == 0:
                held = bytes(data[8:at])
                held = zstandard.ZstdDecompressor().decompressobj().decompress(held) if held[:4] == FRAME else held
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            continue
        frame, parts = reader.decompressobj(), []
        try:
            while not frame.eof and at < len(data):
                piece = data[at : at + SLICE]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield start, None, str(error)
            return
        yield start, b"".join(parts), None if frame.eof else "the archive ends within a record"


def parse_record(record: bytes) -> dict:
    """The fields of a record, checked against its lengths and digest; raises ValueError."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"Content-Length is {length or 'missing'}, the record has {len(rest) - 4} bytes")
    if missing := [name for name in ("warc-type", "warc-record-id", "warc-date") if not fields.get(name)]:
        raise ValueError(f"no {missing[0]}")
    kind, block = fields["warc-type"], rest[:-4]
    out = {"type": kind, "uri": fields.get("warc-target-uri"), "date": fields["warc-date"]}
    out |= {"record_id": fields["warc-record-id"].strip("<>"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = [line.partition(b":")[2].strip() for line in http.split(b"\r\n")[1:] if line.lower().startswith(b"content-length:")]
        size = int(told[0]) if told and told[0].isdigit() else len(payload)
        if kind == "response" and size != len(payload):
            raise ValueError(f"the payload should have {size} bytes and has {len(payload)}")
    digest = fields.get("warc-payload-digest")
    if digest and digest.lower().startswith("sha1:"):
        digest = digest[5:].lower() if len(digest) == 45 else base64.b32decode(digest[5:].upper()).hex()
        if kind != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError("the payload has another digest")
    return out | {"payload_bytes": size, "payload_digest": digest, "payload": None if kind == "revisit" else payload}


def _reader(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    longs = {"start": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [part.split()[0] for part in RECORDS.split(", ")]
    schema = pa.schema([(name, longs.get(name, pa.string())) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, archive in enumerate(batch.column(0).to_pylist()):
                rows = []
                for start, record, error in _frames(memoryview(batch.column(1)[k].as_buffer())):
                    row = {"archive": archive, "start": start, "error": error}
                    if not error:
                        try:
                            row |= parse_record(record)
                        except ValueError as wrong:
                            row["error"] = str(wrong)
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, paths: str | list[str], payloads: bool = True) -> DataFrame:
    """One row for each record of these files or folders, with its fields and payload.

    `payload_bytes` and `payload_digest` (SHA-1 in hexadecimal) are of the full
    payload, also for a `revisit`, whose own `payload` is null.  A record with
    wrong lengths, digest or headers has only `archive`, `start` (its place in
    bytes) and `error`; reading goes on with the next one, unless the
    compression itself is broken.  Without `payloads` they are checked, but not
    returned.  A task holds one archive at a time in memory.
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", "content").mapInArrow(_reader(payloads), RECORDS)


def read_written(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records that `write_archives` wrote below `path`, without files of tasks that were repeated."""
    listed = spark.read.parquet(f"{path}/list").select("archive")
    if listed.isEmpty():
        return spark.createDataFrame([], RECORDS)
    files = spark.read.format("binaryFile").load(f"{path}/warc").withColumn("archive", F.element_at(F.split("path", "/"), -1))
    return files.join(listed, "archive", "left_semi").select("path", "content").mapInArrow(_reader(payloads), RECORDS)
