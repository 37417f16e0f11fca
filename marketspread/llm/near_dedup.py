"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspread.llm.components import connected_components
from marketspread.llm.shingles import WordHasher, shingle_sets, text_chunks
from marketspread.llm.signatures import SLOTS, band_keys, super_minhash
from marketspread.llm.staging import stage

# How often a pair that is just similar enough may share no band.
MISSED = 1e-6
# Shingles compared with each other at once, where a bucket has more than one group left.
BLOCK_SHINGLES = 100_000


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _band_rows(percent: int) -> int:
    """Slots per band: as many as `MISSED` allows at this similarity."""
    return max(r for r in range(1, SLOTS + 1) if r == 1 or (1 - (percent / 100) ** r) ** (SLOTS // r) <= MISSED)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and bounds of a column of lists, without copying them."""
    bounds = column.offsets.to_numpy()
    return column.values.to_numpy(), bounds


def _signer(width: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(row, id, text) -> (row, id, number of shingles, digest of the set, band keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(2)):
                hashes, bounds = shingle_sets(hasher, data, offsets, width)
                keys = band_keys(super_minhash(hashes, bounds), rows)
                digests = [_digest(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                same = batch.slice(first, len(digests))
                bands = _lists(keys.reshape(-1), np.arange(len(digests) + 1) * keys.shape[1])
                columns = [same.column(0), same.column(1), pa.array(np.diff(bounds)), pa.array(digests, pa.binary()), bands]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_shingles", "digest", "bands"])

    return run


def _reader(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(node, text) -> (node, sorted hashes of its shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                hashes, bounds = shingle_sets(hasher, data, offsets, width)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bounds) - 1), _lists(hashes, bounds)], ["node", "hashes"])

    return run


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, for arrays of distinct numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _verifier(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(a, b, set of a, set of b) -> the pairs (a, b) that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, i), (right, k) = _parts(batch.column(2)), _parts(batch.column(3))
            good = [_linked(left[i[n] : i[n + 1]], right[k[n] : k[n + 1]], percent) for n in range(len(batch))]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return run


def _block_linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the groups within two blocks of a bucket, one for each two groups that it joins."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side, node, label = (table.column(c).to_numpy() for c in ("side", "node", "label"))
        label, two = label.copy(), side.min() != side.max()
        values, bounds = _parts(table.column("hashes").chunk(0))
        codes = np.unique(values[bounds[0] : bounds[-1]], return_inverse=True)[1]
        bounds = bounds - bounds[0]
        sizes, marked = np.diff(bounds), np.zeros(codes.max() + 1, np.int32)
        links = []
        for n in range(len(node)):
            other = (label != label[n]) & (side != side[n]) if two else label != label[n]
            if not other.any():
                continue
            own = codes[bounds[n] : bounds[n + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes], bounds[:-1])
            marked[own] = 0
            for k in np.flatnonzero(other & (100 * common >= percent * (sizes[n] + sizes - common))):
                if label[k] != label[n]:
                    label[label == label[k]] = label[n]
                    links.append((node[n], node[k]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _mixed(named: DataFrame) -> DataFrame:
    """Members (key, node, label) of the buckets that hold more than one group.

    Of buckets with the same members only one is kept.
    """
    buckets = (
        named.groupBy("key")
        .agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("mark"),
            F.sum(F.xxhash64("node", F.lit(1)).cast("decimal(38,0)")).alias("total"),
        )
        .where("low <> high")
        .groupBy("mark", "size", "total")
        .agg(F.min("key").alias("key"))
    )
    return named.join(buckets.select("key"), "key")


def _may_link(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes that have enough shingles in common with other groups to be linked with any.

    A shingle that occurs in one group only lowers the similarity with every
    node of the others, so copies with many edits of their own drop out
    without being compared with each other.
    """
    named = members.select("node", "label").distinct()
    shingles = named.join(sets, "node").select("node", "label", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))
    between = shingles.groupBy("hash").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("hash")
    common = shingles.join(between, "hash").groupBy("node").agg(F.count("*").alias("common"), F.max("size").alias("size"))
    return common.where(F.col("common") * 100 >= F.col("size") * percent).select("node")


def _groups(members: DataFrame, weights: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root): components of all links between members of one bucket.

    Each member is first compared with its bucket's hub, the one that shares
    most buckets with others, which settles most buckets in one row per
    member.  Members of buckets left with several groups are compared with
    those of other groups in blocks, unless their shingles rule out any link,
    so that no link between different groups is lost.
    """
    hubs = members.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    # Buckets with the same hub are mostly bands of the same texts, and become one.
    members = stage(members.join(hubs, "key").select(F.col("hub").alias("key"), "node").distinct(), "hubs")
    pairs = members.where("key <> node").select(F.least("key", "node").alias("a"), F.greatest("key", "node").alias("b")).distinct()
    left, right = (sets.select(F.col("node").alias(end), F.col("hashes").alias(name)) for end, name in (("a", "left"), ("b", "right")))
    links = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(_verifier(percent), "a long, b long")
    stars = connected_components(links)

    named = members.join(stars, "node", "left").select("key", "node", F.coalesce("root", "node").alias("label"))
    open_ = stage(_mixed(named), "open")
    open_ = stage(_mixed(open_.join(_may_link(open_, sets, percent), "node")), "open")
    if open_.isEmpty():
        return stars
    open_ = open_.join(sets, "node")
    blocks = open_.groupBy("key").agg(F.ceil(F.sum(F.size("hashes")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    open_ = open_.join(blocks, "key").withColumn("side", F.pmod(F.xxhash64("node", F.lit(-1)), F.col("blocks")).cast("int"))
    # Block i meets block k once, in the part (lesser, greater).
    open_ = open_.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    open_ = open_.select("key", "node", "label", "hashes", "side", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"))
    links = open_.groupBy("key", "one", "two").applyInArrow(_block_linker(percent), "a long, b long")
    return connected_components(links.union(stars))


def _grouped(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """(row, id, n_shingles, first) for rows (row, id, text) with unique row numbers.

    `first` is the first row of the group, by id and with null ids last, as
    (unnamed, id, row); null for rows without shingles.
    """
    signed = stage(rows.mapInArrow(_signer(words, _band_rows(percent)), "row long, id long, n_shingles long, digest binary, bands array<long>"), "signed")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    # Equal sets are one node, which has the number of its first row.
    nodes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min(place).alias("first"), F.any_value("bands").alias("bands"))
    nodes = stage(nodes.withColumn("node", F.col("first.row")), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stage(banded.join(shared, "key"), "members")
    weights = stage(members.groupBy("node").agg(F.sum("n").alias("weight")), "weights")
    texts = rows.join(weights, F.col("row") == F.col("node")).select("node", "text")
    sets = stage(texts.mapInArrow(_reader(words), "node long, hashes array<long>"), "sets")
    stars = _groups(members.drop("n"), weights, sets, percent)

    named = nodes.join(stars, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("label"))
    named = named.join(named.groupBy("label").agg(F.min("first").alias("least")), "label").select("digest", F.col("least").alias("first"))
    return signed.select("row", "id", "n_shingles", "digest").join(named, "digest", "left").drop("digest")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Words are split at ASCII white space and A-Z count as a-z.  Two documents
    are linked when their sets of distinct `words`-word shingles have a
    Jaccard similarity of `percent` per cent or more, confirmed on the full
    sets.  Returns one row per input row: the id, `n_shingles`,
    `component_id` (the least id of the linked documents, itself included)
    and `kept` (whether it is that document).

    A null, empty or blank text has no shingles and is linked with nothing; a
    text of fewer words has one shingle, all of them.  Rows that repeat an id
    are separate documents with a common name.  A row with a null id is
    grouped by its text; its `component_id` is null, and it is kept, unless a
    linked row has an id.  Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = _grouped(stage(rows, "rows"), words, percent)
    component = F.when(F.col("first").isNotNull(), F.col("first.id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """The documents with one row of each group of `near_duplicates`, all columns as they were.

    The row with the least id stays; null ids come last, and of rows with the
    same id any one stays.  Rows without words all stay.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    found = _grouped(rows.select("row", F.col("doc")[id_column].cast("long").alias("id"), F.col("doc")[text_column].alias("text")), words, percent)
    return rows.join(found.where("row <> first.row").select("row"), "row", "left_anti").select("doc.*")
