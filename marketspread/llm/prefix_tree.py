"""The tree of the openings that conversations share, with totals for every opening."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketspread.llm.staging import stage

# Levels of the tree that are added up at once, at least.
BAND = 8


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(depth, node, conversation), sorted -> SHA-256 of each node's conversations, joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, of, conversation in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if (depth, of) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, of), hashlib.sha256(str(conversation).encode())
            else:
                digest.update(f",{conversation}".encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = [[r[k] for r in rows] for k in range(3)]
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["depth", "node", "ends_sha256"])


def _openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, size, last): each conversation's first `depth` turns, from none to all.

    The pair (a, b) stands for the sequence of roles and texts: two 64-bit
    sums of the hashes of its turns with their places.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    told = turns.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("text", "role", "depth", F.lit(1))).over(so_far).alias("b"),
        F.length("text").cast("long").alias("size"),
        F.lead("depth").over(order).isNull().alias("last"),
    )
    begun = turns.select("conv_id", F.lit(False).alias("silent")).union(conversations.select("conv_id", F.lit(True)))
    none = F.lit(0).cast("long")
    return told.union(begun.groupBy("conv_id").agg(F.min("silent").alias("last")).select("conv_id", none, none, none, none, "last"))


def _add(values: DataFrame) -> DataFrame:
    return values.groupBy("depth", "node").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))


def _climb(values: DataFrame, lines: DataFrame, top: Column) -> DataFrame:
    """(depth, node, saved, leaves): the values of nodes, given to each node above them from the level `top` on."""
    levels = values.join(lines, "node").withColumn("top", top.cast("int")).where("top < depth")
    above = F.slice("line", F.col("top") + 1, F.col("depth").cast("int") - F.col("top"))
    given = levels.select("top", "saved", "leaves", F.posexplode(above).alias("step", "node"))
    return given.select((F.col("top") + F.col("step")).cast("long").alias("depth"), "node", "saved", "leaves")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each distinct opening: a node of the tree of all conversations' first turns.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are
    ignored.  Turns are ordered by `turn`, null first, then by role and text;
    a null role or text counts as empty.  Rows without a `conv_id` belong to
    no conversation and are left out.  `conversations` (`conv_id`) names those
    that may have no turns.

    A node is named by its `depth` (the number of turns; the root has none)
    and `conv_id`, the least conversation that begins so.  `parent_conv_id` is
    that of its parent, `n_convs` the conversations that begin so, `n_children`
    the nodes one turn longer, `n_leaves` the childless nodes at or below it.
    `saved_tokens` is what storing each turn once would save there: for every
    node at or below it, the characters of its last turn, once for each
    conversation but one.  `ends_sha256` digests the ids of the conversations
    that end there, ascending and joined by commas.

    Totals are added up in bands of `band` levels, or more for very long
    conversations: each node gives its values to the nodes above it in its own
    band, then the finished totals of a band's top nodes go to the band above,
    from the lowest band to the root.  A node so gives to few others, and a
    conversation of n turns takes about the root of n rounds.
    """
    plain = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *plain)
    silent = turns.limit(0) if conversations is None else conversations.where("conv_id IS NOT NULL")
    openings = stage(_openings(turns, silent), "openings")
    key = ["depth", "a", "b"]
    nodes = openings.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("size").alias("size"))
    nodes = stage(nodes, "nodes")
    named = stage(openings.join(nodes.select(*key, "node"), key).select("conv_id", "depth", "node", "last"), "named")

    # A node's line of nodes from the root is that of its least conversation.
    least = named.join(nodes.select(F.col("node").alias("conv_id")).distinct(), "conv_id")
    lines = least.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("line"))
    lines = stage(lines.select(F.col("conv_id").alias("node"), F.col("line.node").alias("line")), "lines")
    nodes = nodes.join(lines, "node").withColumn("parent", F.get("line", F.col("depth").cast("int") - 1)).drop("line", "a", "b")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stage(nodes, "tree")

    own = nodes.select("depth", "node", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    band = max(band, math.isqrt(deepest) + 1)
    own = stage(_add(own.union(_climb(own, lines, F.col("depth") - F.col("depth") % band))), "bands")
    total = below = None
    for top in range(deepest - deepest % band, -1, -band):
        level = own.where(F.col("depth").between(top, top + band - 1))
        if below is not None:
            finished = below.where(F.col("depth") == top + band)
            level = stage(_add(level.union(_climb(finished, lines, F.lit(top)))), "band")
        below, total = level, level if total is None else total.union(level)
    ended = named.where("last").select("depth", "node", "conv_id").repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id")
    ended = ended.mapInArrow(_ends, "depth long, node long, ends_sha256 string")
    found = nodes.join(total, ["depth", "node"]).join(ended, ["depth", "node"], "left")
    return found.select(
        F.col("node").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
