"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspread.llm.staging import stage

STARS = "node long, root long"


def _join_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's edges: every vertex but the least of its set, with that least."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    stars = [(x, find(x)) for x in parent if find(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x for x, _ in stars], pa.int64()), pa.array([r for _, r in stars], pa.int64())], ["node", "root"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every vertex but the least of its component; root is that least.

    `edges` has two long columns.  Each pass deals every edge to both its
    ends, joins the sets within a partition, and writes the stars; it ends
    when no vertex has two roots and no root has another.  No partition needs
    a whole component, and nothing goes through the driver.
    """
    a, b = edges.columns
    stars = edges.select(F.col(a).alias("node"), F.col(b).alias("root")).where("node <> root")
    while True:
        ends = stars.union(stars.select("root", "node"))
        stars = stage(ends.repartition("node").mapInArrow(_join_sets, STARS).distinct(), "stars")
        roots = stars.union(stars.select("root", "root")).groupBy("node").agg(F.min("root").alias("a"), F.max("root").alias("b"))
        if roots.where("a <> b").isEmpty():
            return stars
