"""Exact duplicates against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspread.llm.staging import stage, staged_path

SPACES = r"[\x20\x09-\x0D]+"


def text_sha256(text: Column | str) -> Column:
    """SHA-256, in lower-case hex, of the text with each run of white space made one space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


class DigestIndex:
    """A table of the digests of all texts seen so far, with the id that each was first kept under.

    The table is bucketed and sorted by digest, so that a batch of new
    documents is the only side that moves when it is compared with the index.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int) -> None:
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], "text_sha256 string, keep_id long")
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        """Add digests that the index does not have; a bucket's new rows make one file."""
        (
            fresh.select("text_sha256", "keep_id")
            .repartition(self.buckets, "text_sha256")
            .write.bucketBy(self.buckets, "text_sha256")
            .sortBy("text_sha256")
            .mode("append")
            .option("path", self.path)
            .saveAsTable(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Compare a batch of documents with the index and with each other, and append what is new.

    Returns one row per input row: the id, `keep_id` (the document that stays
    for this text: the indexed one, else the least id of the batch),
    `group_size` (rows of the batch with this text), `kept` and `text_sha256`.

    A null text counts as empty.  Rows that repeat both id and text are one
    document, and share `kept`.  Null ids are passed over when the least is
    chosen; a text that only rows without an id have keeps them all, with a
    null `keep_id`.  Running a batch again gives the same rows and adds
    nothing to the index.  Other columns are ignored.
    """
    digests = docs.select(F.col(id_column).cast("long").alias("id"), text_sha256(F.col(text_column)).alias("text_sha256"))
    digests = stage(digests, "digests")
    groups = digests.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups.join(index.read().hint("merge"), "text_sha256", "left_anti"))
    groups = groups.drop("keep_id").join(index.read().hint("merge"), "text_sha256")
    # Written first, so that the last join shuffles both sides and a digest with many rows can be split.
    found = digests.join(stage(groups, "groups"), "text_sha256")
    return found.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def new_index(spark: SparkSession, name: str = "text_digests") -> DigestIndex:
    """An empty index in the shared folder, with as many buckets as the session has shuffle partitions."""
    path = staged_path(spark, name)
    table = f"{name}_{path.rsplit('/', 2)[-2].removeprefix('corpus-')}"
    return DigestIndex(spark, table, path, int(spark.conf.get("spark.sql.shuffle.partitions")))
