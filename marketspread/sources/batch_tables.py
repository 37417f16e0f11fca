"""Keyed tables stored as numbered batches of Parquet files.

A write adds files and never changes or removes any.  Per key, readers take
the row of the greatest batch, so a later write replaces a row, and a
micro-batch that Spark replays after a crash adds the same rows under the
same number and changes nothing.
"""

from __future__ import annotations

import time
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_written(spark: SparkSession, path: str, schema: T.StructType, format_: str = "parquet", **options) -> DataFrame:
    """The files below ``path``, or no rows before the first write."""
    try:
        return spark.read.schema(schema).format(format_).options(**options).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class KeyedTable:
    """A table below ``root`` with one row per ``key``: the one written last."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key

    def write(self, df: DataFrame, batch: int | None = None) -> int:
        """Upsert ``df``, which holds one row per key, or copies of it; returns the batch number.

        A stream passes the number of its micro-batch and may repeat it.
        Other writers get the clock in microseconds; should two of them meet
        in one number, the second fails.
        """
        mode = "errorifexists" if batch is None else "append"
        batch = time.time_ns() // 1000 if batch is None else batch
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        df.select(*columns).write.mode(mode).parquet(f"{self.root}/rows/batch={batch}")
        return batch

    def upsert(self, df: DataFrame) -> None:
        """Write the rows of ``df`` that the table does not hold as they are; none, if a job is only run again."""
        stored = self.read().select(*[F.col(c).alias(f"stored_{c}") for c in self.schema.names])
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in self.schema.names])
        changed = df.select(*columns).join(stored, same, "left_anti").persist()
        if not changed.isEmpty():
            self.write(changed)
        changed.unpersist()

    def replace(self, df: DataFrame) -> None:
        """Make ``df`` the whole content: readers skip all batches before it."""
        since = self.spark.createDataFrame([(self.write(df),)], "since long")
        since.write.mode("append").parquet(f"{self.root}/replaced")

    def rows(self) -> DataFrame:
        """Every row written since the last replacement, with its ``batch``."""
        replaced = read_if_written(self.spark, f"{self.root}/replaced", T.StructType().add("since", "long"))
        since = replaced.agg(F.max("since")).first()[0]
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        rows = read_if_written(self.spark, f"{self.root}/rows", schema)
        return rows if since is None else rows.where(F.col("batch") >= since)

    def batch(self, number: int) -> DataFrame:
        """The rows of one batch, read from its own folder alone."""
        return read_if_written(self.spark, f"{self.root}/rows/batch={number}", self.schema).dropDuplicates(self.key)

    def read(self) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.key]
        latest = self.rows().groupBy(*self.key).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
        return latest.select(*self.key, "latest.*").select(*self.schema.names)
