"""Tables written to the cluster's shared folder to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketspread.session import checkpoint_root


def staged_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared folder of `spark.checkpoint.dir`."""
    return f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder and return the table read back.

    Later steps restart from these files when an executor is lost.  They are
    read once or twice and then done with, so they are packed tightly.
    """
    spark = df.sparkSession
    path = staged_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def own_prefix(df: DataFrame) -> str:
    """Underscores that no column of `df` begins with, for the names of columns added on the way."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix
