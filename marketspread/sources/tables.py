"""Readers for the raw captures, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketspread.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table (``trade_records``, ``feed_messages``, ...) from a folder of Parquet files."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(base_dir, name))
