"""Batch jobs that write what they compute, and return the table as read back.

``root`` is the folder of the written tables, shared by all executors; by
default each run takes a new one below ``spark.checkpoint.dir``.  Running a
job again on the same ``root`` leaves its tables as they were.  Keyed
archives take later writes into their rows.  Spreads, backfills and
normalized feeds are recomputed whole, so they replace the old content: a
spread that became a tie, or a reject that can now be read, does not linger.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspread.operators import activity
from marketspread.operators.spreads import computed_spreads
from marketspread.plans import queries as q
from marketspread.schemas import AVERAGE_KEY, AVERAGES, NORMALIZED_TRADES, SPREAD_KEY, SPREADS, TOPIC_RECORDS, TRADES
from marketspread.session import checkpoint_root
from marketspread.sources import feeds, topics
from marketspread.sources.batch_tables import KeyedTable
from marketspread.sources.tables import read_table

TRADE_KEY = ["time", "base", "quote", "exchange"]
MESSAGE_KEY = ["msg_id", "item"]

QUARANTINE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])
RECORD_QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
PRICE_SUMMARIES = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("trades", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
])
RECOVERED_TRADES = T.StructType([*NORMALIZED_TRADES.fields, T.StructField("trade_id", T.LongType())])

TABLES = {
    "trades": (TRADES, TRADE_KEY),
    "averages": (AVERAGES, AVERAGE_KEY),
    "spreads": (SPREADS, SPREAD_KEY),
    "feed_trades": (NORMALIZED_TRADES, MESSAGE_KEY),
    "feed_quarantine": (QUARANTINE, MESSAGE_KEY),
    "record_quarantine": (RECORD_QUARANTINE, ["topic", "partition", "offset"]),
    "price_summaries": (PRICE_SUMMARIES, ["hour", "base", "quote", "exchange"]),
    "recovered_trades": (RECOVERED_TRADES, ["exchange", "symbol", "trade_id"]),
}


def new_root(spark: SparkSession) -> str:
    """A folder name for one run's tables, below the cluster's shared folder."""
    return f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"


def table(spark: SparkSession, root: str, name: str) -> KeyedTable:
    """One of ``TABLES`` below ``root``."""
    return KeyedTable(spark, f"{root}/{name}", *TABLES[name])


def _upserted(spark: SparkSession, root: str | None, name: str, rows: DataFrame) -> DataFrame:
    target = table(spark, root or new_root(spark), name)
    target.upsert(rows)
    return target.read()


def _replaced(spark: SparkSession, root: str | None, name: str, rows: DataFrame) -> DataFrame:
    target = table(spark, root or new_root(spark), name)
    target.replace(rows)
    return target.read()


def upsert_trades(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The keyed trade archive: one row per millisecond, market and venue, the last write winning."""
    return _upserted(spark, root, "trades", q.upsert_trades(spark, base_dir))


def upsert_averages(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The keyed averages table as the averages topic leaves it."""
    return _upserted(spark, root, "averages", q.upsert_averages(spark, base_dir))


def upsert_spreads(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The spreads table of all venue pairs: exactly the spreads of the stored averages."""
    return _replaced(spark, root, "spreads", q.nonzero_spreads(spark, base_dir))


def backfill_prices(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite averages and spreads from every captured trade, late ones included; returns the spreads."""
    root = root or new_root(spark)
    averages = _replaced(spark, root, "averages", q.minute_vwap(spark, base_dir))
    return _replaced(spark, root, "spreads", computed_spreads(averages))


def repair_late_windows(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the streamed averages, then upsert only the windows that late records touched."""
    root = root or new_root(spark)
    _upserted(spark, root, "averages", q.stream_vwap(spark, base_dir))
    return _upserted(spark, root, "averages", q.late_window_repairs(spark, base_dir))


def price_distribution(spark: SparkSession, base_dir: str, root: str | None = None, since: datetime | None = None,
                       until: datetime | None = None) -> DataFrame:
    """Write the hourly price summaries, and answer a range of whole hours from them; by default, all."""
    return activity.price_distribution(_replaced(spark, root, "price_summaries", q.price_summaries(spark, base_dir)), since, until)


def write_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode the feed capture once into a trades table and a quarantine with the raw payloads."""
    root = root or new_root(spark)
    decoded = q.decoded_feed(spark, base_dir).persist()
    try:
        return (_replaced(spark, root, "feed_trades", feeds.normalized_trades(decoded)),
                _replaced(spark, root, "feed_quarantine", feeds.feed_rejects(decoded)))
    finally:
        decoded.unpersist()


def normalize_feed_messages(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """One canonical trades table from the messages of all venues; unreadable ones go to the quarantine."""
    return write_feed(spark, base_dir, root)[0]


def feed_rejects(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The messages and trades that could not be normalized, with the reason."""
    return write_feed(spark, base_dir, root)[1].select("msg_id", "item", "exchange", "reason")


def topic_record_rejects(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine the undecodable records of both topics with their raw key and value."""
    rejects = topics.topic_record_rejects(
        read_table(spark, base_dir, "trade_records"), read_table(spark, base_dir, "average_records"))
    return _upserted(spark, root, "record_quarantine", rejects).select("topic", "partition", "offset", "reason")


def recover_missed_trades(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Add the trades that only a snapshot holds to the normalized trades; running it again adds none.

    Normalizing the feed anew replaces the trades table, so this job comes after it.
    """
    root = root or new_root(spark)
    found = _upserted(spark, root, "recovered_trades", q.recover_missed_trades(spark, base_dir))
    table(spark, root, "feed_trades").upsert(found)
    return found.select("exchange", "symbol", "trade_id", "msg_id", "item", "time", "base", "quote", "price", "quantity")


def _published(spark: SparkSession, root: str | None, name: str, records: DataFrame, time: str, order: list[str],
               identity: list[str]) -> DataFrame:
    """Publish the encoded records that the topic does not hold yet as its next batch, and return the whole topic.

    ``identity`` names the columns by which a record is known again; those that
    are not part of the topic's layout are stored beside it.
    """
    topic = topics.Topic("parquet", {"path": f"{root or new_root(spark)}/{name}"})
    extra = [records.schema[c] for c in identity if c not in TOPIC_RECORDS.names]
    schema = T.StructType([*TOPIC_RECORDS.fields, *extra])
    known = topic.written(spark, schema)
    last = known.agg(F.max("offset")).first()[0]
    batch = 0 if last is None else last // 2 ** 33 + 1
    if last is not None:
        known = known.select(*[F.col(c).cast(records.schema[c].dataType).alias(f"known_{c}") for c in identity])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in identity])
        records = records.join(known, same, "left_anti")
    records = topics.topic_records(records, name, time, order, batch, *[f.name for f in extra]).persist()
    if not records.isEmpty():
        topic.publish(records, batch)
    records.unpersist()
    return topic.written(spark, schema)


def publish_trade_records(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish every normalized trade as a record of the trade topic, in the order of the messages; again, it adds none."""
    trades = feeds.normalized_trades(q.decoded_feed(spark, base_dir), "received_at")
    records = topics.encode_trade_records(trades, "received_at", *MESSAGE_KEY)
    return _published(spark, root, "all", records, "received_at", MESSAGE_KEY, MESSAGE_KEY).select(
        *MESSAGE_KEY, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def encode_average_records(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish every minute average as a record of the averages topic; again, it adds only averages that changed."""
    records = topics.encode_average_records(q.minute_vwap(spark, base_dir), "start")
    published = _published(spark, root, "agg", records, "start", ["key"], ["key", "value"])
    latest = published.groupBy("key").agg(F.max_by(F.struct("value"), "offset").alias("latest"))
    return latest.select(F.col("key").cast("string").alias("key"), F.col("latest.value").cast("string").alias("value"))
