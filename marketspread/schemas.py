"""Declared schemas of the raw inputs and the derived relations."""

from pyspark.sql import types as T

# Raw captures.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SYMBOL_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

RAW_TABLES = {
    "trade_records": TOPIC_RECORDS,
    "average_records": TOPIC_RECORDS,
    "feed_messages": FEED_MESSAGES,
    "symbol_files": SYMBOL_FILES,
    "watchlist": WATCHLIST,
}

# Derived relations.
TRADES = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])

AVERAGES = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

SPREADS = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("exchanges", T.StringType()),
    T.StructField("diff", T.DoubleType()),
])

NORMALIZED_TRADES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])

SILENCES = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("silent_since", T.TimestampType()),
    T.StructField("resumed_at", T.TimestampType()),
])

PRICE_ALERTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("other_exchange", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("average", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
])

AVERAGE_KEY = ["start", "base", "quote", "exchange"]
SPREAD_KEY = ["base", "quote", "start", "exchanges"]
MARKET_MINUTE = ["base", "quote", "start"]
# Write order of a topic record: broker append time, then partition, offset.
WRITE_ORDER = ["timestamp", "partition", "offset"]
