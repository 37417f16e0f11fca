"""Keyed views of the topics: last write per key, overwritten and repeated records.

The write order of a record is its broker timestamp, then partition, then
offset.  "Last write wins" is a single aggregation with ``max_by`` over that
order, so it is combined map-side and a hot key never gathers its rows in
one task.  Repeated records are found by joining the first of each back, so
adaptive execution can split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspread.schemas import AVERAGE_KEY
from marketspread.sources.topics import DECODED_AVERAGES_CTE, DECODED_TRADES_CTE


def write_order(prefix: str = "") -> Column:
    """The record's position in write order, as one comparable struct."""
    return F.struct(
        F.col(f"{prefix}broker_time").alias("t"),
        F.col(f"{prefix}partition").alias("p"),
        F.col(f"{prefix}offset").alias("o"),
    )


def last_write(df: DataFrame, key: list[Column | str], values: list[str]) -> DataFrame:
    """One row per key holding ``values`` of the last-written record."""
    latest = F.max_by(F.struct(*values), write_order()).alias("v")
    out = df.groupBy(*key).agg(latest)
    return out.select(*[c for c in out.columns if c != "v"], *[F.col(f"v.{c}").alias(c) for c in values])


def trade_key(trades: DataFrame) -> DataFrame:
    """Trades with non-null key fields and ``key_time``, the time cut to the millisecond."""
    return trades.where(
        F.col("time").isNotNull() & F.col("base").isNotNull()
        & F.col("quote").isNotNull() & F.col("exchange").isNotNull()
    ).withColumn("key_time", F.date_trunc("millisecond", "time"))


def upsert_trades(decoded_trades: DataFrame) -> DataFrame:
    """The keyed trade archive: one row per (millisecond, base, quote, exchange).

    It keeps the price and quantity of the last-written record, so distinct
    fills within one millisecond collapse to one row (the averages still
    count every fill).
    """
    keyed = trade_key(decoded_trades)
    out = last_write(keyed, ["key_time", "base", "quote", "exchange"], ["price", "quantity"])
    return out.withColumnRenamed("key_time", "time")


def upsert_averages(decoded_averages: DataFrame) -> DataFrame:
    """The keyed averages table: the last-written price per (start, base, quote, exchange).

    Rows are clustered by market-minute, a subset of the key: the last-write
    aggregation is satisfied by it, and so is every later grouping by
    (base, quote, start), so pairing venues needs no second shuffle.  A
    market-minute holds at most one record per venue and its replays.
    """
    keyed = decoded_averages.where(
        F.col("start").isNotNull() & F.col("base").isNotNull()
        & F.col("quote").isNotNull() & F.col("exchange").isNotNull()
    )
    return last_write(keyed.repartition("base", "quote", "start"), AVERAGE_KEY, ["price"])


def overwritten_fills(decoded_trades: DataFrame) -> DataFrame:
    """Trade records that a later record with the same millisecond key overwrites.

    A group holds one venue's fills of one market within a millisecond.
    """
    key = Window.partitionBy("key_time", "base", "quote", "exchange")
    keyed = trade_key(decoded_trades).withColumn("kept", F.max(write_order()).over(key))
    return keyed.where(write_order() != F.col("kept")).select(
        "partition", "offset", "time", "base", "quote", "exchange", "price", "quantity",
        F.col("kept.p").alias("kept_partition"), F.col("kept.o").alias("kept_offset"),
    )


def retried_records(records: DataFrame) -> DataFrame:
    """Records whose key and value bytes repeat an earlier record's, with the first one.

    A null equals only a null.  Columns: partition, offset, first_partition,
    first_offset.
    """
    rec = records.select("key", "value", F.col("timestamp").alias("broker_time"), "partition", "offset")
    first = rec.groupBy("key", "value").agg(F.min(write_order()).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = first.where(F.col("n") >= 2).select(
        F.col("key").alias("k"), F.col("value").alias("v"), "first")
    cond = rec["key"].eqNullSafe(repeated["k"]) & rec["value"].eqNullSafe(repeated["v"])
    return (
        rec.join(repeated, cond)
        .where(write_order() != F.col("first"))
        .select("partition", "offset",
                F.col("first.p").alias("first_partition"), F.col("first.o").alias("first_offset"))
    )


def average_conflicts(decoded_averages: DataFrame) -> DataFrame:
    """Keys with two or more average records: copies, distinct prices, the last price.

    Null counts as one price value and NaN as one.
    """
    keyed = decoded_averages.where(
        F.col("start").isNotNull() & F.col("base").isNotNull()
        & F.col("quote").isNotNull() & F.col("exchange").isNotNull()
    )
    return (
        keyed.groupBy(*AVERAGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct("price") + F.max(F.when(F.col("price").isNull(), 1).otherwise(0))).alias("distinct_prices"),
            F.max_by("price", write_order()).alias("last_price"),
        )
        .where(F.col("copies") >= 2)
        .select(*AVERAGE_KEY, F.col("copies").cast("bigint"), F.col("distinct_prices").cast("bigint"), "last_price")
    )


# --- DuckDB formulations --------------------------------------------------------

STORED_AVERAGES_CTE = f"""{DECODED_AVERAGES_CTE},
stored_averages AS (
  SELECT start, base, quote, exchange, price FROM (
    SELECT *, row_number() OVER (PARTITION BY start, base, quote, exchange
                                 ORDER BY broker_time DESC, partition DESC, "offset" DESC) AS rn
    FROM decoded_averages
    WHERE start IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL)
  WHERE rn = 1)"""

UPSERT_AVERAGES_SQL = f"WITH {STORED_AVERAGES_CTE}\nSELECT * FROM stored_averages"

_KEYED_TRADES = f"""{DECODED_TRADES_CTE},
keyed AS (
  SELECT *, make_timestamp(epoch_us(time) - (epoch_us(time) % 1000)) AS key_time,
         row_number() OVER (PARTITION BY make_timestamp(epoch_us(time) - (epoch_us(time) % 1000)), base, quote, exchange
                            ORDER BY broker_time DESC, partition DESC, "offset" DESC) AS rn,
         first_value(partition) OVER w AS kept_partition, first_value("offset") OVER w AS kept_offset
  FROM decoded_trades
  WHERE time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL
  WINDOW w AS (PARTITION BY make_timestamp(epoch_us(time) - (epoch_us(time) % 1000)), base, quote, exchange
               ORDER BY broker_time DESC, partition DESC, "offset" DESC))"""

UPSERT_TRADES_SQL = f"""WITH {_KEYED_TRADES}
SELECT key_time AS time, base, quote, exchange, price, quantity FROM keyed WHERE rn = 1"""

OVERWRITTEN_FILLS_SQL = f"""WITH {_KEYED_TRADES}
SELECT partition, "offset", time, base, quote, exchange, price, quantity, kept_partition, kept_offset
FROM keyed WHERE rn > 1"""

RETRIED_TRADE_RECORDS_SQL = """SELECT partition, "offset", first_partition, first_offset FROM (
  SELECT partition, "offset",
         row_number() OVER w AS rn,
         first_value(partition) OVER w AS first_partition, first_value("offset") OVER w AS first_offset
  FROM trade_records
  WINDOW w AS (PARTITION BY key, value ORDER BY timestamp, partition, "offset"))
WHERE rn > 1"""

AVERAGE_CONFLICTS_SQL = f"""WITH {DECODED_AVERAGES_CTE},
ranked AS (
  SELECT *, count(*) OVER k AS copies,
         first_value(price) OVER (k ORDER BY broker_time DESC, partition DESC, "offset" DESC) AS last_price
  FROM decoded_averages
  WHERE start IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL
  WINDOW k AS (PARTITION BY start, base, quote, exchange))
SELECT start, base, quote, exchange, any_value(copies) AS copies,
       count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS distinct_prices,
       any_value(last_price) AS last_price
FROM ranked WHERE copies >= 2
GROUP BY start, base, quote, exchange"""
