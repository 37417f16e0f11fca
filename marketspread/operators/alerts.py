"""Trades whose price is far from what the same market last cost elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspread.functions.timeutil import minute_start, plus_seconds
from marketspread.operators.prices import usable_prices
from marketspread.schemas import AVERAGE_KEY, PRICE_ALERTS
from marketspread.sources.topics import DECODED_AVERAGES_CTE, DECODED_TRADES_CTE

# An hour of delay, and the two minutes by which whole minutes can widen it.
LATENESS = "62 minutes"


def price_alerts(trades: DataFrame, averages: DataFrame, limit: float = 0.01) -> DataFrame:
    """Trades at least ``limit`` away from another venue's average of the minute before, one row per such venue.

    Both sides may be streams or tables; ``averages`` holds each average once.
    Rows meet by market and minute, so a busy market spreads over its minutes.
    """
    before = plus_seconds(minute_start(F.col("time")), -60)
    trades = usable_prices(trades, ["time", *AVERAGE_KEY[1:]]).withColumn("start", before).withWatermark("start", LATENESS)
    averages = usable_prices(averages, AVERAGE_KEY).select(
        "start", "base", "quote", F.col("exchange").alias("other_exchange"), F.col("price").alias("average"))
    met = trades.join(averages.withWatermark("start", LATENESS), ["start", "base", "quote"])
    deviation = F.col("price") / F.col("average") - 1
    return met.where(F.col("exchange") != F.col("other_exchange")).withColumn("deviation", deviation).where(
        F.abs("deviation") >= limit).select(*PRICE_ALERTS.names)


# --- DuckDB formulation ----------------------------------------------------------

PRICE_ALERTS_SQL = f"""WITH {DECODED_TRADES_CTE}, {DECODED_AVERAGES_CTE},
averages AS (SELECT start, base, quote, exchange, first(price ORDER BY broker_time, partition, "offset") AS average
             FROM decoded_averages WHERE isfinite(price) AND price > 0 AND start IS NOT NULL AND base IS NOT NULL
               AND quote IS NOT NULL AND exchange IS NOT NULL
             GROUP BY ALL)
SELECT t.partition, t."offset", t.time, t.base, t.quote, t.exchange, a.exchange AS other_exchange, t.price, a.average,
       t.price / a.average - 1 AS deviation
FROM decoded_trades t JOIN averages a
  ON a.base = t.base AND a.quote = t.quote AND a.exchange <> t.exchange
 AND a.start = date_trunc('minute', t.time) - INTERVAL 1 MINUTE
WHERE isfinite(t.price) AND t.price > 0 AND abs(t.price / a.average - 1) >= 0.01"""
