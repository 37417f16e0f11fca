"""Volume-weighted average prices and the volume behind them.

``price = sum(price * quantity) / sum(quantity)`` per epoch-aligned window,
market and venue.  Each sum skips the rows where its own term is null, so a
trade with a null price still adds its quantity to the divisor; a divisor of
0 or null gives a null price, and a NaN term makes it NaN.  The sums are
combined map-side, so a market holding a large share of the trades costs no
more than its number of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspread.functions.parsing import is_finite
from marketspread.functions.timeutil import window_start
from marketspread.sources.topics import DECODED_TRADES_CTE, decode_trade_records

TRADE_GROUP = ["start", "base", "quote", "exchange"]


def usable_prices(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows with a complete key and a finite price above 0."""
    return rows.dropna(subset=key).where(is_finite(F.col("price")) & (F.col("price") > 0))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades whose time, base, quote and exchange are all known."""
    return trades.where(
        F.col("time").isNotNull() & F.col("base").isNotNull()
        & F.col("quote").isNotNull() & F.col("exchange").isNotNull()
    )


def window_sums(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Per window, market and venue: notional, volume and the trade count.

    One aggregation, combined map-side.  The last bits of its sums depend on
    the order in which partial sums meet, so spreads between the resulting
    averages treat prices within ``COMPUTED_TIE`` as equal.
    """
    return (
        valid_trades(trades)
        .withColumn("start", window_start(F.col("time"), seconds))
        .groupBy(*TRADE_GROUP)
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("notional"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def vwap_price(notional: F.Column, volume: F.Column) -> F.Column:
    return F.try_divide(notional, volume)


def vwap(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """start, base, quote, exchange, price: the volume-weighted average per window."""
    sums = window_sums(trades, seconds)
    return sums.select(*TRADE_GROUP, vwap_price(F.col("notional"), F.col("volume")).alias("price"))


def minute_volume(trades: DataFrame) -> DataFrame:
    """Trade count, traded quantity and notional per minute, market and venue."""
    sums = window_sums(trades, 60)
    return sums.select(*TRADE_GROUP, F.col("trades").cast("bigint"), "volume", "notional")


# The order in which trades happened, and were written.
TRADE_ORDER = ["time", "broker_time", "partition", "offset"]


def priced_trades(records: DataFrame) -> DataFrame:
    """Decoded trades with a price, each once: a record that repeats an earlier one byte for byte has its place.

    Otherwise a producer's retry could become the last trade of a window.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    once = records.groupBy("key", "value").agg(first).select("key", "value", "first.*")
    return valid_trades(decode_trade_records(once)).where(F.col("price").isNotNull() & ~F.isnan("price"))


def price_candles(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Opening, highest, lowest and closing trade price per window, market and venue."""
    trades, order = priced_trades(records), F.struct(*TRADE_ORDER)
    return trades.withColumn("start", window_start(F.col("time"), seconds)).groupBy(*TRADE_GROUP).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"))


def consensus_deviation(trades: DataFrame) -> DataFrame:
    """Each venue's minute average against the all-venue average of the same market-minute.

    The consensus sums every venue's notional and volume, which equals the
    volume-weighted average over all the market's trades of that minute.
    Only market-minutes traded on two or more venues are kept.
    """
    sums = window_sums(trades, 60)
    market = Window.partitionBy("start", "base", "quote")
    consensus = vwap_price(F.sum("notional").over(market), F.sum("volume").over(market))
    venue_price = vwap_price(F.col("notional"), F.col("volume"))
    return (
        sums.select(
            *TRADE_GROUP,
            venue_price.alias("venue_price"),
            consensus.alias("consensus"),
            F.count(F.lit(1)).over(market).alias("n_venues"),
        )
        .where(F.col("n_venues") >= 2)
        .select(
            *TRADE_GROUP, "venue_price", "consensus",
            F.try_divide(F.col("venue_price") - F.col("consensus"), F.col("consensus")).alias("deviation"),
        )
    )


def usd_price_comparison(trades: DataFrame) -> DataFrame:
    """Minute averages of all venues in US dollars, and how far each is above the cheapest.

    A currency's rate is the average over all venues' trades of its market
    against USD; a minute without one keeps the latest earlier rate.  Prices
    and rates that are not finite and above 0 are left out.  The rates are
    carried on over one row per currency and minute, not over the trades.
    """
    def usable(price: F.Column) -> F.Column:
        return (price > 0) & (price < float("inf"))

    sums = window_sums(trades)
    rates = sums.where((F.col("quote") == "USD") & (F.col("base") != "USD")).groupBy("start", F.col("base").alias("quote")).agg(
        vwap_price(F.sum("notional"), F.sum("volume")).alias("rate")).where(usable(F.col("rate")))
    priced = sums.select(*TRADE_GROUP, vwap_price(F.col("notional"), F.col("volume")).alias("price")).where(usable(F.col("price")))
    so_far = Window.partitionBy("quote").orderBy("start")
    known = F.when(F.col("rate").isNotNull(), F.struct("rate", F.col("start").alias("rate_start")))
    carried = (
        priced.select("start", "quote").distinct().join(rates, ["start", "quote"], "full")
        .select("start", "quote", F.last(known, ignorenulls=True).over(so_far).alias("known"))
    )
    is_usd = F.col("quote") == "USD"
    in_usd = priced.join(carried, ["start", "quote"]).where(is_usd | F.col("known").isNotNull()).select(
        *TRADE_GROUP,
        F.when(is_usd, F.col("price")).otherwise(F.col("price") * F.col("known.rate")).alias("usd_price"),
        F.when(is_usd, F.col("start")).otherwise(F.col("known.rate_start")).alias("rate_start"),
    )
    cheapest = F.min("usd_price").over(Window.partitionBy("start", "base"))
    return in_usd.withColumn("over_cheapest", F.try_divide("usd_price", cheapest))


# --- DuckDB formulations --------------------------------------------------------

def _vwap_sql(seconds: int) -> str:
    from marketspread.functions.sqltext import bucket
    return f"""WITH {DECODED_TRADES_CTE}
SELECT {bucket('time', seconds)} AS start, base, quote, exchange,
       CASE WHEN sum(quantity) IS NULL OR sum(quantity) = 0 THEN NULL
            ELSE sum(price * quantity) / sum(quantity) END AS price
FROM decoded_trades
WHERE time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL
GROUP BY ALL"""


MINUTE_VWAP_SQL = _vwap_sql(60)
HOURLY_VWAP_SQL = _vwap_sql(3600)

MINUTE_VOLUME_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS start, base, quote, exchange,
       count(*) AS trades, sum(quantity) AS volume, sum(price * quantity) AS notional
FROM decoded_trades
WHERE time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL
GROUP BY ALL"""

PRICED_TRADES_CTE = f"""{DECODED_TRADES_CTE},
once AS (SELECT partition, "offset" FROM trade_records
         QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY timestamp, partition, "offset") = 1),
priced AS (SELECT * FROM decoded_trades SEMI JOIN once USING (partition, "offset")
           WHERE time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL
             AND price IS NOT NULL AND NOT isnan(price))"""

PRICE_CANDLES_SQL = f"""WITH {PRICED_TRADES_CTE},
t AS (SELECT *, make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS start FROM priced)
SELECT start, base, quote, exchange, first(price ORDER BY time, broker_time, partition, "offset") AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY time, broker_time, partition, "offset") AS close
FROM t GROUP BY ALL"""

CONSENSUS_DEVIATION_SQL = f"""WITH {DECODED_TRADES_CTE},
t AS (SELECT *, make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS start FROM decoded_trades
      WHERE time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL),
venue AS (SELECT start, base, quote, exchange,
                 CASE WHEN sum(quantity) IS NULL OR sum(quantity) = 0 THEN NULL
                      ELSE sum(price * quantity) / sum(quantity) END AS venue_price
          FROM t GROUP BY ALL),
market AS (SELECT start, base, quote, count(DISTINCT exchange) AS n,
                  CASE WHEN sum(quantity) IS NULL OR sum(quantity) = 0 THEN NULL
                       ELSE sum(price * quantity) / sum(quantity) END AS consensus
           FROM t GROUP BY ALL)
SELECT v.start, v.base, v.quote, v.exchange, v.venue_price, m.consensus,
       CASE WHEN m.consensus = 0 THEN NULL ELSE (v.venue_price - m.consensus) / m.consensus END AS deviation
FROM venue v JOIN market m USING (start, base, quote)
WHERE m.n >= 2"""

USD_PRICE_COMPARISON_SQL = f"""WITH sums AS ({MINUTE_VOLUME_SQL}),
rates AS (SELECT start AS rate_start, base AS quote, sum(notional) / sum(volume) AS rate FROM sums
          WHERE quote = 'USD' AND base <> 'USD' GROUP BY ALL
          HAVING sum(volume) <> 0 AND isfinite(sum(notional) / sum(volume)) AND sum(notional) / sum(volume) > 0),
priced AS (SELECT start, base, quote, exchange, notional / volume AS price FROM sums
           WHERE volume <> 0 AND isfinite(notional / volume) AND notional / volume > 0),
in_usd AS (
  SELECT start, base, quote, exchange, price AS usd_price, start AS rate_start FROM priced WHERE quote = 'USD'
  UNION ALL
  SELECT p.start, p.base, p.quote, p.exchange, p.price * r.rate, r.rate_start
  FROM priced p ASOF JOIN rates r ON p.quote = r.quote AND p.start >= r.rate_start)
SELECT *, usd_price / min(usd_price) OVER (PARTITION BY start, base) AS over_cheapest FROM in_usd"""
