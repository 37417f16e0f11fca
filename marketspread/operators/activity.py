"""How trading goes on within a market: bursts, who moves first, and how prices are distributed.

A market may hold a large part of all trades.  Each operator first sums or
splits them by stretches of time, so that only one row per stretch of a market
meets in one task, not all its trades.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspread.functions.timeutil import MICROS_PER_SECOND, window_start
from marketspread.operators.prices import PRICED_TRADES_CTE, TRADE_ORDER

MARKET = ["base", "quote"]
LISTING = ["base", "quote", "exchange"]
# Size of a price sketch; its usual rank error is well below a thousandth.
SKETCH_K = 4096


def trading_bursts(trades: DataFrame, gap_seconds: float = 10, min_trades: int = 10) -> DataFrame:
    """Runs of at least ``min_trades`` trades of a market at a venue, each less than ``gap_seconds`` after the one before.

    ``change`` is the last price over the first, minus 1; null when the first
    is 0 or either is infinite.  Trades in one stretch as long as the gap are
    always in one run, so runs are put together from such stretches.
    """
    width, order = int(gap_seconds * MICROS_PER_SECOND), F.struct(*TRADE_ORDER)
    parts = trades.groupBy(*LISTING, F.floor(F.unix_micros("time") / width).alias("part")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("trades"), F.sum("quantity").alias("quantity"),
        F.min_by("price", order).alias("opening"), F.max_by("price", order).alias("closing"))
    in_order = Window.partitionBy(*LISTING).orderBy("part")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    runs = parts.withColumn("begins", (F.coalesce(pause, F.lit(width)) >= width).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(in_order)).groupBy(*LISTING, "run").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("trades").alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.min_by("opening", "part").alias("opening"), F.max_by("closing", "part").alias("closing"))
    finite = (F.abs("opening") < float("inf")) & (F.abs("closing") < float("inf"))
    change = F.when(finite, F.try_divide("closing", "opening") - 1)
    return runs.where(F.col("trades") >= min_trades).select(
        *LISTING, "burst_start", "burst_end", "trades", "quantity", change.alias("change"))


def price_leads(trades: DataFrame, horizon_seconds: float = 60, part_seconds: int = 300) -> DataFrame:
    """How often a venue's price moves are followed by another venue of the same market.

    A move is a price that differs from the venue's previous one.  For each
    other venue it is compared with that venue's latest price so far and with
    its first later one, at most ``horizon_seconds`` later.  Of trades at the
    same time only the last counts.

    Markets are split into parts of ``part_seconds``.  What a venue traded last
    before a part and first after it comes from one row per venue and part, so
    nothing is lost at the edges.
    """
    micros, order = F.unix_micros("time"), F.struct(*TRADE_ORDER)
    prices = trades.where(F.abs("price") < float("inf")).groupBy(*LISTING, "time").agg(F.max_by("price", order).alias("price"))
    prices = prices.select(*LISTING, F.floor(micros / (part_seconds * MICROS_PER_SECOND)).alias("part"), F.struct(micros.alias("at"), "price").alias("told"))

    ends = prices.groupBy(*LISTING, "part").agg(F.min("told").alias("first"), F.max("told").alias("last"))
    parts = ends.select(*MARKET, "part").distinct().join(ends.select(*LISTING).distinct(), MARKET).join(ends, [*LISTING, "part"], "left")
    ahead = Window.partitionBy(*LISTING).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy(*LISTING).orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*LISTING, "part", F.last("last", ignorenulls=True).over(ahead).alias("earlier"),
                         F.last("first", ignorenulls=True).over(behind).alias("later"))

    previous = F.lag("told").over(Window.partitionBy(*LISTING, "part").orderBy("told.at"))
    moves = prices.withColumn("previous", previous).join(parts.drop("later"), [*LISTING, "part"])
    moves = moves.withColumn("move", F.signum(F.col("told.price") - F.coalesce("previous", "earlier")["price"])).where("move <> 0")
    moves = moves.select(*MARKET, "part", F.col("exchange").alias("leader"), F.col("told.at").alias("at"), "move")

    followers = parts.withColumnRenamed("exchange", "follower")
    asked = moves.join(followers, [*MARKET, "part"]).where("leader <> follower").select(
        *MARKET, "part", "follower", "at", F.lit(None).cast("struct<at:bigint,price:double>").alias("told"), "leader", "move", "earlier", "later")
    nothing = F.lit(None)
    known = prices.select(*MARKET, "part", F.col("exchange").alias("follower"), F.col("told.at").alias("at"), "told",
                          *[nothing.cast(asked.schema[c].dataType).alias(c) for c in ("leader", "move", "earlier", "later")])
    line = Window.partitionBy(*MARKET, "part", "follower")
    so_far = line.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    # Backwards in time, the last price before a row's own time is the first one after it.
    after = line.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = known.union(asked).select(
        *MARKET, "leader", "follower", "move", "at", F.coalesce(F.last("told", ignorenulls=True).over(so_far), "earlier").alias("before"),
        F.coalesce(F.last("told", ignorenulls=True).over(after), "later").alias("after"))
    found = found.where(F.col("leader").isNotNull() & F.col("before").isNotNull()
                        & (F.col("after.at") - F.col("at") <= int(horizon_seconds * MICROS_PER_SECOND)))
    reply = F.signum(F.col("after.price") - F.col("before.price")) * F.col("move")
    counts = found.groupBy(*MARKET, "leader", "follower").agg(
        F.count("*").alias("moves"), F.count_if(reply > 0).alias("followed"), F.count_if(reply < 0).alias("opposed"))
    return counts.withColumn("follow_share", F.col("followed") / F.col("moves"))


def price_summaries(trades: DataFrame) -> DataFrame:
    """One small summary per hour, market and venue: the number of trades and a sketch of their prices."""
    return trades.groupBy(window_start(F.col("time"), 3600).alias("hour"), *LISTING).agg(
        F.count("*").alias("trades"), F.kll_sketch_agg_double("price", SKETCH_K).alias("sketch"))


def price_distribution(summaries: DataFrame, since: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """Price quantiles of any range of whole hours, from the stored summaries alone.

    The sketches are merged.  Each quantile is a price that was paid, and its
    rank is within 2 % of the trades of the one asked for.
    """
    if since is not None:
        summaries = summaries.where(F.col("hour") >= F.lit(since))
    if until is not None:
        summaries = summaries.where(F.col("hour") < F.lit(until))
    merged = summaries.groupBy(*LISTING).agg(F.sum("trades").alias("trades"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q).cast("double"))
    return merged.select(*LISTING, "trades", quantile(0.05).alias("p05"), quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))


# --- DuckDB formulations --------------------------------------------------------

_ORDER = 'time, broker_time, partition, "offset"'

TRADING_BURSTS_SQL = f"""WITH {PRICED_TRADES_CTE},
marked AS (SELECT *, coalesce(epoch_us(time) - epoch_us(lag(time) OVER market) >= 10000000, true) AS begins FROM priced
           WINDOW market AS (PARTITION BY base, quote, exchange ORDER BY {_ORDER})),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY base, quote, exchange ORDER BY {_ORDER}) AS run FROM marked),
bursts AS (SELECT base, quote, exchange, run, min(time) AS burst_start, max(time) AS burst_end, count(*) AS trades,
                  coalesce(sum(quantity), 0) AS quantity, first(price ORDER BY {_ORDER}) AS a, last(price ORDER BY {_ORDER}) AS b
           FROM runs GROUP BY ALL HAVING count(*) >= 10)
SELECT base, quote, exchange, burst_start, burst_end, trades, quantity,
       CASE WHEN a <> 0 AND NOT isinf(a) AND NOT isinf(b) THEN b / a - 1 END AS change
FROM bursts"""

PRICE_LEADS_SQL = f"""WITH {PRICED_TRADES_CTE},
prices AS (SELECT base, quote, exchange, time, last(price ORDER BY {_ORDER}) AS price FROM priced WHERE NOT isinf(price) GROUP BY ALL),
moves AS (SELECT *, sign(price - lag(price) OVER (PARTITION BY base, quote, exchange ORDER BY time)) AS move FROM prices),
asked AS (SELECT m.base, m.quote, m.exchange AS leader, v.exchange AS follower, m.time, m.move
          FROM moves m JOIN (SELECT DISTINCT base, quote, exchange FROM prices) v USING (base, quote)
          WHERE v.exchange <> m.exchange AND m.move <> 0),
known AS (SELECT a.*, p.price AS before FROM asked a ASOF JOIN prices p
          ON p.base = a.base AND p.quote = a.quote AND p.exchange = a.follower AND a.time >= p.time),
found AS (SELECT k.*, sign(p.price - k.before) * k.move AS reply FROM known k ASOF JOIN prices p
          ON p.base = k.base AND p.quote = k.quote AND p.exchange = k.follower AND k.time < p.time
          WHERE epoch_us(p.time) - epoch_us(k.time) <= 60000000)
SELECT base, quote, leader, follower, count(*) AS moves, count(*) FILTER (reply > 0) AS followed,
       count(*) FILTER (reply < 0) AS opposed, count(*) FILTER (reply > 0) / count(*) AS follow_share
FROM found GROUP BY ALL"""
