"""Spreads between venues: pairs, ties, coverage, best rates and runs.

Everything here starts from the keyed averages (one price per venue, market
and minute) and groups once per market-minute; see
:mod:`marketspread.operators.pairs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspread.functions.parsing import is_finite
from marketspread.functions.timeutil import utc_wall_clock
from marketspread.operators.pairs import (
    COMPUTED_TIE,
    market_minutes,
    spreads_from_pairs,
    tied,
    usable_prices,
    venue_pairs,
)
from marketspread.operators.keyed import STORED_AVERAGES_CTE
from marketspread.schemas import MARKET_MINUTE


def pairwise_spreads(averages: DataFrame, venues: list[str] | None = None) -> DataFrame:
    """diff = price(y) - price(x) for every venue pair x < y of a market-minute, ties kept."""
    return spreads_from_pairs(venue_pairs(market_minutes(averages, venues)), keep_ties=True)


def nonzero_spreads(averages: DataFrame, venues: list[str] | None = None, tolerance: float = 0.0) -> DataFrame:
    """The stored spreads: pairwise spreads whose two prices differ in magnitude."""
    return spreads_from_pairs(venue_pairs(market_minutes(averages, venues)), tolerance=tolerance)


def computed_spreads(averages: DataFrame) -> DataFrame:
    """Spreads between averages summed from trades: the order of a sum decides no tie."""
    return nonzero_spreads(averages, tolerance=COMPUTED_TIE)


def venue_pair_correlation(averages: DataFrame) -> DataFrame:
    """Per UTC day, market and venue pair, how closely the venues' price changes move together.

    A change compares a price with the pair's previous common minute, so a
    lasting proportional gap between two venues does not lower their
    correlation.  It is null with fewer than two changes, or when one venue's
    changes are all the same.  A day bounds the rows of each ordered group.
    """
    pairs = venue_pairs(market_minutes(averages.where(is_finite(F.col("price")) & (F.col("price") > 0))))
    pairs = pairs.select("*", F.to_date(utc_wall_clock(F.col("start"))).alias("day"),
                         F.concat_ws(" ", "x", "y").alias("exchanges"))
    group = ["day", "base", "quote", "exchanges"]
    in_order = Window.partitionBy(*group).orderBy("start")
    changes = pairs.select(*group, *[(F.col(p) / F.lag(p).over(in_order) - 1).alias(p) for p in ("px", "py")])
    varies = F.lit(True)
    for p in ("px", "py"):
        varies = varies & (F.max(p) - F.min(p) > 1e-12)
    return changes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.when((F.count("px") >= 2) & varies, F.corr("px", "py")).alias("correlation"))


def venue_coverage(averages: DataFrame) -> DataFrame:
    """Venues with a usable average per market-minute, and how many pairs tie."""
    minutes = market_minutes(averages)
    quotes = F.col("quotes")
    n = F.size(quotes)
    ties = F.aggregate(
        F.transform(
            quotes,
            lambda a, i: F.size(F.filter(F.slice(quotes, i + 2, n),
                                         lambda b: tied(a.getField("price"), b.getField("price")))),
        ),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return minutes.select(
        *MARKET_MINUTE,
        F.transform(quotes, lambda q: q.getField("exchange")).alias("venues"),
        n.cast("int").alias("n_venues"),
        ties.cast("int").alias("tied_pairs"),
    )


def best_rate_per_minute(averages: DataFrame) -> DataFrame:
    """Cheapest and dearest venue per market-minute with two or more venues.

    Equal prices go to the smallest venue id; range_ratio is
    (high - low) / low, null when low is 0.
    """
    usable = usable_prices(averages)
    out = usable.groupBy(*MARKET_MINUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("exchange", F.struct(F.col("price"), F.col("exchange"))).alias("low_exchange"),
        F.min("price").alias("low_price"),
        F.min_by("exchange", F.struct((-F.col("price")).alias("neg"), F.col("exchange"))).alias("high_exchange"),
        F.max("price").alias("high_price"),
    )
    return out.where(F.col("n") >= 2).select(
        *MARKET_MINUTE, "low_exchange", "low_price", "high_exchange", "high_price",
        F.try_divide(F.col("high_price") - F.col("low_price"), F.col("low_price")).alias("range_ratio"),
    )


def cheapest_venue_share(averages: DataFrame) -> DataFrame:
    """How often each venue had a market's lowest and highest minute price.

    Only market-minutes with two or more venues count; tied venues all count.
    """
    usable = usable_prices(averages)
    market = Window.partitionBy(*MARKET_MINUTE)
    flagged = usable.select(
        "base", "quote", "exchange", "price",
        F.count(F.lit(1)).over(market).alias("n"),
        F.min("price").over(market).alias("low"),
        F.max("price").over(market).alias("high"),
    ).where(F.col("n") >= 2)
    out = flagged.groupBy("base", "quote", "exchange").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count(F.when(F.col("price") == F.col("low"), 1)).alias("cheapest"),
        F.count(F.when(F.col("price") == F.col("high"), 1)).alias("dearest"),
    )
    return out.select(
        "base", "quote", "exchange",
        F.col("minutes").cast("bigint"), F.col("cheapest").cast("bigint"), F.col("dearest").cast("bigint"),
        (F.col("cheapest") / F.col("minutes")).alias("cheapest_share"),
        (F.col("dearest") / F.col("minutes")).alias("dearest_share"),
    )


def spread_runs(spreads: DataFrame) -> DataFrame:
    """Runs of consecutive minutes in which a venue pair's spread keeps its sign.

    Within one series and sign, a run begins wherever the start before it is
    not exactly one minute earlier; counting these places numbers the runs.
    """
    sign = F.when(F.col("diff") > 0, 1).when(F.col("diff") < 0, -1)
    series = ["base", "quote", "exchanges"]
    signed = spreads.select(*series, "start", sign.alias("sign")).where(F.col("sign").isNotNull())
    w = Window.partitionBy(*series, "sign").orderBy("start")
    step = F.unix_micros("start") - F.lag(F.unix_micros("start")).over(w)
    begins = signed.withColumn("begins", F.when(step == 60_000_000, 0).otherwise(1))
    islands = begins.withColumn("island", F.sum("begins").over(w))
    return (
        islands.groupBy(*series, "sign", "island")
        .agg(F.min("start").alias("run_start"), F.max("start").alias("run_end"), F.count(F.lit(1)).alias("minutes"))
        .select(*series, "run_start", "run_end", F.col("minutes").cast("int"), F.col("sign").cast("int"))
    )


# --- DuckDB formulations: a self-join, where the jobs group once ----------------

_USABLE = f"""{STORED_AVERAGES_CTE},
usable AS (SELECT * FROM stored_averages WHERE price IS NOT NULL AND NOT isnan(price))"""

PAIRS_CTE = f"""{_USABLE},
pairs AS (
  SELECT x.base, x.quote, x.start, x.exchange AS ex_x, y.exchange AS ex_y, x.price AS px, y.price AS py
  FROM usable x JOIN usable y
    ON x.base = y.base AND x.quote = y.quote AND x.start = y.start AND x.exchange < y.exchange)"""

PAIRWISE_SPREADS_SQL = f"""WITH {PAIRS_CTE}
SELECT base, quote, start, ex_x || ' ' || ex_y AS exchanges, py - px AS diff FROM pairs"""

NONZERO_SPREADS_SQL = f"""WITH {PAIRS_CTE}
SELECT base, quote, start, ex_x || ' ' || ex_y AS exchanges, py - px AS diff FROM pairs
WHERE abs(px) <> abs(py)"""

VENUE_COVERAGE_SQL = f"""WITH {PAIRS_CTE}
SELECT u.base, u.quote, u.start, list_sort(list(u.exchange)) AS venues, count(*)::INT AS n_venues,
       coalesce(any_value(t.tied), 0)::INT AS tied_pairs
FROM usable u LEFT JOIN (
  SELECT base, quote, start, count(*) AS tied FROM pairs WHERE abs(px) = abs(py) GROUP BY ALL) t
  USING (base, quote, start)
GROUP BY u.base, u.quote, u.start"""

BEST_RATE_PER_MINUTE_SQL = f"""WITH {_USABLE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY base, quote, start ORDER BY price, exchange) AS lo,
            row_number() OVER (PARTITION BY base, quote, start ORDER BY price DESC, exchange) AS hi,
            count(*) OVER (PARTITION BY base, quote, start) AS n
  FROM usable)
SELECT l.base, l.quote, l.start, l.exchange AS low_exchange, l.price AS low_price,
       h.exchange AS high_exchange, h.price AS high_price,
       CASE WHEN l.price = 0 THEN NULL ELSE (h.price - l.price) / l.price END AS range_ratio
FROM ranked l JOIN ranked h ON l.base = h.base AND l.quote = h.quote AND l.start = h.start
WHERE l.lo = 1 AND h.hi = 1 AND l.n >= 2"""

CHEAPEST_VENUE_SHARE_SQL = f"""WITH {_USABLE},
m AS (SELECT *, count(*) OVER w AS n, min(price) OVER w AS low, max(price) OVER w AS high
      FROM usable WINDOW w AS (PARTITION BY base, quote, start))
SELECT base, quote, exchange, count(*) AS minutes,
       count(*) FILTER (WHERE price = low) AS cheapest, count(*) FILTER (WHERE price = high) AS dearest,
       count(*) FILTER (WHERE price = low) / count(*) AS cheapest_share,
       count(*) FILTER (WHERE price = high) / count(*) AS dearest_share
FROM m WHERE n >= 2 GROUP BY base, quote, exchange"""

SPREAD_RUNS_SQL = f"""WITH {PAIRS_CTE},
s AS (SELECT base, quote, start, ex_x || ' ' || ex_y AS exchanges, sign(py - px) AS sgn FROM pairs
      WHERE abs(px) <> abs(py) AND py - px <> 0),
marked AS (
  SELECT *, CASE WHEN lag(start) OVER w = start - INTERVAL 1 MINUTE AND lag(sgn) OVER w = sgn THEN 0 ELSE 1 END AS fresh
  FROM s WINDOW w AS (PARTITION BY base, quote, exchanges ORDER BY start)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY base, quote, exchanges ORDER BY start) AS run FROM marked)
SELECT base, quote, exchanges, min(start) AS run_start, max(start) AS run_end, count(*)::INT AS minutes,
       any_value(sgn)::INT AS sign
FROM runs GROUP BY base, quote, exchanges, run"""


def spread_persistence_summary(spreads: DataFrame) -> DataFrame:
    """Per market and venue pair: how often, how far and how persistently two venues' prices differ.

    minutes counts the minutes with a stored spread; positive_share is the
    share in which the second venue of the pair is dearer; mean_abs_diff is
    the mean absolute spread; runs and longest_run come from
    :func:`spread_runs`.  Both inputs group by the pair alone, whose rows
    number one per minute.
    """
    series = ["base", "quote", "exchanges"]
    level = spreads.groupBy(*series).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.avg(F.when(F.col("diff") > 0, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.abs("diff")).alias("mean_abs_diff"),
    )
    runs = spread_runs(spreads).groupBy(*series).agg(
        F.count(F.lit(1)).alias("runs"), F.max("minutes").alias("longest_run"))
    return level.join(runs, series, "left").select(
        *series, F.col("minutes").cast("bigint"), "positive_share", "mean_abs_diff",
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("int").alias("longest_run"),
    )


SPREAD_PERSISTENCE_SUMMARY_SQL = f"""WITH {PAIRS_CTE},
s AS (SELECT base, quote, start, ex_x || ' ' || ex_y AS exchanges, py - px AS diff FROM pairs
      WHERE abs(px) <> abs(py)),
marked AS (
  SELECT *, CASE WHEN lag(start) OVER w = start - INTERVAL 1 MINUTE AND lag(sign(diff)) OVER w = sign(diff)
                 THEN 0 ELSE 1 END AS fresh
  FROM s WHERE diff <> 0 WINDOW w AS (PARTITION BY base, quote, exchanges ORDER BY start)),
runs AS (SELECT base, quote, exchanges, sum(fresh) OVER (PARTITION BY base, quote, exchanges ORDER BY start) AS run
         FROM marked),
run_lengths AS (SELECT base, quote, exchanges, run, count(*) AS n FROM runs GROUP BY ALL),
run_stats AS (SELECT base, quote, exchanges, count(*) AS runs, max(n)::INT AS longest_run FROM run_lengths GROUP BY ALL)
SELECT s.base, s.quote, s.exchanges, count(*) AS minutes,
       avg(CASE WHEN s.diff > 0 THEN 1.0 ELSE 0.0 END) AS positive_share, avg(abs(s.diff)) AS mean_abs_diff,
       coalesce(any_value(r.runs), 0) AS runs, coalesce(any_value(r.longest_run), 0)::INT AS longest_run
FROM s LEFT JOIN run_stats r USING (base, quote, exchanges)
GROUP BY s.base, s.quote, s.exchanges"""

VENUE_PAIR_CORRELATION_SQL = f"""WITH {STORED_AVERAGES_CTE},
u AS (SELECT * FROM stored_averages WHERE isfinite(price) AND price > 0),
pairs AS (
  SELECT x.start::DATE AS day, x.base, x.quote, x.exchange || ' ' || y.exchange AS exchanges, x.start,
         x.price AS px, y.price AS py
  FROM u x JOIN u y ON x.base = y.base AND x.quote = y.quote AND x.start = y.start AND x.exchange < y.exchange),
changes AS (
  SELECT *, px / lag(px) OVER w - 1 AS cx, py / lag(py) OVER w - 1 AS cy FROM pairs
  WINDOW w AS (PARTITION BY day, base, quote, exchanges ORDER BY start))
SELECT day, base, quote, exchanges, count(*) AS minutes,
       CASE WHEN count(cx) >= 2 AND max(cx) - min(cx) > 1e-12 AND max(cy) - min(cy) > 1e-12
            THEN corr(cx, cy) END AS correlation
FROM changes GROUP BY ALL"""
