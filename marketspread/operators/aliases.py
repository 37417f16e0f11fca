"""Tickers that may name one currency: such markets are never compared until an alias joins them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspread.operators.prices import MINUTE_VWAP_SQL, usable_prices
from marketspread.schemas import AVERAGE_KEY

PAIR = ["x", "y", "x_ticker", "y_ticker"]


def ticker_alias_candidates(averages: DataFrame, max_gap: float = 0.01, min_minutes: int = 10) -> DataFrame:
    """Pairs of tickers, each used by one of two venues only, whose prices stay within ``max_gap`` on average.

    A mean gap of at most ``max_gap`` needs a minute with such a gap.  So pairs
    are first proposed by minutes whose prices fall into the same or
    neighbouring steps of a logarithmic scale, and only these are compared
    over all their minutes.  ``max_gap`` must be below 1.
    """
    if not 0 <= max_gap < 1:
        raise ValueError("max_gap must be at least 0 and below 1")
    usable = usable_prices(averages, AVERAGE_KEY)
    places = F.inline(F.array(
        F.struct(F.lit("base").alias("place"), F.col("base").alias("ticker"), F.col("quote").alias("other")),
        F.struct(F.lit("quote").alias("place"), F.col("quote").alias("ticker"), F.col("base").alias("other"))))
    listed = usable.select("start", "exchange", "price", places)

    used = listed.select("exchange", "ticker").distinct()
    venues = used.groupBy("ticker").agg(F.collect_set("exchange").alias("venues"))
    # A ticker that only some venues use can only have another name at the rest.
    rows = listed.join(venues, "ticker")
    x = rows.select("start", "place", "other", F.col("exchange").alias("x"), F.col("ticker").alias("x_ticker"),
                    F.col("price").alias("x_price"), F.col("venues").alias("x_venues"))
    y = rows.select("start", "place", "other", F.col("exchange").alias("y"), F.col("ticker").alias("y_ticker"),
                    F.col("price").alias("y_price"), F.col("venues").alias("y_venues"))

    width = -math.log1p(-max_gap) * (1 + 1e-9) + 1e-9
    step = lambda price: F.floor(F.ln(price) / width)
    near = x.withColumn("step", F.explode(F.array(*[step("x_price") + d for d in (-1, 0, 1)])))
    met = near.join(y.withColumn("step", step("y_price")), ["start", "place", "other", "step"])
    own = (F.col("x") < F.col("y")) & ~F.array_contains("x_venues", F.col("y")) & ~F.array_contains("y_venues", F.col("x"))
    proposed = met.where(own).select(*PAIR).distinct()

    compared = x.join(proposed, ["x", "x_ticker"]).join(y, ["start", "place", "other", "y", "y_ticker"])
    gap = F.abs(F.col("y_price") / F.col("x_price") - 1)
    found = compared.groupBy(*PAIR).agg(F.count("*").alias("minutes"), F.avg(gap).alias("gap"))
    return found.where((F.col("minutes") >= min_minutes) & (F.col("gap") <= max_gap)).select(
        F.concat_ws(" ", "x", "y").alias("exchanges"), "x_ticker", "y_ticker", "minutes", "gap")


# --- DuckDB formulation ----------------------------------------------------------

TICKER_ALIAS_CANDIDATES_SQL = f"""WITH usable AS (SELECT * FROM ({MINUTE_VWAP_SQL}) WHERE isfinite(price) AND price > 0),
listed AS (SELECT start, exchange, price, 'base' AS place, base AS ticker, quote AS other FROM usable
           UNION ALL SELECT start, exchange, price, 'quote', quote, base FROM usable),
used AS (SELECT DISTINCT exchange, ticker FROM listed)
SELECT x.exchange || ' ' || y.exchange AS exchanges, x.ticker AS x_ticker, y.ticker AS y_ticker,
       count(*) AS minutes, avg(abs(y.price / x.price - 1)) AS gap
FROM listed x JOIN listed y ON x.start = y.start AND x.place = y.place AND x.other = y.other AND x.exchange < y.exchange
WHERE (y.exchange, x.ticker) NOT IN (SELECT (exchange, ticker) FROM used)
  AND (x.exchange, y.ticker) NOT IN (SELECT (exchange, ticker) FROM used)
GROUP BY x.exchange, y.exchange, x.ticker, y.ticker
HAVING count(*) >= 10 AND avg(abs(y.price / x.price - 1)) <= 0.01"""
