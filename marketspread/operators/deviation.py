"""Deviation of each venue's price from a reference venue's.

``deviation = (price(exchange) - price(ref)) / price(ref)``: a fraction,
positive when the other venue is dearer.  The stored spreads only hold
``price(y) - price(x)`` for x < y, so the sign is flipped when the reference
sorts after the counterparty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspread.functions.sqltext import prices_tie
from marketspread.functions.tickers import venue_label
from marketspread.operators.pairs import COMPUTED_TIE, market_minutes, tied, venue_pairs
from marketspread.operators.keyed import STORED_AVERAGES_CTE
from marketspread.operators.spreads import PAIRS_CTE
from marketspread.schemas import MARKET_MINUTE
from marketspread.sources.topics import DECODED_AVERAGES_CTE, DECODED_TRADES_CTE

DEVIATION_KEY = ["base", "quote", "start", "ref", "exchange"]
DISPLAY_OFFSET_HOURS = -5


def _ref_filter(refs: list[str] | None) -> Column:
    return F.lit(True) if refs is None else F.col("ref").isin(*refs)


def counterparty_spreads(spreads: DataFrame, refs: list[str] | None = None) -> DataFrame:
    """Each spread seen from each of its venues that is a reference: (ref, exchange, diff)."""
    ids = F.split(F.col("exchanges"), " ")
    x, y = F.get(ids, 0), F.get(ids, 1)
    sides = F.array(
        F.struct(x.alias("ref"), y.alias("exchange")),
        F.struct(y.alias("ref"), x.alias("exchange")),
    )
    return (
        spreads.select(*MARKET_MINUTE, F.explode(sides).alias("s"), "diff")
        .select(*MARKET_MINUTE, "s.ref", "s.exchange", "diff")
        .where(_ref_filter(refs))
    )


def attach_reference_price(counterparty: DataFrame, averages: DataFrame) -> DataFrame:
    """Join each counterparty spread with the reference venue's own average.

    Rows whose reference price is missing, null or NaN are dropped.
    """
    ref_prices = averages.select(
        "base", "quote", "start", F.col("exchange").alias("ref"), F.col("price").alias("ref_price")
    ).where(F.col("ref_price").isNotNull() & ~F.isnan("ref_price"))
    return counterparty.join(ref_prices, ["base", "quote", "start", "ref"]).select(
        *DEVIATION_KEY, "diff", "ref_price"
    )


def signed_deviation(ref: Column, exchange: Column, diff: Column, ref_price: Column) -> Column:
    signed = F.when(ref > exchange, -diff).otherwise(diff)
    return F.try_divide(signed, ref_price)


def relative_deviation(attached: DataFrame) -> DataFrame:
    """Deviation of each counterparty from its reference, from attached spreads."""
    return attached.select(
        *DEVIATION_KEY,
        signed_deviation(F.col("ref"), F.col("exchange"), F.col("diff"), F.col("ref_price")).alias("deviation"),
    )


def deviation_from_averages(averages: DataFrame, refs: list[str] | None = None, tolerance: float = 0.0) -> DataFrame:
    """The same rows as spreads -> counterparty -> attach -> relative, in one grouped pass.

    The stored spreads are derived from the same keyed averages, so the
    reference's price is already in the market-minute group; no join is
    needed.
    """
    pairs = venue_pairs(market_minutes(averages)).where(~tied(F.col("px"), F.col("py"), tolerance))
    diff = F.col("py") - F.col("px")
    sides = F.array(
        F.struct(F.col("x").alias("ref"), F.col("y").alias("exchange"), F.col("px").alias("ref_price")),
        F.struct(F.col("y").alias("ref"), F.col("x").alias("exchange"), F.col("py").alias("ref_price")),
    )
    rows = pairs.select(*MARKET_MINUTE, diff.alias("diff"), F.explode(sides).alias("s")).select(
        *MARKET_MINUTE, "s.ref", "s.exchange", "diff", "s.ref_price"
    ).where(_ref_filter(refs))
    return relative_deviation(rows)


def shift_display_time(deviation: DataFrame, hours: int = DISPLAY_OFFSET_HOURS) -> DataFrame:
    """Adds display_time = start shifted by a fixed number of hours (no daylight saving)."""
    shifted = F.timestamp_micros(F.unix_micros("start") + F.lit(hours * 3_600_000_000))
    return deviation.withColumn("display_time", shifted)


def deviation_series(shifted: DataFrame, start_from=None, start_to=None) -> DataFrame:
    """One series per (base, quote, ref, exchange): points (time, deviation), newest first.

    ``start_from`` / ``start_to`` bound start to [from, to); a series holds
    one point per minute in that range, which bounds the array.
    """
    rows = shifted
    if start_from is not None:
        rows = rows.where(F.col("start") >= F.lit(start_from).cast("timestamp"))
    if start_to is not None:
        rows = rows.where(F.col("start") < F.lit(start_to).cast("timestamp"))
    point = F.struct(F.col("display_time").alias("time"), F.col("deviation").alias("deviation"))
    return rows.groupBy("base", "quote", "ref", "exchange").agg(
        F.sort_array(F.collect_list(point), asc=False).alias("points")
    ).select("base", "quote", "ref", "exchange", venue_label(F.col("exchange")).alias("label"), "points")


def label_venues(venues: DataFrame) -> DataFrame:
    """Display name of each distinct non-null venue id (null for unknown ids)."""
    return (
        venues.select("exchange").where(F.col("exchange").isNotNull()).distinct()
        .select("exchange", venue_label(F.col("exchange")).alias("label"))
    )


def mean_deviation(deviation: DataFrame) -> DataFrame:
    """Mean, minimum and maximum deviation per market, reference and venue."""
    rows = deviation.where(F.col("deviation").isNotNull())
    return rows.groupBy("base", "quote", "ref", "exchange").agg(
        F.count(F.lit(1)).cast("bigint").alias("minutes"),
        F.avg("deviation").alias("mean_deviation"),
        F.min("deviation").alias("min_deviation"),
        F.max("deviation").alias("max_deviation"),
    )


def deviation_percentiles(deviation: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per market, reference and venue.

    ``percentile_approx`` keeps a bounded sketch per group, so a very long
    history never has to be sorted in one task; its rank error is at most
    n / accuracy.
    """
    rows = deviation.where(F.col("deviation").isNotNull())
    q = F.percentile_approx("deviation", [0.05, 0.5, 0.95], accuracy)
    out = rows.groupBy("base", "quote", "ref", "exchange").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")
    )
    return out.select(
        "base", "quote", "ref", "exchange", "n",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def top_spreads(deviation: DataFrame, k: int = 100) -> DataFrame:
    """The k largest |deviation| with ref < exchange, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so
    only k rows per partition move.
    """
    rows = deviation.where(F.col("deviation").isNotNull() & (F.col("ref") < F.col("exchange")))
    order = [F.abs("deviation").desc(), "base", "quote", "start", "ref", "exchange"]
    top = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *DEVIATION_KEY, "deviation")


def reference_deviation(averages: DataFrame, base: str, quote: str, ref: str) -> DataFrame:
    """Per minute, each other venue's deviation from ``ref`` for one market.

    ``averages`` were summed from trades, so prices within ``COMPUTED_TIE`` tie.  Minutes where ``ref`` has no usable price, and venues whose price ties
    ``ref``'s in magnitude, give no rows.
    """
    market = averages.where((F.col("base") == base) & (F.col("quote") == quote))
    dev = deviation_from_averages(market, [ref], COMPUTED_TIE)
    return dev.select("start", "exchange", "deviation")


# --- DuckDB formulations: stored spreads joined back to the stored averages -----

_SPREADS = f"""{PAIRS_CTE},
spreads AS (SELECT base, quote, start, ex_x || ' ' || ex_y AS exchanges, py - px AS diff FROM pairs
            WHERE abs(px) <> abs(py))"""

_COUNTERPARTY = f"""{_SPREADS},
counterparty AS (
  SELECT base, quote, start, split_part(exchanges, ' ', 1) AS ref, split_part(exchanges, ' ', 2) AS exchange, diff
  FROM spreads
  UNION ALL
  SELECT base, quote, start, split_part(exchanges, ' ', 2), split_part(exchanges, ' ', 1), diff FROM spreads)"""

_ATTACHED = f"""{_COUNTERPARTY},
attached AS (
  SELECT c.base, c.quote, c.start, c.ref, c.exchange, c.diff, a.price AS ref_price
  FROM counterparty c JOIN stored_averages a
    ON a.base = c.base AND a.quote = c.quote AND a.start = c.start AND a.exchange = c.ref
  WHERE a.price IS NOT NULL AND NOT isnan(a.price))"""

_DEVIATION = f"""{_ATTACHED},
deviation AS (
  SELECT base, quote, start, ref, exchange,
         CASE WHEN ref_price = 0 THEN NULL
              ELSE (CASE WHEN ref > exchange THEN -diff ELSE diff END) / ref_price END AS deviation
  FROM attached)"""

COUNTERPARTY_SPREADS_SQL = f"WITH {_COUNTERPARTY}\nSELECT * FROM counterparty"
ATTACH_REFERENCE_PRICE_SQL = f"WITH {_ATTACHED}\nSELECT * FROM attached"
RELATIVE_DEVIATION_SQL = f"WITH {_DEVIATION}\nSELECT * FROM deviation"
SHIFT_DISPLAY_TIME_SQL = f"WITH {_DEVIATION}\nSELECT *, start - INTERVAL 5 HOUR AS display_time FROM deviation"

MEAN_DEVIATION_SQL = f"""WITH {_DEVIATION}
SELECT base, quote, ref, exchange, count(*) AS minutes, avg(deviation) AS mean_deviation,
       min(deviation) AS min_deviation, max(deviation) AS max_deviation
FROM deviation WHERE deviation IS NOT NULL GROUP BY ALL"""

TOP_SPREADS_SQL = f"""WITH {_DEVIATION}
SELECT (row_number() OVER (ORDER BY abs(deviation) DESC, base, quote, start, ref, exchange))::INT AS rank,
       base, quote, start, ref, exchange, deviation
FROM deviation WHERE deviation IS NOT NULL AND ref < exchange
ORDER BY rank LIMIT 100"""

LABEL_VENUES_SQL = f"""WITH {DECODED_AVERAGES_CTE}
SELECT DISTINCT exchange, CASE exchange
  WHEN 'binance' THEN 'Binance' WHEN 'binance_jersey' THEN 'Binance Jersey' WHEN 'binance_us' THEN 'Binance US'
  WHEN 'bitfinex' THEN 'Bitfinex' WHEN 'coinbase' THEN 'Coinbase' WHEN 'hitbtc' THEN 'HitBTC'
  WHEN 'kraken' THEN 'Kraken' END AS label
FROM decoded_averages WHERE exchange IS NOT NULL"""

AVERAGE_HISTORY_SQL = f"""WITH {STORED_AVERAGES_CTE}
SELECT (row_number() OVER (ORDER BY start DESC))::INT AS position, start, price
FROM stored_averages WHERE base = 'XBT' AND quote = 'USD' AND exchange = 'coinbase'"""

SPREAD_HISTORY_SQL = f"""WITH {_SPREADS}
SELECT (row_number() OVER (ORDER BY start DESC, exchanges DESC))::INT AS position, start, exchanges, diff
FROM spreads WHERE base = 'XBT' AND quote = 'USD'"""

REFERENCE_DEVIATION_FROM_TRADES_SQL = f"""WITH {DECODED_TRADES_CTE},
v AS (
  SELECT make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS start, exchange,
         CASE WHEN sum(quantity) IS NULL OR sum(quantity) = 0 THEN NULL
              ELSE sum(price * quantity) / sum(quantity) END AS price
  FROM decoded_trades
  WHERE time IS NOT NULL AND exchange IS NOT NULL AND base = 'XBT' AND quote = 'USD'
  GROUP BY ALL),
u AS (SELECT * FROM v WHERE price IS NOT NULL AND NOT isnan(price))
SELECT o.start, o.exchange, CASE WHEN r.price = 0 THEN NULL ELSE (o.price - r.price) / r.price END AS deviation
FROM u o JOIN u r ON o.start = r.start AND r.exchange = 'coinbase' AND o.exchange <> 'coinbase'
WHERE NOT {prices_tie('o.price', 'r.price')}"""
