"""What currencies convert into through several markets of one minute.

At price p one unit of a market's base converts into p of its quote, and one
unit of the quote into 1/p of the base; fees are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspread.operators.prices import MINUTE_VWAP_SQL

# Rates this close to the best one, relatively, count as equal to it.
SAME_RATE = 1e-9


def _usable(averages: DataFrame) -> DataFrame:
    return averages.where((F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("base") != F.col("quote")))


def triangle_rates(averages: DataFrame) -> DataFrame:
    """What is left of one unit of a, converted to b, to c and back at one venue within a minute, for a < b < c.

    Where two currencies have a market each way, the one whose base sorts
    first counts.  Triangles are found from the corner with the fewest markets
    at that venue and minute, so a currency that all others trade against
    does not pair its markets with each other.
    """
    place = ["start", "exchange"]
    low, high = F.least("base", "quote"), F.greatest("base", "quote")
    forward = F.max(F.when(F.col("base") < F.col("quote"), F.col("price")))
    backward = F.max(F.when(F.col("base") > F.col("quote"), F.col("price")))
    sides = _usable(averages).groupBy(*place, low.alias("low"), high.alias("high")).agg(
        F.coalesce(forward, 1 / backward).alias("rate"))
    ends = sides.select("*", F.explode(F.array("low", "high")).alias("currency"))
    ends = ends.withColumn("markets", F.count("*").over(Window.partitionBy(*place, "currency")))
    # Each market goes from the end with fewer markets to the other one.
    end = F.struct("markets", "currency")
    directed = ends.groupBy(*place, "low", "high", "rate").agg(F.min(end)["currency"].alias("from"), F.max(end).alias("to"))
    one, two = (directed.select(*place, "from", F.col("to").alias(f"to_{n}"), F.col("rate").alias(f"rate_{n}")) for n in (1, 2))
    corners = one.join(two, [*place, "from"]).where("to_1 < to_2").select(
        *place, "from", F.col("to_1.currency").alias("near"), F.col("to_2.currency").alias("far"), "rate_1", "rate_2")
    third = sides.select(*place, F.col("low").alias("one"), F.col("high").alias("two"), F.col("rate").alias("rate_3"))
    closed = corners.withColumns({"one": F.least("near", "far"), "two": F.greatest("near", "far")}).join(third, [*place, "one", "two"])
    names = F.array_sort(F.array("from", "near", "far"))
    named = closed.select(*place, *[names[k].alias(c) for k, c in enumerate("abc")], F.array(
        *[F.struct(F.least(x, y).alias("low"), F.greatest(x, y).alias("high"), F.col(r).alias("rate"))
          for x, y, r in (("from", "near", "rate_1"), ("from", "far", "rate_2"), ("near", "far", "rate_3"))]).alias("sides"))

    def rate(x: str, y: str) -> F.Column:
        return F.filter("sides", lambda s: (s["low"] == F.col(x)) & (s["high"] == F.col(y)))[0]["rate"]

    return named.select(*place, "a", "b", "c", (rate("a", "b") * rate("b", "c") / rate("a", "c")).alias("rate"))


def best_conversion_route(averages: DataFrame, target: str = "USD", max_steps: int = 3) -> DataFrame:
    """The best way to turn each currency into ``target`` in each minute, by up to ``max_steps`` conversions at any venues.

    Routes are lengthened at their beginning, one conversion a round.  Between
    two currencies only the venues with the best rate of the minute take part.
    Among routes with the best rate the shortest wins, then the first by its
    currencies' names, then by its venues'.  ``direct_rate`` is the best
    one-step rate, null if there is none.
    """
    prices = _usable(averages)
    both = prices.select("start", F.col("base").alias("from"), F.col("quote").alias("to"), "exchange", F.col("price").alias("rate")).union(
        prices.select("start", "quote", "base", "exchange", 1 / F.col("price")))
    best = F.max("rate").over(Window.partitionBy("start", "from", "to"))
    steps = both.withColumn("best", best).where(F.col("rate") >= F.col("best") * (1 - SAME_RATE)).drop("best").distinct()

    first = steps.where((F.col("to") == target) & (F.col("from") != target)).select(
        "start", F.col("from").alias("currency"), F.lit(1).alias("steps"), "rate",
        F.array("from", "to").alias("currencies"), F.array("exchange").alias("venues"))
    rounds = [first]
    for n in range(2, max_steps + 1):
        onward = rounds[-1].select("start", F.col("currency").alias("to"), F.col("rate").alias("onward"), "currencies", "venues")
        longer = steps.where(F.col("from") != target).join(onward, ["start", "to"]).where(~F.array_contains("currencies", F.col("from")))
        rounds.append(longer.select(
            "start", F.col("from").alias("currency"), F.lit(n).alias("steps"), (F.col("rate") * F.col("onward")).alias("rate"),
            F.concat(F.array("from"), "currencies").alias("currencies"), F.concat(F.array("exchange"), "venues").alias("venues")))
    routes = reduce(DataFrame.union, rounds)
    # Of routes through the same currencies at equal venues there is one, so ties are few.
    key = ["start", "currency"]
    rates = routes.groupBy(*key).agg(F.max("rate").alias("best"), F.max(F.when(F.col("steps") == 1, F.col("rate"))).alias("direct_rate"))
    route = F.struct("steps", F.array_join("currencies", " ").alias("currencies"), F.array_join("venues", " ").alias("venues"))
    chosen = routes.join(rates, key).where(F.col("rate") >= F.col("best") * (1 - SAME_RATE))
    chosen = chosen.groupBy(*key, "best", "direct_rate").agg(F.min(route).alias("route"))
    return chosen.select(*key, F.col("best").alias("rate"), "direct_rate", "route.currencies", "route.venues")


# --- DuckDB formulations --------------------------------------------------------

_PRICES = f"prices AS (SELECT * FROM ({MINUTE_VWAP_SQL}) WHERE isfinite(price) AND price > 0 AND base <> quote)"

TRIANGLE_RATES_SQL = f"""WITH {_PRICES},
sides AS (SELECT start, exchange, least(base, quote) AS x, greatest(base, quote) AS y,
                 coalesce(max(price) FILTER (base < quote), 1 / max(price) FILTER (base > quote)) AS rate
          FROM prices GROUP BY ALL)
SELECT ab.start, ab.exchange, ab.x AS a, ab.y AS b, bc.y AS c, ab.rate * bc.rate / ac.rate AS rate
FROM sides ab JOIN sides bc ON bc.start = ab.start AND bc.exchange = ab.exchange AND bc.x = ab.y
JOIN sides ac ON ac.start = ab.start AND ac.exchange = ab.exchange AND ac.x = ab.x AND ac.y = bc.y"""

BEST_CONVERSION_ROUTE_SQL = f"""WITH RECURSIVE {_PRICES},
steps AS (SELECT start, base AS x, quote AS y, exchange, price AS rate FROM prices
          UNION ALL SELECT start, quote, base, exchange, 1 / price FROM prices),
routes AS (
  SELECT start, x AS currency, 1 AS n, rate, [x, y] AS currencies, [exchange] AS venues FROM steps WHERE y = 'USD'
  UNION ALL
  SELECT r.start, s.x, n + 1, s.rate * r.rate, [s.x] || currencies, [s.exchange] || venues
  FROM routes r JOIN steps s ON s.start = r.start AND s.y = r.currency WHERE n < 3 AND NOT list_contains(currencies, s.x)),
best AS (SELECT start, currency, max(rate) AS rate, max(rate) FILTER (n = 1) AS direct_rate FROM routes GROUP BY ALL)
SELECT start, currency, b.rate, direct_rate, array_to_string(currencies, ' ') AS currencies, array_to_string(venues, ' ') AS venues
FROM routes r JOIN best b USING (start, currency) WHERE r.rate >= b.rate * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY start, currency
                           ORDER BY n, array_to_string(currencies, ' '), array_to_string(venues, ' ')) = 1"""
