"""Pairs of venues within one market and minute.

After the keyed averages are resolved there is at most one price per venue,
market and minute, so a market-minute holds at most as many prices as there
are venues.  Grouping once per (base, quote, start) and expanding the sorted
array into its pairs replaces a self-join, and one shuffle serves every
venue pair at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspread.functions.parsing import is_finite
from marketspread.schemas import MARKET_MINUTE

# Averages summed from trades in another order differ by far less than this.
COMPUTED_TIE = 1e-9


def pair_labels(venues: Column) -> Column:
    """All labels 'x y' for x < y of a sorted, distinct array of venue ids."""
    return F.flatten(F.transform(
        venues,
        lambda x, i: F.transform(F.slice(venues, i + 2, F.size(venues)), lambda y: F.concat_ws(" ", x, y)),
    ))


def usable_prices(averages: DataFrame) -> DataFrame:
    """Averages whose price is neither null nor NaN."""
    return averages.where(F.col("price").isNotNull() & ~F.isnan("price"))


def market_minutes(averages: DataFrame, venues: list[str] | None = None) -> DataFrame:
    """One row per (base, quote, start): ``quotes``, the venue prices sorted by venue.

    ``averages`` must hold one price per (start, base, quote, exchange);
    null and NaN prices are dropped first.  ``venues`` optionally limits the
    venues that take part.
    """
    usable = usable_prices(averages)
    if venues is not None:
        usable = usable.where(F.col("exchange").isin(*venues))
    return usable.groupBy(*MARKET_MINUTE).agg(
        F.array_sort(F.collect_list(F.struct("exchange", "price"))).alias("quotes")
    )


def _pairs(quotes: Column) -> Column:
    return F.flatten(F.transform(
        quotes,
        lambda a, i: F.transform(
            F.slice(quotes, i + 2, F.size(quotes)),
            lambda b: F.struct(
                a.getField("exchange").alias("x"), b.getField("exchange").alias("y"),
                a.getField("price").alias("px"), b.getField("price").alias("py"),
            ),
        ),
    ))


def venue_pairs(minutes: DataFrame) -> DataFrame:
    """base, quote, start, x, y, px, py: every venue pair x < y of every market-minute."""
    return minutes.select(*MARKET_MINUTE, F.explode(_pairs(F.col("quotes"))).alias("p")).select(
        *MARKET_MINUTE, "p.x", "p.y", "p.px", "p.py"
    )


def tied(px: Column, py: Column, tolerance: float = 0.0) -> Column:
    """Two prices equal in magnitude: the pair the stored spreads leave out.

    With a ``tolerance``, finite prices also tie when they differ by at most
    that fraction of the larger one.
    """
    a, b = F.abs(px), F.abs(py)
    if not tolerance:
        return a == b
    return (a == b) | (is_finite(a) & is_finite(b) & (F.abs(a - b) <= F.lit(tolerance) * F.greatest(a, b)))


def spreads_from_pairs(pairs: DataFrame, keep_ties: bool = False, tolerance: float = 0.0) -> DataFrame:
    """base, quote, start, exchanges 'x y', diff = py - px."""
    if not keep_ties:
        pairs = pairs.where(~tied(F.col("px"), F.col("py"), tolerance))
    return pairs.select(
        *MARKET_MINUTE,
        F.concat_ws(" ", "x", "y").alias("exchanges"),
        (F.col("py") - F.col("px")).alias("diff"),
    )

