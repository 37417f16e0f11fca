"""Ticker aliases, symbol splitting rules and venue display names.

The alias tables are parameters with the production values as defaults.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Global ticker aliases: Bitcoin and Dogecoin use their ISO-style codes.
GLOBAL_ALIASES: dict[str, str] = {"BTC": "XBT", "DOGE": "XDG"}

# Venue-specific aliases, applied before the global ones: HitBTC lists
# Tether markets under USD.
VENUE_ALIASES: dict[str, dict[str, str]] = {"hitbtc": {"USD": "USDT"}}

# Display names of the known venues.
VENUE_LABELS: dict[str, str] = {
    "binance": "Binance",
    "binance_jersey": "Binance Jersey",
    "binance_us": "Binance US",
    "bitfinex": "Bitfinex",
    "coinbase": "Coinbase",
    "hitbtc": "HitBTC",
    "kraken": "Kraken",
}

# Venues whose undelimited symbols are resolved through the symbol lists.
LOOKUP_VENUES = ("binance", "binance_jersey", "binance_us", "hitbtc")
BINANCE_VENUES = ("binance", "binance_jersey", "binance_us")
# Venues whose symbols split by rule.
RULE_VENUES = ("bitfinex", "coinbase", "kraken")
KNOWN_VENUES = tuple(VENUE_LABELS)


def standardize(ticker: Column, aliases: Mapping[str, str] = GLOBAL_ALIASES) -> Column:
    """Whole-value, case-sensitive replacement of aliased tickers."""
    out = None
    for old, new in aliases.items():
        out = (F.when(ticker == old, F.lit(new)) if out is None
               else out.when(ticker == old, F.lit(new)))
    return ticker if out is None else out.otherwise(ticker)


def venue_alias(
    exchange: Column,
    ticker: Column,
    aliases: Mapping[str, Mapping[str, str]] = VENUE_ALIASES,
) -> Column:
    """Replace tickers that mean something else on one venue."""
    out = None
    for venue, table in aliases.items():
        for old, new in table.items():
            cond = (exchange == venue) & (ticker == old)
            out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    return ticker if out is None else out.otherwise(ticker)


def canonical(exchange: Column, ticker: Column) -> Column:
    """Venue aliases first, then the global ones."""
    return standardize(venue_alias(exchange, ticker))


def _two_parts(symbol: Column, delimiter: str) -> Column:
    parts = F.split(symbol, "\\" + delimiter)
    left, right = F.get(parts, 0), F.get(parts, 1)
    ok = (F.size(parts) == 2) & (F.length(left) > 0) & (F.length(right) > 0)
    return F.when(ok, F.struct(left.alias("base"), right.alias("quote")))


def split_by_rule(exchange: Column, symbol: Column) -> Column:
    """``struct(base, quote)`` of a delimited symbol, or null when it does not split.

    bitfinex: 3+3 characters when six long, else on ':'; coinbase on '-';
    kraken on '/'.  Other venues have no rule.
    """
    six = F.struct(F.substring(symbol, 1, 3).alias("base"), F.substring(symbol, 4, 3).alias("quote"))
    bitfinex = F.when(F.length(symbol) == 6, six).otherwise(_two_parts(symbol, ":"))
    return (F.when(exchange == "bitfinex", bitfinex)
            .when(exchange == "coinbase", _two_parts(symbol, "-"))
            .when(exchange == "kraken", _two_parts(symbol, "/")))


def venue_label(exchange: Column, labels: Mapping[str, str] = VENUE_LABELS) -> Column:
    pairs = []
    for venue, label in labels.items():
        pairs += [F.lit(venue), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), exchange)
