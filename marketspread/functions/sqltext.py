"""Text templates for the DuckDB formulations that check the jobs.

Each job that SQL can state has a top-level ``*_SQL`` constant beside its
code; these templates spell the field-parsing rules once, in DuckDB's
dialect, so the constants stay readable.  Instants come out as naive UTC
timestamps.
"""

from __future__ import annotations

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def double_any_case(x: str) -> str:
    t = trim_ws(x)
    return (f"CASE WHEN regexp_full_match({t}, '{DECIMAL}') "
            f"OR regexp_full_match(lower({t}), '(nan|[+-]?inf|[+-]?infinity)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def double_java(x: str) -> str:
    t = trim_ws(x)
    return (f"CASE WHEN regexp_full_match({t}, '{DECIMAL}') "
            f"OR regexp_full_match({t}, '(NaN|[+-]?Infinity)') THEN TRY_CAST({t} AS DOUBLE) END")


def record_time(x: str) -> str:
    t = trim_ws(x)
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2})?"
    with_offset = f"CASE WHEN regexp_matches({t}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN {t} ELSE {t} || '+00:00' END"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN timezone('UTC', TRY_CAST({with_offset} AS TIMESTAMPTZ)) END")


def average_time(x: str) -> str:
    t = trim_ws(x)
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN timezone('UTC', TRY_CAST({t} || '+00:00' AS TIMESTAMPTZ)) END")


def utc(x: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC timestamp."""
    return f"timezone('UTC', {x})"


def bucket(x: str, seconds: int) -> str:
    width = seconds * 1_000_000
    return f"make_timestamp(epoch_us({x}) - (epoch_us({x}) % {width}))"


def plus_seconds(x: str, seconds: float) -> str:
    return f"make_timestamp(epoch_us({x}) + {int(seconds * 1_000_000)})"


def two_parts(symbol: str, delimiter: str, part: int) -> str:
    """Part 1 or 2 of a symbol that splits into exactly two non-empty parts, else NULL."""
    parts = f"string_split({symbol}, '{delimiter}')"
    ok = f"len({parts}) = 2 AND {parts}[1] <> '' AND {parts}[2] <> ''"
    return f"CASE WHEN {ok} THEN {parts}[{part}] END"


def rule_split(exchange: str, symbol: str, part: int) -> str:
    """Base (1) or quote (2) of a delimited symbol by its venue's rule."""
    six = f"substr({symbol}, 1, 3)" if part == 1 else f"substr({symbol}, 4, 3)"
    return (f"CASE WHEN {exchange} = 'bitfinex' THEN "
            f"(CASE WHEN length({symbol}) = 6 THEN {six} ELSE {two_parts(symbol, ':', part)} END) "
            f"WHEN {exchange} = 'coinbase' THEN {two_parts(symbol, '-', part)} "
            f"WHEN {exchange} = 'kraken' THEN {two_parts(symbol, '/', part)} END")


def standardize(x: str) -> str:
    return f"CASE {x} WHEN 'BTC' THEN 'XBT' WHEN 'DOGE' THEN 'XDG' ELSE {x} END"


def venue_alias(exchange: str, x: str) -> str:
    return f"CASE WHEN {exchange} = 'hitbtc' AND {x} = 'USD' THEN 'USDT' ELSE {x} END"


def prices_tie(x: str, y: str) -> str:
    """Prices equal in magnitude, or finite and within 1e-9 of the larger."""
    return (f"(abs({x}) = abs({y}) OR isfinite({x}) AND isfinite({y}) "
            f"AND abs(abs({x}) - abs({y})) <= 1e-9 * greatest(abs({x}), abs({y})))")
