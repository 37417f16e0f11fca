"""The per-venue symbol catalog, built from the venues' text lists.

``symbol_files`` holds one row per file (``<venue>.pair``, ``.base`` or
``.quote``) with its whole text.  Venues that ship ``.base`` and ``.quote``
lists resolve undelimited symbols by line number; the other venues split
their ``.pair`` lines by rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspread.functions.tickers import canonical, split_by_rule


def symbol_lines(symbol_files: DataFrame) -> DataFrame:
    """One row per line: exchange, kind ('pair', 'base', 'quote'), n (from 1), text.

    The body is split on newline; the one empty item after a final newline is
    dropped, and lines are not trimmed.
    """
    name = F.col("file_name")
    body = F.col("body")
    trimmed = F.when(body.endswith("\n"), F.expr("substring(body, 1, length(body) - 1)")).otherwise(body)
    return symbol_files.select(
        F.regexp_extract(name, r"^(.*)\.([^.]*)$", 1).alias("exchange"),
        F.regexp_extract(name, r"^(.*)\.([^.]*)$", 2).alias("kind"),
        F.posexplode(F.split(trimmed, "\n")).alias("pos", "text"),
    ).select("exchange", "kind", (F.col("pos") + 1).alias("n"), "text")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per venue: n_pair, n_base, n_quote line counts (null when the file is absent)."""
    return lines.groupBy("exchange").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("n"))).alias(f"n_{k}") for k in ("pair", "base", "quote")],
        *[F.max(F.when(F.col("kind") == k, F.lit(True))).alias(f"has_{k}") for k in ("pair", "base", "quote")],
    )


def aligned_lines(lines: DataFrame) -> DataFrame:
    """Lines n of ``.pair``, ``.base`` and ``.quote`` side by side, per venue.

    A conditional aggregation stands in for three joins on (exchange, n).
    Missing files or lines give nulls.
    """
    return lines.groupBy("exchange", "n").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("text"))).alias(k) for k in ("pair", "base", "quote")]
    )


def dictionary_venues(lines: DataFrame) -> DataFrame:
    """Venues that ship both ``.base`` and ``.quote`` lists."""
    counts = line_counts(lines)
    return counts.where(F.col("has_base") & F.col("has_quote")).select("exchange")


def load_symbol_catalog(symbol_files: DataFrame) -> DataFrame:
    """exchange, symbol, listed_base, listed_quote, base, quote: one row per venue and symbol.

    Dictionary venues zip line n of the three lists, up to the shortest list,
    and the last line of a repeated symbol wins.  Rule venues split each
    ``.pair`` line; lines that give no two non-empty parts are left out.
    Canonical tickers apply the venue aliases, then the global ones.
    """
    lines = symbol_lines(symbol_files)
    aligned = aligned_lines(lines).join(F.broadcast(line_counts(lines)), "exchange")
    is_dict = F.coalesce(F.col("has_base") & F.col("has_quote"), F.lit(False))
    split = split_by_rule(F.col("exchange"), F.col("pair"))
    listed = (
        aligned.where(F.col("pair").isNotNull())
        .select(
            "exchange",
            "n",
            F.col("pair").alias("symbol"),
            F.when(is_dict, F.col("base")).otherwise(split.getField("base")).alias("listed_base"),
            F.when(is_dict, F.col("quote")).otherwise(split.getField("quote")).alias("listed_quote"),
        )
        .where(F.col("listed_base").isNotNull() & F.col("listed_quote").isNotNull())
    )
    last = listed.groupBy("exchange", "symbol").agg(
        F.max_by(F.struct("listed_base", "listed_quote"), F.col("n")).alias("listing")
    )
    return last.select(
        "exchange",
        "symbol",
        F.col("listing.listed_base").alias("listed_base"),
        F.col("listing.listed_quote").alias("listed_quote"),
        canonical(F.col("exchange"), F.col("listing.listed_base")).alias("base"),
        canonical(F.col("exchange"), F.col("listing.listed_quote")).alias("quote"),
    )


# --- DuckDB formulations --------------------------------------------------------

def _symbol_sql() -> dict[str, str]:
    from marketspread.functions import sqltext as s
    lines = r"""lines AS (
  SELECT regexp_extract(file_name, '^(.*)\.([^.]*)$', 1) AS exchange,
         regexp_extract(file_name, '^(.*)\.([^.]*)$', 2) AS kind,
         unnest(generate_series(1, len(parts))) AS n, unnest(parts) AS text
  FROM (SELECT file_name,
               string_split(CASE WHEN suffix(body, chr(10)) THEN body[1:length(body) - 1] ELSE body END,
                            chr(10)) AS parts
        FROM symbol_files)),
counts AS (
  SELECT exchange, max(n) FILTER (WHERE kind = 'pair') AS n_pair, max(n) FILTER (WHERE kind = 'base') AS n_base,
         max(n) FILTER (WHERE kind = 'quote') AS n_quote,
         bool_or(kind = 'base') AND bool_or(kind = 'quote') AS is_dict,
         bool_or(kind = 'pair') AND bool_or(kind = 'base') AND bool_or(kind = 'quote') AS has_all
  FROM lines GROUP BY exchange),
aligned AS (
  SELECT exchange, n, max(text) FILTER (WHERE kind = 'pair') AS pair,
         max(text) FILTER (WHERE kind = 'base') AS base, max(text) FILTER (WHERE kind = 'quote') AS quote
  FROM lines GROUP BY exchange, n)"""
    listed = f"""{lines},
listed AS (
  SELECT a.exchange, a.n, a.pair AS symbol,
         CASE WHEN c.is_dict THEN a.base ELSE {s.rule_split('a.exchange', 'a.pair', 1)} END AS listed_base,
         CASE WHEN c.is_dict THEN a.quote ELSE {s.rule_split('a.exchange', 'a.pair', 2)} END AS listed_quote
  FROM aligned a JOIN counts c USING (exchange)
  WHERE a.pair IS NOT NULL),
catalog AS (
  SELECT exchange, symbol, listed_base, listed_quote,
         {s.standardize(s.venue_alias('exchange', 'listed_base'))} AS base,
         {s.standardize(s.venue_alias('exchange', 'listed_quote'))} AS quote
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol ORDER BY n DESC) AS rn
        FROM listed WHERE listed_base IS NOT NULL AND listed_quote IS NOT NULL)
  WHERE rn = 1)"""
    markets = f"""{lines},
market_lines AS (
  SELECT a.exchange,
         CASE WHEN c.is_dict THEN a.base ELSE {s.rule_split('a.exchange', 'a.pair', 1)} END AS b,
         CASE WHEN c.is_dict THEN a.quote ELSE {s.rule_split('a.exchange', 'a.pair', 2)} END AS q
  FROM aligned a JOIN counts c USING (exchange))"""
    return {
        "CATALOG_CTE": listed,
        "LOAD_SYMBOL_CATALOG_SQL": f"WITH {listed}\nSELECT * FROM catalog",
        "STANDARDIZE_TICKERS_SQL": f"""WITH {listed}
SELECT exchange, symbol, {s.standardize('listed_base')} AS base, {s.standardize('listed_quote')} AS quote
FROM catalog""",
        "APPLY_VENUE_ALIASES_SQL": f"""WITH {listed}
SELECT exchange, symbol, {s.venue_alias('exchange', 'listed_base')} AS base,
       {s.venue_alias('exchange', 'listed_quote')} AS quote
FROM catalog""",
        "SHARED_MARKETS_SQL": f"""WITH {listed}
SELECT base, quote, list_sort(list(DISTINCT exchange)) AS venues, count(DISTINCT exchange)::INT AS n_venues
FROM catalog GROUP BY base, quote HAVING count(DISTINCT exchange) >= 2""",
        "SPREAD_SERIES_INVENTORY_SQL": f"""WITH {listed},
mv AS (SELECT DISTINCT base, quote, exchange FROM catalog),
shared AS (SELECT base, quote FROM mv GROUP BY base, quote HAVING count(*) >= 2)
SELECT x.base, x.quote, x.exchange || ' ' || y.exchange AS exchanges
FROM mv x JOIN mv y ON x.base = y.base AND x.quote = y.quote AND x.exchange < y.exchange
JOIN shared s ON s.base = x.base AND s.quote = x.quote""",
        "INVERSE_MARKETS_SQL": f"""WITH {listed},
v AS (SELECT base, quote, list_sort(list(DISTINCT exchange)) AS venues FROM catalog GROUP BY base, quote)
SELECT d.base, d.quote, d.venues AS direct_venues, i.venues AS inverse_venues
FROM v d JOIN v i ON d.base = i.quote AND d.quote = i.base
WHERE d.base < d.quote""",
        "LIST_MARKETS_SQL": f"""WITH {markets},
p AS (SELECT exchange, {s.standardize(s.venue_alias('exchange', 'b'))} || '/' ||
                       {s.standardize(s.venue_alias('exchange', 'q'))} AS pair
      FROM market_lines WHERE b IS NOT NULL AND q IS NOT NULL)
SELECT exchange, (row_number() OVER (PARTITION BY exchange ORDER BY pair COLLATE C))::INT AS position, pair
FROM p""",
        "CATALOG_AUDIT_SQL": f"""WITH {lines},
dict AS (SELECT exchange, n_pair, n_base, n_quote, least(n_pair, n_base, n_quote) AS shortest
         FROM counts WHERE has_all)
SELECT exchange, 'length_mismatch' AS kind, NULL::VARCHAR AS symbol,
       [n_pair::INT, n_base::INT, n_quote::INT] AS lines
FROM dict WHERE n_pair <> n_base OR n_pair <> n_quote
UNION ALL
SELECT l.exchange, 'duplicate_symbol', l.text, list_sort(list(l.n::INT))
FROM lines l JOIN dict USING (exchange) WHERE l.kind = 'pair'
GROUP BY l.exchange, l.text HAVING count(*) >= 2
UNION ALL
SELECT a.exchange, 'not_base_plus_quote', a.pair, list_sort(list(a.n::INT))
FROM aligned a JOIN dict d USING (exchange)
WHERE a.n <= d.shortest AND a.pair <> a.base || a.quote
GROUP BY a.exchange, a.pair""",
        "RESOLVE_WATCHLIST_SQL": f"""WITH {listed},
w AS (SELECT exchange, CASE WHEN exchange = 'kraken' THEN upper(symbol) ELSE symbol END AS symbol, count(*) AS entries
      FROM watchlist GROUP BY ALL)
SELECT w.exchange, w.symbol, w.entries, c.symbol IS NOT NULL AS known,
       CASE WHEN c.symbol IS NOT NULL THEN c.base
            WHEN w.exchange IN ('bitfinex', 'coinbase', 'kraken')
            THEN {s.standardize(s.rule_split('w.exchange', 'w.symbol', 1))} END AS base,
       CASE WHEN c.symbol IS NOT NULL THEN c.quote
            WHEN w.exchange IN ('bitfinex', 'coinbase', 'kraken')
            THEN {s.standardize(s.rule_split('w.exchange', 'w.symbol', 2))} END AS quote
FROM w LEFT JOIN catalog c ON c.exchange = w.exchange AND c.symbol = w.symbol""",
    }


_SQL = _symbol_sql()
CATALOG_CTE = _SQL["CATALOG_CTE"]
LOAD_SYMBOL_CATALOG_SQL = _SQL["LOAD_SYMBOL_CATALOG_SQL"]
STANDARDIZE_TICKERS_SQL = _SQL["STANDARDIZE_TICKERS_SQL"]
APPLY_VENUE_ALIASES_SQL = _SQL["APPLY_VENUE_ALIASES_SQL"]
SHARED_MARKETS_SQL = _SQL["SHARED_MARKETS_SQL"]
SPREAD_SERIES_INVENTORY_SQL = _SQL["SPREAD_SERIES_INVENTORY_SQL"]
INVERSE_MARKETS_SQL = _SQL["INVERSE_MARKETS_SQL"]
LIST_MARKETS_SQL = _SQL["LIST_MARKETS_SQL"]
CATALOG_AUDIT_SQL = _SQL["CATALOG_AUDIT_SQL"]
RESOLVE_WATCHLIST_SQL = _SQL["RESOLVE_WATCHLIST_SQL"]
