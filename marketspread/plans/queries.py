"""The library's jobs, each a function of (spark, folder of raw tables) -> DataFrame.

The folder holds the raw captures as Parquet: ``trade_records``,
``average_records``, ``feed_messages``, ``symbol_files`` and ``watchlist``.
Every job reads the whole tables it needs; parameters narrow a report (a
market, a reference venue, a time range), never the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspread.operators import activity, aliases, conversion
from marketspread.operators import catalog as cat
from marketspread.operators import deviation as dev
from marketspread.operators import keyed, prices, spreads, watermark
from marketspread.sources import feeds, symbols, topics
from marketspread.sources.tables import read_table


# --- shared inputs -----------------------------------------------------------

def decoded_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.decode_trade_records(read_table(spark, base_dir, "trade_records"))


def decoded_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.decode_average_records(read_table(spark, base_dir, "average_records"))


def stored_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed averages table as the averages topic leaves it."""
    return keyed.upsert_averages(decoded_averages(spark, base_dir))


def stored_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    return spreads.nonzero_spreads(stored_averages(spark, base_dir))


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return symbols.load_symbol_catalog(read_table(spark, base_dir, "symbol_files"))


def decoded_feed(spark: SparkSession, base_dir: str, venues=feeds.KNOWN_VENUES) -> DataFrame:
    return feeds.decode_feed(read_table(spark, base_dir, "feed_messages"), catalog(spark, base_dir), venues)


def all_deviation(spark: SparkSession, base_dir: str, refs: list[str] | None = None) -> DataFrame:
    return dev.deviation_from_averages(stored_averages(spark, base_dir), refs)


# --- topics ------------------------------------------------------------------

def read_trade_records(spark, base_dir):
    return topics.read_trade_records(read_table(spark, base_dir, "trade_records"))


def read_average_records(spark, base_dir):
    return topics.read_average_records(read_table(spark, base_dir, "average_records"))


# --- keyed tables and repeats ----------------------------------------------

def upsert_trades(spark, base_dir):
    return keyed.upsert_trades(decoded_trades(spark, base_dir))


def upsert_averages(spark, base_dir):
    return stored_averages(spark, base_dir)


def overwritten_fills(spark, base_dir):
    return keyed.overwritten_fills(decoded_trades(spark, base_dir))


def retried_trade_records(spark, base_dir):
    return keyed.retried_records(read_table(spark, base_dir, "trade_records"))


def average_conflicts(spark, base_dir):
    return keyed.average_conflicts(decoded_averages(spark, base_dir))


# --- prices ------------------------------------------------------------------

def minute_vwap(spark, base_dir):
    return prices.vwap(decoded_trades(spark, base_dir), 60)


def ticker_alias_candidates(spark, base_dir, max_gap: float = 0.01, min_minutes: int = 10):
    return aliases.ticker_alias_candidates(minute_vwap(spark, base_dir), max_gap, min_minutes)


def usd_price_comparison(spark, base_dir):
    return prices.usd_price_comparison(decoded_trades(spark, base_dir))


def hourly_vwap(spark, base_dir):
    return prices.vwap(decoded_trades(spark, base_dir), 3600)


def minute_volume(spark, base_dir):
    return prices.minute_volume(decoded_trades(spark, base_dir))


def price_candles(spark, base_dir, seconds: int = 60):
    return prices.price_candles(read_table(spark, base_dir, "trade_records"), seconds)


def _priced_trades(spark, base_dir):
    return prices.priced_trades(read_table(spark, base_dir, "trade_records"))


def trading_bursts(spark, base_dir, gap_seconds: float = 10, min_trades: int = 10):
    return activity.trading_bursts(_priced_trades(spark, base_dir), gap_seconds, min_trades)


def price_leads(spark, base_dir, horizon_seconds: float = 60):
    return activity.price_leads(_priced_trades(spark, base_dir), horizon_seconds)


def price_summaries(spark, base_dir):
    return activity.price_summaries(_priced_trades(spark, base_dir))


def triangle_rates(spark, base_dir):
    return conversion.triangle_rates(minute_vwap(spark, base_dir))


def best_conversion_route(spark, base_dir, target: str = "USD", max_steps: int = 3):
    return conversion.best_conversion_route(minute_vwap(spark, base_dir), target, max_steps)


def consensus_deviation(spark, base_dir):
    return prices.consensus_deviation(decoded_trades(spark, base_dir))


# --- spreads -----------------------------------------------------------------

def pairwise_spreads(spark, base_dir, venues: list[str] | None = None):
    return spreads.pairwise_spreads(stored_averages(spark, base_dir), venues)


def nonzero_spreads(spark, base_dir, venues: list[str] | None = None):
    return spreads.nonzero_spreads(stored_averages(spark, base_dir), venues)


def venue_pair_correlation(spark, base_dir):
    return spreads.venue_pair_correlation(stored_averages(spark, base_dir))


def venue_coverage(spark, base_dir):
    return spreads.venue_coverage(stored_averages(spark, base_dir))


def best_rate_per_minute(spark, base_dir):
    return spreads.best_rate_per_minute(stored_averages(spark, base_dir))


def cheapest_venue_share(spark, base_dir):
    return spreads.cheapest_venue_share(stored_averages(spark, base_dir))


def spread_runs(spark, base_dir):
    return spreads.spread_runs(stored_spreads(spark, base_dir))


def spread_persistence_summary(spark, base_dir):
    """Per market and venue pair: share of minutes with a spread, its direction, size and run lengths."""
    return spreads.spread_persistence_summary(stored_spreads(spark, base_dir))


# --- deviation ---------------------------------------------------------------

def counterparty_spreads(spark, base_dir, refs: list[str] | None = None):
    return dev.counterparty_spreads(stored_spreads(spark, base_dir), refs)


def attach_reference_price(spark, base_dir, refs: list[str] | None = None):
    averages = stored_averages(spark, base_dir)
    counterparty = dev.counterparty_spreads(spreads.nonzero_spreads(averages), refs)
    return dev.attach_reference_price(counterparty, averages)


def relative_deviation(spark, base_dir, refs: list[str] | None = None):
    return all_deviation(spark, base_dir, refs)


def shift_display_time(spark, base_dir, refs: list[str] | None = None):
    return dev.shift_display_time(all_deviation(spark, base_dir, refs))


def deviation_series(spark, base_dir, refs: list[str] | None = None, start_from=None, start_to=None):
    return dev.deviation_series(shift_display_time(spark, base_dir, refs), start_from, start_to)


def deviation_chart_data(spark, base_dir, market: str = "XBT/USD", ref: str = "coinbase"):
    base, quote = market.split("/", 1)
    averages = stored_averages(spark, base_dir).where((F.col("base") == base) & (F.col("quote") == quote))
    shifted = dev.shift_display_time(dev.deviation_from_averages(averages, [ref]))
    return dev.deviation_series(shifted).select("exchange", "label", "points")


def label_venues(spark, base_dir):
    return dev.label_venues(read_average_records(spark, base_dir))


def mean_deviation(spark, base_dir):
    return dev.mean_deviation(all_deviation(spark, base_dir))


def deviation_percentiles(spark, base_dir):
    return dev.deviation_percentiles(all_deviation(spark, base_dir))


def top_spreads(spark, base_dir, k: int = 100):
    return dev.top_spreads(all_deviation(spark, base_dir), k)


def reference_deviation_from_trades(spark, base_dir, base: str = "XBT", quote: str = "USD", ref: str = "coinbase"):
    """Minute by minute, each venue's deviation from ``ref`` for one market, from the raw trades.

    A record of the market with a known venue holds ``,BASE,QUOTE,`` in its
    key text (fields are kept exactly as written), so that substring test
    runs on the raw key and only the market's records are decoded.
    """
    records = read_table(spark, base_dir, "trade_records")
    records = records.where(F.col("key").cast("string").contains(f",{base},{quote},"))
    trades = topics.decode_trade_records(records).where((F.col("base") == base) & (F.col("quote") == quote))
    return dev.reference_deviation(prices.vwap(trades, 60), base, quote, ref)


def average_history(spark, base_dir, base: str = "XBT", quote: str = "USD", exchange: str = "coinbase"):
    """One venue's stored price series for one market, newest first.

    The series holds one row per minute, which bounds the single ordered task.
    """
    rows = stored_averages(spark, base_dir).where(
        (F.col("base") == base) & (F.col("quote") == quote) & (F.col("exchange") == exchange))
    w = Window.orderBy(F.col("start").desc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "start", "price")


def spread_history(spark, base_dir, base: str = "XBT", quote: str = "USD"):
    """All stored spreads of one market, newest first (at most one per venue pair and minute)."""
    rows = stored_spreads(spark, base_dir).where((F.col("base") == base) & (F.col("quote") == quote))
    w = Window.orderBy(F.col("start").desc(), F.col("exchanges").desc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "start", "exchanges", "diff")


# --- stream-order watermarks ---------------------------------------------------

def stream_vwap(spark, base_dir, delay_seconds: int = 60):
    return watermark.stream_vwap(read_table(spark, base_dir, "trade_records"), delay_seconds)


def late_trades(spark, base_dir, delay_seconds: int = 60):
    return watermark.late_trades(watermark.watermarked_trades(read_table(spark, base_dir, "trade_records"), delay_seconds))


def watermark_loss_by_delay(spark, base_dir, delays=(10, 60, 120, 300, 900)):
    return watermark.watermark_loss_by_delay(read_table(spark, base_dir, "trade_records"), list(delays))


def stream_batch_vwap_gap(spark, base_dir, delay_seconds: int = 60):
    return watermark.stream_batch_vwap_gap(read_table(spark, base_dir, "trade_records"), delay_seconds)


def late_window_repairs(spark, base_dir, delay_seconds: int = 60):
    """The recomputed averages of the windows that late records touched."""
    return watermark.late_window_repairs(read_table(spark, base_dir, "trade_records"), delay_seconds)


def stream_spreads(spark, base_dir, delay_seconds: int = 60):
    return watermark.stream_spreads(read_table(spark, base_dir, "average_records"), delay_seconds)


# --- symbols -----------------------------------------------------------------

def load_symbol_catalog(spark, base_dir):
    return catalog(spark, base_dir)


def standardize_tickers(spark, base_dir):
    return cat.standardize_tickers(catalog(spark, base_dir))


def apply_venue_aliases(spark, base_dir):
    return cat.apply_venue_aliases(catalog(spark, base_dir))


def list_markets(spark, base_dir):
    return cat.list_markets(read_table(spark, base_dir, "symbol_files"))


def shared_markets(spark, base_dir):
    return cat.shared_markets(catalog(spark, base_dir))


def spread_series_inventory(spark, base_dir):
    return cat.spread_series_inventory(cat.shared_markets(catalog(spark, base_dir)))


def inverse_markets(spark, base_dir):
    return cat.inverse_markets(catalog(spark, base_dir))


def catalog_audit(spark, base_dir):
    return cat.catalog_audit(read_table(spark, base_dir, "symbol_files"))


def resolve_watchlist(spark, base_dir):
    return cat.resolve_watchlist(read_table(spark, base_dir, "watchlist"), catalog(spark, base_dir))


# --- feeds -------------------------------------------------------------------

def _decoded_venues(spark, base_dir, venues):
    return feeds.normalized_trades(decoded_feed(spark, base_dir, venues))


def decode_binance(spark, base_dir):
    return _decoded_venues(spark, base_dir, feeds.BINANCE_VENUES)


def decode_bitfinex(spark, base_dir):
    return _decoded_venues(spark, base_dir, ("bitfinex",))


def decode_coinbase(spark, base_dir):
    return _decoded_venues(spark, base_dir, ("coinbase",))


def decode_hitbtc(spark, base_dir):
    return _decoded_venues(spark, base_dir, ("hitbtc",))


def decode_kraken(spark, base_dir):
    return _decoded_venues(spark, base_dir, ("kraken",))


def normalize_feed_messages(spark, base_dir):
    return feeds.normalized_trades(decoded_feed(spark, base_dir))


def recover_missed_trades(spark, base_dir):
    return feeds.recover_missed_trades(read_table(spark, base_dir, "feed_messages"), catalog(spark, base_dir))


def resolve_symbols(spark, base_dir):
    return feeds.resolve_symbols(read_table(spark, base_dir, "feed_messages"), catalog(spark, base_dir))


def buy_sell_pressure(spark, base_dir):
    return feeds.buy_sell_pressure(decoded_feed(spark, base_dir))


def symbol_list_drift(spark, base_dir):
    return feeds.symbol_list_drift(read_table(spark, base_dir, "feed_messages"), catalog(spark, base_dir))


def split_symbols(spark, base_dir):
    return feeds.split_symbols(read_table(spark, base_dir, "feed_messages"))


def subscribed_trades(spark, base_dir):
    return feeds.subscribed_trades(normalize_feed_messages(spark, base_dir), read_table(spark, base_dir, "watchlist"))

