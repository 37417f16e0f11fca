"""Small tables with results worked out by hand.  All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketspread.operators import keyed, prices
from marketspread.schemas import FEED_MESSAGES, SYMBOL_FILES
from marketspread.sources import feeds, symbols

NOON = datetime(2020, 3, 2, 12, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


@pytest.fixture()
def trades(spark):
    """Build decoded trades from (seconds, base, quote, exchange, price, quantity), written in this order."""
    schema = ("time timestamp, base string, quote string, exchange string, price double, quantity double, "
              "partition int, offset long, broker_time timestamp")

    def build(*rows):
        return spark.createDataFrame([(at(r[0]), *r[1:], 0, k, at(600 + k)) for k, r in enumerate(rows)], schema)

    return build


def test_overwritten_fills(trades):
    df = trades(
        (1.0001, "A", "USD", "x", 1.0, 1.0), (1.0002, "A", "USD", "x", 2.0, 1.0), (1.0009, "A", "USD", "x", 3.0, 1.0),
        (1.001, "A", "USD", "x", 4.0, 1.0), (1.0001, "A", "USD", "y", 5.0, 1.0))
    got = {(r.offset, r.price, r.kept_offset) for r in keyed.overwritten_fills(df).collect()}
    assert got == {(0, 1.0, 2), (1, 2.0, 2)}


def test_retried_records(spark):
    rows = [(b"k", b"v", 5, 0, 0), (b"k", b"v", 3, 1, 7), (b"k", b"w", 1, 0, 1), (None, b"v", 1, 0, 2), (None, b"v", 2, 0, 3),
            (b"k", None, 1, 0, 4), (b"k", b"v", 3, 1, 8)]
    df = spark.createDataFrame(rows, "key binary, value binary, s long, partition int, offset long")
    got = {tuple(r) for r in keyed.retried_records(df.withColumn("timestamp", F.timestamp_seconds("s"))).collect()}
    assert got == {(0, 0, 1, 7), (1, 8, 1, 7), (0, 3, 0, 2)}


def test_consensus_deviation(trades):
    df = trades(
        (0, "A", "USD", "x", 10.0, 3.0), (59, "A", "USD", "y", 20.0, 1.0),  # consensus 50 / 4
        (60, "A", "USD", "x", 10.0, 1.0), (0, "B", "USD", "x", 10.0, 1.0))  # one venue only
    got = {r.exchange: (r.venue_price, r.consensus, r.deviation) for r in prices.consensus_deviation(df).collect()}
    assert got == {"x": (10.0, 12.5, -0.2), "y": (20.0, 12.5, 0.6)}


def test_usd_price_comparison(trades):
    df = trades(
        (0, "A", "EUR", "x", 7.0, 1.0),  # no rate yet
        (60, "EUR", "USD", "x", 1.0, 1.0), (61, "EUR", "USD", "y", 2.0, 3.0),  # 1.75 a euro
        (70, "A", "EUR", "x", 4.0, 1.0), (70, "A", "USD", "y", 3.5, 1.0),
        (180, "A", "EUR", "x", 8.0, 1.0),  # the rate of two minutes before
        (180, "A", "USD", "y", 0.0, 1.0), (180, "A", "USD", "z", float("nan"), 1.0))
    rows = prices.usd_price_comparison(df).where("base = 'A'").collect()
    minute = lambda t: round(t.replace(tzinfo=None).timestamp() - rows[0].start.replace(tzinfo=None).timestamp())
    got = {(r.exchange, r.usd_price, r.over_cheapest, minute(r.rate_start) - minute(r.start)) for r in rows}
    assert got == {("x", 7.0, 2.0, 0), ("y", 3.5, 1.0, 0), ("x", 14.0, 1.0, -120)}


def test_symbol_list_drift(spark):
    catalog = symbols.load_symbol_catalog(spark.createDataFrame(
        [("binance.pair", "BTCUSDT,ETHUSDT"), ("binance.base", "BTC,ETH"), ("binance.quote", "USDT,USDT")], SYMBOL_FILES))
    trade = '{"data":{"s":"%s","T":%s,"p":"1","q":"1"}}'
    texts = [trade % ("NEWUSDT", 1583107200000), trade % ("NEWUSDT", '"soon"'), trade % ("", 1583107200000), '{"result":null,"id":1}']
    feed = spark.createDataFrame([(k, NOON, "binance", t) for k, t in enumerate(texts)] + [(0, NOON, "binance", texts[0])], FEED_MESSAGES)
    found = {r.symbol: (r.listed, r.trades, r.last_trade is not None) for r in feeds.symbol_list_drift(feed, catalog).collect()}
    assert found.pop("NEWUSDT") == (False, 2, True)
    assert found and all(v == (True, 0, False) for v in found.values())
