"""Hand-built messages, records and symbol lists with known results."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketspread.operators import catalog as cat
from marketspread.schemas import FEED_MESSAGES, SYMBOL_FILES, TOPIC_RECORDS
from marketspread.sources import feeds, symbols, topics

UTC = timezone.utc

# Symbol lists shaped like the venues' own files; made up for the test.
SYMBOL_FILES_ROWS = [
    ("binance.pair", "BTCUSDT\nDOGEBTC\nBTCBBTC\nETHBTC\nETHBTC\n"),
    ("binance.base", "BTC\nDOGE\nBTCB\nETH\nXRP\nEXTRA\n"),
    ("binance.quote", "USDT\nBTC\nBTC\nBTC\nBTC"),
    ("binance_us.pair", "USDTUSD\n"),
    ("binance_us.base", "USDT\n"),
    ("binance_us.quote", "USD\n"),
    ("hitbtc.pair", "USDTUSD\nDOGEUSD\nBTCTUSD\nBATUSD\nXRPUSDT\n"),
    ("hitbtc.base", "USD\nDOGE\nBTC\nBAT\nXRP\n"),
    ("hitbtc.quote", "TUSD\nUSD\nTUSD\nUSD\nUSD\n"),
    ("bitfinex.pair", "BTCUST\nBTC:CNHT\nBADSYMBOL\nDUSK:USD\n"),
    ("coinbase.pair", "BTC-USD\nETH-DAI\n"),
    ("kraken.pair", "XDG/XBT\nDAI/ETH\n"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return symbols.load_symbol_catalog(spark.createDataFrame(SYMBOL_FILES_ROWS, SYMBOL_FILES)).cache()


def _by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_catalog_resolves_per_venue_and_applies_aliases(catalog):
    rows = _by_key(catalog, "exchange", "symbol")
    expect = {
        ("binance", "BTCUSDT"): ("XBT", "USDT"),
        ("binance", "DOGEBTC"): ("XDG", "XBT"),
        ("binance", "BTCBBTC"): ("BTCB", "XBT"),
        ("binance", "ETHBTC"): ("XRP", "XBT"),  # a repeated symbol: the last line wins
        ("binance_us", "USDTUSD"): ("USDT", "USD"),
        ("hitbtc", "USDTUSD"): ("USDT", "TUSD"),
        ("hitbtc", "DOGEUSD"): ("XDG", "USDT"),
        ("hitbtc", "BTCTUSD"): ("XBT", "TUSD"),
        ("hitbtc", "BATUSD"): ("BAT", "USDT"),
        ("hitbtc", "XRPUSDT"): ("XRP", "USDT"),
        ("bitfinex", "BTCUST"): ("XBT", "UST"),
        ("bitfinex", "BTC:CNHT"): ("XBT", "CNHT"),
        ("bitfinex", "DUSK:USD"): ("DUSK", "USD"),
        ("coinbase", "BTC-USD"): ("XBT", "USD"),
        ("coinbase", "ETH-DAI"): ("ETH", "DAI"),
        ("kraken", "XDG/XBT"): ("XDG", "XBT"),
        ("kraken", "DAI/ETH"): ("DAI", "ETH"),
    }
    assert {k: (v["base"], v["quote"]) for k, v in rows.items()} == expect
    assert rows[("hitbtc", "USDTUSD")]["listed_base"] == "USD"


def test_standardize_is_idempotent_and_whole_value(spark):
    df = spark.createDataFrame([("BTC",), ("WBTC",), ("BTCB",), ("btc",), ("DOGE",), (None,)], "t string")
    once = df.select(cat.standardize(F.col("t")).alias("t"))
    twice = once.select(cat.standardize(F.col("t")).alias("t"))
    assert [r.t for r in once.collect()] == ["XBT", "WBTC", "BTCB", "btc", "XDG", None]
    assert [r.t for r in twice.collect()] == [r.t for r in once.collect()]


def test_catalog_audit(spark):
    audit = cat.catalog_audit(spark.createDataFrame(SYMBOL_FILES_ROWS, SYMBOL_FILES))
    rows = {(r.exchange, r.kind, r.symbol): r.lines for r in audit.collect()}
    assert rows[("binance", "length_mismatch", None)] == [5, 6, 5]
    assert rows[("binance", "duplicate_symbol", "ETHBTC")] == [4, 5]
    assert rows[("binance", "not_base_plus_quote", "ETHBTC")] == [5]
    assert ("hitbtc", "not_base_plus_quote", "USDTUSD") not in rows
    assert rows[("hitbtc", "not_base_plus_quote", "XRPUSDT")] == [5]
    assert ("hitbtc", "not_base_plus_quote", "BTCTUSD") not in rows


def test_inverse_and_shared_markets(spark, catalog):
    inverse = cat.inverse_markets(catalog).collect()
    assert [(r.base, r.quote, r.direct_venues, r.inverse_venues) for r in inverse] == [
        ("DAI", "ETH", ["kraken"], ["coinbase"])]
    shared = {(r.base, r.quote): r.venues for r in cat.shared_markets(catalog).collect()}
    assert shared[("XDG", "XBT")] == ["binance", "kraken"]
    assert ("XBT", "USD") not in shared


# Venue messages as the feeds send them; made up for the test.
MESSAGES = [
    (1, "binance", '{"stream":"x","data":{"e":"trade","s":"BTCUSDT","t":7,"T":1579521605123,"p":"8650.10","q":"0.5"}}'),
    (2, "binance", '{"data":{"s":"NOSUCH","T":1579521605123,"p":"1","q":"1"}}'),
    (3, "binance", '{"result":null,"id":1}'),
    (4, "binance", ""),
    (5, "binance", '{"data":{"s":"BTCUSDT","T":15795216'),
    (6, "bitfinex", '{"mts":1579521606000,"price":8651.0,"amount":-0.25,"symbol":"tBTCUSD"}'),
    (7, "bitfinex", '{"mts":1579521607000,"price":0.04,"amount":100,"symbol":"tDUSK:USD"}'),
    (8, "bitfinex", '{"event":"info","version":2}'),
    (9, "bitfinex", '{"mts":1579521607000,"price":1,"amount":1,"symbol":"tBADSYMBOL"}'),
    (10, "coinbase", '{"type":"match","time":"2020-01-20T12:00:08.123456Z","price":"8652","size":"0.1","product_id":"BTC-USD"}'),
    (11, "coinbase", '{"type":"last_match","time":"2020-01-20T12:00:08Z","price":"1","size":"1","product_id":"BTC-USD"}'),
    (12, "coinbase", '{"type":"match","time":"not a time","price":"1","size":"1","product_id":"BTC-USD"}'),
    (13, "hitbtc", '["updateTrades","DOGEUSD",{"data":[{"timestamp":"2020-01-20T12:00:09.500Z","price":"0.0023","quantity":"1000"},{"timestamp":"2020-01-20T12:00:09.600Z","price":"oops","quantity":"1"}]}]'),
    (14, "hitbtc", '["snapshotTrades","DOGEUSD",{"data":[{"timestamp":"2020-01-20T11:00:00.000Z","price":"1","quantity":"1"}]}]'),
    (15, "kraken", '[42,[["8653.5","0.2","1579521610.123456","b"],["8654","0.3","1579521611.5","s"]],"trade","XBT/USD"]'),
    (16, "kraken", '{"event":"heartbeat"}'),
    (15, "kraken", '[42,[["8653.5","0.2","1579521610.123456","b"],["8654","0.3","1579521611.5","s"]],"trade","XBT/USD"]'),
    (17, "elsewhere", '{"data":{"s":"BTCUSDT","T":1,"p":"1","q":"1"}}'),
]


@pytest.fixture(scope="module")
def decoded(spark, catalog):
    received = datetime(2020, 1, 20, 12, 1, tzinfo=UTC)
    rows = [(m, received, ex, p) for m, ex, p in MESSAGES]
    return feeds.decode_feed(spark.createDataFrame(rows, FEED_MESSAGES), catalog).cache()


def _t(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_feed_trades(decoded):
    trades = feeds.normalized_trades(decoded).select(
        "msg_id", "item", "exchange", "base", "quote", F.unix_micros("time").alias("us"), "price", "quantity")
    got = {(r.msg_id, r.item): (r.base, r.quote, r.us, r.price, r.quantity) for r in trades.collect()}

    def us(text):
        return int(_t(text).timestamp() * 1_000_000 + 0.5)

    assert got == {
        (1, 1): ("XBT", "USDT", us("2020-01-20 12:00:05.123"), 8650.1, 0.5),
        (6, 1): ("XBT", "USD", us("2020-01-20 12:00:06"), 8651.0, 0.25),
        (7, 1): ("DUSK", "USD", us("2020-01-20 12:00:07"), 0.04, 100.0),
        (10, 1): ("XBT", "USD", us("2020-01-20 12:00:08.123456"), 8652.0, 0.1),
        (13, 1): ("XDG", "USDT", us("2020-01-20 12:00:09.5"), 0.0023, 1000.0),
        (15, 1): ("XBT", "USD", us("2020-01-20 12:00:10.123456"), 8653.5, 0.2),
        (15, 2): ("XBT", "USD", us("2020-01-20 12:00:11.5"), 8654.0, 0.3),
    }


def test_feed_rejects(decoded):
    rejects = {(r.msg_id, r.item): r.reason for r in feeds.feed_rejects(decoded).collect()}
    assert rejects == {
        (2, 1): "unknown_symbol",
        (5, None): "unparsable",
        (9, 1): "unknown_symbol",
        (12, 1): "bad_field",
        (13, 2): "bad_field",
    }


def test_malformed_items_leave_the_trades_beside_them(spark, catalog):
    received = datetime(2020, 1, 20, 12, 1, tzinfo=UTC)
    # Batches made up for the test, each with one trade and items that are none.
    good = '{"id":1,"timestamp":"2020-01-20T12:00:09Z","price":"1","quantity":"2"}'
    messages = [
        (1, received, "hitbtc", f'["updateTrades","DOGEUSD",{{"data":[7,{good}]}}]'),
        (2, received, "kraken", '[42,[["1","2","1579521610","b"],"oops",{},null],"trade","XBT/USD"]'),
        (3, received, "kraken", '[42,"oops","trade","XBT/USD"]'),
    ]
    decoded = feeds.decode_feed(spark.createDataFrame(messages, FEED_MESSAGES), catalog)
    assert {(r.msg_id, r.item): r.reason for r in decoded.collect()} == {
        (1, 1): "bad_field", (1, 2): None, (2, 1): None, (2, 2): "bad_field", (2, 3): "bad_field", (2, 4): "bad_field"}


def test_trades_that_only_a_snapshot_holds(spark, catalog):
    at = lambda minute: datetime(2020, 1, 20, 12, minute, tzinfo=UTC)
    trade = lambda n, price=1: f'{{"id":{n},"timestamp":"2020-01-20T12:00:09Z","price":"{price}","quantity":"2"}}'
    hitbtc = lambda kind, *trades: f'["{kind}","DOGEUSD",{{"data":[{",".join(trades)}]}}]'
    coinbase = lambda kind, n: f'{{"type":"{kind}","trade_id":{n},"time":"2020-01-20T12:00:08Z","price":"8652","size":"0.1","product_id":"BTC-USD"}}'
    messages = [
        (1, at(1), "hitbtc", hitbtc("updateTrades", trade(1))),
        (2, at(5), "hitbtc", hitbtc("snapshotTrades", trade(1), trade(2, 5), trade(3, '"x"'), trade('null'))),
        (3, at(4), "hitbtc", hitbtc("snapshotTrades", trade(4), trade(2, 6))),
        (4, at(4), "coinbase", coinbase("last_match", 2)), (5, at(3), "coinbase", coinbase("last_match", 9)), (6, at(9), "coinbase", coinbase("match", 9)),
    ]
    messages = [(m, t, ex, p.replace('""x""', '"x"')) for m, t, ex, p in messages]
    found = feeds.recover_missed_trades(spark.createDataFrame(messages, FEED_MESSAGES), catalog)
    assert sorted((r.exchange, r.trade_id, r.msg_id, r.item, r.price) for r in found.collect()) == [
        ("coinbase", 2, 4, 1, 8652.0), ("hitbtc", 2, 3, 2, 6.0), ("hitbtc", 4, 3, 1, 1.0)]


# Topic records as the producers print them; made up for the test.
TRADE_RECORDS = [
    ("2020-01-20 12:00:05.123000+00:00,XBT,USDT,binance", "8650.10,0.5"),
    ("2020-01-20 12:00:06+00:00,XBT,USD,bitfinex", "1e-08,0.25"),
    ("2020-01-20 12:00:06+00:00,XBT", "oops"),
    (" 2020-01-20 12:00:07 ,ETH,XBT,kraken", " NaN , inf "),
    ("2020-01-20 12:00:07,ETH,XBT,kraken,extra", "1d,2"),
    (None, None),
]


def test_read_trade_records(spark):
    rows = [(k.encode() if k else None, v.encode() if v else None, "all", 0, i, datetime(2020, 1, 20, tzinfo=UTC), 0)
            for i, (k, v) in enumerate(TRADE_RECORDS)]
    df = topics.read_trade_records(spark.createDataFrame(rows, TOPIC_RECORDS)).orderBy("offset")
    out = [(r.base, r.quote, r.exchange, r.price, r.quantity, r.time is not None) for r in df.collect()]
    assert out[0] == ("XBT", "USDT", "binance", 8650.1, 0.5, True)
    assert out[1] == ("XBT", "USD", "bitfinex", 1e-08, 0.25, True)
    assert out[2] == ("XBT", None, None, None, None, True)
    assert out[3][:3] == ("ETH", "XBT", "kraken") and out[3][4] == float("inf") and out[3][3] != out[3][3]
    assert out[4] == ("ETH", "XBT", "kraken", None, 2.0, True)
    assert out[5] == (None, None, None, None, None, False)


def test_record_rejects_and_round_trip(spark):
    rows = [(k.encode() if k else None, v.encode() if v else None, "all", 0, i, datetime(2020, 1, 20, tzinfo=UTC), 0)
            for i, (k, v) in enumerate(TRADE_RECORDS)]
    records = spark.createDataFrame(rows, TOPIC_RECORDS)
    reasons = {r.offset: r.reason for r in topics.trade_record_reasons(records).collect()}
    assert reasons == {0: None, 1: None, 2: "bad_key", 3: "bad_value", 4: "bad_key", 5: "bad_key"}
    decoded = topics.read_trade_records(records).where(F.col("offset") < 2)
    encoded = topics.encode_trade_records(decoded, "offset").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("all").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    again = topics.read_trade_records(encoded)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, decoded.collect()))


def test_decoding_is_compiled(spark, catalog, capsys):
    # Made up for the test.
    feed = spark.createDataFrame([(1, "kraken", "{}", datetime(2026, 3, 2, tzinfo=UTC))],
                                 "msg_id long, exchange string, payload string, received_at timestamp")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        feeds.decode_feed(feed, catalog).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000


def test_unreadable_messages_are_told_from_empty_ones(spark):
    payloads = [None, "", " \t\r\n\f\u000b", "  ", "{", '{"a": 1} ']
    rows = [("kraken", n, p, datetime(2026, 3, 2, tzinfo=UTC)) for n, p in enumerate(payloads)]
    feed = spark.createDataFrame(rows, "exchange string, msg_id long, payload string, received_at timestamp")
    for once in (False, True):
        parsed = _by_key(feeds.parse_messages(feed, once=once), "msg_id")
        assert [parsed[n,]["kind"] for n in range(len(payloads))] == [None, None, None, "unparsable", "unparsable", None]
