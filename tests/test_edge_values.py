"""Messages and values at the edges of their ranges.  All of them are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketspread.functions.parsing import is_json, parse_epoch_millis, parse_epoch_seconds
from marketspread.functions.timeutil import record_time_text
from marketspread.operators.spreads import spread_runs
from marketspread.operators.watermark import _same_price
from marketspread.schemas import FEED_MESSAGES, SYMBOL_FILES
from marketspread.sources import feeds, symbols

AT = datetime(2020, 3, 2, 13, tzinfo=timezone.utc)


def test_only_whole_json_values_are_json(spark):
    good = ['"pong"', "null", "42", "true", "[]", ' {"a": 1} ', '{"a":1,"A":2}']
    bad = ["{'a':1}", '{"a":1} x', '{"a":1},{"b":2}', '{"a":', "pong", '{"a":1}{"a":1}', "1,2"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json(F.col("t")).alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_epochs_outside_the_calendar_are_null(spark):
    df = spark.createDataFrame([("15831072000000000", "1583107200000000"), ("1583107200000", "1583107200.5")], "m string, s string")
    got = df.select(parse_epoch_millis(F.col("m")), parse_epoch_seconds(F.col("s"))).collect()
    assert tuple(got[0]) == (None, None) and None not in tuple(got[1])


def test_feeds_survive_bad_fields(spark):
    catalog = symbols.load_symbol_catalog(
        spark.createDataFrame([("binance.pair", "BTCUSDT"), ("binance.base", "BTC"), ("binance.quote", "USDT")], SYMBOL_FILES)
    )
    trade = '{"data":{"s":"BTCUSDT","T":%s,"p":"%s","q":"1"}}'
    texts = [trade % (1583107200000, "5"), trade % (15831072000000000, "5"), trade % (1583107200000, "NaN"), trade % (1583107200000, "inf"),
             '"pong"', "42", (trade % (1583107200000, "5")) + " tail", (trade % (1583107200000, "5")).replace('"', "'")]
    feed = spark.createDataFrame([(k, AT, "binance", t) for k, t in enumerate(texts)], FEED_MESSAGES)
    assert [r.msg_id for r in feeds.normalize_feed_messages(feed, catalog).collect()] == [0]
    rejects = {r.msg_id: r.reason for r in feeds.feed_rejects(feeds.decode_feed(feed, catalog)).collect()}
    assert rejects == {1: "bad_field", 2: "bad_field", 3: "bad_field", 6: "unparsable", 7: "unparsable"}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_record_times_are_utc_in_any_session(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(record_time_text(F.timestamp_seconds(F.lit(1604212200.25)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2020-11-01 06:30:00.250000+00:00"


def test_runs_need_exact_minutes(spark):
    seconds = [0, 60, 120, 150, 180, 300]
    df = spark.createDataFrame([("A", "B", s, "x y", 1.0) for s in seconds], "base string, quote string, s long, exchanges string, diff double")
    runs = spread_runs(df.withColumn("start", F.timestamp_seconds("s")))
    assert sorted(r.minutes for r in runs.collect()) == [1, 1, 1, 3]


def test_same_price_needs_finite_prices(spark):
    nan, inf = float("nan"), float("inf")
    pairs = [(5.0, nan, False), (5.0, inf, False), (nan, nan, True), (None, None, True), (None, 5.0, False), (1.0, 1.0 + 1e-12, True), (1.0, 1.1, False)]
    df = spark.createDataFrame(pairs, "a double, b double, same boolean")
    assert df.where(_same_price(F.col("a"), F.col("b")) != F.col("same")).isEmpty()
