"""Laws the jobs must keep, checked on the captured tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketspread.operators import prices
from marketspread.plans import queries as q
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_deviation_is_reciprocal(spark, base):
    rows = q.relative_deviation(spark, base).where(F.col("deviation").isNotNull()).collect()
    dev = {(r.base, r.quote, r.start, r.ref, r.exchange): r.deviation for r in rows}
    for (b, qt, s, ref, ex), d in dev.items():
        other = dev.get((b, qt, s, ex, ref))
        if other is not None:
            assert math.isclose((1 + d) * (1 + other), 1.0, rel_tol=1e-9)


def test_k_venues_give_k_choose_two_pairs(spark, base):
    coverage = {(r.base, r.quote, r.start): r.n_venues for r in q.venue_coverage(spark, base).collect()}
    pairs = defaultdict(int)
    for r in q.pairwise_spreads(spark, base).collect():
        pairs[(r.base, r.quote, r.start)] += 1
    for key, k in coverage.items():
        assert pairs.get(key, 0) == k * (k - 1) // 2


def test_vwap_lies_within_the_traded_prices(spark, base):
    trades = prices.valid_trades(q.decoded_trades(spark, base)).withColumn(
        "start", F.timestamp_micros(F.unix_micros("time") - F.pmod(F.unix_micros("time"), F.lit(60_000_000))))
    clean = trades.groupBy("start", "base", "quote", "exchange").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"),
        F.min(F.when(F.col("price").isNull() | F.col("quantity").isNull() | F.isnan("price")
                     | F.isnan("quantity") | (F.col("quantity") <= 0), 0).otherwise(1)).alias("clean"))
    joined = q.minute_vwap(spark, base).join(clean, ["start", "base", "quote", "exchange"]).where("clean = 1")
    bad = joined.where((F.col("price") < F.col("lo") * (1 - 1e-12)) | (F.col("price") > F.col("hi") * (1 + 1e-12)))
    assert bad.count() == 0


def test_series_points_are_newest_first_and_labelled(spark, base):
    for r in q.deviation_series(spark, base).limit(200).collect():
        times = [p.time for p in r.points]
        assert times == sorted(times, reverse=True)
        assert (r.label is None) == (r.exchange not in {
            "binance", "binance_jersey", "binance_us", "bitfinex", "coinbase", "hitbtc", "kraken"})


def test_chart_data_matches_the_series(spark, base):
    chart = {r.exchange: len(r.points) for r in q.deviation_chart_data(spark, base).collect()}
    series = q.deviation_series(spark, base).where(
        (F.col("base") == "XBT") & (F.col("quote") == "USD") & (F.col("ref") == "coinbase"))
    assert chart == {r.exchange: len(r.points) for r in series.collect()}


def test_standardize_twice_changes_nothing(spark, base):
    once = q.standardize_tickers(spark, base)
    from marketspread.functions.tickers import standardize
    twice = once.select("exchange", "symbol", standardize(F.col("base")).alias("base"),
                        standardize(F.col("quote")).alias("quote"))
    assert once.exceptAll(twice).count() == 0
