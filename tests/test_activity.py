"""Conversions, bursts, leads and price summaries on small tables, by hand or by brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from marketspread.operators import activity, conversion
from marketspread.plans import jobs, queries as q
from tests.conftest import data_dir

NOON = datetime(2020, 1, 20, 12, tzinfo=timezone.utc)
TRADE = "time timestamp, base string, quote string, exchange string, price double, quantity double, broker_time timestamp, partition int, offset long"


def trades(spark, rows):
    """Trades of a made-up market from (seconds after noon, venue, price)."""
    return spark.createDataFrame([(NOON + timedelta(seconds=s), "AAA", "USD", venue, float(price), 1.0, NOON, 0, k)
                                  for k, (s, venue, price) in enumerate(rows)], TRADE)


def test_bursts_end_at_a_pause_as_long_as_the_gap(spark):
    rows = [(0, "x", 10), (9.5, "x", 11), (19.499999, "x", 12), (29.499999, "x", 13), (31, "x", 26), (3600, "x", 1)]
    got = activity.trading_bursts(trades(spark, rows), gap_seconds=10, min_trades=2).orderBy("burst_start").collect()
    assert [(round(r.burst_start.timestamp() - NOON.timestamp(), 6), r.trades, round(r.change, 9)) for r in got] == [(0, 3, 0.2), (29.499999, 2, 1.0)]


@pytest.mark.parametrize("part", [5, 60, 100_000])
def test_price_leads_match_a_nested_loop(spark, part):
    rng = random.Random(part)
    rows = [(rng.randrange(600), rng.choice("xyz"), rng.randrange(1, 5)) for _ in range(400)]
    last = {(venue, s): price for s, venue, price in rows}
    want = {}
    for leader in "xyz":
        own = sorted((s, p) for (v, s), p in last.items() if v == leader)
        for (_, old), (at, new) in zip(own, own[1:]):
            for follower in set("xyz") - {leader}:
                line = sorted((s, p) for (v, s), p in last.items() if v == follower)
                before, after = [p for s, p in line if s <= at], [p for s, p in line if at < s <= at + 7]
                if new != old and before and after:
                    reply = (after[0] - before[-1]) * (new - old)
                    counts = want.setdefault((leader, follower), [0, 0, 0])
                    counts[0], counts[1], counts[2] = counts[0] + 1, counts[1] + (reply > 0), counts[2] + (reply < 0)
    got = activity.price_leads(trades(spark, rows), horizon_seconds=7, part_seconds=part).collect()
    assert {(r.leader, r.follower): [r.moves, r.followed, r.opposed] for r in got} == want


def test_triangles_and_routes_by_hand(spark):
    averages = spark.createDataFrame([
        (NOON, "XBT", "USD", "x", 100.0), (NOON, "ETH", "USD", "x", 12.0), (NOON, "ETH", "XBT", "x", 0.1),
        (NOON, "XBT", "ETH", "x", 9.0), (NOON, "XBT", "USD", "y", 130.0), (NOON, "DAI", "ETH", "y", float("nan")),
    ], "start timestamp, base string, quote string, exchange string, price double")
    # ETH -> USD -> XBT would be a > b; the triangle is ETH -> USD -> XBT -> ETH with ETH/XBT at 0.1.
    triangle = conversion.triangle_rates(averages).collect()
    assert [(r.a, r.b, r.c, round(r.rate, 12)) for r in triangle] == [("ETH", "USD", "XBT", round(12 / 100 / 0.1, 12))]
    routes = {r.currency: (round(r.rate, 9), r.direct_rate, r.currencies, r.venues) for r in conversion.best_conversion_route(averages).collect()}
    assert routes == {"ETH": (round(130 / 9, 9), 12.0, "ETH XBT USD", "x y"), "XBT": (130.0, 130.0, "XBT USD", "y")}


def test_merged_price_summaries_keep_the_rank_error(spark, tmp_path):
    base = data_dir("sf0.01")
    since, until = datetime(2026, 3, 2, 6, tzinfo=timezone.utc), datetime(2026, 3, 2, 18, tzinfo=timezone.utc)
    for low, high in ((None, None), (since, until)):
        got = jobs.price_distribution(spark, base, str(tmp_path / str(low)), low, high).collect()
        prices = {}
        for r in q._priced_trades(spark, base).collect():
            when = r.time.astimezone(timezone.utc)
            if low is None or low <= when < high:
                prices.setdefault((r.base, r.quote, r.exchange), []).append(r.price)
        assert {(r.base, r.quote, r.exchange): r.trades for r in got} == {k: len(v) for k, v in prices.items()}
        for r in got:
            held = sorted(prices[r.base, r.quote, r.exchange])
            for quantile, price in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                ranks = [k for k, p in enumerate(held, 1) if p == price]
                assert ranks and min(abs(k - quantile * len(held)) for k in ranks) <= 0.02 * len(held) + 1
