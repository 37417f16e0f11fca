"""Live reports on made-up messages and records, with their parts in several micro-batches."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from marketspread.operators import aliases
from marketspread.schemas import AVERAGES, FEED_MESSAGES, TOPIC_RECORDS
from marketspread.sources.topics import Topic
from marketspread.streaming.services import FirstAverageService, PriceAlertService, SilenceService, run_to_end

NOON = datetime(2020, 1, 20, 12, tzinfo=timezone.utc)


def _run(start, stops=()):
    try:
        run_to_end(start())
    except StreamingQueryException:
        assert stops
        run_to_end(start())


@pytest.mark.parametrize("stop_at", [None, "latest", "silences"])
def test_a_silence_is_told_while_it_lasts_and_completed_later(spark, tmp_path, stop_at):
    stops = []

    def hook(table, batch):
        if batch == 1 and table == stop_at and not stops:
            stops.append(batch)
            raise RuntimeError("stopped for the test")

    service = SilenceService(spark, f"{tmp_path}/out", limit_seconds=30, after_output=hook)

    def silences_after(*messages):
        rows = [(n, NOON + timedelta(seconds=s), venue, "") for n, s, venue in messages]
        spark.createDataFrame(rows, FEED_MESSAGES).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(FEED_MESSAGES).parquet(f"{tmp_path}/in")
        _run(lambda: service.start(stream, f"{tmp_path}/checkpoint"), stops if stop_at else ())
        second = lambda t: t and round(t.timestamp() - NOON.timestamp())
        return sorted((r.exchange, second(r.silent_since), second(r.resumed_at)) for r in service.silences().collect())

    # Exactly the limit is no silence yet.
    assert silences_after((1, 0, "x"), (2, 0, "y"), (3, 30, "y")) == []
    assert silences_after((4, 31, "y"), (4, 31, "y")) == [("x", 0, None)]
    assert silences_after((5, 50, "x")) == [("x", 0, 50)]
    # Nobody else is heard before x itself at 200, so only y is silent.
    assert silences_after((6, 200, "x"), (7, 201, "y")) == [("x", 0, 50), ("y", 31, 201)]
    assert bool(stops) == bool(stop_at)


def test_alerts_come_once_and_compare_with_the_first_average(spark, tmp_path):
    trades, averages, first = (Topic("parquet", {"path": f"{tmp_path}/{name}"}) for name in ("all", "agg", "first"))
    stops = []

    def stop_once(table, batch):
        if table == "topic" and batch == 1 and not stops:
            stops.append(batch)
            raise RuntimeError("stopped for the test")

    chosen = FirstAverageService(spark, f"{tmp_path}/chosen", first, after_output=stop_once)
    service = PriceAlertService(spark, f"{tmp_path}/alerts", limit=0.1)

    def arrive(topic, name, batch, *records):
        rows = [(key.encode(), value.encode(), name, 0, 10 * batch + k, NOON + timedelta(minutes=batch, seconds=k), 0)
                for k, (key, value) in enumerate(records)]
        topic.publish(spark.createDataFrame(rows, TOPIC_RECORDS), batch)

    def alerts():
        _run(lambda: chosen.start(averages.stream(spark), f"{tmp_path}/chosen-checkpoint"), stops)
        run_to_end(service.start(trades.stream(spark), first.stream(spark), f"{tmp_path}/alerts-checkpoint"))
        return sorted((r.offset, r.other_exchange, r.average, round(r.deviation, 6)) for r in service.alerts().collect())

    old, new = "2020-01-20 12:00:00", "2020-01-20 12:01:59.5+00:00"
    arrive(averages, "agg", 0, (f"{old},AAA,USD,x", "100.0"), (f"{old},AAA,USD,x", "50.0"), (f"{old},AAA,USD,y", "NaN"))
    # The second trade is a retried copy, the third is at the average's own venue, the fourth a minute too late.
    arrive(trades, "all", 0, (f"{new},AAA,USD,z", "110,1"), (f"{new},AAA,USD,z", "110,1"), (f"{new},AAA,USD,x", "500,1"),
           ("2020-01-20 12:02:00+00:00,AAA,USD,z", "500,1"), (f"{new},AAA,USD,z", "109,1"), (f"{new},AAA,USD,z", "nan,1"))
    want = [(0, "x", 100.0, 0.1), (1, "x", 100.0, 0.1)]
    assert alerts() == want
    # A recomputed copy changes nothing; another venue's average meets the trades that came before it.
    arrive(averages, "agg", 1, (f"{old},AAA,USD,x", "1.0"), (f"{old},AAA,USD,y", "220.0"))
    late = [(k, "y", 220.0, round(price / 220 - 1, 6)) for k, price in ((0, 110), (1, 110), (2, 500), (4, 109))]
    assert alerts() == sorted(want + late)
    assert stops and first.written(spark).count() == 2


def test_state_follows_the_cores_and_expires_with_the_next_records(spark, tmp_path):
    trades, averages = (Topic("parquet", {"path": f"{tmp_path}/{name}"}) for name in ("all", "agg"))
    for topic, key, value in ((trades, "2020-01-20 12:01:00+00:00,AAA,USD,z", "110,1"), (averages, "2020-01-20 12:00:00,AAA,USD,x", "100.0")):
        topic.publish(spark.createDataFrame([(key.encode(), value.encode(), "made up", 0, 0, NOON, 0)], TOPIC_RECORDS), 0)
    service, cores = PriceAlertService(spark, f"{tmp_path}/alerts"), spark.sparkContext.defaultParallelism
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        query = service.start(trades.stream(spark), averages.stream(spark), f"{tmp_path}/checkpoint")
        run_to_end(query)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert service.alerts().count() == 1
    assert [(p.batchId, p.stateOperators[0].numShufflePartitions) for p in query.recentProgress if p.numInputRows or p.batchId] == [(0, 2 * cores)]


def test_alias_candidates_need_tickers_that_the_other_venue_lacks(spark):
    rows = []
    for minute in range(12):
        start = NOON + timedelta(minutes=minute)
        rows += [(start, "OLD", "USD", "x", 10.0), (start, "NEW", "USD", "y", 10.05 if minute else 11.0),
                 (start, "BOTH", "USD", "x", 10.0), (start, "BOTH", "USD", "y", 10.0), (start, "FAR", "USD", "y", 10.2)]
    found = aliases.ticker_alias_candidates(spark.createDataFrame(rows, AVERAGES), max_gap=0.015).collect()
    assert [(r.exchanges, r.x_ticker, r.y_ticker, r.minutes, round(r.gap, 9)) for r in found] == [
        ("x y", "OLD", "NEW", 12, round((0.1 + 11 * 0.005) / 12, 9))]
