"""Streaming services on hand-made micro-batches: watermark, late drop, restart, replay."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketspread.schemas import TOPIC_RECORDS
from marketspread.sources.topics import Topic
from marketspread.streaming.services import AggregationService, SpreadService, run_pipeline, run_to_end

# One market, XBT/USD, on 2020-01-20; one file per micro-batch.
# (batch, time, venue, price, quantity)
TRADES = [
    (0, "12:00:05", "coinbase", "100", "1"),
    (0, "12:00:50", "coinbase", "104", "3"),
    (0, "12:00:10", "kraken", "105", "2"),
    (0, "12:00:20", "bitfinex", "103", "1"),
    (0, "12:00:59.999", "binance_us", "101", "4"),
    (0, "12:01:00", "coinbase", "110", "1"),
    (1, "12:01:30", "coinbase", "110", "1"),
    (1, "12:00:40", "kraken", "107", "2"),
    (2, "12:02:00", "kraken", "111", "1"),
    (3, "12:02:10", "kraken", "111", "1"),
    (4, "12:00:30", "kraken", "999", "1"),
    (5, "12:10:00", "kraken", "120", "1"),
]


def _micros(text: str) -> datetime:
    clock = text if "." in text else text + ".000"
    return datetime.strptime(f"2020-01-20 {clock}", "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)


def _stage(spark, folder: str, rows) -> None:
    """Write each batch as its own file, with increasing modification times."""
    for batch in sorted({r[0] for r in rows}):
        records = []
        for i, (b, key, value) in enumerate((r[0], r[1], r[2]) for r in rows if r[0] == batch):
            broker = datetime(2020, 1, 20, 13, 0, 0, tzinfo=timezone.utc).replace(minute=batch, second=i)
            records.append((key.encode(), value.encode(), "all", 0, batch * 100 + i, broker, 0))
        path = os.path.join(folder, f"batch-{batch:03d}")
        spark.createDataFrame(records, TOPIC_RECORDS).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + batch, 1_600_000_000 + batch))


def _trade_rows():
    out = []
    for batch, clock, venue, price, qty in TRADES:
        t = _micros(clock)
        stamp = t.strftime("%Y-%m-%d %H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "") + "+00:00"
        out.append((batch, f"{stamp},XBT,USD,{venue}", f"{price},{qty}"))
    return out


def _stream(spark, folder):
    return (spark.readStream.schema(TOPIC_RECORDS).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture()
def staged(spark):
    root = tempfile.mkdtemp(prefix="marketspread-stream-")
    folder = os.path.join(root, "input")
    os.makedirs(folder)
    _stage(spark, folder, _trade_rows())
    return root, folder


def _averages(df):
    return {(r["start"].strftime("%H:%M"), r["exchange"]): r["price"] for r in df.collect()}


EXPECTED_AVERAGES = {
    ("12:00", "binance_us"): 101.0, ("12:00", "bitfinex"): 103.0, ("12:00", "coinbase"): 103.0,
    ("12:00", "kraken"): 106.0, ("12:01", "coinbase"): 110.0, ("12:02", "kraken"): 111.0,
}
EXPECTED_SPREADS = {
    "binance_us bitfinex": 2.0, "binance_us coinbase": 2.0, "binance_us kraken": 5.0,
    "bitfinex kraken": 3.0, "coinbase kraken": 3.0,
}


def test_windows_close_once_and_late_trades_are_dropped(spark, staged):
    root, folder = staged
    topic = Topic("parquet", {"path": os.path.join(root, "agg")})
    service = AggregationService(spark, os.path.join(root, "out"), with_spreads=True, averages_topic=topic)
    run_to_end(service.start(_stream(spark, folder), os.path.join(root, "ckpt")))
    assert _averages(service.averages()) == EXPECTED_AVERAGES
    spreads = {r["exchanges"]: r["diff"] for r in service.spreads().collect()}
    assert spreads == EXPECTED_SPREADS
    # The late trade is archived although it is not averaged.
    archived = service.archive().where(F.col("price") == 999).count()
    assert archived == 1
    assert service.dropped_by_watermark().agg(F.sum("late")).first()[0] == 1
    # The topic carries each emitted average exactly once.
    assert topic.written(spark).count() == len(EXPECTED_AVERAGES)


def test_restart_after_partly_written_batch_changes_nothing(spark, staged):
    root, folder = staged

    def crash(table, batch_id):
        if batch_id == 3 and table == "averages":
            raise RuntimeError("stopped for the test")

    topic = Topic("parquet", {"path": os.path.join(root, "agg")})
    first = AggregationService(spark, os.path.join(root, "out"), with_spreads=True, averages_topic=topic,
                               after_output=crash)
    with pytest.raises(Exception):
        run_to_end(first.start(_stream(spark, folder), os.path.join(root, "ckpt")))
    again = AggregationService(spark, os.path.join(root, "out"), with_spreads=True, averages_topic=topic)
    run_to_end(again.start(_stream(spark, folder), os.path.join(root, "ckpt")))
    assert _averages(again.averages()) == EXPECTED_AVERAGES
    assert topic.written(spark).count() == len(EXPECTED_AVERAGES)
    assert {r["exchanges"]: r["diff"] for r in again.spreads().collect()} == EXPECTED_SPREADS


def test_a_small_micro_batch_writes_one_file_a_table(spark, staged):
    root, folder = staged
    service = AggregationService(spark, os.path.join(root, "out"))
    run_to_end(service.start(_stream(spark, folder), os.path.join(root, "ckpt")))
    for table in ("averages", "open"):
        files = glob.glob(os.path.join(root, "out", table, "rows", "batch=*", "part-*"))
        assert files and len(files) == len({os.path.dirname(name) for name in files})


def test_spreads_follow_from_the_published_averages(spark, staged):
    root, folder = staged
    topic = Topic("parquet", {"path": os.path.join(root, "agg")})
    first = AggregationService(spark, os.path.join(root, "out"), averages_topic=topic)
    run_pipeline(spark, [lambda: first.start(_stream(spark, folder), os.path.join(root, "ckpt"))])
    second = SpreadService(spark, os.path.join(root, "spreads"))
    run_pipeline(spark, [lambda: second.start(topic.stream(spark), os.path.join(root, "ckpt-spreads"))])
    # 12:02 was the last minute published, so only 12:00 is closed for the second service.
    assert {r["exchanges"]: r["diff"] for r in second.spreads().collect()} == EXPECTED_SPREADS


def test_spread_service_from_the_averages_topic(spark):
    root = tempfile.mkdtemp(prefix="marketspread-spread-")
    folder = os.path.join(root, "input")
    os.makedirs(folder)
    rows = [
        (0, "2020-01-20 12:00:00,XBT,USD,coinbase", "103.0"),
        (0, "2020-01-20 12:00:00,XBT,USD,coinbase", "103.0"),  # a replayed copy
        (0, "2020-01-20 12:00:00,XBT,USD,kraken", "106.0"),
        (1, "2020-01-20 12:00:00,XBT,USD,bitfinex", "NaN"),
        (1, "2020-01-20 12:02:00,XBT,USD,kraken", "111.0"),
        (2, "2020-01-20 12:05:00,XBT,USD,kraken", "120.0"),
    ]
    _stage(spark, folder, rows)
    service = SpreadService(spark, os.path.join(root, "out"))
    run_to_end(service.start(_stream(spark, folder), os.path.join(root, "ckpt")))
    got = {(r["start"].strftime("%H:%M"), r["exchanges"]): r["diff"] for r in service.spreads().collect()}
    assert got == {("12:00", "coinbase kraken"): 3.0}


def test_feed_service_decodes_each_message_once_and_publishes_records(spark):
    from marketspread.schemas import FEED_MESSAGES, SYMBOL_FILES
    from marketspread.sources import symbols, topics
    from marketspread.streaming.services import FeedNormalizeService, run_pipeline

    root = tempfile.mkdtemp(prefix="marketspread-feed-")
    folder = os.path.join(root, "input")
    received = datetime(2020, 1, 20, 12, 1, tzinfo=timezone.utc)
    # Venue messages made up for the test; msg 2 arrives again in the second batch.
    batches = [
        [(1, received, "kraken", '[42,[["8653.5","0.2","1579521610.123456","b"]],"trade","XBT/USD"]'),
         (2, received, "coinbase", '{"type":"match","time":"2020-01-20T12:00:08Z","price":"8652","size":"0.1",'
                                   '"product_id":"BTC-USD"}')],
        [(2, received, "coinbase", '{"type":"match","time":"2020-01-20T12:00:08Z","price":"8652","size":"0.1",'
                                   '"product_id":"BTC-USD"}'),
         (3, received, "kraken", '{"event":"heartbeat"}'),
         (4, received, "kraken", '[42,[["1e-08","5","1579521612","s"]],"trade","XDG/XBT"]')],
    ]
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, FEED_MESSAGES).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i, 1_600_000_000 + i))
    catalog = symbols.load_symbol_catalog(spark.createDataFrame([("kraken.pair", "XBT/USD\n")], SYMBOL_FILES))
    topic = Topic("parquet", {"path": os.path.join(root, "all")})
    service = FeedNormalizeService(spark, os.path.join(root, "out"), catalog, topic)
    stream = (spark.readStream.schema(FEED_MESSAGES).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    run_pipeline(spark, [lambda: service.start(stream, os.path.join(root, "ckpt"))])
    trades = service.trades()
    assert sorted((r.msg_id, r.item) for r in trades.collect()) == [(1, 1), (2, 1), (4, 1)]
    read_back = topics.read_trade_records(topic.written(spark)).drop("partition", "offset")
    expected = trades.select("time", "base", "quote", "exchange", "price", "quantity")
    assert read_back.exceptAll(expected).count() == 0 and expected.exceptAll(read_back).count() == 0


@pytest.mark.parametrize("stopped", [None, "feed", "aggregation"])
def test_messages_become_spreads_once(spark, stopped):
    """Feed -> trades -> averages -> spreads through topics, also when a service repeats a batch that it has published."""
    from marketspread.schemas import FEED_MESSAGES, SYMBOL_FILES
    from marketspread.sources import symbols
    from marketspread.streaming.services import FeedNormalizeService

    root = tempfile.mkdtemp(prefix="marketspread-chain-")
    # One trade a minute and venue, made up for the test, with an item beside it that cannot be read.
    epoch = int(datetime(2020, 1, 20, 12, tzinfo=timezone.utc).timestamp())
    rows = []
    for minute in range(6):
        received = datetime(2020, 1, 20, 12, minute, 30, tzinfo=timezone.utc)
        rows.append((2 * minute, received, "kraken", f'[42,[["{100 + minute}","1","{epoch + 60 * minute}","b"],7],"trade","XBT/USD"]'))
        rows.append((2 * minute + 1, received, "coinbase", f'{{"type":"match","time":"2020-01-20T12:0{minute}:01Z","price":"{90 + minute}","size":"1","product_id":"BTC-USD"}}'))
    catalog = symbols.load_symbol_catalog(spark.createDataFrame([("kraken.pair", "XBT/USD\n")], SYMBOL_FILES))
    trades, averages = (Topic("parquet", {"path": f"{root}/{name}"}) for name in ("all", "agg"))
    stops = []

    def stop_after_publishing(name):
        def hook(table, batch):
            if stopped == name and table == "topic" and not stops:
                stops.append(batch)
                raise RuntimeError("stopped for the test")
        return hook

    feed = FeedNormalizeService(spark, f"{root}/feed", catalog, trades, after_output=stop_after_publishing("feed"))
    aggregation = AggregationService(spark, f"{root}/aggregation", averages_topic=averages, after_output=stop_after_publishing("aggregation"))
    spreads = SpreadService(spark, f"{root}/spreads")
    for part in (rows[:7], rows[5:]):
        spark.createDataFrame(part, FEED_MESSAGES).write.mode("append").parquet(f"{root}/messages")
        messages = spark.readStream.schema(FEED_MESSAGES).parquet(f"{root}/messages")
        # A folder can be read as a topic once something was published to it.
        for service, source, name in ((feed, lambda: messages, "feed"), (aggregation, lambda: trades.stream(spark), "aggregation"),
                                      (spreads, lambda: averages.stream(spark), "spreads")):
            try:
                run_to_end(service.start(source(), f"{root}/{name}-checkpoint"))
            except StreamingQueryException:
                assert stops
                run_to_end(service.start(source(), f"{root}/{name}-checkpoint"))
    assert bool(stops) == bool(stopped)
    assert trades.written(spark).count() == 12 and feed.rejects().count() == 6
    # 12:05 is the last minute: the averages of 12:00 to 12:03 are published, the spreads of 12:00 and 12:01 final.
    published = averages.written(spark)
    assert published.count() == published.select("key").distinct().count() == 8
    assert published.select("partition", "offset").distinct().count() == 8
    assert sorted((r.start.minute, r.exchanges, r.diff) for r in spreads.spreads().collect()) == [(k, "coinbase kraken", 10.0) for k in range(2)]
