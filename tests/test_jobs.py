"""Jobs that write tables: reruns change nothing, later writes replace, recomputed tables keep nothing stale."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketspread.operators import watermark
from marketspread.plans import jobs
from marketspread.plans import queries as q
from marketspread.schemas import TOPIC_RECORDS
from marketspread.sources import topics
from tests.conftest import data_dir

NOON = datetime(2020, 1, 20, 12, tzinfo=timezone.utc)
SPREAD_COLUMNS = ["base", "quote", "start", "exchanges"]


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="marketspread-jobs-")


def _same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _records(spark, rows):
    """Trade topic records from (broker second, offset, time, venue, price, quantity) on one made-up market."""
    return spark.createDataFrame([
        (f"2020-01-20 {time}+00:00,XBT,USD,{venue}".encode(), f"{price},{quantity}".encode(), "all", 0, offset,
         NOON + timedelta(seconds=second), 0)
        for second, offset, time, venue, price, quantity in rows], TOPIC_RECORDS)


def test_keyed_tables_rerun_and_replace(spark, root):
    base = data_dir("sf0.01")
    expected = q.upsert_averages(spark, base)
    assert _same(expected, jobs.upsert_averages(spark, base, root))
    assert _same(expected, jobs.upsert_averages(spark, base, root))
    table = jobs.table(spark, root, "averages")
    changed = expected.orderBy("start", "base", "quote", "exchange").limit(1).withColumn("price", F.lit(-1.0))
    table.write(changed)
    assert table.read().where("price = -1").count() == 1
    assert table.read().count() == expected.count()


def test_two_writers_of_one_batch_do_not_hide_each_other(spark, root, monkeypatch):
    table = jobs.table(spark, root, "averages")
    monkeypatch.setattr("marketspread.sources.batch_tables.time.time_ns", lambda: 1_000_000)
    rows = spark.createDataFrame([(NOON, "XBT", "USD", "kraken", 1.0)], table.schema)
    table.write(rows)
    with pytest.raises(AnalysisException):
        table.write(rows.withColumn("exchange", F.lit("coinbase")))


def test_replaced_tables_keep_nothing_stale(spark, root):
    table = jobs.table(spark, root, "spreads")
    row = ("XBT", "USD", NOON, "coinbase kraken", 3.0)
    table.replace(spark.createDataFrame([row], table.schema))
    assert table.read().count() == 1
    # The two venues now agree, so no spread is left.
    table.replace(spark.createDataFrame([], table.schema))
    assert table.read().isEmpty()
    table.write(spark.createDataFrame([row], table.schema))
    assert table.read().count() == 1


def test_backfill_rows_do_not_depend_on_the_files(spark, root):
    base = data_dir("sf0.01")
    records = spark.read.parquet(f"{base}/trade_records.parquet")
    records.coalesce(1).write.parquet(f"{root}/one/trade_records.parquet")
    records.repartition(8).write.parquet(f"{root}/eight/trade_records.parquet")
    one, eight = (jobs.backfill_prices(spark, f"{root}/{n}", f"{root}/{n}-out").select(SPREAD_COLUMNS)
                  for n in ("one", "eight"))
    assert one.count() > 0 and _same(one, eight)
    assert _same(one, jobs.backfill_prices(spark, f"{root}/one", f"{root}/one-out").select(SPREAD_COLUMNS))


def test_feed_tables_and_quarantine(spark, root):
    base = data_dir("odd")
    trades, quarantine = jobs.write_feed(spark, base, root)
    trades2, quarantine2 = jobs.write_feed(spark, base, root)
    assert _same(trades, q.normalize_feed_messages(spark, base))
    assert _same(trades, trades2) and _same(quarantine, quarantine2)
    assert quarantine.where(F.col("payload").isNull()).isEmpty()
    assert trades.join(quarantine, ["msg_id", "item"], "left_semi").isEmpty()


def test_record_quarantine_keeps_the_raw_record(spark, root):
    rejects = jobs.topic_record_rejects(spark, data_dir("odd"), root)
    stored = jobs.table(spark, root, "record_quarantine").read()
    assert stored.count() == rejects.count() > 0
    assert stored.where("reason = 'bad_value' AND topic = 'agg' AND value IS NULL").isEmpty()


def test_published_averages_read_back_as_the_averages(spark):
    base = data_dir("sf0.01")
    averages = q.minute_vwap(spark, base).persist()
    records = topics.encode_average_records(averages).select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit("agg").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.lit(NOON).alias("timestamp"), F.lit(0).alias("timestampType"))
    assert _same(averages, topics.read_average_records(records))


def test_late_trades_and_repairs_by_hand(spark):
    records = _records(spark, [
        (0, 0, "12:00:10", "kraken", 100, 1),
        (5, 1, "12:02:00", "kraken", 110, 1),   # watermark for the next record: 12:01:00
        (5, 2, "12:00:20", "kraken", 200, 1),   # same broker time, later offset: late
        (5, 3, "12:01:30", "kraken", 120, 1),   # its minute ends at 12:02, after the watermark
        (7000, 4, "12:05:00", "kraken", 130, 1),
        (7001, 5, "12:01:40", "coinbase", 90, 1),  # late, and alone in its window
    ])
    late = watermark.late_trades(watermark.watermarked_trades(records)).orderBy("offset").collect()
    assert [(r.offset, r.watermark.minute) for r in late] == [(2, 1), (5, 4)]
    assert {(r.start.minute, r.exchange): r.price for r in watermark.stream_vwap(records).collect()} == {
        (0, "kraken"): 100, (1, "kraken"): 120, (2, "kraken"): 110}
    assert {(r.start.minute, r.exchange): r.price for r in watermark.late_window_repairs(records).collect()} == {
        (0, "kraken"): 150, (1, "coinbase"): 90}
    gap = {(r.start.minute, r.exchange): (r.stream_price, r.batch_price, r.late_records)
           for r in watermark.stream_batch_vwap_gap(records).collect()}
    assert gap == {(0, "kraken"): (100, 150, 1), (1, "coinbase"): (None, 90, 1)}


def test_jobs_run_again_write_nothing(spark, root):
    base = data_dir("sf0.001")
    for name, job in [("averages", jobs.upsert_averages), ("recovered_trades", jobs.recover_missed_trades)]:
        once = job(spark, base, root)
        size = jobs.table(spark, root, name).rows().count()
        assert _same(once, job(spark, base, root)) and jobs.table(spark, root, name).rows().count() == size > 0
    recovered = jobs.table(spark, root, "recovered_trades").read()
    assert jobs.table(spark, root, "feed_trades").read().count() == recovered.count()


def test_published_records_are_in_the_topic_once(spark, root):
    base = data_dir("sf0.001")
    for name, job in [("all", jobs.publish_trade_records), ("agg", jobs.encode_average_records)]:
        once, again = job(spark, base, root), job(spark, base, root)
        records = topics.Topic("parquet", {"path": f"{root}/{name}"}).written(spark)
        assert records.count() == records.select("partition", "offset").distinct().count() == once.count() > 0
        assert _same(once, again)
    trades = q.normalize_feed_messages(spark, base).select("time", "base", "quote", "exchange", "price", "quantity")
    stored = topics.read_trade_records(topics.Topic("parquet", {"path": f"{root}/all"}).written(spark))
    assert _same(trades, stored)
