"""The streaming services run over captured tables, from the first record to the last.

A capture is handed to its service part by part, as it would have arrived:
each part is appended to the input folder, and the service resumes from its
checkpoint and reads what is new.  Results are the service's tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspread.operators.pairs import COMPUTED_TIE
from marketspread.plans.jobs import new_root
from marketspread.plans.queries import catalog
from marketspread.schemas import FEED_MESSAGES
from marketspread.sources.tables import read_table
from marketspread.sources.topics import Topic
from marketspread.streaming.services import (
    AggregationService,
    FeedNormalizeService,
    FirstAverageService,
    PriceAlertService,
    SilenceService,
    SpreadService,
    run_to_end,
)

# A capture arrives in this many parts, or more if they would hold more rows than this.
PARTS, PART_ROWS = 2, 10_000_000


def part_ends(capture: DataFrame, time: str) -> list[int]:
    """The last ``time`` (in microseconds) of every part of ``capture``; parts hold about as many rows each.

    Each part costs a service the same dozen of small jobs, so their number
    follows the rows, not the hours that a capture covers.
    """
    parts = max(PARTS, -(-capture.count() // PART_ROWS))
    shares = [n / parts for n in range(1, parts + 1)]
    ends = capture.agg(F.percentile_approx(F.unix_micros(time), shares)).first()[0]
    return sorted(set(ends or []))


def arrivals(capture: DataFrame, time: str, folder: str, ends: list[int]) -> Iterator[int]:
    """Append ``capture`` to ``folder`` up to one of the ``ends`` after the other, and yield each part's number once it is there.

    Rows without a time come with the first part, those after the last end
    with the last.  A part has a file for every core, so that all cores decode it.
    """
    # Plain comparisons, so that the reader can skip what belongs to other parts.
    bounds = [F.timestamp_micros(F.lit(end)) for end in ends[:-1]]
    files = capture.sparkSession.sparkContext.defaultParallelism
    for part in range(len(bounds) + 1):
        rows = capture.where(F.col(time) > bounds[part - 1]) if part else capture
        if part < len(bounds):
            until = F.col(time) <= bounds[part]
            rows = rows.where(until if part else until | F.col(time).isNull())
        rows.repartition(files).write.mode("append").parquet(folder)
        yield part


def replay(capture: DataFrame, time: str, folder: str, run: Callable[[], None]) -> None:
    """Let ``capture`` arrive in ``folder``, calling ``run`` after each part."""
    for _ in arrivals(capture, time, folder, part_ends(capture, time)):
        run()


def _aggregated(spark: SparkSession, base_dir: str, root: str, **options) -> AggregationService:
    """The aggregation service after it has read the whole trade capture."""
    service = AggregationService(spark, f"{root}/aggregation", **options)
    source = Topic("parquet", {"path": f"{root}/all"})

    def run() -> None:
        run_to_end(service.start(source.stream(spark), f"{root}/aggregation-checkpoint"))

    replay(read_table(spark, base_dir, "trade_records"), "timestamp", f"{root}/all", run)
    return service


def aggregate_trade_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute averages kept by the aggregation service, which also archives the trades and publishes the averages."""
    root = new_root(spark)
    return _aggregated(spark, base_dir, root, averages_topic=Topic("parquet", {"path": f"{root}/agg"})).averages()


def trade_to_spread_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spreads that the aggregation service emits in the same micro-batch as their averages."""
    return _aggregated(spark, base_dir, new_root(spark), with_spreads=True).spreads()


class PlannedStop(Exception):
    """Ends a service in the middle of a micro-batch, to rehearse its recovery."""


def restart_trade_stream(spark: SparkSession, base_dir: str, stop_at: int = 0) -> DataFrame:
    """Minute averages of a service stopped inside micro-batch ``stop_at`` and resumed from its checkpoint."""
    root = new_root(spark)
    source = Topic("parquet", {"path": f"{root}/all"})
    stops = []

    def stop_once(table: str, batch_id: int) -> None:
        if batch_id == stop_at and table == "averages" and not stops:
            stops.append(batch_id)
            raise PlannedStop(f"stopped inside micro-batch {batch_id}")

    service = AggregationService(spark, f"{root}/aggregation", after_output=stop_once,
                                 averages_topic=Topic("parquet", {"path": f"{root}/agg"}))

    def resume() -> None:
        run_to_end(service.start(source.stream(spark), f"{root}/aggregation-checkpoint"))

    def run() -> None:
        try:
            resume()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
            resume()

    replay(read_table(spark, base_dir, "trade_records"), "timestamp", f"{root}/all", run)
    if not stops:
        raise RuntimeError(f"the capture ended before micro-batch {stop_at}, so no recovery was rehearsed")
    return service.averages()


def subtract_average_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spreads kept by the spread service from the captured averages topic."""
    root = new_root(spark)
    capture = read_table(spark, base_dir, "average_records")
    service = SpreadService(spark, f"{root}/spreads")
    source = Topic("parquet", {"path": f"{root}/agg"})
    replay(capture, "timestamp", f"{root}/agg",
           lambda: run_to_end(service.start(source.stream(spark), f"{root}/spreads-checkpoint")))
    return service.spreads()


def two_stage_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    """From trades to stored spreads by two services joined only by the averages topic."""
    root = new_root(spark)
    averages = Topic("parquet", {"path": f"{root}/agg"})
    _aggregated(spark, base_dir, root, averages_topic=averages)
    service = SpreadService(spark, f"{root}/spreads", tolerance=COMPUTED_TIE)
    run_to_end(service.start(averages.stream(spark), f"{root}/spreads-checkpoint"))
    return service.spreads()


def stream_feed_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical trades kept by the feed service, each message decoded once over the whole stream."""
    root = new_root(spark)
    service = FeedNormalizeService(spark, f"{root}/feed", catalog(spark, base_dir))

    def run() -> None:
        stream = spark.readStream.schema(FEED_MESSAGES).parquet(f"{root}/messages")
        run_to_end(service.start(stream, f"{root}/feed-checkpoint"))

    replay(read_table(spark, base_dir, "feed_messages"), "received_at", f"{root}/messages", run)
    return service.trades()


def messages_to_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    """From captured venue messages to stored spreads by three services, joined only by their topics."""
    root = new_root(spark)
    trades, averages = (Topic("parquet", {"path": f"{root}/{name}"}) for name in ("all", "agg"))
    feed = FeedNormalizeService(spark, f"{root}/feed", catalog(spark, base_dir), trades)
    aggregation = AggregationService(spark, f"{root}/aggregation", averages_topic=averages)

    def run() -> None:
        messages = spark.readStream.schema(FEED_MESSAGES).parquet(f"{root}/messages")
        run_to_end(feed.start(messages, f"{root}/feed-checkpoint"))
        run_to_end(aggregation.start(trades.stream(spark), f"{root}/aggregation-checkpoint"))

    replay(read_table(spark, base_dir, "feed_messages"), "received_at", f"{root}/messages", run)
    spreads = SpreadService(spark, f"{root}/spreads", tolerance=COMPUTED_TIE)
    run_to_end(spreads.start(averages.stream(spark), f"{root}/spreads-checkpoint"))
    return spreads.spreads()


def live_feed_silence(spark: SparkSession, base_dir: str, limit_seconds: int = 30) -> DataFrame:
    """Times in which a venue's feed was silent while others were not, noticed while they last."""
    root = new_root(spark)
    service = SilenceService(spark, f"{root}/silence", limit_seconds)

    def run() -> None:
        stream = spark.readStream.schema(FEED_MESSAGES).parquet(f"{root}/messages")
        run_to_end(service.start(stream, f"{root}/silence-checkpoint"))

    replay(read_table(spark, base_dir, "feed_messages"), "received_at", f"{root}/messages", run)
    return service.silences()


def live_price_alerts(spark: SparkSession, base_dir: str, limit: float = 0.01) -> DataFrame:
    """Trades far from another venue's last average of the same market, found while both topics arrive."""
    root = new_root(spark)
    trades, averages, first = (Topic("parquet", {"path": f"{root}/{name}"}) for name in ("all", "agg", "agg-first"))
    chosen, alerts = FirstAverageService(spark, f"{root}/first", first), PriceAlertService(spark, f"{root}/alerts", limit)
    # Both topics are cut at the same times, so neither waits for the other for long.
    ends = part_ends(read_table(spark, base_dir, "trade_records"), "timestamp")
    parts = [arrivals(read_table(spark, base_dir, table), "timestamp", topic.options["path"], ends)
             for table, topic in (("trade_records", trades), ("average_records", averages))]
    for _ in zip(*parts, strict=True):
        run_to_end(chosen.start(averages.stream(spark), f"{root}/first-checkpoint"))
        run_to_end(alerts.start(trades.stream(spark), first.stream(spark), f"{root}/alerts-checkpoint"))
    return alerts.alerts()
