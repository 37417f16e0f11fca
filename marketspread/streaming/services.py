"""Long-running streaming jobs over the topics and the feed capture.

Each service is one Structured Streaming query whose ``foreachBatch``
decodes a micro-batch once and upserts its results into keyed tables.  The
watermark follows the records in stream order, so a window closes exactly
when a one-record-per-batch stream would close it, whatever the size of the
micro-batches.

Carried from one micro-batch to the next: the greatest event time seen, and
the sums or averages of the minutes still open.  Both are read from the
previous batch's own folder, so a long-running service does not slow down.
A replayed micro-batch computes the same rows again and upserts them under
the same number.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketspread.functions.timeutil import MICROS_PER_SECOND, minute_start, plus_seconds
from marketspread.operators.alerts import price_alerts
from marketspread.operators.keyed import upsert_trades
from marketspread.operators.prices import usable_prices, valid_trades, vwap_price
from marketspread.operators.quality import feed_silences
from marketspread.operators.spreads import computed_spreads, nonzero_spreads
from marketspread.operators.watermark import is_late, prefix_max_before, valid_averages
from marketspread.plans.jobs import MESSAGE_KEY, QUARANTINE
from marketspread.schemas import (
    AVERAGE_KEY,
    AVERAGES,
    NORMALIZED_TRADES,
    PRICE_ALERTS,
    SILENCES,
    SPREAD_KEY,
    SPREADS,
    TOPIC_RECORDS,
)
from marketspread.sources import feeds, topics
from marketspread.sources.batch_tables import KeyedTable, read_if_written

log = logging.getLogger(__name__)

ARCHIVE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("base", T.StringType()),
    T.StructField("quote", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])
_KEY_FIELDS = [AVERAGES[name] for name in AVERAGE_KEY]
OPEN_SUMS = T.StructType([
    *_KEY_FIELDS,
    T.StructField("notional", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])
PENDING_AVERAGES = T.StructType([
    *_KEY_FIELDS,
    T.StructField("price", T.DoubleType()),
    T.StructField("read_batch", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
PROGRESS = T.StructType([
    T.StructField("micro_batch", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("max_micros", T.LongType()),
])

LATEST_MESSAGES = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_id", T.LongType()),
])

OutputHook = Callable[[str, int], None]


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run a block under these settings of the session."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream with two partitions of state for every core, if the session has no fewer.

    Every partition writes files of its own in each micro-batch, however few
    its rows are.  A checkpoint keeps the number it began with.  What can be
    forgotten goes with the next records, not in a micro-batch without any.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _settings(spark, {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        return writer.start()


class _Service:
    """Keyed output tables below one folder, fed by one streaming query."""

    outputs: dict[str, tuple[T.StructType, list[str]]] = {}

    def __init__(self, spark: SparkSession, output_root: str, after_output: OutputHook | None = None):
        self.spark = spark
        self.tables = {name: KeyedTable(spark, f"{output_root.rstrip('/')}/{name}", schema, key)
                       for name, (schema, key) in self.outputs.items()}
        self.after_output = after_output

    def _write(self, name: str, df: DataFrame, batch_id: int) -> None:
        self.tables[name].write(df, batch_id)
        if self.after_output:
            self.after_output(name, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              query_name: str | None = None) -> StreamingQuery:
        """Start the query; with ``available_now`` it stops once the input is exhausted.

        A micro-batch is an ordinary table here, so it is processed under the
        session's own settings and not under those of streams.  Without adaptive
        execution each of its many small steps would run as
        ``spark.sql.shuffle.partitions`` tasks, and write as many files; so would
        every step after a cached table that kept this number.
        """
        own = {name: self.spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
        own["spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"] = "true"

        def process(batch: DataFrame, batch_id: int) -> None:
            with _settings(batch.sparkSession, own):
                self.process(batch, batch_id)

        writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        return _start(self.spark, writer, available_now)


class _WatermarkService(_Service):
    """A service that drops late records under a watermark carried between micro-batches."""

    def __init__(self, spark: SparkSession, output_root: str, delay_seconds: int = 60,
                 after_output: OutputHook | None = None):
        super().__init__(spark, output_root, after_output)
        self.delay_seconds = delay_seconds

    def _flag_late(self, rows: DataFrame, time: str, batch_id: int) -> tuple[DataFrame, F.Column]:
        """Rows (with start) plus ``late``, and the test whether a minute is closed after this batch."""
        previous = self.tables["progress"].batch(batch_id - 1).first() if batch_id else None
        carried = F.lit(previous.max_micros if previous else None).cast("long")
        marked = prefix_max_before(rows, time)
        prior = F.greatest("prior_max", F.timestamp_micros(carried))
        marked = marked.withColumn("late", is_late(F.col("start"), plus_seconds(prior, -self.delay_seconds))).persist()
        progress = marked.agg(
            F.lit(batch_id).alias("micro_batch"), F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
            F.greatest(F.max(F.unix_micros(time)), carried).alias("max_micros")).first()
        log.info("batch %d: %d records, %d dropped by the watermark", batch_id, progress.records, progress.late)
        self._write("progress", self.spark.createDataFrame([progress], PROGRESS), batch_id)
        clock = F.timestamp_micros(F.lit(progress.max_micros).cast("long"))
        return marked, is_late(F.col("start"), plus_seconds(clock, -self.delay_seconds))

    def dropped_by_watermark(self) -> DataFrame:
        """Per micro-batch: records read, records dropped as late, and the greatest event time so far."""
        return self.tables["progress"].read()


class AggregationService(_WatermarkService):
    """Trade topic -> keyed trade archive, one-minute averages table and averages topic.

    Optionally also the spreads of every emitted minute, in the same
    micro-batch as its averages, with no second watermark.  The topic comes
    last in a micro-batch.  In a folder each average is published once, also
    when the service stopped after writing it and repeats the batch.
    """

    outputs = {
        "archive": (ARCHIVE, ["partition", "offset"]),
        "averages": (AVERAGES, AVERAGE_KEY),
        "spreads": (SPREADS, SPREAD_KEY),
        "open": (OPEN_SUMS, AVERAGE_KEY),
        "progress": (PROGRESS, ["micro_batch"]),
    }

    def __init__(self, spark: SparkSession, output_root: str, delay_seconds: int = 60, with_spreads: bool = False,
                 averages_topic: topics.Topic | None = None, after_output: OutputHook | None = None):
        super().__init__(spark, output_root, delay_seconds, after_output)
        self.with_spreads = with_spreads
        self.averages_topic = averages_topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = topics.decode_trade_records(batch).persist()
        self._write("archive", decoded, batch_id)
        trades = valid_trades(decoded).withColumn("start", minute_start(F.col("time")))
        marked, closed = self._flag_late(trades, "time", batch_id)
        sums = marked.where(~F.col("late")).select(
            *AVERAGE_KEY, (F.col("price") * F.col("quantity")).alias("notional"), F.col("quantity").alias("volume"))
        if batch_id:
            sums = sums.unionByName(self.tables["open"].batch(batch_id - 1))
        sums = sums.groupBy(*AVERAGE_KEY).agg(
            F.sum("notional").alias("notional"), F.sum("volume").alias("volume")).persist()
        averages = sums.where(closed).select(
            *AVERAGE_KEY, vwap_price(F.col("notional"), F.col("volume")).alias("price"))
        self._write("open", sums.where(~closed), batch_id)
        self._write("averages", averages, batch_id)
        if self.with_spreads:
            self._write("spreads", computed_spreads(averages), batch_id)
        if self.averages_topic:
            self.averages_topic.publish(topics.average_topic_records(averages, batch_id), batch_id)
            if self.after_output:
                self.after_output("topic", batch_id)
        for cached in (decoded, marked, sums):
            cached.unpersist()

    def averages(self) -> DataFrame:
        return self.tables["averages"].read()

    def archive(self) -> DataFrame:
        """The keyed trade archive: last write per millisecond key, late records included."""
        return upsert_trades(self.tables["archive"].rows())

    def spreads(self) -> DataFrame:
        return self.tables["spreads"].read()


class SpreadService(_WatermarkService):
    """Averages topic -> one keyed spreads table for every venue pair.

    Records are ignored when their minute has closed under the watermark on
    ``start``; among the counted records of a key the last read wins; a
    minute's spreads are emitted once the watermark passes its end.
    ``tolerance`` is the relative difference up to which prices tie.
    """

    outputs = {
        "spreads": (SPREADS, SPREAD_KEY),
        "pending": (PENDING_AVERAGES, AVERAGE_KEY),
        "progress": (PROGRESS, ["micro_batch"]),
    }

    def __init__(self, spark: SparkSession, output_root: str, delay_seconds: int = 60, tolerance: float = 0.0,
                 after_output: OutputHook | None = None):
        super().__init__(spark, output_root, delay_seconds, after_output)
        self.tolerance = tolerance

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = valid_averages(topics.decode_average_records(batch)).persist()
        marked, closed = self._flag_late(decoded, "start", batch_id)
        counted = marked.where(~F.col("late")).withColumn("read_batch", F.lit(batch_id).cast("long"))
        pending = counted.select(*PENDING_AVERAGES.names)
        if batch_id:
            pending = pending.unionByName(self.tables["pending"].batch(batch_id - 1))
        values = [c for c in PENDING_AVERAGES.names if c not in AVERAGE_KEY]
        order = F.struct("read_batch", "broker_time", "partition", "offset")
        pending = pending.groupBy(*AVERAGE_KEY).agg(F.max_by(F.struct(*values), order).alias("last")).select(
            *AVERAGE_KEY, "last.*").persist()
        self._write("pending", pending.where(~closed), batch_id)
        self._write("spreads", nonzero_spreads(pending.where(closed), tolerance=self.tolerance), batch_id)
        for cached in (decoded, marked, pending):
            cached.unpersist()

    def spreads(self) -> DataFrame:
        """The keyed spreads table: one row per key, the latest write winning."""
        return self.tables["spreads"].read()


class FeedNormalizeService(_Service):
    """Feed capture -> canonical trades, a quarantine of rejects, and the trade topic, each message once.

    Repeated ``msg_id`` rows are dropped by the stream's own deduplication
    state, so a copy arriving in a later micro-batch is not decoded again.
    That state holds every id seen; use the RocksDB state store for long runs.
    """

    outputs = {
        "trades": (NORMALIZED_TRADES, MESSAGE_KEY),
        "rejects": (QUARANTINE, MESSAGE_KEY),
    }

    def __init__(self, spark: SparkSession, output_root: str, catalog: DataFrame,
                 trades_topic: topics.Topic | None = None, after_output: OutputHook | None = None):
        super().__init__(spark, output_root, after_output)
        self.catalog = catalog
        self.trades_topic = trades_topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = feeds.decode_feed(batch, self.catalog, once=True).persist()
        trades = feeds.normalized_trades(decoded)
        self._write("trades", trades, batch_id)
        self._write("rejects", feeds.feed_rejects(decoded), batch_id)
        if self.trades_topic:
            received = feeds.normalized_trades(decoded, "received_at")
            records = topics.encode_trade_records(received, "received_at", *MESSAGE_KEY)
            self.trades_topic.publish(topics.topic_records(records, "all", "received_at", MESSAGE_KEY, batch_id), batch_id)
            if self.after_output:
                self.after_output("topic", batch_id)
        decoded.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              query_name: str | None = None) -> StreamingQuery:
        return super().start(stream.dropDuplicates(["msg_id"]), checkpoint, available_now, query_name)

    def trades(self) -> DataFrame:
        return self.tables["trades"].read()

    def rejects(self) -> DataFrame:
        return self.tables["rejects"].read()


class SilenceService(_Service):
    """Feed capture -> one row per silence of a venue, written while it lasts and completed when it ends.

    Messages come in the order of ``received_at``.  Only each venue's latest
    message is carried on: it stands for all before it.
    """

    outputs = {
        "silences": (SILENCES, ["exchange", "silent_since"]),
        "latest": (LATEST_MESSAGES, ["exchange"]),
    }

    def __init__(self, spark: SparkSession, output_root: str, limit_seconds: int = 30,
                 after_output: OutputHook | None = None):
        super().__init__(spark, output_root, after_output)
        self.limit_seconds = limit_seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(*LATEST_MESSAGES.names)
        if batch_id:
            messages = messages.unionByName(self.tables["latest"].batch(batch_id - 1))
        messages = messages.persist()
        latest = messages.groupBy("exchange").agg(F.max(F.struct("received_at", "msg_id")).alias("latest"))
        self._write("latest", latest.select("exchange", "latest.*"), batch_id)
        self._write("silences", feed_silences(messages, self.limit_seconds), batch_id)
        messages.unpersist()

    def silences(self) -> DataFrame:
        """Every silence so far; ``resumed_at`` is null for the venues that are silent now."""
        return self.tables["silences"].read()


class FirstAverageService(_Service):
    """Averages topic -> a topic with one record per average: the first that was appended.

    Replayed and recomputed copies are left out, and so are unusable prices.
    The keys of the last hour are carried on; a record further behind the
    newest one of the batches before is ignored.
    """

    outputs = {"known": (T.StructType(_KEY_FIELDS), AVERAGE_KEY)}
    memory_seconds = 3600

    def __init__(self, spark: SparkSession, output_root: str, topic: topics.Topic, after_output: OutputHook | None = None):
        super().__init__(spark, output_root, after_output)
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*TOPIC_RECORDS.names).persist()
        averages = usable_prices(topics.decode_average_records(records), AVERAGE_KEY)
        first = averages.groupBy(*AVERAGE_KEY).agg(F.min(F.struct("broker_time", "partition", "offset")).alias("place"))
        known = self.tables["known"].batch(batch_id - 1) if batch_id else self.spark.createDataFrame([], self.outputs["known"][0])
        first = self._recent(first, known).join(known, AVERAGE_KEY, "left_anti").persist()
        known = known.union(first.select(*AVERAGE_KEY)).persist()
        self._write("known", self._recent(known, known), batch_id)
        chosen = first.select("place.partition", "place.offset")
        self.topic.publish(records.join(chosen, ["partition", "offset"], "left_semi"), batch_id)
        if self.after_output:
            self.after_output("topic", batch_id)
        for cached in (records, first, known):
            cached.unpersist()

    def _recent(self, rows: DataFrame, known: DataFrame) -> DataFrame:
        """Rows that are not too far behind the newest known minute; all, if none is known."""
        newest = known.agg(F.max(F.unix_micros("start"))).first()[0]
        if newest is None:
            return rows
        return rows.where(F.unix_micros("start") >= newest - self.memory_seconds * MICROS_PER_SECOND)


class PriceAlertService:
    """Trade topic and first averages -> alerts on trades far from another venue's last average.

    A stream-stream join: Spark's state store holds the trades and averages of
    the last hour, and forgets them by a watermark on the minute in which they
    would meet.  The folder's log of finished batches keeps each alert single,
    also after a restart.
    """

    def __init__(self, spark: SparkSession, output_root: str, limit: float = 0.01):
        self.spark = spark
        self.path = f"{output_root.rstrip('/')}/alerts"
        self.limit = limit

    def start(self, trades: DataFrame, averages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the query over the raw records of both topics; each average comes once."""
        alerts = price_alerts(topics.decode_trade_records(trades), topics.decode_average_records(averages), self.limit)
        writer = alerts.writeStream.format("parquet").option("path", self.path).option("checkpointLocation", checkpoint)
        return _start(self.spark, writer, available_now)

    def alerts(self) -> DataFrame:
        return read_if_written(self.spark, self.path, PRICE_ALERTS)


def run_pipeline(spark: SparkSession, starts: list[Callable[[], StreamingQuery]]) -> list[StreamingQuery]:
    """Start several services and wait; the first query to fail stops the others and fails the job."""
    # Forget queries that ended before this pipeline, so only its own can stop the wait.
    spark.streams.resetTerminated()
    queries = [start() for start in starts]
    try:
        running = True
        while running:
            # Asked before the errors, so that a query which fails in between is looked at once more.
            running = any(q.isActive for q in queries)
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            if running:
                spark.streams.awaitAnyTermination()
                spark.streams.resetTerminated()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query; any failed output fails the job here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

