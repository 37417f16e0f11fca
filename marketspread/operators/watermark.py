"""Stream-order watermarks, computed exactly over a whole captured topic.

A record's watermark is the greatest event time among all records written
before it (in broker-time, partition, offset order), minus the delay.  A
record is late when its window ends at or before that watermark.  This is
the watermark a one-record-per-micro-batch stream would see, so the batch
results here are independent of how a live stream happens to batch.

The running maximum over a global order is computed without gathering the
order in one task: the greatest time of every broker second, a running
maximum over the seconds of an hour and over the hours, and an ordered
window over the records of one second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspread.functions.parsing import is_finite
from marketspread.functions.sqltext import prices_tie
from marketspread.functions.timeutil import minute_start, plus_seconds
from marketspread.operators.keyed import last_write
from marketspread.operators.pairs import market_minutes, spreads_from_pairs, venue_pairs
from marketspread.operators.prices import valid_trades, vwap, vwap_price
from marketspread.schemas import AVERAGE_KEY
from marketspread.sources.topics import (
    DECODED_AVERAGES_CTE,
    DECODED_TRADES_CTE,
    decode_average_records,
    decode_trade_records,
)

ORDER = ["broker_time", "partition", "offset"]
EARLIER = (Window.unboundedPreceding, -1)


def prefix_max_before(df: DataFrame, value: str, order: list[str] = ORDER) -> DataFrame:
    """Adds ``prior_max``, the greatest ``value`` of all rows before each row, and ``final_max``, that of all rows.

    ``order`` starts with the broker time and is unique per row; rows without
    a broker time come first.  The first row gets null.  A task holds the
    records of one second, the seconds of one hour, or one row per hour.
    """
    unknown = F.lit(-(2 ** 62))
    # One shuffle serves the maxima and the rows: all columns pass through the generator in both uses, so Spark
    # plans the same exchange for them and reads ``df`` once.
    rows = df.withColumn("_second", F.coalesce(F.unix_seconds(order[0]), unknown)).repartition("_second")
    rows = rows.select("_second", F.inline(F.array(F.struct(*df.columns))))
    # The hour is aggregated too: otherwise a filter of its join would be pushed below one of the two uses.
    hour = F.max(F.floor(F.col("_second") / 3600)).alias("_hour")
    seconds = rows.groupBy("_second").agg(F.max(value).alias("_max"), hour)
    hours = seconds.groupBy("_hour").agg(F.max("_max").alias("_hour_max")).select(
        "_hour",
        F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(*EARLIER)).alias("_before_hour"),
        F.max("_hour_max").over(Window.partitionBy()).alias("final_max"),
    )
    in_hour = F.max("_max").over(Window.partitionBy("_hour").orderBy("_second").rowsBetween(*EARLIER))
    before = seconds.join(hours, "_hour").select(
        "_second", "final_max", F.greatest("_before_hour", in_hour).alias("_before"))
    in_second = F.max(value).over(Window.partitionBy("_second").orderBy(*order).rowsBetween(*EARLIER))
    return (rows.join(before, "_second")
            .withColumn("prior_max", F.greatest("_before", in_second)).drop("_second", "_before"))


def marked_trade_records(records: DataFrame) -> DataFrame:
    """Valid decoded trades of raw topic records with ``prior_max`` and ``final_max`` in write order."""
    return prefix_max_before(valid_trades(decode_trade_records(records)), "time")


def is_late(start: Column, watermark: Column) -> Column:
    """Whether a minute ended at or before the watermark a record met."""
    return F.coalesce(plus_seconds(start, 60) <= watermark, F.lit(False))


def watermarked_trades(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Valid trades of raw topic records with start, watermark (null for the first), late and closed.

    ``closed`` tells whether the whole stream's final watermark passes the window.
    """
    marked = marked_trade_records(records).withColumn("start", minute_start(F.col("time")))
    return (
        marked.withColumn("watermark", plus_seconds(F.col("prior_max"), -delay_seconds))
        .withColumn("late", is_late(F.col("start"), F.col("watermark")))
        .withColumn("closed", is_late(F.col("start"), plus_seconds(F.col("final_max"), -delay_seconds)))
    )


def stream_vwap(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Minute averages of the records a stream counts, for the windows it has closed."""
    return vwap(watermarked_trades(records, delay_seconds).where(~F.col("late") & F.col("closed")))


def late_trades(marked: DataFrame) -> DataFrame:
    """Records the stream drops as late, with the watermark that excluded each."""
    return marked.where(F.col("late")).select(
        "partition", "offset", "time", "base", "quote", "exchange",
        F.col("start").alias("window_start"), "watermark",
    )


def watermark_loss_by_delay(records: DataFrame, delays: list[int] = (10, 60, 120, 300, 900)) -> DataFrame:
    """Per delay and venue: records, late records and the late fraction.

    One running maximum serves every delay, and one aggregation counts them all.
    """
    marked = marked_trade_records(records)
    end = plus_seconds(minute_start(F.col("time")), 60)
    counts = [
        F.count(F.when(end <= plus_seconds(F.col("prior_max"), -d), 1)).alias(f"late_{i}")
        for i, d in enumerate(delays)
    ]
    per_venue = marked.groupBy("exchange").agg(F.count(F.lit(1)).alias("records"), *counts)
    rows = F.array(*[
        F.struct(F.lit(int(d)).alias("delay_seconds"), F.col(f"late_{i}").alias("late"))
        for i, d in enumerate(delays)
    ])
    return per_venue.select("exchange", "records", F.explode(rows).alias("r")).select(
        F.col("r.delay_seconds").cast("int").alias("delay_seconds"),
        "exchange",
        F.col("records").cast("bigint"),
        F.col("r.late").cast("bigint").alias("late"),
        (F.col("r.late") / F.col("records")).alias("late_fraction"),
    )


def _same_price(a: F.Column, b: F.Column, rel: float = 1e-9) -> F.Column:
    both_null = a.isNull() & b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    # NaN is the greatest number to Spark, so only finite prices are compared by distance.
    close = is_finite(a) & is_finite(b) & (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return both_null | F.coalesce(both_nan, F.lit(False)) | F.coalesce((a == b) | close, F.lit(False))


def compared_windows(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Per closed window: stream_price over the counted records, batch_price over all, and late_records.

    One aggregation serves both averages; a window of late records alone has
    no stream_price.
    """
    trades = watermarked_trades(records, delay_seconds).where(F.col("closed"))
    notional, quantity, counted = F.col("price") * F.col("quantity"), F.col("quantity"), ~F.col("late")
    sums = trades.groupBy(*AVERAGE_KEY).agg(
        F.sum(F.when(counted, notional)).alias("n"), F.sum(F.when(counted, quantity)).alias("v"),
        F.sum(notional).alias("all_n"), F.sum(quantity).alias("all_v"),
        F.count(F.when(F.col("late"), 1)).alias("late_records"),
    )
    return sums.select(
        *AVERAGE_KEY, vwap_price(F.col("n"), F.col("v")).alias("stream_price"),
        vwap_price(F.col("all_n"), F.col("all_v")).alias("batch_price"), "late_records")


def stream_batch_vwap_gap(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Closed windows whose streamed average differs from the batch one, with their late records."""
    windows = compared_windows(records, delay_seconds)
    return windows.where(~_same_price(F.col("stream_price"), F.col("batch_price")))


def late_window_repairs(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """The recomputed average of every window that held a late record, and no other."""
    windows = compared_windows(records, delay_seconds)
    return windows.where(F.col("late_records") > 0).select(*AVERAGE_KEY, F.col("batch_price").alias("price"))


def valid_averages(averages: DataFrame) -> DataFrame:
    """Averages whose start, base, quote and exchange are all known."""
    return averages.dropna(subset=AVERAGE_KEY)


def stream_spreads(records: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Spreads a stream of average records emits under a watermark on ``start``.

    Late records are ignored, the last counted record per key wins, null and
    NaN prices are dropped, ties are left out, and only closed minutes are
    emitted.
    """
    marked = prefix_max_before(valid_averages(decode_average_records(records)), "start")
    late = is_late(F.col("start"), plus_seconds(F.col("prior_max"), -delay_seconds))
    closed = is_late(F.col("start"), plus_seconds(F.col("final_max"), -delay_seconds))
    latest = last_write(marked.where(~late & closed), AVERAGE_KEY, ["price"])
    return spreads_from_pairs(venue_pairs(market_minutes(latest)))


# --- DuckDB formulations: one running window over the whole write order --------

_MARKED = f"""{DECODED_TRADES_CTE},
v AS (SELECT * FROM decoded_trades
      WHERE time IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL),
marked AS (
  SELECT *, make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS start,
         max(time) OVER (ORDER BY broker_time, partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM v),
flagged AS (
  SELECT *, prior_max - INTERVAL 1 MINUTE AS watermark,
         coalesce(start + INTERVAL 1 MINUTE <= prior_max - INTERVAL 1 MINUTE, false) AS late
  FROM marked),
final AS (SELECT max(time) - INTERVAL 1 MINUTE AS fw FROM v),
batch AS (
  SELECT start, base, quote, exchange,
         CASE WHEN sum(quantity) IS NULL OR sum(quantity) = 0 THEN NULL
              ELSE sum(price * quantity) / sum(quantity) END AS price
  FROM marked GROUP BY ALL),
streamed AS (
  SELECT start, base, quote, exchange,
         CASE WHEN sum(quantity) IS NULL OR sum(quantity) = 0 THEN NULL
              ELSE sum(price * quantity) / sum(quantity) END AS price
  FROM flagged WHERE NOT late GROUP BY ALL
  HAVING start + INTERVAL 1 MINUTE <= (SELECT fw FROM final))"""

STREAM_VWAP_SQL = f"WITH {_MARKED}\nSELECT * FROM streamed"

LATE_TRADES_SQL = f"""WITH {_MARKED}
SELECT partition, "offset", time, base, quote, exchange, start AS window_start, watermark
FROM flagged WHERE late"""

WATERMARK_LOSS_BY_DELAY_SQL = f"""WITH {_MARKED}
SELECT d.delay_seconds::INT AS delay_seconds, exchange, count(*) AS records,
       count(*) FILTER (WHERE start + INTERVAL 1 MINUTE <= prior_max - to_seconds(d.delay_seconds)) AS late,
       count(*) FILTER (WHERE start + INTERVAL 1 MINUTE <= prior_max - to_seconds(d.delay_seconds)) / count(*) AS late_fraction
FROM marked, (VALUES (10), (60), (120), (300), (900)) d(delay_seconds)
GROUP BY d.delay_seconds, exchange"""

STREAM_BATCH_VWAP_GAP_SQL = f"""WITH {_MARKED},
late_counts AS (SELECT start, base, quote, exchange, count(*) AS n FROM flagged WHERE late GROUP BY ALL)
SELECT b.start, b.base, b.quote, b.exchange, s.price AS stream_price, b.price AS batch_price,
       coalesce(l.n, 0) AS late_records
FROM batch b
LEFT JOIN streamed s USING (start, base, quote, exchange)
LEFT JOIN late_counts l USING (start, base, quote, exchange)
WHERE b.start + INTERVAL 1 MINUTE <= (SELECT fw FROM final)
  AND NOT ((s.price IS NULL AND b.price IS NULL)
           OR coalesce(isnan(s.price) AND isnan(b.price), false)
           OR coalesce(s.price = b.price OR isfinite(s.price) AND isfinite(b.price) AND abs(s.price - b.price) <= 1e-9 * greatest(abs(s.price), abs(b.price)), false))"""

REPAIR_LATE_WINDOWS_SQL = f"""WITH {_MARKED},
touched AS (SELECT DISTINCT start, base, quote, exchange FROM flagged WHERE late)
SELECT * FROM streamed WHERE (start, base, quote, exchange) NOT IN (SELECT (start, base, quote, exchange) FROM touched)
UNION ALL
SELECT b.* FROM batch b JOIN touched USING (start, base, quote, exchange)"""

BACKFILL_PRICES_SQL = f"""WITH {_MARKED},
u AS (SELECT * FROM batch WHERE price IS NOT NULL AND NOT isnan(price))
SELECT x.base, x.quote, x.start, x.exchange || ' ' || y.exchange AS exchanges, y.price - x.price AS diff
FROM u x JOIN u y ON x.base = y.base AND x.quote = y.quote AND x.start = y.start AND x.exchange < y.exchange
WHERE NOT {prices_tie('x.price', 'y.price')}"""

STREAM_SPREADS_SQL = f"""WITH {DECODED_AVERAGES_CTE},
v AS (SELECT * FROM decoded_averages
      WHERE start IS NOT NULL AND base IS NOT NULL AND quote IS NOT NULL AND exchange IS NOT NULL),
marked AS (
  SELECT *, max(start) OVER (ORDER BY broker_time, partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM v),
counted AS (SELECT * FROM marked
            WHERE NOT coalesce(start + INTERVAL 1 MINUTE <= prior_max - INTERVAL 1 MINUTE, false)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY start, base, quote, exchange
                                 ORDER BY broker_time DESC, partition DESC, "offset" DESC) AS rn
    FROM counted) WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price))
SELECT x.base, x.quote, x.start, x.exchange || ' ' || y.exchange AS exchanges, y.price - x.price AS diff
FROM latest x JOIN latest y ON x.base = y.base AND x.quote = y.quote AND x.start = y.start AND x.exchange < y.exchange
WHERE abs(x.price) <> abs(y.price)
  AND x.start + INTERVAL 1 MINUTE <= (SELECT max(start) - INTERVAL 1 MINUTE FROM v)"""

TRADE_TO_SPREAD_STREAM_SQL = f"""WITH {_MARKED},
u AS (SELECT * FROM streamed WHERE price IS NOT NULL AND NOT isnan(price))
SELECT x.base, x.quote, x.start, x.exchange || ' ' || y.exchange AS exchanges, y.price - x.price AS diff
FROM u x JOIN u y ON x.base = y.base AND x.quote = y.quote AND x.start = y.start AND x.exchange < y.exchange
WHERE NOT {prices_tie('x.price', 'y.price')}"""

TWO_STAGE_SPREADS_SQL = f"""{TRADE_TO_SPREAD_STREAM_SQL}
  AND x.start + INTERVAL 2 MINUTE <= (SELECT max(start) FROM streamed)"""
