"""The trade and averages topics: decoding, validation and encoding of records.

A trade record has key ``time,base,quote,exchange`` and value
``price,quantity``; an average record has key ``start,base,quote,exchange``
and value ``price``.  Both are UTF-8 text without escaping.  Decoding never
fails: an unreadable field becomes null, and :func:`topic_record_rejects`
says why a record is invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspread.functions.parsing import (
    ANY_CASE_SPECIAL_PATTERN,
    JAVA_SPECIAL_PATTERN,
    field,
    is_finite,
    parse_average_time,
    parse_double,
    parse_record_time,
    strip_ws,
)
from marketspread.functions.timeutil import plus_seconds, record_time_text, utc_text
from marketspread.plans.hints import fence
from marketspread.schemas import AVERAGE_KEY, TOPIC_RECORDS
from marketspread.sources.batch_tables import read_if_written

RECORD_IDS = ["partition", "offset"]


def _parts(binary_col: str) -> F.Column:
    return F.split(F.col(binary_col).cast("string"), ",")


def _split_fields(records: DataFrame, keep: list, key_fields: int, value_fields: int) -> DataFrame:
    """Split key and value once, then name their fields.

    Each step is its own projection: Spark keeps an expensive expression that
    later steps use several times in a projection of its own, so the texts
    are split once per record, not once per field.
    """
    parts = records.select(*keep, _parts("key").alias("_k"), _parts("value").alias("_v"),
                           F.col("value").cast("string").alias("_value"))
    fields = parts.select(
        *[F.col(name) for name in parts.columns if name not in ("_k", "_v")],
        *[field(F.col("_k"), i).alias(f"_k{i}") for i in range(key_fields)],
        *[field(F.col("_v"), i).alias(f"_v{i}") for i in range(value_fields)],
    )
    # Trimmed copies of the texts read as times and numbers.
    numeric = ["_k0", "_value"] + [f"_v{i}" for i in range(value_fields)]
    return fields.select("*", *[strip_ws(F.col(c)).alias(f"{c}_t") for c in numeric])


def decode_trade_records(records: DataFrame) -> DataFrame:
    """Typed trades of the trade topic, one row per record, with the broker time.

    Columns: partition, offset, broker_time, time, base, quote, exchange,
    price, quantity.
    """
    keep = ["partition", "offset", F.col("timestamp").alias("broker_time")]
    fields = _split_fields(records, keep, 4, 2)
    return fence(fields.select(
        "partition",
        "offset",
        "broker_time",
        parse_record_time(F.col("_k0_t"), trimmed=True).alias("time"),
        F.col("_k1").alias("base"),
        F.col("_k2").alias("quote"),
        F.col("_k3").alias("exchange"),
        parse_double(F.col("_v0_t"), ANY_CASE_SPECIAL_PATTERN, trimmed=True).alias("price"),
        parse_double(F.col("_v1_t"), ANY_CASE_SPECIAL_PATTERN, trimmed=True).alias("quantity"),
    ))


def read_trade_records(records: DataFrame) -> DataFrame:
    """Every trade-topic record as one typed row (partition, offset, trade columns)."""
    return decode_trade_records(records).drop("broker_time")


def decode_average_records(records: DataFrame) -> DataFrame:
    """Typed averages of the averages topic, one row per record, with the broker time."""
    keep = ["partition", "offset", F.col("timestamp").alias("broker_time")]
    fields = _split_fields(records, keep, 4, 0)
    return fence(fields.select(
        "partition",
        "offset",
        "broker_time",
        parse_average_time(F.col("_k0_t"), trimmed=True).alias("start"),
        F.col("_k1").alias("base"),
        F.col("_k2").alias("quote"),
        F.col("_k3").alias("exchange"),
        parse_double(F.col("_value_t"), JAVA_SPECIAL_PATTERN, trimmed=True).alias("price"),
    ))


def read_average_records(records: DataFrame) -> DataFrame:
    """Every averages-topic record as one typed row (partition, offset, average columns)."""
    return decode_average_records(records).drop("broker_time")


def _key_fields(records: DataFrame) -> DataFrame:
    """Records with the key split once: ``_kn`` fields, ``_k0_t`` trimmed, ``_k1``.. ``_k3``."""
    parts = records.select("*", _parts("key").alias("_k"), _parts("value").alias("_v"))
    return fence(parts.select(
        "*",
        F.size("_k").alias("_kn"), F.size("_v").alias("_vn"),
        strip_ws(F.get(F.col("_k"), 0)).alias("_k0_t"),
        *[F.get(F.col("_k"), i).alias(f"_k{i}") for i in (1, 2, 3)],
        *[strip_ws(F.get(F.col("_v"), i)).alias(f"_v{i}_t") for i in (0, 1)],
        strip_ws(F.col("value").cast("string")).alias("_value_t"),
    ))


def _bad_key(time_parser) -> F.Column:
    fields_ok = (F.col("_kn") == 4) & time_parser(F.col("_k0_t"), trimmed=True).isNotNull()
    for i in (1, 2, 3):
        fields_ok = fields_ok & (F.length(F.col(f"_k{i}")) > 0)
    return F.col("key").isNull() | ~F.coalesce(fields_ok, F.lit(False))


def _reasons(records: DataFrame, bad_key: F.Column, bad_value: F.Column) -> DataFrame:
    reason = F.when(bad_key, "bad_key").when(bad_value, "bad_value")
    return _key_fields(records).select(*records.columns, reason.alias("reason"))


def trade_record_reasons(records: DataFrame) -> DataFrame:
    """Trade records with ``reason`` 'bad_key', 'bad_value' or null when valid."""
    value_ok = (
        (F.col("_vn") == 2)
        & is_finite(parse_double(F.col("_v0_t"), trimmed=True))
        & is_finite(parse_double(F.col("_v1_t"), trimmed=True))
    )
    bad_value = F.col("value").isNull() | ~F.coalesce(value_ok, F.lit(False))
    return _reasons(records, _bad_key(parse_record_time), bad_value)


def average_record_reasons(records: DataFrame) -> DataFrame:
    """Average records with ``reason`` 'bad_key', 'bad_value' or null when valid.

    A null value is valid: it marks an average that was undefined.
    """
    price = parse_double(F.col("_value_t"), JAVA_SPECIAL_PATTERN, trimmed=True)
    bad_value = F.col("value").isNotNull() & price.isNull()
    return _reasons(records, _bad_key(parse_average_time), bad_value)


def topic_record_rejects(trade_records: DataFrame, average_records: DataFrame) -> DataFrame:
    """Invalid records of both topics, with their raw key and value.

    Columns: topic, partition, offset, reason, key, value.
    """
    cols = ["topic", "partition", "offset", "reason", "key", "value"]
    trades = trade_record_reasons(trade_records).where(F.col("reason").isNotNull())
    averages = average_record_reasons(average_records).where(F.col("reason").isNotNull())
    return trades.select(*cols).unionByName(averages.select(*cols))


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Spark format (``kafka``, ``parquet``, ...) and its options.

    One set of options may hold those for reading and for writing.  In a folder
    (option ``path``) each published batch has a folder of its own.
    """

    format: str
    options: dict[str, str]

    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic's records as a stream."""
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format != "kafka":
            reader = reader.schema(TOPIC_RECORDS).option("recursiveFileLookup", "true")
        return reader.load()

    def written(self, spark: SparkSession, schema: T.StructType = TOPIC_RECORDS, batch: int | None = None) -> DataFrame:
        """The records in the topic's folder, or in that of one batch; none before the first."""
        path = self.options["path"] if batch is None else f"{self.options['path']}/{batch}"
        return read_if_written(spark, path, schema, self.format, recursiveFileLookup="true")

    def publish(self, records: DataFrame, batch: int) -> None:
        """Append one numbered batch of records, with the partitions and offsets they have.

        In a folder each record is there once, however often its batch is
        repeated: what an earlier attempt has written is left out.  Kafka
        numbers records itself and may get some twice after a failure.
        """
        if self.format == "kafka":
            records.select("key", "value").write.format("kafka").options(**self.options).save()
            return
        found = self.written(records.sparkSession, batch=batch).select("partition", "offset")
        if not found.isEmpty():
            records = records.join(found, ["partition", "offset"], "left_anti")
        # Files are listed in the order of their records, so no reader meets a late one first.
        records = records.repartitionByRange("timestamp", "offset").sortWithinPartitions("timestamp", "offset")
        records.write.format(self.format).mode("append").save(f"{self.options['path']}/{batch}")


def topic_records(encoded: DataFrame, topic: str, time: str, order: list[str], batch: int, *keep: str) -> DataFrame:
    """Encoded records in the layout of a topic, with offsets in the order of ``time`` and then ``order``.

    The offsets depend on the rows and the batch number alone, so a repeated
    batch gets them again.  Rows are numbered within each second, and the
    seconds by the rows before them: no task sorts more than one second.
    """
    rows = encoded.withColumn("second", F.coalesce(F.date_trunc("second", time), F.timestamp_seconds(F.lit(0))))
    earlier = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("second").count().select("second", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("second").orderBy(time, *order))
    return rows.withColumn("place", place).join(seconds, "second").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"), (F.lit(batch).cast("long") * F.lit(2 ** 33) + F.col("before") + F.col("place") - 1).alias("offset"),
        F.col(time).alias("timestamp"), F.lit(0).alias("timestampType"), *keep)


def average_topic_records(averages: DataFrame, batch: int) -> DataFrame:
    """One micro-batch of averages in the layout of the averages topic; a minute's end stands for the broker's time."""
    rows = averages.withColumn("closed", plus_seconds(F.col("start"), 60))
    return topic_records(encode_average_records(rows, "closed", *AVERAGE_KEY[1:]), "agg", "closed", AVERAGE_KEY[1:], batch)


def double_text(x: F.Column) -> F.Column:
    """Shortest text that reads back as the same double ('NaN', 'Infinity' included)."""
    return x.cast("string")


def encode_average_records(averages: DataFrame, *keep: str) -> DataFrame:
    """Averages as topic records: key ``start,base,quote,exchange``, value the price text."""
    key = F.concat_ws(",", utc_text(F.col("start")), "base", "quote", "exchange")
    return averages.select(*keep, key.alias("key"), double_text(F.col("price")).alias("value"))


def encode_trade_records(trades: DataFrame, *keep: str) -> DataFrame:
    """Trades as topic records: key ``time,base,quote,exchange``, value ``price,quantity``.

    ``concat`` (not ``concat_ws``) keeps a null field from shifting the others.
    """
    key = F.concat(record_time_text(F.col("time")), F.lit(","), F.col("base"), F.lit(","),
                   F.col("quote"), F.lit(","), F.col("exchange"))
    value = F.concat(double_text(F.col("price")), F.lit(","), double_text(F.col("quantity")))
    return trades.select(*keep, key.alias("key"), value.alias("value"))


# --- DuckDB formulations, used to check the decoders ---------------------------

def _decoded_trades_cte() -> str:
    from marketspread.functions import sqltext as s
    return f"""decoded_trades AS (
  SELECT partition, "offset", {s.utc('timestamp')} AS broker_time,
         {s.record_time("nullif(k[1], '')")} AS time,
         nullif(k[2], '') AS base, nullif(k[3], '') AS quote, nullif(k[4], '') AS exchange,
         {s.double_any_case("nullif(v[1], '')")} AS price,
         {s.double_any_case("nullif(v[2], '')")} AS quantity
  FROM (SELECT *, string_split(decode(key), ',') AS k, string_split(decode(value), ',') AS v
        FROM trade_records))"""


def _decoded_averages_cte() -> str:
    from marketspread.functions import sqltext as s
    return f"""decoded_averages AS (
  SELECT partition, "offset", {s.utc('timestamp')} AS broker_time,
         {s.average_time("nullif(k[1], '')")} AS start,
         nullif(k[2], '') AS base, nullif(k[3], '') AS quote, nullif(k[4], '') AS exchange,
         {s.double_java('decode(value)')} AS price
  FROM (SELECT *, string_split(decode(key), ',') AS k FROM average_records))"""


DECODED_TRADES_CTE = _decoded_trades_cte()
DECODED_AVERAGES_CTE = _decoded_averages_cte()

READ_TRADE_RECORDS_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT partition, "offset", time, base, quote, exchange, price, quantity FROM decoded_trades"""

READ_AVERAGE_RECORDS_SQL = f"""WITH {DECODED_AVERAGES_CTE}
SELECT partition, "offset", start, base, quote, exchange, price FROM decoded_averages"""


def _reject_sql() -> str:
    from marketspread.functions import sqltext as s

    def bad_key(time_parser):
        k = "string_split(decode(key), ',')"
        ok = (f"len({k}) = 4 AND {time_parser(f'{k}[1]')} IS NOT NULL "
              f"AND {k}[2] <> '' AND {k}[3] <> '' AND {k}[4] <> ''")
        return f"(key IS NULL OR NOT coalesce({ok}, false))"

    v = "string_split(decode(value), ',')"
    finite = "(x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))"
    p0 = finite.replace("x", s.double_any_case(f"{v}[1]"))
    p1 = finite.replace("x", s.double_any_case(f"{v}[2]"))
    bad_trade_value = f"(value IS NULL OR NOT coalesce(len({v}) = 2 AND {p0} AND {p1}, false))"
    bad_average_value = f"(value IS NOT NULL AND {s.double_java('decode(value)')} IS NULL)"
    return f"""SELECT topic, partition, "offset", CASE WHEN {bad_key(s.record_time)} THEN 'bad_key' ELSE 'bad_value' END AS reason
FROM trade_records WHERE {bad_key(s.record_time)} OR {bad_trade_value}
UNION ALL
SELECT topic, partition, "offset", CASE WHEN {bad_key(s.average_time)} THEN 'bad_key' ELSE 'bad_value' END
FROM average_records WHERE {bad_key(s.average_time)} OR {bad_average_value}"""


TOPIC_RECORD_REJECTS_SQL = _reject_sql()
