"""Captured venue messages -> canonical trades, with rejects instead of failures.

Each venue sends trades in its own shape:

- binance, binance_jersey, binance_us: ``{"data": {"s", "T", "p", "q", ...}}``;
  ``T`` is the trade time in epoch milliseconds (``t`` is the trade id).
- bitfinex: ``{"mts", "price", "amount", "symbol": "tBTCUSD"}``; the amount
  is signed, the quantity is its absolute value.
- coinbase: ``{"type": "match", "time", "price", "size", "product_id"}``.
- hitbtc: ``["updateTrades", symbol, {"data": [trade, ...]}]``.
- kraken: ``[channel, [[price, volume, epoch seconds, ...], ...], "trade", pair]``.

All messages are decoded in one pass: a per-venue ``CASE`` picks the parser,
every parser yields an array of trade items, and one ``explode`` turns them
into rows.  Undelimited symbols (Binance family, HitBTC) are resolved through
the broadcast catalog; delimited ones are split by rule.  A message whose
``msg_id`` repeats is decoded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspread.functions.parsing import (
    NO_SPECIAL_PATTERN,
    is_json,
    parse_double,
    parse_epoch_millis,
    parse_epoch_seconds,
    parse_iso_time,
    strip_ws,
)
from marketspread.functions.tickers import (
    BINANCE_VENUES,
    KNOWN_VENUES,
    LOOKUP_VENUES,
    split_by_rule,
    standardize,
)
from marketspread.functions.timeutil import minute_start
from marketspread.plans.hints import fence

ITEM = "struct<item:int,time:timestamp,price:double,quantity:double,side:string,trade_id:long>"
TRADE_COLUMNS = ["msg_id", "item", "exchange", "symbol", "time", "base", "quote", "price", "quantity"]


def _item(index: Column, time: Column, price: Column, quantity: Column, side: Column,
          trade_id: Column | None = None) -> Column:
    """One trade; ``side`` is what the taker did: buy, sell or null; ``trade_id`` the venue's number of it."""
    number = F.lit(None) if trade_id is None else F.when(trade_id.rlike("^-?[0-9]+$"), trade_id.try_cast("long"))
    return F.struct(index.cast("int").alias("item"), time.alias("time"), price.alias("price"),
                    quantity.alias("quantity"), side.alias("side"), number.cast("long").alias("trade_id"))


def _side(value: Column, buy: str, sell: str) -> Column:
    return F.when(value == buy, F.lit("buy")).when(value == sell, F.lit("sell"))


def _shape(is_trade: Column, symbol: Column, items: Column, is_snapshot: Column | None = None) -> Column:
    """What every venue parser returns: one struct per message.

    A snapshot repeats trades that were sent before, or should have been.
    """
    kind = F.when(is_trade, F.lit("trade"))
    if is_snapshot is not None:
        kind = kind.when(is_snapshot, F.lit("snapshot"))
    return F.struct(kind.alias("kind"), symbol.alias("symbol"), items.cast(f"array<{ITEM}>").alias("items"))


# Raw parses, one per message and venue.  Each is materialized in its own
# projection before any field is read: Spark rewrites a field read straight
# off ``from_json`` into a separate parse per field.
RAW_PARSES = {
    "bn": (BINANCE_VENUES, "struct<data:struct<s:string,T:string,p:string,q:string,m:string>>"),
    "bf": (("bitfinex",), "struct<mts:string,price:string,amount:string,symbol:string>"),
    "cb": (("coinbase",), "struct<type:string,time:string,price:string,size:string,product_id:string,side:string,"
                        "trade_id:string>"),
    "arr": (("hitbtc", "kraken"), "array<string>"),
}
# HitBTC and Kraken send many trades at once.  Each is parsed by itself, so one
# that cannot be read takes none of the others with it.
HITBTC_ITEM = "struct<id:string,timestamp:string,price:string,quantity:string,side:string>"
KRAKEN_ITEM = "array<string>"


def _number(text: Column) -> Column:
    """A price or quantity: decimal or exponent text, never NaN or infinity by name."""
    return parse_double(text, NO_SPECIAL_PATTERN)


def _binance() -> Column:
    d = F.col("bn.data")
    item = _item(F.lit(1), parse_epoch_millis(d.getField("T")),
                 _number(d.getField("p")), _number(d.getField("q")),
                 _side(d.getField("m"), "false", "true"))
    return _shape(d.isNotNull(), d.getField("s"), F.array(item))


def _bitfinex() -> Column:
    m = F.col("bf")
    amount = _number(m.getField("amount"))
    item = _item(F.lit(1), parse_epoch_millis(m.getField("mts")), _number(m.getField("price")), F.abs(amount),
                 F.when(amount > 0, F.lit("buy")).when(amount < 0, F.lit("sell")))
    symbol = m.getField("symbol")
    return _shape(F.col("bf_trade"), symbol.substr(F.lit(2), F.length(symbol)), F.array(item))


def _coinbase() -> Column:
    m = F.col("cb")
    item = _item(F.lit(1), parse_iso_time(m.getField("time")),
                 _number(m.getField("price")), _number(m.getField("size")),
                 _side(m.getField("side"), "sell", "buy"),  # the message names the maker's side
                 m.getField("trade_id"))
    kind = m.getField("type")
    return _shape(kind == "match", m.getField("product_id"), F.array(item), kind == "last_match")


def _hitbtc() -> Column:
    arr = F.col("arr")
    items = F.transform("ht", lambda t, i: _item(
        i + 1, parse_iso_time(t.getField("timestamp")), _number(t.getField("price")), _number(t.getField("quantity")),
        _side(t.getField("side"), "buy", "sell"), t.getField("id")))
    return _shape(F.get(arr, 0) == "updateTrades", F.get(arr, 1), items, F.get(arr, 0) == "snapshotTrades")


def _kraken() -> Column:
    arr = F.col("arr")
    n = F.size(arr)
    items = F.transform("kr", lambda t, i: _item(
        i + 1, parse_epoch_seconds(F.get(t, 2)), _number(F.get(t, 0)), _number(F.get(t, 1)), _side(F.get(t, 3), "b", "s")))
    return _shape((n >= 2) & (F.get(arr, n - 2) == "trade"), F.get(arr, n - 1), items)


PARSERS = {
    BINANCE_VENUES: _binance,
    ("bitfinex",): _bitfinex,
    ("coinbase",): _coinbase,
    ("hitbtc",): _hitbtc,
    ("kraken",): _kraken,
}


def _venue_case(exchange: Column) -> Column:
    out = None
    for venues, parser in PARSERS.items():
        cond = exchange.isin(*venues)
        out = F.when(cond, parser()) if out is None else out.when(cond, parser())
    return out


def messages_once(feed: DataFrame) -> DataFrame:
    """One row per msg_id.  Repeated rows are identical copies, so any one will do.

    ``dropDuplicates`` aggregates map-side, so a message repeated many times
    never gathers its copies in one task.
    """
    return feed.dropDuplicates(["msg_id"])


def parse_messages(feed: DataFrame, venues: tuple[str, ...] = KNOWN_VENUES, once: bool = False) -> DataFrame:
    """One row per message of ``venues``, with its shape recognized.

    Columns: msg_id, received_at, exchange, payload, kind ('trade',
    'snapshot', 'unparsable' or null for other messages), symbol, items.
    ``once`` says that ``feed`` holds no message twice.
    """
    msgs = feed.where(F.col("exchange").isin(*venues))
    msgs = msgs if once else messages_once(msgs)
    payload, exchange = F.col("payload"), F.col("exchange")
    empty = payload.isNull() | (strip_ws(payload) == "")
    base = ["msg_id", "received_at", "exchange", "payload"]
    # No empty text is JSON, so only what cannot be read is searched for white space.
    checked = fence(msgs.select(
        *base, F.when(~is_json(payload), F.when(empty, F.lit("empty")).otherwise(F.lit("unparsable"))).alias("state")))
    readable = F.col("state").isNull()
    raw = fence(checked.select(
        *base, "state",
        *[F.when(readable & exchange.isin(*venues), F.from_json(payload, schema)).alias(name)
          for name, (venues, schema) in RAW_PARSES.items()],
        F.when(readable & (exchange == "bitfinex"),
               F.array_contains(F.json_object_keys(payload), "mts")).alias("bf_trade"),
    ))
    texts = fence(raw.select(
        "*",
        F.when(exchange == "hitbtc", F.from_json(F.get(F.col("arr"), 2), "struct<data:array<string>>").getField("data"))
        .when(exchange == "kraken", F.from_json(F.get(F.col("arr"), 1), "array<string>")).alias("texts"),
    ))
    parsed = lambda schema: F.coalesce(F.transform("texts", lambda t: F.from_json(t, schema)), F.array().cast(f"array<{schema}>"))
    nested = fence(texts.select(
        "*",
        F.when(exchange == "hitbtc", parsed(HITBTC_ITEM)).alias("ht"),
        F.when(exchange == "kraken", parsed(KRAKEN_ITEM)).alias("kr"),
    ).drop("texts"))
    shaped = fence(nested.select(*base, "state", _venue_case(exchange).alias("m")))
    kind = F.when(F.col("state") == "unparsable", F.lit("unparsable")).otherwise(F.col("m.kind"))
    return shaped.select(
        *base, kind.alias("kind"),
        F.when(F.col("m.kind").isNotNull(), F.col("m.symbol")).alias("symbol"),
        F.when(F.col("m.kind").isNotNull(), F.col("m.items")).alias("items"),
    )


def resolve_items(parsed: DataFrame, catalog: DataFrame, kinds: tuple[str, ...] = ("trade", "unparsable")) -> DataFrame:
    """Trade items and unparsable messages as rows, with base, quote and a reason.

    reason is null for a good trade, 'unknown_symbol' when the symbol is not
    in the catalog (Binance family, HitBTC) or does not split (others),
    'bad_field' for a missing or unreadable time, price or quantity, and
    'unparsable' for a message that is not valid JSON (item null).
    """
    unparsable = F.array(F.lit(None).cast(ITEM))
    rows = parsed.where(F.col("kind").isin(*kinds)).select(
        "msg_id", "received_at", "exchange", "payload", "kind", "symbol",
        F.explode(F.when(F.col("kind") == "unparsable", unparsable).otherwise(F.col("items"))).alias("it"),
    )
    lookup = catalog.select(
        "exchange", "symbol", F.col("base").alias("cat_base"), F.col("quote").alias("cat_quote"))
    ex = F.col("exchange")
    # Split once, in a projection of its own: repeated for every alias, the rules
    # would make a method too long for the JVM to compile.
    rows = fence(rows.withColumn("split", split_by_rule(ex, F.col("symbol"))))
    joined = rows.join(lookup, ["exchange", "symbol"], "left")
    split = F.col("split")
    is_lookup = ex.isin(*LOOKUP_VENUES)
    base = F.when(is_lookup, F.col("cat_base")).otherwise(standardize(split.getField("base")))
    quote = F.when(is_lookup, F.col("cat_quote")).otherwise(standardize(split.getField("quote")))
    out = joined.select(
        "msg_id", F.col("it.item").alias("item"), "exchange", "symbol",
        F.col("it.time").alias("time"), base.alias("base"), quote.alias("quote"),
        F.col("it.price").alias("price"), F.col("it.quantity").alias("quantity"), F.col("it.side").alias("side"),
        F.col("it.trade_id").alias("trade_id"), "received_at", "payload", "kind",
    )
    reason = (
        F.when(F.col("kind") == "unparsable", F.lit("unparsable"))
        .when(F.col("base").isNull() | F.col("quote").isNull(), F.lit("unknown_symbol"))
        .when(F.col("time").isNull() | F.col("price").isNull() | F.col("quantity").isNull(), F.lit("bad_field"))
    )
    return fence(out.withColumn("reason", reason))


def decode_feed(feed: DataFrame, catalog: DataFrame, venues: tuple[str, ...] = KNOWN_VENUES, once: bool = False) -> DataFrame:
    """All decoded rows of ``venues``, good and rejected (see :func:`parse_messages` and :func:`resolve_items`)."""
    return resolve_items(parse_messages(feed, venues, once), catalog)


def normalized_trades(decoded: DataFrame, *more: str) -> DataFrame:
    """The canonical trade rows of decoded messages, with ``more`` of their columns."""
    return decoded.where(F.col("reason").isNull()).select(*TRADE_COLUMNS, *more)


def buy_sell_pressure(decoded: DataFrame) -> DataFrame:
    """Bought and sold volume per minute, market and venue, by the side of the trader who took the offer."""
    def volume(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("quantity"))), F.lit(0.0))

    side = F.col("side")
    sums = decoded.where(F.col("reason").isNull()).groupBy(minute_start(F.col("time")).alias("start"), "base", "quote", "exchange").agg(
        volume(side == "buy").alias("buy_volume"), volume(side == "sell").alias("sell_volume"),
        volume(side.isNull()).alias("unknown_volume"))
    return sums.withColumn("buy_share", F.try_divide("buy_volume", F.col("buy_volume") + F.col("sell_volume")))


def feed_rejects(decoded: DataFrame) -> DataFrame:
    """Rejected messages and items: msg_id, item, exchange, reason, payload."""
    return decoded.where(F.col("reason").isNotNull()).select("msg_id", "item", "exchange", "reason", "payload")


def recover_missed_trades(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trades that only a snapshot holds, as HitBTC and Coinbase send them after a connection was lost.

    A trade is known by its venue, symbol and number.  All messages that hold
    it meet in one aggregation: if a live one is among them there is nothing to
    recover, else the earliest snapshot counts.
    """
    items = resolve_items(parse_messages(feed, ("hitbtc", "coinbase")), catalog, ("trade", "snapshot"))
    told = F.struct("received_at", "msg_id", "item", "time", "base", "quote", "price", "quantity")
    trades = items.where("reason IS NULL AND trade_id IS NOT NULL").groupBy("exchange", "symbol", "trade_id").agg(
        F.min(told).alias("first"), F.max(F.col("kind") == "trade").alias("live"))
    return trades.where("NOT live").select("exchange", "symbol", "trade_id", "first.*").drop("received_at")


def normalize_feed_messages(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """One canonical trades table for all seven venues."""
    return normalized_trades(decode_feed(feed, catalog))


def seen_symbols(feed: DataFrame, venues: tuple[str, ...]) -> DataFrame:
    """Distinct (exchange, symbol) named by the trade messages of ``venues``."""
    parsed = parse_messages(feed, venues)
    return parsed.where((F.col("kind") == "trade") & F.col("symbol").isNotNull()).select(
        "exchange", "symbol").distinct()


def resolve_symbols(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Undelimited symbols seen in Binance-family and HitBTC trades, looked up per venue."""
    seen = seen_symbols(feed, LOOKUP_VENUES)
    known = catalog.select("exchange", "symbol", "base", "quote", F.lit(True).alias("known"))
    return seen.join(known, ["exchange", "symbol"], "left").select(
        "exchange", "symbol", F.coalesce("known", F.lit(False)).alias("known"), "base", "quote")


def split_symbols(feed: DataFrame) -> DataFrame:
    """Delimited symbols seen in Bitfinex, Coinbase and Kraken trades, split by rule."""
    seen = seen_symbols(feed, ("bitfinex", "coinbase", "kraken"))
    split = split_by_rule(F.col("exchange"), F.col("symbol"))
    return seen.select(
        "exchange", "symbol",
        standardize(split.getField("base")).alias("base"),
        standardize(split.getField("quote")).alias("quote"),
    )


def symbol_list_drift(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed symbols and symbols named by trades, with the number of trades and the last one's time.

    A listed symbol with 0 trades has gone quiet; a traded one that is not
    listed is missing from the catalog.  Trades count whether or not their
    other fields can be read.
    """
    traded = parse_messages(feed).where((F.col("kind") == "trade") & (F.col("symbol") != "") & (F.size("items") > 0))
    last = F.array_max(F.transform("items", lambda item: item["time"]))
    traded = traded.groupBy("exchange", "symbol").agg(F.sum(F.size("items")).alias("n"), F.max(last).alias("last_trade"))
    listed = catalog.select("exchange", "symbol", F.lit(True).alias("listed"))
    return traded.join(listed, ["exchange", "symbol"], "full").select(
        "exchange", "symbol", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("trades"), "last_trade")


def subscribed_trades(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades of the markets each venue asked for; Kraken symbols compare upper-cased."""
    def norm(df: DataFrame) -> DataFrame:
        ex = F.col("exchange")
        return df.withColumn("match_symbol", F.when(ex == "kraken", F.upper("symbol")).otherwise(F.col("symbol")))

    wanted = norm(watchlist).select("exchange", "match_symbol").distinct()
    return norm(trades).join(wanted, ["exchange", "match_symbol"], "left_semi").select(*TRADE_COLUMNS)


# --- DuckDB formulations: JSON paths over the payload text --------------------

def _feed_sql() -> dict[str, str]:
    from marketspread.functions import sqltext as s
    from marketspread.sources.symbols import CATALOG_CTE

    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"

    def iso_time(x):
        return f"CASE WHEN regexp_full_match({x}, '{iso}') THEN timezone('UTC', TRY_CAST({x} AS TIMESTAMPTZ)) END"

    def millis(x):
        t = s.trim_ws(x)
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]{{1,18}}') THEN make_timestamp(TRY_CAST({t} AS BIGINT) * 1000) END"

    def seconds(x):
        t = s.trim_ws(x)
        return (f"CASE WHEN regexp_full_match({t}, '{s.DECIMAL}') "
                f"THEN make_timestamp(TRY_CAST(TRY_CAST({t} AS DECIMAL(24,6)) * 1000000 AS BIGINT)) END")

    def side(x, buy, sell):
        return f"CASE {x} WHEN '{buy}' THEN 'buy' WHEN '{sell}' THEN 'sell' END"

    def trade_id(x):
        return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

    def decode(match="match", updates="updateTrades"):
        return f"""{CATALOG_CTE},
msgs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM feed_messages
                 WHERE exchange IN ('binance', 'binance_jersey', 'binance_us', 'bitfinex', 'coinbase', 'hitbtc', 'kraken'))
  WHERE rn = 1),
m AS (
  SELECT msg_id, exchange, payload, received_at,
         payload IS NULL OR {s.trim_ws('payload')} = '' AS empty,
         coalesce(json_valid(payload), false) AS valid
  FROM msgs),
j AS (SELECT *, CASE WHEN valid THEN json_type(payload) END AS jtype FROM m WHERE NOT empty),
items AS (
  SELECT msg_id, exchange, received_at, payload, 1 AS item, payload->'$.data'->>'s' AS symbol,
         {millis("payload->'$.data'->>'T'")} AS time,
         {s.double_any_case("payload->'$.data'->>'p'")} AS price,
         {s.double_any_case("payload->'$.data'->>'q'")} AS quantity,
         {side("payload->'$.data'->>'m'", "false", "true")} AS side, NULL::BIGINT AS trade_id
  FROM j WHERE exchange IN ('binance', 'binance_jersey', 'binance_us') AND jtype = 'OBJECT'
    AND json_type(payload, '$.data') = 'OBJECT'
  UNION ALL
  SELECT msg_id, exchange, received_at, payload, 1, substr(payload->>'$.symbol', 2),
         {millis("payload->>'$.mts'")}, {s.double_any_case("payload->>'$.price'")},
         abs({s.double_any_case("payload->>'$.amount'")}),
         CASE sign({s.double_any_case("payload->>'$.amount'")}) WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' END, NULL
  FROM j WHERE exchange = 'bitfinex' AND jtype = 'OBJECT' AND list_contains(json_keys(payload), 'mts')
  UNION ALL
  SELECT msg_id, exchange, received_at, payload, 1, payload->>'$.product_id',
         {iso_time("payload->>'$.time'")}, {s.double_any_case("payload->>'$.price'")},
         {s.double_any_case("payload->>'$.size'")}, {side("payload->>'$.side'", "sell", "buy")},
         {trade_id("payload->>'$.trade_id'")}
  FROM j WHERE exchange = 'coinbase' AND jtype = 'OBJECT' AND payload->>'$.type' = '{match}'
  UNION ALL
  SELECT msg_id, exchange, received_at, payload, i + 1, symbol,
         {iso_time("e->>'$.timestamp'")}, {s.double_any_case("e->>'$.price'")},
         {s.double_any_case("e->>'$.quantity'")}, {side("e->>'$.side'", "buy", "sell")}, {trade_id("e->>'$.id'")}
  FROM (SELECT *, json_extract(data, '$[' || i || ']') AS e FROM (
          SELECT msg_id, exchange, received_at, payload, payload->>'$[1]' AS symbol, payload->'$[2].data' AS data,
                 unnest(range(coalesce(json_array_length(payload->'$[2].data'), 0)::BIGINT)) AS i
          FROM j WHERE exchange = 'hitbtc' AND jtype = 'ARRAY' AND payload->>'$[0]' = '{updates}'))
  UNION ALL
  SELECT msg_id, exchange, received_at, payload, i + 1, symbol,
         {seconds("t->>'$[2]'")}, {s.double_any_case("t->>'$[0]'")}, {s.double_any_case("t->>'$[1]'")},
         {side("t->>'$[3]'", "b", "s")}, NULL
  FROM (SELECT *, json_extract(trades, '$[' || i || ']') AS t FROM (
          SELECT msg_id, exchange, received_at, payload, payload->>'$[#-1]' AS symbol, payload->'$[1]' AS trades,
                 unnest(range(coalesce(json_array_length(payload->'$[1]'), 0)::BIGINT)) AS i
          FROM j WHERE exchange = 'kraken' AND jtype = 'ARRAY' AND json_array_length(payload) >= 2
            AND payload->>'$[#-2]' = 'trade'))),
resolved AS (
  SELECT i.msg_id, i.item, i.exchange, i.symbol, i.time,
         CASE WHEN i.exchange IN ('binance', 'binance_jersey', 'binance_us', 'hitbtc') THEN c.base
              ELSE {s.standardize(s.rule_split('i.exchange', 'i.symbol', 1))} END AS base,
         CASE WHEN i.exchange IN ('binance', 'binance_jersey', 'binance_us', 'hitbtc') THEN c.quote
              ELSE {s.standardize(s.rule_split('i.exchange', 'i.symbol', 2))} END AS quote,
         i.price, i.quantity, i.side, i.trade_id, i.received_at
  FROM items i LEFT JOIN catalog c ON c.exchange = i.exchange AND c.symbol = i.symbol),
decoded AS (
  SELECT *, CASE WHEN base IS NULL OR quote IS NULL THEN 'unknown_symbol'
                 WHEN time IS NULL OR price IS NULL OR quantity IS NULL THEN 'bad_field' END AS reason
  FROM resolved),
trades AS (SELECT msg_id, item, exchange, symbol, time, base, quote, price, quantity FROM decoded WHERE reason IS NULL)"""

    decoded = decode()

    def venues(*names):
        listed = ", ".join(f"'{n}'" for n in names)
        return f"WITH {decoded}\nSELECT * FROM trades WHERE exchange IN ({listed})"

    return {
        "NORMALIZE_FEED_MESSAGES_SQL": f"WITH {decoded}\nSELECT * FROM trades",
        "DECODE_BINANCE_SQL": venues("binance", "binance_jersey", "binance_us"),
        "DECODE_BITFINEX_SQL": venues("bitfinex"),
        "DECODE_COINBASE_SQL": venues("coinbase"),
        "DECODE_HITBTC_SQL": venues("hitbtc"),
        "DECODE_KRAKEN_SQL": venues("kraken"),
        "FEED_REJECTS_SQL": f"""WITH {decoded}
SELECT msg_id, item, exchange, reason FROM decoded WHERE reason IS NOT NULL
UNION ALL
SELECT msg_id, NULL::INT, exchange, 'unparsable' FROM m WHERE NOT empty AND NOT valid""",
        "RECOVER_MISSED_TRADES_SQL": f"""WITH live AS (WITH {decoded} SELECT exchange, symbol, trade_id FROM decoded WHERE reason IS NULL),
old AS (WITH {decode("last_match", "snapshotTrades")}
        SELECT *, row_number() OVER (PARTITION BY exchange, symbol, trade_id ORDER BY received_at, msg_id, item) AS place
        FROM decoded WHERE reason IS NULL AND trade_id IS NOT NULL AND exchange IN ('hitbtc', 'coinbase'))
SELECT exchange, symbol, trade_id, msg_id, item, time, base, quote, price, quantity
FROM old ANTI JOIN live USING (exchange, symbol, trade_id) WHERE place = 1""",
        "RESOLVE_SYMBOLS_SQL": f"""WITH {decoded},
seen AS (SELECT DISTINCT exchange, symbol FROM items
         WHERE exchange IN ('binance', 'binance_jersey', 'binance_us', 'hitbtc') AND symbol IS NOT NULL)
SELECT s.exchange, s.symbol, c.symbol IS NOT NULL AS known, c.base, c.quote
FROM seen s LEFT JOIN catalog c ON c.exchange = s.exchange AND c.symbol = s.symbol""",
        "SPLIT_SYMBOLS_SQL": f"""WITH {decoded},
seen AS (SELECT DISTINCT exchange, symbol FROM items
         WHERE exchange IN ('bitfinex', 'coinbase', 'kraken') AND symbol IS NOT NULL)
SELECT exchange, symbol, {s.standardize(s.rule_split('exchange', 'symbol', 1))} AS base,
       {s.standardize(s.rule_split('exchange', 'symbol', 2))} AS quote
FROM seen""",
        "BUY_SELL_PRESSURE_SQL": f"""WITH {decoded},
sums AS (
  SELECT make_timestamp(epoch_us(time) - (epoch_us(time) % 60000000)) AS start, base, quote, exchange,
         coalesce(sum(quantity) FILTER (side = 'buy'), 0) AS buy_volume,
         coalesce(sum(quantity) FILTER (side = 'sell'), 0) AS sell_volume,
         coalesce(sum(quantity) FILTER (side IS NULL), 0) AS unknown_volume
  FROM decoded WHERE reason IS NULL GROUP BY ALL)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0 THEN buy_volume / (buy_volume + sell_volume) END AS buy_share FROM sums""",
        "SYMBOL_LIST_DRIFT_SQL": f"""WITH {decoded},
traded AS (SELECT exchange, symbol, count(*) AS trades, max(time) AS last_trade FROM items WHERE symbol <> '' GROUP BY ALL)
SELECT exchange, symbol, c.base IS NOT NULL AS listed, coalesce(trades, 0) AS trades, last_trade
FROM traded FULL JOIN catalog c USING (exchange, symbol)""",
        "SUBSCRIBED_TRADES_SQL": f"""WITH {decoded}
SELECT t.* FROM trades t
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.exchange = t.exchange AND
              CASE WHEN t.exchange = 'kraken' THEN upper(w.symbol) = upper(t.symbol) ELSE w.symbol = t.symbol END)""",
        "FEED_GAPS_SQL": f"""WITH {decoded},
d AS (SELECT DISTINCT exchange, time FROM trades),
g AS (SELECT exchange, lag(time) OVER (PARTITION BY exchange ORDER BY time) AS gap_start, time AS gap_end FROM d)
SELECT exchange, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000""",
    }


_SQL = _feed_sql()
NORMALIZE_FEED_MESSAGES_SQL = _SQL["NORMALIZE_FEED_MESSAGES_SQL"]
DECODE_BINANCE_SQL = _SQL["DECODE_BINANCE_SQL"]
DECODE_BITFINEX_SQL = _SQL["DECODE_BITFINEX_SQL"]
DECODE_COINBASE_SQL = _SQL["DECODE_COINBASE_SQL"]
DECODE_HITBTC_SQL = _SQL["DECODE_HITBTC_SQL"]
DECODE_KRAKEN_SQL = _SQL["DECODE_KRAKEN_SQL"]
FEED_REJECTS_SQL = _SQL["FEED_REJECTS_SQL"]
RECOVER_MISSED_TRADES_SQL = _SQL["RECOVER_MISSED_TRADES_SQL"]
RESOLVE_SYMBOLS_SQL = _SQL["RESOLVE_SYMBOLS_SQL"]
SPLIT_SYMBOLS_SQL = _SQL["SPLIT_SYMBOLS_SQL"]
BUY_SELL_PRESSURE_SQL = _SQL["BUY_SELL_PRESSURE_SQL"]
SYMBOL_LIST_DRIFT_SQL = _SQL["SYMBOL_LIST_DRIFT_SQL"]
SUBSCRIBED_TRADES_SQL = _SQL["SUBSCRIBED_TRADES_SQL"]
FEED_GAPS_SQL = _SQL["FEED_GAPS_SQL"]
