"""Questions about the symbol catalog: aliases, markets, pairs and list defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspread.functions.tickers import (
    RULE_VENUES,
    canonical,
    split_by_rule,
    standardize,
    venue_alias,
)
from marketspread.operators.pairs import pair_labels
from marketspread.sources.symbols import aligned_lines, line_counts, symbol_lines


def standardize_tickers(catalog: DataFrame) -> DataFrame:
    """Global aliases only, applied to the listed base and quote."""
    return catalog.select(
        "exchange", "symbol",
        standardize(F.col("listed_base")).alias("base"),
        standardize(F.col("listed_quote")).alias("quote"),
    )


def apply_venue_aliases(catalog: DataFrame) -> DataFrame:
    """Venue aliases only (HitBTC's USD is USDT), applied to the listed base and quote."""
    ex = F.col("exchange")
    return catalog.select(
        "exchange", "symbol",
        venue_alias(ex, F.col("listed_base")).alias("base"),
        venue_alias(ex, F.col("listed_quote")).alias("quote"),
    )


def list_markets(symbol_files: DataFrame) -> DataFrame:
    """Each venue's markets as canonical ``BASE/QUOTE``, sorted, repeats kept.

    Dictionary venues zip ``.base`` with ``.quote`` (``.pair`` unused), up to
    the shorter list; other venues split their ``.pair`` lines by rule.
    position numbers a venue's rows from 1 in binary order of pair.
    """
    lines = symbol_lines(symbol_files)
    aligned = aligned_lines(lines).join(F.broadcast(line_counts(lines)), "exchange")
    is_dict = F.coalesce(F.col("has_base") & F.col("has_quote"), F.lit(False))
    split = split_by_rule(F.col("exchange"), F.col("pair"))
    base = F.when(is_dict, F.col("base")).otherwise(split.getField("base"))
    quote = F.when(is_dict, F.col("quote")).otherwise(split.getField("quote"))
    markets = (
        aligned.select("exchange", base.alias("b"), quote.alias("q"))
        .where(F.col("b").isNotNull() & F.col("q").isNotNull())
        .select(
            "exchange",
            F.concat(canonical(F.col("exchange"), F.col("b")), F.lit("/"),
                     canonical(F.col("exchange"), F.col("q"))).alias("pair"),
        )
    )
    w = Window.partitionBy("exchange").orderBy("pair")
    return markets.select("exchange", F.row_number().over(w).cast("int").alias("position"), "pair")


def shared_markets(catalog: DataFrame) -> DataFrame:
    """Canonical markets listed by two or more distinct venues, with the sorted venue list."""
    return (
        catalog.groupBy("base", "quote")
        .agg(F.array_sort(F.collect_set("exchange")).alias("venues"))
        .withColumn("n_venues", F.size("venues").cast("int"))
        .where(F.col("n_venues") >= 2)
    )


def spread_series_inventory(shared: DataFrame) -> DataFrame:
    """Every venue pair 'x y' (x < y) of every shared market."""
    return shared.select("base", "quote", F.explode(pair_labels(F.col("venues"))).alias("exchanges"))


def inverse_markets(catalog: DataFrame) -> DataFrame:
    """Markets A/B listed in both directions (A < B), with the venues of each direction."""
    venues = catalog.groupBy("base", "quote").agg(F.array_sort(F.collect_set("exchange")).alias("venues"))
    direct = venues.where(F.col("base") < F.col("quote")).alias("d")
    inverse = venues.alias("i")
    return direct.join(
        inverse,
        (F.col("d.base") == F.col("i.quote")) & (F.col("d.quote") == F.col("i.base")),
    ).select(
        F.col("d.base").alias("base"),
        F.col("d.quote").alias("quote"),
        F.col("d.venues").alias("direct_venues"),
        F.col("i.venues").alias("inverse_venues"),
    )


def catalog_audit(symbol_files: DataFrame) -> DataFrame:
    """Defects of the dictionary venues' lists.

    kind 'length_mismatch': the three lists differ in line count (lines holds
    the pair, base and quote counts).  'duplicate_symbol': a symbol on two or
    more ``.pair`` lines.  'not_base_plus_quote': a line, up to the shortest
    list, whose symbol is not its base followed by its quote.
    """
    lines = symbol_lines(symbol_files)
    counts = line_counts(lines).where(F.col("has_pair") & F.col("has_base") & F.col("has_quote"))
    mismatch = counts.where(
        (F.col("n_pair") != F.col("n_base")) | (F.col("n_pair") != F.col("n_quote"))
    ).select(
        "exchange",
        F.lit("length_mismatch").alias("kind"),
        F.lit(None).cast("string").alias("symbol"),
        F.array(F.col("n_pair").cast("int"), F.col("n_base").cast("int"), F.col("n_quote").cast("int")).alias("lines"),
    )
    dict_venues = F.broadcast(counts.select("exchange", F.least("n_pair", "n_base", "n_quote").alias("shortest")))
    pair_lines = lines.where(F.col("kind") == "pair").join(dict_venues, "exchange")
    duplicates = (
        pair_lines.groupBy("exchange", F.col("text").alias("symbol"))
        .agg(F.array_sort(F.collect_list(F.col("n").cast("int"))).alias("lines"))
        .where(F.size("lines") >= 2)
        .select("exchange", F.lit("duplicate_symbol").alias("kind"), "symbol", "lines")
    )
    aligned = aligned_lines(lines).join(dict_venues, "exchange").where(F.col("n") <= F.col("shortest"))
    not_concat = (
        aligned.where(F.col("pair") != F.concat(F.col("base"), F.col("quote")))
        .groupBy("exchange", F.col("pair").alias("symbol"))
        .agg(F.array_sort(F.collect_list(F.col("n").cast("int"))).alias("lines"))
        .select("exchange", F.lit("not_base_plus_quote").alias("kind"), "symbol", "lines")
    )
    return mismatch.unionByName(duplicates).unionByName(not_concat)


def resolve_watchlist(watchlist: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested subscriptions resolved to canonical markets.

    Kraken symbols are upper-cased first.  Symbols the catalog lacks are
    split by rule on the rule venues, and stay null elsewhere.
    """
    ex = F.col("exchange")
    symbol = F.when(ex == "kraken", F.upper("symbol")).otherwise(F.col("symbol"))
    entries = watchlist.select("exchange", symbol.alias("symbol")).groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("entries")
    )
    known = catalog.select("exchange", "symbol", F.lit(True).alias("known"),
                           F.col("base").alias("cat_base"), F.col("quote").alias("cat_quote"))
    joined = entries.join(known, ["exchange", "symbol"], "left")
    split = split_by_rule(ex, F.col("symbol"))
    is_rule = ex.isin(*RULE_VENUES)
    return joined.select(
        "exchange", "symbol", "entries",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.when(F.col("known"), F.col("cat_base"))
        .when(is_rule, standardize(split.getField("base"))).alias("base"),
        F.when(F.col("known"), F.col("cat_quote"))
        .when(is_rule, standardize(split.getField("quote"))).alias("quote"),
    )
