"""Mix sources to target weights with weighted sampling by exponential keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketspread.llm.staging import own_prefix

WORD = r"[^\x20\x09-\x0D]+"
# Documents whose running totals one task computes.
SLICE_ROWS = 5_000


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_quality() -> Column:
    """1 for texts that look like prose, 0.5 for others: 20 words or more, of 3 to 12 characters on average."""
    # Nothing is divided by the size, which is 0 for texts without words: Spark may work out both sides of `&`.
    prose = (F.col("size") >= 20) & F.length("text").between(4 * F.col("size"), 13 * F.col("size"))
    return F.when(prose, 1.0).otherwise(0.5)


def cyclic_weight(weights: list[float]) -> Column:
    """Weights dealt to sources in order of their names, over and over."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")).cast("double")


def source_targets(sizes: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """Add `target` to (source, source_size): `share` of all sizes, dealt by weight.

    No target is above `most` times its source's size; what is cut off is
    dealt again by weight, until none is above.  That is one common level:
    sources in order of size / weight are full up to some place, and those
    after it share the rest.  `weight` may use `position`, the source's place
    by code point from 1, null last.
    """
    everything = Window.partitionBy()
    dealt = sizes.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    dealt = dealt.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "position")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    dealt = dealt.withColumn("level", rest / open_weight)
    # The level of the first source that is not filled holds for all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "position", "level")))
    dealt = dealt.withColumn("open", level.over(everything))
    target = F.when(F.col("open").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("open.level") * F.col("weight")))
    return dealt.select(*sizes.columns, target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    most: float = 2.0,
    quality: Column | None = None,
    id_column: str = "doc_id",
    seed: int = 0,
    least_quality: float = 0.5,
) -> DataFrame:
    """Decide how often each document goes into a mix of `share` times all words.

    Sizes are words.  A source's target comes from `source_targets`.  The
    source gives as many complete epochs as fit; the rest is sampled by
    exponential keys -ln(u) / quality in ascending order, u being a hash of
    the document, so that better documents come earlier.  Running totals of
    sizes in this order are compared with the rest; the last document is taken
    if the more part of it fits, so a source misses its target by at most half
    a document.  A source is cut into slices of about `SLICE_ROWS` keys, with
    a total for each, so that no task sorts a whole source.  The slices are even
    for qualities from `least_quality` to 1; others change no result.

    `weight` is as in `source_targets`; `quality` may use the columns of
    `docs` and `size`.  Only small columns take part in the sums, and texts
    move once, if the caller needs them.

    Returns all columns and rows, with `size`, `source_size`, `target` and
    `copies` added (columns of these names are replaced).  A null text has
    size 0, a null source is a source of its own, and a null or non-positive
    quality counts as 1.  Rows equal in id and text are interchangeable.
    Reruns agree for the same rows and seed.
    """
    own = own_prefix(docs)
    rows = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count("text"))
    rows = rows.withColumn(f"{own}mark", F.xxhash64(F.lit(seed), F.col(id_column), "text"))
    u = (F.pmod(f"{own}mark", F.lit(1 << 40)) + 0.5) / (1 << 40)
    good = F.lit(1.0) if quality is None else F.when(quality > 0, quality).otherwise(1.0)
    rows = rows.withColumn(f"{own}key", -F.log(u) / good).withColumn(f"{own}source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    # exp(-key * quality) falls evenly from 1 to 0 over the keys of one quality.  With the least quality no
    # slice of this range is overfull at the end, and at the start it holds at most 1 / least_quality times as many.
    slices = docs.count() // SLICE_ROWS + 1
    rows = rows.withColumn(f"{own}slice", F.floor((1 - F.exp(-F.col(f"{own}key") * least_quality)) * slices))

    totals = rows.groupBy(f"{own}source", "source", f"{own}slice").agg(F.sum("size").alias("slice_size"))
    sources = totals.groupBy(f"{own}source", "source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sources, weight, share, most)
    earlier = Window.partitionBy(f"{own}source").orderBy(f"{own}slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn(f"{own}start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.select(f"{own}source", f"{own}slice", f"{own}start").join(targets.drop("source"), f"{own}source")

    in_order = Window.partitionBy(f"{own}source", f"{own}slice").orderBy(f"{own}key", id_column, f"{own}mark")
    end = F.col(f"{own}start") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    mixed = rows.join(starts, [f"{own}source", f"{own}slice"]).withColumn(f"{own}end", end)
    once_more = (rest > 0) & (F.col(f"{own}end") - F.col("size") / 2 <= rest)
    mixed = mixed.withColumn("copies", (epochs + once_more.cast("int")).cast("int"))
    return mixed.drop(f"{own}source", f"{own}slice", f"{own}start", f"{own}key", f"{own}mark", f"{own}end")


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as `copies` says."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("size", "source_size", "target", "copies")
