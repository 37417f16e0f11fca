"""Passages that repeat across documents, found by winnowing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspread.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
SPACE = "\x20\t\n\x0b\f\r"
# What tells rows apart: two hashes, so that texts need not be stored under a number.
ROW = ["row", "check"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, not again for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    # Splitting at a plain space is much faster than at a pattern.
    for char in SPACE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _sliding(values: Column, width: int, combine: Callable[..., Column]) -> Column:
    """`combine` of every `width` neighbours, by way of short pieces that neighbours have in common."""
    piece = max(1, round(width**0.5))
    near = lambda array, k, places: combine(*[F.get(array, k + i if i else k) for i in places])
    over = lambda array, width, body: F.transform(F.sequence(F.lit(0), F.size(array) - width), body)
    pieces = over(values, piece, lambda k: near(values, k, range(piece)))
    places = [*range(0, width - piece, piece), width - piece]
    return _let(pieces, lambda p: over(p, width - piece + 1, lambda k: near(p, k, places)))


def _fingerprints(text: Column, min_words: int) -> Column:
    """Winnowing: for each run of `min_words` words, the least hash of the short runs in it.

    Neighbouring runs mostly share their minimum.  They make one fingerprint:
    the minimum, the `first` and `last` of them, a hash of all their words, and
    whether the minimum stands there more than `once`.
    """
    gram = (min_words + 2) // 3
    wide = min_words - gram + 1

    def of_minima(words: Column, grams: Column, least: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(least) - 1), lambda k: (k == 0) | (F.get(least, k) != F.get(least, k - 1)))

        def fingerprint(first: Column, last: Column) -> Column:
            minimum = F.get(least, first)
            inside = F.filter(F.slice(grams, first + 1, last - first + wide), lambda gram: gram == minimum)
            return F.struct(
                minimum.alias("minimum"),
                first.alias("first"),
                last.alias("last"),
                F.xxhash64(F.slice(words, first + 1, last - first + min_words)).alias("content"),
                (F.size(inside) == 1).alias("once"),
            )

        return _let(starts, lambda s: F.transform(s, lambda first, k: fingerprint(first, F.coalesce(F.get(s, k + 1), F.size(least)) - 1)))

    def of_words(words: Column) -> Column:
        grams = _sliding(words, gram, F.xxhash64)
        minima = lambda g: _sliding(g, wide, lambda *near: F.least(*near) if len(near) > 1 else near[0])
        return _let(grams, lambda g: _let(minima(g), lambda least: of_minima(words, g, least)))

    return _let(_hashes(text), lambda words: F.when(F.size(words) >= min_words, of_words(words)))


def _runs(text: Column, edges: Column, min_words: int) -> Column:
    """Every run of `min_words` words that these fingerprints stand for."""

    def of_words(words: Column) -> Column:
        run = lambda edge, k: F.struct(edge["minimum"].alias("minimum"), k.alias("at"), F.xxhash64(F.slice(words, k + 1, min_words)).alias("content"))
        return F.flatten(F.transform(edges, lambda edge: F.transform(F.sequence(edge["first"], edge["last"]), lambda k: run(edge, k))))

    return _let(_hashes(text), of_words)


def _cut(text: Column, starts: Column, min_words: int) -> Column:
    """The text, each line with a line feed before it, without the `min_words` words from each of the sorted starts.

    Lines left without words go; what is left of a line remains a line.
    """
    tail = F.substring(text, F.length(F.rtrim(text, F.lit(SPACE))) + 1, F.length(text))
    # Each word with the white space before it.
    parts = F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(rf"[\x20\x09-\x0D]*+{WORD}"), F.lit(0))

    def passages(s: Column) -> Column:
        """First word of each passage, and the word after it."""
        begins = F.filter(s, lambda x, k: F.coalesce(x > F.get(s, k - 1) + min_words, F.lit(True)))
        ends = F.filter(s, lambda x, k: F.coalesce(F.get(s, k + 1) > x + min_words, F.lit(True)))
        return F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("a"), (b + min_words).alias("b")))

    def join(p: Column, first: Column, end: Column) -> Column:
        return F.array_join(F.slice(p, first + 1, F.greatest(end - first, F.lit(0))), "")

    def build(p: Column, gone: Column) -> Column:
        def rest(passage: Column, k: Column) -> Column:
            a, b = passage["a"], passage["b"]
            until = F.coalesce(F.get(gone, k + 1)["a"], F.size(p))
            following = F.get(p, b)
            head = (
                F.when(following.contains("\n"), F.regexp_replace(following, r"\A[^\n]*\n", "\n"))
                .when(join(p, a, b).contains("\n"), F.concat(F.lit("\n"), F.ltrim(following, F.lit(SPACE))))
                .otherwise(following)
            )
            last = F.when(until == F.size(p), F.when(b < F.size(p), tail).otherwise(F.regexp_replace(tail, r"\A[^\n]+", ""))).otherwise("")
            blank = F.regexp_extract(F.get(p, a), r"(?s)\A(.*)\n", 1)
            return F.concat(blank, F.coalesce(head, F.lit("")), join(p, b + 1, until), last)

        return F.concat(join(p, F.lit(0), gone[0]["a"]), F.array_join(F.transform(gone, rest), ""))

    return _let(parts, lambda p: _let(_let(starts, passages), lambda gone: build(p, gone)))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """Delete runs of words, of `min_words` words or more, that occurred earlier.

    Words are compared without regard to the white space between them, so a
    passage may begin and end within a line and be wrapped differently.
    Winnowing selects fingerprints such that equal runs have equal ones.  Each
    stands for the words around it, as far as runs with this fingerprint reach
    to both sides.  Where all of these words were there before, all go.  Where
    the words around a known fingerprint differ, a passage begins or ends, and
    its runs are compared one by one.

    Returns one row per input row: the id, the remaining text, `n_lines`,
    `n_removed` (lines) and `n_removed_words`.  Earlier means a smaller id,
    then an earlier word; null ids come last.  Of rows equal in id and text one
    counts as the first.  Lines left without words go with them.  A null text
    stays null, with no lines.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text")).withColumn("check", F.crc32(F.coalesce("text", F.lit(""))))
    doc = F.struct(F.col("id").isNull().alias("unnamed"), "id", *ROW).alias("doc")

    prints = rows.select(doc, F.explode(_fingerprints(F.col("text"), min_words)).alias("p"))
    prints = stage(prints.select("doc", "p.*"), "fingerprints")
    known = prints.groupBy("minimum").agg(F.count("*").alias("n"), F.every("once").alias("once")).where("n > 1 or not once")
    shared = stage(prints.join(known.select("minimum"), "minimum"), "shared")

    place = F.struct("doc", "first", "last")
    alike = stage(shared.groupBy("minimum", "content").agg(F.min(place).alias("earliest"), F.count("*").alias("n"), F.every("once").alias("once")), "alike")
    copies = shared.join(alike.where("n > 1").select("minimum", "content", "earliest"), ["minimum", "content"]).where(place != F.col("earliest"))

    # Each different surrounding of a fingerprint once, in its earliest document.
    differing = alike.groupBy("minimum").agg(F.count("*").alias("n"), F.every("once").alias("once")).where("n > 1 or not once")
    edges = alike.join(differing.select("minimum"), "minimum").select("minimum", "earliest.*")
    edges = edges.groupBy(*[F.col(f"doc.{c}").alias(c) for c in ROW]).agg(F.collect_list(F.struct("minimum", "first", "last")).alias("edges"))
    # The texts are shuffled once: this join and the last one read the same exchange.
    runs = rows.join(edges.hint("merge"), ROW).select(doc, F.explode(_runs(F.col("text"), F.col("edges"), min_words)).alias("run"))
    runs = runs.select("run.minimum", "run.content", F.struct("doc", "run.at").alias("place"))
    firsts = runs.groupBy("minimum", "content").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(firsts, ["minimum", "content"]).where("place <> earliest")

    gone = copies.select("doc", "first", "last").unionAll(later.select("place.doc", "place.at", "place.at"))
    gone = gone.groupBy("doc.row", "doc.check").agg(F.collect_set(F.sequence("first", "last")).alias("gone"))

    copy = F.row_number().over(Window.partitionBy(*ROW).orderBy(*ROW))
    found = rows.join(gone.hint("merge"), ROW, "left").withColumn("copy", copy)
    n_words = F.regexp_count("text", F.lit(WORD))
    repeated = (F.col("copy") > 1) & (n_words >= min_words)
    starts = F.when(repeated, F.sequence(F.lit(0), n_words - min_words)).otherwise(F.array_sort(F.array_distinct(F.flatten("gone"))))
    found = found.withColumn("gone", starts)
    found = found.withColumn("cut", F.when(F.col("gone").isNotNull(), _cut(F.col("text"), F.col("gone"), min_words)))
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.substring("cut", 2, 2**31 - 1))
    breaks = lambda c: F.octet_length(c) - F.octet_length(F.replace(c, F.lit("\n"), F.lit("")))
    lost = F.when(F.col("cut").isNotNull(), n_words - F.regexp_count("cut", F.lit(WORD)))
    return found.select(
        F.col("id").alias(id_column),
        left.alias(text_column),
        F.coalesce(breaks("text") + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(breaks("text") + 1 - breaks("cut"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_removed_words"),
    )
