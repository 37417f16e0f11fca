"""Conversations rebuilt from an event log and rendered as training texts with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# Every control string of this and of other common templates holds one of the escaped
# characters.  "&" comes first, so that unescaping in the reverse order restores any text.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, copy, role, text) of a log of events.

    `events` has conv_id, turn, copy (tells apart messages of one turn), seq,
    kind, role and text.  Of each message, in order of seq: `message` and
    `edit` set the text, `delta` adds to it, `regenerate` clears it, `delete`
    removes the message until a later event sets it again.  The last role that
    is not null holds.  A null text is empty; null ids and turns are values of
    their own; events of one seq apply in order of kind, role and text, and
    exact repeats of an event count once.
    """
    text = F.coalesce("text", F.lit(""))
    event = F.struct("seq", "kind", "role", text.alias("text"))
    folded = events.groupBy("conv_id", "turn", "copy").agg(F.array_sort(F.collect_set(event)).alias("events"))

    def apply(text: Column, e: Column) -> Column:
        return (
            F.when(e["kind"] == "delta", F.concat(F.coalesce(text, F.lit("")), e["text"]))
            .when(e["kind"] == "regenerate", F.lit(""))
            .when(e["kind"] == "delete", F.lit(None).cast("string"))
            .otherwise(e["text"])
        )

    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    final = F.aggregate("events", F.lit("").cast("string"), apply)
    return folded.select("conv_id", "turn", "copy", F.try_element_at(roles, F.lit(-1)).alias("role"), final.alias("text")).where("text is not null")


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_mask): one text per conversation.

    A turn is written as `<|turn|>role<|text|>text<|end|>`, with control
    characters in roles and texts escaped.  `loss_mask` lists the places
    (start, end; code points, end exclusive) of the texts of role
    `learn_from`.  Turns are in order of turn, then copy; a null turn comes
    first and a null role is empty.
    """
    head = F.concat(F.lit(OPEN), escape(F.coalesce("role", F.lit(""))), F.lit(BODY))
    body = escape(F.col("text"))
    turn = F.struct("turn", "copy", (F.col("role") == learn_from).alias("learn"), head.alias("head"), body.alias("body"))
    whole = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def place(so_far: Column, t: Column) -> Column:
        start = so_far["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + len(CLOSE)).alias("at"), F.when(t["learn"], F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans")
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("turns", begin, place, lambda x: x["spans"]).alias("loss_mask"),
    )


def parse(formatted: DataFrame) -> DataFrame:
    """Add `turns` (role, text) and `loss_text` (the unescaped text under the loss mask) to rendered conversations."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substring(b, len(OPEN) + 1, F.length(b)), r"<\|text\|>"))
    turns = F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
    masked = F.transform("loss_mask", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(masked, "")})


def turn_digests(parsed: DataFrame) -> DataFrame:
    """Sizes and digests of parsed conversations, for comparing runs."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
