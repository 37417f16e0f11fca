"""Token files, source mixing and chat formatting: round trips and bounds."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketspread.llm import chat_format, mixing, queries
from marketspread.llm.staging import staged_path
from marketspread.llm.token_files import read_token_files, write_token_files
from tests.llm.conftest import sentence


def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_round_trip(spark, documents):
    odd = ["", None, " ", "a  b", " \n a\n b ", "don't  's \x1c\x1c x\0 \0y", "<|endoftext|> é𝄞　 z", "\r\n\t q", sentence(0, 30_000), "same", "same"]
    rows = [(7 * k % 11, t) for k, t in enumerate(odd)] + [(None, "first"), (3, "again")] + [(100 + k, sentence(k, 50)) for k in range(400)]
    path = staged_path(spark, "tokens")
    write_token_files(documents(rows).repartition(5), path, tokenizer_json())
    tokenizer = Tokenizer.from_str(tokenizer_json())
    tokenizer.encode_special_tokens = True
    start = 0
    read = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    for (doc, text), got in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), read, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got.doc_id, got.start, got.n_tokens) == (doc, start, len(want))
        assert np.frombuffer(got.ids, "<u4").tolist() == want
        start += len(want)
    some = read_token_files(spark, path, [3, 250]).collect()
    assert {r.doc_id for r in some} == {3, 250} and {tuple(r) for r in some} <= {tuple(r) for r in read}


def test_empty_token_files(spark, documents):
    path = staged_path(spark, "tokens")
    write_token_files(documents([]), path, tokenizer_json())
    assert read_token_files(spark, path).count() == 0


def brute_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in target]
        level = left / sum(weight[s] for s in rest) if rest else 0
        full = [s for s in rest if level * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in rest}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]


def test_mix_meets_its_targets(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    rng = random.Random(0)
    rows = [(k, sentence(k, rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", "é", None, ""])) for k in range(900)]
    rows += [(5000, None, "a"), (5001, "one two", "tiny"), (1, sentence(1, 5), "a"), (5002, "", "blank")]
    weight = mixing.cyclic_weight([3, 1, 2])
    docs = documents(rows).withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs, weight, 1.5, 2.0, F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.3))
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken, longest = {}, {}, {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        longest[r.source] = max(r.size, longest.get(r.source, 0))
    want = brute_targets(sizes, [3, 1, 2], 1.5, 2.0)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in sizes)
    again = {(r.doc_id, r.text, r.copies) for r in mixing.mix_sources(docs.repartition(7), weight, 1.5, 2.0, F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.3)).collect()}
    assert again == {(r.doc_id, r.text, r.copies) for r in got}
    assert mixing.repeat_copies(mixed).count() == sum(r.copies for r in got)
    assert mixing.mix_sources(documents([]), weight).count() == 0


def test_better_documents_come_earlier(documents):
    docs = documents([(k, "one two three") for k in range(4000)])
    mixed = mixing.mix_sources(docs, F.lit(1.0), 0.5, 2.0, F.when(F.col("doc_id") < 2000, 1.0).otherwise(0.25))
    share = {r.good: r.n for r in mixed.groupBy((F.col("doc_id") < 2000).alias("good")).agg(F.avg("copies").alias("n")).collect()}
    assert share[True] > 0.7 and share[False] < 0.3


def test_chat_round_trip(spark):
    # Made-up chat turns with control strings of several templates.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>", "&lt;&amp;&#91;", "", None, "é𝄞\n", "plain"]
    rows = [(c, t, r, texts[(c + t) % len(texts)]) for c in range(7) for t, r in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(9, None, None, "x"), (None, 0, "assistant", "y"), (10, 0, "<|text|>", "z")]
    events = [(c, t, 0, 0, "message", r, x) for c, t, r, x in rows]
    schema = "conv_id long, turn long, copy int, seq int, kind string, role string, text string"
    parsed = chat_format.parse(chat_format.render(chat_format.fold_events(spark.createDataFrame(events, schema))))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in parsed.collect()}
    for conv in {c for c, *_ in rows}:
        own = [(r or "", x or "") for c, _, r, x in rows if c == conv]
        assert got[conv] == (own, "".join(x for r, x in own if r == "assistant"))


def test_events_are_folded_in_order(spark):
    log = [(0, "message", "wrong"), (1, "regenerate", None), (2, "delta", "to"), (3, "delta", "day"), (3, "delta", "day"), (4, "delta", None)]
    events = [(1, 0, 1, s, k, "assistant", t) for s, k, t in reversed(log)]
    events += [(1, 1, 1, 0, "message", "user", "a"), (1, 1, 1, 1, "edit", None, "b"), (1, 2, 1, 0, "message", "user", "gone"), (1, 2, 1, 1, "delete", None, None)]
    schema = "conv_id long, turn long, copy int, seq int, kind string, role string, text string"
    folded = chat_format.fold_events(spark.createDataFrame(events, schema))
    assert {(r.turn, r.role, r.text) for r in folded.collect()} == {(0, "assistant", "today"), (1, "user", "b")}
    assert chat_format.render(folded.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(documents):
    docs = documents([(k, sentence(k, 5), "ab"[k % 2]) for k in range(10)]).selectExpr("*", "doc_id AS _source", "1 AS _key", "2 AS __end")
    mixed = mixing.mix_sources(docs, F.lit(1.0))
    assert mixed.columns[: len(docs.columns)] == docs.columns
    assert {(r.doc_id, r._source, r._key, r["__end"], r.copies) for r in mixed.collect()} == {(k, k, 1, 2, 1) for k in range(10)}


@pytest.mark.parametrize("spaces", ["", " \n", None])
def test_texts_without_words_pass_the_production_mix(documents, spaces):
    mixed = queries.mix(documents([(1, sentence(1, 40)), (2, spaces), (3, spaces, "b")]))
    assert {(r.doc_id, r.size, r.target, r.size * r.copies) for r in mixed.collect()} == {(1, 40, 60.0, 80), (2, 0, 60.0, 0), (3, 0, 0.0, 0)}
