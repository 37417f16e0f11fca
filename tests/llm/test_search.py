"""Ranked search against the same formula in SQL."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from marketspread.llm import ranked_search
from marketspread.llm.queries import ranked_documents
from marketspread.llm.staging import staged_path
from tests.conftest import data_dir
from tests.llm.conftest import sentence, words


def in_sql(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents.toArrow())
    con.register("benchmark", benchmark.toArrow())
    return sorted(con.sql(ranked_search.RANKED_SEARCH_SQL).fetchall(), key=str)


def found(spark, docs, queries, **options):
    path = staged_path(spark, "index")
    ranked_search.write_index(docs, path)
    return sorted(map(tuple, ranked_search.search(spark, path, queries, **options).collect()), key=str)


@pytest.mark.parametrize("segment", [3000, 1 << 21])
def test_ranking_equals_sql(spark, documents, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", segment)
    rng = random.Random(0)
    common, rare = words(1, 60), words(2, 3000)
    text = lambda n: " ".join(rng.choice(common) if rng.random() < 0.7 else rng.choice(rare) for _ in range(n))
    rows = [(k, rng.choice([" ", ", ", "-"]).join(text(rng.choice([1, 5, 40, 300])).split())) for k in range(900)]
    # Ties, texts without terms, capitals, digits and letters beyond ASCII, and one very long text.
    rows += [(1000 + k, "Same words ÉCOLE 42") for k in range(50)] + [(1999, ""), (2000, None), (2001, " -\t"), (2002, text(30_000)), (2003, "ÉCOLE école")]
    items = [(k, text(rng.choice([1, 3, 30]))) for k in range(40)] + [(50, "SAME same École"), (51, None), (52, "unheard"), (53, "ÉCOLE")]
    docs, queries = documents(rows), spark.createDataFrame(items, "item_id long, text string")
    got = found(spark, docs.repartition(3), queries)
    assert got == in_sql(docs, queries) and len(got) > 700


def test_search_in_turns_and_of_odd_rows(spark, documents, monkeypatch):
    docs = documents([(None, "lo mi"), (4, "mi"), (4, "mi"), (5, None)])
    queries = spark.createDataFrame([(None, "mi"), (7, "mi lo"), (7, "mi lo"), (8, None)], "item_id long, text string")
    once = found(spark, docs, queries)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 1)
    assert found(spark, docs, queries) == once and len(once) == 9
    assert found(spark, docs.limit(0), queries) == [] and found(spark, docs, queries.limit(0)) == []


def test_registered_search_equals_sql(spark):
    folder = data_dir("sf0.001")
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")]
    assert sorted(map(tuple, ranked_documents(spark, folder).collect()), key=str) == in_sql(*tables)


def test_every_segment_has_its_own_file(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", 1)
    path, setting = staged_path(spark, "index"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 10)
    try:
        ranked_search.write_index(documents([(k, sentence(k, 5)) for k in range(40)]).coalesce(1), path)
    finally:
        spark.conf.set(setting, usual)
    in_file = spark.read.parquet(f"{path}/segments").groupBy(F.input_file_name()).count().collect()
    assert len(in_file) > 1 and {r["count"] for r in in_file} == {1}
