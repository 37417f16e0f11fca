"""From raw documents to token files: the stages of preparing a training corpus, in order.

Each stage takes (spark, docs, folder of tables), works on all that the one
before it kept, and is written to the shared folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspread.llm import queries, toxicity
from marketspread.llm.decontamination import drop_contaminated
from marketspread.llm.mixing import repeat_copies
from marketspread.llm.near_dedup import drop_near_duplicates
from marketspread.llm.staging import stage, staged_path
from marketspread.llm.token_files import read_token_files, write_token_files


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learned from the labels finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, linked at a similarity of 0.8 or more."""
    return drop_near_duplicates(docs, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that the sources meet their target weights."""
    return repeat_copies(queries.mix(docs)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and return (doc_id, start, n_tokens, ids) read back from them."""
    path = staged_path(spark, "tokens")
    write_token_files(docs, path, queries.tokenizer_json())
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
