"""The corpus jobs over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspread.llm import mixing, ranked_search, toxicity, web_archive
from marketspread.llm.decontamination import find_benchmark_passages, hit_digests
from marketspread.llm.exact_dedup import deduplicate, new_index
from marketspread.llm.license_scan import find_licenses
from marketspread.llm.line_dedup import drop_repeated_passages
from marketspread.llm.near_dedup import near_duplicates
from marketspread.llm.personal_data import find_personal_data, span_digests
from marketspread.llm.staging import staged_path
from marketspread.llm.token_files import read_token_files, write_token_files

# Sources by name weigh this much, over and over; the mix has this share of all words, and no source more than twice its own.
SOURCE_WEIGHTS, MIX_SHARE, MOST_EPOCHS = [3, 1, 2], 1.5, 2.0
TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: five-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, against a new digest index."""
    return deduplicate(spark.read.parquet(f"{folder}/documents.parquet"), new_index(spark))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has."""
    return drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds addresses, telephone, card and account numbers."""
    return span_digests(find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in ten-word windows of the benchmark's items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return hit_digests(find_benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), benchmark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~toxicity.held_out())))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's file, from this folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in freshly written token files, with a checksum of the ids read back."""
    path = staged_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_json())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix(docs: DataFrame) -> DataFrame:
    """All documents with the times each goes into the mix."""
    return mixing.mix_sources(docs, mixing.cyclic_weight(SOURCE_WEIGHTS), MIX_SHARE, MOST_EPOCHS, mixing.plain_quality())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with what differs from the licence's own wording."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item, from a freshly written index of all documents."""
    path = staged_path(spark, "index")
    ranked_search.write_index(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return ranked_search.search(spark, path, spark.read.parquet(f"{folder}/benchmark.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How every page is stored in freshly written web archives, read back from them."""
    path = staged_path(spark, "archives")
    web_archive.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return web_archive.read_written(spark, path, payloads=False).select(
        web_archive.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        web_archive.page_number(F.col("refers_to")).alias("refers_to"),
        "error",
    )
