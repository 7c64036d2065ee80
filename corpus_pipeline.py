"""Prepare a document corpus for training: from raw documents to token ids, in five steps.

Each step takes the documents that the one before it kept. ``run`` applies all of
them and writes the result of each, so that a later step never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgraph.llm import bpe, contamination, lines, quality, simhash
from formgraph.llm.tables import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train(docs, labels))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many others repeat; n_chars follows the text."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark text."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), bpe.read_ranks()).alias("token_ids"))
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", distinct_lines),
    ("near_dedup", one_of_each),
    ("decontamination", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents in ``sf_dir`` that all steps keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = written(step(spark, docs, sf_dir), f"corpus-{name}")
    return docs
