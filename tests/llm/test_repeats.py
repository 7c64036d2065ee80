"""Repeated passages against a version that remembers every window."""

import os
import random

import pytest

from formgraph.llm import repeats, reports
from tests.llm.corpus import DOCS_SCHEMA, numbered, plain_passage_dedup, sha


def made_up_texts():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    passages = [" ".join(rng.choices(words, k=n)) for n in (19, 20, 21, 55, 200)]
    texts = [None, "", "a " * 19, "a " * 20, "a " * 500, "a\tb\n" * 40]
    for _ in range(60):
        texts.append("  ".join(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(5)))
    return texts + texts[-3:] + [" ".join(passages)]


@pytest.mark.parametrize("batch", [3, 10000])
def test_against_plain_version(spark, batch):
    """Small batches cut the rows of an anchor, which must not matter."""
    texts = numbered(*made_up_texts())
    docs = spark.createDataFrame(texts, DOCS_SCHEMA).repartition(5).withColumnRenamed("lang", "copies")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r.doc_id: (r.words, r.gone, r.text) for r in repeats.drop_repeated_passages(docs, ("words", "gone")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_passage_dedup([t[:2] for t in texts])


def test_odd_tables(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in reports.passage_dedup(spark, odd_dir).collect()}
    assert found == {d: (*e[:2], sha(e[2])) for d, e in plain_passage_dedup(docs).items()}


def test_no_documents(spark):
    assert repeats.drop_repeated_passages(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
