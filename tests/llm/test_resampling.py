"""The draw of documents against a plain version."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from formgraph.llm import reports, resampling
from tests.llm.corpus import benchmark_words


def plain_resampling(docs, target, percent=10, least=20, longest=1, buckets=10_000, seed=2024):
    """doc_id to (word runs, weight, score, rank)."""
    def runs(text):
        words = benchmark_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode("utf-8")) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = Counter(b for _, text in docs for b in runs(text)), Counter(b for text in target for b in runs(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows, fit = {}, []
    for doc, text in docs:
        found = runs(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[doc] = [len(found), weight, score, None]
        if len(benchmark_words(text)) >= least:
            fit.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(fit)[:percent * len(fit) // 100], 1):
        rows[doc][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def found(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


@pytest.mark.parametrize("options", [{}, {"longest": 3, "buckets": 50, "percent": 55}, {"least": 0, "percent": 100}, {"percent": 0}])
def test_resampling(spark, options):
    rng = np.random.default_rng(2)
    words = ["tax", "Rain", "code", "é", "漢字", "don't", "7", "x-y"]
    docs = [(int(i) * 10**12, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in rng.permutation(400) - 100] + [(5, None), (6, ""), (7, "!")]
    target = ["code code 7 漢字", None, "", "code é"]
    tables = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", resampling.F.lit("clash")), spark.createDataFrame([(t,) for t in target], "text string")
    names = {"min_words" if k == "least" else k: v for k, v in options.items()}
    expected = plain_resampling(docs, target, **options)
    assert found(resampling.resample(*tables, **names)) == expected
    drawn = resampling.drawn_documents(*tables, **names)
    assert drawn.columns == tables[0].columns
    assert {r.doc_id for r in drawn.collect()} == {d for d, r in expected.items() if r[3]}


def test_ties_go_to_smaller_ids(spark):
    rows = spark.createDataFrame([(int(i), int(i) % 3) for i in np.random.default_rng(1).permutation(1000)], "doc_id bigint, score bigint")
    ranks = resampling.ranked(rows, rows["score"].desc(), rows["doc_id"]).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in ranks] == [*enumerate(sorted(range(1000), key=lambda i: (-(i % 3), i)), 1)]
    for k in (1, 334, 335, 999, 1000):
        assert resampling.kth_smallest(rows, rows["score"], k) == sorted(i % 3 for i in range(1000))[k - 1]


def test_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert found(resampling.resample(empty, empty)) == {}


def test_report_on_the_odd_tables(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).collect()]
    assert found(reports.target_resampling(spark, odd_dir)) == plain_resampling(docs, target)
