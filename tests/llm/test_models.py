"""Personal data, quality scores, nearest vectors and the pipeline, on small tables that the tests build."""

import math
import os
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from formgraph.llm import nearest, personal_data, quality, reports
from formgraph.llm.tagger import OTHER, Tagger, symbols
from tests.llm.corpus import DOCS_SCHEMA, numbered, sha

WORDS = "the quick report was sent to them and they read it with some care before noon"


@pytest.fixture(scope="module")
def tagger():
    made = Tagger(len(personal_data.KINDS) + 1)
    made.train(personal_data.examples([WORDS]))
    return made


def test_base_spans():
    # All addresses and numbers are made up.
    text = "é a.b@x-y.org, 1.2.3.4 and 300.1.1.1 or 4111 1111 1111 1111; +1 (017) 555-7713. No 4111111111111112"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [("email", "a.b@x-y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.base_spans("") == []


def plain_spans(text):
    """(kind, start, end) by the patterns as they are written down, found one after the other from the left."""
    number = lambda found: re.sub("[^0-9]", "", found)

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, check) in kinds.items() for m in re.finditer(pattern, text) if check(m[0])]


def test_base_spans_of_random_texts():
    """Made-up texts of the characters that matter."""
    rng = np.random.default_rng(6)
    for alphabet in ("a@.", "a@.-é 1+", "12.", "0123456789. -", "+1 ().-"):
        for _ in range(300):
            text = "".join(np.array([*alphabet])[rng.integers(0, len(alphabet), rng.integers(1, 60))])
            assert personal_data.base_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("part", ["1", "a", "@", "a@", ".", "1.", "+", "+1", "a.b@c", "x@y.", "+1(", "1 ", "-"])
def test_long_texts_take_linear_time(part):
    started = time.process_time()
    personal_data.base_spans(part * (1_000_000 // len(part)) + "@ . +")
    assert time.process_time() - started < 10


def test_tagger_adds_what_patterns_miss(tagger):
    """Two card numbers side by side are one failing match to the pattern; the tagger finds nearly all of them."""
    rng = np.random.default_rng(8)
    pairs = [["".join(map(str, rng.integers(0, 10, 16))) for _ in range(2)] for _ in range(100)]
    found = 0
    for pair, (base, added) in zip(pairs, personal_data.all_spans([f"{WORDS} {a} {b} {WORDS}" for a, b in pairs], tagger)):
        assert base == []
        start = len(WORDS) + 1
        found += (("card", start, start + 16) in added) + (("card", start + 17, start + 33) in added)
    assert found >= 0.8 * 200, found
    assert personal_data.all_spans([WORDS * 30, ""], tagger) == [([], []), ([], [])]


def test_examples_have_text_of_any_length_before_spans():
    """Spans in the training examples stand near the start and far from it, as they do in the texts to be tagged."""
    before = []
    for batch, tags in personal_data.examples(["é" * 200], steps=5):
        for row, gold in zip(batch.T, tags.T):
            text = int((row != OTHER).argmax())
            if gold[text:text + 2].any():
                before.append(text)
    counts = np.histogram(before, [0, 10, 20, 30, 40, 50])[0]
    assert counts.min() > 0.1 * len(before), counts


@pytest.mark.parametrize("size", [0, 20, 45, 80, 230])
def test_tagger_finds_numbers_behind_text_of_any_length(tagger, size):
    """Pairs of made-up card numbers, of which the patterns find none."""
    rng = np.random.default_rng(9)
    before = (WORDS + " ") * 3
    before = before[len(before) - size:]
    pairs = [["".join(map(str, rng.integers(0, 10, 16))) for _ in range(2)] for _ in range(50)]
    found = personal_data.all_spans([f"{before}{a} {b} {WORDS}" for a, b in pairs], tagger)
    for start in (size, size + 17):
        assert sum(("card", start, start + 16) in added for _, added in found) >= 0.9 * 50


def test_windows_agree_with_one_reading(tagger):
    """Scores of a long text, read in windows, are those of one long window but for tiny differences."""
    text = symbols((WORDS + " 10.20.30.40 ") * 12)
    apart, whole = tagger.scores([text])[0], tagger.read(np.ascontiguousarray(text[:, None]))[:, :, 0]
    assert (apart.argmax(axis=0) == whole.argmax(axis=0)).mean() > 0.99


def test_quality(spark):
    rng = np.random.default_rng(0)
    good = [" ".join(rng.choice(WORDS.split(), 30)) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in rng.choice(WORDS.split(), 30)) for _ in range(50)] + ["same " * 40 for _ in range(10)]
    docs = spark.createDataFrame(numbered(*good, *bad, "", None), DOCS_SCHEMA).withColumnRenamed("lang", "quality_score")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(210) if i % 3], "doc_id bigint, quality int")
    kept = quality.keep_good(docs, quality.train(docs, labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {210, 211} == set(range(150))
    alone = quality.train(docs, labels.where("quality = 1"))
    assert 0.9 < alone.score("") < 1 and quality.train(docs, labels.limit(0)).score("x") == 0.5


def test_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[300:400] = vectors[300]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1001, [0.0] * 16, "x"), (1002, [math.nan] * 16, "x"), (1003, [None] + [1.0] * 15, "x"), (1004, [1.0], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank string").repartition(3)
    found = {}
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != query)[:10]
        hits += len({i for _, i in best} & {i for _, i in found[query]})
        assert found[query] == sorted(found[query]) and len(found[query]) == 10
        assert all(math.isclose(d, distance[i], abs_tol=1e-12) for d, i in found[query])
    assert hits >= 0.9 * 300 and len(found) == 30
    assert [i for _, i in found[320]] == list(range(300, 310))


def test_pipeline(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    names = docs.columns
    for name, step in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.written(step(spark, docs, odd_dir), name)
        assert 0 < docs.count() <= before
        assert docs.columns == names or name == "tokens"
    assert docs.where("n_tokens != length(token_ids) / 4").isEmpty()


def test_personal_data_report(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    found = reports.personal_data_spans(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        base = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in base))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in base) for kind in personal_data.KINDS]
        assert {f"{k}:{a}:{b}" for k, a, b in base} <= set(r.spans.split(","))
