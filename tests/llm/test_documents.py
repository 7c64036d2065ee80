"""Contamination, repeated lines, near copies and tokens, each against a plain version."""

import base64
import os
import struct

import pytest
import tiktoken

from formgraph.llm import bpe, contamination, lines, reports, simhash, tables
from tests.llm.corpus import (DOCS_SCHEMA, numbered, plain_components, plain_contamination, plain_fingerprint,
                              plain_line_dedup, sha)

LINE = "This made-up line is long enough to count as repeated text."
ITEM = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = numbered(
    None, "", " \t ", LINE, f"  {LINE.upper()}\t\nshort\nshort", f"{LINE}\n{LINE}", f"a\n{LINE}\n", LINE, "É " + LINE,
    f"before {ITEM} after", "Two, three; FOUR five six seven eight nine ten eleven! and twelve", "two three four five six seven eight nine ten",
    "tiny item", "a tiny item here, tiny item", f"{ITEM} {ITEM}", "word " * 4000 + ITEM, "漢字 und 123 \x00 x", "aaa " * 30)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, DOCS_SCHEMA).repartition(3)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("items", [[(1, ITEM), (2, "tiny item"), (2, "tiny item"), (None, ITEM), (3, None), (4, "!")], [(5, ITEM)], []])
@pytest.mark.parametrize("limit", [contamination.MAX_BROADCAST_ROWS, 0])
def test_contamination(spark, docs, monkeypatch, items, limit):
    monkeypatch.setattr(contamination, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(tables, "MAX_BROADCAST_ITEMS", limit)
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    expected = plain_contamination([t[:2] for t in TEXTS], items)
    assert {d: (r.n_words, r.n_hit, r["items"]) for d, r in rows(found).items()} == expected
    kept = contamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert set(rows(kept)) == {d for d, e in expected.items() if not e[1]}


def test_repeated_lines(docs):
    clashing = docs.withColumnRenamed("lang", "lines").withColumnRenamed("source", "kept")
    found = lines.drop_repeated_lines(clashing, dropped="n_dropped")
    assert found.columns == [*clashing.columns, "n_dropped"]
    expected = plain_line_dedup([t[:2] for t in TEXTS])
    assert {d: (r.n_dropped, r.text) for d, r in rows(found).items()} == {d: e[1:] for d, e in expected.items()}


def test_line_batches_do_not_matter(docs):
    results = [sorted(map(tuple, lines.drop_repeated_lines(docs.select("doc_id", "text"), batches=n).collect())) for n in (1, 7)]
    assert results[0] == results[1]


def test_near_copies(docs):
    found = rows(simhash.near_copies(docs))
    marks = {d: r.fingerprint & (2**64 - 1) for d, r in found.items()}
    assert marks == {t[0]: plain_fingerprint(t[1]) for t in TEXTS}
    assert {d: r.component_id for d, r in found.items()} == plain_components(marks)
    assert set(rows(simhash.drop_near_copies(docs))) == set(plain_components(marks).values())


def test_chains_of_close_fingerprints(spark):
    """Fingerprints two bits apart link into one group although its ends differ in many bits."""
    import numpy as np

    rng = np.random.default_rng(1)
    marks = []
    for start in rng.integers(0, 2**64, 6, dtype=np.uint64).tolist():
        for _ in range(30):
            marks.append(start)
            start ^= sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 5)))
    first = simhash.nearest_first(np.array(marks, np.uint64))
    assert {i: int(f) for i, f in enumerate(first)} == plain_components(dict(enumerate(marks)))


@pytest.mark.parametrize("name", ["benchmark_contamination", "line_dedup", "near_copy_groups", "token_round_trip"])
def test_empty_table(spark, tmp_path, name):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert getattr(reports, name)(spark, str(tmp_path)).collect() == []


def test_tokens(spark, docs):
    ranks = bpe.read_ranks()
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    more = [c * n for c in "ab=. \n0é漢" for n in (2, 3, 5, 300)] + ["<|endoftext|> it's\n\n  x", "abab" * 500 + "aab" * 99]
    # Characters from recent Unicode versions, which the splitters don't all know.
    more += [f"a{c}b {c}{c} 1{c}2" for c in "\u088f\u0c5c\U00010940\u1c89\U0001fbf0"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(more)], "doc_id bigint, text string"))
    encoded = table.withColumn("ids", bpe.encode(table["text"], ranks))
    for row in encoded.withColumn("again", bpe.decode(encoded["ids"], ranks)).collect():
        expected = encoding.encode_ordinary(row.text or "")
        assert row["ids"] == struct.pack(f"<{len(expected)}I", *expected)
        assert row.again == (row.text or "").encode("utf-8")


def test_tokenizer_forgets_and_slices(monkeypatch):
    """Texts give the same ids however many are encoded at once and however few pieces are remembered."""
    texts = [f"made-up word{i} {i * i} again" for i in range(300)]
    whole = [*bpe.Tokenizer(bpe.read_ranks()).encode(texts)]
    monkeypatch.setattr(bpe, "SLICE_CHARS", 100)
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 50)
    careful = bpe.Tokenizer(bpe.read_ranks())
    assert [*careful.encode(texts)] == whole
    assert len(careful.packed) < 100


def test_reports_on_the_odd_tables(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).select("item_id", "text").collect()]
    found = rows(reports.benchmark_contamination(spark, odd_dir))
    assert {d: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for d, r in found.items()} == {
        d: (w, h, len(i), sha(",".join(i))) for d, (w, h, i) in plain_contamination(docs, items).items()}
    found = rows(reports.line_dedup(spark, odd_dir))
    assert {d: (r.n_lines, r.n_dropped, r.kept_sha256) for d, r in found.items()} == {
        d: (*e[:2], sha(e[2])) for d, e in plain_line_dedup(docs).items()}
    found = rows(reports.near_copy_groups(spark, odd_dir))
    marks = {d: int(r.fingerprint, 16) for d, r in found.items()}
    assert marks == {d: plain_fingerprint(t) for d, t in docs}
    assert {d: r.component_id for d, r in found.items()} == plain_components(marks)
