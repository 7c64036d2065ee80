"""Repeated strings of bytes against a version that remembers every window."""

import os

import numpy as np
import pytest

from formgraph.llm import reports, substrings
from tests.llm.corpus import DOCS_SCHEMA, numbered, sha_bytes


def plain_spans(docs, length, keep_first):
    """doc_id to the positions of the bytes to remove."""
    places = {}
    for doc, text in sorted(docs):
        data = (text or "").encode("utf-8")
        for i in range(len(data) - length + 1):
            places.setdefault(data[i:i + length], []).append((doc, i))
    gone = {doc: set() for doc, _ in docs}
    for found in places.values():
        for doc, i in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[doc].update(range(i, i + length))
    return gone


def plain_result(docs, length, keep_first):
    """doc_id to (bytes removed, stretches removed, bytes left)."""
    out, gone = {}, plain_spans(docs, length, keep_first)
    for doc, text in docs:
        data, cut = (text or "").encode("utf-8"), gone[doc]
        out[doc] = (len(cut), sum(i - 1 not in cut for i in cut), bytes(b for i, b in enumerate(data) if i not in cut))
    return out


def made_up_texts():
    """Texts that share passages in changing surroundings, copies, near copies, and texts that repeat themselves."""
    rng = np.random.default_rng(5)
    word = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage, other = word(90), "é漢" * 20
    texts = [None, "", " ", "a" * 7, "a" * 300, "ab" * 100, passage, passage, passage[:60], word(50) + passage, passage + word(50)]
    texts += [word(rng.integers(0, 40)) + passage[rng.integers(0, 30):] + word(rng.integers(0, 40)) for _ in range(25)]
    texts += [other + word(5) + other, "x" + other, other[3:] + word(30) + passage[10:70] + word(9)]
    copy = word(400)
    return numbered(*texts, *[copy] * 4, copy[:200] + "!" + copy[200:], copy[100:], word(300))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most", [substrings.MAX_PARTS, 3, 0])
def test_repeats_of_any_kind(spark, monkeypatch, keep_first, most):
    monkeypatch.setattr(substrings, "MAX_PARTS", most)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3).withColumnRenamed("source", "spans").withColumnRenamed("lang", "start")
    expected = plain_result([r[:2] for r in rows], 30, keep_first)
    found = substrings.without_repeats(docs, "left", 30, keep_first)
    assert found.columns == [*docs.columns, "left"]
    assert {r.doc_id: (r.left.n_removed, r.left.n_spans, r.left.bytes) for r in found.collect()} == expected
    kept = substrings.drop_repeated_substrings(docs, 30, keep_first)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {d: e[2].decode("utf-8", "ignore") for d, e in expected.items()}


def test_long_texts_and_small_batches(spark, monkeypatch):
    """Texts hashed in several blocks and parts sorted in several goes give the same."""
    data = made_up_texts()
    texts = [(0, "ab" * 900), (1, "".join(t[1] or "" for t in data)), (2, "".join(t[1] or "" for t in reversed(data))), (3, "ab" * 901)]
    expected = plain_spans(texts, 30, False)
    parts = substrings.anchored_parts(30)
    import pyarrow as pa

    def search(block, batch):
        monkeypatch.setattr(substrings, "BLOCK", block)
        monkeypatch.setattr(substrings, "SORTED_BYTES", batch)
        table = pa.record_batch([pa.array([t[0] for t in texts]), pa.array([t[1] for t in texts])], ["doc_id", "text"])
        found = pa.Table.from_batches(parts([table])).to_pylist()
        rows = sorted((p["anchor"], p["doc_id"], p["first"], texts[p["doc_id"]][1].encode()[p["first"]:p["first"] + p["windows"] + 29]) for p in found)
        columns = [pa.array(c) for c in zip(*rows)]
        batches = pa.table(columns, ["anchor", "doc_id", "first", "bytes"]).to_batches(max_chunksize=7)
        gone = {t[0]: set() for t in texts}
        for span in pa.Table.from_batches(substrings.sorted_matches(30, False)(batches)).to_pylist():
            gone[span["doc_id"]].update(range(span["start"], span["stop"]))
        return gone

    assert search(1 << 20, 1 << 21) == expected
    assert search(500, 300) == expected


def test_no_repeats_and_no_rows(spark):
    for rows in ([], [(1, None), (2, "")], [(1, "a" * 29 + "b")]):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        assert sorted(map(tuple, substrings.drop_repeated_substrings(docs, 30).collect())) == [(d, t or "") for d, t in rows]


def test_report_on_the_odd_tables(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in reports.substring_dedup(spark, odd_dir).collect()}
    assert found == {d: (len((t or "").encode("utf-8")), *e[:2], sha_bytes(e[2]))
                     for (d, t), e in zip(docs, plain_result(docs, 400, False).values())}
