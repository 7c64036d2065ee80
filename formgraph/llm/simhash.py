"""Group near copies by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Texts whose fingerprints differ in few bits are near copies.

Fingerprints are cut into ``BLOCKS`` blocks. Two that differ in at most two
bits agree in all blocks but two, so they meet in one of the buckets keyed by
the remaining bits. A bucket holds at most 2^16 different fingerprints,
whatever the corpus. Inside it each fingerprint has a row of distances to fixed
reference fingerprints: by the triangle inequality two fingerprints are at
least as far apart as any of these coordinates, which discards most pairs
before the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.links import linked_groups
from formgraph.llm.tables import MAX_BROADCAST_DOCS, broadcast_if_small, spare_name, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCKS = 8

#: Reference fingerprints of the distance tables: fixed, with about half of the bits set.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def text_fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``size`` words, repeats included; 0 for a text without words."""
    found = text.encode("utf-8").lower().split()  # on bytes, both treat ASCII only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(found) - size, 0)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:last + 1].tolist(), ends[len(found) - 1 - last:].tolist())], np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a signed 64-bit integer; a null text has no words."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py() or "", size) for t in texts), pa.int64())

    return simhash(text)


def nearest_first(marks: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint of a bucket the index of the first one that links of at most ``max_bits`` bits lead to."""
    table = np.bitwise_count(marks[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    marks, table = marks[order], table[order]
    until = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    left, right = [], []
    for i in range(len(marks)):
        near = slice(i + 1, until[i])
        close = np.flatnonzero(np.abs(table[near] - table[i]).max(axis=1, initial=0) <= max_bits) + i + 1
        close = close[np.bitwise_count(marks[close] ^ marks[i]) <= max_bits]
        left.append(np.full(len(close), i))
        right.append(close)
    left, right = order[np.concatenate(left)], order[np.concatenate(right)]
    first = np.arange(len(marks))
    while True:
        lower = first.copy()
        np.minimum.at(lower, left, first[right])
        np.minimum.at(lower, right, first[left])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the close fingerprints of each bucket, one for each fingerprint at most."""
    for batch in batches:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for bucket in batch.column(0):
            marks = np.sort(bucket.values.to_numpy())
            first = nearest_first(marks.view(np.uint64))
            linked = first != np.arange(len(marks))
            a.append(marks[linked])
            b.append(marks[first[linked]])
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of each document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns doc_id, fingerprint (signed 64-bit) and component_id: the smallest
    doc_id that links of at most two differing bits lead to, the document's own
    included. Equal fingerprints are linked, also those of texts without words.
    """
    marks = written(docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint")), "fingerprints")
    width = 64 // BLOCKS
    masks = []
    for free in combinations(range(BLOCKS), MAX_BITS):
        mask = (1 << 64) - 1 - sum(((1 << width) - 1) << (width * b) for b in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).cast("tinyint").alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    buckets = marks.select("fingerprint", F.inline(keys)).groupBy("table", "key").agg(
        F.collect_set("fingerprint").alias("marks")).where(F.size("marks") > 1).select("marks")
    groups = linked_groups(buckets.mapInArrow(bucket_links, "a bigint, b bigint"))

    # A group of fingerprints takes the smallest document that has one of them.
    own = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    own = own.join(groups, own["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "doc", F.coalesce("first", "fingerprint").alias("group"))
    own = written(own, "fingerprint-groups")
    first = own.groupBy("group").agg(F.min("doc").alias("component_id"))
    named = own.join(first, "group").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies, all columns as they are."""
    copies = written(near_copies(docs, size).where("doc_id > component_id").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(copies, MAX_BROADCAST_DOCS), "doc_id", "left_anti").select(*docs.columns)
