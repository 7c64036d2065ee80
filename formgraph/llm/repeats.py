"""Remove passages that stand earlier in the corpus.

A window is ``WINDOW`` consecutive words. Of the short runs of ``GRAM`` words in
it the one with the smallest hash is its anchor. Equal windows have equal
anchors, so rows dealt out by anchor bring all copies of a window together,
while neighbouring windows mostly share an anchor and travel in one row. Sorted
by document and position, the first of equal windows is kept and each later one
is a repeat. Only the windows last seen under one anchor are held in memory.

Windows count as equal when the 64-bit hashes of their anchors and 48 more bits
over their words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import spare_name, written

WINDOW = 20
GRAM = 4
MARK_BYTES = 6

FACTOR = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base % 2**64, np.uint64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all of their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class WindowHashes:
    """Hashes of all runs of words of a text, from sums over its beginning."""

    up, down = powers(FACTOR, 1 << 12), powers(pow(FACTOR, -1, 2**64), 1 << 12)

    def __init__(self, words: list[bytes]):
        n = len(words)
        if n > len(self.up):
            WindowHashes.up, WindowHashes.down = powers(FACTOR, 2 * n), powers(pow(FACTOR, -1, 2**64), 2 * n)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * self.up[:n]))

    def runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each position."""
        found = self.sums[size:] - self.sums[:-size]
        return mixed(found * self.down[:len(found)])


def repeated_within(windows: np.ndarray) -> np.ndarray:
    """True for windows that the same text has before."""
    later = np.ones(len(windows), bool)
    later[np.unique(windows, return_index=True)[1]] = False
    return later


def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to rows (anchor, doc_id, start, marks): neighbouring windows under one anchor and a mark of each."""
    for batch in batches:
        docs, anchors, starts, sizes, marks = [], [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode("utf-8").split()
            if len(words) < WINDOW:
                continue
            hashes = WindowHashes(words)
            windows, grams = hashes.runs(WINDOW), hashes.runs(GRAM)
            at = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1).argmin(axis=1) + np.arange(len(windows))
            new = np.flatnonzero(~repeated_within(windows))
            first = np.flatnonzero(np.append(True, (np.diff(at[new]) != 0) | (np.diff(new) != 1)))
            docs.append(np.full(len(first), doc_id))
            anchors.append(grams[at[new[first]]].view(np.int64))
            starts.append(new[first].astype(np.int32))
            sizes.append(np.diff(np.append(first, len(new))))
            marks.append(windows[new])
        if docs:
            ends = np.append(0, np.cumsum(np.concatenate(sizes)) * MARK_BYTES).astype(np.int32)
            packed = np.ascontiguousarray(np.concatenate(marks).view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES])
            column = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(packed)])
            yield pa.record_batch([pa.array(np.concatenate(anchors)), pa.array(np.concatenate(docs), pa.int64()), pa.array(np.concatenate(starts)), column],
                                  ["anchor", "doc_id", "start", "marks"])


def later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of ``anchored`` to (doc_id, first, last): runs of windows that stand earlier elsewhere."""
    last_anchor, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        anchors, docs, starts = (batch.column(i).to_numpy() for i in range(3))
        ends = np.frombuffer(batch.column(3).buffers()[1], np.int32)[batch.column(3).offset:][:len(batch) + 1]
        marks = np.zeros(((ends[-1] - ends[0]) // MARK_BYTES, 8), np.uint8)
        marks[:, :MARK_BYTES] = np.frombuffer(batch.column(3).buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(-1, MARK_BYTES)
        sizes = np.diff(ends) // MARK_BYTES
        row = np.repeat(np.arange(len(batch)), sizes)
        position = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = mixed(anchors.view(np.uint64))[row] + marks.view(np.uint64).ravel() * np.uint64(FACTOR)
        later = repeated_within(keys)
        if anchors[0] == last_anchor:
            same = anchors[row] == last_anchor
            later[same] |= np.isin(keys[same], seen)
        else:
            seen = seen[:0]
        if anchors[-1] != last_anchor:
            last_anchor, seen = anchors[-1], seen[:0]
        seen = np.union1d(seen, keys[anchors[row] == last_anchor])
        hit = np.flatnonzero(later)
        if len(hit):
            first = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)))
            last = np.append(first[1:], len(hit)) - 1
            yield pa.record_batch([pa.array(docs[row[hit[first]]]), pa.array(position[hit[first]].astype(np.int32)),
                                   pa.array(position[hit[last]].astype(np.int32))], ["doc_id", "first", "last"])


def without(text: str, first: np.ndarray, last: np.ndarray) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left when windows ``first`` to ``last`` and inner repeats go."""
    words = text.encode("utf-8").split()
    if len(words) < WINDOW:
        return len(words), 0, b" ".join(words).decode("utf-8")
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + WINDOW, -1)
    inner = np.flatnonzero(repeated_within(WindowHashes(words).runs(WINDOW)))
    np.add.at(change, inner, 1)
    np.add.at(change, inner + WINDOW, -1)
    gone = np.cumsum(change[:-1]) > 0
    left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
    return len(words), int(gone.sum()), b" ".join(left).decode("utf-8")


def remaining(texts: pa.Array, copies: pa.Array) -> pa.Array:
    """What ``without`` leaves of each text, given the windows that stand earlier elsewhere."""
    rows = []
    for text, found in zip(texts, copies):
        spans = found.values if found.is_valid else None
        first, last = (spans.field(i).to_numpy() if spans is not None else np.empty(0, np.int32) for i in (0, 1))
        rows.append(dict(zip(("n_words", "n_removed", "text"), without(text.as_py() or "", first, last))))
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def drop_repeated_passages(docs: DataFrame, counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` without the words of every window that starts earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or before in the same text. Words are
    separated by ASCII white space; the words left are joined by one space, and
    a null text becomes empty. ``counts`` names two columns to add: the words of
    the text and how many of them were removed. Other columns stay as they are.
    ``doc_id`` must be unique and not null.
    """
    windows = docs.select("doc_id", "text").mapInArrow(anchored, "anchor bigint, doc_id bigint, start int, marks binary")
    copies = windows.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(later_copies, "doc_id bigint, first int, last int")
    doc, spans, left = (spare_name(docs, n) for n in ("copy_in", "copies", "left"))
    copies = written(copies.groupBy(F.col("doc_id").alias(doc)).agg(F.collect_list(F.struct("first", "last")).alias(spans)), "repeated-passages")
    out = docs.join(copies, docs["doc_id"] == F.col(doc), "left").withColumn(
        left, F.arrow_udf(remaining, "struct<n_words: bigint, n_removed: bigint, text: string>")("text", spans))
    columns = [F.col(left)["text"].alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if counts:
        columns += [F.col(left)["n_words"].alias(counts[0]), F.col(left)["n_removed"].alias(counts[1])]
    return out.select(*columns)
