"""Remove long strings of bytes that occur more than once in the corpus, by suffix arrays.

A window is ``LENGTH`` consecutive bytes of one text. Sorting the windows by
their bytes puts equal ones side by side, and the nearest windows on both sides
of this suffix order that stand earlier in the corpus tell whether a window has
an earlier match (its longest previous factor is at least a window long).

One suffix array of a whole corpus fits nowhere, so the windows are dealt out
first. Each goes by its anchor, the smallest hash of the short runs of bytes in
it: equal windows have equal anchors, and neighbouring windows mostly share one
and travel as one part of their text. Parts whose anchor occurs nowhere else
can't match anything and are left where they are. Of equal texts only the first
is searched.

An anchor with more than ``MAX_PARTS`` parts would make one task long. Its
windows are compared by a hash of their own instead, which Spark counts before
it shuffles them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.repeats import FACTOR, mixed, powers
from formgraph.llm.tables import spare_name, written

LENGTH = 400
#: Parts of one anchor that a task sorts.
MAX_PARTS = 1000
#: Windows in a part, bytes of a text hashed at once, and bytes sorted at once.
PART_WINDOWS = 2000
BLOCK = 1 << 20
SORTED_BYTES = 1 << 16

UP, DOWN = powers(FACTOR, BLOCK + (1 << 16)), powers(pow(FACTOR, -1, 2**64), BLOCK + (1 << 16))

SPANS = "array<struct<start: int, stop: int>>"


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * UP[:len(data)]))
    found = sums[size:] - sums[:-size]
    return mixed(found * DOWN[:len(found)])


def lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours: every such stretch ends one block of that width and begins the next."""
    blocks = np.append(hashes, np.full(-len(hashes) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_parts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text) to (doc_id, anchor, first, windows, again): neighbouring windows with one anchor.

    ``again`` tells that the anchor stands in the part more than once: the first
    run of bytes in a window was the smallest, and the next window has as small a one.
    """
    gram = length // 6 + 1

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, anchors, firsts, sizes, repeats = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
                for at in range(0, len(data) - length + 1, BLOCK):
                    hashes = run_hashes(data[at:at + BLOCK + length - 1], gram)
                    found = lowest(hashes, length - gram + 1)
                    new = np.append(True, found[1:] != found[:-1])
                    again = np.append((hashes[:len(found) - 1] == found[:-1]) & ~new[1:], False)
                    new[::PART_WINDOWS] = True
                    first = np.flatnonzero(new)
                    docs.append(np.full(len(first), doc_id))
                    anchors.append(found[first].view(np.int64))
                    firsts.append((first + at).astype(np.int32))
                    sizes.append(np.diff(np.append(first, len(found))).astype(np.int32))
                    repeats.append(np.logical_or.reduceat(again, first))
            if docs:
                columns = (docs, anchors, firsts, sizes, repeats)
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in columns], ["doc_id", "anchor", "first", "windows", "again"])

    return parts


def cut_out(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text, parts) to a row for each part: its bytes, or for a frequent anchor the hashes of its windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = text.as_buffer()
                for part in parts:
                    piece = data.slice(part["first"], part["windows"] + length - 1)
                    marks = run_hashes(np.frombuffer(piece, np.uint8), length).view(np.int64) if part["frequent"] else None
                    rows.append((part["anchor"], doc_id, part["first"], None if part["frequent"] else piece.to_pybytes(), marks))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "doc_id", "first", "bytes", "marks"])

    return cut


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, ordered and equal as the ``length`` bytes from there are.

    The strings compared grow from round to round: the rank of a long one
    follows from the ranks of the shorter ones in it, as many as fit into 64 bits.
    """
    ranks, size = data.astype(np.uint64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        reach = min(size * (64 // bits), length)
        last = reach == length
        keys = np.zeros(len(starts) if last else len(ranks) - reach + size, np.uint64)
        for at in range(0, reach, size):
            at = min(at, reach - size)
            keys = (keys << np.uint64(bits)) | (ranks[starts + at] if last else ranks[at:at + len(keys)])
        if last:
            return keys
        ranks, size = np.unique(keys, return_inverse=True)[1].astype(np.uint64), reach


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each; -1 if there is none."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while True:
        open_ = open_[found[open_] >= 0]
        open_ = open_[values[found[open_]] >= values[open_]]
        if not len(open_):
            return found
        found[open_] = found[found[open_]]  # nothing in between is smaller


def with_earlier_match(ranks: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether an equal string stands earlier, for strings with ``ranks`` at different ``place`` in the corpus."""
    order = np.argsort(ranks)
    ranks, place = ranks[order], place[order]
    before = previous_smaller(place)
    after = len(place) - 1 - previous_smaller(place[::-1])[::-1]
    matched = (before >= 0) & (ranks[before] == ranks)
    matched |= (after < len(place)) & (ranks[np.minimum(after, len(place) - 1)] == ranks)
    out = np.empty(len(order), bool)
    out[order] = matched
    return out


def matching_spans(parts: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch | None:
    """(doc_id, start, stop) of the bytes in repeated windows of some parts."""
    docs, firsts = parts["doc_id"].to_numpy(), parts["first"].to_numpy()
    pieces = parts["bytes"].to_pylist()
    sizes = np.array([*map(len, pieces)])
    windows = sizes - length + 1
    row = np.repeat(np.arange(len(pieces)), windows)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    ranks = suffix_ranks(np.frombuffer(b"".join(pieces), np.uint8), np.repeat(np.cumsum(sizes) - sizes, windows) + inside, length)
    _, index, count = np.unique(ranks, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[index] > 1)
    if not len(shared):
        return None
    row, start, ranks = row[shared], firsts[row[shared]] + inside[shared], ranks[shared]
    place = np.empty(len(row), np.int64)
    place[np.lexsort((start, docs[row]))] = np.arange(len(row))
    hit = with_earlier_match(ranks, place)
    if not keep_first:
        hit |= with_earlier_match(ranks, -place)
    row, start = row[hit], start[hit]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(start) != 1))[:len(row)])
    last = np.append(new[1:], len(row))[:len(new)] - 1
    return pa.record_batch([pa.array(docs[row[new]]), pa.array(start[new].astype(np.int32)), pa.array((start[last] + length).astype(np.int32))],
                           ["doc_id", "start", "stop"])


def sorted_matches(length: int, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``matching_spans`` of parts sorted by anchor, some whole anchors at a time."""

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < SORTED_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            for some in slices(table.slice(0, int(np.searchsorted(anchors, anchors[-1])))):
                if (found := matching_spans(some, length, keep_first)) is not None:
                    yield found
            held = table.slice(int(np.searchsorted(anchors, anchors[-1]))).to_batches()
        for some in slices(pa.Table.from_batches(held)) if held else ():
            if (found := matching_spans(some, length, keep_first)) is not None:
                yield found

    return matches


def slices(table: pa.Table) -> Iterator[pa.Table]:
    """Whole anchors of a sorted table, about ``SORTED_BYTES`` at a time."""
    if not len(table):
        return
    anchors, sizes = table["anchor"].to_numpy(), np.cumsum(pc.binary_length(table["bytes"]).to_numpy())
    at = 0
    while at < len(table):
        until = int(np.searchsorted(sizes, SORTED_BYTES + (sizes[at - 1] if at else 0)))
        until = int(np.searchsorted(anchors, anchors[min(until, len(table) - 1)], side="right"))
        yield table.slice(at, until - at)
        at = until


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """(doc_id, spans): the bytes of each text inside strings of ``length`` bytes that stand earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or before in the same text. Without
    ``keep_first`` a string that stands anywhere else counts too, so that no
    copy is spared. Positions are those of the text's UTF-8 bytes, ``stop``
    exclusive; spans may overlap and come in no order. Texts without such bytes
    (null, empty and short ones among them) have no row. ``docs`` has ``doc_id``
    (unique, not null) and ``text``; other columns are ignored.
    """
    docs = docs.select("doc_id", "text").where(F.octet_length("text") >= length)
    digests = written(docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"), F.octet_length("text").alias("stop")), "text-digests")
    copied = digests.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")).where("copies > 1")
    # Written, so that the join shuffles for itself and Spark can split a digest or anchor with very many rows.
    copies = written(digests.join(written(copied, "copied-digests"), "digest").select("doc_id", "first_doc", "stop"), "equal-texts")
    later = copies.where("doc_id > first_doc")
    whole = (later if keep_first else copies).select("doc_id", F.lit(0).alias("start"), "stop")

    parts = written(docs.mapInArrow(anchored_parts(length), "doc_id bigint, anchor bigint, first int, windows int, again boolean"), "anchored-parts")
    parts = parts.join(later.select("doc_id"), "doc_id", "left_anti")
    shared = parts.groupBy("anchor").agg(F.count("*").alias("parts"), F.max("again").alias("again")).where("parts > 1 or again")
    shared = written(shared.select("anchor", (F.col("parts") > MAX_PARTS).alias("frequent")), "shared-anchors")
    shared = parts.join(shared, "anchor")
    shared = written(shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "windows", "frequent")).alias("parts")), "shared-parts")
    pieces = docs.join(shared.hint("merge"), "doc_id").select("doc_id", "text", "parts")
    pieces = written(pieces.mapInArrow(cut_out(length), "anchor bigint, doc_id bigint, first int, bytes binary, marks array<bigint>"), "shared-pieces")

    few = pieces.where("bytes is not null").select("anchor", "doc_id", "first", "bytes")
    found = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sorted_matches(length, keep_first), "doc_id bigint, start int, stop int")

    marks = pieces.where("marks is not null").select("anchor", "doc_id", "first", F.posexplode("marks").alias("at", "mark"))
    marks = marks.select("anchor", "mark", "doc_id", (F.col("first") + F.col("at")).alias("start"))
    frequent = marks.groupBy("anchor", "mark").agg(F.count("*").alias("windows"), F.min(F.struct("doc_id", "start")).alias("earliest")).where("windows > 1")
    again = marks.join(written(frequent, "frequent-windows"), ["anchor", "mark"])
    if keep_first:
        again = again.where(F.struct("doc_id", "start") > F.col("earliest"))
    again = again.select("doc_id", "start", (F.col("start") + length).alias("stop"))
    return whole.unionByName(found).unionByName(again).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remaining(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans, with the counts of bytes and stretches removed."""
    rows = []
    for text, found in zip(texts, spans):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0, np.uint8)
        removed, stretches = 0, 0
        if found.is_valid:
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, found.values.field("start").to_numpy(), 1)
            np.add.at(change, found.values.field("stop").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed, stretches = int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())
            data = data[~gone]
        rows.append({"n_removed": removed, "n_spans": stretches, "bytes": data.tobytes()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("bytes", pa.binary())]))


def whole_characters(texts: pa.Array) -> pa.Array:
    return pa.array((t.as_py().decode("utf-8", "ignore") for t in texts), pa.string())


def without_repeats(docs: DataFrame, column: str, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``docs`` with a column (n_removed, n_spans, bytes): what ``repeated_spans`` leaves of each text's UTF-8 bytes.

    A null text has no bytes. Other columns stay as they are.
    """
    doc, spans = spare_name(docs, "repeated_in"), spare_name(docs, "repeated_spans")
    found = written(repeated_spans(docs, length, keep_first).select(F.col("doc_id").alias(doc), F.col("spans").alias(spans)), "repeated-spans")
    left: Column = F.arrow_udf(remaining, "struct<n_removed: bigint, n_spans: bigint, bytes: binary>")("text", spans)
    return docs.join(found.hint("merge"), docs["doc_id"] == F.col(doc), "left").withColumn(column, left).drop(doc, spans)


def drop_repeated_substrings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``docs`` without repeated strings in ``text``; characters cut in two at the edges go as a whole, and null becomes empty."""
    left = spare_name(docs, "left")
    text = F.arrow_udf(whole_characters, "string")(F.col(left)["bytes"])
    return without_repeats(docs, left, length, keep_first).select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
