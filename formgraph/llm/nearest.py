"""Nearest neighbours of vectors by a forest of hash prefixes.

A tree is a sorted array of 62-bit hash strings, one per vector; each bit says on
which side of a random plane the vector lies. A query descends every tree to the
entries that share the longest prefix with it, then ascends all trees together,
a bit at a time, taking in the entries under ever shorter prefixes, until enough
candidates are found. These are ranked by their exact distance.

Vectors are indexed where they lie: each task builds trees over blocks of its
rows and answers all queries from them, and the best answers of all blocks are
merged. Equal vectors share one entry, so that a vector stored very often costs
no more than another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 12
BITS = 62
#: Entries that a query meets over all trees, as a multiple of a block's vectors. Vectors without any clusters need this much.
VISITS = 1.2
#: Vectors indexed together, and queries sent to the tasks at once (5 MB for 64 dimensions).
BLOCK_ROWS = 50_000
QUERY_ROWS = 10_000


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Forest:
    """Sorted hash strings of a block of different vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.planes = np.random.default_rng(7).standard_normal((trees, vectors.shape[1], BITS))
        self.centre = vectors.mean(axis=0)
        hashed = self.hashes(vectors)
        self.orders = np.argsort(hashed, axis=1)
        self.keys = np.take_along_axis(hashed, self.orders, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, by tree and vector."""
        powers = 1 << np.arange(BITS, dtype=np.int64)[::-1]
        return np.stack([((vectors - self.centre) @ plane > 0) @ powers for plane in self.planes])

    def candidates(self, vectors: np.ndarray, visits: float) -> Iterator[np.ndarray]:
        """Entries worth comparing with each of some vectors, once at least ``visits`` entries are met over all trees."""
        hashed = self.hashes(vectors)
        first, last = np.zeros(hashed.shape, np.int64), np.zeros(hashed.shape, np.int64)
        open_ = np.arange(len(vectors))
        for free in range(BITS + 1):  # number of last bits that may differ
            low = (hashed[:, open_] >> free) << free
            for tree, keys in enumerate(self.keys):
                first[tree, open_] = np.searchsorted(keys, low[tree])
                last[tree, open_] = np.searchsorted(keys, low[tree] + (1 << free))
            open_ = open_[(last - first)[:, open_].sum(axis=0) < visits]
            if not len(open_):
                break
        for starts, ends in zip(first.T.tolist(), last.T.tolist()):
            found = np.zeros(self.keys.shape[1], bool)
            for order, start, end in zip(self.orders, starts, ends):
                found[order[start:end]] = True
            yield np.flatnonzero(found)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int, visits: float) -> list[tuple]:
    """(query, vector, distance) of the ``count`` nearest found for each query."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    members = np.argsort(group.ravel(), kind="stable")  # ids of each distinct vector, in order
    starts = np.searchsorted(group.ravel()[members], np.arange(len(distinct) + 1))
    forest = Forest(distinct)
    least = max(20 * count, visits * len(distinct))
    rows = []
    for query_id, query, near in zip(query_ids.tolist(), queries, forest.candidates(queries, least)):
        distance = np.sqrt(((distinct[near] - query) ** 2).sum(axis=1))
        # One more than asked for, as the query itself may be among them.
        edge = np.partition(distance, min(count, len(near) - 1))[min(count, len(near) - 1)]
        best = [(d, i) for d, n in zip(distance, near) if d <= edge for i in ids[members[starts[n]:starts[n + 1]][:count + 1]].tolist() if i != query_id]
        rows += [(query_id, i, float(d)) for d, i in sorted(best)[:count]]
    return rows


def block_search(query_ids: np.ndarray, queries: np.ndarray, count: int, visits: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def answer() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            rows = nearest_in_block(table["vec_id"].to_numpy(), matrix(table["embedding"]), query_ids, queries, count, visits)
            return pa.record_batch([pa.array(c) for c in zip(*rows)], ["query_id", "vec_id", "score"]) if rows else None

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= BLOCK_ROWS:
                if found := answer():
                    yield found
                held, size = [], 0
        if size and (found := answer()):
            yield found

    return search


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, visits: float = VISITS) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each query by Euclidean distance.

    Both tables have vec_id (unique) and embedding; other columns are ignored.
    Returns query_id, rank (from 1), vec_id and score (the distance, in double
    precision), ties to the smaller vec_id. A vector isn't its own neighbour.
    Vectors that are null or zero, or hold a null or a number that isn't finite,
    take no part, nor do vectors of another length than the query's.
    """
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    queries = queries.where(usable(F.col("embedding"))).select("vec_id", "embedding", F.size("embedding").alias("length"))
    found = vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for length, rows in sorted(queries.groupBy("length").count().collect()):
        alike = vectors.where(F.size("embedding") == length)
        parts = -(-rows // QUERY_ROWS)
        for part in range(parts):
            asked = queries.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)).toArrow()
            search = block_search(asked["vec_id"].to_numpy(), matrix(asked["embedding"]), count, visits)
            found = found.unionByName(alike.mapInArrow(search, found.schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
