"""Drop lines that many documents repeat, keeping them in one document.

What is known about lines lives in sorted runs of line hashes, arranged in
levels: each run says in how many documents a line was seen and which is the
last of them. A new batch of documents is anti-joined with the lines that the
runs have settled, and the rest becomes a run of its own. Once a level holds
``FANOUT`` runs they are merged into one run of the next level, so a line is
rewritten only a logarithmic number of times however many batches come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import ascii_lower, broadcast_if_light, spare_name, written

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 2

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """Lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line without outer white space and A-Z case; null if it is shorter than ``min_chars``."""
    bare = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
    return F.when(F.char_length(bare) >= min_chars, F.unhex(F.md5(bare)))


def merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))


class LineRuns:
    """Levels of sorted runs with (line, documents, last_doc)."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def all_runs(self) -> DataFrame | None:
        found = None
        for run in (r for level in self.levels for r in level):
            found = run if found is None else found.unionByName(run)
        return found

    def add(self, seen: DataFrame) -> None:
        """Add a batch of (doc_id, line) rows, one for each document and line."""
        own = seen.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        runs = self.all_runs()
        if runs is not None:
            # Settled: frequent already, and held by a later document than any of this batch.
            settled = runs.where(F.col("documents") >= self.min_documents).select("line", F.col("last_doc").alias("keeper"))
            own = own.join(settled, (own["line"] == settled["line"]) & (F.col("last_doc") <= F.col("keeper")), "left_anti")
        self.store(own, 0)

    def store(self, run: DataFrame, level: int) -> None:
        run = written(run.sortWithinPartitions("line"), f"line-runs-{level}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            both = self.levels[level][0]
            for other in self.levels[level][1:]:
                both = both.unionByName(other)
            self.levels[level] = []
            self.store(merged(both), level + 1)

    def frequent(self) -> DataFrame:
        """(line, last_doc) of the lines found in at least ``min_documents`` documents."""
        return merged(self.all_runs()).where(F.col("documents") >= self.min_documents).select("line", "last_doc")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                        batches: int = BATCHES, dropped: str | None = None) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; other columns stay as they are.

    A line of at least ``min_chars`` characters that at least ``min_documents``
    documents hold stays only in the one with the largest ``doc_id`` (every
    time it stands there). Lines are compared without outer white space and
    without A-Z case. A null text becomes empty. ``dropped`` names a column to
    add with the number of lines removed. ``doc_id`` must be unique and not null.
    """
    keys = F.array_distinct(F.filter(F.transform(text_lines(F.col("text")), lambda l: line_key(l, min_chars)), lambda k: k.isNotNull()))
    seen = docs.select("doc_id", F.explode(keys).alias("line"))
    runs = LineRuns(min_documents)
    for part in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == part).select("doc_id", F.explode(keys).alias("line")))
    frequent = written(runs.frequent(), "frequent-lines")

    drop, lines, kept, doc = (spare_name(docs, n) for n in ("repeated", "lines", "kept", "in_doc"))
    repeated = seen.join(frequent, "line").where(F.col("doc_id") < F.col("last_doc")).groupBy(
        F.col("doc_id").alias(doc)).agg(F.collect_list("line").alias(drop))
    repeated = broadcast_if_light(written(repeated, "repeated-lines"), drop)
    out = docs.join(repeated, docs["doc_id"] == F.col(doc), "left").withColumn(lines, text_lines(F.col("text"))).withColumn(
        kept, F.when(F.col(drop).isNull(), F.col(lines)).otherwise(F.filter(lines, lambda l: ~F.coalesce(
            F.array_contains(F.col(drop), line_key(l, min_chars)), F.lit(False)))))
    columns = [F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    if dropped:
        columns.append((F.size(lines) - F.size(kept)).cast("long").alias(dropped))
    return out.select(*columns)
