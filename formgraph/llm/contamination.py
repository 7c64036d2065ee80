"""Find benchmark text in documents by winnowed fingerprints.

Every run of ``GRAM`` words has a hash, and of each ``GRAMS`` neighbouring runs
the smallest hash is kept as a fingerprint. Two texts that share ``WINDOW``
consecutive words therefore always share a fingerprint. The fingerprints of the
benchmark find the documents worth a closer look, and there each hit is
extended: all windows of ``WINDOW`` words are compared with those of the
benchmark items. Items shorter than a window are one window as a whole; their
lengths get a fingerprint for every position, as selection guarantees nothing
for them.

Everything is built from Spark expressions. A hit counts when 96 bits of hash
over the words of a window agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import MAX_BROADCAST_DOCS, ascii_lower, broadcast_if_light, broadcast_if_small, written

WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1

#: Benchmark fingerprints (about 50 bytes each) that are broadcast; more are joined by shuffle.
MAX_BROADCAST_ROWS = 500_000

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of digits, letters and all non-ASCII characters. Null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def gram_hashes(tokens: Column, size: int) -> Column:
    """Hash of each run of ``size`` words, by position."""
    starts = F.sequence(F.lit(0), F.size(tokens) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.lit(size), *[F.get(tokens, i + k) for k in range(size)]))
    return F.when(F.size(tokens) >= size, hashes).otherwise(F.array().cast("array<bigint>"))


def fingerprints(tokens: Column, short: list[int]) -> Column:
    """Winnowed fingerprints of a word list, and all runs of the lengths in ``short``."""

    def smallest(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - GRAMS)
        lowest = F.transform(starts, lambda i: F.least(*[F.get(hashes, i + k) for k in range(GRAMS)]))
        return F.when(F.size(hashes) >= GRAMS, lowest).otherwise(F.array().cast("array<bigint>"))

    # The one-element array names the hashes, so that they are computed once and not for each window.
    kept = F.get(F.transform(F.array(gram_hashes(tokens, GRAM)), smallest), F.lit(0))
    return F.array_distinct(F.concat(kept, *[gram_hashes(tokens, n) for n in short]))


def windows(tokens: Column, sizes: list[int]) -> Column:
    """Array of (start, size, two hashes) of all windows of the given sizes."""

    def of_size(size: int) -> Column:
        def window(i: Column) -> Column:
            part = [F.get(tokens, i + k) for k in range(size)]
            return F.struct(i.alias("start"), F.lit(size).alias("size"), F.xxhash64(*part).alias("key"), F.hash(*part).alias("check"))

        found = F.transform(F.sequence(F.lit(0), F.size(tokens) - size), window)
        return F.when(F.size(tokens) >= size, found).otherwise(F.filter(F.array(window(F.lit(0))), lambda _: F.lit(False)))

    return F.concat(*map(of_size, sizes))


def covered(spans: Column) -> Column:
    """Number of positions inside at least one (start, size) span; ``spans`` is sorted."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["start"] + span["size"])
        return F.struct(end.alias("end"), (state["total"] + end - F.greatest(state["end"], span["start"])).alias("total"))

    return F.aggregate(spans, zero, add, lambda state: state["total"])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in each document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document: doc_id,
    n_words, n_hit (words inside a shared window) and items (sorted distinct
    ids, as text, of items with a shared window). Texts that are null or have
    no word match nothing, repeated items count once, and an item without an id
    adds to n_hit but not to items. ``doc_id`` must be unique.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    items = written(items.where(F.size("words") > 0), "benchmark-words")
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())

    marks = items.select(F.explode(fingerprints(F.col("words"), short)).alias("mark")).distinct()
    marks = broadcast_if_small(marks.withColumn("found", F.lit(True)), MAX_BROADCAST_ROWS)
    # A null mark stands for the document itself, so that the same pass counts its words.
    own = docs.select("doc_id", words(F.col("text")).alias("words"))
    own = own.select("doc_id", F.size("words").cast("long").alias("n_words"), F.explode(
        F.array_append(fingerprints(F.col("words"), short), F.lit(None).cast("bigint"))).alias("mark"))
    seen = own.join(marks, "mark", "left").where("mark is null or found").select("doc_id", "n_words", "found")
    seen = written(seen, "fingerprint-hits")

    sizes = [*short, WINDOW]
    wanted = items.select("item_id", F.inline(windows(F.col("words"), sizes)))
    # A short item is a window as a whole; parts of longer items are not.
    whole = items.where(F.size("words") < WINDOW).select("item_id", F.inline(F.filter(
        windows(F.col("words"), sizes), lambda w: w["size"] == F.size("words"))))
    wanted = wanted.where(F.col("size") == WINDOW).unionByName(whole).groupBy("size", "key", "check").agg(
        F.collect_set("item_id").alias("items"))
    wanted = broadcast_if_light(written(wanted, "benchmark-windows"), "items")

    near = broadcast_if_small(seen.where("found").select("doc_id").distinct(), MAX_BROADCAST_DOCS)
    close = docs.select("doc_id", "text").join(near, "doc_id", "left_semi")
    close = close.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.inline(windows(F.col("words"), sizes)))
    hits = close.join(wanted, ["size", "key", "check"]).groupBy("doc_id").agg(
        covered(F.array_sort(F.collect_list(F.struct("start", "size")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return seen.where("found is null").select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark text, all columns as they are."""
    found = written(find_contamination(docs, items).where("n_hit > 0").select("doc_id"), "contaminated")
    return docs.join(broadcast_if_small(found, MAX_BROADCAST_DOCS), "doc_id", "left_anti").select(*docs.columns)
