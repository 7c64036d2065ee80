"""Ranked search over the step labels of all current designs.

The index has a row for each submission with the words of its latest archived
design and their numbers. It lasts: an update reads only versions archived since
the last one and replaces the rows of their submissions. Searches are ranked by
BM25, which favours rare words and short designs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formgraph.functions.columns import words
from formgraph.sources.results_table import ResultsTable

INDEX = T.StructType([
    T.StructField("sid", T.LongType()),
    T.StructField("version_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("words", T.ArrayType(T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]))),
])

#: How much a word gains by repetition, and how much a design loses by length.
REPETITION, LENGTH = 1.2, 0.75


def update_index(versions: DataFrame, location: str) -> ResultsTable:
    """Bring the index at ``location`` up to date with ``versions``; creates it if absent."""
    index = ResultsTable(versions.sparkSession, location, INDEX)
    last = index.ensure().agg(F.max("version_id")).first()[0]
    new = versions if last is None else versions.where(F.col("version_id") > last)
    latest = new.groupBy("sid").agg(F.max("version_id").alias("version_id")).select("version_id")
    labels = F.filter(F.transform("steps", lambda s: s["label"]), lambda label: label.isNotNull())
    designs = new.join(latest, "version_id", "left_semi").withColumn("all", F.flatten(F.transform(labels, words)))
    counts = F.transform(F.array_distinct("all"), lambda word: F.struct(
        word.alias("word"), F.size(F.filter("all", lambda w: w == word)).cast("bigint").alias("n")))
    # Designs without words are kept too, as they replace an earlier version.
    index.upsert(designs.select("sid", "version_id", F.size("all").cast("bigint").alias("n_words"), counts.alias("words")))
    return index


def search(index: DataFrame, searches: list[str], count: int = 10) -> DataFrame:
    """(search, rank, sid, score): the ``count`` best designs for each search, ties to the smaller ``sid``."""
    asked = index.sparkSession.createDataFrame([(s,) for s in sorted({*searches})], "search string")
    asked = F.broadcast(asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word")))
    designs = index.where("n_words > 0")
    n_designs, length = designs.agg(F.count("*"), F.avg("n_words")).first()
    found = designs.select("sid", "n_words", F.inline("words")).join(asked.select("word").distinct(), "word")
    held = found.groupBy("word").agg(F.count("*").alias("designs"))
    rarity = F.log(1 + (F.lit(n_designs) - F.col("designs") + 0.5) / (F.col("designs") + 0.5))
    weight = F.col("n") * (REPETITION + 1) / (F.col("n") + REPETITION * (1 - LENGTH + LENGTH * F.col("n_words") / F.lit(length)))
    scores = found.join(F.broadcast(held), "word").join(asked, "word").groupBy("search", "sid").agg(F.round(F.sum(rarity * weight), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.col("score").desc(), "sid")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("search", "rank", "sid", "score")
