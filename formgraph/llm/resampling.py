"""Draw the documents that look most like a target, by importance resampling over hashed word runs.

Word runs are counted by bucket in the documents and in the target texts. The
log ratio of the two gives every bucket a gain, and a document weighs the sum of
its runs' gains. Adding Gumbel noise to the weights makes taking the highest
scores a weighted draw without replacement; the noise comes from a hash of the
document's id, so a draw can be repeated.

The scores are written once. The score of the last document drawn is then found
by counting rows above ever closer cut points, and among its ties the last id in
the same way, so no job sorts more than the rows that are drawn.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgraph.llm.contamination import words
from formgraph.llm.tables import written

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
#: Cut points counted by one job.
CUTS = 16


def word_runs(tokens: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` consecutive words, each joined by one space."""
    found = [tokens]
    for size in range(2, longest + 1):
        starts = F.sequence(F.lit(1), F.size(tokens) - size + 1)
        runs = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, size), " "))
        found.append(F.when(F.size(tokens) >= size, runs).otherwise(F.array().cast("array<string>")))
    return F.concat(*found)


def bucket(run: Column, buckets: int) -> Column:
    return F.crc32(run) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    runs = texts.select(F.explode(word_runs(words(F.col("text")), longest)).alias("run"))
    return runs.groupBy(bucket(F.col("run"), buckets).alias("bucket")).count()


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``docs``, one more counted in every bucket."""
    of_docs = bucket_counts(docs, longest, buckets).withColumnRenamed("count", "s")
    of_target = bucket_counts(target, longest, buckets).withColumnRenamed("count", "t")
    counted = {r["bucket"]: (r["s"] or 0, r["t"] or 0) for r in of_docs.join(of_target, "bucket", "full").collect()}  # one row for each bucket at most
    total_s, total_t = (sum(c[i] for c in counted.values()) for i in (0, 1))
    pairs = [counted.get(b, (0, 0)) for b in range(buckets)]
    return [math.floor(1000 * math.log(float(t + 1) * float(total_s + buckets) / (float(s + 1) * float(total_t + buckets)))) for s, t in pairs]


def scored(docs: DataFrame, gains: list[int], longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of each document; the score is the weight with its noise."""
    table = F.from_json(F.lit(json.dumps(gains)), "array<bigint>")
    weight = F.aggregate("runs", F.lit(0).cast("bigint"), lambda total, run: total + F.get(table, bucket(run, len(gains))))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(2**32))))
    out = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", "words", word_runs(F.col("words"), longest).alias("runs"))
    out = out.select("doc_id", F.size("words").cast("long").alias("n_words"), F.size("runs").cast("long").alias("n_features"), weight.alias("weight"))
    return out.withColumn("score", F.col("weight") + noise)


def kth_smallest(rows: DataFrame, value: Column, k: int) -> int:
    """The ``k``-th smallest (from 1) of whole numbers, by counting the rows up to some cut points in every round."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(CUTS)})
        counts = rows.agg(*[F.count_if(value <= cut) for cut in cuts]).first()
        enough = next((i for i, count in enumerate(counts) if count >= k), None)
        if enough is None:
            low = cuts[-1] + 1
        else:
            low, high = (cuts[enough - 1] + 1 if enough else low), cuts[enough]
    return low


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` (from 1) in an order without ties: sorted by ranges, and counted on from range to range."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = written(ranges.withColumns({"range": F.spark_partition_id(), "inside": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}), "ranked")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    sizes = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return ranges.join(F.broadcast(sizes), "range").select(*rows.columns, (F.col("before") + F.col("inside") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Weight, score and rank of each document in a draw of those that look like ``target``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn: the highest scores, ties to the smaller
    ``doc_id``. Returns doc_id, n_words, n_features (word runs), weight, score
    and rank, which is null for those not drawn. ``docs`` has ``doc_id``
    (unique, not null) and ``text``, ``target`` has ``text``; other columns are
    ignored. A null or empty text has no words and weighs 0; repeated target rows
    count as often as they occur.
    """
    scores = written(scored(docs, bucket_gains(docs, target, longest, buckets), longest, seed), "resampling-scores")
    fit = scores.where(F.col("n_words") >= min_words)
    count = fit.count() * percent // 100
    if not count:
        return scores.withColumn("rank", F.lit(None).cast("bigint"))
    last = -kth_smallest(fit, -F.col("score"), count)
    ties = fit.where(F.col("score") == last)
    last_id = kth_smallest(ties, F.col("doc_id"), count - fit.where(F.col("score") > last).count())
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > last) | ((F.col("score") == last) & (F.col("doc_id") <= last_id)))
    return ranked(scores.where(drawn), F.col("score").desc(), F.col("doc_id")).unionByName(
        scores.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that ``resample`` draws, all columns as they are."""
    chosen = written(resample(docs, target, **options).where("rank is not null").select("doc_id"), "drawn")
    return docs.join(chosen, "doc_id", "left_semi").select(*docs.columns)
