"""A lasting copy of the answers that follows full extracts and logs what changed.

The change feed never reports deletions, so each extract is compared with the
store. Only ranges of submissions that differ are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgraph import schemas
from formgraph.sources.results_table import RANGE_SIDS, ResultsTable

#: Parts that the answers of one range are compared in, each by one task.
PARTS = 8


def open_store(spark: SparkSession, location: str) -> ResultsTable:
    """The store in ``location``, with all distinct answer rows of a submission under its ``sid``."""
    return ResultsTable(spark, f"{location.rstrip('/')}/answers", schemas.FORM_ANSWERS)


def compared(stored: DataFrame, extract: DataFrame, range_sids: int = RANGE_SIDS) -> DataFrame:
    """The distinct rows of ``extract`` with their ``sid_range``, and whether they are ``known``; nulls equal each other.

    All rows are shuffled once, by range and by a part of it, so that they can
    be stored as they lie and a submission with very many is spread over tasks.
    """
    names = schemas.FORM_ANSWERS.names
    sides = stored.withColumn("known", F.lit(True)).unionByName(extract.where("sid is not null").withColumn("known", F.lit(False)))
    dealt = sides.withColumns({"sid_range": F.floor(F.col("sid") / range_sids), "part": F.pmod(F.xxhash64(*names), F.lit(PARTS))})
    found = dealt.repartition("sid_range", "part").groupBy("sid_range", "part", *names).agg(
        F.bool_or("known").alias("known"), F.bool_and("known").alias("gone"))
    return found.where("not gone").select(*names, "sid_range", "known")


def differences(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """(sid, change, rows_added, rows_removed) of each submission whose distinct rows differ, from ``compared`` rows."""
    old = stored.groupBy("sid").agg(F.count(F.lit(1)).alias("old"), F.lit(0).alias("new"), F.lit(0).alias("both"))
    new = rows.groupBy("sid").agg(F.lit(0).alias("old"), F.count(F.lit(1)).alias("new"), F.count_if("known").alias("both"))
    found = old.unionByName(new).groupBy("sid").agg(*[F.sum(c).alias(c) for c in ("old", "new", "both")])
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "deleted").otherwise("edited")
    return found.select("sid", change.alias("change"), (F.col("new") - F.col("both")).alias("rows_added"),
                        (F.col("old") - F.col("both")).alias("rows_removed")).where("rows_added + rows_removed > 0")


def sync(extract: DataFrame, location: str) -> DataFrame:
    """Make the store in ``location`` hold exactly the distinct rows of ``extract``; returns what changed.

    The changes are written before the store is and count once it has taken
    them, so a load that fails leaves both as they were.
    """
    spark = extract.sparkSession
    store, load = open_store(spark, location), uuid.uuid4().hex
    stored, path = store.ensure(), store.new_path()
    compared(stored, extract.select(*schemas.FORM_ANSWERS.names), store.range_sids).write.parquet(path)
    log = f"{location.rstrip('/')}/changes/load={load}"
    differences(stored, spark.read.parquet(path)).write.parquet(log)
    changes = spark.read.parquet(log)
    store.replace_ranges(path, changes, load)
    return changes


def change_log(spark: SparkSession, location: str) -> DataFrame:
    """The changes of all loads that the store has taken, with their ``load``."""
    loads = open_store(spark, location).batches().withColumnRenamed("batch_key", "load")
    return spark.read.parquet(f"{location.rstrip('/')}/changes").join(F.broadcast(loads), "load", "left_semi")
