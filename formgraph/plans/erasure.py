"""Remove everything stored about the submissions of some accounts, as privacy requests ask for.

The tables that are given stay as they are. What remains of them is written
beside the results of earlier runs and counts once all of it is there and has
been checked, so a run that fails leaves the last complete state readable and
the next call does the whole erasure.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS = "number bigint, folder string, tables array<string>"


def submissions_of(tables: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """The distinct ``sid`` of all rows that name one of the ``accounts`` (uid), in every table that has a uid."""
    found = accounts.sparkSession.createDataFrame([], "sid bigint")
    for table in tables.values():
        if "uid" in table.columns:
            found = found.unionByName(table.join(accounts.select("uid"), "uid", "left_semi").select("sid"))
    return found.where("sid is not null").distinct()


def _runs(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(RUNS).json(f"{location}/runs")
    except AnalysisException:
        return spark.createDataFrame([], RUNS)


def erase_accounts(tables: dict[str, DataFrame], accounts: DataFrame, location: str) -> DataFrame:
    """Write ``tables`` without the submissions of ``accounts`` to ``location``; returns what was removed.

    Each table has a ``sid``. A submission goes if any table names one of the
    accounts (``uid``) for it, even if others name another account too. Returns
    (table_name, sid, n_rows) with copies counted; rows without a ``sid`` stay,
    unless they name an erased account, which stops the run. ``remaining`` reads
    the tables written, ``unused_files`` the diagram files to delete.
    """
    spark, location = accounts.sparkSession, location.rstrip("/")
    folder = f"{location}/{uuid.uuid4().hex}"
    accounts.select("uid").where("uid is not null").distinct().write.parquet(f"{folder}/accounts")
    accounts = spark.read.parquet(f"{folder}/accounts")
    # Written, so that Spark knows its size when it chooses how to join it to each table.
    submissions_of(tables, accounts).write.parquet(f"{folder}/submissions")
    erased = spark.read.parquet(f"{folder}/submissions")

    removed = spark.createDataFrame([], "table_name string, sid bigint, n_rows bigint")
    for name, table in tables.items():
        table.join(erased, "sid", "left_anti").select(*table.columns).write.parquet(f"{folder}/tables/{name}")
        gone = table.select("sid").join(erased, "sid", "left_semi").groupBy("sid").agg(F.count("*").alias("n_rows"))
        removed = removed.unionByName(gone.select(F.lit(name).alias("table_name"), "sid", "n_rows"))
    removed.write.parquet(f"{folder}/removed")

    kept = {name: spark.read.schema(table.schema).parquet(f"{folder}/tables/{name}") for name, table in tables.items()}
    for name, table in kept.items():
        left = [key for key, gone in (("sid", erased), ("uid", accounts)) if key in table.columns and not table.join(gone, key, "left_semi").isEmpty()]
        if left:
            raise ValueError(f"{name} still has rows with an erased {' and '.join(left)}")
    _files_of_removed(tables, kept, erased).write.parquet(f"{folder}/unused_files")

    number = (_runs(spark, location).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, folder, [*tables])], RUNS).coalesce(1).write.mode("append").json(f"{location}/runs")
    return spark.read.parquet(f"{folder}/removed")


def _files_of_removed(tables: dict[str, DataFrame], kept: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """``saved_path`` of removed rows that no remaining row names."""
    files = erased.sparkSession.createDataFrame([], "saved_path string")
    named = files
    for name, table in tables.items():
        if "saved_path" in table.columns:
            files = files.unionByName(table.join(erased, "sid", "left_semi").select("saved_path"))
            named = named.unionByName(kept[name].select("saved_path"))
    return files.where("saved_path is not null").distinct().join(named, "saved_path", "left_anti")


def _last_run(spark: SparkSession, location: str):
    last = _runs(spark, location.rstrip("/")).orderBy(F.col("number").desc()).first()
    if last is None:
        raise FileNotFoundError(f"no erasure has been completed in {location}")
    return last


def remaining(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The tables that the last complete run has left, by name."""
    last = _last_run(spark, location)
    return {name: spark.read.parquet(f"{last['folder']}/tables/{name}") for name in last["tables"]}


def unused_files(spark: SparkSession, location: str) -> DataFrame:
    """(saved_path) of the diagram files that only results removed by the last complete run have named.

    They hold personal data, too. Deleting them is left to whoever owns the
    diagram folder.
    """
    return spark.read.parquet(f"{_last_run(spark, location)['folder']}/unused_files")
