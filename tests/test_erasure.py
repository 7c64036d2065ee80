"""Erasing accounts leaves nothing of their submissions; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from formgraph.plans import erasure


def made_up_tables(spark):
    return {
        "answers": spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (3, "c"), (9, "no header"), (None, "d")], "sid bigint, value string"),
        "headers": spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 10)], "sid bigint, uid bigint"),
        # Submission 3 has changed hands, so the feed names account 10 for it as well.
        "feed": spark.createDataFrame([(1, 10), (3, 10), (3, 30), (2, 20), (5, 10)], "sid bigint, uid bigint"),
        "results": spark.createDataFrame([(1, "/own.svg"), (3, "/shared.svg"), (2, "/shared.svg"), (4, None)], "sid bigint, saved_path string"),
    }


def accounts(spark, *uids):
    return spark.createDataFrame([(u,) for u in uids], "uid bigint")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_everything_about_an_account_goes(spark, tmp_path):
    removed = erasure.erase_accounts(made_up_tables(spark), accounts(spark, 10, 10, 77, None), str(tmp_path))
    assert rows(removed) == sorted([
        ("answers", 1, 3), ("answers", 3, 1), ("headers", 1, 1), ("headers", 3, 1), ("headers", 4, 1), ("feed", 1, 1), ("feed", 3, 2), ("feed", 5, 1),
        ("results", 1, 1), ("results", 3, 1), ("results", 4, 1)], key=repr)
    left = erasure.remaining(spark, str(tmp_path))
    assert {name: rows(table) for name, table in left.items()} == {
        "answers": [(2, "b"), (9, "no header"), (None, "d")], "headers": [(2, 20)], "feed": [(2, 20)], "results": [(2, "/shared.svg")]}
    assert rows(erasure.unused_files(spark, str(tmp_path))) == [("/own.svg",)]

    # Again on what is left: nothing to remove, and nothing changes.
    assert rows(erasure.erase_accounts(left, accounts(spark, 10), str(tmp_path))) == []
    assert {name: rows(table) for name, table in erasure.remaining(spark, str(tmp_path)).items()} == {name: rows(table) for name, table in left.items()}


def test_no_accounts_change_nothing(spark, tmp_path):
    tables = made_up_tables(spark)
    assert rows(erasure.erase_accounts(tables, accounts(spark), str(tmp_path))) == []
    assert {name: rows(t) for name, t in erasure.remaining(spark, str(tmp_path)).items()} == {name: rows(t) for name, t in tables.items()}


def test_next_run_completes_a_failed_one(spark, tmp_path):
    tables = made_up_tables(spark)
    broken = tables | {"results": tables["results"].withColumn("saved_path", F.when(F.col("sid") == 2, F.raise_error(F.lit("made up"))).otherwise(F.col("saved_path")))}
    with pytest.raises(Exception, match="made up"):
        erasure.erase_accounts(broken, accounts(spark, 10), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        erasure.remaining(spark, str(tmp_path))
    assert erasure.erase_accounts(tables, accounts(spark, 10), str(tmp_path)).count() == 11
    assert rows(erasure.remaining(spark, str(tmp_path))["headers"]) == [(2, 20)]


def test_erased_account_without_submission_is_noticed(spark, tmp_path):
    tables = {"headers": spark.createDataFrame([(None, 10), (2, 20)], "sid bigint, uid bigint")}
    with pytest.raises(ValueError, match="headers still has rows with an erased uid"):
        erasure.erase_accounts(tables, accounts(spark, 10), str(tmp_path))
