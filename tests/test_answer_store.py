"""The answer store follows successive extracts; all answers are made up."""

import pytest
from pyspark.sql import functions as F

from formgraph import schemas
from formgraph.plans import answer_store


def rows(*changes):
    return [("create_workflow", sid, name, "", 0, value) for sid, name, value in changes]


def test_store_follows_extracts(spark, tmp_path):
    extracts = [
        rows((1, "a", "x"), (1, "a", "x"), (1, "b", None), (2, "a", "X"), (3, "a", "y"), (-4, None, "z")),
        rows((1, "b", None), (1, "a", "x"), (2, "a", "x"), (2, "b", "new"), (3, "a", "y"), (60_000, "a", "far")),
        rows((1, "b", None), (1, "a", "x"), (2, "a", "x"), (2, "b", "new"), (3, "a", "y"), (60_000, "a", "far")),
        []]
    changes = [
        {(1, "added", 2, 0), (2, "added", 1, 0), (3, "added", 1, 0), (-4, "added", 1, 0)},
        {(2, "edited", 2, 1), (-4, "deleted", 0, 1), (60_000, "added", 1, 0)},
        set(),
        {(1, "deleted", 0, 2), (2, "deleted", 0, 2), (3, "deleted", 0, 1), (60_000, "deleted", 0, 1)}]
    for extract, expected in zip(extracts, changes):
        log = answer_store.sync(spark.createDataFrame(extract, schemas.FORM_ANSWERS), str(tmp_path))
        assert {tuple(r) for r in log.select("sid", "change", "rows_added", "rows_removed").collect()} == expected
        stored = answer_store.open_store(spark, str(tmp_path)).read()
        assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, {*extract}))
    assert answer_store.change_log(spark, str(tmp_path)).count() == sum(map(len, changes))


def test_failed_load_changes_nothing(spark, tmp_path):
    answer_store.sync(spark.createDataFrame(rows((1, "a", "x")), schemas.FORM_ANSWERS), str(tmp_path))
    extract = spark.createDataFrame(rows((1, "a", "x"), (2, "a", "y")), schemas.FORM_ANSWERS)
    with pytest.raises(Exception, match="made up"):
        answer_store.sync(extract.withColumn("value", F.when(F.col("sid") == 2, F.raise_error(F.lit("made up"))).otherwise(F.col("value"))), str(tmp_path))
    assert answer_store.open_store(spark, str(tmp_path)).read().count() == answer_store.change_log(spark, str(tmp_path)).count() == 1


def test_rows_are_shuffled_once(spark):
    """Comparing an extract with the store deals its rows out as they are stored."""
    extract = spark.createDataFrame(rows((1, "a", "x"), (1, "a", "x"), (2, "a", None)), schemas.FORM_ANSWERS)
    found = answer_store.compared(extract.where("sid = 2"), extract)
    assert {(r.sid, r.known) for r in found.collect()} == {(1, False), (2, True)} and found.count() == 2
    assert found._jdf.queryExecution().sparkPlan().toString() and found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 1
