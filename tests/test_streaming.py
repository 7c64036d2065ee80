"""Streaming jobs: restarts over one checkpoint and exact change-feed reports."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from formgraph import schemas
from formgraph.sources.tables import FormTables, read_change_log, read_results
from formgraph.streaming import changes as C


def _split_log(spark, tables_dir):
    """Write the change log as two files, the second arriving later."""
    log = read_change_log(spark, tables_dir)
    cut = log.select(F.percentile_approx(F.unix_micros("arrived"), 0.5)).first()[0]
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    first = log.where(F.unix_micros("arrived") <= cut)
    second = log.where(F.unix_micros("arrived") > cut)
    first.coalesce(1).write.parquet(folder + "/part1")
    second.coalesce(1).write.parquet(folder + "/part2")
    return log, folder, first, second


def _files_of(path):
    import glob

    return sorted(glob.glob(path + "/*.parquet"))


def _stage(src_dir, feed_dir, name):
    import shutil

    for i, f in enumerate(_files_of(src_dir)):
        shutil.copy(f, f"{feed_dir}/submission_log_{name}_{i}.parquet")


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return _split_log(spark, sf0001)


def _brute_sessions(pairs, gap):
    expected = []
    for sid in sorted({p[0] for p in pairs}):
        times = sorted({t for s, t in pairs if s == sid})
        start, count, prev = times[0], 0, None
        for t in times:
            if prev is not None and t - prev > gap:
                expected.append((sid, start, count))
                start, count = t, 0
            count += 1
            prev = t
        expected.append((sid, start, count))
    return sorted(expected)


def test_edit_sessions_edge_cases(spark):
    import random

    rng = random.Random(7)
    pairs = [
        (1, 0), (1, 1800), (1, 3600), (1, 5401),          # exact gap joins, 1801 splits
        (2, 1799), (2, 1800), (2, 3599), (2, 3600),        # bucket edges
        (3, 100), (3, 100), (3, 100),                      # one change delivered three times
        (4, -5000), (4, -3300), (4, -1),                   # times before the epoch
    ]
    pairs += [(5, 1000 * i) for i in range(200)]           # one burst across many buckets
    pairs += [(6, rng.randrange(0, 200_000)) for _ in range(400)]
    events = spark.createDataFrame(pairs, "sid bigint, changed bigint")
    got = sorted((r.sid, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.n_changes)
                 for r in C.submission_edit_sessions(events).collect())
    assert got == _brute_sessions(pairs, 1800)
    ends = {(r.sid, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp())):
            int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp())
            for r in C.submission_edit_sessions(events).collect()}
    assert ends[(5, 0)] == 199_000
    assert ends[(1, 0)] == 3600
