"""Sliding one-day account windows from the change stream, against a brute-force count."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from formgraph.plans import jobs


def _brute_force(tables_dir):
    log = pq.read_table(os.path.join(tables_dir, "submission_log.parquet")).to_pylist()
    accounts, changes = defaultdict(set), defaultdict(set)
    for row in log:
        hour = row["changed"] // 3600 * 3600
        for start in range(hour - 23 * 3600, hour + 1, 3600):
            accounts[(start, row["webform_id"])].add(row["uid"])
            changes[(start, row["webform_id"])].add((row["sid"], row["changed"]))
    return {k: (len(accounts[k]), len(changes[k])) for k in accounts}


def test_rolling_active_accounts_match_brute_force(spark, odd_dir, sf001):
    for tables_dir in (odd_dir, sf001):
        rows = jobs.rolling_active_accounts(spark, tables_dir).collect()
        got = {}
        for r in rows:
            start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())
            end = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp())
            assert end - start == 86400
            got[(start, r.webform_id)] = (r.n_accounts, r.n_changes)
        assert len(got) == len(rows)
        assert got == _brute_force(tables_dir)
