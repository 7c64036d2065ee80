"""Archive of designs, their differences, previews of new rules and repair of the result table.

Designs, labels and results are made up for the tests.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from formgraph.operators.diagrams import flowchart_text_expr
from formgraph.plans import jobs
from formgraph.sources.tables import read_design_versions

AT = dt.datetime(2025, 6, 16, 0, 3, tzinfo=dt.timezone.utc)


def diffs_by_hand(rows):
    """The differences between versions, one pair of versions at a time."""
    def items(row):
        found = {}
        for s in row.steps or []:
            if s is not None and s.pos is not None:
                found.setdefault(("step", s.pos, None, None, None), (s.kind, s.label))
        for e in row.links or []:
            if e is not None and e.src is not None and e.dst is not None:
                found[("link", None, e.src, e.dst, e.branch)] = (None, None)
        return found

    out, last = [], {}
    for row in sorted(rows, key=lambda r: r.version_id):
        if row.sid in last:
            old, new = items(last[row.sid]), items(row)
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key):
                    change = "added" if key not in old else "removed" if key not in new else "changed"
                    (old_kind, old_label), (new_kind, new_label) = old.get(key, (None, None)), new.get(key, (None, None))
                    out.append((row.sid, last[row.sid].version_id, row.version_id, key[0], change, key[1],
                                old_kind, new_kind, old_label, new_label, *key[2:]))
        last[row.sid] = row
    return Counter(out)


def test_revision_diffs_of_stored_designs(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        expected = diffs_by_hand(read_design_versions(spark, folder).collect())
        assert expected
        assert Counter(map(tuple, jobs.design_revision_diffs(spark, folder).collect())) == expected


def test_archive_goes_on_from_the_stored_one(spark, sf0001):
    stored = {r.version_id: r for r in read_design_versions(spark, sf0001).collect()}
    after = {r.version_id: r for r in jobs.archive_design_versions(spark, sf0001).collect()}
    assert {k: after[k] for k in stored} == stored and len(after) > len(stored)


def test_repair_of_stored_results(spark, sf0001):
    repaired = jobs.repair_stored_results(spark, sf0001)
    assert repaired.groupBy("saved_path").count().where("count > 1").isEmpty()
    assert repaired.join(jobs.recent_headers(spark, sf0001, lookback=dt.timedelta(days=30_000)), "sid", "left_anti").isEmpty()
