"""Design search against a plain version, on an index that grows."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pytest

from formgraph import schemas
from formgraph.plans import search

AT = dt.datetime(2025, 6, 1)
SEARCHES = ["check Invoice", "PRÜFE", "check check", "nothing here", ""]


def plain_search(versions, searches):
    """(search, rank) to (sid, score)."""
    words = lambda text: re.findall(r"\w+", text.lower())
    latest = {v[1]: v for v in sorted(versions)}
    designs = {sid: Counter(w for s in v[3] if s and s[2] for w in words(s[2])) for sid, v in latest.items()}
    designs = {sid: d for sid, d in designs.items() if d}
    average = sum(d.total() for d in designs.values()) / len(designs)
    out = {}
    for text in searches:
        scores = []
        for sid, d in designs.items():
            score = 0
            for word in {*words(text)} & {*d}:
                held = sum(word in other for other in designs.values())
                score += math.log(1 + (len(designs) - held + 0.5) / (held + 0.5)) * 2.2 * d[word] / (d[word] + 0.3 + 0.9 * d.total() / average)
            if score:
                scores.append((-round(score, 6), sid))
        out |= {(text, rank): (sid, -score) for rank, (score, sid) in enumerate(sorted(scores)[:10], 1)}
    return out


def test_search_on_a_growing_index(spark, tmp_path):
    rng = np.random.default_rng(9)
    labels = ["check", "Check invoice", "invoice: pay", "prüfe Rechnung", "ship", None, "!", "invoice invoice"]
    versions = [(i, int(rng.integers(0, 40)), AT, [(1, "operation", labels[k]) for k in rng.integers(0, 8, rng.integers(0, 5))] + [None], []) for i in range(1, 90)]
    versions.append((90, versions[0][1], AT, [], []))  # a design that lost its words
    for until in (30, 90, 90):
        table = spark.createDataFrame(versions[:until], schemas.DESIGN_VERSIONS)
        found = {(r.search, r["rank"]): (r.sid, r.score) for r in search.search(search.update_index(table, str(tmp_path)).read(), SEARCHES).collect()}
        expected = plain_search(versions[:until], SEARCHES)
        assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
        assert all(v[1] == pytest.approx(expected[k][1], abs=2e-6) for k, v in found.items())
