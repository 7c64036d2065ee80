"""Designs per submitter compared with a brute-force count in Python."""

from collections import defaultdict

import regex

from formgraph.plans import jobs
from formgraph.plans.conversion import Conversion
from formgraph.sources.tables import FormTables

EDGES = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")
RUNS = regex.compile(r"\p{White_Space}+")


def _trim(text: str) -> str:
    return EDGES.sub("", text)


def _brute_force(spark, tables_dir):
    conversion = Conversion(FormTables.load(spark, tables_dir), cutoff=None)
    texts = {r.sid: r.text for r in conversion.flowchart_text().collect()}
    per = defaultdict(lambda: [0, set(), 0])
    for r in conversion.accepted.select("sid", "submit_as", "implemented").collect():
        entry = per[RUNS.sub(" ", _trim(r.submit_as)).lower()]
        entry[0] += 1
        entry[1].add(texts[r.sid])
        entry[2] += _trim(r.implemented).lower() == "yes"
    return {k: (n, len(designs), impl) for k, (n, designs, impl) in per.items()}


def test_submitter_design_counts_match_brute_force(spark, odd_dir, sf001):
    for tables_dir in (odd_dir, sf001):
        got = {r.submitter: (r.n_submissions, r.n_designs, r.n_implemented)
               for r in jobs.submitter_design_counts(spark, tables_dir).collect()}
        assert got == _brute_force(spark, tables_dir)
        assert sum(n for n, _, _ in got.values()) > 0
