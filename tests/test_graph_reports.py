"""Reports on workflow graphs, with results traced by hand on small shapes."""

import pytest

from formgraph.operators import graph as G
from formgraph.plans.conversion import Conversion
from tests import shapes as S


@pytest.fixture(scope="module")
def conversion(spark):
    # Submission 201 is shape 1 without its no-branch.
    one_sided = [r for r in S.shape_answers([1], base_sid=200) if not r[2].startswith(("5th", "6th"))]
    return Conversion(S.tables(spark, S.shape_answers(range(8)) + one_sided, S.headers_for([*range(100, 108), 201])))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_children_by_parent(conversion):
    found = {r.follows: [tuple(c) for c in r.children] for r in G.children_by_parent(conversion.accepted.where("sid = 102")).collect()}
    # The first step's own number is ignored: it follows the start.
    assert found == {0: [(1, "operation")], 1: [(2, "para"), (3, "para")], 2: [(4, "io")]}
