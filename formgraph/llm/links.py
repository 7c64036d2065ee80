"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import written


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, first) for all nodes of ``links`` (a, b): the smallest node that links lead to, itself included.

    In each round a node takes the smallest group of its neighbours and then
    the group of that group, so the distance covered doubles from round to
    round. Each round is written to shared storage.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.distinct(), "links")
    groups = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("first")), "linked-groups")
    while True:
        near = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("first").alias("near"))
        closer = groups.join(near, groups["node"] == near["a"]).select("node", "first", F.least("first", "near").alias("closer"))
        closer = written(closer, "closer-groups")
        jump = closer.select(F.col("node").alias("at"), F.col("closer").alias("next"))
        moved = written(closer.join(jump, closer["closer"] == jump["at"]).select(
            "node", F.col("next").alias("first"), (F.col("next") != F.col("first")).alias("moved")), "linked-groups")
        groups = moved.select("node", "first")
        if moved.where("moved").isEmpty():
            return groups
