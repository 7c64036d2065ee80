"""Graph of an accepted submission, built with array expressions per row.

Node ids: 0 is the start, ``pos`` a step, ``n + 1`` the end. A branch marker
(``condyes``/``condno``) makes no node; it stands for the condition it
follows and labels the links of the steps that follow it.

Because positions are gap-free, step ``p`` is element ``p`` of the sorted
step array, so every link is resolved by index instead of a self-join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE_TYPE = "struct<src:int,dst:int,branch:string>"


def _step(steps: Column, pos: Column) -> Column:
    # Guarded so the lookup is total: rejected rows may carry any number here.
    return F.when((pos >= 1) & (pos <= F.size(steps)), F.element_at(steps, pos))


def _edge(src: Column, dst: Column, branch: Column | None = None) -> Column:
    return F.struct(
        src.cast("int").alias("src"),
        dst.cast("int").alias("dst"),
        (branch if branch is not None else F.lit(None)).cast("string").alias("branch"),
    )


def link_source(pos: Column) -> Column:
    """The node that a link from a position starts at: a branch marker stands for its condition."""
    step = _step(F.col("steps"), pos)
    return F.when(step["branch"].isNull(), pos).otherwise(step["follows"])


def nodes_expr() -> Column:
    """Start, end and one node per non-marker step, ordered by node id."""
    def terminal(node_id: Column, kind: str) -> Column:
        return F.struct(node_id.cast("int").alias("node_id"), F.lit(kind).alias("kind"), F.lit("Workflow").alias("label"))

    step_nodes = F.transform(
        F.filter("steps", lambda s: s["branch"].isNull()),
        lambda s: F.struct(s["pos"].alias("node_id"), s["kind"].alias("kind"), s["label"].alias("label")),
    )
    return F.concat(F.array(terminal(F.lit(0), "start")), step_nodes, F.array(terminal(F.col("n") + 1, "end")))


def edges_expr() -> Column:
    """Distinct links, ordered by source, target, then branch (null first)."""
    steps = F.col("steps")

    def link_into(c: Column) -> Column:
        return _edge(link_source(c["follows"]), c["pos"], _step(steps, c["follows"])["branch"])

    end_edge = _edge(link_source(F.col("final_pos")), F.col("n") + 1)
    inner = F.transform(F.filter(steps, lambda c: c["branch"].isNull() & (c["follows"] >= 1)), link_into)
    edges = F.array_distinct(F.concat(F.array(_edge(F.lit(0), F.lit(1))), inner, F.array(end_edge)))
    return F.sort_array(edges)


def predecessors(alone: Callable[[Column], Column] | None = None) -> Column:
    """The node before each node, by node id, and behind them one entry that stands for no node and points to itself.

    Every node has one link into it at most, except the first step: the start
    links to it, and it may follow another step as well. ``alone`` says what a
    node without a link into it points to. Left out, only paths from the start
    matter: the first step then follows the start in any case, and nodes without
    a predecessor point to no node.
    """
    nowhere = F.col("n") + 2
    without = alone or (lambda node: nowhere)

    def before(c: Column) -> Column:
        own = F.when(c["branch"].isNull() & (c["follows"] >= 1), link_source(c["follows"]))
        start = (c["pos"] == 1) & (own.isNull() if alone else F.lit(True))
        return F.when(start, F.lit(0)).otherwise(F.coalesce(own, without(c["pos"])))

    return F.concat(F.array(without(F.lit(0)) if alone else F.lit(0)), F.transform("steps", before),
                    F.array(link_source(F.col("final_pos")), nowhere)).cast("array<int>")


def followed(before: Column) -> Column:
    """Where following ``before`` leads from each node: the node reached (``to``), the ``links`` on the way and the ``lowest`` node on it.

    The way doubles from round to round until it is longer than any path, so it
    ends at a node that points to itself, or on a cycle.
    """
    first = F.transform(before, lambda to, node: F.struct(to.alias("to"), (to != node).cast("int").alias("links"), F.least(to, node).alias("lowest")))

    def double(ways: Column, _: Column) -> Column:
        def on(way: Column) -> Column:
            rest = F.get(ways, way["to"])
            return F.struct(rest["to"].alias("to"), (way["links"] + rest["links"]).alias("links"), F.least(way["lowest"], rest["lowest"]).alias("lowest"))

        return F.transform(ways, on)

    return F.aggregate(F.sequence(F.lit(1), F.ceil(F.log2(F.size(before)))), first, double)


def with_graph(accepted: DataFrame) -> DataFrame:
    """Add ``nodes``, ``edges`` and ``depths`` (the distance of each node that the start reaches) to accepted submission rows."""
    ways = F.transform(followed(predecessors()), lambda way, node: F.struct(way["to"].alias("to"), node.alias("key"), way["links"].alias("value")))
    depths = F.map_from_entries(F.transform(F.filter(ways, lambda w: w["to"] == 0), lambda w: F.struct(w["key"], w["value"])))
    return accepted.withColumn("nodes", nodes_expr()).withColumn("edges", edges_expr()).withColumn("depths", depths)


def distances(edges: Column, n_nodes: Column) -> Column:
    """Distance of each node that node 0 reaches, for any links: ``map<node_id, depth>``.

    Round ``i`` adds the nodes first reached by a path of ``i`` links.
    """
    def round_(found: Column, i: Column) -> Column:
        reached = F.filter(edges, lambda e: found[e["src"]].isNotNull() & found[e["dst"]].isNull())
        new = F.array_distinct(F.transform(reached, lambda e: F.struct(e["dst"].alias("key"), i.alias("value"))))
        return F.map_concat(found, F.map_from_entries(new))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(n_nodes - 1, F.lit(1))), F.create_map(F.lit(0), F.lit(0)), round_)


def stored_graph(designs: DataFrame) -> DataFrame:
    """Add ``n``, ``nodes``, ``edges`` and ``depths`` to stored designs, as ``with_graph`` does to submissions.

    Null entries, steps with a missing field or a position below 1, and links
    that name no step are ignored. If a position repeats, its first step counts.
    """
    sound = F.filter("steps", lambda s: s.isNotNull() & (s["pos"] >= 1) & s["kind"].isNotNull() & s["label"].isNotNull())
    positions = F.transform("sound", lambda s: s["pos"])
    first = F.filter("sound", lambda s, i: F.array_position("positions", s["pos"]) == i + 1)
    node = lambda node_id, kind, label: F.struct(node_id.cast("int").alias("node_id"), kind.alias("kind"), label.alias("label"))
    known = lambda pos: (pos == 0) | F.array_contains("positions", pos)
    links = F.transform(F.filter("links", lambda e: e.isNotNull() & known(e["src"]) & known(e["dst"])),
                        lambda e: _edge(e["src"], F.when(e["dst"] == 0, F.col("n") + 1).otherwise(e["dst"]), e["branch"]))
    out = designs.withColumn("sound", sound).withColumn("positions", positions)
    out = out.withColumn("n", F.coalesce(F.array_max("positions"), F.lit(0)))
    terminal = lambda node_id, kind: F.array(node(node_id, F.lit(kind), F.lit("Workflow")))
    steps = F.transform(F.array_sort(F.transform(first, lambda s: F.struct(s["pos"], s["kind"], s["label"]))), lambda s: node(s["pos"], s["kind"], s["label"]))
    out = out.withColumn("nodes", F.concat(terminal(F.lit(0), "start"), steps, terminal(F.col("n") + 1, "end")))
    out = out.withColumn("edges", F.sort_array(F.array_distinct(links)))
    return out.withColumn("depths", distances(F.col("edges"), F.size("nodes"))).drop("sound", "positions")


def graph_nodes(graph: DataFrame) -> DataFrame:
    return graph.select("sid", F.inline("nodes"))


def graph_edges(graph: DataFrame) -> DataFrame:
    return graph.select("sid", F.inline("edges"))


def designs(graph: DataFrame) -> DataFrame:
    """Steps and links of each graph, without start and end nodes; 0 is the start of a link from the start and the end of one to the end."""
    steps = F.transform(F.filter("nodes", lambda s: s["node_id"].between(1, F.col("n"))),
                        lambda s: F.struct(s["node_id"].alias("pos"), s["kind"].alias("kind"), s["label"].alias("label")))
    links = F.transform("edges", lambda e: _edge(e["src"], F.when(e["dst"] <= F.col("n"), e["dst"]).otherwise(0), e["branch"]))
    return graph.select("sid", "changed_date", steps.alias("steps"), F.sort_array(links).alias("links"))


def reachable_nodes(graph: DataFrame) -> DataFrame:
    return graph.select("sid", F.explode("depths").alias("node_id", "depth"))


def step_node_ids(steps: DataFrame) -> DataFrame:
    """Map each step to its node: a marker stands for its condition."""
    is_marker = F.col("branch").isNotNull()
    return steps.select(
        "sid",
        "pos",
        "step_type",
        is_marker.alias("is_marker"),
        "branch",
        F.when(is_marker, F.col("follows")).otherwise(F.col("pos")).cast("int").alias("node_id"),
    )


def children_by_parent(rows: DataFrame) -> DataFrame:
    """Steps of each submission row grouped by the position they follow, in position order."""
    parents = F.array_distinct(F.transform("steps", lambda s: s["follows"]))
    return rows.select("sid", F.inline(F.transform(parents, lambda parent: F.struct(
        parent.alias("follows"),
        F.transform(F.filter("steps", lambda s: s["follows"] == parent), lambda s: F.struct(s["pos"], s["step_type"])).alias("children"),
    ))))


def edge_visit_order(rows: DataFrame) -> DataFrame:
    """Steps of each submission row ranked by numeric predecessor, then position."""
    order = F.array_sort(F.transform("steps", lambda s: F.struct(s["follows"], s["pos"])))
    return rows.select("sid", F.posexplode(order).alias("at", "step")).select(
        "sid", (F.col("at") + 1).alias("visit_order"), "step.follows", "step.pos")
