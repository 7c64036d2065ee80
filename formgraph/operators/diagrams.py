"""Flowchart text, SVG drawing and the encoded payload of each graph.

Both outputs are assembled from the graph arrays of one submission row with
built-in string and array functions, so drawing stays on the executors and
needs no browser, plotting library or Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.functions.columns import base64_ascii, one_line, xml_text

# Layout of the drawing: node anchor at x = X0 + DX * lane, y = Y0 + DY * depth.
X0, DX, Y0, DY = 40, 220, 40, 100
BOX_W, BOX_H = 160, 40


def _node_name(node_id: Column, end_id: Column) -> Column:
    return (
        F.when(node_id == 0, F.lit("st"))
        .when(node_id == end_id, F.lit("e"))
        .otherwise(F.concat(F.lit("n"), node_id.cast("string")))
    )


def _reachable(depths: Column, node_id: Column) -> Column:
    return depths[node_id].isNotNull()


def flowchart_text_expr() -> Column:
    """Node lines in id order, a blank line, then link lines in order."""
    depths = F.col("depths")
    end_id = F.col("n") + 1
    node_lines = F.transform(
        F.filter("nodes", lambda x: _reachable(depths, x["node_id"])),
        lambda x: F.concat(_node_name(x["node_id"], end_id), F.lit("=>"), x["kind"], F.lit(": "), one_line(x["label"])),
    )
    edge_lines = F.transform(
        F.filter("edges", lambda e: _reachable(depths, e["src"])),
        lambda e: F.concat(
            _node_name(e["src"], end_id),
            F.when(e["branch"].isNotNull(), F.concat(F.lit("("), e["branch"], F.lit(")"))).otherwise(F.lit("")),
            F.lit("->"),
            _node_name(e["dst"], end_id),
        ),
    )
    text = F.concat(F.array_join(node_lines, "\n"), F.lit("\n\n"), F.array_join(edge_lines, "\n"))
    return F.rtrim(text, F.lit("\n"))  # without links there is no blank line


def _layout(depths: Column) -> Column:
    """``map<node_id, struct<x, y>>`` of reachable nodes: those of one depth stand side by side, in id order."""
    def place(o: Column, lane: Column) -> Column:
        return F.struct(o["node_id"].alias("key"), F.struct(
            (F.lit(X0) + F.lit(DX) * lane).alias("x"), (F.lit(Y0) + F.lit(DY) * o["depth"]).alias("y")).alias("value"))

    def placed(row: Column) -> Column:
        return F.transform(row["nodes"], lambda o, i: place(o, i + 1 - F.array_position(row["at"], o["depth"]).cast("int")))

    order = F.sort_array(F.transform(F.map_entries(depths), lambda e: F.struct(e["value"].alias("depth"), e["key"].alias("node_id"))))
    # Named step by step, so that the depths are listed once and not for each node.
    named = F.transform(F.array(order), lambda nodes: F.struct(nodes.alias("nodes"), F.transform(nodes, lambda o: o["depth"]).alias("at")))
    return F.map_from_entries(F.flatten(F.transform(named, placed)))


def _markup(*parts: str | Column) -> Column:
    """The parts as one text; neighbouring strings become one constant."""
    joined: list[str | Column] = []
    for part in parts:
        if isinstance(part, str) and joined and isinstance(joined[-1], str):
            joined[-1] += part
        else:
            joined.append(part)
    return F.concat(*[F.lit(part) if isinstance(part, str) else part.cast("string") for part in joined])


def _shape(kind: Column, x: Column, y: Column) -> Column:
    hw, hh = BOX_W // 2, BOX_H // 2
    rect = ('<rect x="', x - hw, '" y="', y - hh, f'" width="{BOX_W}" height="{BOX_H}"')

    def line(dx: int) -> tuple[str | Column, ...]:
        return '<line x1="', x + dx, '" y1="', y - hh, '" x2="', x + dx, '" y2="', y + hh, '"/>'

    def polygon(name: str, *xy: tuple[int, int]) -> Column:
        points = [part for dx, dy in xy for part in (" ", x + dx, ",", y + dy)][1:]
        return _markup(f'<polygon class="{name}" points="', *points, '"/>')

    return (
        F.when(kind.isin("start", "end"), _markup(*rect, ' rx="20" ry="20" class="terminal"/>'))
        .when(kind == "condition", polygon("condition", (0, -hh - 8), (hw, 0), (0, hh + 8), (-hw, 0)))
        .when(kind == "subroutine", _markup(*rect, ' class="subroutine"/>', *line(10 - hw), *line(hw - 10)))
        .when(kind == "inputoutput", polygon("inputoutput", (-hw + 15, -hh), (hw + 15, -hh), (hw - 15, hh), (-hw - 15, hh)))
        .otherwise(_markup(*rect, ' class="operation"/>'))
    )


def with_layout(graph: DataFrame) -> DataFrame:
    """Add the ``layout`` map once, so the drawing references it instead of recomputing it."""
    return graph.withColumn("layout", _layout(F.col("depths")))


def diagram_svg_expr() -> Column:
    """A self-contained SVG document of the reachable part of the graph (needs ``layout``)."""
    layout = F.col("layout")
    places = F.map_values(layout)
    width = F.array_max(F.transform(places, lambda p: p["x"])) + F.lit(BOX_W + 60)
    height = F.array_max(F.transform(places, lambda p: p["y"])) + F.lit(BOX_H + 40)

    # Each end is looked up once and named, as drawing uses it several times.
    links = F.filter(F.transform("edges", lambda e: F.struct(e["branch"], layout[e["src"]].alias("a"), layout[e["dst"]].alias("b"))),
                     lambda e: e["a"].isNotNull())
    edges = F.transform(links, lambda e: _edge_markup(e["branch"], e["a"], e["b"]))
    placed = F.filter(F.transform("nodes", lambda nd: F.struct(nd.alias("node"), layout[nd["node_id"]].alias("at"))), lambda p: p["at"].isNotNull())
    nodes = F.transform(placed, lambda p: _node_markup(p["node"], p["at"]["x"], p["at"]["y"]))
    return _markup(
        '<?xml version="1.0" encoding="UTF-8"?><svg xmlns="http://www.w3.org/2000/svg" width="', width, '" height="', height,
        '" viewBox="-60 -20 ', width, " ", height, '" font-family="sans-serif" font-size="12" fill="none" stroke="#222">',
        '<defs><marker id="arrow" viewBox="0 0 10 10" refX="10" refY="5" markerWidth="6" markerHeight="6" orient="auto">',
        '<path d="M0,0 L10,5 L0,10 z" fill="#444"/></marker></defs>',
        F.array_join(edges, ""), F.array_join(nodes, ""), "</svg>",
    )


def _edge_markup(branch: Column, a: Column, b: Column) -> Column:
    text = _markup('<text x="', F.floor((a["x"] + b["x"]) / 2), '" y="', F.floor((a["y"] + b["y"]) / 2), '" class="branch">', xml_text(branch), "</text>")
    return _markup('<g class="edge"><line x1="', a["x"], '" y1="', a["y"], '" x2="', b["x"], '" y2="', b["y"],
                   '" stroke="#444" marker-end="url(#arrow)"/>', F.when(branch.isNotNull(), text).otherwise(""), "</g>")


def _node_markup(node: Column, x: Column, y: Column) -> Column:
    return _markup('<g class="node" data-node="', node["node_id"], '" data-x="', x, '" data-y="', y, '">', _shape(node["kind"], x, y),
                   '<text x="', x, '" y="', y, '" text-anchor="middle" dominant-baseline="middle">', xml_text(one_line(node["label"])), "</text></g>")


def with_diagrams(graph: DataFrame) -> DataFrame:
    return with_layout(graph).withColumn("text", flowchart_text_expr()).withColumn("svg", diagram_svg_expr())


def svg_payload(svg: str | Column) -> Column:
    """Result-table payload: ASCII bytes of the base64 text of the UTF-8 SVG."""
    svg = F.col(svg) if isinstance(svg, str) else svg
    return base64_ascii(F.encode(svg, "UTF-8")).cast("binary")


def decode_payloads(results: DataFrame) -> DataFrame:
    """Decode stored base64 payloads back to image bytes (null if not base64)."""
    text = F.regexp_replace(F.col("decoded_data").cast("string"), r"[\r\n]", "")
    valid = text.rlike(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    image = F.when(F.col("decoded_data").isNotNull() & valid, F.unbase64(text))
    return results.select("sid", image.alias("image"), F.octet_length(image).cast("int").alias("n_bytes"))
