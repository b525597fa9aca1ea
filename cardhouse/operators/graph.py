"""Graph algorithms implemented with joins and aggregations.

Nodes are linked through *hubs*: all members of a hub are neighbours. Hubs are not expanded into
pairwise edges, so a hub with a million members needs only a million rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.operators.joins import join_dimension, join_summary, union_all
from cardhouse.runtime.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_result,
)

MAX_SHORTCUT_LENGTH = 1 << 28


def shared_links(memberships: DataFrame) -> DataFrame:
    """Return distinct (`node`, `hub`) rows for hubs with multiple members, with the hub's minimum node as `anchor`."""
    hubs = memberships.groupBy("hub").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    shared = join_summary(memberships, hubs.where("anchor != last"), "hub", "inner")
    return materialize(shared.select("node", "hub", "anchor").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` from `shared_links` with its `component`, identified by the component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). They shorten all chains
    at once, so the number of iterations is logarithmic in the chain length.
    """
    edges = links.where("node != anchor").selectExpr("node AS high", "anchor AS low")
    checkpoint = IterationCheckpoint()
    while True:
        edges = checkpoint.advance(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            roots = edges.select("low", "low").distinct()
            return edges.toDF("node", "component").union(roots)


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_summary(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_summary(edges, _min_neighbours(edges, "high"), "high", "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its nearest `source` (the smallest on ties) and `distance`.

    Each iteration propagates labels along shortcuts where either the label or the shortcut is new. A shortcut
    starts as one edge and doubles in length per iteration (pointer jumping), up to the next branch or leaf. A
    chain therefore takes a logarithmic number of iterations, and each branch vertex on a path adds one more.
    """
    return materialize_result(
        memberships.sparkSession,
        lambda: _propagate_labels(_initial_shortcuts(memberships), sources),
    )


def _propagate_labels(shortcuts: DataFrame, sources: DataFrame) -> DataFrame:
    initial_label = "struct(0 AS steps, node AS source) AS label"
    labels = sources.selectExpr(
        f"{_vertex_expr('node')} AS vertex", initial_label, "true AS is_new"
    )
    label_checkpoint = IterationCheckpoint()
    shortcut_checkpoint = IterationCheckpoint()
    shortcuts_changed = True
    while True:
        frontier = (labels if shortcuts_changed else labels.where("is_new")).selectExpr(
            "vertex AS far", "label"
        )
        reached = join_dimension(shortcuts, frontier, "far", "inner", spread_by="link")
        propagated_label = (
            "struct(label.steps + length AS steps, label.source) AS label"
        )
        candidates = reached.selectExpr("link.near AS vertex", propagated_label)
        by_vertex = union_all(
            [labels.selectExpr("vertex", "label", "label AS held"), candidates]
        ).groupBy("vertex")
        best = by_vertex.agg(
            F.min("label").alias("label"),
            F.expr("min(label) IS DISTINCT FROM min(held) AS is_new"),
        )
        labels = label_checkpoint.advance(best)
        if labels.where("is_new").isEmpty():
            nodes = labels.where("NOT vertex.is_hub")
            return nodes.selectExpr(
                "vertex.name AS node",
                "int(label.steps / 2) AS distance",
                "label.source",
            )
        if (
            shortcuts_changed := shortcuts_changed
            and not shortcuts.where("onward IS NOT NULL").isEmpty()
        ):
            shortcuts = shortcut_checkpoint.advance(_double_shortcuts(shortcuts))


def _vertex_expr(column: str) -> str:
    return f"struct({column == 'hub'} AS is_hub, {column} AS name)"


def _initial_shortcuts(memberships: DataFrame) -> DataFrame:
    """Return each `link` in both directions, with its `far` endpoint and the next link (`onward`) if it is unique."""
    node = _vertex_expr("node")
    hub = _vertex_expr("hub")
    arcs = shared_links(memberships).selectExpr(
        f"stack(2, {node}, {hub}, {hub}, {node}) AS (near, far)"
    )
    vertex_stats = (
        arcs.groupBy("far")
        .agg(F.min("near"), F.max("near"), F.count("*"))
        .toDF("far", "one", "other", "links")
    )
    return materialize(
        join_summary(arcs, vertex_stats.where("links = 2"), "far").selectExpr(
            "struct(near, far) AS link",
            "far",
            "1 AS length",
            "IF(links = 2, struct(far AS near, IF(near = one, other, one) AS far), NULL) AS onward",
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut by its successor. `MAX_SHORTCUT_LENGTH` prevents unbounded growth in cycles."""
    can_extend = F.isnotnull("onward") & (F.col("length") < MAX_SHORTCUT_LENGTH)
    successors = shortcuts.selectExpr(
        "link AS onward", "struct(far, length, onward) AS rest"
    )
    joined = join_dimension(shortcuts.where(can_extend), successors, "onward", "inner")
    return shortcuts.where(~can_extend).union(
        joined.selectExpr("link", "rest.far", "length + rest.length", "rest.onward")
    )
