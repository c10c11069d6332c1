"""Directed graph algorithms on an edge DataFrame with integer `source` and `target` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rainfare.sources.scratch import broadcast_if_small, materialize

# Sentinel ID that cannot collide with a 32-bit node ID.
_UNIFORM_MASS_NODE = 1 << 40
_ITERATIONS_PER_CHECKPOINT = 10


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank `score` and the total `weight_out` and `weight_in` of each `node`.

    Uniformly distributed mass, from teleportation and dangling nodes, is routed through a virtual node whose
    outgoing transitions are the mean of all nodes' transitions. Each iteration then needs only one join and
    one aggregation, with no global total to compute in between.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, entering)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("weight_out"), F.sum("entering").alias("weight_in"))
    )
    node_count = max(nodes.count(), 1)
    edge_transitions = edges.join(nodes, edges["source"] == nodes["node"]).select(
        "node", "target", (col("weight") / col("weight_out") * damping).alias("share")
    )
    teleports = nodes.select(
        "node",
        lit(_UNIFORM_MASS_NODE),
        when(col("weight_out") > 0, 1 - damping).otherwise(1.0),
    )
    node_transitions = edge_transitions.union(teleports)
    uniform_transitions = node_transitions.groupBy(
        lit(_UNIFORM_MASS_NODE), "target"
    ).agg(F.sum("share") / node_count)
    transitions = broadcast_if_small(node_transitions.union(uniform_transitions))

    ranks = edges.sparkSession.range(1).select(
        lit(_UNIFORM_MASS_NODE).alias("node"), lit(1.0).alias("mass")
    )
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(ranks, "node").groupBy(
            col("target").alias("node")
        )
        ranks = contributions.agg(expr("sum(mass * share) AS mass"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = materialize(ranks)

    uniform_mass = (
        ranks.filter(col("node") == _UNIFORM_MASS_NODE).select("mass").scalar()
    )
    score = coalesce("mass", lit(0.0)) + uniform_mass / node_count
    return nodes.join(ranks, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def label_successor_components(pointers: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`. Every node must have exactly one `successor`, possibly itself.

    Each component contains exactly one cycle. Pointer jumping tracks the minimum node ID visited until every
    node has the same label as its successor. A chain of n nodes converges in about log2(n) iterations.
    """
    state = materialize(
        pointers.selectExpr("node", "successor", "successor AS ahead", "node AS least")
    )
    while True:
        jump_targets = state.selectExpr(
            "node AS ahead", "ahead AS further", "least AS later"
        )
        state = materialize(
            state.join(jump_targets, "ahead").selectExpr(
                "node",
                "successor",
                "further AS ahead",
                "least(least, later) AS least",
                "later AS component",
            )
        )
        successor_labels = state.selectExpr("node AS successor", "component")
        if state.join(
            successor_labels, ["successor", "component"], "left_anti"
        ).isEmpty():
            return state.select("node", "successor", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum `cost` to every other reachable node, with ties broken by `hops`.

    Edges must have a positive integer `cost`. Each iteration adds one edge to only those paths that improved
    in the previous iteration.
    """
    next_edges = broadcast_if_small(
        edges.selectExpr("source AS target", "target AS beyond", "cost AS step")
    )
    paths = edges.selectExpr(
        "source", "source AS target", "0L AS cost", "0 AS hops"
    ).distinct()
    frontier, hops = paths, 0
    while not frontier.isEmpty():
        extended = frontier.join(next_edges, "target").selectExpr(
            "source", "beyond", "cost + step", "hops + 1"
        )
        best_paths = (
            paths.union(extended)
            .groupBy("source", "target")
            .agg(expr("min(struct(cost, hops)) AS best"))
        )
        paths = materialize(best_paths.select("source", "target", "best.*"))
        hops += 1
        frontier = paths.filter(col("hops") == hops)
    return paths.filter("hops > 0")
