"""Distributed connected components for graphs too large for a single machine.

Each iteration contracts the edges within a partition into stars, then repoints every node from its root to that
root's own root. These are the small-star and large-star steps of Kiveris et al. (2014), so a chain of any length
converges in a logarithmic number of iterations, and the edge count never grows.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from rainfare.operators.lookup import join_lookup
from rainfare.sources.scratch import materialize
from rainfare.tasks import RecordBatches, map_batches

EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_IN_MEMORY = 1 << 20


class DisjointSets:
    """Vectorized union-find over the integers in `range(size)`. Each set's root is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = np.split(self.roots(np.concatenate([left, right])), 2)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self, members: np.ndarray | slice = slice(None)) -> np.ndarray:
        while True:
            parents = self._parent[members]
            grandparents = self._parent[parents]
            if np.array_equal(parents, grandparents):
                return grandparents
            self._parent[members] = grandparents


def contract_to_stars(edges: Iterable[tuple[np.ndarray, np.ndarray]]) -> RecordBatches:
    """Yield `EDGE_SCHEMA` star edges that preserve connectivity, with at most one per node per buffer flush."""
    buffer, edge_count = [], 0
    for left, right in edges:
        buffer.append(np.stack([left, right]))
        edge_count += len(left)
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    union_find = DisjointSets(len(nodes))
    union_find.join(*node_indices.reshape(endpoints.shape))
    roots = nodes[union_find.roots()]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract(batches: RecordBatches) -> RecordBatches:
    return contract_to_stars(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given `EDGE_SCHEMA` edges, return one row per non-root node with its root, the smallest node in its component.

    Edges are partitioned by their larger endpoint, so the centre of a huge star is spread across tasks to avoid skew.
    """
    while True:
        stars = materialize(
            map_batches(
                edges.repartition(greatest("node", "root")), _contract, EDGE_SCHEMA
            )
        )
        root_updates = materialize(_find_root_updates(stars))
        if root_updates.isEmpty():
            return stars
        joined_df = join_lookup(stars, root_updates, "root", spread_by="node")
        edges = joined_df.select("node", coalesce("next_root", "root").alias("root"))


def _find_root_updates(stars: DataFrame) -> DataFrame:
    """Return the smallest root of each node where stars overlap: a leaf that has multiple roots or is also a root."""
    leaves = stars.select(col("node").alias("root"), col("root").alias("next_root"))
    centres = stars.select("root", lit(None).cast("long").alias("next_root"))
    star_count = count("next_root") + F.max(col("next_root").isNull().cast("long"))
    nodes = (
        leaves.union(centres)
        .groupBy("root")
        .agg(F.min("next_root").alias("next_root"), star_count.alias("roles"))
    )
    return nodes.filter("roles > 1").drop("roles")


def with_component_ids(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add `component_id`: the smallest id among the rows whose `node` is the same or reachable through `edges`.

    Null ids are ignored. `node` must not be null.
    """
    rooted_df = join_lookup(
        df, find_component_roots(edges), "node", spread_by=id_column
    )
    rooted_df = materialize(rooted_df.withColumn("root", coalesce("root", "node")))
    components = rooted_df.groupBy("root").agg(
        F.min(id_column).alias("least_id"), count("*").alias("members")
    )
    labelled_df = join_lookup(
        rooted_df,
        components.filter("members > 1").drop("members"),
        "root",
        spread_by=id_column,
    )
    return labelled_df.select(
        *df.columns, coalesce("least_id", id_column).alias("component_id")
    )
