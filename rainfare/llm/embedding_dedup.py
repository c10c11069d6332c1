"""Exact near-duplicate detection for embeddings, using tiled comparisons in the principal-axis basis.

Unit vectors are rotated so that their leading dimensions carry the most energy. Each tile pair first computes partial
dot products over those dimensions. By Cauchy-Schwarz, the rest add at most the product of the two suffix norms, so
rows and columns that cannot reach the threshold are pruned, with an early exit if none remain. The remaining
candidates are verified by computing cosine similarity on the original vectors in double precision.

Identical vectors are deduplicated into one weighted node. Nodes are range-partitioned along the first axis into bands
of bounded size, which are written once. Each task is assigned band pairs that are close enough on that axis and reads
them directly, so vectors are never replicated in a shuffle. A task splits its bands into tiles along the second axis,
skips distant tile pairs, and returns neighbour counts and a spanning forest rather than every matching pair. Compute
cost is still quadratic in the number of vectors within the search radius on those two axes.

Edge cases: vectors rejected by `validate_vectors` match nothing. Every input row produces one output row. Duplicate
rows count as separate vectors, so they match each other. A null id is never used as a component id and is never kept.
Columns other than `vec_id` and `embedding` are ignored, regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from rainfare.llm.batches import map_column, iter_rows
from rainfare.llm.components import DisjointSets, with_component_ids
from rainfare.llm.vectors import (
    as_matrix,
    block_rows,
    normalize_rows,
    rescale_rows,
    validate_vectors,
)
from rainfare.operators.lookup import join_lookup
from rainfare.operators.ranking import assign_sequential_ids
from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import materialize, create_scratch_folder
from rainfare.tasks import RecordBatches, map_batches

MIN_COSINE = 0.95

_TILE_ROWS = 384
# Fractions of the dimensions after which a tile checks its upper bounds and prunes candidates.
_CHECKPOINTS = (0.25, 0.5)


def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, band_rows: int | None = None
) -> DataFrame:
    """Cluster near-duplicates by linking all vectors with a cosine similarity of at least `min_cosine`.

    Returns, per input row: `vec_id`; `n_links`, the number of other rows it matches directly; `component_id`, the
    smallest id in its connected component; and `kept`, whether the row has that id. `band_rows` overrides the number
    of vectors per band.
    """
    vectors, dimensions = validate_vectors(embeddings)
    vector_hash = struct(
        xxhash64("vector").alias("high"), xxhash64(lit(0), "vector").alias("low")
    )
    distinct_df = materialize(
        vectors.dropna(subset="vector")
        .groupBy("vector")
        .agg(count("*").alias("copies"))
    )
    comparator = _BandComparator(principal_axes(distinct_df, dimensions), min_cosine)
    nodes = _assign_bands(distinct_df, comparator.axes, band_rows)

    matches = materialize(_compare_bands(nodes, comparator))
    neighbour_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = coalesce("partners", lit(0)) + col("copies") - 1
    link_counts = nodes.join(neighbour_counts, "node", "left").select(
        vector_hash.alias("content"), "node", n_links.alias("n_links")
    )

    valid_df = vectors.dropna(subset="vector").select(
        "vec_id", vector_hash.alias("content")
    )
    valid_df = join_lookup(valid_df, link_counts, "content", spread_by="vec_id").drop(
        "content"
    )
    clustered_df = with_component_ids(
        valid_df, matches.filter("node != root").select("node", "root"), "vec_id"
    ).drop("node")
    invalid_df = vectors.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_representative = coalesce(col("vec_id") == col("component_id"), lit(False))
    return clustered_df.unionByName(invalid_df).withColumn("kept", is_representative)


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as orthonormal columns, by descending eigenvalue.

    The vectors are not mean-centred, so the rotation preserves their inner products.
    """

    def compute_second_moments(batches: RecordBatches) -> RecordBatches:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit_vectors = normalize_rows(as_matrix(batch["vector"], dimensions))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    partial_moments = map_batches(
        vectors.select("vector"), compute_second_moments, "cell long, moment double"
    )
    sums = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros(dimensions**2)
    moments[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return (
        np.linalg.eigh(moments.reshape(dimensions, dimensions))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _assign_bands(
    distinct_df: DataFrame, axes: np.ndarray, band_rows: int | None
) -> DataFrame:
    """Assign sequential `node` ids along the first axis and group every `band_rows` nodes into a `band`."""
    first_axis = axes[:, 0].copy()

    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            normalize_rows(as_matrix(vectors, len(first_axis))) @ first_axis
        )

    projected_df = distinct_df.withColumn(
        "lead", map_column(col("vector"), project_onto_first_axis, "double")
    )
    nodes, n_nodes = assign_sequential_ids(projected_df, "node", 0, ["lead"])
    # By default, aim for about one band pair per task.
    target_bands = math.ceil(
        math.sqrt(2 * get_shuffle_partitions(distinct_df.sparkSession))
    )
    return nodes.withColumn(
        "band",
        expr(f"node DIV {band_rows or block_rows(n_nodes, len(axes), target_bands)}"),
    )


def _compare_bands(nodes: DataFrame, comparator: _BandComparator) -> DataFrame:
    """Run `_BandComparator.link` on each band and on every band pair within the search radius."""
    location = create_scratch_folder(nodes.sparkSession, "bands") / "nodes"
    nodes.drop("lead").withColumn("part", col("band")).write.parquet(
        location.uri, partitionBy="part"
    )
    folder = location.for_tasks()

    def read_band(band: int) -> pa.Table:
        return pq.read_table(
            f"{folder.root}/part={band}",
            filesystem=folder.file_system,
            use_threads=False,
        )

    def compare_pairs(batches: RecordBatches) -> RecordBatches:
        for pair in iter_rows(batches):
            yield from comparator.link(
                pa.concat_tables(map(read_band, {pair["band"], pair["other"]}))
            ).to_batches()

    return map_batches(
        _band_pairs(nodes, comparator.reach),
        compare_pairs,
        "node long, root long, partners long",
    )


def _band_pairs(nodes: DataFrame, radius: float) -> DataFrame:
    """Pair each `band` with itself and every later `other` band within `radius`. Collects one row per band."""
    bounds = (
        nodes.groupBy("band")
        .agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
        .toArrow()
        .sort_by("band")
    )
    last_band = (
        np.searchsorted(
            bounds["low"].to_numpy(), bounds["high"].to_numpy() + radius, side="right"
        )
        - 1
    )
    spark = nodes.sparkSession
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    bands = spark.createDataFrame(pa.table({"band": bounds["band"], "last": last_band}))
    return bands.select(
        "band", explode(sequence("band", "last")).alias("other")
    ).repartition(n_partitions)


@dataclass(frozen=True)
class _BandComparator:
    axes: np.ndarray
    min_cosine: float

    @property
    def slack(self) -> float:
        """A tolerance that exceeds the rounding error of a bound computed in single precision."""
        return 4 * (len(self.axes) + 2) * float(np.finfo(np.float32).eps)

    @property
    def reach(self) -> float:
        """The search radius: the maximum distance between two matching unit vectors along any axis."""
        return math.sqrt(max(0, 2 - 2 * self.min_cosine)) + self.slack

    def link(self, table: pa.Table) -> pa.Table:
        """Match nodes within one band or across two.

        Returns each matched `node`, the smallest node in its local component (`root`), and its neighbour count
        including duplicates (`partners`).
        """
        table = table.sort_by("node")
        nodes, copies, bands = (
            table[name].to_numpy() for name in ("node", "copies", "band")
        )
        neighbour_counts = np.zeros(len(nodes), np.int64)
        components = DisjointSets(len(nodes))
        for rows, columns, adjacency in _Cell(
            as_matrix(table["vector"], len(self.axes)), self
        ).links(bands):
            neighbour_counts[rows] += adjacency @ copies[columns]
            neighbour_counts[columns] += copies[rows] @ adjacency
            left, right = np.nonzero(
                adjacency
                & (components.roots(rows)[:, None] != components.roots(columns))
            )
            components.join(rows[left], columns[right])
        return pa.table(
            {
                "node": nodes,
                "root": nodes[components.roots()],
                "partners": neighbour_counts,
            }
        ).filter(neighbour_counts > 0)


@dataclass(frozen=True)
class _Tile:
    """A subset of a cell's rows, with their bounding box on the first two axes."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def distance(self, other: _Tile) -> float:
        return np.linalg.norm(
            np.maximum(self.low - other.high, other.low - self.high).clip(min=0)
        )


class _Cell:
    """The vectors of one or two bands, rotated and split by dimension into pruning stages."""

    def __init__(self, matrix: np.ndarray, comparator: _BandComparator):
        self._comparison = comparator
        self._vectors = rescale_rows(matrix)
        self._squares = np.einsum("ij,ij->i", self._vectors, self._vectors)
        rotated = (normalize_rows(matrix) @ comparator.axes).astype(np.float32)
        self._plane = rotated[:, :2].copy()
        boundaries = sorted(
            {0, *(math.ceil(fraction * matrix.shape[1]) for fraction in _CHECKPOINTS)}
        )
        self._stages = [
            (rotated[:, start:stop].copy(), np.linalg.norm(rotated[:, stop:], axis=1))
            for start, stop in pairwise(boundaries)
        ]

    def links(
        self, bands: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, columns, adjacency matrix) across two bands or within a single one, reporting each edge once."""
        band_tiles = [
            self._tiles(np.flatnonzero(bands == band)) for band in np.unique(bands)
        ]
        for left, right in (
            product(*band_tiles)
            if len(band_tiles) == 2
            else combinations_with_replacement(band_tiles[0], 2)
        ):
            if left.distance(right) <= self._comparison.reach:
                rows, columns, candidates = self._survivors(left, right)
                if len(rows):
                    yield rows, columns, candidates & (
                        self._cosines(rows, columns) >= self._comparison.min_cosine
                    )

    def _tiles(self, indices: np.ndarray) -> list[_Tile]:
        sorted_by_second_axis = indices[np.argsort(self._plane[indices, -1])]
        chunks = np.array_split(
            sorted_by_second_axis, math.ceil(len(indices) / _TILE_ROWS)
        )
        return [
            _Tile(rows, self._plane[rows].min(axis=0), self._plane[rows].max(axis=0))
            for rows in chunks
        ]

    def _survivors(
        self, left: _Tile, right: _Tile
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune pairs by their cosine upper bound and return the remaining rows, columns and candidate mask."""
        rows = left.rows
        columns = right.rows
        partial_dot = np.float32(0)
        for stage_vectors, suffix_norms in self._stages:
            partial_dot = stage_vectors[rows] @ stage_vectors[columns].T + partial_dot
            upper_bound = np.outer(suffix_norms[rows], suffix_norms[columns])
            upper_bound += partial_dot
            candidates = (
                upper_bound >= self._comparison.min_cosine - self._comparison.slack
            )
            if left is right:
                candidates &= rows[:, None] < columns
            row_mask = candidates.any(axis=1)
            column_mask = candidates.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_dot = partial_dot[row_mask][:, column_mask]
            candidates = candidates[row_mask][:, column_mask]
            if not len(rows):
                break
        return rows, columns, candidates

    def _cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        norm_products = np.sqrt(np.outer(self._squares[rows], self._squares[columns]))
        return self._vectors[rows] @ self._vectors[columns].T / norm_products
