"""Tests for embedding deduplication and nearest-neighbour search against a brute-force all-pairs reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainfare.llm import queries
from rainfare.llm.embedding_dedup import near_duplicate_vectors, principal_axes
from rainfare.llm.inverted_lists import (
    distances_to_list,
    fit_centroids,
    assign_to_lists,
)
from rainfare.llm.neighbours import CONFIDENCE, CodeBlock, OneBitIndex, OneBitQuantizer
from rainfare.llm.vectors import validate_vectors
from tests.building import values
from tests.llm.building import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def make_clustered_points(count: int, dimensions: int, noise: float) -> np.ndarray:
    """Generate vectors of varying norm in 40 clusters, with about a third in the first cluster and some exact duplicates."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, dimensions)) * np.geomspace(2, 0.3, dimensions)
    points = centroids[
        np.maximum(rng.integers(-20, 40, count), 0)
    ] + noise * rng.normal(size=(count, dimensions))
    points *= rng.uniform(0.5, 2, (count, 1))
    points[::25] = points[1]
    return points


def find_exact_neighbours(
    ids: np.ndarray, points: np.ndarray, query_id: int
) -> dict[int, float]:
    distances = np.linalg.norm(points - points[ids == query_id], axis=1)
    return {
        ids[i]: distances[i] for i in np.lexsort((ids, distances)) if ids[i] != query_id
    }


def assert_search_quality(
    results: list[tuple], ids: np.ndarray, points: np.ndarray, query_ids: list[int]
) -> None:
    hits = 0
    for query_id in query_ids:
        ground_truth, neighbours = find_exact_neighbours(ids, points, query_id), sorted(
            row[1:] for row in results if row[0] == query_id
        )
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert [score for _, _, score in neighbours] == pytest.approx(
            [ground_truth[vec_id] for _, vec_id, _ in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        hits += len(
            {vec_id for _, vec_id, _ in neighbours} & set(list(ground_truth)[:10])
        )
    assert len(results) == 10 * len(query_ids) and hits >= 0.99 * len(results)


@pytest.mark.parametrize(("min_cosine", "band_rows"), [(0.95, 150), (0.9, 1000)])
def test_edge_counts_and_components_match_brute_force(spark, min_cosine, band_rows):
    points = make_clustered_points(1500, 16, noise=0.35)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(points), dtype=bool
    )
    groups = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), groups[i], groups[i] == i) for i in range(len(points))
    ]
    assert 20 < len(set(groups.values())) < 1400
    result_df = near_duplicate_vectors(
        embeddings(spark, enumerate(points.tolist())), min_cosine, band_rows
    )
    assert sorted(values(result_df)) == expected


def test_invalid_vectors_are_isolated_and_duplicates_are_grouped(spark, as_if_large):
    valid_rows = [
        (20, [1e200, 1e199]),
        (21, [1e-200, 0.0]),
        (22, [-1.0, 0.0]),
        (22, [-1.0, -0.0]),
        (None, [-2.0, 0.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*enumerate(INVALID_VECTORS * 2), *valid_rows])
    )
    expected_duplicates = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 2, 22, True),
        (22, 2, 22, True),
        (None, 2, 22, False),
    ]
    expected = [
        (i, 0, i, True) for i in range(2 * len(INVALID_VECTORS))
    ] + expected_duplicates
    assert Counter(values(near_duplicate_vectors(df))) == Counter(expected)


def test_leading_principal_axes_capture_most_energy(spark):
    points = make_clustered_points(500, 16, noise=0.1)
    axes = principal_axes(
        *validate_vectors(embeddings(spark, enumerate(points.tolist())))
    )
    energy = np.square(
        points / np.linalg.norm(points, axis=1, keepdims=True) @ axes
    ).mean(axis=0)
    assert (
        np.allclose(axes.T @ axes, np.eye(16))
        and (np.diff(energy) <= 0).all()
        and energy[:4].sum() > 0.6
    )


def test_distance_estimates_are_unbiased_and_within_error_bounds():
    points = np.random.default_rng(2).normal(3, 1, (4000, 48))
    quantizer = OneBitQuantizer.around(
        points.mean(axis=0, keepdims=True), min_bits=256, seed=0
    )
    encoded_batch = pa.RecordBatch.from_struct_array(
        quantizer.encode(pa.array(points[1:].tolist()))
    )
    codes = CodeBlock(encoded_batch, quantizer.bits)
    [radius], [direction] = quantizer.polar(points[:1], lists=0)
    estimates, errors = codes.estimate(radius, direction)
    z_scores = (estimates - np.square(points[1:] - points[0]).sum(axis=1)) / errors
    assert abs(z_scores.mean()) < 0.1 and 0.8 < z_scores.std() < 1.1
    assert (np.abs(z_scores) < CONFIDENCE).mean() > 0.99


def test_query_finds_true_neighbours_on_sample(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    points = np.array(table["embedding"].to_pylist())
    results = values(queries.nearest_neighbours(spark, str(data_dir / "sf0.1")))
    assert_search_quality(results, ids, points, ids[ids % 100 == 0].tolist())


@pytest.mark.parametrize("list_rows", [40, 1000])
def test_multi_block_search_finds_neighbours_in_dense_clusters(
    spark, as_if_large, list_rows
):
    points = make_clustered_points(900, 70, noise=0.05)
    df = embeddings(spark, enumerate(points.tolist()))
    index = OneBitIndex.build(df, list_rows=list_rows)
    results = values(index.search(df.filter("vec_id % 5 = 0"), queries_per_block=100))
    assert_search_quality(results, np.arange(900), points, list(range(0, 900, 5)))


def test_distance_lower_bounds_hold_and_prune_most_inverted_lists(spark):
    points = make_clustered_points(1500, 16, noise=0.1)
    vectors_df, dimensions = validate_vectors(
        embeddings(spark, enumerate(points.tolist()))
    )
    centroids = fit_centroids(
        vectors_df, dimensions, list_rows=30, max_sample=1280, seed=0
    )
    list_ids = assign_to_lists(points, centroids)
    distances = np.linalg.norm(points[:300, None] - points, axis=2)
    lower_bounds = np.column_stack(
        [
            distances_to_list(points[:300], centroids[list_ids[:300]], centroid)
            for centroid in centroids
        ]
    )
    assert (
        len(centroids) == 40 and (lower_bounds[:, list_ids] <= distances + 1e-9).all()
    )
    assert (lower_bounds > np.sort(distances)[:, [10]]).mean() > 0.8


def test_duplicate_vectors_share_code_and_smallest_ids_rank_first(spark, folder):
    points = np.random.default_rng(3).integers(1, 4, (600, 3)).astype(float)
    points[::3] = points[0]
    df = embeddings(spark, enumerate(points.tolist()))
    ids = np.arange(600)
    query_ids = range(0, 600, 7)
    result_df = OneBitIndex.build(df, folder, list_rows=5).search(
        df.filter("vec_id % 7 = 0"), k=40
    )
    neighbours = {
        query_id: list(find_exact_neighbours(ids, points, query_id))[:40]
        for query_id in query_ids
    }
    expected = [
        (query_id, rank, vec_id)
        for query_id in query_ids
        for rank, vec_id in enumerate(neighbours[query_id], 1)
    ]
    assert sorted(values(result_df, "query_id", "rank", "vec_id")) == expected
    assert spark.read.parquet((folder / "rows").uri).count() == len(
        np.unique(points, axis=0)
    )


def test_saved_index_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(
    spark, folder
):
    valid_rows = [
        (30, [1.0, 1.0]),
        (22, [4.0, 5.0]),
        (22, [4.0, 5.0]),
        (21, [-2.0, -3.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*enumerate(INVALID_VECTORS), *valid_rows])
    )
    OneBitIndex.build(df, folder)
    result_df = OneBitIndex(folder).search(df.filter("vec_id NOT IN (21, 22)"))
    assert sorted(values(result_df)) == [(30, 1, 21, 5.0), (30, 2, 22, 5.0)]


def test_index_keeps_smallest_vector_for_duplicate_id(spark, as_if_large):
    df = embeddings(
        spark, [(1, [1.0]), (2, [9.0]), (2, [3.0]), (2, None), (3, [3.0]), (3, [3.0])]
    )
    assert sorted(values(OneBitIndex.build(df).search(df.filter("vec_id = 1")))) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    df = embeddings(spark, [])
    assert (
        values(near_duplicate_vectors(df))
        == values(OneBitIndex.build(df).search(df))
        == []
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        values(
            OneBitIndex.build(embeddings(spark, [])).search(
                embeddings(spark, [(1, [1.0])])
            )
        )
        == []
    )
