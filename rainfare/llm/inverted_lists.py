"""Partition vectors into inverted lists (IVF) by nearest centroid, so that searches can prune distant lists."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rainfare.llm.vectors import as_matrix, normalize_rows

LIST_ROWS = 8192
MAX_SAMPLE = 32768

# Minimum and maximum number of training samples per centroid.
_MIN_SAMPLE_PER_LIST = 32
_MAX_SAMPLE_PER_LIST = 256
_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 2048


def fit_centroids(
    vectors: DataFrame, dimensions: int, list_rows: int, max_sample: int, seed: int
) -> np.ndarray:
    """Fit one k-means centroid per `list_rows` rows of `vec_id` and `vector`, sampling at most `max_sample` rows.

    If the sample is too small for that many centroids, fewer and longer lists are used. Rows are sampled by id hash,
    so the sample is independent of the file layout.
    """
    if not (n_vectors := vectors.count()):
        return np.zeros((1, dimensions))
    n_lists = max(1, min(n_vectors // list_rows, max_sample // _MIN_SAMPLE_PER_LIST))
    sample_size = min(max_sample, n_lists * _MAX_SAMPLE_PER_LIST)
    sample_key = pmod(xxhash64(lit(seed), "vec_id"), lit(n_vectors))
    sampled_df = (
        vectors.filter(sample_key < 2 * sample_size + _MIN_SAMPLE_PER_LIST)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    sample = as_matrix(sampled_df.toArrow()["vector"], dimensions)
    centroids = sample[:n_lists]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = assign_to_lists(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def assign_to_lists(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid."""
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.split(matrix, range(_ROWS_PER_BATCH, len(matrix), _ROWS_PER_BATCH))
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def distances_to_list(
    matrix: np.ndarray, assigned_centroids: np.ndarray, centroid: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each row's distance to the inverted list of `centroid`.

    That list lies beyond the hyperplane halfway between the row's assigned centroid and `centroid`.
    """
    return np.einsum(
        "ij,ij->i",
        (assigned_centroids + centroid) / 2 - matrix,
        normalize_rows(centroid - assigned_centroids),
    ).clip(min=0)
