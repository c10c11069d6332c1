"""Helpers for working with embeddings as Spark columns and as NumPy matrices on executors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, size, when

# Cap each block at 32 MB of float64 values, but keep it large enough that task startup overhead doesn't dominate.
_MAX_BLOCK_COMPONENTS = 1 << 22
_MIN_BLOCK_ROWS = 1024


def validate_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> tuple[DataFrame, int]:
    """Return a DataFrame of `vec_id` and the validated `embedding` as `vector`, along with the dimension count.

    `dimensions` defaults to the most common length among valid vectors. `vector` is null if the embedding is
    null, is all zeros, has a different length, or contains a null or non-finite component.
    """
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(embedding, lambda value: value != 0)
    if dimensions is None:
        length_counts = (
            embeddings.filter(is_valid)
            .select(size(embedding).alias("length"))
            .groupBy("length")
            .count()
        )
        most_common = length_counts.orderBy(desc("count"), desc("length")).first()
        dimensions = most_common.length if most_common else 1
    vector = when(is_valid & (size(embedding) == dimensions), embedding)
    return (
        embeddings.select(col("vec_id").cast("long"), vector.alias("vector")),
        dimensions,
    )


def block_rows(n_vectors: int, dimensions: int, target_blocks: int) -> int:
    """Return the number of vectors per block, aiming for `target_blocks` blocks that each fit in task memory."""
    rows_per_block = max(math.ceil(n_vectors / target_blocks), _MIN_BLOCK_ROWS)
    return min(rows_per_block, max(1, _MAX_BLOCK_COMPONENTS // dimensions))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 so squaring cannot overflow, using a power of two to avoid rounding."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    scaled = rescale_rows(matrix)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
