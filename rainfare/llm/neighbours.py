"""Approximate nearest neighbour search using randomly rotated one-bit quantization (Gao and Long, 2024).

Each vector is assigned to the inverted list of its nearest centroid. Its residual from that centroid is normalized,
randomly rotated and stored as one sign bit per dimension. Each code has two correction factors: `radius`, the residual
norm, and `alignment`, the cosine similarity between the rotated residual and the code. Distances are estimated from
popcounts against a query quantized to four bits, with an error bound that holds with high probability. Only candidates
whose lower bound does not exceed the k-th exact distance are reranked using the original vectors. The error shrinks
with the radius, so the codes also distinguish near duplicates. Exact duplicates share one code.

Queries are sorted by list and split into blocks of bounded size. Each task maintains the running top-k for one block
while reading its stripe (a subset of the index files), so the index is neither broadcast nor shuffled. A query scans
its assigned list first, then every list that could contain a closer vector. On unclustered data, this is a full scan.

Edge cases: rows with a null id, or a vector that `validate_vectors` rejects, are ignored. Rows are deduplicated by id,
keeping the minimum vector. Distance ties are broken by the smaller id. Self-matches are excluded, and an empty table
returns no rows. Columns other than `vec_id` and `embedding` are ignored, regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    sequence,
)

from rainfare.llm.batches import to_list_array, map_column
from rainfare.llm.inverted_lists import (
    LIST_ROWS,
    MAX_SAMPLE,
    distances_to_list,
    fit_centroids,
    assign_to_lists,
)
from rainfare.llm.saving import load_fields, save_fields
from rainfare.llm.vectors import as_matrix, block_rows, normalize_rows, validate_vectors
from rainfare.operators.lookup import join_lookup
from rainfare.operators.ranking import assign_sequential_ids
from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import materialize, create_scratch_folder
from rainfare.sources.storage import Location, TaskFolder

# Minimum code length. Shorter codes are padded because the error scales with 1 / sqrt(bits).
MIN_CODE_BITS = 256
# The width of the error bound in standard deviations. At 3, about one bound in a thousand is too tight.
CONFIDENCE = 3.0

_QUERY_BITS = 4
_CODES_PER_BATCH = 1 << 14
_CODE_SCHEMA = "list long, code array<long>, radius double, alignment double"


@dataclass(frozen=True)
class OneBitQuantizer:
    """Inverted list centroids, and a random rotation with one orthonormal row per dimension and one column per bit."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroids: np.ndarray, min_bits: int, seed: int) -> OneBitQuantizer:
        dimensions = centroids.shape[1]
        bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
        return cls(
            centroids,
            np.linalg.qr(
                np.random.default_rng(seed).standard_normal((bits, dimensions))
            ).Q.T,
        )

    @property
    def dimensions(self) -> int:
        return self.rotation.shape[0]

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def polar(
        self, matrix: np.ndarray, lists: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms and rotated unit directions of the rows' residuals from the centroids of `lists`."""
        residuals = matrix - self.centres[lists]
        return (
            np.linalg.norm(residuals, axis=1),
            normalize_rows(residuals) @ self.rotation,
        )

    def homes(self, vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_to_lists(as_matrix(vectors, self.dimensions), self.centres)
        )

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        lists = self.homes(vectors).to_numpy()
        radii, rotated = self.polar(as_matrix(vectors, self.dimensions), lists)
        words = np.packbits(rotated > 0, axis=1).view(np.int64)
        codes = to_list_array(np.arange(len(words) + 1) * words.shape[1], words.ravel())
        alignments = np.where(
            radii > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits), 1.0
        )
        return pa.StructArray.from_arrays(
            [lists, codes, radii, alignments], ["list", "code", "radius", "alignment"]
        )


class CodeBlock:
    """A batch of index codes, prepared for distance estimation."""

    def __init__(self, rows: pa.RecordBatch, bits: int):
        self._bits = bits
        words = rows["code"].flatten().to_numpy().view(np.uint64)
        self._words = np.ascontiguousarray(words.reshape(rows.num_rows, -1).T)
        self._ones = np.bitwise_count(self._words).sum(axis=0)
        self._radii = rows["radius"].to_numpy()
        self._alignments = rows["alignment"].to_numpy()
        self._code_variances = np.maximum(1 - self._alignments**2, 0) / (bits - 1)

    def estimate(
        self, radius: float, direction: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the squared distances and their standard errors for a query in the form returned by `polar`."""
        min_value = direction.min()
        step = np.ptp(direction) / (2**_QUERY_BITS - 1)
        levels = np.rint((direction - min_value) / (step or 1)).astype(np.uint8)
        level_sums = np.zeros(len(self._ones), np.int32)
        for bit in range(_QUERY_BITS):
            bit_plane = np.packbits(levels >> bit & 1).view(np.uint64)
            level_sums += (
                np.bitwise_count(self._words & bit_plane[:, None]).sum(
                    axis=0, dtype=np.int32
                )
                << bit
            )
        masked_sums = step * level_sums + min_value * self._ones
        total = step * levels.sum() + min_value * self._bits
        dot_products = (2 * masked_sums - total) / math.sqrt(self._bits)
        scale = 2 * radius * self._radii / self._alignments
        return self._radii**2 + radius**2 - scale * dot_products, scale * np.sqrt(
            self._code_variances + step**2 / 12
        )


class OneBitIndex:
    """A persisted index and its quantizer.

    `rows` stores each distinct `vector` with its minimum `vec_id`, `code`, `radius` and `alignment`, partitioned by
    `list`. `copies` maps each `vec_id` that has a duplicate vector to that minimum id, `first_id`.
    """

    def __init__(self, location: Location):
        self.location = location
        self.quantizer = OneBitQuantizer(**load_fields(location / "quantizer.npz"))

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        location: Location | None = None,
        min_bits: int = MIN_CODE_BITS,
        list_rows: int = LIST_ROWS,
        max_sample: int = MAX_SAMPLE,
        seed: int = 0,
    ) -> OneBitIndex:
        """Index all valid rows in a new folder at `location`, or in scratch space by default.

        At most `max_sample` vectors are collected to fit the centroids, targeting about `list_rows` rows per list.
        """
        location = location or create_scratch_folder(embeddings.sparkSession, "index")
        validated_df, dimensions = validate_vectors(embeddings)
        vectors_df = _with_min_vector(validated_df)
        id_bounds = F.min("vec_id").alias("vec_id"), F.max("vec_id").alias("last_id")
        distinct_df = materialize(vectors_df.groupBy("vector").agg(*id_bounds))
        duplicate_vectors_df = distinct_df.filter("vec_id < last_id").select(
            "vector", col("vec_id").alias("first_id")
        )
        duplicate_rows_df = join_lookup(
            vectors_df, duplicate_vectors_df, "vector", spread_by="vec_id", how="inner"
        )
        duplicate_rows_df.select("first_id", "vec_id").distinct().write.parquet(
            (location / "copies").uri
        )

        centroids = fit_centroids(distinct_df, dimensions, list_rows, max_sample, seed)
        quantizer = OneBitQuantizer.around(centroids, min_bits, seed)
        encoded_df = distinct_df.withColumn(
            "coded", map_column(col("vector"), quantizer.encode, _CODE_SCHEMA)
        )
        # Including the id in the range partitioning key spreads a large list across multiple tasks.
        index_df = encoded_df.select("vec_id", "vector", "coded.*").repartitionByRange(
            "list", "vec_id"
        )
        index_df.write.parquet((location / "rows").uri, partitionBy="list")
        save_fields(quantizer, location / "quantizer.npz")
        return cls(location)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = CONFIDENCE,
        queries_per_block: int | None = None,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each row in `queries`, which has the indexed table's columns.

        The result has `query_id`, `rank` (starting at 1), `vec_id` and `score` (the exact Euclidean distance).
        """
        # Fetch one extra neighbour, since the results may include a self-match.
        neighbours_df = materialize(
            self._nearest_vectors(queries, k + 1, confidence, queries_per_block)
        )
        ids = explode(coalesce("ids", array("first_id"))).alias("vec_id")
        candidates_df = join_lookup(
            neighbours_df, self._least_ids(k + 1), "first_id", spread_by="query_id"
        ).select("query_id", ids, "score")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.filter("vec_id != query_id").select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)

    def _nearest_vectors(
        self, queries: DataFrame, k: int, confidence: float, block_size: int | None
    ) -> DataFrame:
        """Return each query's `k` nearest distinct vectors per stripe, identified by `first_id`."""
        dimensions = self.quantizer.dimensions
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        deduplicated_df = _deduplicate_by_id(validate_vectors(queries, dimensions)[0])
        assigned_df = deduplicated_df.withColumn(
            "list", map_column(col("vector"), self.quantizer.homes, "long")
        )
        numbered_df, num_queries = assign_sequential_ids(
            assigned_df, "number", 0, ["list", "vec_id"]
        )
        block_size = block_size or block_rows(num_queries, dimensions, num_partitions)

        rows_dir = self.location / "rows"
        files = sorted(
            (int(file.parent.name.removeprefix("list=")), file.name)
            for file in rows_dir.data_files()
        )
        # Split the index into only as many stripes as needed to use the tasks that query blocks alone would leave idle.
        num_stripes = max(
            1,
            min(
                math.ceil(num_partitions / max(1, math.ceil(num_queries / block_size))),
                len(files),
            ),
        )
        searcher = _IndexSearcher(
            self.quantizer,
            rows_dir.for_tasks(),
            [files[i::num_stripes] for i in range(num_stripes)],
            k,
            confidence,
        )
        replicated_df = numbered_df.select(
            "*",
            expr(f"number DIV {block_size}").alias("block"),
            explode(sequence(lit(0), lit(num_stripes - 1))).alias("stripe"),
        )
        groups = replicated_df.repartition(num_partitions, "block", "stripe").groupBy(
            "block", "stripe"
        )
        return groups.applyInArrow(
            lambda group: searcher.run(group),
            "query_id long, first_id long, score double",
        )

    def _least_ids(self, k: int) -> DataFrame:
        """Return the `k` smallest duplicate `ids` per `first_id`. Larger ids always lose the tie-break.

        Spark also applies the window limit before the shuffle, so no task receives all the rows of a skewed key.
        """
        duplicates_df = self.location.spark.read.schema(
            "first_id long, vec_id long"
        ).parquet((self.location / "copies").uri)
        rank = row_number().over(Window.partitionBy("first_id").orderBy("vec_id"))
        smallest_ids_df = duplicates_df.withColumn("place", rank).filter(
            col("place") <= k
        )
        return smallest_ids_df.groupBy("first_id").agg(
            collect_list("vec_id").alias("ids")
        )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _with_min_vector(vectors: DataFrame) -> DataFrame:
    """Return the valid rows, each with the minimum vector for its id. Only vectors of duplicate ids are aggregated."""
    duplicate_ids_df = vectors.groupBy("vec_id").count().filter("count > 1")
    valid_df = vectors.dropna()
    min_vectors_df = _deduplicate_by_id(
        join_lookup(
            valid_df, duplicate_ids_df, "vec_id", spread_by="vector", how="inner"
        )
    ).toDF("vec_id", "least")
    return join_lookup(
        valid_df, min_vectors_df, "vec_id", spread_by="vector"
    ).selectExpr("vec_id", "nvl(least, vector) AS vector")


class _TopKNeighbours:
    """The running top-k neighbours of one query, and the squared distance threshold for pruning candidates."""

    def __init__(self, query: np.ndarray, k: int):
        self._query, self._k = query, k
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0)
        self.limit = math.inf

    def meet(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        estimates: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        """Prune candidates by lower bound and rerank the rest, best estimates first to tighten the threshold early."""
        candidates = np.flatnonzero(~(lower_bounds > self.limit))
        if len(candidates) > self._k:
            candidates = candidates[np.argpartition(estimates[candidates], self._k)]
        for indices in (candidates[: self._k], candidates[self._k :]):
            if len(indices := indices[~(lower_bounds[indices] > self.limit)]):
                self._rerank(ids[indices], vectors[indices])

    def _rerank(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        ids = np.concatenate([self.ids, ids])
        distances = np.concatenate(
            [self.distances, np.sqrt(np.square(vectors - self._query).sum(axis=1))]
        )
        nearest = np.lexsort((ids, distances))[: self._k]
        self.ids, self.distances = ids[nearest], distances[nearest]
        if len(nearest) == self._k:
            self.limit = self.distances[-1] ** 2 * (1 + 1e-9)


@dataclass(frozen=True)
class _IndexSearcher:
    """Searches the index within a Spark task. Each stripe is a list of (list id, file name) pairs."""

    quantizer: OneBitQuantizer
    folder: TaskFolder
    stripes: list[list[tuple[int, str]]]
    k: int
    confidence: float

    def run(self, queries: pa.Table) -> pa.Table:
        """Return the nearest neighbours within one stripe for each query in a block."""
        query_vectors = as_matrix(queries["vector"], self.quantizer.dimensions)
        assigned_lists = queries["list"].to_numpy()
        results = np.array([_TopKNeighbours(query, self.k) for query in query_vectors])
        centroids = self.quantizer.centres
        files = self.stripes[queries["stripe"][0].as_py()]
        for list_id, file_name in files:
            self._scan(
                list_id,
                file_name,
                query_vectors[assigned_lists == list_id],
                results[assigned_lists == list_id],
            )
        for list_id, file_name in files:
            thresholds = np.array([top_k.limit for top_k in results])
            skip_mask = (assigned_lists == list_id) | (
                distances_to_list(
                    query_vectors, centroids[assigned_lists], centroids[list_id]
                )
                ** 2
                > thresholds
            )
            self._scan(
                list_id, file_name, query_vectors[~skip_mask], results[~skip_mask]
            )
        return pa.table(
            {
                "query_id": queries["vec_id"]
                .to_numpy()
                .repeat([len(top_k.ids) for top_k in results]),
                "first_id": np.concatenate([top_k.ids for top_k in results]),
                "score": np.concatenate([top_k.distances for top_k in results]),
            }
        )

    def _scan(
        self,
        list_id: int,
        file_name: str,
        query_vectors: np.ndarray,
        results: Sequence[_TopKNeighbours],
    ) -> None:
        """Scan one file of a list and update each query's top-k. The file is not opened if there are no queries."""
        if not len(query_vectors):
            return
        radii, rotated = self.quantizer.polar(query_vectors, list_id)
        with self.folder.open(f"list={list_id}/{file_name}") as file:
            for batch in pq.ParquetFile(file).iter_batches(
                _CODES_PER_BATCH, use_threads=False
            ):
                codes, ids = (
                    CodeBlock(batch, self.quantizer.bits),
                    batch["vec_id"].to_numpy(),
                )
                vectors = as_matrix(batch["vector"], self.quantizer.dimensions)
                for top_k, radius, direction in zip(results, radii, rotated):
                    estimates, errors = codes.estimate(radius, direction)
                    top_k.meet(
                        ids, vectors, estimates, estimates - self.confidence * errors
                    )
