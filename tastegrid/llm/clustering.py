"""K-means clustering of quantized embeddings using exact integer arithmetic.

Quantized components have low cardinality, so each iteration builds a per-dimension lookup table of
squared differences between the centroids and the distinct values in a chunk of vectors. A vector's
distances are the sum of one table row per dimension. Vectors are never shuffled: each iteration is
a single scan that emits partial sums per centroid and task. Integer addition is order-independent,
so results are deterministic regardless of partitioning or task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import count
from math import floor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2

from tastegrid.functions.vectors import is_valid_vector
from tastegrid.kernels.arrays import from_matrix, to_matrix

DIMENSIONS = 64
QUANTIZATION_SCALE = 256
NUM_CLUSTERS = 40
NUM_ITERATIONS = 5
SEED = 2

# Number of distances accumulated per chunk, small enough to fit in the CPU cache.
DISTANCES_PER_CHUNK = 1 << 17
# Doubles represent all integers below the distance limit exactly. Vectors that reach either limit
# fall back to Python's arbitrary-precision integers.
FAST_PATH_COMPONENT_LIMIT = 2.0**32
FAST_PATH_DISTANCE_LIMIT = 2.0**53
# Partial sums are split into limbs of this base so Spark can add them across tasks without overflow.
LIMB_BASE = 2**32


@dataclass(frozen=True)
class CentroidModel:
    """A k-means model whose ``centroids`` are Python integers, quantized as ``floor(scale * x)``.

    Only ``vec_id, embedding`` are read from the input. A vector is valid if it has the same
    dimension as the centroids and no null or non-finite components. Duplicate rows and rows with a
    null id are included. Components may have any magnitude.
    """

    centroids: np.ndarray
    scale: int = QUANTIZATION_SCALE

    @classmethod
    def fit(
        cls,
        embeddings_df: DataFrame,
        n_clusters: int = NUM_CLUSTERS,
        max_iterations: int = NUM_ITERATIONS,
        dimensions: int = DIMENSIONS,
        scale: int = QUANTIZATION_SCALE,
        seed: int = SEED,
    ) -> "CentroidModel":
        """Run Lloyd's algorithm over all vectors until convergence or ``max_iterations``.

        The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
        hash order. Null ids sort last, and ties are broken by embedding. With fewer vectors than
        ``n_clusters``, there is one centroid per vector. Empty input produces no centroids.
        """
        seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        candidates_df = _filter_valid_embeddings(embeddings_df, dimensions).orderBy(
            seeded_hash.asc_nulls_last(), "embedding"
        )
        initial_centroids = [row.embedding for row in candidates_df.take(n_clusters)]
        model = cls(
            _quantize_exact(np.reshape(initial_centroids, (-1, dimensions)), scale),
            scale,
        )
        for _ in range(max_iterations):
            previous = model
            model = model.improved(embeddings_df)
            if np.array_equal(model.centroids, previous.centroids):
                break
        return model

    def improved(self, embeddings_df: DataFrame) -> "CentroidModel":
        """Return a model with each centroid at its cluster's floored mean, unchanged if empty."""
        n_clusters, dimensions = self.centroids.shape
        limbs_df = (
            _filter_valid_embeddings(embeddings_df, dimensions)
            .select("embedding")
            .mapInArrow(
                self._sum_by_cluster, "cluster int, place int, digits array<bigint>"
            )
        )
        sum_expr = expr(
            f"array({', '.join(f'sum(digits[{i}])' for i in range(dimensions + 1))})"
        )
        totals = np.zeros((n_clusters, dimensions + 1), object)
        for cluster, limb_index, limb_sums in (
            limbs_df.groupBy("cluster", "place").agg(sum_expr).collect()
        ):
            totals[cluster] += np.array(limb_sums, object) * LIMB_BASE**limb_index
        sizes = totals[:, -1:]
        means = totals[:, :-1] // np.maximum(sizes, 1)
        return replace(self, centroids=np.where(sizes > 0, means, self.centroids))

    def assign(self, embeddings_df: DataFrame) -> DataFrame:
        """Assign each vector to its nearest centroid, returning ``vec_id, cluster, distance``.

        Ties go to the lowest cluster index. ``distance`` is the squared Euclidean distance, or null
        if it overflows a bigint.
        """
        valid_df = _filter_valid_embeddings(
            embeddings_df, self.centroids.shape[1]
        ).where(lit(len(self.centroids) > 0))
        id_type = valid_df.schema["vec_id"].dataType.simpleString()
        return valid_df.mapInArrow(
            self._assigned, f"vec_id {id_type}, cluster int, distance bigint"
        )

    def _placed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield chunks of rows with their quantized points, nearest clusters and distances."""
        n_clusters, dimensions = self.centroids.shape
        chunk_size = 1 + DISTANCES_PER_CHUNK // max(1, n_clusters)
        float_centroids = self.centroids.clip(
            -FAST_PATH_DISTANCE_LIMIT, FAST_PATH_DISTANCE_LIMIT
        ).astype(float)
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                vectors = to_matrix(chunk["embedding"], dimensions).astype(float)
                points = np.floor(
                    self.scale
                    * vectors.clip(
                        -FAST_PATH_COMPONENT_LIMIT, FAST_PATH_COMPONENT_LIMIT
                    )
                )
                clusters, distances = find_nearest_centroids(points, float_centroids)
                is_exact = (abs(points).max(axis=1) < FAST_PATH_COMPONENT_LIMIT) & (
                    distances < FAST_PATH_DISTANCE_LIMIT
                )
                exact_results = (
                    array[is_exact].astype(np.int64)
                    for array in (points, clusters, distances)
                )
                yield chunk.filter(is_exact), *exact_results
                if not is_exact.all():
                    points = _quantize_exact(vectors[~is_exact], self.scale)
                    yield chunk.filter(~is_exact), points, *find_nearest_centroids(
                        points, self.centroids
                    )

    def _sum_by_cluster(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each cluster's component sums followed by its point count, one row per limb."""
        totals = np.zeros(np.add(self.centroids.shape, (0, 1)), object)
        for _, points, clusters, _ in self._placed(batches):
            order = np.argsort(clusters)
            cluster_ids, starts, sizes = np.unique(
                clusters[order], return_index=True, return_counts=True
            )
            sums = np.column_stack([np.add.reduceat(points[order], starts), sizes])
            totals[cluster_ids] += sums.astype(object)

        cluster_ids = np.flatnonzero(totals[:, -1]).astype(np.int32)
        signs = np.sign(totals[cluster_ids])
        remaining = abs(totals[cluster_ids])
        for limb_index in count():
            if not remaining.any():
                return
            limbs = from_matrix((signs * (remaining % LIMB_BASE)).astype(np.int64))
            remaining = remaining // LIMB_BASE
            limb_indices = np.full_like(cluster_ids, limb_index)
            yield pa.record_batch(
                {"cluster": cluster_ids, "place": limb_indices, "digits": limbs}
            )

    def _assigned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, clusters, distances in self._placed(batches):
            overflows = distances > np.iinfo(np.int64).max
            distances = pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )
            columns = chunk["vec_id"], clusters.astype(np.int32), distances
            yield pa.record_batch(list(columns), ["vec_id", "cluster", "distance"])


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties) and its squared distance."""
    distances = np.zeros((len(points), len(centroids)), points.dtype)
    for point_values, centroid_values in zip(
        np.ascontiguousarray(points.T), centroids.T
    ):
        codes, unique_values = pd.factorize(point_values)
        lookup_table = np.subtract.outer(unique_values, centroid_values) ** 2
        distances += lookup_table.take(codes, axis=0)
    return distances.argmin(axis=1), distances.min(axis=1)


def summarize_clusters(assignments_df: DataFrame) -> DataFrame:
    """Return ``cluster, size, inertia``. Inertia is the exact distance sum, null if any is null."""
    inertia = "if(count(distance) = count(*), sum(cast(distance AS decimal(38))), NULL) AS inertia"
    return assignments_df.groupBy("cluster").agg(
        F.count("*").alias("size"), expr(inertia)
    )


def _filter_valid_embeddings(embeddings_df: DataFrame, dimensions: int) -> DataFrame:
    return embeddings_df.select("vec_id", "embedding").where(
        is_valid_vector("embedding", dimensions)
    )


def _quantize_exact(vectors: np.ndarray, scale: int) -> np.ndarray:
    def quantize(x: float) -> int:
        return floor(scale * (x if abs(x) < FAST_PATH_COMPONENT_LIMIT else Fraction(x)))

    return np.frompyfunc(quantize, 1, 1)(vectors)
