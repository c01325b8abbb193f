"""Test lookup-table k-means against a pure-Python integer version of Lloyd's algorithm."""

from collections import Counter
from fractions import Fraction
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from tastegrid.llm import queries, tables
from tastegrid.llm.clustering import CentroidModel
from tests.support import assert_same_rows, collect_rows, create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(
    rows: list[tuple], n_clusters: int = 40, dimensions: int = 64
) -> tuple[list, list]:
    """Return the centroids after five iterations and ``vec_id, cluster, distance`` per valid row."""

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    def sampling_key(row: tuple) -> tuple:
        return (
            "z" if row[0] is None else sha256(f"2:{row[0]}".encode()).hexdigest()
        ), row[1]

    points = [
        (vec_id, [floor(256 * Fraction(x)) for x in vector])
        for vec_id, vector, *_ in rows
        if len(vector or []) == dimensions
        and all(x is not None and isfinite(x) for x in vector)
    ]
    centroids = [point for _, point in sorted(points, key=sampling_key)[:n_clusters]]
    for _ in range(5):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ]


def build_expected_report(rows: list[tuple]) -> list[tuple]:
    centroids, assignments = reference_kmeans(rows)
    inertia, expected = Counter(), []
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    for vec_id, cluster, distance in assignments:
        sums = (
            n if n < 2**63 else None
            for n in (distance, inertia[cluster], inertia.total())
        )
        digest = sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
        expected.append((vec_id, cluster, *sums, digest))
    return expected


def random_rows(n_rows: int, dimensions: int = 64) -> list[tuple]:
    return list(
        enumerate(
            np.random.default_rng(1).normal(0, 0.2, (n_rows, dimensions)).tolist()
        )
    )


EDGE_CASE_ROWS = {
    "empty": [],
    "fewer vectors than clusters": [
        (1, [0.5] * 64),
        (2, [0.5] * 64),
        (None, [-0.001] * 64),
    ],
    "unusable, tied and repeated": [
        *random_rows(90),
        *random_rows(3) * 2,
        *((100 + n, [0.25] * 64) for n in range(60)),
        *((200, [special] + [0.0] * 63) for special in (None, nan, inf, -inf, -0.0)),
        *((201, vector) for vector in (None, [], [1.0] * 63, [1.0] * 100_000)),
    ],
    "outsized": [
        *random_rows(200),
        *((None, [large] * 64) for large in (1e5, -3e6, 2.0**24, 3e38, -1.7e308)),
    ],
}


def test_clusters_match_reference_on_sample_data(spark, data_dir):
    expected = build_expected_report(
        collect_rows(tables.read(spark, data_dir, "embeddings"))
    )
    assert_same_rows(queries.embedding_clusters(spark, data_dir), expected)


def test_fit_matches_reference_with_custom_sizes_and_partitioning(spark):
    rows = random_rows(500, dimensions=3)
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(7)
    model = CentroidModel.fit(embeddings_df, n_clusters=6, dimensions=3)
    centroids, assignments = reference_kmeans(rows, n_clusters=6, dimensions=3)
    assert model.centroids.tolist() == centroids
    assert_same_rows(model.assign(embeddings_df), assignments)
