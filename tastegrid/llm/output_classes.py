"""Cluster subwords into output classes, predictable from context, by the texts they occur in.

A text's profile is a histogram of its token ids over a few bins, and a subword's signature is the
mean profile of the texts containing it. Subwords from the same language or register have similar
signatures and are clustered with k-means. Each task emits at most one row per vocabulary id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tastegrid.kernels.arrays import from_matrix, to_matrix
from tastegrid.llm.subwords import WordEncoder
from tastegrid.llm.texts import lengths_to_offsets, factorize_ids, parent_indices

N_BINS = 32
KMEANS_ITERATIONS = 15
# Number of texts per dense term-document count matrix.
TEXTS_PER_TABLE = 32


def learn_classes(
    docs: DataFrame, encoder: WordEncoder, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the class of each token id. Word-initial tokens get the lower half of the classes.

    ``weights`` must be positive. Unseen ids all share one signature. With empty input, the classes
    are contiguous runs of equal weight.
    """
    signatures = _compute_signatures(docs, encoder)
    classes = np.zeros(len(weights), np.intp)
    half = n_classes // 2
    for mask, offset, size in (
        (encoder.opens, 0, half),
        (~encoder.opens, half, n_classes - half),
    ):
        classes[mask] = offset + weighted_kmeans(signatures[mask], weights[mask], size)
    return classes


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means from equal-weight initial clusters. Ties keep the current label."""
    labels = _bisect_by_principal_axis(points, weights, k)
    rows = np.arange(len(points))
    for _ in range(KMEANS_ITERATIONS):
        membership = (labels == np.arange(k)[:, None]) * weights
        centroids = (
            membership
            @ points
            / np.maximum(membership.sum(axis=1, keepdims=True), 1e-9)
        )
        distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
        distances[rows, labels] -= 1e-12
        labels = distances.argmin(axis=1)
    return labels


def accumulate_profiles(sums: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
    """For each token in ``ids``, add its text's profile to that id's row of ``sums`` in place."""
    offsets = lengths_to_offsets(counts)
    for start in range(0, len(counts), TEXTS_PER_TABLE):
        lengths = counts[start : start + TEXTS_PER_TABLE]
        chunk_ids = ids[offsets[start] : offsets[start + len(lengths)]]
        n_texts = len(lengths)
        (unique_ids, codes), text_indices = factorize_ids(
            chunk_ids.astype(np.intp), len(sums)
        ), parent_indices(lengths)
        term_counts = np.bincount(
            codes * n_texts + text_indices, minlength=len(unique_ids) * n_texts
        )
        bin_counts = np.bincount(
            text_indices * N_BINS + chunk_ids % N_BINS, minlength=n_texts * N_BINS
        )
        profiles = bin_counts.reshape(n_texts, N_BINS) / np.maximum(lengths, 1)[:, None]
        sums[unique_ids] += term_counts.reshape(-1, n_texts).astype(float) @ profiles


def _bisect_by_principal_axis(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return labels for ``k`` clusters formed by recursive bisection on the principal axis."""
    labels = np.zeros(len(points), np.intp)
    if k > 1 and len(points) > 1:
        centred = points - np.average(points, axis=0, weights=weights)
        axis = np.linalg.eigh((centred.T * weights) @ centred).eigenvectors[:, -1]
        order = np.argsort(centred @ axis, kind="stable")
        split_index = np.searchsorted(
            np.cumsum(weights[order]), weights.sum() * (k // 2) / k
        )
        low, high = np.split(order, [max(split_index, 1)])
        labels[low] = _bisect_by_principal_axis(points[low], weights[low], k // 2)
        labels[high] = k // 2 + _bisect_by_principal_axis(
            points[high], weights[high], k - k // 2
        )
    return labels


def _compute_signatures(docs: DataFrame, encoder: WordEncoder) -> np.ndarray:
    """Return square roots of the mean profiles, so Euclidean distance is Hellinger distance."""
    n_ids = len(encoder.opens)

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_ids, N_BINS))
        for batch in batches:
            for ids, counts in encoder.encode(batch["text"]):
                accumulate_profiles(sums, ids, counts)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch({"id": seen, "sums": from_matrix(sums[seen])})

    partial_sums = docs.select("text").mapInArrow(
        sum_profiles, "id bigint, sums array<double>"
    )
    bin_sums = array(*(F.sum(col("sums")[i]) for i in range(N_BINS)))
    totals = partial_sums.groupBy("id").agg(bin_sums.alias("sums")).toArrow()
    sums = np.zeros((n_ids, N_BINS))
    sums[totals["id"].to_numpy()] = to_matrix(totals["sums"], N_BINS)
    # Smooth with a 0.5 pseudocount of the average profile to shrink rare ids toward the mean.
    sums += (sums.sum(axis=0) + 1) / (sums.sum() + N_BINS) / 2
    return np.sqrt(sums / sums.sum(axis=1, keepdims=True))
