"""Test SimHash fingerprints and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from tastegrid.llm import hamming, queries
from tests.support import assert_same_rows, configured, create_df


def find_near_duplicate_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for first, second in combinations(fingerprints, 2):
        if (
            (first ^ second) % 2**64
        ).bit_count() <= max_distance and first not in groups[second]:
            merged = groups[first] | groups[second]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize(
    ("max_distance", "limits"),
    [
        (4, hamming.IndexLimits(block_size=20, links_per_task=2_000)),
        (7, hamming.IndexLimits()),
    ],
)
def test_clusters_match_brute_force_with_skewed_buckets(spark, max_distance, limits):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(3, max_distance + 1))
        )
        fingerprints.append(
            rng.choice([fingerprints[0], fingerprints[1], fingerprints[-1]]) ^ flip_mask
        )
    signed_fingerprints = {fp - 2**63 for fp in fingerprints}

    fingerprints_df = create_df(
        spark, [(fp,) for fp in signed_fingerprints], "fingerprint bigint"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        clusters_df = hamming.cluster_fingerprints(
            fingerprints_df, max_distance, limits
        )
    groups = find_near_duplicate_groups(signed_fingerprints, max_distance).items()
    assert_same_rows(
        clusters_df, [(fp, min(group)) for fp, group in groups if len(group) > 1]
    )


@pytest.mark.parametrize("size", [1, 2, 3])
def test_key_sets_cover_every_four_position_subset(size):
    keys = [set(key) for key in hamming.covering_key_sets(4, size)]
    assert all(
        any(key <= set(subset) for key in keys) for subset in combinations(range(8), 4)
    )
