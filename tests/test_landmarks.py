"""Test that users are partitioned by a sample of their products but compared on all of them."""

from tastegrid.operators import homes
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.similarity import build_cosine_graph
from tests import brute_force
from tests.brute_force import as_rows
from tests.support import assert_same_rows, calls_of, create_df


def test_partition_assignment_samples_ratings_without_dropping_users(spark):
    # With only three products per group, many groups have no sampled (landmark) product.
    ratings = {
        (u, u // 3 * 3 + i): 1.0 + (u + i) % 5 for u in range(300) for i in range(3)
    }
    ratings_df = create_df(spark, as_rows(ratings))
    limits = SkewLimits(hashed_ratings=800)
    with calls_of(homes, "_commonest_home") as calls:
        edges_df = build_cosine_graph(ratings_df, 3, limits=limits)
    assert_same_rows(edges_df, brute_force.build_similarity_graph(ratings, 3))
    assert 0 < max(input_df.count() for input_df, _ in calls) < len(ratings) / 2
