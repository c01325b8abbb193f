"""Test that ratings are replicated only to tasks where their user may have a matching user."""

import numpy as np

from tastegrid.operators import similarity
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.similarity import build_cosine_graph
from tests import brute_force
from tests.brute_force import as_rows
from tests.support import assert_same_rows, calls_of, create_df, watching_scratch


def test_most_low_overlap_user_pairs_are_pruned(spark):
    rng = np.random.default_rng(3)
    ratings = {}
    n_users = 300
    group_size = 5
    for user in range(n_users):
        group_products = range(user // group_size * 12, user // group_size * 12 + 12)
        for product in [*group_products, *rng.choice(range(-60, 0), 4, replace=False)]:
            ratings[user, int(product)] = float(rng.integers(1, 6))
    with calls_of(similarity, "meet") as calls:
        edges_df = build_cosine_graph(
            create_df(spark, as_rows(ratings)), limits=SkewLimits(hashed_ratings=2_400)
        )
    assert_same_rows(edges_df, brute_force.build_similarity_graph(ratings, 10))
    ((_, (route,)),) = calls
    n_candidate_pairs = route.rows.select("user_a", "user_b").distinct().count()
    assert n_candidate_pairs < len(brute_force.build_similarity_graph(ratings, 1)) / 4


def test_target_tasks_are_pruned_before_materialization(spark):
    rng, ratings = np.random.default_rng(4), {}
    for user in range(300):
        group_products = range(user // 5 * 12, user // 5 * 12 + 12)
        noise_products = rng.choice(range(-60, 0), 6, replace=False).tolist()
        ratings |= {
            (user, product): 1.0 + (user + product) % 5
            for product in [*group_products, *noise_products]
        }
    ratings_df = create_df(spark, as_rows(ratings))
    limits = SkewLimits(hashed_ratings=2_400)
    with watching_scratch() as writes:
        edges_df = build_cosine_graph(ratings_df, limits=limits)
    assert_same_rows(edges_df, brute_force.build_similarity_graph(ratings, 10))
    (routed_df,) = (
        stored_df for _, stored_df in writes if "tasks" in stored_df.columns
    )
    by_user_task = routed_df.selectExpr("user_b", "explode(tasks) AS task").groupBy(
        "user_b", "task"
    )
    assert by_user_task.count().selectExpr("min(count)").first()[0] >= 10
