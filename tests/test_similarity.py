"""Tests that the similarity graph matches the brute-force reference under every partitioning strategy."""

import pytest

from tastegrid.operators import similarity
from tastegrid.operators.co_ratings import co_ratings
from tastegrid.operators.communities import connected_components
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.neighbors import (
    approximate_top_neighbors,
    top_neighbors_from_graph,
)
from tastegrid.operators.similarity import Overlaps, build_cosine_graph
from tests import brute_force
from tests.brute_force import as_rows, random_ratings
from tests.support import (
    assert_same_rows,
    calls_of,
    collect_rows,
    create_df,
    watching_scratch,
)

ALL_HOT_KEYS_LIMITS = SkewLimits(bestseller_raters=5, rows_per_salt=3)
BLOCKED_LIMITS = SkewLimits(
    5, long_history=100, rows_per_salt=20, hashed_ratings=300, task_pairs=2_000
)
SKEW_LIMIT_CASES = {
    "no bestseller": SkewLimits(),
    "one bestseller": SkewLimits(bestseller_raters=40),
    "only bestsellers": SkewLimits(bestseller_raters=0),
    "everything hot": ALL_HOT_KEYS_LIMITS,
    "too many to broadcast": SkewLimits(hashed_ratings=300),
    "too many and hot": BLOCKED_LIMITS,
}


def crowd(spark, n_users: int, last_product: str):
    """Return ratings of nine shared products per user, plus one given by the SQL expression ``last_product``."""
    product_expr = (
        f"explode(array_append(sequence(-9L, -1L), {last_product})) AS product_id"
    )
    return spark.range(n_users).selectExpr(
        "id AS user_id", product_expr, "3D AS rating"
    )


@pytest.mark.parametrize("name", SKEW_LIMIT_CASES)
def test_graph_matches_brute_force(spark, name):
    ratings = random_ratings(seed=1)
    edges_df = build_cosine_graph(
        create_df(spark, as_rows(ratings)), 4, limits=SKEW_LIMIT_CASES[name]
    )
    assert_same_rows(edges_df, brute_force.build_similarity_graph(ratings, 4))


def test_graph_supports_min_common_of_one(spark):
    ratings = random_ratings(seed=2)
    edges_df = build_cosine_graph(
        create_df(spark, as_rows(ratings)), 1, limits=SKEW_LIMIT_CASES["one bestseller"]
    )
    assert_same_rows(edges_df, brute_force.build_similarity_graph(ratings, 1))


@pytest.mark.parametrize("name", ["everything hot", "too many and hot"])
def test_co_ratings_include_hot_products(spark, name):
    ratings = random_ratings(seed=3)
    pairs_df = co_ratings(create_df(spark, as_rows(ratings)), 4, SKEW_LIMIT_CASES[name])
    assert_same_rows(pairs_df, brute_force.compute_shared_ratings(ratings, 4))


@pytest.mark.parametrize("name", ["everything hot", "too many and hot"])
def test_user_filter_returns_all_incident_edges(spark, name):
    ratings = random_ratings(seed=4)
    user_ids = [*range(0, 50, 3), 0, 999, None]
    users_df = create_df(spark, zip(user_ids), "user_id bigint")
    edges_df = build_cosine_graph(
        create_df(spark, as_rows(ratings)),
        3,
        users=users_df,
        limits=SKEW_LIMIT_CASES[name],
    )
    expected = [
        edge
        for edge in brute_force.build_similarity_graph(ratings, 3)
        if set(edge[:2]) & set(user_ids)
    ]
    assert_same_rows(edges_df, expected)


def test_approximate_graph_misses_only_pairs_at_overlap_threshold(spark):
    ratings = random_ratings(seed=6)
    ratings_df = create_df(spark, as_rows(ratings))
    limits = SkewLimits(bestseller_raters=5)
    approx_edges = collect_rows(
        Overlaps.of(ratings_df, 4, limits).edges(min_met=2).drop("changed", "n_met")
    )
    approx_pairs = {edge[:2] for edge in approx_edges}
    exact_edges = brute_force.build_similarity_graph(ratings, 4)
    assert_same_rows(
        approx_edges, [edge for edge in exact_edges if edge[:2] in approx_pairs]
    )
    assert {
        n_common for a, b, _, n_common in exact_edges if (a, b) not in approx_pairs
    } == {4}


def test_hot_products_do_not_generate_candidate_pairs(spark):
    n_users = 20_000
    ratings_df = crowd(spark, n_users, last_product="id DIV 2")
    assert_same_rows(
        build_cosine_graph(ratings_df),
        [(a, a + 1, 1.0, 10) for a in range(0, n_users, 2)],
    )
    assert Overlaps.of(ratings_df, 10).meetings().count() == n_users // 2


def test_approximate_neighbors_keep_single_match_pairs_if_no_others_exist(spark):
    neighbors_df = approximate_top_neighbors(
        crowd(spark, 2_002, last_product="id DIV 2")
    )
    assert_same_rows(
        neighbors_df, [(user, 1, user ^ 1, 1.0, 10) for user in range(2_002)]
    )


def test_top_neighbors_in_clique_do_not_materialize_all_pairs(spark):
    n_users = 2_100
    with watching_scratch() as scratch_writes:
        actual = collect_rows(
            top_neighbors_from_graph(
                build_cosine_graph(crowd(spark, n_users, last_product="0")), k=3
            )
        )
    lowest_ids = {
        user: [other for other in range(4) if other != user][:3]
        for user in range(n_users)
    }
    expected = [
        (u, rank, v, 1.0, 10)
        for u in lowest_ids
        for rank, v in enumerate(lowest_ids[u], 1)
    ]
    assert_same_rows(actual, expected)
    assert max(stored_df.count() for _, stored_df in scratch_writes) == 10 * n_users


def test_min_common_below_one_raises(spark):
    with pytest.raises(ValueError, match="min_common"):
        build_cosine_graph(create_df(spark, []), 0)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(i * 37) % 101 for i in range(101)]
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 230))]
    edges += [(-1, -2), (-2, -3), (-3, -1)]
    edges_df = create_df(spark, map(sorted, edges), "user_a bigint, user_b bigint")
    components = [chain, [500, *range(200, 230)], [-1, -2, -3]]
    expected = [
        (user, min(component), len(component))
        for component in components
        for user in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_user_filter_generates_pairs_with_single_join(spark):
    ratings = random_ratings(seed=5)
    user_ids = sorted({user for user, _ in ratings})[1::3]
    users_df = create_df(spark, zip(user_ids), "user_id bigint")
    with calls_of(similarity, "meet") as join_calls:
        edges_df = build_cosine_graph(
            create_df(spark, as_rows(ratings)), 3, users=users_df
        )
    expected = [
        edge
        for edge in brute_force.build_similarity_graph(ratings, 3)
        if set(edge[:2]) & set(user_ids)
    ]
    assert expected and len(join_calls) == 1
    assert_same_rows(edges_df, expected)
