"""Tests for predictions and recommendations from the neighborhood model."""

from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from tastegrid.operators import neighbors, recommend
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.ratings import means
from tastegrid.operators.voting import Ballot
from tastegrid.plans import inputs
from tastegrid.plans.recommendations_sql import TOP_PRODUCTS
from tastegrid.storage.scratch import materialize
from tests import brute_force
from tests.brute_force import HEAVY_USER, as_rows, random_ratings
from tests.support import (
    assert_same_rows,
    calls_of,
    configured,
    connect_duckdb,
    collect_rows,
    create_df,
)

PAIRS_SCHEMA = "user_id bigint, product_id bigint"
LIMITS = {
    "walked": SkewLimits(),
    "cut short": SkewLimits(long_history=10, rows_per_salt=2, hashed_ratings=0),
    "pruned": SkewLimits(long_history=10, task_pairs=1_000),
}

TRAIN = [
    *[(1, 10, 4.0), (1, 20, 3.0)],
    *[(2, 10, 4.0), (2, 20, 3.0), (2, 30, 5.0)],
    *[(3, 10, 3.0), (3, 20, 4.0), (3, 40, 2.0)],
    *[(4, 10, 5.0), (4, 50, 1.0)],
    *[(5, 60, 0.0), (5, 70, 0.0), (6, 60, 0.0), (6, 70, 0.0), (6, 80, 3.0)],
]
TEST = [(1, 30, 5.0), (1, 40, 2.0), (4, 20, 4.0), (9, 10, 3.0)]
SKEWED_RATINGS = random_ratings(seed=7)


@pytest.fixture(scope="module")
def small(spark):
    return NeighborhoodModel.fit(create_df(spark, TRAIN), min_common=2)


@pytest.fixture(scope="module")
def skewed(spark):
    return NeighborhoodModel.fit(
        create_df(spark, as_rows(SKEWED_RATINGS)), k=4, min_common=5
    )


def test_prediction_falls_back_to_user_mean_then_zero(spark, small):
    pairs_df = create_df(
        spark, [(1, 30), (1, 40), (1, 40), (4, 20), (5, 80), (9, 10)], PAIRS_SCHEMA
    )
    expected = [
        (1, 30, 4.5, 1, "neighbors"),
        (1, 40, 2.5, 1, "neighbors"),
        (1, 40, 2.5, 1, "neighbors"),
        (4, 20, 3.0, 0, "user_mean"),
        (5, 80, 0.0, 1, "user_mean"),
        (9, 10, 0.0, 0, "unknown_user"),
    ]
    assert_same_rows(small.predict(pairs_df), expected)


def test_rated_products_are_included_unless_excluded(small):
    def get_recommendations(exclude_rated: bool) -> dict[int, list[int]]:
        ranked_df = recommend.top_products(small, exclude_rated=exclude_rated)
        return dict(
            collect_rows(
                recommend.collect_ranked_lists(ranked_df, small.means, ids="product_id")
            )
        )

    with_rated = get_recommendations(False)
    without_rated = get_recommendations(True)
    assert (with_rated[1], without_rated[1]) == ([30, 10, 20, 40], [30, 40])
    assert with_rated[4] == with_rated[5] == []


@pytest.mark.parametrize(
    "max_hashed", [1_000_000, 100], ids=["broadcast", "partitioned"]
)
def test_predictions_match_brute_force(spark, skewed, monkeypatch, max_hashed):
    monkeypatch.setattr(neighbors, "MAX_HASHED_RATINGS", max_hashed)
    monkeypatch.setattr(neighbors, "PAIRS_PER_SALT", 2)
    pairs = list(product([*range(-3, 60), HEAVY_USER], [7, -5, 100, 101, 140, 999]))
    predictions_df = skewed.predict(create_df(spark, pairs, PAIRS_SCHEMA)).drop(
        "source"
    )
    assert_same_rows(
        predictions_df, brute_force.compute_predictions(SKEWED_RATINGS, pairs, 5, 4)
    )


@pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)
@pytest.mark.parametrize("unrated", [False, True], ids=["all", "unrated"])
def test_recommendations_match_brute_force(skewed, limits, unrated):
    in_degrees = Counter(
        v
        for nearest in brute_force.neighbors(SKEWED_RATINGS, 5, 4).values()
        for v, _ in nearest
    )
    assert in_degrees[HEAVY_USER] > 10
    expected = [
        (support, *row)
        for support in (1, 2)
        for row in brute_force.compute_recommendations(
            SKEWED_RATINGS, 5, 4, 15, unrated, support
        )
    ]
    ranked_df = recommend.top_products_by_support(skewed, [1, 2], 15, unrated, limits)
    assert_same_rows(ranked_df, expected)


def test_most_votes_are_pruned_on_large_catalog(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    ballot = Ballot.of(inputs.build_neighborhood_model(spark, large_data_dir))
    with calls_of(Ballot, "votes") as vote_calls, connect_duckdb(
        large_data_dir
    ) as conn:
        assert_same_rows(
            ballot.result().drop("min_support"), conn.sql(TOP_PRODUCTS).fetchall()
        )
    assert sum(votes_df.count() for _, votes_df in vote_calls) < ballot.load.n_votes / 3


def test_negative_similarity_can_raise_score_above_max_rating(spark):
    ratings = [(1, product_id, 5.0) for product_id in range(100)] + [
        (1, 999, 2.0),
        (2, 999, 1.0),
    ]
    links = [(8, 1, 1.0), (9, 1, 1.0), (9, 2, -0.9)]
    ratings_df = create_df(spark, ratings)
    links_schema = "user_id long, neighbor_id long, similarity double"
    model = NeighborhoodModel(
        ratings_df, means(ratings_df), create_df(spark, links, links_schema)
    )
    ranked_df = Ballot.of(model, n=1, limits=SkewLimits(task_pairs=100)).result()
    assert_same_rows(ranked_df, [(1, 8, 1, 0, 5.0), (1, 9, 1, 999, 11.0)])


@pytest.mark.parametrize("n_followers, length", [(1_500, 1_400), (300, 7_000)])
def test_hot_neighbor_votes_are_spread_across_partitions(spark, n_followers, length):
    ratings_df = spark.range(length).selectExpr(
        "0L AS user_id", "id AS product_id", "4D AS rating"
    )
    links_df = spark.range(n_followers).selectExpr(
        "id user_id", "0L neighbor_id", "1D similarity"
    )
    model = NeighborhoodModel.of(materialize(ratings_df, "ratings"), links_df)
    ballot = Ballot.of(model, limits=SkewLimits(hashed_ratings=0))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
    }
    with configured(spark, conf):
        votes_df = ballot.votes(ballot.links, ballot.theirs).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in collect_rows(votes_df.groupBy("task").count())
        ]
    assert (
        sum(partition_sizes) == n_followers * length
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_most_popular_excludes_rated_products_even_if_fewer_than_n_remain(spark):
    near_complete_history = {
        (-9, p): 1.0
        for user, p in SKEWED_RATINGS
        if user == HEAVY_USER and p not in (120, 230)
    }
    ratings = SKEWED_RATINGS | near_complete_history
    ratings_by_user = brute_force.group_by_user(ratings)
    rater_counts = Counter(p for _, p in ratings)
    popular_products = [p for p, _ in brute_force.best(rater_counts, len(rater_counts))]
    users = [*ratings_by_user, 999]
    expected = [
        (user, rank, p)
        for user in users
        for rank, p in enumerate(
            [p for p in popular_products if p not in ratings_by_user.get(user, {})][:5],
            1,
        )
    ]
    users_df = create_df(spark, zip(users), "user_id bigint")
    assert_same_rows(
        recommend.recommend_most_popular(create_df(spark, as_rows(ratings)), users_df),
        expected,
    )
