"""Tests that large tables are shuffled no more often than their joins require."""

from functools import partial

import pytest

from tastegrid.operators import influence, joins, neighbors, recommend
from tastegrid.operators.circles import Circles
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.neighbor_search import top_neighbors
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.voting import Ballot
from tastegrid.storage.scratch import materialize
from tastegrid.storage.versions import OutputFolder
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    create_df,
    watching_scratch,
)

N_USERS, GROUP, N_RATED = 500, 100, 40
N_LINKS = N_USERS * GROUP
N_RATINGS = N_USERS * N_RATED
LARGE_INPUT_LIMITS = SkewLimits(hashed_ratings=N_RATINGS - 1)


@pytest.fixture(scope="module")
def groups(spark):
    """Build a model in which each user's neighbors are their whole group and each product has one rater."""
    rating_exprs = (
        f"id DIV {N_RATED} AS user_id",
        "id AS product_id",
        "double(id) AS rating",
    )
    ratings_df = materialize(
        spark.range(N_RATINGS).selectExpr(*rating_exprs), "ratings"
    )
    neighbor_expr = f"id DIV {GROUP**2} * {GROUP} + id % {GROUP} AS neighbor_id"
    link_exprs = (
        f"id DIV {GROUP} AS user_id",
        "1 AS rank",
        neighbor_expr,
        "1D AS similarity",
    )
    return NeighborhoodModel.of(
        ratings_df, spark.range(N_LINKS).selectExpr(*link_exprs)
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(
        neighbors, "MAX_HASHED_RATINGS", LARGE_INPUT_LIMITS.hashed_ratings
    )


def dense_ratings(spark):
    """Return pseudorandom ratings from 300 users who all rate the same ten products."""
    rating_exprs = (
        "id DIV 10 AS user_id",
        "id % 10 AS product_id",
        "1D + pmod(xxhash64(id), 9) AS rating",
    )
    return materialize(spark.range(3_000).selectExpr(*rating_exprs), "ratings")


def run_with_shuffle_counts(spark, job) -> tuple[list[tuple], list[int]]:
    """Return the rows of ``job()`` and its shuffle write record counts per stage, largest first."""
    scala_context = spark.sparkContext._jsc.sc()
    first_job_id = scala_context.dagScheduler().nextJobId()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = collect_rows(job())
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = scala_context.statusStore()
    job_infos = map(
        tracker.getJobInfo,
        range(first_job_id, scala_context.dagScheduler().nextJobId()),
    )
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    shuffle_counts = (
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
    return rows, sorted(shuffle_counts, reverse=True)


def test_bitmap_prefilter_has_no_false_negatives_under_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 2)
    keys_df = create_df(spark, zip([*range(-50, 50), 7, None]), "id int")
    candidates = [
        key
        for (key,) in collect_rows(
            joins.prefilter_by_bitmap(spark.range(-500, 500), keys_df, "id")
        )
    ]
    assert (
        set(range(-50, 50)) < set(candidates)
        and len(set(candidates)) == len(candidates) < 1_000
    )


def test_links_of_excluded_users_are_not_shuffled(spark, groups):
    ballot = Ballot.of(groups, limits=LARGE_INPUT_LIMITS)
    excluded_df = spark.range(3, N_USERS).toDF("user_id")
    rows, shuffle_counts = run_with_shuffle_counts(
        spark, lambda: ballot.without(excluded_df).links.select("user_id")
    )
    assert_same_rows(rows, [(0,), (1,), (2,)] * GROUP)
    assert shuffle_counts[0] < N_LINKS / 10


def test_scoring_shuffles_links_once(spark, groups):
    rows, shuffle_counts = run_with_shuffle_counts(
        spark,
        lambda: recommend.top_products_by_support(
            groups, [1], 1, True, LARGE_INPUT_LIMITS
        ),
    )
    end_user_ids = (
        user - user % GROUP + GROUP - (user % GROUP == GROUP - 1)
        for user in range(N_USERS)
    )
    top_products = [end * N_RATED - 1 for end in end_user_ids]
    assert_same_rows(
        rows,
        [
            (1, user, 1, product, float(product))
            for user, product in enumerate(top_products)
        ],
    )
    assert shuffle_counts[0] == N_LINKS > 2 * shuffle_counts[1]


def test_explain_shuffles_only_ratings_of_recommended_products(
    spark, groups, as_if_large
):
    ranked_df = spark.range(GROUP // 2).selectExpr("id AS user_id", "7L AS product_id")
    rows, shuffle_counts = run_with_shuffle_counts(
        spark, lambda: recommend.explain(groups, ranked_df)
    )
    assert_same_rows(rows, [(user, 7, 1, 0, 7.0, 1) for user in range(GROUP // 2)])
    assert shuffle_counts[0] < N_RATINGS / 2


def test_scoring_few_users_shuffles_only_neighbor_ratings(spark, groups):
    model = NeighborhoodModel(
        groups.ratings, groups.means, groups.links.filter("user_id = 0")
    )
    rows, shuffle_counts = run_with_shuffle_counts(
        spark, Ballot.of(model, n=1, limits=LARGE_INPUT_LIMITS).result
    )
    assert_same_rows(rows, [(1, 0, 1, GROUP * N_RATED - 1, GROUP * N_RATED - 1.0)])
    assert shuffle_counts[0] < N_RATINGS / 2


def test_most_popular_shuffles_only_ratings_of_requested_users(spark, groups):
    ratings_df = groups.ratings.selectExpr(
        "user_id", f"product_id % {2 * N_RATED} AS product_id"
    )
    users_df = create_df(spark, [(0,), (1,), (1,), (-1,)], "user_id bigint")
    rows, shuffle_counts = run_with_shuffle_counts(
        spark, lambda: recommend.recommend_most_popular(ratings_df, users_df, 2)
    )
    first_unrated = {0: N_RATED, 1: 0, -1: 0}
    assert_same_rows(
        rows,
        [
            (user, i + 1, first_unrated[user] + i)
            for user in first_unrated
            for i in (0, 1)
        ],
    )
    assert shuffle_counts[0] < N_RATINGS / 10


def test_influence_audit_aggregates_votes_before_shuffle(spark, groups, as_if_large):
    ratings_df = groups.ratings.selectExpr(
        "user_id", f"product_id % {N_RATED} product_id", "rating"
    )
    model = NeighborhoodModel(ratings_df, groups.means, groups.links)
    ranked_df = spark.range(5 * N_USERS).selectExpr(
        "id DIV 5 AS user_id", "id % 5 AS product_id"
    )
    rows, shuffle_counts = run_with_shuffle_counts(
        spark,
        lambda: influence.audit_user_influence(model, ranked_df).drop("deviation"),
    )
    assert_same_rows(
        rows, [(user, N_RATED, GROUP, 5 * GROUP, 0) for user in range(N_USERS)]
    )
    assert shuffle_counts[0] == N_LINKS


def test_predict_by_size_aggregates_without_shuffle_after_join(
    spark, groups, as_if_large, capsys
):
    pairs = [(0, 0), *((user, user * N_RATED) for user in range(N_USERS))]
    pairs_df = create_df(spark, pairs, "user_id bigint, product_id bigint")
    with watching_scratch() as scratch_writes:
        predictions_df = groups.predict_by_size(pairs_df, [0, 1])
    assert_same_rows(
        predictions_df, [(u, p, [p + (N_RATED - 1) / 2, float(p)]) for u, p in pairs]
    )
    (shifts_df,) = (df for df, _ in scratch_writes if "shifts" in df.columns)
    shifts_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Join")[0]


def test_users_in_same_community_are_colocated(spark, groups):
    # Users with an even ID link to their whole group; the others link to just one of those users.
    links_df = groups.neighbors.filter("user_id % 2 = 0 OR neighbor_id = user_id - 1")
    members_df = Circles.of(
        links_df, groups.lengths, SkewLimits(hashed_ratings=10 * GROUP**2)
    ).members
    circle_group_pairs = collect_rows(
        members_df.selectExpr("circle", f"user_id DIV {GROUP}").distinct()
    )
    n_circles = len({circle for circle, _ in circle_group_pairs})
    assert n_circles > 1 and len(circle_group_pairs) < n_circles + N_USERS // GROUP


def test_batch_prediction_shuffles_only_required_model_rows(
    spark, groups, as_if_large, tmp_path
):
    folder = OutputFolder(spark, str(tmp_path))
    groups.save(folder)
    model = NeighborhoodModel.load(folder)
    requests_df = create_df(
        spark, [(0, 3), (-1, 3)], "user_id bigint, product_id bigint"
    )
    rows, shuffle_counts = run_with_shuffle_counts(
        spark, lambda: model.for_users(requests_df).predict(requests_df)
    )
    assert_same_rows(
        rows, [(0, 3, 3.0, 1, "neighbors"), (-1, 3, 0.0, 0, "unknown_user")]
    )
    assert shuffle_counts[0] < N_RATINGS / 10


def test_neighbors_are_packed_per_user_before_shuffle(spark):
    ratings_df = dense_ratings(spark)
    limits = SkewLimits(hashed_ratings=2_999)
    rows, shuffle_counts = run_with_shuffle_counts(
        spark, lambda: top_neighbors(ratings_df, limits=limits)
    )
    assert_same_rows(rows, collect_rows(top_neighbors(ratings_df)))
    assert shuffle_counts[0] < len(rows) / 2


def test_approximate_neighbors_are_packed_per_user_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        neighbors, "SkewLimits", partial(SkewLimits, hashed_ratings=500)
    )
    ratings_df = dense_ratings(spark)
    neighbors_df = neighbors.approximate_top_neighbors(ratings_df)
    rows, shuffle_counts = run_with_shuffle_counts(spark, lambda: neighbors_df)
    assert_same_rows(rows, collect_rows(top_neighbors(ratings_df)))
    assert shuffle_counts[0] < len(rows) / 2
