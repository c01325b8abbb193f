"""Test that neighbor votes are aggregated without being shuffled, for any user partitioning."""

from itertools import product

import pytest

from tastegrid.operators import neighbors, recommend
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.storage.scratch import materialize
from tests import brute_force
from tests.brute_force import as_rows, random_ratings
from tests.support import assert_same_rows, configured, collect_rows, create_df

N_USERS, N_FOLLOWED, N_RATED = 200, 40, 30
N_VOTES = N_USERS * N_FOLLOWED * N_RATED


@pytest.fixture(scope="module")
def followers(spark):
    """Build a model where all users have the same neighbors and each product has one rater."""
    exprs = f"id DIV {N_RATED} AS user_id", "id AS product_id", "double(id) AS rating"
    ratings_df = materialize(
        spark.range(N_USERS * N_RATED).selectExpr(*exprs), "ratings"
    )
    neighbors_df = spark.range(N_USERS * N_FOLLOWED).selectExpr(
        f"id DIV {N_FOLLOWED} user_id",
        "1 rank",
        f"id % {N_FOLLOWED} neighbor_id",
        "1D similarity",
    )
    return NeighborhoodModel.of(ratings_df, neighbors_df)


def measure_largest_shuffle(spark, build_df) -> tuple[list[tuple], int]:
    """Return the rows of ``build_df()`` and the largest shuffle write of any stage, in records."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = collect_rows(build_df())
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    stages = (
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    )
    return rows, max(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_predict_does_not_shuffle_rating_lookups(spark, followers, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_HASHED_RATINGS", 5_000)
    pairs = list(product(range(N_USERS), range(N_RATED)))
    pairs_df = create_df(spark, pairs, "user_id bigint, product_id bigint")
    rows, n_shuffled = measure_largest_shuffle(
        spark, lambda: followers.predict(pairs_df)
    )
    assert_same_rows(
        rows, [(u, p, float(u * N_RATED + p), 1, "neighbors") for u, p in pairs]
    )
    assert n_shuffled < N_VOTES / 5


def test_recommendations_do_not_shuffle_votes(spark, followers):
    limits = SkewLimits(hashed_ratings=5_000)
    best_product = N_FOLLOWED * N_RATED - 1
    rows, n_shuffled = measure_largest_shuffle(
        spark,
        lambda: recommend.top_products_by_support(followers, [1], 1, True, limits),
    )
    top_products = [
        best_product - N_RATED * (user == N_FOLLOWED - 1) for user in range(N_USERS)
    ]
    assert_same_rows(
        rows, [(1, user, 1, p, float(p)) for user, p in enumerate(top_products)]
    )
    assert n_shuffled < N_VOTES / 5


def test_user_groups_spanning_multiple_tasks_match_brute_force(spark):
    ratings = random_ratings(seed=9)
    limits = SkewLimits(hashed_ratings=500, task_pairs=1_000)
    model = NeighborhoodModel.fit(create_df(spark, as_rows(ratings)), k=4, min_common=5)
    ranked_df = recommend.top_products_by_support(model, [2], 15, True, limits).drop(
        "min_support"
    )
    assert model.n_ratings > limits.hashed_ratings
    assert_same_rows(
        ranked_df, brute_force.compute_recommendations(ratings, 5, 4, 15, True, 2)
    )


def test_rating_history_is_shuffled_as_one_row_per_user_group(spark, followers):
    n_groups = N_USERS // 5
    best_product = N_FOLLOWED * N_RATED - 1
    limits = SkewLimits(hashed_ratings=50 * N_FOLLOWED)
    rows, n_shuffled = measure_largest_shuffle(
        spark,
        lambda: recommend.top_products_by_support(followers, [1], 1, False, limits),
    )
    assert_same_rows(
        rows,
        [(1, user, 1, best_product, float(best_product)) for user in range(N_USERS)],
    )
    assert n_shuffled < n_groups * N_FOLLOWED * N_RATED / 4


def test_combines_votes_from_hot_users_and_packed_histories(spark):
    ratings = random_ratings(seed=9)
    model = NeighborhoodModel.fit(create_df(spark, as_rows(ratings)), k=4, min_common=5)
    limits = SkewLimits(hashed_ratings=100, rows_per_salt=20)
    ranked_df = recommend.top_products_by_support(model, [1], 5, True, limits).drop(
        "min_support"
    )
    assert_same_rows(
        ranked_df, brute_force.compute_recommendations(ratings, 5, 4, 5, True, 1)
    )
