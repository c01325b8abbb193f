"""Tests that user pairs are assigned to tiles as they are generated, ordered by community."""

from tastegrid.operators import co_ratings as lining_up
from tastegrid.operators.co_ratings import TILES_PER_TASK, co_ratings
from tastegrid.operators.joins import SkewLimits
from tests import brute_force
from tests.brute_force import as_rows
from tests.support import assert_same_rows, calls_of, create_df
from tests.test_shuffled_rows import run_with_shuffle_counts

N_USERS, N_GROUPS = 240, 4


def test_pairs_are_shuffled_once_and_histories_are_replicated_to_few_tiles(spark):
    # User IDs are interleaved across groups. The additional two-user groups only pad the table.
    group_by_user = {user: user % N_GROUPS for user in range(N_USERS)}
    group_by_user |= {user: user // 2 for user in range(1_000, 1_600)}
    ratings = {
        (u, 2 * group_by_user[u] + i): 1.0 + (u + i) % 5
        for u in group_by_user
        for i in range(2)
    }
    ratings_df = create_df(spark, as_rows(ratings))
    limits = SkewLimits(
        hashed_ratings=len(ratings) - 1, task_pairs=2_000 * TILES_PER_TASK
    )
    with calls_of(lining_up, "_in_tiles") as calls:
        rows, shuffle_counts = run_with_shuffle_counts(
            spark, lambda: co_ratings(ratings_df, 2, limits)
        )
    assert_same_rows(rows, brute_force.compute_shared_ratings(ratings, 2))
    assert shuffle_counts[0] == len(rows) > 2 * shuffle_counts[1]
    tile_users_df = (
        calls[0][1].selectExpr("tile", "explode(array(user_a, user_b))").distinct()
    )
    assert tile_users_df.count() < 2 * len(group_by_user)
