"""Tests that models colocate ratings by user, so aggregations shuffle one row per user."""

from datetime import datetime

from tastegrid.operators.ratings import means
from tastegrid.plans import inputs
from tests.support import assert_same_rows, configured, write_input
from tests.test_shuffled_rows import run_with_shuffle_counts

N_USERS, N_RATED = 200, 8
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_ratings_log(data_dir) -> None:
    """Write ratings of 1 in January, 4 in August and NaN in September, duplicating every row."""
    rows = [
        (user, product, rating, datetime(2024, month, 1))
        for rating, month in ((1.0, 1), (4.0, 8), (float("nan"), 9))
        for product in range(N_RATED)
        for user in [*range(N_USERS), None]
    ]
    write_input(data_dir, "ratings", [(seq, *row) for seq, row in enumerate(rows)] * 2)


def assert_ratings_colocated(spark, stored_df, expected_mean: float) -> None:
    rows, shuffle_counts = run_with_shuffle_counts(spark, lambda: means(stored_df))
    assert_same_rows(rows, [(user, N_RATED, expected_mean) for user in range(N_USERS)])
    assert len(stored_df.inputFiles()) > 1 and shuffle_counts[0] < 1.1 * N_USERS


def test_model_colocates_ratings_by_user(spark, tmp_path):
    write_ratings_log(tmp_path)
    with configured(spark, NO_COALESCE_CONF):
        model = inputs.build_neighborhood_model(spark, str(tmp_path))
    assert_ratings_colocated(spark, model.ratings, 4.0)
