"""Test that an ALS half-step with fixed product factors handles skew from a hot product."""

from tastegrid.operators import factors
from tastegrid.operators.joins import SkewLimits
from tests.support import (
    assert_same_rows,
    calls_of,
    configured,
    collect_rows,
    create_df,
)


def test_hot_product_ratings_are_spread_across_partitions(spark):
    n_raters = 5_000
    limits = SkewLimits(hashed_ratings=1_000)
    exprs = "id AS user_id", f"id DIV {n_raters} AS product_id", "3D AS rating"
    ratings_df = spark.range(n_raters + 1).selectExpr(*exprs)
    product_factors_df = create_df(spark, [(0, [2.0])], factors.VECTOR_SCHEMA)
    no_broadcast = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, calls_of(factors, "_with_vectors") as calls:
        user_factors = collect_rows(
            factors.solve_user_factors(ratings_df, product_factors_df, 1, 1.0, limits)
        )
        partition_sizes_df = (
            calls[0][1]
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert (
            max(size for _, size in collect_rows(partition_sizes_df))
            <= limits.hashed_ratings
        )
    assert_same_rows(
        user_factors, [*((user, [1.2]) for user in range(n_raters)), (n_raters, [0.0])]
    )
