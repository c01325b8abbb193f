"""Tests for physical plans, including scan pruning and hot key handling."""

from tastegrid.operators.joins import join_aggregate, salted_join
from tastegrid.operators.ordering import ranking_order, top_per_group
from tastegrid.operators.ratings import get_latest_ratings, means
from tastegrid.plans import end_to_end, preparation
from tastegrid.storage.scratch import materialize
from tests.support import configured, watching_scratch

# Lower the thresholds so that Spark treats a few thousand rows as large and skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_ratings(spark):
    ratings_df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "xxhash64(id) AS product_id",
        "sin(id) AS rating",
    )
    return materialize(ratings_df, "ratings")


def test_scans_push_down_filters_and_prune_columns(spark, data_dir, capsys):
    plan = get_final_plan(preparation.user_mean_rating(spark, data_dir), capsys)
    assert "IsNotNull(user_id)" in plan and "partial_max_by" in plan
    assert "rated_at" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_per_group(
        make_skewed_ratings(spark),
        ["user_id"],
        ranking_order("rating", "product_id"),
        5,
    )
    assert "row_number(), 5, Partial" in get_final_plan(top_df, capsys)


def test_aggregate_is_broadcast_only_if_measured_size_is_small(spark, capsys):
    ratings_df = make_skewed_ratings(spark)
    assert "BroadcastHashJoin" in get_final_plan(
        join_aggregate(ratings_df, means(ratings_df), "user_id"), capsys
    )
    with configured(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            join_aggregate(ratings_df, means(ratings_df), "user_id"), capsys
        )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_salting_spreads_hot_key_across_partitions(spark):
    neighbors_df = spark.range(3).selectExpr("0L AS user_id", "id AS neighbor_id")
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            make_skewed_ratings(spark),
            materialize(neighbors_df, "keys"),
            "user_id",
            200,
        )
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(n_rows for _, n_rows in partition_sizes) == 60_000
    assert max(n_rows for _, n_rows in partition_sizes) < 10_000


def test_knn_recommender_uses_no_python_udfs_or_cartesian_products(
    spark, data_dir, capsys
):
    with watching_scratch() as scratch_writes:
        end_to_end.knn_recommend_job(spark, data_dir).explain()
    for df, _ in scratch_writes:
        df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert not any(node in plans for node in ("Python", "Arrow", "Pandas", "Cartesian"))
