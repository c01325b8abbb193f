"""Profiling statistics and data quality checks for the rating data, before any model is fitted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tastegrid import defaults
from tastegrid.functions.numbers import is_finite
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.operators.ratings import (
    HAS_IDS,
    RATING_KEYS,
    filter_timestamped_ratings,
    means,
    month_start,
    filter_valid_ratings,
)
from tastegrid.operators.similarity import build_cosine_graph
from tastegrid.storage.scratch import materialize

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14


def compute_dataset_counts(rating_log: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row counting valid ratings, distinct users, products and cells, and catalog rows."""
    cell_counts = filter_valid_ratings(rating_log).groupBy(*RATING_KEYS).count()
    counts = cell_counts.selectExpr(
        "coalesce(sum(count), 0) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT product_id) AS n_products",
        "count(*) AS n_cells",
    )
    return counts.withColumn(
        "n_catalog_rows", products.select(count("product_id")).scalar()
    )


def estimate_monthly_growth(rating_log: DataFrame) -> DataFrame:
    """Return cumulative monthly rating counts and approximate distinct users, products and cells.

    Each task pre-aggregates its rows into per-month sketches, so no ratings are shuffled.
    """
    sketch_keys = {
        "n_users": "user_id",
        "n_products": "product_id",
        "n_cells": xxhash64(*RATING_KEYS),
    }
    sketches = (
        hll_sketch_agg(key, SKETCH_BITS).alias(name)
        for name, key in sketch_keys.items()
    )
    monthly = (
        filter_timestamped_ratings(rating_log)
        .groupBy(month_start())
        .agg(count("*").alias("n_ratings"), *sketches)
    )
    # One row per calendar month, so a single window partition is enough.
    cumulative_window = Window.orderBy("month_start")
    return monthly.select(
        "month_start",
        F.sum("n_ratings").over(cumulative_window).alias("n_ratings"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(name)
            for name in sketch_keys
        ),
    )


def audit_rating_log(rating_log: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of data quality counts that accounts for every row of the log.

    Also counts current ratings that are out of range or refer to an unknown product.
    """
    deduplicated = rating_log.groupBy("seq", *RATING_KEYS, "rating").agg(
        count("*").alias("copies")
    )
    flagged = deduplicated.withColumns(
        {"has_ids": expr(HAS_IDS), "finite": coalesce(is_finite("rating"), lit(False))}
    )
    rating_range_sql = f"{defaults.MIN_RATING} AND {defaults.MAX_RATING}"
    latest_valid_sql = "max_by(rating, if(has_ids AND finite, seq, NULL))"
    metrics = {
        "n_rows": "sum(copies)",
        "n_redelivered": "sum(copies - 1)",
        "n_missing_id": "count_if(NOT has_ids)",
        "n_bad_rating": "count_if(has_ids AND NOT finite)",
        "n_superseded": "greatest(count_if(has_ids AND finite) - 1, 0)",
        "n_current": "least(count_if(has_ids AND finite), 1)",
        "n_off_scale": f"if({latest_valid_sql} NOT BETWEEN {rating_range_sql}, 1, 0)",
    }
    per_pair = flagged.groupBy(*RATING_KEYS).agg(
        *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    totals = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
    catalog_ids = (
        products.select("product_id").distinct().withColumn("listed", lit(True))
    )
    unknown_product_sql = (
        "coalesce(sum(n_current) FILTER (WHERE listed IS NULL), 0) AS n_unknown_product"
    )
    per_product = (
        per_pair.groupBy("product_id")
        .agg(*totals)
        .join(catalog_ids, "product_id", "left")
    )
    return per_product.agg(*totals, expr(unknown_product_sql))


def summarize_products(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return name, rating count, mean and ``popularity_rank`` for every catalog or rated product."""
    products = catalog.join(means(ratings, "product_id"), "product_id", "full")
    products = materialize(products.fillna({"n_ratings": 0}), "products")
    tie_counts = products.groupBy("n_ratings").agg(count("*").alias("n_tied"))
    rank_offsets, _ = add_cumulative_offsets(
        tie_counts, [desc("n_ratings")], weight="n_tied"
    )
    ranked = products.join(rank_offsets, "n_ratings")
    return ranked.selectExpr(*products.columns, "offset + 1 AS popularity_rank")


def count_user_pairs(
    ratings: DataFrame, min_common: int = defaults.MIN_COMMON_RATINGS
) -> DataFrame:
    """Return one row counting user pairs, their co-ratings and the pairs that can be neighbours.

    All counts except ``n_qualifying_pairs`` are derived from group sizes, without a self-join.
    """
    user_counts = ratings.groupBy("user_id").count()
    product_counts = ratings.groupBy("product_id").count()
    co_rating_count = product_counts.selectExpr(
        "coalesce(sum(count * (count - 1) DIV 2), 0)"
    )
    qualifying_pair_count = build_cosine_graph(ratings, min_common).selectExpr(
        "count(*)"
    )
    counts = user_counts.selectExpr(
        "count(*) AS n_users", f"count_if(count >= {min_common}) AS n_eligible_users"
    )
    return counts.select(
        "n_users",
        expr("n_users * (n_users - 1) DIV 2 AS n_pairs"),
        co_rating_count.scalar().alias("n_co_ratings"),
        "n_eligible_users",
        qualifying_pair_count.scalar().alias("n_qualifying_pairs"),
    )
