"""Validate and deduplicate the raw rating log, and derive tables from the latest ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, trunc

from tastegrid.functions.numbers import is_finite
from tastegrid.operators.joins import join_aggregate
from tastegrid.operators.ordering import collect_in_order

RATING_KEYS = ["user_id", "product_id"]
RATINGS_SCHEMA = "user_id bigint, product_id bigint, rating double"
HAS_IDS = "user_id IS NOT NULL AND product_id IS NOT NULL"


def filter_valid_ratings(rating_log: DataFrame, value_col: str = "rating") -> DataFrame:
    """Keep rows that have both ids and a finite ``value_col``. The rating scale is not checked."""
    return rating_log.filter(HAS_IDS).filter(is_finite(value_col))


def filter_timestamped_ratings(rating_log: DataFrame) -> DataFrame:
    """Keep valid ratings that also have a timestamp."""
    return filter_valid_ratings(rating_log).filter("rated_at IS NOT NULL")


def month_start(timestamp_col: str = "rated_at") -> Column:
    """Truncate ``timestamp_col`` to the first day of its calendar month."""
    return trunc(col(timestamp_col).cast("date"), "month").alias("month_start")


def latest(rating_log: DataFrame, *extra_cols: str, order: str = "seq") -> DataFrame:
    """Return the latest valid ``rating``, ``extra_cols`` and ``order`` per user and product.

    This uses an aggregation rather than a window, so duplicates are combined before the shuffle
    and it also works on streaming DataFrames.
    """
    latest_values = (
        max_by(name, order).alias(name) for name in ("rating", *extra_cols)
    )
    return (
        filter_valid_ratings(rating_log)
        .groupBy(*RATING_KEYS)
        .agg(*latest_values, F.max(order).alias(order))
    )


def get_latest_ratings(rating_log: DataFrame, order: str = "seq") -> DataFrame:
    """Deduplicate to one ``user_id, product_id, rating`` row per pair, the input to every model."""
    return latest(rating_log, order=order).drop(order)


def get_latest_ratings_by_user(rating_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Like ``get_latest_ratings``, but with ``extra_cols`` and clustered by user for storage.

    Clustering needs no extra shuffle. The table compresses far better, and per-user aggregates are
    computed map-side. Rows are range-partitioned by user and product, so a very long history is
    still split across tasks.
    """
    partitioned = filter_valid_ratings(rating_log).repartitionByRange(*RATING_KEYS)
    return (
        latest(partitioned, *extra_cols).drop("seq").sortWithinPartitions(*RATING_KEYS)
    )


def get_distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, product_id`` pairs in which neither id is null."""
    return rows.filter(HAS_IDS).select(*RATING_KEYS).distinct()


def transpose_ratings(rows: DataFrame) -> DataFrame:
    """Swap ``user_id`` and ``product_id``, which makes user-based operators product-based."""
    column_mapping = {"user_id": "product_id", "product_id": "user_id"}
    return rows.toDF(*(column_mapping.get(name, name) for name in rows.columns))


def means(ratings: DataFrame, group_key: str | list[str] = "user_id") -> DataFrame:
    """Return ``n_ratings`` and ``mean_rating`` per ``group_key``, by default per user."""
    return ratings.groupBy(group_key).agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )


def mean_center_ratings(ratings: DataFrame) -> DataFrame:
    """Subtract each user's mean from their ratings."""
    with_means = join_aggregate(ratings, means(ratings), "user_id")
    return with_means.selectExpr(*RATING_KEYS, "rating - mean_rating AS rating")


def collect_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ``product_ids`` in ascending order, with the matching ``ratings``.

    This format is for export only, since row size grows with a user's activity. No model reads it.
    """
    return collect_in_order(
        ratings, ["user_id"], "product_id", product_ids="product_id", ratings="rating"
    )
