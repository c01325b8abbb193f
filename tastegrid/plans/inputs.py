"""Loaders for the cleaned inputs shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.operators import ratings
from tastegrid.operators.changes import latest_names
from tastegrid.operators.factors import FactorModel, complete_vectors, product_vectors
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.published import PublishedRecommender
from tastegrid.sources.tables import read_table
from tastegrid.storage.scratch import materialize, scratch_scope
from tastegrid.storage.versions import OutputFolder


def load_current_ratings(
    spark: SparkSession, data_dir: str, table: str = "ratings"
) -> DataFrame:
    """Load the latest valid rating for each user-product pair in a ratings log."""
    return ratings.get_latest_ratings(read_table(spark, data_dir, table))


def materialize_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the current ratings for jobs that read them more than once."""
    return materialize(
        ratings.get_latest_ratings_by_user(read_table(spark, data_dir, "ratings")),
        "ratings",
    )


def load_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid holdout ratings. Duplicates are kept, and each counts as a test example."""
    return ratings.filter_valid_ratings(read_table(spark, data_dir, "holdout_ratings"))


def load_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct user-product pairs in the holdout set, regardless of rating."""
    return ratings.get_distinct_pairs(read_table(spark, data_dir, "holdout_ratings"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, deduplicated to the latest name for each product ID."""
    return latest_names(read_table(spark, data_dir, "products"))


def create_single_user_df(spark: SparkSession, user_id: int) -> DataFrame:
    """Create a single-row DataFrame containing ``user_id``."""
    return spark.range(1, numPartitions=1).select(
        lit(user_id).cast("bigint").alias("user_id")
    )


def load_requesting_users(
    spark: SparkSession, data_dir: str, user_id: int
) -> DataFrame:
    """Load the user ID of every score request and append the given ``user_id``."""
    requesting_users = read_table(spark, data_dir, "score_requests").select("user_id")
    return requesting_users.union(create_single_user_df(spark, user_id))


def build_neighborhood_model(spark: SparkSession, data_dir: str) -> NeighborhoodModel:
    """Fit a neighborhood model on all current ratings."""
    return NeighborhoodModel.fit(
        ratings.get_latest_ratings_by_user(read_table(spark, data_dir, "ratings"))
    )


def get_or_create_recommender(
    spark: SparkSession, data_dir: str, store_path: str, **parameters: int
) -> PublishedRecommender:
    """Open the stored recommender, first publishing one from the current ratings if none exists."""
    folder = OutputFolder(spark, store_path)
    if folder.latest() is None:
        with scratch_scope(spark):
            current_ratings = materialize_current_ratings(spark, data_dir)
            PublishedRecommender.publish(
                folder, current_ratings, load_catalog(spark, data_dir), **parameters
            )
    return PublishedRecommender.open(folder)


def load_factor_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the stored factor model, dropping incomplete vectors."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("user_factors", "product_factors")
    )
    return FactorModel(*map(complete_vectors, tables))


def load_initial_factors(
    spark: SparkSession, source: DataFrame | str, rank: int
) -> DataFrame:
    """Load the complete product vectors from a DataFrame or a Parquet path."""
    return product_vectors(
        spark.read.parquet(source) if isinstance(source, str) else source, rank
    )
