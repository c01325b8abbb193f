"""Jobs that profile and audit the data before training."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import profiling
from tastegrid.plans import inputs
from tastegrid.sources.tables import read_table


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating rows, users, rated products, distinct user-product pairs and catalog rows."""
    rating_log, products = (
        read_table(spark, data_dir, name) for name in ("ratings", "products")
    )
    return profiling.compute_dataset_counts(rating_log, products)


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly growth in distinct users, products and user-product pairs using sketches."""
    return profiling.estimate_monthly_growth(read_table(spark, data_dir, "ratings"))


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating log's rows by status: redelivered, invalid, superseded or current."""
    rating_log, products = (
        read_table(spark, data_dir, name) for name in ("ratings", "products")
    )
    return profiling.audit_rating_log(rating_log, products)


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by rating count, including products with no ratings."""
    ratings = inputs.load_current_ratings(spark, data_dir)
    return profiling.summarize_products(ratings, inputs.load_catalog(spark, data_dir))


def user_pair_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all user pairs, and those with enough co-rated products to be neighbours."""
    return profiling.count_user_pairs(
        inputs.materialize_current_ratings(spark, data_dir)
    )
