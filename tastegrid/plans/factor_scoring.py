"""Jobs that score and recommend with a stored factor model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid import defaults
from tastegrid.functions.numbers import rated_indicator
from tastegrid.operators import search
from tastegrid.operators.ratings import RATING_KEYS, get_distinct_pairs
from tastegrid.plans import inputs
from tastegrid.sources import reports
from tastegrid.sources.tables import read_table
from tastegrid.storage.scratch import materialize
from tastegrid.storage.versions import OutputFolder


def als_reconstruction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reconstruction RMSE over the full rating matrix, including unrated cells."""
    model = inputs.load_factor_model(spark, data_dir)
    return model.reconstruction_error(inputs.load_current_ratings(spark, data_dir))


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requested user-product pairs, with ``weight`` 1.0 for those already rated."""
    pairs = get_distinct_pairs(read_table(spark, data_dir, "score_requests"))
    pairs_with_ratings = pairs.join(
        inputs.load_current_ratings(spark, data_dir), RATING_KEYS, "left"
    )
    scored = inputs.load_factor_model(spark, data_dir).score(pairs_with_ratings)
    return scored.select(*RATING_KEYS, "score", rated_indicator().alias("weight"))


def als_top_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find and report each user's top product in the full catalog, penalizing rated products."""
    model = inputs.load_factor_model(spark, data_dir)
    ratings = inputs.load_current_ratings(spark, data_dir)
    top_products = materialize(search.best_product(model, ratings), "best")
    with OutputFolder(spark, output).publishing() as path:
        reports.write_best_products(top_products, path)
    return top_products


def als_unrated_top_n(
    spark: SparkSession, data_dir: str, n: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the top ``n`` unrated products for each user."""
    model = inputs.load_factor_model(spark, data_dir)
    ratings = inputs.load_current_ratings(spark, data_dir)
    return search.unrated_top_products(model, ratings, n)


def approx_als_top_n(
    spark: SparkSession,
    data_dir: str,
    n: int = defaults.NUM_RECOMMENDATIONS,
    recall: float = defaults.RECALL,
) -> DataFrame:
    """Approximate ``als_unrated_top_n``, pruning the catalog as far as target ``recall`` allows."""
    model = inputs.load_factor_model(spark, data_dir)
    ratings = inputs.load_current_ratings(spark, data_dir)
    return search.approximate_top_products(model, ratings, n, recall)


def als_similar_products(
    spark: SparkSession, data_dir: str, n: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each product's ``n`` nearest neighbors by cosine similarity of factor vectors."""
    return search.similar_products(
        inputs.load_factor_model(spark, data_dir).products, n
    )
