"""Assign locality keys so that related users and products can be processed in the same partition.

The MinHash of a user's products is often an outlier. Each product therefore takes the most common
MinHash of its raters as its locality key (``home``), and each user then takes the most common key
of their products. Locality keys affect only partitioning, never results.
"""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from tastegrid.operators.joins import join_aggregate
from tastegrid.storage.scratch import materialize

_NUM_LOCALITY_KEYS = 2**31
# One in this many products is sampled as a landmark.
PRODUCTS_PER_LANDMARK = 4


def assign_locality_keys(
    ratings: DataFrame, user: str = "user_id", max_raters: float = inf
) -> tuple[DataFrame, DataFrame]:
    """Return materialized user and product tables, each with ``n_rows`` and ``home``.

    ``home`` is null for products with more than ``max_raters`` raters, and for users who rated
    only such products.
    """
    interactions = ratings.select(user, "product_id")
    min_hashes = interactions.groupBy(user).agg(
        expr(f"min(pmod(xxhash64(product_id), {_NUM_LOCALITY_KEYS})) AS home")
    )
    products = _commonest_home(
        join_aggregate(interactions, min_hashes, user), "product_id"
    )
    locality_key = when(col("n_rows") <= max_raters, col("home"))
    products = materialize(products.withColumn("home", locality_key), "keys")
    return (
        materialize(
            _commonest_home(interactions.join(products, "product_id"), user), "keys"
        ),
        products,
    )


def assign_locality_keys_by_landmarks(
    ratings: DataFrame, user: str = "user_id"
) -> DataFrame:
    """Return a materialized table of all users with ``n_rows`` and ``home``, using a product sample.

    Unless histories are short, a sample is enough to locate a user, provided that it is the same
    for all users. Only the ratings of these landmark products are shuffled. ``home`` is null for
    users who rated none of them.
    """
    is_landmark = expr(f"pmod(xxhash64(1, product_id), {PRODUCTS_PER_LANDMARK}) = 0")
    locality_keys, _ = assign_locality_keys(ratings.filter(is_landmark), user)
    users = ratings.groupBy(user).agg(count("*").alias("n_rows"))
    return materialize(users.join(locality_keys.drop("n_rows"), user, "left"), "keys")


def _commonest_home(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count and the most common ``home`` for each ``key``.

    The count and ``home`` are packed into one integer, so Spark can take the max without a sort.
    """
    agg_exprs = (
        "sum(count) AS n_rows",
        f"max(count * {_NUM_LOCALITY_KEYS} + home) % {_NUM_LOCALITY_KEYS} AS home",
    )
    return rows.groupBy(key, "home").count().groupBy(key).agg(*map(expr, agg_exprs))
