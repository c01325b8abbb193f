"""Rank target products against the full catalog, per user, with a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr

from tastegrid import defaults
from tastegrid.operators.factors import FactorModel
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.operators.ratings import RATING_KEYS
from tastegrid.operators.search import SearchLimits, VectorIndex
from tastegrid.storage.scratch import materialize


def compute_target_ranks(
    model: FactorModel,
    ratings: DataFrame,
    targets: DataFrame,
    penalty: float = defaults.RATED_PENALTY,
    limits: SearchLimits = SearchLimits(leaf_items=16),
) -> DataFrame:
    """Return the 1-based rank (``place``) of each target that has user and product vectors.

    ``targets`` must be distinct ``user_id, product_id`` pairs that are not in ``ratings``.
    ``penalty`` is subtracted from the scores of rated products. The full ranking is never built:
    higher-ranked products are counted using score bounds, and only ``n_scored`` are scored
    individually.
    """
    scored_targets = model.score(targets.select(*RATING_KEYS), "floor").filter(
        "floor IS NOT NULL"
    )
    scored_targets = materialize(
        scored_targets.join(model.users.toDF("user_id", "features"), "user_id"),
        "targets",
    )
    # Split a user into several queries if their targets do not fit in one task.
    n_queries = ceil(count("*") / limits.tile_queries).alias("n_queries")
    user_offsets, _ = add_cumulative_offsets(
        scored_targets.groupBy("user_id").agg(n_queries), ["user_id"], "n_queries"
    )
    user_offsets = materialize(user_offsets, "keys")
    user_query_ids = user_offsets.selectExpr(
        "user_id", "explode(sequence(offset, offset + n_queries - 1)) AS id"
    )
    query_cols = "offset + pmod(hash(product_id), n_queries) AS id", "features"
    queries = scored_targets.join(user_offsets, "user_id").selectExpr(
        *query_cols, "product_id AS item_id", "floor"
    )
    rated_products = ratings.filter(col("rating") >= defaults.MIN_RATING).join(
        user_query_ids, "user_id"
    )

    index = VectorIndex.build(model.products, model.rank, limits)
    counts = index.count_ahead(
        queries, rated_products.select("id", "product_id"), penalty
    )
    return counts.join(user_query_ids, expr("query_id = id")).selectExpr(
        "user_id", "item_id AS product_id", "n_ahead + 1 AS place", "n_scored"
    )
