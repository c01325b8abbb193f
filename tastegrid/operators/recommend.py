"""Top-N product recommendations from a neighbourhood model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, expr, lit

from tastegrid import defaults
from tastegrid.operators.joins import SkewLimits, join_aggregate, prefilter_by_bitmap
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.ordering import (
    ranking_order,
    collect_in_order,
    top_per_group,
    add_cumulative_offsets,
)
from tastegrid.operators.ratings import RATING_KEYS
from tastegrid.operators.voting import Ballot
from tastegrid.storage.scratch import materialize


def top_products(
    model: NeighborhoodModel,
    n: int = defaults.NUM_RECOMMENDATIONS,
    exclude_rated: bool = False,
) -> DataFrame:
    """Return each user's top ``n`` products as ``user_id, rank, product_id, score``.

    The score is the similarity-weighted mean of the neighbours' ratings. Products whose weights
    sum to 0 are not scored. Users without neighbours are omitted.
    """
    return top_products_by_support(model, [1], n, exclude_rated).drop("min_support")


def top_products_by_support(
    model: NeighborhoodModel,
    min_supports: Sequence[int],
    n: int = defaults.NUM_RECOMMENDATIONS,
    exclude_rated: bool = False,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Compute ``top_products`` per ``min_support``, the minimum number of neighbour ratings."""
    options = {"min_supports": min_supports, "n": n, "exclude_rated": exclude_rated}
    return Ballot.of(model, **options, limits=limits).result()


def collect_ranked_lists(
    ranked: DataFrame, users: DataFrame, **array_columns: str
) -> DataFrame:
    """Collect ``ranked`` into rank-ordered arrays, with one output row per row of ``users``.

    ``array_columns`` maps each output array name to a column of ``ranked``. Users with no ranked
    rows get empty arrays.
    """
    collected = collect_in_order(ranked, ["user_id"], "rank", **array_columns)
    filled_cols = (coalesce(name, array()).alias(name) for name in array_columns)
    return (
        users.select("user_id")
        .join(collected, "user_id", "left")
        .select("user_id", *filled_cols)
    )


def build_named_lists(
    model: NeighborhoodModel, catalog: DataFrame, n: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the recommended ``product_ids`` and ``product_names`` for every training user.

    Products missing from ``catalog`` get a null name.
    """
    with_names = top_products(model, n).join(catalog, "product_id", "left")
    return collect_ranked_lists(
        with_names, model.means, product_ids="product_id", product_names="product_name"
    )


def explain(
    model: NeighborhoodModel, ranked: DataFrame, n_neighbors: int = 3
) -> DataFrame:
    """Return the neighbours with the largest ``contribution`` to each recommendation's score."""
    # Each user-product pair has at most one vote per neighbour, so the window partitions are small.
    pair_window = f"OVER (PARTITION BY {', '.join(model.vote_key)})"
    contributions = model.votes(ranked).selectExpr(
        *model.vote_key,
        "neighbor_id",
        f"try_divide(similarity * rating, sum(similarity) {pair_window}) AS contribution",
        f"count(*) {pair_window} AS n_support",
    )
    order = ranking_order("contribution", "neighbor_id")
    top_contributors = top_per_group(
        contributions, model.vote_key, order, n_neighbors, "neighbor_rank"
    )
    return top_contributors.select(
        *RATING_KEYS, "neighbor_rank", "neighbor_id", "contribution", "n_support"
    )


def recommend_most_popular(
    ratings: DataFrame,
    users: DataFrame,
    n: int = defaults.NUM_RECOMMENDATIONS,
    skip: DataFrame | None = None,
    audiences: DataFrame | None = None,
) -> DataFrame:
    """Recommend the most rated products that each of ``users`` has not rated yet.

    Returns ``user_id, rank, product_id``. User-product pairs in ``skip`` are also excluded. If
    ``audiences`` (the rating ``count`` per ``product_id``) is provided, ``ratings`` only needs to
    cover ``users``.
    """
    if audiences is None:
        audiences = ratings.groupBy("product_id").count()
    excluded = ratings.select(*RATING_KEYS)
    if skip is not None:
        excluded = excluded.union(skip.select(*RATING_KEYS))
    users = materialize(users.select("user_id"), "keys")
    excluded = prefilter_by_bitmap(excluded, users, "user_id")
    # A user needs at most the top n products plus one more for each of their exclusions.
    max_depth = (
        n
        + excluded.groupBy("user_id")
        .count()
        .selectExpr("nvl(max(count), 0)")
        .first()[0]
    )
    popularity, _ = add_cumulative_offsets(
        audiences, [desc("count"), "product_id"], name="place"
    )
    popularity = materialize(
        popularity.filter(f"place < {max_depth}").select("product_id", "place"), "chart"
    )
    candidates = _find_available_ranks(
        users, excluded.join(popularity, "product_id"), n
    ).join(popularity, "place")
    return top_per_group(candidates, ["user_id"], ["place"], n).select(
        "user_id", "rank", "product_id"
    )


def backfill_with_popular(
    ranked: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    n: int = defaults.NUM_RECOMMENDATIONS,
    audiences: DataFrame | None = None,
) -> DataFrame:
    """Pad the lists of ``users`` to ``n`` with popular products not already rated or recommended.

    Returns ``user_id, rank, product_id, source``, where ``source`` is ``neighbors`` or ``popular``.
    See ``recommend_most_popular`` for ``audiences``.
    """
    ranked = materialize(ranked.select("user_id", "rank", "product_id"), "ranked")
    complete_users = ranked.filter(f"rank = {n}")
    incomplete_users = (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(complete_users, "user_id", "left_anti")
    )
    popular = recommend_most_popular(
        ratings, incomplete_users, n, skip=ranked, audiences=audiences
    )
    popular = popular.withColumn("source", lit("popular"))
    candidates = ranked.withColumn("source", lit("neighbors")).union(popular)
    return top_per_group(
        candidates, ["user_id"], [col("source") == "popular", "rank"], n
    )


def _find_available_ranks(users: DataFrame, excluded: DataFrame, n: int) -> DataFrame:
    """Return popularity ranks not in ``excluded``, including at least each user's first ``n``.

    With ``t`` exclusions, the first ``n`` available ranks are less than ``t + n`` and at most ``n``
    positions after an excluded rank or the start of the ranking. The candidate count therefore
    scales with the number of ratings rather than with users times products.
    """
    depths = excluded.groupBy("user_id").agg(expr(f"count(*) + {n} AS depth"))
    excluded_ranks = join_aggregate(
        excluded, depths.join(users, "user_id"), "user_id"
    ).filter("place < depth")
    excluded_ranks = materialize(excluded_ranks.select("user_id", "place"), "taken")
    range_starts = excluded_ranks.union(users.selectExpr("user_id", "-1L"))
    candidates = range_starts.selectExpr(
        "user_id", f"explode(sequence(place + 1, place + {n})) AS place"
    )
    return candidates.distinct().join(excluded_ranks, ["user_id", "place"], "left_anti")
