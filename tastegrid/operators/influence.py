"""Rating manipulation signals: anomalous ratings that influence other users' recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tastegrid.operators.joins import join_aggregate
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.ratings import means
from tastegrid.storage.scratch import materialize


def audit_user_influence(
    model: NeighborhoodModel, recommendations: DataFrame
) -> DataFrame:
    """Return ``user_id, n_ratings, deviation, n_followers, n_backed, n_sole`` for every user.

    ``deviation`` is the mean absolute difference between the user's ratings and the product means,
    each divided by the product's rating count (Chirita, Nejdl and Zamfir, WIDM 2005). Followers
    have the user as a neighbour. ``n_backed`` counts their ``recommendations`` for products the
    user rated, and ``n_sole`` counts the subset that no other neighbour rated.
    """
    ratings_with_means = join_aggregate(
        model.ratings, means(model.ratings, "product_id"), "product_id"
    )
    user_stats = ratings_with_means.groupBy("user_id").agg(
        expr("count(*) AS n_ratings"),
        expr("avg(abs(rating - mean_rating) / n_ratings) AS deviation"),
    )
    # Materialize to release the two shuffles of all ratings before the links are shuffled.
    user_stats = materialize(user_stats, "keys")
    neighbor_key = col("neighbor_id").alias("user_id")
    follower_counts = model.neighbors.groupBy(neighbor_key).agg(
        expr("count(*) AS n_followers")
    )
    # A pair has at most one vote per neighbour, so the window partitions are small.
    votes = model.votes(recommendations).selectExpr(
        "neighbor_id",
        f"count(*) OVER (PARTITION BY {', '.join(model.vote_key)}) AS n_votes",
    )
    vote_counts = votes.groupBy(neighbor_key).agg(
        expr("count(*) AS n_backed"), expr("count_if(n_votes = 1) AS n_sole")
    )
    report = user_stats.join(follower_counts, "user_id", "left").join(
        vote_counts, "user_id", "left"
    )
    return report.fillna(0, ["n_followers", "n_backed", "n_sole"])
