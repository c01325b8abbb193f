"""Connected components of the user graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tastegrid.operators.joins import join_aggregate
from tastegrid.storage.scratch import materialize


def find_mutual_edges(neighbors: DataFrame) -> DataFrame:
    """Return an edge ``user_a < user_b`` for each pair of mutual neighbours."""
    pairs = neighbors.selectExpr(
        "least(user_id, neighbor_id) AS user_a",
        "greatest(user_id, neighbor_id) AS user_b",
    )
    return pairs.groupBy("user_a", "user_b").count().filter("count = 2").drop("count")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, component_size`` for each user in edges ``user_a < user_b``.

    The component id is the lowest user id in the component.
    """
    star_edges = contract_to_stars(edges.selectExpr("user_b AS high", "user_a AS low"))
    sizes = star_edges.groupBy("low").agg(expr("count(*) + 1 AS component_size"))
    members = join_aggregate(star_edges.union(sizes.select("low", "low")), sizes, "low")
    return members.selectExpr(
        "high AS user_id", "low AS component_id", "component_size"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges ``high > low`` to one edge from each id to the lowest id in its component.

    Alternates large-star and small-star steps until every component is a star. The number of
    iterations is polylogarithmic in the component size, even for a long chain (Kiveris et al.,
    SoCC 2014). No step collects all edges of one id in a single task.
    """
    edges = materialize(edges, "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each user's higher-id neighbours to the lowest id among the user and its neighbours."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return join_aggregate(edges, min_neighbors, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each user and its lower-id neighbours to the lowest of those neighbours."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_aggregate(edges, min_neighbors, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every user with an edge to a lower id has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (user_id, is_leaf)"
    )
    users = endpoints.groupBy("user_id").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return users.filter("unsettled").isEmpty()
