"""Deduplicate users with identical rating histories so neighbour search runs once per history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    size,
    struct,
)

from tastegrid.functions.numbers import rounded_sort_key
from tastegrid.operators.joins import semi_join
from tastegrid.operators.ordering import ranking_order, collect_in_order, top_per_group
from tastegrid.operators.similarity import COSINE_SUMS, cosine_sql
from tastegrid.storage.scratch import materialize

# Histories are treated as identical if their lengths and these two independent 64-bit digests match.
_DIGEST_INPUTS = {
    "digest": "product_id, rating",
    "second_digest": "1, rating, product_id",
}
_LINK_COLUMNS = ["neighbor_id", "similarity", "n_common"]


@dataclass(frozen=True)
class Twins:
    """Equivalence ``classes`` of users with identical rating histories, and their ``members``.

    Each class is keyed by its representative, ``first``: the member with the lowest user id.
    """

    classes: DataFrame
    members: DataFrame

    @classmethod
    def among(cls, ratings: DataFrame, min_ratings: int) -> "Twins | None":
        """Group users with at least ``min_ratings`` ratings by history; None if all are unique."""
        history_keys = ["n_common", *_DIGEST_INPUTS]
        digest_exprs = (
            f"bit_xor(xxhash64({inputs})) AS {name}"
            for name, inputs in _DIGEST_INPUTS.items()
        )
        agg_exprs = (
            "count(*) AS n_common",
            "sum(rating * rating) AS square",
            *digest_exprs,
        )
        users = ratings.groupBy("user_id").agg(*map(expr, agg_exprs))
        users = users.filter(f"n_common >= {min_ratings}")
        # One digest is enough to rule out duplicates.
        if users.groupBy("n_common", "digest").count().filter("count > 1").isEmpty():
            return None
        users = materialize(users, "histories")
        agg_exprs = "min(user_id) AS first", "count(*) AS size", "min(square) AS square"
        classes = materialize(
            users.groupBy(*history_keys).agg(*map(expr, agg_exprs)), "classes"
        )
        members = users.join(classes, history_keys).select("user_id", "first", "size")
        return cls(classes, materialize(members, "members"))

    def of_firsts(self, ratings: DataFrame) -> DataFrame:
        """Filter ``ratings`` to the representative of each class."""
        return ratings.join(
            self.classes.selectExpr("first AS user_id"), "user_id", "left_semi"
        )

    def firsts_of(self, users: DataFrame) -> DataFrame:
        """Map ``users`` to the ``user_id`` of their class representatives."""
        return semi_join(self.members, users, "user_id").selectExpr("first AS user_id")

    def expand(
        self, neighbors: DataFrame, k: int, users: DataFrame | None, min_norm: float
    ) -> DataFrame:
        """Expand each class's ``k`` nearest other classes into each user's ``k`` nearest neighbours.

        Each class gets one list of ``k + 1`` users, drawn from its own members as well, and each
        member takes the first ``k`` excluding itself. Ties are broken by lowest id, so a class has
        the same rank as its representative.
        """
        self_links = self.classes.filter("size > 1").withColumns(
            dict.fromkeys(COSINE_SUMS, col("square"))
        )
        self_links = self_links.selectExpr(
            "first", "1", "first", cosine_sql(min_norm), "n_common"
        )
        candidates = self._by_member(neighbors.union(self_links), k + 1)
        top_links = top_per_group(
            candidates, ["first"], ranking_order("similarity", "neighbor_id"), k + 1
        )
        top_links = top_links.withColumn("link", struct(*_LINK_COLUMNS))
        neighbor_lists = materialize(
            collect_in_order(top_links, ["first"], "rank", links="link"), "lists"
        )

        members = (
            self.members if users is None else semi_join(self.members, users, "user_id")
        )
        neighbors_expr = (
            f"slice(filter(links, link -> link.neighbor_id != user_id), 1, {k})"
        )
        exploded = members.join(neighbor_lists, "first").selectExpr(
            "user_id", f"posexplode({neighbors_expr})"
        )
        return exploded.selectExpr("user_id", "pos + 1 AS rank", "col.*")

    def _by_member(self, links: DataFrame, list_size: int) -> DataFrame:
        """Explode each link to a class into links to members that could rank within ``list_size``."""
        lowest_ids = top_per_group(
            self.members.filter("size > 1"), ["first"], ["user_id"], list_size
        )
        lowest_ids = collect_in_order(lowest_ids, ["first"], "user_id", ids="user_id")
        lowest_ids = materialize(
            lowest_ids.withColumnRenamed("first", "neighbor_id"), "members"
        )
        links = links.join(lowest_ids, "neighbor_id", "left")

        member_ids = coalesce("ids", array("neighbor_id"))
        similarity_window = Window.partitionBy("user_id").orderBy(
            -rounded_sort_key("similarity")
        )
        n_closer = F.sum(size(member_ids)).over(
            similarity_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        remaining_slots = greatest(
            list_size - greatest(n_closer, col("rank") - 1), lit(0)
        )
        links = links.withColumn(
            "ids", F.slice(member_ids, 1, remaining_slots.cast("int"))
        )
        return links.selectExpr(
            "user_id AS first", "explode(ids) AS neighbor_id", *_LINK_COLUMNS[1:]
        )
