"""Compute each user's top-N products while aggregating only a fraction of the neighbour votes.

A vote is one neighbour's rating of a product, and a score is the similarity-weighted mean of the
votes. With positive weights, a score cannot exceed the product's highest neighbour rating, so the
threshold algorithm applies (Fagin, Lotem and Naor, PODS 2001):

1. Estimate, from a sample of users, a threshold that the last entry of most top-N lists meets.
2. Score only the products whose upper bound meets the threshold. A list is final if its last
   score also meets it.
3. Repeat for the remaining users, with a new threshold and bounds from their own neighbours. Full
   aggregation is needed only for the last few users and for those with a negative similarity.

Votes are aggregated, and lists truncated, in the task that produces them (``operators.circles``).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from math import inf

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode, expr, lit

from tastegrid import defaults
from tastegrid.functions.draws import random_uniform
from tastegrid.functions.numbers import rounded_sort_key
from tastegrid.operators.circles import Circles
from tastegrid.operators.joins import (
    SkewLimits,
    join_aggregate,
    semi_join,
    prefilter_by_bitmap,
    materialize_distinct_keys,
)
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.ordering import (
    ranking_order,
    make_rank_threshold,
    meets_threshold,
    top_per_group,
    add_cumulative_offsets,
)
from tastegrid.operators.ratings import RATING_KEYS
from tastegrid.session import compute_task_count
from tastegrid.storage.scratch import materialize

# The threshold is estimated from a user sample with about this many links, and set so that this
# fraction of the sample meets it. The other users usually have few neighbours and are cheap to score.
SAMPLE_LINKS = 10_000
MIN_RESOLVED_FRACTION = 0.8

_VOTE_TERMS = {"pull": "similarity * rating", "weight": "similarity", "support": "1"}
# The rating plus a tolerance that exceeds the floating-point error of a mean.
_SCORE_UPPER_BOUND = "rating + 1e-12 * abs(rating)"


@dataclass(frozen=True)
class Ballot:
    """Computes a top-``n`` product list per user for each value in ``min_supports``.

    Scores the users in ``links`` from the neighbour ratings in ``theirs``. The two DataFrames
    share the join key ``neighbor_id``.
    """

    model: NeighborhoodModel
    links: DataFrame
    theirs: DataFrame
    min_supports: Sequence[int] = (1,)
    n: int = defaults.NUM_RECOMMENDATIONS
    exclude_rated: bool = False
    limits: SkewLimits = SkewLimits()

    @classmethod
    def of(cls, model: NeighborhoodModel, **options: object) -> "Ballot":
        """Create an instance covering all users and products in ``model``."""
        links = model.links.drop("rank", "n_common")
        neighbor_ratings = model.ratings.selectExpr(
            "user_id AS neighbor_id", "product_id", "rating"
        )
        return cls(model, links, neighbor_ratings, **options)

    def result(self) -> DataFrame:
        """Return the top-N lists as ``min_support, user_id, rank, product_id, score``."""
        pending, resolved_dfs, max_votes = self, [], inf
        while self.limits.task_pairs < pending.load.n_votes < max_votes:
            threshold = pending._threshold()
            max_votes = pending.load.n_votes / 2
            if threshold is not None:
                resolved_dfs.append(pending._final_lists(threshold))
                pending = pending.without(resolved_dfs[-1].filter("rank = 1"))
        return reduce(
            DataFrame.unionByName,
            resolved_dfs,
            pending._lists(pending.links, self.theirs),
        )

    def without(self, resolved_users: DataFrame) -> "Ballot":
        """Return a copy that excludes ``resolved_users``, without shuffling their links."""
        if self._is_small:
            links = self.links.join(
                materialize_distinct_keys(resolved_users, "user_id"),
                "user_id",
                "left_anti",
            )
        else:
            users = materialize_distinct_keys(self.links, "user_id").join(
                resolved_users, "user_id", "left_anti"
            )
            users = materialize(users, "keys")
            links = prefilter_by_bitmap(self.links, users, "user_id").join(
                users, "user_id", "left_semi"
            )
        return replace(self, links=materialize(links, "links"))

    @cached_property
    def load(self) -> Row:
        """Workload statistics: ``n_links``, ``n_votes``, ``longest`` history and ``least`` weight."""
        neighbor_stats = self.links.groupBy("neighbor_id").agg(
            count("*").alias("count"), F.min("similarity").alias("least")
        )
        return (
            neighbor_stats.join(self.model.lengths, "neighbor_id")
            .selectExpr(
                "sum(count) AS n_links",
                "nvl(sum(double(count) * length), 0) AS n_votes",
                "nvl(max(length), 0) AS longest",
                "min(least) AS least",
            )
            .first()
        )

    def votes(
        self,
        links: DataFrame,
        neighbor_ratings: DataFrame,
        partitioner: Circles | None = None,
    ) -> DataFrame:
        """Join each link with its neighbour's ratings. A hub's votes are spread across tasks."""
        if partitioner := partitioner or self._circles(links):
            replicated_ratings = partitioner.place_ratings(neighbor_ratings).hint(
                "shuffle_hash"
            )
            return partitioner.place_links().join(
                replicated_ratings, ["task", "neighbor_id"]
            )
        # The ratings are small enough to broadcast, so this is the only shuffle up to the final lists.
        n_tasks = compute_task_count(
            links.sparkSession, self.load.n_votes, self.limits.task_pairs
        )
        return links.repartition(n_tasks, "user_id").join(
            broadcast(neighbor_ratings), "neighbor_id"
        )

    @property
    def _is_small(self) -> bool:
        return self.model.n_ratings <= self.limits.hashed_ratings

    def _circles(self, links: DataFrame) -> Circles | None:
        """Assign these users to tasks, or return None if the ratings can be broadcast."""
        return (
            None
            if self._is_small
            else Circles.of(links, self.model.lengths, self.limits)
        )

    def _threshold(self) -> Column | None:
        """Estimate a threshold that most lists meet, or return None if no sampled list is full.

        The threshold affects only performance, not the results.
        """
        is_sampled = (
            random_uniform(defaults.SEED, "user_id") < SAMPLE_LINKS / self.load.n_links
        )
        last_entries = self._lists(self.links.filter(is_sampled), self.theirs).filter(
            col("rank") == self.n
        )
        cutoffs = sorted(
            last_entries.select(-rounded_sort_key("score"), "product_id").collect()
        )
        if not cutoffs:
            return None
        negated_score, product_id = cutoffs[int(MIN_RESOLVED_FRACTION * len(cutoffs))]
        return make_rank_threshold(lit(-negated_score), lit(product_id))

    def _final_lists(self, threshold: Column) -> DataFrame:
        """Materialize the lists of users whose results no product below ``threshold`` can change."""
        with_bounds = self.theirs.withColumn("bound", expr(_SCORE_UPPER_BOUND))
        candidates = with_bounds.filter(
            meets_threshold("bound", "product_id", threshold)
        )
        candidates = candidates.join(
            self.links.select("neighbor_id").distinct(), "neighbor_id", "left_semi"
        )
        ranked = self._lists(
            self.links, semi_join(self.theirs, candidates, "product_id")
        )

        is_resolved = (col("rank") == self.n) & meets_threshold(
            "score", "product_id", threshold
        )
        ranked = ranked.withColumn(
            "n_safe", count_if(is_resolved).over(Window.partitionBy("user_id"))
        )
        resolved = ranked.filter(col("n_safe") == len(self.min_supports)).drop("n_safe")
        if self.load.least < 0:
            resolved = resolved.join(
                self.links.filter("similarity < 0"), "user_id", "left_anti"
            )
        return materialize(resolved, "ranked")

    def _lists(self, links: DataFrame, neighbor_ratings: DataFrame) -> DataFrame:
        sums = self._sums(links, neighbor_ratings).filter("weight != 0")
        scored = sums.withColumn("min_support", explode(lit(list(self.min_supports))))
        scored = scored.filter("support >= min_support").withColumn(
            "score", expr("pull / weight")
        )
        order = ranking_order("score", "product_id")
        ranked = top_per_group(scored, ["user_id", "min_support"], order, self.n)
        return ranked.select("min_support", "user_id", "rank", "product_id", "score")

    def _sums(self, links: DataFrame, neighbor_ratings: DataFrame) -> DataFrame:
        """Sum ``pull, weight, support`` over the neighbours for each candidate user-product pair.

        Joining a neighbour with a long history would fan out all its ratings to every linked user.
        However, a product rated only by that neighbour scores exactly that rating, so only the
        neighbour's top-rated products can reach the top N. The longest history in a neighbourhood
        is therefore not joined in full: it supplies just enough top-rated candidates, and its
        ratings are looked up for the candidates from the other neighbours.
        """
        if self.load.longest <= self.limits.long_history:
            return self._walked_sums(links, neighbor_ratings)
        skewed_links = self._longest_histories(links)
        if skewed_links.isEmpty():
            return self._walked_sums(links, neighbor_ratings)
        unskewed_sums = self._walked_sums(
            links.join(skewed_links, "user_id", "left_anti"), neighbor_ratings
        )
        links = materialize(links.join(skewed_links, "user_id", "left_semi"), "links")
        other_votes = self.votes(
            links.join(skewed_links, ["user_id", "neighbor_id"], "left_anti"),
            neighbor_ratings,
        )
        sums = _summed(
            other_votes.unionByName(
                _get_neighbor_top_products(skewed_links, neighbor_ratings),
                allowMissingColumns=True,
            )
        )
        if self.exclude_rated:
            sums = sums.join(
                semi_join(self.model.ratings, skewed_links, "user_id"),
                RATING_KEYS,
                "left_anti",
            )
        total_exprs = (
            f"{name} + nvl2(rating, {term}, 0) AS {name}"
            for name, term in _VOTE_TERMS.items()
        )
        return (
            sums.join(skewed_links, "user_id")
            .join(
                semi_join(neighbor_ratings, skewed_links, "neighbor_id"),
                ["neighbor_id", "product_id"],
                "left",
            )
            .selectExpr(*RATING_KEYS, *total_exprs)
            .unionByName(unskewed_sums)
        )

    def _walked_sums(self, links: DataFrame, neighbor_ratings: DataFrame) -> DataFrame:
        """Compute ``_sums`` from all votes, without shuffling the votes or their aggregates."""
        partitioner = self._circles(links)
        partition_cols = ["task"] if partitioner else []
        sums = _summed(
            self.votes(links, neighbor_ratings, partitioner), *partition_cols
        )
        if self.exclude_rated:
            rated = self.model.ratings.select(*RATING_KEYS)
            if partitioner:
                rated = prefilter_by_bitmap(rated, partitioner.members, "user_id")
                rated = partitioner.place_pairs(rated).hint("shuffle_hash")
            sums = sums.join(rated, [*partition_cols, *RATING_KEYS], "left_anti")
        return sums.drop(*partition_cols)

    def _longest_histories(self, links: DataFrame) -> DataFrame:
        """Return each user's link to the neighbour with the most ratings, if over ``long_history``.

        ``depth`` is large enough for that neighbour's top ``depth`` products to include ``n`` that
        neither the user nor their other neighbours rated, capped at the history length.
        """
        long_histories = self.model.lengths.filter(
            f"length > {self.limits.long_history}"
        )
        links = semi_join(
            links, semi_join(links, long_histories, "neighbor_id"), "user_id"
        )
        links = links.join(
            self.model.means.select("user_id", "n_ratings"), "user_id", "left"
        )
        skewed_links = (
            links.join(self.model.lengths, "neighbor_id")
            .groupBy("user_id")
            .agg(
                expr("max(struct(length, neighbor_id, similarity)) AS link"),
                expr(
                    f"sum(length) - max(length) + nvl(max(n_ratings), 0) + {self.n} AS enough"
                ),
            )
        )
        skewed_links = skewed_links.selectExpr(
            "user_id",
            "link.neighbor_id",
            "link.similarity",
            "least(enough, link.length) AS depth",
        )
        return materialize(skewed_links, "longest")


def _summed(votes: DataFrame, *partition_cols: str) -> DataFrame:
    """Sum ``pull, weight, support`` per user and product. Rows with a null rating contribute 0."""
    sum_exprs = (
        f"sum(nvl2(rating, {term}, 0)) AS {name}" for name, term in _VOTE_TERMS.items()
    )
    return votes.groupBy(*partition_cols, *RATING_KEYS).agg(*map(expr, sum_exprs))


def _get_neighbor_top_products(
    links: DataFrame, neighbor_ratings: DataFrame
) -> DataFrame:
    """Return ``user_id, product_id`` for the ``depth`` top-rated products of each link's neighbour."""
    order = ["neighbor_id", *ranking_order("rating", "product_id")]
    ranked_ratings, _ = add_cumulative_offsets(
        semi_join(neighbor_ratings, links, "neighbor_id"), order, name="place"
    )
    ranked_ratings = materialize(ranked_ratings, "charts")
    offset_ranges = ranked_ratings.groupBy("neighbor_id").agg(
        expr("min(place) top"), expr("count(*) size")
    )
    offsets = join_aggregate(links, offset_ranges, "neighbor_id").selectExpr(
        "user_id", "explode(sequence(top, top + least(depth, size) - 1)) AS place"
    )
    return offsets.join(ranked_ratings, "place").select(*RATING_KEYS)
