"""The neighbourhood model: each user's most similar users, and the ratings predicted from them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, sequence

from tastegrid import defaults
from tastegrid.operators.calibration import boldest_setting, trial_sample
from tastegrid.operators.circles import Circles, with_home_keys
from tastegrid.operators.joins import (
    SkewLimits,
    join_aggregate,
    semi_join,
    prefilter_by_bitmap,
)
from tastegrid.operators.neighbor_search import select_top_k_links, top_neighbors
from tastegrid.operators.ratings import RATING_KEYS, get_distinct_pairs, means
from tastegrid.operators.similarity import Overlaps, symmetrize_edges
from tastegrid.session import run_concurrently
from tastegrid.storage.scratch import dense_tables, keep_only, materialize
from tastegrid.storage.versions import OutputFolder

NEIGHBORS_SCHEMA = (
    "user_id bigint, rank int, neighbor_id bigint, similarity double, n_common bigint"
)

MAX_HASHED_RATINGS = SkewLimits.hashed_ratings
# Users with more requested pairs than this are salted across several tasks.
PAIRS_PER_SALT = 10_000

_SAVED_TABLES = "ratings", "means", "neighbors"


def top_neighbors_from_graph(
    edges: DataFrame, k: int = defaults.NUM_NEIGHBORS, users: DataFrame | None = None
) -> DataFrame:
    """Like ``top_neighbors``, but from a precomputed similarity graph."""
    directed_edges = symmetrize_edges(edges)
    return select_top_k_links(
        (
            directed_edges
            if users is None
            else semi_join(directed_edges, users, "user_id")
        ),
        k,
    )


def approximate_top_neighbors(
    ratings: DataFrame,
    k: int = defaults.NUM_NEIGHBORS,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    recall: float = defaults.RECALL,
) -> DataFrame:
    """Return at least the fraction ``recall`` of the exact top neighbours, with exact similarities.

    Each user's most popular products are excluded from candidate generation, however few raters
    they have, and pairs that match on too few of the remaining products are pruned. The cutoff is
    calibrated on the exact neighbours of a user sample; if no cutoff is safe, none is applied and
    the result is exact.
    """
    overlaps = Overlaps.of(ratings, min_common, SkewLimits(bestseller_raters=0))
    sample_users = trial_sample(
        overlaps.ratings.select("user_id").distinct(), "user_id"
    )
    exact_neighbors = top_neighbors_from_graph(
        overlaps.edges(sample_users), k, sample_users
    )
    trials = (
        exact_neighbors.withColumn(
            "setting", explode(sequence(lit(1), lit(min_common)))
        )
        .groupBy("setting", "user_id")
        .agg(expr("count_if(n_met >= setting) AS hits"), expr("count(*) AS wanted"))
    )
    edges = overlaps.edges(
        min_met=boldest_setting(trials, recall, exact=1), with_task=True
    )
    return top_neighbors_from_graph(edges.drop("changed", "n_met"), k)


@dataclass(frozen=True)
class NeighborhoodModel:
    """A user-based kNN model: training ``ratings``, per-user ``means`` and ranked ``links``.

    ``links`` holds the ``neighbors``, usually with each user's locality key ``home`` (see
    ``operators.circles``).
    """

    ratings: DataFrame
    means: DataFrame
    links: DataFrame

    @classmethod
    @dense_tables()
    def fit(
        cls,
        ratings: DataFrame,
        k: int = defaults.NUM_NEIGHBORS,
        min_common: int = defaults.MIN_COMMON_RATINGS,
        users: DataFrame | None = None,
    ) -> "NeighborhoodModel":
        """Fit to deduplicated ratings. If ``users`` is given, fit only what is needed for them."""
        ratings = materialize(ratings.select(*RATING_KEYS, "rating"), "ratings")
        search_fn = partial(top_neighbors, ratings, k, min_common, users=users)
        return cls._found_by(search_fn, ratings, users)

    @classmethod
    def of(
        cls, ratings: DataFrame, neighbors: DataFrame, users: DataFrame | None = None
    ) -> "NeighborhoodModel":
        """Build a model from materialized ratings and the ``neighbors`` of all users or ``users``."""
        return cls._found_by(lambda: neighbors, ratings, users)

    @classmethod
    @dense_tables()
    def _found_by(
        cls,
        search_fn: Callable[[], DataFrame],
        ratings: DataFrame,
        users: DataFrame | None,
    ) -> "NeighborhoodModel":
        """Build a model from the result of ``search_fn``, deleting its intermediate tables."""
        spark = ratings.sparkSession
        materialize_links = partial(
            keep_only, spark, lambda: with_home_keys(search_fn()), "model"
        )
        if users is None:
            materialize_means = partial(materialize, means(ratings), "model")
            return cls(
                ratings, *run_concurrently(spark, materialize_means, materialize_links)
            )
        links = materialize_links()
        return cls.around(_get_neighborhood_ratings(ratings, users, links), links)

    @classmethod
    def around(cls, ratings: DataFrame, neighbors: DataFrame) -> "NeighborhoodModel":
        """Build a model from materialized ``neighbors`` and the subset of ``ratings`` they need."""
        ratings = materialize(ratings, "ratings")
        return cls(ratings, materialize(means(ratings), "model"), neighbors)

    @property
    def neighbors(self) -> DataFrame:
        """Each user's neighbours with their ``rank``."""
        return self.links.drop("home")

    @cached_property
    def n_ratings(self) -> int:
        """The total number of ratings, cached after the first access."""
        return self.means.agg(F.sum("n_ratings")).first()[0] or 0

    @property
    def lengths(self) -> DataFrame:
        """The rating count (``length``) of every possible ``neighbor_id``."""
        return self.means.selectExpr("user_id AS neighbor_id", "n_ratings AS length")

    @property
    def vote_key(self) -> list[str]:
        """The grouping key for ``votes``. For large models it includes the partition key ``task``."""
        return (
            RATING_KEYS
            if self.n_ratings <= MAX_HASHED_RATINGS
            else ["task", *RATING_KEYS]
        )

    def save(self, folder: OutputFolder) -> None:
        """Publish the three tables as one version."""
        with folder.publishing() as path:
            for name, table in zip(
                _SAVED_TABLES, (self.ratings, self.means, self.links)
            ):
                table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, folder: OutputFolder) -> "NeighborhoodModel":
        """Load the most recently saved model."""
        path = folder.current_path()
        return cls(
            *(folder.spark.read.parquet(f"{path}/{name}") for name in _SAVED_TABLES)
        )

    def for_users(self, users: DataFrame) -> "NeighborhoodModel":
        """Return a model that covers at least ``users``, at a cost proportional to their number."""
        if self.n_ratings > MAX_HASHED_RATINGS:
            # ``Circles`` selects the ratings these links need, so they are not copied here.
            return NeighborhoodModel(
                self.ratings,
                self.means,
                prefilter_by_bitmap(self.links, users, "user_id"),
            )
        neighbors = semi_join(self.links, users, "user_id")
        ratings = materialize(
            _get_neighborhood_ratings(self.ratings, users, neighbors), "ratings"
        )
        return NeighborhoodModel(ratings, self.means, neighbors)

    def narrowed(self, k: int) -> "NeighborhoodModel":
        """Return the model restricted to each user's top ``k`` neighbours."""
        return NeighborhoodModel(
            self.ratings, self.means, self.links.filter(f"rank <= {k}")
        )

    def votes(self, rows: DataFrame) -> DataFrame:
        """Return one row per distinct pair in ``rows`` and neighbour who rated its product.

        Each row has the neighbour's ``rating`` and its ``deviation`` from the neighbour's mean.
        Group by ``vote_key`` to aggregate the votes for a pair.
        """
        join_keys = ["neighbor_id", "product_id"]
        pairs = get_distinct_pairs(rows)
        # There are far more lookups than ratings, so hash join on the ratings and avoid sorting.
        if self.n_ratings <= MAX_HASHED_RATINGS:
            neighbor_ratings = broadcast(self._as_votes(self.ratings))
            return pairs.join(self.neighbors, "user_id").join(
                neighbor_ratings, join_keys
            )
        pairs = materialize(pairs, "pairs")
        request_counts = pairs.groupBy("user_id").agg(
            expr("count(*) AS n_asked"),
            expr(f"ceil(count(*) / {PAIRS_PER_SALT}) AS n_slices"),
        )
        limits = SkewLimits(hashed_ratings=MAX_HASHED_RATINGS)
        partitioner = Circles.of(self.links, self.lengths, limits, request_counts)
        links = partitioner.place_links().hint("shuffle_hash")
        neighbor_ids = partitioner.followed.selectExpr("neighbor_id AS user_id")
        ratings = prefilter_by_bitmap(
            prefilter_by_bitmap(self.ratings, pairs, "product_id"),
            neighbor_ids,
            "user_id",
        )
        neighbor_ratings = partitioner.place_ratings(
            self._as_votes(ratings), pairs
        ).hint("shuffle_hash")
        lookups = partitioner.place_pairs(pairs).join(links, ["task", "user_id"])
        return lookups.join(neighbor_ratings, ["task", *join_keys])

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, ``n_support`` and ``source`` to rows of ``user_id, product_id``.

        A prediction is the user's mean plus the similarity-weighted average of the neighbours'
        mean-centred ratings (Resnick et al., CSCW 1994). It falls back to the user's mean if no
        neighbour rated the product, and to 0 for unknown users. It is not clamped to the rating
        scale.
        """
        adjustments = self._deviations(rows).agg(
            expr("try_divide(sum(pull), sum(weight)) AS shift"),
            count("*").alias("n_votes"),
        )
        return self._with_baseline(rows, adjustments).selectExpr(
            *rows.columns,
            "coalesce(mean_rating + shift, mean_rating, 0D) AS prediction",
            "coalesce(n_votes, 0) AS n_support",
            """CASE WHEN mean_rating IS NULL THEN 'unknown_user'
                    WHEN shift IS NULL THEN 'user_mean'
                    ELSE 'neighbors' END AS source""",
        )

    def predict_by_size(self, rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Add a ``predictions`` array with one entry per neighbourhood size, using a single join.

        A neighbour counts towards the size whether or not they rated the product.
        """
        adjustments_sql = ", ".join(
            f"try_divide(sum(if(rank <= {k}, pull, 0D)), sum(if(rank <= {k}, weight, 0D)))"
            for k in sizes
        )
        adjustments = self._deviations(rows).agg(
            expr(f"array({adjustments_sql}) AS shifts")
        )
        predictions_sql = ", ".join(
            f"coalesce(mean_rating + shifts[{i}], mean_rating, 0D)"
            for i in range(len(sizes))
        )
        scored = self._with_baseline(rows, adjustments)
        return scored.selectExpr(
            *rows.columns, f"array({predictions_sql}) AS predictions"
        )

    def _as_votes(self, ratings: DataFrame) -> DataFrame:
        return ratings.join(self.means, "user_id").selectExpr(
            "user_id AS neighbor_id",
            "product_id",
            "rating",
            "rating - mean_rating AS deviation",
        )

    def _deviations(self, rows: DataFrame) -> GroupedData:
        terms = "similarity * deviation AS pull", "abs(similarity) AS weight"
        return (
            self.votes(rows)
            .selectExpr(*self.vote_key, "rank", *terms)
            .groupBy(*self.vote_key)
        )

    def _with_baseline(self, rows: DataFrame, adjustments: DataFrame) -> DataFrame:
        user_means = self.means.select("user_id", "mean_rating")
        return join_aggregate(rows, adjustments.drop("task"), RATING_KEYS, "left").join(
            user_means, "user_id", "left"
        )


def _get_neighborhood_ratings(
    ratings: DataFrame, users: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return the ratings of ``users`` and their neighbours."""
    user_ids = users.select("user_id").union(neighbors.select("neighbor_id"))
    return semi_join(ratings, user_ids, "user_id")
