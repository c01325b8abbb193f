"""Cosine similarity between users with enough co-rated products.

Ratings are self-joined on product and aggregated by user pair. A naive self-join is quadratic in
the number of raters of a hot (very popular) product, so three exact optimisations are applied:

1. Users with fewer than ``min_common`` ratings cannot qualify and are filtered out.
2. Fewer than ``min_common`` hot products are pruned from each user's ratings, most popular first.
   A qualifying pair still matches on another product, and the pruned ratings are added back after
   the join. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
3. Each pair is aggregated and filtered in the task that joins it (``operators.meetings``).
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tastegrid import defaults
from tastegrid.functions.draws import random_uniform
from tastegrid.functions.numbers import rounded_sort_key
from tastegrid.operators.joins import (
    SkewLimits,
    join_aggregate,
    semi_join,
    materialize_distinct_keys,
)
from tastegrid.operators.meetings import EDGE_KEYS, CoRatings, meet
from tastegrid.operators.ordering import (
    meets_threshold,
    top_per_group,
    add_cumulative_offsets,
)
from tastegrid.operators.ratings import RATING_KEYS
from tastegrid.storage.scratch import materialize

GRAPH_SCHEMA = "user_a bigint, user_b bigint, similarity double, n_common bigint"

# A proportion estimated from this many sampled edges has a standard error of at most 0.16%.
SAMPLE_EDGES = 100_000
# Maximum number of products pruned per user. Their terms are unrolled, because Spark generates
# code for plain expressions but interprets higher-order functions.
MAX_PRUNED_PER_USER = 9
# Maps each sum in the cosine formula to the two sides of the pair whose ratings it multiplies.
COSINE_SUMS = {"dot": "ab", "square_a": "aa", "square_b": "bb"}
_SUMS_BY_ID = (
    "dot",
    "if(user_a < user_b, square_a, square_b) AS square_a",
    "if(user_a < user_b, square_b, square_a) AS square_b",
)

# Upper bound on the cosine, given the partial sums and each side's sum of squared pruned ratings.
# Adding products can only increase one vector's distance from the line spanned by the other, and
# its squared norm grows by at most ``rest``. Distance divided by norm is the sine of the angle.
SIMILARITY_UPPER_BOUND = """sqrt(1 + 1e-12
    - nvl(1 - try_divide(pow(greatest(dot, 0D), 2), square_a * square_b), 0D)
    * greatest(try_divide(square_a, square_a + nvl(rest_a, 0D)),
               try_divide(square_b, square_b + nvl(rest_b, 0D)), 0D))"""


@dataclass(frozen=True)
class Load:
    """Size statistics for the ratings self-join.

    Holds the rating count, an upper bound on the number of joined rows (``n_meetings``), and the
    maximum number of unpruned ratings for one product (``crowd``).
    """

    n_ratings: int
    n_meetings: float
    crowd: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "Load":
        """Compute the statistics from ratings whose ``meets`` column flags the unpruned rows."""
        product_counts = ratings.groupBy("product_id").agg(
            count("*").alias("raters"), count_if("meets").alias("meeting")
        )
        agg_exprs = "sum(raters)", "sum(double(raters) * meeting)", "max(meeting)"
        return cls(
            *(value or 0 for value in product_counts.selectExpr(*agg_exprs).first())
        )


@dataclass(frozen=True)
class Overlaps:
    """Prefix-filtered self-join that finds user pairs with enough co-rated products.

    ``ratings`` holds the eligible ratings. ``aside`` holds each user's pruned ratings, or is None
    if there are no hot products.

    The ``turn`` column orders users by their most popular unpruned hot product. Any product pruned
    for the earlier user of a pair is also pruned for the later user, if they rated it. The earlier
    user's unpruned ratings are therefore joined with all of the later user's ratings, and the two
    pruned arrays supply the remaining overlap. Users with no unpruned hot product come last, with
    ``turn`` 0. Ties can be broken in any order.
    """

    ratings: DataFrame
    load: Load
    aside: DataFrame | None
    aside_per_user: int
    min_common: int
    limits: SkewLimits

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        min_common: int,
        limits: SkewLimits = SkewLimits(),
        users: DataFrame | None = None,
        changed: str = "false",
        fold: str = "0",
    ) -> "Overlaps":
        """Prepare the self-join for all pairs, or only for pairs involving ``users``.

        ``changed`` and ``fold`` are SQL expressions that label each rating, for use by ``edges``
        and ``edges_by_fold`` respectively.
        """
        if min_common < 1:
            raise ValueError("min_common must be at least 1")
        ratings = ratings.selectExpr(
            *RATING_KEYS, "rating", f"{changed} AS changed", f"{fold} AS fold"
        )
        if users is not None:
            ratings = semi_join(
                ratings, semi_join(ratings, users, "user_id"), "product_id"
            )
        active_users = (
            ratings.groupBy("user_id").count().filter(f"count >= {min_common}")
        )
        n_salts = f"1 + count DIV {1 + limits.long_history}"
        salt = f"if(count > {limits.long_history}, 1 + pmod(hash(product_id), {n_salts}), 0)"
        eligible = join_aggregate(ratings, active_users, "user_id").selectExpr(
            *ratings.columns, f"{salt} piece"
        )
        eligible = materialize(eligible, "eligible")

        flagged = eligible.selectExpr("*", "0 AS turn", "0 AS n_aside", "true AS meets")
        load = Load.of(flagged)
        if load.crowd <= limits.bestseller_raters:
            return cls(flagged, load, None, 0, min_common, limits)

        product_counts = eligible.groupBy("product_id").count()
        hot_products = product_counts.filter(f"count > {limits.bestseller_raters}")
        popularity, n_hot_products = add_cumulative_offsets(
            hot_products, [desc("count"), "product_id"]
        )
        popularity = popularity.selectExpr(
            "product_id", f"offset - {n_hot_products} AS place"
        )
        max_pruned = min(min_common - 1, MAX_PRUNED_PER_USER)
        pruned = _collect_pruned_ratings(
            join_aggregate(eligible, popularity, "product_id"), max_pruned
        )
        flagged = eligible.join(pruned, "user_id", "left").selectExpr(
            *eligible.columns,
            "coalesce(next, 0) AS turn",
            "coalesce(array_size(ids), 0) AS n_aside",
            "array_contains(ids, product_id) IS NOT TRUE AS meets",
        )
        flagged = materialize(flagged, "eligible")
        return cls(
            flagged,
            Load.of(flagged),
            pruned.drop("next"),
            max_pruned,
            min_common,
            limits,
        )

    def coloured(self, n_buckets: int) -> "Overlaps":
        """Sample pairs by joining only users in the same random bucket. Edge values stay exact."""
        bucket = floor(random_uniform(defaults.SEED, "user_id") * n_buckets).alias(
            "colour"
        )
        bucketed = self.ratings.withColumn("product_id", struct("product_id", bucket))
        load = replace(self.load, n_meetings=self.load.n_meetings / n_buckets)
        return replace(self, ratings=bucketed, load=load)

    def edges(
        self,
        users: DataFrame | None = None,
        min_norm: float = 0.0,
        min_met: int = 1,
        with_sums: bool = False,
        with_task: bool = False,
    ) -> DataFrame:
        """Return the edges with their ``changed`` flag and self-join match count ``n_met``.

        A ``min_met`` above 1 drops pairs with fewer matches; the remaining edges stay exact.
        ``with_task`` keeps the ``task`` column if all edges are partitioned by it.
        """
        pairs = self._similar(self._summed(users, min_met, self.aside), min_norm)
        changed = "changed"
        if self.aside is not None:
            changed += """ OR arrays_overlap(changed_ids_a, ids_b) IS TRUE
                OR arrays_overlap(changed_ids_b, ids_a) IS TRUE"""
        return pairs.selectExpr(
            "least(user_a, user_b) AS user_a",
            "greatest(user_a, user_b) AS user_b",
            "similarity",
            "n_common",
            *(_SUMS_BY_ID if with_sums else ()),
            f"{changed} AS changed",
            "n_met",
            *(["task"] if with_task and "task" in pairs.columns else []),
        )

    def edges_by_fold(self, n_folds: int) -> DataFrame:
        """Return the edges for each ``fold``, computed with that fold's ratings held out.

        Each pair of ratings is joined once and counts towards every fold that contains neither
        rating. ``user_a`` and ``user_b`` may be in either order.
        """
        terms = {"n_met": "1"} | {
            name: f"rating_{x} * rating_{y}" for name, (x, y) in COSINE_SUMS.items()
        }
        sum_exprs = (
            f"sum(if(fold_a = {fold} OR fold_b = {fold}, 0, {term})) AS {name}_{fold}"
            for fold in range(n_folds)
            for name, term in terms.items()
        )
        pairs = self._pairs(None, 1, self.aside, *sum_exprs).drop("n_met")

        def build_fold_struct(fold: int) -> Column:
            fold_cols = (col(f"{name}_{fold}").alias(name) for name in terms)
            return struct(lit(fold).alias("fold"), *fold_cols)

        pairs = pairs.select(
            "*", inline(array(*map(build_fold_struct, range(n_folds))))
        )
        pairs = pairs.filter(f"n_met + n_open >= {self.min_common}")
        if self.aside is not None:
            mask_template = (
                "transform(ids_{0}, (id, i) -> if(folds_{0}[i] = fold, NULL, id))"
            )
            pairs = pairs.withColumns(
                {f"ids_{end}": F.expr(mask_template.format(end)) for end in "ab"}
            )
        return self._similar(pairs, 0.0).select(
            *EDGE_KEYS, "similarity", "n_common", "fold"
        )

    def links(
        self, thresholds: DataFrame, users: DataFrame | None, min_norm: float
    ) -> DataFrame:
        """Return the directed edges (see ``symmetrize_edges``) that meet their user's threshold.

        ``thresholds`` holds the ``user_id`` and rank threshold (``floor``) of each user to return
        links for. Pairs whose similarity upper bound is below both users' thresholds are dropped
        before their pruned arrays are aligned.
        """
        user_attrs = thresholds.join(
            self.ratings.select("user_id").distinct(), "user_id"
        )
        if self.aside is not None:
            user_attrs = user_attrs.join(self.aside, "user_id", "full")
        pairs = self._summed(users, 1, materialize(user_attrs, "floors"))
        if self.aside is not None:
            pairs = pairs.withColumn("ceiling", F.expr(SIMILARITY_UPPER_BOUND))
            pairs = pairs.filter(
                rounded_sort_key("ceiling") >= least("floor_a.value", "floor_b.value")
            )
        stack_expr = "stack(2, user_a, user_b, floor_a, user_b, user_a, floor_b)"
        links = self._similar(pairs, min_norm).selectExpr(
            f"{stack_expr} AS (user_id, neighbor_id, floor)", "similarity", "n_common"
        )
        return links.filter(
            meets_threshold("similarity", "neighbor_id", col("floor"))
        ).drop("floor")

    def qualifying(self, user_attrs: DataFrame) -> DataFrame:
        """Return the pairs ``user_a < user_b`` with enough co-rated products, using counts only.

        The ``user_attrs`` columns are attached to both sides in the task that joins the pair. The
        ``task`` column is kept if all pairs are partitioned by it.
        """
        ordered_cols = [
            f"if(user_a < user_b, {name}_{side}, {name}_{other_side}) AS {name}_{side}"
            for name in user_attrs.withColumnRenamed("user_id", "user").columns
            for side, other_side in ("ab", "ba")
        ]
        if self.aside is not None:
            user_attrs = materialize(
                user_attrs.join(self.aside, "user_id", "full"), "keys"
            )
        pairs = self._qualified(self._pairs(None, 1, user_attrs))
        return pairs.selectExpr(
            *ordered_cols, *(["task"] if "task" in pairs.columns else [])
        )

    def meetings(self, users: DataFrame | None = None) -> DataFrame:
        """Return one ``user_a, user_b`` row per product on which the self-join matches the pair."""
        return reduce(
            DataFrame.union,
            (branch.rows.select(*EDGE_KEYS) for branch in self._routes(users)),
        )

    def _routes(self, users: DataFrame | None, needed: str = "1") -> list[CoRatings]:
        """Build the branches of the self-join.

        Selected ``users`` sort first within their ``turn``, so one join finds nearly all their pairs.
        """
        if users is None:
            return self._joined(self.ratings, self.ratings, needed)
        users = materialize_distinct_keys(users, "user_id").withColumn(
            "is_chosen", lit(True)
        )
        ratings = self.ratings.join(users, "user_id", "left")
        ratings = ratings.withColumn("turn", F.expr("2 * turn - if(is_chosen, 1, 0)"))
        ratings = materialize(ratings, "eligible")
        selected = ratings.filter("is_chosen")
        preceding = ratings.filter("is_chosen IS NULL AND turn < 0")
        branches = self._joined(selected, ratings, needed)
        if self.aside is None or preceding.isEmpty():
            return branches
        return branches + self._joined(
            preceding, semi_join(selected, preceding, "product_id"), needed
        )

    def _joined(
        self, left: DataFrame, right: DataFrame, needed: str
    ) -> list[CoRatings]:
        left = _alias_pair_side(left.filter("meets"), "a")
        right = _alias_pair_side(right, "b")
        return meet(
            left, right, self.load.n_ratings, self.load.n_meetings, self.limits, needed
        )

    def _pairs(
        self,
        users: DataFrame | None,
        min_met: int,
        user_attrs: DataFrame | None,
        *aggregates: str,
    ) -> DataFrame:
        """Return the candidate pairs, with ``aggregates`` computed over their joined ratings."""
        count_exprs = "count(*) AS n_met", "max(least(n_aside_a, n_aside_b)) AS n_open"
        agg_cols = [F.expr(expr) for expr in (*count_exprs, *aggregates)]
        having = f"n_met >= greatest({min_met}, {self.min_common} - n_open)"
        branches = self._routes(
            users, needed=f"greatest({min_met}, {self.min_common} - n_aside_b)"
        )
        pair_dfs = [branch.pairs(agg_cols, having, user_attrs) for branch in branches]
        if len(pair_dfs) == 1:
            return pair_dfs[0]
        return reduce(DataFrame.unionByName, (df.drop("task") for df in pair_dfs))

    def _summed(
        self, users: DataFrame | None, min_met: int, user_attrs: DataFrame | None
    ) -> DataFrame:
        sum_exprs = (
            f"sum(rating_{x} * rating_{y}) AS {name}"
            for name, (x, y) in COSINE_SUMS.items()
        )
        changed = "bool_or(changed_a OR changed_b) AS changed"
        return self._pairs(users, min_met, user_attrs, *sum_exprs, changed)

    def _qualified(self, pairs: DataFrame) -> DataFrame:
        """Add the overlap ``n_common`` and keep the pairs where it is at least ``min_common``.

        ``ids_a`` and ``ratings_a`` are the earlier user's pruned ratings. ``lined_up`` holds the
        later user's ratings of the same products, with null where there is none.
        """
        if self.aside is not None:
            # Filters cannot be pushed down through ``explode``, so the arrays are aligned only once.
            aligned_expr = (
                "transform(ids_a, id -> get(ratings_b, array_position(ids_b, id) - 1))"
            )
            pairs = pairs.selectExpr("*", f"explode(array({aligned_expr})) AS lined_up")
        pruned_overlap_terms = self._each(" + nvl2(get(lined_up, {}), 1D, 0D)")
        pairs = pairs.selectExpr(
            "*", f"bigint(n_met{pruned_overlap_terms}) AS n_common"
        )
        return filter_by_min_overlap(pairs, self.min_common)

    def _similar(self, partial_sums: DataFrame, min_norm: float) -> DataFrame:
        """Add the pruned ratings back and compute ``similarity`` for the qualifying pairs."""
        indices = range(self.aside_per_user)
        pairs = self._qualified(partial_sums).selectExpr(
            "*",
            *(
                f"nvl(nvl2(get(lined_up, {i}), get(ratings_a, {i}), 0D), 0D) AS a{i}"
                for i in indices
            ),
            *(f"nvl(get(lined_up, {i}), 0D) AS b{i}" for i in indices),
        )
        full_sums = {
            name: F.expr(name + self._each(f" + {x}{{0}} * {y}{{0}}"))
            for name, (x, y) in COSINE_SUMS.items()
        }
        return pairs.withColumns(full_sums).selectExpr("*", cosine_sql(min_norm))

    def _each(self, template: str) -> str:
        """Repeat the SQL ``template`` for each index of the pruned arrays."""
        return "".join(map(template.format, range(self.aside_per_user)))


def cosine_sql(min_norm: float = 0.0) -> str:
    """Return the SQL expression that computes ``similarity`` from the ``COSINE_SUMS`` columns."""
    cosine = "coalesce(try_divide(dot, sqrt(square_a) * sqrt(square_b)), 0D)"
    return (
        f"if(sqrt(least(square_a, square_b)) < {min_norm}, 0D, {cosine}) AS similarity"
    )


def build_cosine_graph(
    ratings: DataFrame,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    *,
    users: DataFrame | None = None,
    min_norm: float = 0.0,
    limits: SkewLimits = SkewLimits(),
    with_sums: bool = False,
) -> DataFrame:
    """Build the similarity graph of user pairs with at least ``min_common`` co-rated products.

    Returns ``user_a, user_b, similarity, n_common`` with ``user_a < user_b``. The cosine, including
    its norms, is computed over co-rated products only, and is 0 if either norm is 0 or below
    ``min_norm``. If ``users`` is provided, only edges incident to those users are computed.
    ``with_sums`` adds the ``COSINE_SUMS`` columns.
    """
    overlaps = Overlaps.of(ratings, min_common, limits, users)
    return overlaps.edges(users, min_norm, with_sums=with_sums).drop("changed", "n_met")


def sample_cosine_graph(
    ratings: DataFrame,
    min_edges: int = SAMPLE_EDGES,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Materialize a uniform sample of at least ``min_edges`` edges, or all if there are fewer.

    Users are assigned to random buckets and joined only within a bucket, so the other pairs of
    ``build_cosine_graph`` are never generated (colourful sampling; Pagh and Tsourakakis, IPL 2012).
    Edges are sampled with equal probability and are pairwise independent. If the sample is too
    small, it is retried with fewer buckets.
    """
    n_buckets = max(1, ratings.count() // min_edges)
    while True:
        bucket = floor(random_uniform(seed, "user_id") * n_buckets)
        bucketed = ratings.withColumn("product_id", xxhash64("product_id", bucket))
        edges = materialize(build_cosine_graph(bucketed, min_common), "edges")
        if n_buckets == 1 or (n_edges := edges.count()) >= min_edges:
            return edges
        n_buckets = max(1, n_buckets * (n_edges + 1) // (2 * min_edges))


def compute_changed_edges(
    ratings: DataFrame,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    limits: SkewLimits = SkewLimits(),
    with_sums: bool = False,
) -> DataFrame:
    """Return the edges of ``build_cosine_graph`` that depend on a rating flagged as ``changed``."""
    overlaps = Overlaps.of(ratings, min_common, limits, changed="changed")
    edges = overlaps.edges(overlaps.ratings.filter("changed"), with_sums=with_sums)
    return edges.filter("changed").drop("changed", "n_met")


def filter_by_min_overlap(edges: DataFrame, min_common: int) -> DataFrame:
    """Apply a higher overlap threshold to a graph without recomputing it."""
    return edges.filter(col("n_common") >= min_common)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``user_id, neighbor_id``, keeping its other columns."""
    stack_expr = "stack(2, user_a, user_b, user_b, user_a) AS (user_id, neighbor_id)"
    return edges.selectExpr(
        stack_expr, *(name for name in edges.columns if name not in EDGE_KEYS)
    )


def _collect_pruned_ratings(hot_ratings: DataFrame, max_pruned: int) -> DataFrame:
    """Collect each user's pruned product ``ids`` and ``ratings`` into arrays.

    Hot products are pruned in ``place`` order, which is lowest for the most popular. ``next`` is
    the ``place`` of the first unpruned hot product, and ``rest`` is the sum of squares of the
    pruned ratings.
    """
    top_hot_ratings = top_per_group(hot_ratings, ["user_id"], ["place"], max_pruned + 1)
    struct_expr = (
        "struct(product_id, rating, fold, if(changed, product_id, NULL) AS changed_id)"
    )
    pruned = top_hot_ratings.groupBy("user_id").agg(
        F.expr(
            f"collect_list({struct_expr}) FILTER (WHERE rank <= {max_pruned}) AS aside"
        ),
        F.expr(f"sum(rating * rating) FILTER (WHERE rank <= {max_pruned}) AS rest"),
        F.expr(f"max(if(rank > {max_pruned}, place, NULL)) AS next"),
    )
    array_exprs = (
        "aside.product_id AS ids",
        "aside.rating AS ratings",
        "aside.fold AS folds",
    )
    changed = "array_compact(aside.changed_id) AS changed_ids"
    return materialize(
        pruned.selectExpr("user_id", "next", "rest", *array_exprs, changed), "aside"
    )


def _alias_pair_side(ratings: DataFrame, end: str) -> DataFrame:
    names = "rating", "changed", "fold", "turn", "n_aside", "piece"
    aliased_cols = (f"{name} AS {name}_{end}" for name in names)
    return ratings.selectExpr("product_id", f"user_id AS user_{end}", *aliased_cols)
