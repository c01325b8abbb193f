"""Co-partition users with their neighbours' ratings, so that votes never need to be shuffled.

Votes far outnumber links and ratings. Users are grouped into clusters (``circle``) by the MinHash
of their neighbours, so each cluster has few distinct neighbours and needs only one copy of each
one's ratings. A cluster gets as many partitions as its vote count requires, split by product. All
votes for a user-product pair are therefore produced in one partition, identified by ``task``.

The MinHash is the user's locality key (``home``). Links stored with this key look up their cluster
in a table of bounded size, so they are shuffled only once. A community spans several keys, because
its users do not all have the same neighbours. Each key is therefore placed next to the key of the
neighbour whose hash produced it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastegrid.operators.joins import (
    SkewLimits,
    join_aggregate,
    salted_join,
    semi_join,
    prefilter_by_bitmap,
)
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.storage.scratch import materialize

_ALL_SLICES_EXPR = "explode(sequence(int(offset), int(offset + n_slices - 1))) AS task"
_HASHED_SLICE_EXPR = (
    "int(offset + pmod(xxhash64(bigint(product_id)), n_slices)) AS task"
)
# Bucket counts for the two MinHashes in a locality key. The second splits skewed buckets of the first.
_MAJOR_HOMES, _MINOR_HOMES = 2**17, 2**3


def with_home_keys(links: DataFrame) -> DataFrame:
    """Add each user's locality key as ``home``. Needs no shuffle if the links were just ranked."""
    user_window = Window.partitionBy("user_id")
    return links.withColumn(
        "home", _home_key(lambda hashes: F.min(hashes).over(user_window))
    )


@dataclass(frozen=True)
class Circles:
    """User clusters and their partition assignments.

    ``links`` and ``members`` are tagged with a cluster id (``circle``). ``followed`` lists each
    cluster's neighbours, and ``grid`` maps each cluster to its range of partitions.
    """

    links: DataFrame
    members: DataFrame
    followed: DataFrame
    grid: DataFrame
    n_tasks: int
    limits: SkewLimits

    @classmethod
    def of(
        cls,
        links: DataFrame,
        history_lengths: DataFrame,
        limits: SkewLimits,
        query_users: DataFrame | None = None,
    ) -> "Circles":
        """Cluster the users in ``links``, given the ``length`` of each neighbour's rating history.

        If ``query_users`` is given, most other users are filtered out. Each query user looks up
        ``n_asked`` products across at least ``n_slices`` partitions.
        """
        if query_users is not None:
            links = prefilter_by_bitmap(links, query_users, "user_id")
        if "home" not in links.columns:
            home_keys = links.groupBy("user_id").agg(_home_key(F.min).alias("home"))
            links = join_aggregate(links, home_keys, "user_id")
        anchor = min_by("neighbor_id", _hash_user("neighbor_id")).alias("anchor")
        users = links.groupBy("user_id", "home").agg(
            count("*").alias("n_links"), anchor
        )
        if query_users is None:
            users = users.selectExpr("*", "0 AS n_asked", "1 AS n_slices")
        else:
            users = users.join(query_users, "user_id", "left").fillna(
                {"n_asked": 0, "n_slices": 1}
            )
        users = materialize(users, "keys")
        home_keys = broadcast(_compute_home_offsets(users))
        cluster_size = 1 + limits.hashed_ratings // 10
        salt_expr = f"if(span > {cluster_size}, pmod(xxhash64(user_id), span), 0)"
        cluster_expr = f"(offset + {salt_expr}) DIV {cluster_size} AS circle"
        links = links.join(home_keys, "home").selectExpr(
            *links.drop("home").columns, cluster_expr
        )
        members = users.join(home_keys, "home")
        members = members.selectExpr(
            "user_id", cluster_expr, "n_links * n_asked AS work", "n_slices"
        )

        cluster_neighbors = links.groupBy("circle", "neighbor_id").count()
        cluster_neighbors = materialize(
            cluster_neighbors.join(history_lengths, "neighbor_id"), "keys"
        )
        # Query users do not scan histories, and receive only the requested part of a long one.
        work_expr = (
            "count * length"
            if query_users is None
            else f"least(length, {limits.long_history})"
        )
        vote_work = cluster_neighbors.selectExpr(
            "circle", f"{work_expr} AS work", "1 AS n_slices"
        )
        n_slices_expr = f"greatest(ceil(sum(work) / {limits.task_pairs}), max(n_slices)) AS n_slices"
        slice_counts = (
            vote_work.unionByName(members.drop("user_id"))
            .groupBy("circle")
            .agg(expr(n_slices_expr))
        )
        grid, n_tasks = add_cumulative_offsets(slice_counts, ["circle"], "n_slices")
        members = members.select("user_id", "circle")
        return cls(
            links,
            members,
            cluster_neighbors,
            materialize(grid, "grid"),
            max(1, n_tasks),
            limits,
        )

    def place_links(self) -> DataFrame:
        """Replicate each link to every partition of its user's cluster."""
        return self._in_tasks(
            self.links, self.links.drop("circle").columns, _ALL_SLICES_EXPR
        )

    def place_pairs(self, pairs: DataFrame) -> DataFrame:
        """Route each ``user_id, product_id`` row to the partition that holds that pair's votes."""
        return self._in_tasks(
            pairs.join(self.members, "user_id"), pairs.columns, _HASHED_SLICE_EXPR
        )

    def place_ratings(
        self, neighbor_ratings: DataFrame, pairs: DataFrame | None = None
    ) -> DataFrame:
        """Replicate ``neighbor_id, product_id`` rows once to each cluster that has the neighbour.

        Each history is shuffled as one row of arrays, sorted by value for better compression. It
        is shuffled as individual ratings only for a hub (a hot neighbour), or when a cluster has
        several partitions. Given distinct query ``pairs``, only the hub ratings they need are sent.
        """
        fields = [
            *neighbor_ratings.drop("neighbor_id", "product_id").columns,
            "product_id",
        ]
        chunks_expr = "explode(if(n_slices = 1, array(cells), transform(cells, cell -> array(cell)))) lot"
        replicas = self._copies(neighbor_ratings, fields, pairs).join(
            broadcast(self.grid), "circle"
        )
        replicas = replicas.selectExpr("neighbor_id", "offset", "n_slices", chunks_expr)
        replicas = replicas.withColumn("product_id", expr("lot[0].product_id"))
        packed = replicas.selectExpr(
            "neighbor_id", _HASHED_SLICE_EXPR, *(f"lot.{name}" for name in fields)
        )
        partitioned = packed.repartitionById(self.n_tasks, "task")
        return partitioned.select("task", "neighbor_id", inline(arrays_zip(*fields)))

    def _copies(
        self, neighbor_ratings: DataFrame, fields: list[str], pairs: DataFrame | None
    ) -> DataFrame:
        """Return ``neighbor_id, circle, cells``, where ``cells`` is an array of structs of ``fields``."""
        rating_struct = struct(*fields)
        limits = self.limits
        is_hub = f"sum(length) > {limits.hashed_ratings} OR max(length) > {limits.long_history}"
        neighbors = self.followed.groupBy("neighbor_id").agg(
            expr(f"{is_hub} AS is_hub")
        )
        hubs = neighbors.filter("is_hub")
        cluster_neighbors = self.followed.select("neighbor_id", "circle")
        neighbor_ratings = prefilter_by_bitmap(
            neighbor_ratings, cluster_neighbors, "neighbor_id"
        )
        non_hub_ratings = semi_join(
            neighbor_ratings, neighbors.filter("NOT is_hub"), "neighbor_id"
        )
        sorted_ratings = sort_array(collect_list(rating_struct)).alias("cells")
        replicas = (
            non_hub_ratings.groupBy("neighbor_id")
            .agg(sorted_ratings)
            .join(cluster_neighbors, "neighbor_id")
        )
        if hubs.isEmpty():
            return replicas
        if pairs is None:
            sides = (
                semi_join(side, hubs, "neighbor_id")
                for side in (neighbor_ratings, cluster_neighbors)
            )
            hub_replicas = salted_join(*sides, "neighbor_id", limits.rows_per_salt)
        else:
            hub_ratings = prefilter_by_bitmap(neighbor_ratings, hubs, "neighbor_id")
            hub_replicas = self._lookups(hubs, pairs).join(
                hub_ratings, ["neighbor_id", "product_id"]
            )
        return replicas.unionByName(
            hub_replicas.withColumn("cells", array(rating_struct)).drop(*fields)
        )

    def _lookups(self, hubs: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``circle, neighbor_id, product_id`` lookups that target a hub."""
        links = prefilter_by_bitmap(
            self.links.select("user_id", "neighbor_id", "circle"), hubs, "neighbor_id"
        )
        links = materialize(semi_join(links, hubs, "neighbor_id"), "links")
        lookups = salted_join(pairs, links, "user_id", self.limits.rows_per_salt)
        return lookups.select("circle", "neighbor_id", "product_id").distinct()

    def _in_tasks(self, df: DataFrame, columns: list[str], task_expr: str) -> DataFrame:
        assigned = df.join(broadcast(self.grid), "circle").selectExpr(
            *columns, task_expr
        )
        return assigned.repartitionById(self.n_tasks, "task")


def _compute_home_offsets(users: DataFrame) -> DataFrame:
    """Return each ``home`` with its link count (``span``) and ``offset``, keeping related keys adjacent.

    A user's ``anchor`` is the neighbour with the smallest hash. Keys are ordered by the smallest
    hash reached within three hops from anchor to anchor.
    """
    first_hop = min_by("anchor", _hash_user("anchor")).alias("first")
    home_keys = users.groupBy("home").agg(F.sum("n_links").alias("span"), first_hop)
    hop_columns = "first", "second", "third"
    for src, dst in pairwise(hop_columns):
        home_keys = home_keys.join(
            users.select("user_id", "anchor").toDF(src, dst), src, "left"
        )
    home_keys = home_keys.select(
        "home", "span", least(*map(_hash_user, hop_columns)).alias("root")
    )
    return materialize(
        add_cumulative_offsets(home_keys, ["root", "home"], "span")[0].drop("root"),
        "circles",
    )


def _hash_user(user: str, seed: int = 0) -> Column:
    return when(col(user).isNotNull(), xxhash64(lit(seed), user))


def _home_key(min_fn: Callable[[Column], Column]) -> Column:
    """Build a user's locality key. ``min_fn`` takes the minimum of a column over the user's links."""
    major, minor = (min_fn(_hash_user("neighbor_id", seed)) for seed in range(2))
    return (pmod(major, _MAJOR_HOMES) * _MINOR_HOMES + pmod(minor, _MINOR_HOMES)).cast(
        "int"
    )
