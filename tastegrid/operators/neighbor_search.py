"""Exact top-``k`` user similarity search without building the full similarity graph.

When very many users share enough products, the graph grows quadratically but the top-k lists do not.

1. Users with identical histories are deduplicated before the search (``operators.twins``).
2. In a dense cluster, users first search within their own random bucket (colour). The ``k``-th best
   similarity there is a lower bound on the true one and becomes the user's threshold (``floor``).
   The search is repeated with progressively fewer buckets, pruning a pair as soon as an upper
   bound on its cosine falls below both users' thresholds.
3. At a threshold of 1, only a lower id can rank higher. Users who have reached it, and whose own
   id is too high to enter the lists of other such users, are never paired with each other.
"""

from functools import reduce
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tastegrid import defaults
from tastegrid.functions.numbers import rounded_sort_key
from tastegrid.operators.joins import SkewLimits, join_aggregate
from tastegrid.operators.ordering import (
    ranking_order,
    make_rank_threshold,
    top_per_group,
)
from tastegrid.operators.similarity import Overlaps, symmetrize_edges
from tastegrid.operators.twins import Twins
from tastegrid.session import parallel_map
from tastegrid.storage.scratch import materialize

# Each pass uses this many times as many colours as the next. All earlier passes together then cost
# a seventh of the last one, and about 8 * k links per user meet that user's threshold.
COLOR_SAMPLING_RATIO = 8

_THRESHOLD_AT_MAX = f"floor.value >= 1e{defaults.RANK_DECIMALS}"


def top_neighbors(
    ratings: DataFrame,
    k: int = defaults.NUM_NEIGHBORS,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    *,
    users: DataFrame | None = None,
    min_norm: float = 0.0,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Return ``user_id, rank, neighbor_id, similarity, n_common`` for all users, or only ``users``.

    Similarity is defined as in ``build_cosine_graph``. ``ratings`` is scanned several times.
    """
    duplicates = Twins.among(ratings, min_common)
    query_users = users
    if duplicates:
        ratings = duplicates.of_firsts(ratings)
        query_users = None if users is None else duplicates.firsts_of(users)
    neighbors = _search_neighbors(
        Overlaps.of(ratings, min_common, limits, query_users), k, query_users, min_norm
    )
    return duplicates.expand(neighbors, k, users, min_norm) if duplicates else neighbors


def top_neighbors_by_fold(
    ratings: DataFrame,
    n_folds: int,
    k: int = defaults.NUM_NEIGHBORS,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Compute ``top_neighbors`` for each 0-based ``fold``, with that fold's ratings held out.

    All folds share one pass over the pairs, unless the data has a dense cluster. Each fold is then
    searched separately, since threshold pruning saves more than the shared pass would.
    """
    overlaps = Overlaps.of(ratings, min_common, limits, fold="fold")
    if not _build_overlap_samples(overlaps, k):
        return select_top_k_links(
            symmetrize_edges(overlaps.edges_by_fold(n_folds)), k, "fold"
        )

    def search_excluding_fold(fold: int) -> DataFrame:
        neighbors = top_neighbors(
            ratings.filter(f"fold != {fold}"), k, min_common, limits=limits
        )
        return neighbors.withColumn("fold", lit(fold))

    return reduce(
        DataFrame.unionByName,
        parallel_map(ratings.sparkSession, search_excluding_fold, range(n_folds)),
    )


def select_top_k_links(links: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Return the top ``k`` ``links`` per user and ``group_cols``, with their ``rank``.

    If ``links`` has a ``task`` column, it should be partitioned by it. The column is dropped.
    """
    if "task" in links.columns:
        links = _gather_partial_top_k(links, k, ["user_id", *group_cols])
    ranked = top_per_group(
        links, ["user_id", *group_cols], ranking_order("similarity", "neighbor_id"), k
    )
    return ranked.select("user_id", "rank", *links.drop("user_id").columns)


def _gather_partial_top_k(links: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """Take each task's top ``k`` links per ``keys`` and shuffle them as a single row of arrays.

    The arrays are sorted by ``n_common``, so the counts compress to a few runs.
    """
    value_cols = links.drop("task", *keys).columns
    task_keys = ["task", *keys]
    partial_top_k = top_per_group(
        links, task_keys, ranking_order("similarity", "neighbor_id"), k
    )
    link_struct = struct(*sorted(value_cols, key=lambda name: name != "n_common"))
    link_arrays = partial_top_k.groupBy(*task_keys).agg(
        sort_array(collect_list(link_struct)).alias("links")
    )
    packed = link_arrays.select(
        *keys, *(f"links.{name}" for name in value_cols)
    ).repartition(*keys)
    return packed.select(*keys, inline(arrays_zip(*value_cols)))


def _search_neighbors(
    overlaps: Overlaps, k: int, users: DataFrame | None, min_norm: float
) -> DataFrame:
    samples = _build_overlap_samples(overlaps, k)
    if not samples and users is None:
        edges = overlaps.edges(min_norm=min_norm, with_task=True).drop(
            "changed", "n_met"
        )
        return select_top_k_links(symmetrize_edges(edges), k)

    target_users = (
        (overlaps.ratings if users is None else users).select("user_id").distinct()
    )
    no_threshold = make_rank_threshold(lit(-inf), lit(0))
    thresholds = target_users.withColumn("floor", no_threshold)
    query_users = users
    for sample in samples:
        kth_links = select_top_k_links(
            sample.links(thresholds, query_users, min_norm), k
        ).filter(f"rank = {k}")
        kth_threshold = when(
            kth_links.rank == k,
            make_rank_threshold(rounded_sort_key("similarity"), kth_links.neighbor_id),
        )
        thresholds = target_users.join(kth_links, "user_id", "left")
        thresholds = thresholds.select(
            "user_id", kth_threshold.otherwise(no_threshold).alias("floor")
        )
        thresholds = materialize(thresholds, "floors")
        if users is None and not thresholds.filter(_THRESHOLD_AT_MAX).isEmpty():
            query_users = _find_unresolved_users(overlaps, thresholds)
    return select_top_k_links(overlaps.links(thresholds, query_users, min_norm), k)


def _build_overlap_samples(overlaps: Overlaps, k: int) -> list[Overlaps]:
    """Return random colourings of the users, ordered from most colours to fewest.

    Colours are added until no cluster within a colour is dense enough to need further sampling.
    """
    samples, n_colours = [], 1
    max_cluster_size = max(
        overlaps.limits.bestseller_raters, 2 * k * COLOR_SAMPLING_RATIO
    )
    while overlaps.load.crowd > max_cluster_size * n_colours:
        n_colours *= COLOR_SAMPLING_RATIO
        samples.insert(0, overlaps.coloured(n_colours))
    return samples


def _find_unresolved_users(overlaps: Overlaps, thresholds: DataFrame) -> DataFrame:
    """Return users that cover at least one endpoint of every link that meets a threshold.

    To enter a top-k list whose threshold is 1, a user must have an id no higher than the list's
    last entry and share ``min_common`` products with the list's user.
    """
    saturated_ratings = overlaps.ratings.join(
        thresholds.filter(_THRESHOLD_AT_MAX), "user_id"
    )
    id_cutoffs = saturated_ratings.groupBy("product_id").agg(
        F.max("floor.last").alias("reach")
    )
    within_cutoff = join_aggregate(overlaps.ratings, id_cutoffs, "product_id").filter(
        "user_id <= reach"
    )
    candidates = (
        within_cutoff.groupBy("user_id")
        .count()
        .filter(f"count >= {overlaps.min_common}")
    )
    return (
        thresholds.filter(f"NOT {_THRESHOLD_AT_MAX}")
        .select("user_id")
        .union(candidates.drop("count"))
    )
