"""Align the ratings of user pairs on their co-rated products.

Most pairs with a product in common have too small an overlap. Pairs are therefore filtered by count
first, and only then are their sorted histories intersected. No array is built for a rejected pair.

Qualifying pairs are split into tiles of bounded work, and each tile receives one copy of its users'
histories. Histories too long for a single array fall back to a join on the product.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, spark_partition_id

from tastegrid import defaults
from tastegrid.kernels.intersections import intersect
from tastegrid.operators.joins import SkewLimits, salted_join
from tastegrid.operators.ordering import collect_in_order
from tastegrid.operators.ratings import RATING_KEYS
from tastegrid.operators.similarity import EDGE_KEYS, Overlaps
from tastegrid.session import run_concurrently, compute_task_count
from tastegrid.storage.scratch import dense_tables, materialize

CO_RATINGS_SCHEMA = (
    "user_a bigint, user_b bigint, product_ids array<bigint>, "
    "ratings_a array<double>, ratings_b array<double>"
)
# Each tile is intersected as a single batch, so it gets only a fraction of a task's work limit.
TILES_PER_TASK = 8


@dense_tables()
def co_ratings(
    ratings: DataFrame,
    min_common: int = defaults.MIN_COMMON_RATINGS,
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Return the pairs ``user_a < user_b`` that have at least ``min_common`` co-rated products.

    ``product_ids`` lists those products in ascending order. ``ratings_a`` and ``ratings_b`` hold
    each user's current ``ratings`` in the same order.
    """
    spark, ratings = ratings.sparkSession, ratings.select(*RATING_KEYS, "rating")
    overlaps, lengths = run_concurrently(
        spark,
        lambda: Overlaps.of(ratings, min_common, limits),
        lambda: _get_history_lengths(ratings, min_common),
    )
    pairs, histories = run_concurrently(
        spark,
        lambda: _in_tiles(overlaps.qualifying(lengths), limits),
        lambda: _histories(
            ratings, lengths.filter(col("length") <= limits.long_history)
        ),
    )
    total_work, has_long_history = pairs.selectExpr(
        "nvl(sum(work), 0)", "bool_or(is_long)"
    ).first()
    n_tasks = compute_task_count(spark, total_work, limits.task_pairs)
    intersections = _intersect_histories(
        pairs.filter("NOT is_long"), histories, n_tasks
    )
    if not has_long_history:
        return intersections
    return intersections.unionByName(_joined(pairs.filter("is_long"), ratings, limits))


def _get_history_lengths(ratings: DataFrame, min_common: int) -> DataFrame:
    lengths = ratings.groupBy("user_id").agg(count("*").alias("length"))
    return materialize(lengths.filter(col("length") >= min_common), "keys")


def _histories(ratings: DataFrame, users: DataFrame) -> DataFrame:
    user_ratings = ratings.join(users, "user_id", "left_semi")
    array_columns = {"product_ids": "product_id", "ratings": "rating"}
    return materialize(
        collect_in_order(user_ratings, ["user_id"], "product_id", **array_columns),
        "histories",
    )


def _in_tiles(pairs: DataFrame, limits: SkewLimits) -> DataFrame:
    """Assign each pair a ``tile`` and add the sum of its two history lengths as ``work``.

    Tiles are formed from the pairs found by a single task. Ordering those by the lowest id within
    two hops keeps communities together, so each tile needs few histories.
    """
    if "task" not in pairs.columns:
        pairs = pairs.withColumn("task", spark_partition_id()).repartition("task")
    pairs = pairs.withColumn(
        "root", expr("min(user_a) OVER (PARTITION BY task, user_b)")
    )
    pairs = pairs.withColumn("root", expr("min(root) OVER (PARTITION BY task, user_a)"))
    is_long = f"greatest(length_a, length_b) > {limits.long_history}"
    pairs = pairs.selectExpr(
        "*", f"{is_long} AS is_long", f"if({is_long}, 0, length_a + length_b) AS work"
    )
    window_spec = "PARTITION BY task ORDER BY root, user_a, user_b"
    cumulative_work = f"sum(work) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    tile_index = f"{cumulative_work} DIV {1 + limits.task_pairs // TILES_PER_TASK}"
    tile_id = expr(f"shiftleft(bigint(task), 32) + {tile_index}")
    return materialize(pairs.withColumn("tile", tile_id).drop("task", "root"), "pairs")


def _intersect_histories(
    pairs: DataFrame, histories: DataFrame, n_tasks: int
) -> DataFrame:
    tile_users = pairs.select(
        "tile", explode(array(*EDGE_KEYS)).alias("user_id")
    ).distinct()
    tile_histories = histories.join(tile_users.toDF("visited", "user_id"), "user_id")
    tile_pairs = (
        pairs.select("tile", *EDGE_KEYS).repartition(n_tasks, "tile").groupBy("tile")
    )
    tile_histories = tile_histories.repartition(n_tasks, "visited").groupBy("visited")
    return tile_pairs.cogroup(tile_histories).applyInArrow(intersect, CO_RATINGS_SCHEMA)


def _joined(pairs: DataFrame, ratings: DataFrame, limits: SkewLimits) -> DataFrame:
    """Compute co-ratings by joining each pair's shorter history against its longer one."""
    oriented_pairs = pairs.selectExpr(
        "if(length_a <= length_b, user_a, user_b) AS user_id",
        "if(length_a <= length_b, user_b, user_a) AS other",
    )
    probe_ratings = salted_join(
        oriented_pairs, ratings, "user_id", limits.rows_per_salt
    )
    matches = probe_ratings.join(
        ratings.toDF("other", "product_id", "theirs"), ["other", "product_id"]
    )
    matches = matches.selectExpr(
        "least(user_id, other) AS user_a",
        "greatest(user_id, other) AS user_b",
        "product_id",
        "if(user_id < other, rating, theirs) AS a",
        "if(user_id < other, theirs, rating) AS b",
    )
    array_columns = {"product_ids": "product_id", "ratings_a": "a", "ratings_b": "b"}
    return collect_in_order(matches, EDGE_KEYS, "product_id", **array_columns)
