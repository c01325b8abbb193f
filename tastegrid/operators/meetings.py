"""Self-join ratings on product so that each user pair is aggregated in the task that generates it.

There are far more pairs than ratings, and most fail the overlap filter or make no top-k list. The
ratings are therefore replicated to the tasks that need them, and pairs are filtered before any
shuffle.

Both sides have ``product_id``, plus ``user`` and ``turn`` with the suffix ``_a`` on the left side
and ``_b`` on the right. Two ratings match if they have the same product and the left one sorts
first by ``turn``, then by user id. ``piece_b`` splits a long history into bounded chunks, numbered
from 1, and is 0 for all other histories.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
)

from tastegrid.operators.homes import assign_locality_keys_by_landmarks
from tastegrid.operators.joins import SkewLimits, join_aggregate, salted_join
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.session import compute_task_count
from tastegrid.storage.scratch import materialize

EDGE_KEYS = ["user_a", "user_b"]
_PAIR_ORDER_CONDITION = "if(turn_a = turn_b, user_a < user_b, turn_a < turn_b)"


@dataclass(frozen=True)
class CoRatings:
    """Joined ratings, with one row in ``rows`` per user pair and shared product.

    All rows of a pair have the same values in the partition columns ``place``. ``deliver``
    distributes a per-user table for one side of the pair, so it joins without shuffling the pairs.
    """

    rows: DataFrame
    deliver: Callable[[DataFrame, str], DataFrame]
    place: tuple[str, ...] = ()

    def pairs(
        self, aggregates: list[Column], having: str, user_stats: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate by pair, filter by ``having`` and join ``user_stats`` for both users."""
        pairs = (
            self.rows.groupBy(*self.place, *EDGE_KEYS).agg(*aggregates).filter(having)
        )
        if user_stats is not None:
            columns = user_stats.withColumnRenamed("user_id", "user").columns
            for side in "ab":
                side_stats = self.deliver(
                    user_stats.toDF(*(f"{name}_{side}" for name in columns)), side
                )
                pairs = pairs.join(side_stats, [*self.place, f"user_{side}"], "left")
        return pairs


def meet(
    left: DataFrame,
    right: DataFrame,
    n_ratings: int,
    n_matches: float,
    limits: SkewLimits,
    min_matches_sql: str = "1",
) -> list[CoRatings]:
    """Join ``left`` and ``right`` on product, choosing the join strategy by size.

    ``n_ratings`` and ``n_matches`` are upper bounds on the row counts of ``right`` and of the
    result. If ``right`` is small, it is broadcast and ``left`` is partitioned by user.
    ``min_matches_sql`` gives a threshold per right user; pairs with fewer matches may be omitted.
    """
    if n_ratings > limits.hashed_ratings:
        return _join_by_blocks(left, right, limits, min_matches_sql)
    n_tasks = compute_task_count(right.sparkSession, n_matches, limits.task_pairs)
    left = left.repartition(n_tasks, "user_a").sortWithinPartitions("user_a")
    rows = left.join(broadcast(right), "product_id").filter(_PAIR_ORDER_CONDITION)
    return [CoRatings(rows, lambda users, _: broadcast(users))]


def _join_by_blocks(
    left: DataFrame, right: DataFrame, limits: SkewLimits, min_matches_sql: str
) -> list[CoRatings]:
    """Join inputs of any size, giving each task a block of left users and a slice of right users.

    Users are assigned to blocks by their locality key ``home``, so a block has many raters of few
    products and shares one copy of each right rating. Histories too long for a block use a salted
    join on product instead, and only their pairs need a shuffle to aggregate.
    """
    users = assign_locality_keys_by_landmarks(left, "user_a")
    is_long = col("n_rows") > limits.long_history
    user_offsets, n_rows = add_cumulative_offsets(
        users.filter(~is_long), ["home", "user_a"], "n_rows"
    )
    block_sql = f"int(offset DIV {1 + limits.hashed_ratings // 10}) AS block"
    user_blocks = materialize(user_offsets.selectExpr("user_a", block_sql), "keys")
    # This sort order compresses well and keeps a product's raters adjacent in the hash table.
    n_partitions = compute_task_count(
        left.sparkSession, n_rows, 1 + limits.task_pairs // 10
    )
    blocked_left = left.join(user_blocks, "user_a").repartitionById(
        n_partitions, "block"
    )
    blocked_left = materialize(
        blocked_left.sortWithinPartitions("block", "product_id"), "blocks"
    )
    co_ratings = [
        _join_within_blocks(blocked_left, user_blocks, right, limits, min_matches_sql)
    ]
    if not users.filter(is_long).isEmpty():
        long_histories = left.join(users.filter(is_long), "user_a", "left_semi")
        rows = salted_join(
            long_histories, right, "product_id", limits.rows_per_salt
        ).filter(_PAIR_ORDER_CONDITION)
        co_ratings.append(CoRatings(rows, lambda users, _: users))
    return co_ratings


def _join_within_blocks(
    left: DataFrame,
    user_blocks: DataFrame,
    right: DataFrame,
    limits: SkewLimits,
    min_matches_sql: str,
) -> CoRatings:
    """Hash join each ``block``, splitting the right users over as many tasks as its output needs."""
    block_products = left.groupBy("block", "product_id").agg(
        count("*").alias("n_rows"),
        *(F.min(name).alias(name) for name in ("turn_a", "user_a")),
    )
    block_products = materialize(
        join_aggregate(
            block_products, right.groupBy("product_id").count(), "product_id"
        ),
        "keys",
    )
    n_slices = expr(f"ceil(sum(n_rows * count) / {limits.task_pairs}) AS n_slices")
    task_ranges, n_tasks = add_cumulative_offsets(
        block_products.groupBy("block").agg(n_slices), ["block"], "n_slices"
    )
    task_ranges = materialize(task_ranges, "grid")

    explode_tasks_sql = (
        "explode(sequence(int(offset), int(offset + n_slices - 1))) AS task"
    )
    replicated_left = left.join(task_ranges, "block").selectExpr(
        *left.drop("block").columns, explode_tasks_sql
    )
    replicated_right, right_task_users = _copies(
        right,
        block_products.join(task_ranges, "block"),
        n_tasks,
        limits,
        min_matches_sql,
    )
    task_users = {
        "a": user_blocks.join(task_ranges, "block").selectExpr(
            explode_tasks_sql, "user_a"
        ),
        "b": right_task_users,
    }

    def partition_by_task(df: DataFrame) -> DataFrame:
        df = df.withColumn("task", col("task").cast("int"))
        return df.repartitionById(max(1, n_tasks), "task")

    def copartition_users(users: DataFrame, side: str) -> DataFrame:
        return partition_by_task(task_users[side].join(users, f"user_{side}")).hint(
            "shuffle_hash"
        )

    build_side = partition_by_task(replicated_left).hint("shuffle_hash")
    rows = (
        partition_by_task(replicated_right)
        .join(build_side, ["task", "product_id"])
        .filter(_PAIR_ORDER_CONDITION)
    )
    return CoRatings(rows, copartition_users, ("task",))


def _copies(
    right: DataFrame,
    block_products: DataFrame,
    n_tasks: int,
    limits: SkewLimits,
    min_matches_sql: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the right ratings replicated per ``task``, and the distinct ``task, user_b`` pairs.

    Most users share only a product or two with a whole block, so they cannot form a qualifying
    pair in it. Each rating is therefore first tagged with its candidate task ids, then replicated
    only to tasks that match at least ``min_matches_sql`` of its user's ratings. Long histories go
    to all their candidate tasks.
    """
    blocks = collect_list(struct("turn_a", "user_a", "offset", "n_slices")).alias(
        "blocks"
    )
    task_id_type = "smallint" if n_tasks < 2**15 else "int"
    order_condition = (
        "if(block.turn_a = turn_b, block.user_a < user_b, block.turn_a < turn_b)"
    )
    tasks_sql = f"""transform(filter(blocks, block -> {order_condition}),
        block -> {task_id_type}(block.offset + pmod(xxhash64(user_b), block.n_slices))) AS tasks"""
    # These arrays are many times larger in memory than on disk, so never broadcast them.
    blocks_by_product = materialize(
        block_products.groupBy("product_id").agg(blocks), "keys"
    ).hint("merge")
    with_tasks = right.join(blocks_by_product, "product_id").selectExpr(
        *right.columns, tasks_sql
    )
    max_copies = block_products.selectExpr("nvl(sum(count), 0)").first()[0]
    n_partitions = compute_task_count(
        right.sparkSession, max_copies, 1 + limits.task_pairs // 2
    )

    min_matches = expr(f"if(piece_b = 0, {min_matches_sql}, 1) AS enough")
    histories = with_tasks.repartition(n_partitions, "user_b", "piece_b")
    histories = histories.groupBy("user_b", "piece_b", min_matches).agg(
        collect_list(struct(*with_tasks.drop("user_b", "piece_b").columns)).alias(
            "cells"
        )
    )
    eligible_tasks_sql = (
        "filter(offers, (task, i) -> get(offers, i + enough - 1) = task)"
    )
    pruned = (
        histories.selectExpr("*", "sort_array(flatten(cells.tasks)) AS offers")
        .selectExpr(
            "user_b", "cells", f"array_distinct({eligible_tasks_sql}) AS visited"
        )
        .selectExpr("user_b", "visited", "inline(cells)")
        .withColumn("tasks", array_intersect("tasks", "visited"))
    )
    pruned = materialize(pruned.drop("visited"), "addressed")
    replicated = pruned.withColumn("task", explode("tasks")).drop("tasks")
    return replicated, replicated.select("task", "user_b").distinct()
