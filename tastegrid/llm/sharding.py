"""Size-balanced sharding that keeps identical texts in the same shard.

Identical texts form an atomic group, and groups are sorted by digest, which randomizes the corpus
order. The sorted sequence is partitioned to minimize the largest shard, using a binary search over
capacities with a greedy feasibility check.

The groups stay in Spark. The search collects only those near its candidate cuts and assumes it can
cut anywhere else, which gives a lower bound on the capacity. Once every cut falls on a known group
boundary, the bound is tight and the partitioning is optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    exists,
    get,
    lit,
    md5,
    octet_length,
    when,
)

from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.storage.scratch import materialize

N_SHARDS = 16
# A group is collected if a cut lies within this multiple of its size. Groups do not overlap, so
# at most about 2 * CUT_SEARCH_RADIUS * ln(total size) groups are collected per cut.
CUT_SEARCH_RADIUS = 128


@dataclass(frozen=True)
class ShardPlan:
    """The start digests of shards 1, 2, ..., and oversized groups isolated in the last shards."""

    n_shards: int
    cuts: list[str]
    oversized: list[str]

    @classmethod
    def of(
        cls, rows: DataFrame, n_shards: int, search_radius: int = CUT_SEARCH_RADIUS
    ) -> "ShardPlan":
        """Build a plan from rows of ``digest, size``.

        A group larger than the average size of the remaining shards gets a dedicated shard.
        Otherwise it would raise the capacity of every shard and leave the last ones empty.
        """
        if n_shards < 1 or search_radius < 1:
            raise ValueError("n_shards and reach must be at least 1")
        groups = materialize(
            rows.groupBy("digest").agg(F.sum("size").alias("size")), "groups"
        )
        remaining_size = groups.agg(F.sum("size")).first()[0]
        oversized = []
        for digest, size in groups.orderBy(desc("size"), "digest").take(n_shards - 1):
            if size * (n_shards - len(oversized)) > remaining_size:
                oversized.append(digest)
                remaining_size -= size

        regular_groups = groups.filter(~col("digest").isin(oversized))
        with_offsets, total_size = add_cumulative_offsets(
            regular_groups, ["digest"], "size", "start"
        )
        cuts = _find_shard_boundaries(
            materialize(with_offsets, "groups"),
            total_size,
            n_shards - len(oversized),
            search_radius,
        )
        return cls(n_shards, cuts, oversized)

    def shard_of(self, digest: Column) -> Column:
        """Return the shard index for texts with this digest."""
        cuts, oversized = (
            lit(digests).cast("array<string>")
            for digests in (self.cuts, self.oversized)
        )
        oversized_rank = array_position(oversized, digest)
        range_shard = F.size(F.filter(cuts, lambda cut: cut <= digest))
        return (
            when(oversized_rank > 0, self.n_shards - oversized_rank)
            .otherwise(range_shard)
            .cast("int")
        )


def assign_shards(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    carry: Sequence[Column] = (),
    search_radius: int = CUT_SEARCH_RADIUS,
) -> DataFrame:
    """Return ``doc_id, size``, the ``carry`` columns, and ``shard, slot`` for each row of ``docs``.

    ``size`` is the UTF-8 length of ``text`` plus 1, with null treated as empty. ``slot`` is the
    0-based row number within a shard, with identical texts adjacent and ordered by ``doc_id``;
    duplicate rows each get their own slot. Shards may be empty if there are few groups. No text is
    shuffled, and large groups are spread across tasks.
    """
    rows = materialize(
        docs.select("doc_id", _text_size(), _text_digest(), *carry), "sizes"
    )
    plan = ShardPlan.of(rows, n_shards, search_radius)
    rows = rows.withColumn("shard", plan.shard_of(col("digest")))

    shard_counts = dict(rows.groupBy("shard").count().collect())
    shard_offsets = list(
        accumulate((shard_counts.get(shard, 0) for shard in range(n_shards)), initial=0)
    )
    numbered, _ = add_cumulative_offsets(
        rows, ["shard", "digest", "doc_id"], name="slot"
    )
    slot = col("slot") - get(lit(shard_offsets), col("shard"))
    return numbered.withColumn("slot", slot).drop("digest")


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS) -> None:
    """Write ``doc_id, text`` as Parquet to a new ``path``, partitioned by ``shard``.

    Reading a shard's files in name order yields its rows in the slot order of ``assign_shards``.
    """
    rows = docs.select("doc_id", "text", _text_size(), _text_digest())
    rows = rows.withColumn(
        "shard", ShardPlan.of(rows, n_shards).shard_of(col("digest"))
    )
    sort_keys = ["shard", "digest", "doc_id"]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_rows.select("shard", "doc_id", "text").write.partitionBy("shard").parquet(
        path
    )


def _text_size() -> Column:
    return (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size")


def _text_digest() -> Column:
    return md5(coalesce("text", lit(""))).alias("digest")


def _find_shard_boundaries(
    groups: DataFrame, total_size: int, n_shards: int, search_radius: int
) -> list[str]:
    """Return the start digest of each shard after the first, given ``digest, size, start`` rows."""
    size_by_start: dict[int, int] = {}
    digest_by_start: dict[int, str] = {}
    while True:
        cuts = _min_capacity_cuts(size_by_start, total_size, n_shards)
        unresolved_cuts = [cut for cut in cuts if cut not in digest_by_start]
        if not unresolved_cuts:
            return [digest_by_start[cut] for cut in cuts]
        is_near_cut = exists(
            lit(unresolved_cuts),
            lambda cut: F.abs(cut - col("start")) <= search_radius * col("size"),
        )
        for group in groups.filter(is_near_cut).collect():
            size_by_start[group.start], digest_by_start[group.start] = (
                group.size,
                group.digest,
            )


def _min_capacity_cuts(
    size_by_start: Mapping[int, int], total_size: int, n_shards: int
) -> list[int]:
    """Return the cut offsets at the minimum capacity that splits no group in ``size_by_start``."""
    starts = sorted(size_by_start)

    def fill_greedily(capacity: int) -> list[int]:
        ends = [0]
        for _ in range(n_shards):
            end = min(ends[-1] + capacity, total_size)
            group_index = bisect_right(starts, end) - 1
            splits_group = (
                group_index >= 0
                and end < starts[group_index] + size_by_start[starts[group_index]]
            )
            ends.append(starts[group_index] if splits_group else end)
        return ends[1:]

    min_capacity = bisect_left(
        range(total_size + 1),
        True,
        key=lambda capacity: fill_greedily(capacity)[-1] == total_size,
    )
    return [end for end in fill_greedily(min_capacity) if end < total_size]
