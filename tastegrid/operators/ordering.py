"""Per-group ranking and global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tastegrid.functions.numbers import rounded_sort_key
from tastegrid.storage.scratch import materialize


def ranking_order(score_col: str, tie_breaker: str) -> list[Column]:
    """Return the sort order for all rankings: highest score first, ties broken by lower id."""
    return [desc(rounded_sort_key(score_col)), asc(tie_breaker)]


def make_rank_threshold(score_key: Column, last_id: Column) -> Column:
    """Build a ranking cutoff from a ``rounded_sort_key`` score and the highest id allowed on a tie."""
    return struct(score_key.alias("value"), last_id.cast("bigint").alias("last"))


def meets_threshold(score_col: str, tie_breaker: str, threshold: Column) -> Column:
    """Return whether a row ranks at or above ``threshold`` under ``ranking_order``."""
    passes_tie_break = (rounded_sort_key(score_col) == threshold["value"]) & (
        col(tie_breaker) <= threshold["last"]
    )
    return (rounded_sort_key(score_col) > threshold["value"]) | passes_tie_break


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in column ``name``.

    For ``n`` up to 1,000, Spark applies the limit before the shuffle as well, so even a huge
    group sends only ``n`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, rank).filter(f"{name} <= {n}")


def collect_in_order(
    rows: DataFrame, group: Sequence[str], order: str, **array_cols: str
) -> DataFrame:
    """Collect aligned arrays per group, sorted by ``order``.

    ``array_cols`` maps each output array name to its source column.
    """
    fields = dict.fromkeys([order, *array_cols.values()])
    entries = sort_array(collect_list(struct(*fields))).alias("entries")
    arrays = (f"entries.{column} AS {name}" for name, column in array_cols.items())
    return rows.groupBy(*group).agg(entries).selectExpr(*group, *arrays)


def add_cumulative_offsets(
    rows: DataFrame,
    order: Sequence[str | Column],
    weight: str = "1",
    name: str = "offset",
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``weight``, and return the result with the grand total.

    The default weight numbers the rows from 0. The table is range-partitioned by ``order``, which
    must have no ties; each partition is summed independently and offset by the total of the
    preceding partitions. Only one value per partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_totals = dict(
        partitioned.groupBy("_range").agg(expr(f"sum({weight})")).collect()
    )
    ordered_totals = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0) + 1)
    )
    partition_starts = list(accumulate(ordered_totals, initial=0))

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shift = expr(
        f"array({', '.join(f'{start}L' for start in partition_starts)})[_range] - {weight}"
    )
    offset = expr(f"sum({weight})").over(window) + shift
    return partitioned.withColumn(name, offset).drop("_range"), partition_starts[-1]
