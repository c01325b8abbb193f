"""Audit how many rows each filter in a chain removes, and how that depends on the filter order.

A single pass over the texts assigns each document a bitmask of the filters it fails, and Spark
counts the masks per corpus group (``part``). The counts are loaded into one decision diagram per
group. The diagram is reordered by swapping adjacent levels, and its all-pass path gives the rows
kept and removed at each step, so auditing more orders needs no additional scan.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sha2,
    shiftleft,
    size,
    unhex,
)

from tastegrid.kernels.arrays import to_list_array
from tastegrid.llm.decision_diagrams import FAILED, PASSED, DecisionDiagram
from tastegrid.llm.quality_rules import WORD_PATTERN
from tastegrid.llm.tables import materialize_for_join

# Thresholds for the standard filters.
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP_PATTERN = r"[#$%&*|]"

_METRIC_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "shapley"]


def standard_filters() -> dict[str, Column]:
    """Return failure conditions for four common filters on the full ``text`` (null is empty)."""
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    n_words = size(words)
    n_distinct = size(array_distinct(words))
    n_capitals = regexp_count(text, lit("[A-Z]"))
    return {
        "short": n_words < MIN_WORDS,
        "repetitive": _excess_over_percent(n_distinct, n_words, MIN_DISTINCT_PERCENT)
        < 0,
        "shouting": _excess_over_percent(n_capitals, length(text), MAX_CAPITALS_PERCENT)
        > 0,
        "markup": text.rlike(MARKUP_PATTERN),
    }


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    *,
    copy_filter: str | None = None,
    group_col: str = "lang",
    tracked: Mapping[str, DataFrame] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

    ``part`` holds the value of ``group_col``. ``filters`` maps each filter name to its failure
    condition. ``copy_filter`` names an additional exact-duplicate filter, which a row fails if a
    row with a smaller ``doc_id`` has the same ``text``, even if that row is in another group or
    was filtered out. Each of ``orders`` must list every filter exactly once; the default is all
    permutations.

    ``kept`` and ``removed`` count the rows that the step's ``filter`` passes and drops.
    ``redundant`` counts rows that fail it but were dropped earlier, and ``unique_fails`` rows that
    fail only this filter. ``shapley`` is the filter's ``removed`` summed over the orders; with all
    permutations, this is its Shapley value times the number of orders. ``tracked`` maps names to
    DataFrames of ``doc_id``, and ``<name>_lost`` counts those documents removed at the step.

    Null texts and null groups are treated as empty strings, and a null condition passes. Texts are
    never truncated or shuffled. Rows with the same ``doc_id`` are all counted and are not flagged
    as duplicates of each other. A row with a null id is neither a duplicate nor an original.
    Tracked ids are deduplicated. No other columns are read, and empty input gives empty output.
    """
    names = [*filters, *([copy_filter] if copy_filter else [])]
    orders = list(
        permutations(names) if orders is None else dict.fromkeys(map(tuple, orders))
    )
    if (
        not names
        or not orders
        or any(sorted(order) != sorted(set(names)) for order in orders)
    ):
        raise ValueError(
            "There must be a filter, and every order must name each filter once."
        )
    tracked = tracked or {}
    lost_cols = [f"{name}_lost" for name in tracked]
    metric_fields = ", ".join(
        f"`{name}` bigint" for name in _METRIC_COLUMNS + lost_cols
    )
    schema = f"part string, filter_order array<string>, step int, filter string, {metric_fields}"
    mask_counts = count_failure_masks(
        docs, list(filters.values()), bool(copy_filter), group_col, [*tracked.values()]
    )
    return mask_counts.groupBy("part").applyInArrow(
        lambda masks: _audit_part(masks, names, orders, lost_cols), schema
    )


def count_failure_masks(
    docs: DataFrame,
    conditions: Sequence[Column],
    flag_duplicates: bool,
    group_col: str,
    tracked: Sequence[DataFrame],
) -> DataFrame:
    """Count rows per ``part`` and failure ``mask``.

    ``counts`` holds the total followed by one count per tracked set. The duplicate bit comes after
    the condition bits.
    """
    rows = docs.select(
        "doc_id",
        coalesce(col(group_col).cast("string"), lit("")).alias("part"),
        _to_bitmask(conditions).alias("mask"),
        unhex(sha2(coalesce("text", lit("")), 256)).alias("digest"),
    )
    memberships = rows.limit(0).selectExpr("doc_id", "0L AS kinds")
    for bit, ids in enumerate(tracked):
        memberships = memberships.union(ids.select("doc_id", lit(1 << bit)))
    tracked_masks = materialize_for_join(
        memberships.groupBy("doc_id").agg(bit_or("kinds").alias("kinds")), "tracked"
    )
    rows = (
        rows.join(tracked_masks, "doc_id", "left")
        .fillna({"kinds": 0})
        .withColumn("n", lit(1))
    )
    if flag_duplicates:
        rows = _count_with_duplicate_flag(rows, len(conditions))
    tracked_counts = (
        F.sum(col("n") * bit_get("kinds", lit(bit))) for bit in range(len(tracked))
    )
    return rows.groupBy("part", "mask").agg(
        array(F.sum("n"), *tracked_counts).alias("counts")
    )


def _count_with_duplicate_flag(rows: DataFrame, bit: int) -> DataFrame:
    """Aggregate to ``part, kinds, mask, n``, setting ``bit`` in the mask of duplicates.

    Rows are pre-aggregated instead of joined to their original. This avoids skew: even a heavily
    duplicated text is reduced to a few rows before the window over its digest.
    """
    group_keys = ["digest", "part", "mask", "kinds"]
    id_counts = rows.groupBy("doc_id", *group_keys).count()
    groups = id_counts.groupBy(*group_keys, isnull("doc_id").alias("no_id")).agg(
        F.sum("count").alias("n_rows"),
        F.min("doc_id").alias("least"),
        min_by("count", "doc_id").alias("n_least"),
    )
    groups = groups.withColumn(
        "original", F.min("least").over(Window.partitionBy("digest"))
    )
    n_passed = (
        "CASE WHEN no_id THEN n_rows WHEN least = original THEN n_least ELSE 0 END"
    )
    stack_expr = f"stack(2, mask, {n_passed}, mask + {1 << bit}, n_rows - {n_passed}) AS (mask, n)"
    return groups.selectExpr("part", "kinds", stack_expr)


def _excess_over_percent(count: Column, total: Column, percent: int) -> Column:
    """Return a positive value if ``count`` is above ``percent`` of ``total``, negative if below."""
    return 100 * count.cast("bigint") - percent * total.cast("bigint")


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    flags = (condition.eqNullSafe(True).cast("bigint") for condition in conditions)
    return sum((shiftleft(flag, bit) for bit, flag in enumerate(flags)), expr("0L"))


def _audit_part(
    masks: pa.Table,
    names: list[str],
    orders: list[tuple[str, ...]],
    lost_cols: list[str],
) -> pa.Table:
    counts = dict(zip(masks["mask"].to_pylist(), masks["counts"].to_pylist()))
    diagram = DecisionDiagram(counts, len(names))
    failures = diagram.failures()[:, 0]
    unique_failures = diagram.sole_failures()[:, 0]

    chains = np.array([[names.index(name) for name in order] for order in orders])
    paths = []
    for chain in chains.tolist():
        diagram.reorder(chain)
        paths.append(diagram.steps())
    steps = np.concatenate(paths)
    filter_ids = chains.ravel()
    removed, *lost = steps[:, FAILED].T
    shapley = np.zeros(len(names), np.int64)
    np.add.at(shapley, filter_ids, removed)

    name_array, (n_orders, n_steps) = pa.array(names), chains.shape
    flat_orders = name_array.take(chains.repeat(n_steps, axis=0).ravel())
    columns = {
        "part": pa.repeat(masks["part"][0], len(filter_ids)),
        "filter_order": to_list_array(flat_orders, np.full(len(filter_ids), n_steps)),
        "step": np.tile(np.arange(1, n_steps + 1, dtype=np.int32), n_orders),
        "filter": name_array.take(filter_ids),
        "kept": steps[:, PASSED, 0],
        "removed": removed,
        "redundant": failures[filter_ids] - removed,
        "unique_fails": unique_failures[filter_ids],
        "shapley": shapley[filter_ids],
    }
    return pa.table(columns | dict(zip(lost_cols, lost)))
