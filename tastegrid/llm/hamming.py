"""Cluster 64-bit fingerprints into connected components by Hamming distance.

Two fingerprints within ``d`` bits match in at least ``8 - d`` of their eight byte positions. An
inverted index from (position, byte) to fingerprints counts the matches of each pair, and the exact
distance is computed only for candidate pairs that reach this minimum.

In a single global index, each posting list would hold 1/256 of the table. Fingerprints are instead
partitioned into cells by a few sets of key positions, chosen so that any ``8 - d`` positions
contain one of the sets, and each cell is indexed separately. Cells that are still oversized are
split into blocks. After clustering within blocks, only fingerprints outside the cell's largest
component are queried against the other blocks. Tasks emit spanning forests rather than all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tastegrid.llm.tables import materialize_for_join
from tastegrid.llm.texts import concat_ranges, slice_by_weight
from tastegrid.operators.communities import contract_to_stars
from tastegrid.storage.scratch import materialize

FINGERPRINT_BYTES = 8
POSTINGS_PER_CHUNK = 1 << 20
_EDGE_SCHEMA = "high bigint, low bigint"


@dataclass(frozen=True)
class IndexLimits:
    """Size limits per index and per task. These do not affect the results."""

    block_size: int = 1_000
    links_per_task: int = 1_000_000


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, limits: IndexLimits = IndexLimits()
) -> DataFrame:
    """Cluster distinct fingerprints and return ``fingerprint, root``, omitting singletons.

    The root is the smallest fingerprint in the connected component. The result is materialized
    for joining.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must lie between 0 and {FINGERPRINT_BYTES - 1}")
    min_matches = FINGERPRINT_BYTES - max_distance
    n_rows = fingerprints.count()
    # Use the shortest key that keeps a typical cell well below the block size, while leaving at
    # least one matching byte for the index to find.
    key_sizes = (
        n for n in range(1, min_matches) if 16 * n_rows <= 256**n * limits.block_size
    )
    cells = _cells(
        fingerprints, covering_key_sets(min_matches, next(key_sizes, min_matches - 1))
    )

    sizes = cells.groupBy("cell").count().filter(col("count") > limits.block_size)
    oversized_cells = materialize_for_join(
        sizes.select("cell", _num_blocks("count", limits).alias("n_blocks")), "cells"
    )
    cells = cells.join(oversized_cells, "cell", "left").fillna({"n_blocks": 1})
    cells = cells.withColumn("block", _block_id("n_blocks"))
    block_tiles = cells.selectExpr(
        "*", "xxhash64(cell, block) AS tile", "fingerprint AS root"
    )
    block_tiles = block_tiles.selectExpr("*", "true AS asks", "true AS listed")
    components = _find_components(_find_edges(block_tiles, max_distance), limits)
    if oversized_cells.isEmpty():
        return components

    cross_edges = _find_edges(
        _build_cross_block_tiles(cells.filter("n_blocks > 1"), components, limits),
        max_distance,
    )
    return _find_components(
        cross_edges.union(components.filter("fingerprint != root")), limits
    )


def covering_key_sets(min_matches: int, size: int) -> list[tuple[int, ...]]:
    """Greedily pick sets of ``size`` positions so any ``min_matches`` positions contain one."""
    uncovered, chosen = (
        list(map(set, combinations(range(FINGERPRINT_BYTES), min_matches))),
        [],
    )
    while uncovered:
        keys = combinations(range(FINGERPRINT_BYTES), size)
        chosen.append(
            max(keys, key=lambda key: sum(combo.issuperset(key) for combo in uncovered))
        )
        uncovered = [combo for combo in uncovered if not combo.issuperset(chosen[-1])]
    return chosen


def _cells(fingerprints: DataFrame, keys: list[tuple[int, ...]]) -> DataFrame:
    """Explode each fingerprint into one ``fingerprint, key_mask, cell`` row per key set."""
    masks = np.array(
        [sum(0xFF << 8 * position for position in key) for key in keys], np.uint64
    )
    masks = lit(masks.view(np.int64).tolist()).cast("array<bigint>")
    keyed = fingerprints.withColumn("key_mask", explode(masks))
    return keyed.withColumn("cell", expr("xxhash64(key_mask, fingerprint & key_mask)"))


def _num_blocks(count: str | Column, limits: IndexLimits) -> Column:
    return F.ceil(try_divide(count, lit(limits.block_size)))


def _block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("cell", "fingerprint"), col(n_blocks))


def _build_cross_block_tiles(
    cells: DataFrame, components: DataFrame, limits: IndexLimits
) -> DataFrame:
    """Build one tile for each pair of query batch and block within a cell.

    The queries are the fingerprints outside the cell's largest component.
    """
    members = cells.join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    largest = (
        members.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(
            expr("max(struct(count, root)).root AS largest"),
            _num_blocks(F.sum("count") - F.max("count"), limits).alias("n_batches"),
        )
    )
    members = members.join(
        materialize_for_join(largest.filter("n_batches > 0"), "cells"), "cell"
    )
    indexed = members.selectExpr(
        "*", "explode(sequence(0, n_batches - 1)) AS batch", "false AS asks"
    )
    queries = (
        members.filter("root != largest")
        .drop("block")
        .select(
            "*",
            expr("explode(sequence(0, n_blocks - 1)) AS block"),
            _block_id("n_batches").alias("batch"),
            lit(True).alias("asks"),
        )
    )
    return indexed.unionByName(queries).selectExpr(
        "*", "xxhash64(cell, block, batch) AS tile", "NOT asks AS listed"
    )


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting the roots of fingerprints within ``max_distance`` in each tile.

    Query rows (``asks``) are matched against indexed rows (``listed``).
    """
    rows = tiles.select("tile", "key_mask", "fingerprint", "root", "asks", "listed")
    ordered = rows.repartition("tile").sortWithinPartitions("tile")
    return ordered.mapInArrow(
        partial(_search_tiles, max_distance=max_distance), _EDGE_SCHEMA
    )


def _find_components(edges: DataFrame, limits: IndexLimits) -> DataFrame:
    """Return connected components as ``fingerprint, root``, compressing paths per task first."""
    edges = materialize(edges, "links")
    n_tasks = max(1, ceil(edges.count() / limits.links_per_task))
    stars = contract_to_stars(
        edges.repartition(n_tasks).mapInArrow(_compress_paths, _EDGE_SCHEMA)
    )
    members = stars.union(stars.select("low").distinct().select("low", "low"))
    return materialize_for_join(members.toDF("fingerprint", "root"), "groups")


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield _link_to_roots(
            *(column.to_numpy() for column in pa.concat_batches(buffered).columns)
        )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search tile-sorted batches, buffering the last tile as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield from _search_complete_tiles(rows[:last_tile_start], max_distance)
        buffered = [rows[last_tile_start:]]
    for rows in buffered:
        yield from _search_complete_tiles(rows, max_distance)


def _search_complete_tiles(
    rows: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index each complete tile, count byte matches and verify the candidate pairs' distances."""
    tiles, masks, fingerprints, roots, is_query, is_indexed = (
        column.to_numpy(zero_copy_only=False) for column in rows.columns
    )
    values, mask_bytes = (
        array.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        for array in (fingerprints, masks)
    )
    tile_ids = np.unique(tiles, return_inverse=True)[1]
    terms = (
        tile_ids[:, None] * FINGERPRINT_BYTES + np.arange(FINGERPRINT_BYTES)
    ) * 256 + values

    # Key bytes are identical within a tile, so they count as matches without being indexed.
    has_posting = is_indexed[:, None] & (mask_bytes == 0)
    required_matches = (
        FINGERPRINT_BYTES - max_distance - np.count_nonzero(mask_bytes, axis=1)
    )
    order = np.argsort(terms[has_posting])
    index = terms[has_posting][order]
    postings = np.nonzero(has_posting)[0][order]

    query_rows = np.flatnonzero(is_query)
    starts = np.searchsorted(index, terms[query_rows])
    lengths = np.searchsorted(index, terms[query_rows], side="right") - starts
    for chunk in slice_by_weight(lengths.sum(axis=1), POSTINGS_PER_CHUNK):
        left = np.repeat(query_rows[chunk], lengths[chunk].sum(axis=1))
        right = postings[concat_ranges(starts[chunk].ravel(), lengths[chunk].ravel())]
        pairs, match_counts = np.unique(left << 32 | right, return_counts=True)
        pairs = pairs[match_counts >= required_matches[pairs >> 32]]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        yield _link_to_roots(roots[left[is_match]], roots[right[is_match]])


def _link_to_roots(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Run union-find and return an edge from each non-root node to its component's minimum."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    has_parent = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[has_parent], "low": nodes[parents[has_parent]]}
    )
