"""Near-duplicate clustering with SimHash (Charikar, STOC 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct, to_json
from xxhash import xxh64_intdigest

from tastegrid.llm.hamming import IndexLimits, cluster_fingerprints
from tastegrid.llm.tables import materialize_for_join, row_key, without
from tastegrid.llm.texts import (
    Words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    prepend_space,
    text_udf,
    to_utf8_buffers,
)
from tastegrid.operators.ordering import top_per_group
from tastegrid.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    limits: IndexLimits = IndexLimits(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. The search is exact.
    A text that is null or has no words gets fingerprint 0, which is matched like any other. A row
    with a null id is assigned to a cluster but never supplies its ``component_id``.
    """
    fingerprint_udf = text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint_udf("text").alias("fingerprint")), "prints"
    )
    # Map-side aggregation collapses any number of exact duplicates before the shuffle.
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    distinct_df = materialize(distinct_df, "distinct")

    clusters_df = cluster_fingerprints(
        distinct_df.select("fingerprint"), max_distance, limits
    )
    duplicates_df = distinct_df.join(clusters_df, "fingerprint", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    duplicates_df = duplicates_df.withColumn("root", coalesce("root", "fingerprint"))
    component_ids_df = materialize_for_join(
        duplicates_df.groupBy("root").agg(F.min("first_id").alias("name")), "names"
    )
    lookup_df = materialize_for_join(
        duplicates_df.join(component_ids_df, "root").select("fingerprint", "name"),
        "classes",
    )
    return fingerprints_df.join(lookup_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest ``doc_id``, nulls last.

    Rows with the same id in different clusters are all kept. Ties are broken by row content.
    """
    key = row_key("text")
    keyed_df = docs.select(key.alias("doc_id"), "text")
    clusters_df = near_duplicate_classes(keyed_df, shingle_words, max_distance)
    flagged_df = clusters_df.selectExpr(
        "doc_id AS key", "doc_id = component_id AS stays"
    )
    affected_df = (
        flagged_df.groupBy("key", "stays").count().filter("NOT stays OR count > 1")
    )
    affected_df = materialize(affected_df, "affected")
    unaffected_df = without(docs, key, affected_df.select("key"))
    tied_keys_df = affected_df.filter("stays")
    if tied_keys_df.isEmpty():
        return unaffected_df
    rows_df = docs.select(key.alias("key"), struct("*").alias("doc"))
    rows_df = rows_df.join(
        materialize_for_join(tied_keys_df.select("key"), "repeated"), "key"
    )
    return unaffected_df.union(
        top_per_group(rows_df, ["key"], [to_json("doc")], 1).select("doc.*")
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the shingle count per text.

    A shingle is ``shingle_words`` consecutive words joined by spaces. A shorter text with at least
    one word forms a single shingle.
    """
    words = Words.of(texts)
    data, offsets = to_utf8_buffers(prepend_space(words.values))
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(words.counts)[:-1], shingle_counts)
    starts = offsets[first_words] + 1
    ends = offsets[first_words + np.repeat(shingle_sizes, shingle_counts)]
    text_bytes = data.tobytes()
    hashes = (
        xxh64_intdigest(text_bytes[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, "<u8", len(first_words)), shingle_counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash, setting the bits set in more than half of its shingle hashes."""
    hashes, shingle_counts = hash_shingles(texts, shingle_words)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = parent_indices(shingle_counts) * 256
    bit_counts = []
    for byte_column in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            bin_offsets + byte_column, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts.append(histogram @ byte_to_bits)
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
