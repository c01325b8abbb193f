"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. Suffixes with the same prefix share a range, which is read
once, and a suffix's longest match in a document is adjacent to it in suffix order. This avoids
materializing the cross product of occurrences and items. Only the benchmark is sent to the
executors, in blocks of bounded size.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tastegrid.kernels.arrays import to_list_array
from tastegrid.llm.suffix_arrays import SEPARATOR_ID, PrefixRanks, SuffixArray
from tastegrid.llm.tables import row_key, without
from tastegrid.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    parent_indices,
    index_in,
    concat_ranges,
    to_struct_array,
    slice_by_weight,
    iter_text_slices,
    text_udf,
    fill_null_texts,
)
from tastegrid.storage.scratch import materialize

MIN_MATCH_WORDS = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
MATCHES_PER_CHUNK = 1 << 18

_ARRAY_COLUMN_TYPES = {
    "runs": "array<struct<start: bigint, length: bigint>>",
    "matches": "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>",
}


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_MATCH_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, runs, matches, n_hit`` for every row of ``docs_df``.

    ``benchmark_df`` has ``item_id, text``. A match is at least ``min_words`` consecutive words
    shared by a document and an item, or the entire item if it is shorter. ``runs`` lists the spans,
    as ``start`` and ``length`` in words, that cover the ``n_hit`` matched words. ``matches`` holds
    the longest match per item, with ``item_id`` as a string and its offset in the item as
    ``item_start``. Ties go to the earliest match in the item, reported at one of its occurrences in
    the document.

    A null text has no words, and an item without words matches nothing. Duplicate items count once,
    and items with a null id still match. Memory scales with a text's length plus its matched items.
    Duplicate documents each get a result row, other columns are not read, and empty input produces
    no rows.
    """
    *other_blocks, last_block = _split_benchmark(benchmark_df, block_bytes)
    result_df = _search_block(docs_df, last_block, min_words)
    if other_blocks:
        hit_dfs = (
            _search_block(docs_df, block_df, min_words).filter("size(runs) > 0")
            for block_df in other_blocks
        )
        agg_exprs = (
            flatten(collect_list(name)).alias(f"more_{name}")
            for name in _ARRAY_COLUMN_TYPES
        )
        other_hits_df = (
            _materialize_hits(df.dropDuplicates(["key"]) for df in hit_dfs)
            .groupBy("key")
            .agg(*agg_exprs)
        )
        result_df = result_df.join(
            materialize(other_hits_df, "matches"), "key", "left"
        ).withColumns(
            {
                name: concat(name, coalesce(f"more_{name}", F.array()))
                for name in _ARRAY_COLUMN_TYPES
            }
        )
    result_df = result_df.select(
        "doc_id",
        "n_words",
        *(sort_array(name).alias(name) for name in _ARRAY_COLUMN_TYPES),
    )
    return result_df.withColumn("n_hit", _count_covered_words(col("runs")))


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each matched item's ``n_docs`` and its longest match.

    ``contamination_df`` is the output of ``find_contamination``. The match is reported as
    ``length, doc_id, start, item_start``. Ties go to the lowest ``doc_id``, then ``start``.
    """
    matches_df = contamination_df.select("doc_id", inline("matches"))
    location_cols = ["doc_id", "start", "item_start"]
    longest_match = min_by(
        struct("length", *location_cols), struct(-col("length"), *location_cols)
    )
    items_df = matches_df.groupBy("item_id").agg(
        count_distinct("doc_id").alias("n_docs"), longest_match.alias("longest")
    )
    return items_df.select("item_id", "n_docs", "longest.*")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_MATCH_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose ``text`` matches the benchmark, regardless of their id.

    If the benchmark fits in one block, this is a single-pass filter with no shuffle.
    """
    (*other_blocks, last_block), join_key = _split_benchmark(
        benchmark_df, block_bytes
    ), row_key("text")
    if other_blocks:
        hit_dfs = (
            docs_df.filter(_has_match(block_df, min_words)) for block_df in other_blocks
        )
        docs_df = without(
            docs_df,
            join_key,
            _materialize_hits(df.select(join_key.alias("key")) for df in hit_dfs),
        )
    return docs_df.filter(~_has_match(last_block, min_words))


def _split_benchmark(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of about ``block_bytes``."""
    items_df = benchmark_df.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", *items_df.columns)))
    ).first()[0]
    n_blocks = max(1, ceil((total_bytes or 0) / block_bytes))
    block_id = pmod(xxhash64(*items_df.columns), lit(n_blocks))
    return [items_df.filter(block_id == i) for i in range(n_blocks)]


def _search_block(docs_df: DataFrame, block_df: DataFrame, min_words: int) -> DataFrame:
    """Match documents against one block, returning ``doc_id, key, n_words, runs, matches``."""
    keyed_df = docs_df.select("doc_id", row_key("text").alias("key"), "text")
    array_exprs = (
        f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in _ARRAY_COLUMN_TYPES.items()
    )
    schema = keyed_df.selectExpr("doc_id", "key", "0L AS n_words", *array_exprs).schema
    return keyed_df.mapInArrow(_Items.of(block_df.toArrow(), min_words).search, schema)


def _has_match(block_df: DataFrame, min_words: int) -> Column:
    return text_udf(
        _Items.of(block_df.toArrow(), min_words).occur_in, "boolean", SHARD_BYTES
    )("text")


def _materialize_hits(hit_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the hits of all blocks, materializing each separately so a task holds one block."""
    return reduce(DataFrame.union, (materialize(df, "matches") for df in hit_dfs))


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["start"] + span["length"])
        covered = acc["covered"] + end - greatest(acc["end"], span["start"])
        return struct(covered.alias("covered"), end.alias("end"))

    initial_value = expr("struct(0L AS covered, 0L AS end)")
    return aggregate(spans, initial_value, merge_span)["covered"]


@dataclass(frozen=True)
class _Line:
    """Concatenated word ids of several texts, delimited by separators, with their start offsets."""

    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Line":
        """Encode words as ids. Out-of-vocabulary words cannot match, so they become separators."""
        word_ids = index_in(words.values, vocabulary) + 1
        offsets = lengths_to_offsets(words.counts)
        return cls(
            np.insert(word_ids, offsets, SEPARATOR_ID),
            lengths_to_offsets(words.counts + 1)[:-1] + 1,
        )

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, places, side="right") - 1
        return text_indices, places - self.starts[text_indices]

    def stretches(self, min_length: int) -> np.ndarray:
        """Return the positions in separator-free runs of at least ``min_length`` words.

        The leading separator and the separator after each run are included.
        """
        separators = np.flatnonzero(self.words == SEPARATOR_ID)
        lengths = np.diff(separators)
        is_long = lengths > min_length
        return np.concatenate(
            [[0], concat_ranges(separators[:-1][is_long] + 1, lengths[is_long])]
        )


@dataclass(frozen=True)
class _Items:
    """An encoded benchmark block, with candidate ``suffixes`` and the words ``needed`` to match."""

    ids: pa.Array
    vocabulary: pa.Array
    line: _Line
    suffixes: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, min_words: int) -> "_Items":
        """Tokenize and encode a table of ``item_id, text``."""
        words = Words.of(
            fill_null_texts(items["text"].combine_chunks()), NON_ALPHANUMERIC
        )
        vocabulary = words.values.unique()
        encoded = _Line.of(words, vocabulary)
        min_lengths = np.minimum(words.counts, min_words)
        n_suffixes = np.where(min_lengths > 0, words.counts - min_lengths + 1, 0)
        suffixes = concat_ranges(encoded.starts, n_suffixes)
        min_lengths = np.repeat(min_lengths, n_suffixes)
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            encoded,
            suffixes,
            min_lengths,
        )

    def occur_in(self, texts: pa.Array) -> pa.Array:
        """Return whether each text in a shard matches any item."""
        return pa.array(
            np.bincount(_WindowHits(self, texts).rows, minlength=len(texts)) > 0
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the input rows with ``text`` replaced by ``n_words, runs, matches``."""
        for batch in batches:
            remaining = batch.drop_columns("text")
            for texts in iter_text_slices(batch["text"], SHARD_BYTES):
                for result_cols in _WindowHits(self, texts).findings():
                    chunk = remaining[: len(result_cols[0])]
                    remaining = remaining[len(result_cols[0]) :]
                    names = [*chunk.column_names, "n_words", *_ARRAY_COLUMN_TYPES]
                    yield pa.record_batch([*chunk.columns, *result_cols], names)


class _WindowHits:
    """All occurrences of benchmark windows in a shard.

    A window is the shortest prefix of an item suffix that counts as a match. For each occurrence,
    ``starts`` and ``ends`` hold its offsets in the shard, ``rows`` its text index, and ``windows``
    its distinct window id. ``suffixes`` holds the matching suffixes, grouped by window.
    """

    def __init__(self, items: _Items, texts: pa.Array):
        words = Words.of(texts, NON_ALPHANUMERIC)
        self.items, self.n_words = items, words.counts
        self.shard = _Line.of(words, items.vocabulary)
        positions = self.shard.stretches(
            items.needed.min(initial=len(self.shard.words))
        )
        suffix_array = SuffixArray.build(
            self.shard.words[positions], items.needed.max(initial=1)
        )
        low, high = suffix_array.find(items.line.words, items.suffixes, items.needed)

        matched = np.flatnonzero(low < high)
        matched = matched[np.lexsort([items.needed[matched], low[matched]])]
        window_keys = low[matched] << 32 | items.needed[matched]
        self.window_starts = np.flatnonzero(np.diff(window_keys, prepend=-1))
        self.window_sizes = np.diff(self.window_starts, append=len(matched))
        self.suffixes, distinct = items.suffixes[matched], matched[self.window_starts]

        n_hits = (high - low)[distinct]
        self.windows = parent_indices(n_hits)
        self.starts = positions[
            suffix_array.order[concat_ranges(low[distinct], n_hits)]
        ]
        self.ends = self.starts + items.needed[distinct][self.windows]
        self.rows, _ = self.shard.locate(self.starts)

    def findings(self) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
        """Yield ``n_words, runs, matches`` for consecutive texts, bounding matches per chunk."""
        n_texts = len(self.n_words)
        shard_size = len(self.shard.words)
        coverage_deltas = np.bincount(self.starts, minlength=shard_size) - np.bincount(
            self.ends, minlength=shard_size
        )
        is_covered = np.cumsum(coverage_deltas) > 0
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        rows, word_offsets = self.shard.locate(run_starts)
        runs = to_struct_array(start=word_offsets, length=run_ends - run_starts)
        runs = to_list_array(runs, np.bincount(rows, minlength=n_texts))

        extender = _MatchExtender(
            self, concat_ranges(run_starts, run_ends - run_starts + 1), is_covered
        )
        rows, windows = np.divmod(np.unique(self.rows << 32 | self.windows), 1 << 32)
        n_suffixes = np.bincount(rows, self.window_sizes[windows], n_texts).astype(
            np.int64
        )
        for text_slice in slice_by_weight(n_suffixes, MATCHES_PER_CHUNK):
            hit_slice = slice(
                *np.searchsorted(rows, [text_slice.start, text_slice.stop])
            )
            sizes = self.window_sizes[windows[hit_slice]]
            suffixes = self.suffixes[
                concat_ranges(self.window_starts[windows[hit_slice]], sizes)
            ]
            match_rows, matches = extender.longest(
                np.repeat(rows[hit_slice], sizes), suffixes
            )
            n_matches = np.bincount(match_rows, minlength=n_texts)[text_slice]
            yield pa.array(self.n_words[text_slice]), runs[text_slice], to_list_array(
                matches, n_matches
            )


class _MatchExtender:
    """Extends hits by jointly ranking the suffixes of a shard's covered words and matched items."""

    def __init__(self, hits: _WindowHits, places: np.ndarray, is_covered: np.ndarray):
        self._hits, encoded_items = hits, hits.items.line
        item_indices = np.unique(encoded_items.locate(hits.suffixes)[0])
        lengths = np.diff(encoded_items.starts, append=len(encoded_items.words))[
            item_indices
        ]
        self._item_places = concat_ranges(encoded_items.starts[item_indices], lengths)
        self._n_places = len(places)
        # Terminate runs and items with different sentinels so no match extends past both ends.
        shard_word_ids = (hits.shard.words[places] + 1) * is_covered[places]
        word_ids = np.concatenate(
            [shard_word_ids, encoded_items.words[self._item_places] + 1, [0]]
        )
        self._ranks = PrefixRanks.build(word_ids, lengths.max(initial=1))

        hit_positions = np.searchsorted(places, hits.starts)
        keys = hits.rows << 32 | self._ranks.levels[-1][hit_positions]
        order = np.lexsort([hit_positions, keys])
        self._keys = keys[order]
        self._at = hit_positions[order]
        self._starts = hits.starts[order]

    def longest(
        self, rows: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the longest match per text and item, given matching (row, suffix) pairs."""
        suffix_positions = self._n_places + np.searchsorted(self._item_places, suffixes)
        insertion_points = np.searchsorted(
            self._keys, rows << 32 | self._ranks.levels[-1][suffix_positions]
        )
        neighbors = np.concatenate([insertion_points - 1, insertion_points]).clip(
            0, len(self._keys) - 1
        )
        rows, suffixes, suffix_positions = (
            np.tile(array, 2) for array in (rows, suffixes, suffix_positions)
        )
        lengths = self._ranks.common_length(self._at[neighbors], suffix_positions) * (
            self._keys[neighbors] >> 32 == rows
        )

        item_indices, item_starts = self._hits.items.line.locate(suffixes)
        order = np.lexsort([item_starts, -lengths, item_indices, rows])
        best = order[np.diff((rows << 32 | item_indices)[order], prepend=-1) > 0]
        return rows[best], to_struct_array(
            start=self._hits.shard.locate(self._starts[neighbors[best]])[1],
            length=lengths[best],
            item_id=self._hits.items.ids.take(item_indices[best]),
            item_start=item_starts[best],
        )
