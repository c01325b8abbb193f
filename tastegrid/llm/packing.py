"""Pack tokenized documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length. Its chunks are placed with the online
sum-of-squares bin packing algorithm (Csirik et al., JACM 2006): an array counts the open sequences
at each fill level, and each chunk is placed to minimize the sum of the squared counts. This keeps
an open sequence available for every chunk size, so most sequences are filled exactly.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tastegrid.llm.subwords import LOOKUP_BYTES, SubwordEncoder
from tastegrid.llm.texts import (
    lengths_to_offsets,
    from_utf8_buffers,
    limit_arrow_batch_size,
    parent_indices,
    concat_ranges,
    to_struct_array,
)

SEQUENCE_LENGTH = 2048
EOS_ID = 1
# Chunks are hash-partitioned into independently packed streams. Longer streams need less padding.
DOCS_PER_STREAM = 10_000
BYTES_PER_STREAM = 32 << 20

TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def chunk_documents(
    docs: DataFrame,
    encoder: SubwordEncoder,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``. Each tokenized ``text`` is followed by
    ``eos_id``; a null or empty text yields only that token. ``ids`` holds little-endian unsigned
    32-bit integers. Duplicate rows are chunked independently.

    If the session has no byte limit for Arrow batches, one is set and remains in effect afterwards.
    """
    limit_arrow_batch_size(docs.sparkSession, LOOKUP_BYTES)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, counts in encoder.encode(batch["text"]):
                yield _chunk_token_ids(doc_ids, ids, counts, length, eos_id)
                doc_ids = doc_ids[len(counts) :]

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )


def estimate_num_streams(
    docs: DataFrame, max_docs: int = DOCS_PER_STREAM, max_bytes: int = BYTES_PER_STREAM
) -> int:
    """Return a stream count (at least 1) that roughly caps each at ``max_docs`` and ``max_bytes``.

    Byte length is an upper bound on token count, so a few very long texts are distributed just
    like many short ones.
    """
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return max(1, ceil(n_docs / max_docs), ceil((n_bytes or 0) / max_bytes))


def pack_chunks(
    chunks: DataFrame, n_streams: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Hash-partition chunks into ``n_streams`` and assign each a ``sequence_id`` and ``offset``.

    Other columns are passed through. Chunks in a sequence are contiguous from offset 0; sequence
    ids are unique but not consecutive. Chunks are ordered by a hash of ``doc_id``, ``start`` and
    ``length``, so the result is deterministic regardless of partitioning or task retries.
    """

    def assign_placements(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_stream = packer = None
        for streams, sizes in batches:
            sequences, offsets = np.zeros((2, len(sizes)), np.int64)
            for row, (stream, size) in enumerate(
                zip(streams.to_pylist(), sizes.to_pylist())
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = SumOfSquaresPacker(length)
                sequences[row], offsets[row] = packer.place(size)
            yield to_struct_array(sequence=sequences, offset=offsets)

    chunks = chunks.drop("sequence_id", "offset")
    chunk_hash = xxhash64("doc_id", "start", "length")
    keyed = chunks.select(
        pmod(chunk_hash, lit(n_streams)).alias("stream"),
        chunk_hash.alias("arrival"),
        struct("*").alias("piece"),
    )
    ordered = keyed.repartition(n_streams, "stream").sortWithinPartitions(
        *keyed.columns
    )
    # Placement depends on the preceding rows, so mark the UDF nondeterministic to make the
    # optimizer preserve their order. Only two numbers per chunk are sent to Python; the token ids
    # stay in the JVM.
    placement_udf = arrow_udf(
        assign_placements, "sequence bigint, offset bigint"
    ).asNondeterministic()
    packed = ordered.withColumn("place", placement_udf("stream", "piece.length"))
    sequence_id = (col("place.sequence") * n_streams + col("stream")).alias(
        "sequence_id"
    )
    return packed.select("piece.*", sequence_id, "place.offset")


def assemble_sequences(
    packed_chunks: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into sequences padded to ``length`` tokens.

    Returns ``sequence_id, n_tokens, doc_ids, offsets, ids``.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    concatenated_ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
        rpad(concatenated_ids, length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


class SumOfSquaresPacker:
    """Online bin packer that places chunks into sequences of ``length`` tokens, numbered from 0."""

    def __init__(self, length: int):
        self.length = length
        self.n_sequences = 0
        self.counts = np.zeros(length, np.int32)
        self._open: list[list[int]] = [[] for _ in range(length)]

    def place(self, size: int) -> tuple[int, int]:
        """Place a chunk of ``size`` tokens and return its sequence number and offset."""
        level = self._best_level(size)
        if level:
            sequence = self._open[level].pop()
            self.counts[level] -= 1
        else:
            sequence = self.n_sequences
            self.n_sequences += 1
        if level + size < self.length:
            self._open[level + size].append(sequence)
            self.counts[level + size] += 1
        return sequence, level

    def _best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squares; ties go to the fullest."""
        max_level = self.length - size
        if max_level == 0:
            return 0
        source_counts = self.counts[: max_level + 1]
        delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max // 2
        )
        delta[0] = 0
        delta[:max_level] += 1 + 2 * self.counts[size:]
        return max_level - int(delta[::-1].argmin())


def _chunk_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, length: int, eos_id: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id).astype(TOKEN_ID_DTYPE)
    n_chunks = counts // length + 1
    doc_tokens = np.repeat(counts + 1, n_chunks)
    starts = concat_ranges(0, n_chunks) * length
    lengths = np.minimum(doc_tokens - starts, length)
    binary_ids = from_utf8_buffers(
        ids_with_eos, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize, pa.binary()
    )
    columns = [
        doc_ids.take(parent_indices(n_chunks)),
        starts,
        lengths,
        doc_tokens,
        binary_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
