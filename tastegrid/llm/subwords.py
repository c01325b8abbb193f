"""Batch subword tokenization, with a per-task cache to avoid re-encoding repeated words."""

import os
import re
import string
from abc import ABC, abstractmethod
from base64 import b64decode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from tastegrid.llm.texts import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    from_utf8_buffers,
    concat_ranges,
    slice_by_weight,
    iter_text_slices,
    prepend_space,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# These limits bound per-task memory and do not affect the token ids.
LOOKUP_BYTES = 4 << 20
MAX_CACHE_BYTES = 8 << 20
CHUNKS_PER_SLICE = 160_000
BYTES_PER_CALL = 4096

# Matches a word and its leading space. BPE merging is quadratic in word length, so very long words
# are split into parts.
WORD_PART_PATTERN = r" ?[^ ]{1,64}"

# Safe split points: a byte-level tokenizer never merges a letter with the punctuation after it, nor
# the last whitespace before a word with what precedes it. The UTF-8 lead bytes C2 and E1 to E3 are
# excluded because they may start another whitespace character.
LETTERS = string.ascii_letters.encode()
PUNCTUATION = b".,!?;:"
WORD_START_BYTES = (
    LETTERS + string.digits.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
# Added tokens that match this pattern contain no such split point.
PLAIN_ADDED_TOKEN_PATTERN = r"<[^\s.,!?;:]+>"


class _ChunkEncoder(ABC):
    """Base encoder that splits texts at token boundaries and caches each chunk's token ids."""

    def __init__(self, token_byte_lengths: Iterable[int]):
        self._widths = np.fromiter(token_byte_lengths, np.int32)
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for consecutive slices of texts.

        No special tokens are added, and a null text produces no tokens.
        """
        for text_slice in iter_text_slices(texts, LOOKUP_BYTES):
            chunks, chunk_counts = self._chunks(text_slice)
            cache_indices = self._learn(chunks)
            chunk_offsets = lengths_to_offsets(chunk_counts)
            for rows in slice_by_weight(chunk_counts, CHUNKS_PER_SLICE):
                slice_indices = cache_indices[
                    chunk_offsets[rows.start] : chunk_offsets[rows.stop]
                ]
                starts = self._edges[slice_indices]
                lengths = self._edges[slice_indices + 1] - starts
                token_counts = np.diff(
                    lengths_to_offsets(lengths)[lengths_to_offsets(chunk_counts[rows])]
                )
                yield self._ids[concat_ranges(starts, lengths)], token_counts

    @abstractmethod
    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return the flattened chunks and the chunk count per text."""

    @abstractmethod
    def _tokenize(self, chunks: pa.Array) -> list[int]:
        """Tokenize the chunks independently and return the flattened token ids."""

    def _spelled(self, chunks: pa.Array) -> pa.Array:
        """Return the chunks in the form passed to the tokenizer."""
        return chunks

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, then return the cache index of every chunk."""
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_chunks = self._spelled(dict_encoded.dictionary[n_cached:])
        ids = np.hstack(
            [
                np.int32(self._tokenize(batch))
                for batch in iter_text_slices(new_chunks, BYTES_PER_CALL)
            ]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._widths[ids]), to_utf8_buffers(new_chunks)[1][1:]
        )
        self._known, self._edges = dict_encoded.dictionary, np.append(
            self._edges, len(self._ids) + ends
        )
        self._ids = np.append(self._ids, ids)
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._edges = np.zeros(0, np.int32), np.zeros(1, np.int64)


class SubwordEncoder(_ChunkEncoder):
    """Encoder for a byte-level BPE ``tokenizers`` file, producing the same ids as that library.

    The file is read on the driver, from ``$TOKENIZER_DIR`` unless a path is given.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
        )
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if not _is_plain_byte_level(self._tokenizer):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        # A byte-level token string has one character per byte, so its length is its size in bytes.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        super().__init__(map(len, tokens))

    def _chunks(self, texts):
        data, offsets = to_utf8_buffers(texts)
        split_mask = _safe_split_mask(data, offsets)
        split_mask[offsets] = True
        split_points = np.flatnonzero(split_mask)
        return from_utf8_buffers(data, split_points), np.diff(
            np.searchsorted(split_points, offsets)
        )

    def _tokenize(self, chunks):
        # Each input has a fixed overhead, so concatenate chunks that the tokenizer splits anyway.
        data, offsets = to_utf8_buffers(chunks)
        inputs = from_utf8_buffers(
            data, np.union1d(0, offsets[~_safe_split_mask(data, offsets)[offsets]])
        )
        encode = self._tokenizer.encode_batch_fast
        return encode(
            [inputs.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )[0].ids


class WordEncoder(_ChunkEncoder):
    """Encoder that tokenizes each word after lowercasing A-Z and prepending a space.

    The vocabulary is a ``tiktoken`` rank file, read from ``$TOKENIZER_DIR`` unless a path is given.
    ``spellings`` maps each token id to its bytes. ``opens`` is a mask of the ids that start a word,
    with one extra entry, also true, for the end-of-text id.
    """

    def __init__(self, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as ranks_file:
            ranks = {
                b64decode(token): int(rank)
                for token, rank in map(bytes.split, ranks_file)
            }
        self.spellings = sorted(ranks, key=ranks.get)
        self.opens = np.array(
            [*(token.startswith(b" ") for token in self.spellings), True]
        )
        self._encoding = tiktoken.Encoding(
            "words", pat_str=WORD_PART_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        super().__init__(map(len, self.spellings))

    def encode_words(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield token ids, tokens per word and words per text for consecutive slices of texts."""
        cache_indices = self._learn(words.values)
        word_offsets = lengths_to_offsets(words.counts)
        for rows in slice_by_weight(words.counts, CHUNKS_PER_SLICE):
            slice_indices = cache_indices[
                word_offsets[rows.start] : word_offsets[rows.stop]
            ]
            starts = self._edges[slice_indices]
            lengths = self._edges[slice_indices + 1] - starts
            yield self._ids[concat_ranges(starts, lengths)], lengths, words.counts[rows]

    def _chunks(self, texts):
        words = Words.of(texts)
        return words.values, words.counts

    def _spelled(self, chunks):
        return prepend_space(chunks)

    def _tokenize(self, chunks):
        return self._encoding.encode_ordinary(
            to_utf8_buffers(chunks)[0].tobytes().decode()
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(PLAIN_ADDED_TOKEN_PATTERN, token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark the byte offsets, 0 to ``len(data)``, where a split leaves the token ids unchanged."""
    text_bytes, (split_mask, is_text_start) = data.tobytes(), np.zeros(
        (2, len(data) + 1), bool
    )
    is_text_start[offsets] = True
    # A text's first word must not create a split point in the previous text's trailing whitespace.
    is_inner_word_start = (
        _byte_membership_mask(text_bytes, WORD_START_BYTES) & ~is_text_start[:-1]
    )
    split_mask[1:-1] = (
        _byte_membership_mask(text_bytes, LETTERS)[:-1]
        & _byte_membership_mask(text_bytes, PUNCTUATION)[1:]
    )
    split_mask[:-2] |= (
        _byte_membership_mask(text_bytes, WHITESPACE)[:-1] & is_inner_word_start[1:]
    )
    return split_mask


def _byte_membership_mask(text_bytes: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        text_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
