"""Language identification for documents that may mix several languages.

Each document is split into short segments, each assumed to be in a single language. Byte n-grams
give the likelihood of every segment under every language, and expectation-maximization (EM)
estimates the mixture weights. Languages are chosen by greedy forward selection: one is added only
if it improves the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, TACL 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastegrid.kernels.arrays import to_list_array
from tastegrid.llm.texts import (
    SLICE_BYTES,
    lengths_to_offsets,
    index_in,
    to_struct_array,
    iter_text_slices,
    text_udf,
)
from tastegrid.storage.scratch import materialize

UNDETERMINED_LANG = "und"

NGRAM_LENGTHS = (2, 4)
BUCKET_BITS = 16
SEGMENT_BYTES = 48
EM_ITERATIONS = 12
# Number of languages whose counts are collected to the driver at a time. Each full block of
# languages also reduces the size of the text slices that are scored at once.
LANGUAGES_PER_BLOCK = 32
# Interpolation weight of the mean n-gram distribution across languages in each language's model.
SMOOTHING = 0.01
# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B1

_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language identification model with a log-likelihood ratio per language and n-gram bucket."""

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageIdentifier":
        """Fit the model on the n-gram counts of every ``text`` with a non-null ``lang``.

        The model takes 256 KB per language, regardless of corpus size. Languages whose texts are
        all null or contain no letters are skipped.
        """
        labelled = docs.select("lang", "text").dropna()
        ngram_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, bucket bigint, n bigint"
        )
        ngram_counts = materialize(
            ngram_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "grams"
        )
        totals = dict(sorted(ngram_counts.groupBy("lang").agg(F.sum("n")).collect()))
        languages = list(totals)
        sizes = np.array(list(totals.values()))

        weights = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
        for start in range(0, len(languages), LANGUAGES_PER_BLOCK):
            block = languages[start : start + LANGUAGES_PER_BLOCK]
            block_counts = ngram_counts.filter(col("lang").isin(block)).toArrow()
            rows = start + index_in(
                block_counts["lang"].combine_chunks(), pa.array(block)
            )
            weights[rows, block_counts["bucket"].to_numpy()] = (
                block_counts["n"].to_numpy() / sizes[rows]
            )
        background = weights.sum(axis=0) / max(1, len(languages))
        for row in weights:
            ratios = np.divide(
                row, background, out=np.ones_like(row), where=background > 0
            )
            row[:] = np.log(SMOOTHING + (1 - SMOOTHING) * ratios)
        return cls(languages, weights)

    def identify(self, docs: DataFrame, penalty: float = 6.0) -> DataFrame:
        """Return ``doc_id, lang_pred, score, languages`` for each row, based only on its ``text``.

        ``languages`` lists the selected languages by descending ``share``, with ties broken by
        name; ``lang_pred`` is the first. ``score`` is its share in the unrestricted mixture of all
        languages. Each additional language must improve the log-likelihood by more than
        ``penalty`` plus half the log of the segment count.

        A text that is null or has no letters gets ``und``, a score of 0 and no languages, as does
        every text if the model is empty. Long texts are not truncated, duplicate rows are
        preserved, no other columns are read, and empty input gives empty output.
        """
        predict = partial(
            _predict_languages,
            languages=self.languages,
            log_ratios=self.log_ratios,
            penalty=penalty,
        )
        slice_bytes = 1 + SLICE_BYTES // (
            1 + len(self.languages) // LANGUAGES_PER_BLOCK
        )
        prediction = text_udf(predict, _RESULT_SCHEMA, slice_bytes)("text").alias(
            "found"
        )
        return docs.select("doc_id", prediction).select("doc_id", "found.*")


@dataclass(frozen=True)
class Segments:
    """``log_likelihoods`` by language and segment, with the segment ``counts`` per document."""

    log_likelihoods: np.ndarray
    counts: np.ndarray

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Select each document's languages by greedy forward selection.

        Returns two arrays of mixture weights by language and document: one over the selected
        languages and one over all languages.
        """
        monolingual_ll = self._by_document(self.log_likelihoods)
        doc_indices = np.arange(len(self.counts))
        shares = np.zeros_like(monolingual_ll)
        shares[monolingual_ll.argmax(axis=0), doc_indices] = 1
        best_ll = monolingual_ll.max(axis=0)
        min_gain = penalty + 0.5 * np.log(self.counts)

        unrestricted, upper_bound = self.estimate(np.ones(monolingual_ll.shape, bool))
        for candidate in np.argsort(-unrestricted, axis=0, kind="stable"):
            can_improve = (upper_bound > best_ll + min_gain) & (
                shares[candidate, doc_indices] == 0
            )
            if not can_improve.any():
                continue
            allowed = shares > 0
            allowed[candidate, doc_indices] = True
            trial_shares, trial_ll = self._of(can_improve).estimate(
                allowed[:, can_improve]
            )
            accepted = trial_ll > (best_ll + min_gain)[can_improve]
            improved = doc_indices[can_improve][accepted]
            shares[:, improved], best_ll[improved] = (
                trial_shares[:, accepted],
                trial_ll[accepted],
            )
        return shares, unrestricted

    def estimate(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over ``allowed`` languages; return per-document weights and log-likelihoods."""
        likelihoods = np.exp(self.log_likelihoods)
        shares = allowed / allowed.sum(axis=0)
        for _ in range(EM_ITERATIONS):
            joint = likelihoods * np.repeat(shares, self.counts, axis=1)
            shares = self._by_document(joint / joint.sum(axis=0)) / self.counts
        marginal = (likelihoods * np.repeat(shares, self.counts, axis=1)).sum(axis=0)
        return shares, self._by_document(np.log(marginal))

    def _by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def _of(self, doc_mask: np.ndarray) -> "Segments":
        segment_mask = np.repeat(doc_mask, self.counts)
        return Segments(self.log_likelihoods[:, segment_mask], self.counts[doc_mask])


def _predict_languages(
    texts: pa.Array, languages: list[str], log_ratios: np.ndarray, penalty: float
) -> pa.Array:
    labels = pa.array([*languages, UNDETERMINED_LANG])
    shares, unrestricted_shares = np.zeros((2, len(texts), len(labels)))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if languages and has_letters.any():
        selected, unrestricted = _score_segments(
            texts.filter(has_letters), log_ratios
        ).select(penalty)
        shares[has_letters, :-1], unrestricted_shares[has_letters, :-1] = (
            selected.T,
            unrestricted.T,
        )

    order = np.argsort(-shares, axis=1, kind="stable")
    ranked = np.take_along_axis(shares, order, axis=1)
    present = ranked > 0
    best = np.where(present[:, 0], order[:, 0], len(languages))
    mixture = to_struct_array(lang=labels.take(order[present]), share=ranked[present])
    return to_struct_array(
        lang_pred=labels.take(best),
        score=unrestricted_shares[np.arange(len(texts)), best],
        languages=to_list_array(mixture, present.sum(axis=1)),
    )


def _score_segments(texts: pa.Array, log_ratios: np.ndarray) -> Segments:
    padded, counts = _pad_to_segments(texts)
    scores = np.zeros((len(log_ratios), counts.sum()))
    for buckets in _ngram_buckets(padded):
        for score, lang_log_ratios in zip(scores, log_ratios):
            score += np.einsum(
                "ij->i", lang_log_ratios.take(buckets).reshape(-1, SEGMENT_BYTES)
            )
    # Each byte appears in sum(NGRAM_LENGTHS) n-grams, so normalize to count its evidence once.
    return Segments(scores / sum(NGRAM_LENGTHS), counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    padding_buckets = [buckets[0] for buckets in _ngram_buckets(b" ")]
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for buckets in _ngram_buckets(_pad_to_segments(texts)[0]):
                    counts += np.bincount(buckets, minlength=len(counts))
            counts[padding_buckets] = 0
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(seen)), "bucket": seen, "n": counts[seen]}
            )


def _pad_to_segments(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, space-padded to whole segments, and their segment counts.

    Texts are lowercased and ASCII non-letters become spaces. Leading spaces prevent n-grams from
    spanning two texts.
    """
    lowered = [
        b"   " + text for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    counts = [len(text) // SEGMENT_BYTES + 1 for text in lowered]
    padded = b"".join(text.ljust(n * SEGMENT_BYTES) for text, n in zip(lowered, counts))
    return padded.translate(_LETTERS_ONLY_TABLE), np.array(counts)


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of the n-grams at every byte offset."""
    byte_windows = np.ndarray(len(text), "<u4", text + b"   ", strides=1).copy()
    for length in NGRAM_LENGTHS:
        ngrams = byte_windows & np.uint32(256**length - 1)
        yield (ngrams * np.uint32(HASH_MULTIPLIER) >> (32 - BUCKET_BITS)).astype(
            np.intp
        )
