"""A learned quality classifier: gradient-boosted trees over document-level text features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.arrays import from_matrix, to_matrix
from tastegrid.llm.boosted_trees import BoostingParams, Forest
from tastegrid.llm.tables import MAX_EXAMPLES, sample_labelled_docs
from tastegrid.llm.texts import Words, parent_indices, text_udf, to_utf8_buffers

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`|~",
    "brackets": b"()[]{}",
    "non_ascii": bytes(range(128, 256)),
}
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 15
NGRAM_LENGTHS = (1, 2, 5)
# Odd 64-bit multiplier used to combine word ids into an n-gram hash.
NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class QualityClassifier:
    """A boosted-tree classifier over the features from ``extract_text_features``."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        params: BoostingParams = BoostingParams(),
    ) -> "QualityClassifier":
        """Train on at most ``max_examples`` documents that have a 0/1 ``label`` in ``labels``.

        Only feature vectors are collected to the driver, deduplicated by id. With no training
        examples, every score is 0.5.
        """
        features_udf = text_udf(
            lambda texts: from_matrix(_build_feature_matrix(texts)), "array<double>"
        )
        sample = sample_labelled_docs(docs, labels, max_examples).withColumn(
            "row", features_udf("text")
        )
        examples = sample.groupBy("doc_id", "label").agg(F.min("row").alias("row"))
        examples = examples.toArrow().sort_by("doc_id")
        features = to_matrix(
            examples["row"], len(extract_text_features(pa.array([""])))
        )
        return cls(Forest.fit(features, examples["label"].to_numpy(), params))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` per row: the probability of label 1, based only on ``text``.

        Null text is scored as an empty string, whose features are all 0.
        """
        forest = self.forest
        score_udf = text_udf(
            lambda texts: pa.array(forest.probabilities(_build_feature_matrix(texts))),
            "double",
        )
        return docs.select("doc_id", score_udf("text").alias("score"))


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return byte- and word-level features keyed by name, with one value per text."""
    return _extract_byte_features(texts) | _extract_word_features(Words.of(texts))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes)
    bin_indices += data
    counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    return {
        **{
            name: counts[:, list(byte_values)].sum(axis=1) / np.maximum(sizes, 1)
            for name, byte_values in BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(axis=1),
    }


def _extract_word_features(words: Words) -> dict[str, np.ndarray]:
    text_indices = parent_indices(words.counts)

    def mean_per_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values, len(words.counts)) / np.maximum(
            words.counts, 1
        )

    lengths = pc.binary_length(words.values).to_numpy()
    features = {
        "words": words.counts.astype(np.float64),
        "word_length": mean_per_word(text_indices, lengths),
        "short_words": mean_per_word(text_indices, lengths <= SHORT_WORD_BYTES),
        "long_words": mean_per_word(text_indices, lengths >= LONG_WORD_BYTES),
    }
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    for n in NGRAM_LENGTHS:
        ngram_text_indices, counts = _count_ngrams(word_ids, text_indices, n)
        equal_pairs = mean_per_word(ngram_text_indices, counts * (counts - 1))
        features[f"repeated_{n}_words"] = mean_per_word(ngram_text_indices, counts - 1)
        features[f"coincidence_{n}_words"] = equal_pairs / np.maximum(words.counts, 1)
    return features


def _count_ngrams(
    word_ids: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, word n-gram) pair."""
    n_ngrams = max(0, len(word_ids) - n + 1)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(n):
        hashes = (hashes + word_ids[offset : offset + n_ngrams]) * np.uint64(
            NGRAM_HASH_MULTIPLIER
        )
    # Each key packs the text index, followed by as many high bits of the n-gram hash as fit.
    ngram_text_indices = text_indices[:n_ngrams]
    text_bits = int(text_indices.max(initial=1)).bit_length()
    keys = (
        ngram_text_indices.astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    keys, counts = np.unique(
        keys[ngram_text_indices == text_indices[n - 1 :]], return_counts=True
    )
    return (keys >> (64 - text_bits)).astype(np.intp), counts
