"""Unigram language model with add-one smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded list of the most
frequent words, which would be hot join keys, is sent to every task. Only the rest are joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tastegrid.kernels.arrays import to_list_array
from tastegrid.llm.texts import (
    Words,
    index_in,
    to_struct_array,
    iter_text_slices,
    text_udf,
    segment_sums,
)
from tastegrid.storage.scratch import materialize

# End-of-text token. It cannot collide with a word, because words are never empty.
END_TOKEN = ""
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 40
# Use large slices, because the known vocabulary is rehashed for each slice.
LOOKUP_BYTES = 4 << 20
# Absolute discount: the count each word reserves for unseen words when used with a subword model.
DISCOUNT = 0.75

_PARTIAL_SCORES_SCHEMA = """n_tokens bigint, n_known bigint, log_counts double, n_subwords bigint,
    log_alone double, log_so_far double, others array<struct<word: string, log_worth: float>>"""


class SubwordScores(NamedTuple):
    """Subword model scores for a batch of texts, as natural logs.

    Per text, ``log_alone`` is the probability under the subword model alone and ``log_as_new`` is
    the probability if every word were unseen. Per word, ``log_worth`` is the probability added by
    each unit of its discounted count, relative to its probability as an unseen word.
    """

    n_subwords: np.ndarray
    log_alone: np.ndarray
    log_as_new: np.ndarray
    log_worth: np.ndarray


@dataclass(frozen=True)
class UnigramModel:
    """Word ``counts`` (``word, n``), corpus totals, and the collected ``frequent`` word counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int
    frequent: pa.Table

    @classmethod
    def fit(
        cls, docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> "UnigramModel":
        """Count the tokens in each ``text``: its ASCII-lowercased words plus one end token.

        ``max_broadcast_words`` caps the list of frequent words and does not affect scores.
        """
        counts = docs.select("text").mapInArrow(_count_tokens, "word string, n bigint")
        counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
        histogram = counts.groupBy(floor(4 * log2("n")).alias("band")).agg(
            F.min("n").alias("least"),
            count("*").alias("words"),
            F.sum("n").alias("tokens"),
            F.sum(when(col("word") == END_TOKEN, col("n")).otherwise(0)).alias("texts"),
        )
        n_tokens = 0
        n_distinct = 0
        n_texts = 0
        threshold = inf
        for bucket in sorted(histogram.collect(), reverse=True):
            n_tokens += bucket.tokens
            n_distinct += bucket.words
            n_texts += bucket.texts
            if n_distinct <= max_broadcast_words:
                threshold = bucket.least
        is_short = octet_length("word") <= MAX_BROADCAST_WORD_BYTES
        frequent = counts.filter(is_short & (col("n") >= threshold)).toArrow()
        return cls(counts, n_tokens, n_distinct, n_texts, frequent)

    def score(
        self, docs: DataFrame, spell: Callable[[Words], SubwordScores] | None = None
    ) -> DataFrame:
        """Score each document, replacing ``text`` with ``n_tokens, n_known, base_score``.

        ``base_score`` sums ``log10((count + 1) / (tokens + distinct tokens + 1))`` over the
        text's tokens, and ``n_known`` counts those in the vocabulary. A null or empty text has
        only the end token.

        Given a subword scorer ``spell``, the same lookups also add ``n_subwords`` and two log10
        probabilities: ``subword_score`` from the subword model alone, and ``score`` from that
        model combined with the word counts.
        """
        subword_columns = {
            "score": (col("log_so_far") + coalesce("more_gains", lit(0.0))) / log(10),
            "n_subwords": col("n_subwords"),
            "subword_score": col("log_alone") / log(10),
        }
        subword_columns, frequent_counts = (
            subword_columns if spell else {}
        ), self.frequent["n"].to_numpy()
        score_frequent = partial(
            _score_frequent_words,
            words=self.frequent["word"].combine_chunks(),
            log_counts=np.log10(frequent_counts + 1.0),
            log_discounted=np.log(frequent_counts - DISCOUNT).astype(np.float32),
            n_texts=self.n_texts,
            spell=spell or _empty_subword_scores,
        )
        passthrough_columns = docs.drop(
            "text", "n_tokens", "n_known", "base_score", *subword_columns
        ).columns
        scored = docs.select(
            struct(*(f"`{name}`" for name in passthrough_columns)).alias("doc"),
            text_udf(score_frequent, _PARTIAL_SCORES_SCHEMA, LOOKUP_BYTES)(
                "text"
            ).alias("part"),
        )
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scored"
        )

        rare_words = scored.select("row", inline("part.others"))
        log_odds = F.log(col("n") - DISCOUNT) + col("log_worth")
        rare_word_scores = (
            rare_words.join(self.counts, "word")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(F.log10(col("n") + 1)).alias("more_logs"),
                F.sum(
                    greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
                ).alias("more_gains"),
            )
        )
        log_total = log10(self.n_tokens + self.n_distinct + 1)
        log_counts = col("log_counts") + coalesce("more_logs", lit(0.0))
        partial_scores = scored.select("row", "doc", "part.*").drop("others")
        return partial_scores.join(rare_word_scores, "row", "left").select(
            "doc.*",
            "n_tokens",
            (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            *(column.alias(name) for name, column in subword_columns.items()),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocabulary = pa.array([END_TOKEN])
        counts = np.array([batch.num_rows])
        for texts in iter_text_slices(batch["text"], LOOKUP_BYTES):
            encoded = pa.concat_arrays(
                [vocabulary, Words.of(texts).values]
            ).dictionary_encode()
            previous_counts = counts
            counts = np.bincount(encoded.indices.to_numpy())
            counts[: len(vocabulary)] += previous_counts - 1
            vocabulary = encoded.dictionary
        yield pa.record_batch({"word": vocabulary, "n": counts})


def _score_frequent_words(
    texts: pa.Array,
    words: pa.Array,
    log_counts: np.ndarray,
    log_discounted: np.ndarray,
    n_texts: int,
    spell: Callable[[Words], SubwordScores],
) -> pa.Array:
    tokens = Words.of(texts)
    positions = index_in(tokens.values, words)
    subword_scores = spell(tokens)
    is_rare = positions < 0
    n_rare = segment_sums(is_rare, tokens.counts).astype(np.int64)
    n_frequent = tokens.counts - n_rare
    positions = positions[~is_rare]
    log_odds = log_discounted[positions] + subword_scores.log_worth[~is_rare]
    log_gains = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
    rare_words = to_struct_array(
        word=tokens.values.filter(is_rare), log_worth=subword_scores.log_worth[is_rare]
    )
    return to_struct_array(
        n_tokens=tokens.counts + 1,
        n_known=n_frequent + (n_texts > 0),
        log_counts=segment_sums(log_counts[positions], n_frequent) + log10(n_texts + 1),
        n_subwords=subword_scores.n_subwords,
        log_alone=subword_scores.log_alone,
        log_so_far=subword_scores.log_as_new + segment_sums(log_gains, n_frequent),
        others=to_list_array(rare_words, n_rare),
    )


def _empty_subword_scores(words: Words) -> SubwordScores:
    zeros = np.zeros(len(words.counts))
    return SubwordScores(
        words.counts, zeros, zeros, np.zeros(len(words.values), np.float32)
    )
