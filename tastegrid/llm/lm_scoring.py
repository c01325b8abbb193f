"""Score texts with a causal self-attention language model trained on the corpus.

Training runs for one epoch using iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010).
In each stage, all tasks start from the same parameters and train on their own partition, and Spark
averages the results. A short warm-up stage gives the long second stage a common starting point.
The model size is fixed, and texts are never shuffled.

A small model cannot memorize words, so its output has two levels. The attention model predicts a
word's first subword. The suffix either comes from a known word with that prefix, weighted by its
discounted count, or is generated by the attention model (Goldwater, Griffiths and Johnson,
NIPS 2005).
"""

from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tastegrid import defaults
from tastegrid.functions.draws import random_uniform
from tastegrid.kernels.arrays import from_matrix, to_matrix
from tastegrid.llm.attention import (
    PRIOR_COUNT,
    WINDOWS_PER_BATCH,
    AttentionModel,
    ModelConfig,
)
from tastegrid.llm.output_classes import learn_classes
from tastegrid.llm.subwords import WordEncoder
from tastegrid.llm.texts import Words, lengths_to_offsets, parent_indices, segment_sums
from tastegrid.llm.unigram import DISCOUNT, SubwordScores, UnigramModel

LEARNING_RATE = 0.15
# Fractions of the training data after which parameters are averaged, besides the final average.
MERGE_POINTS = (1 / 32,)


@dataclass(frozen=True)
class SubwordScorer:
    """Executor-side scorer that applies ``model`` to the token ids produced by ``encoder``.

    For each token id, ``log_new`` is the log weight of unseen words starting with that token, and
    ``log_all`` is the log weight of all words starting with it.
    """

    encoder: WordEncoder
    model: AttentionModel
    log_new: np.ndarray
    log_all: np.ndarray

    def __call__(self, words: Words) -> SubwordScores:
        chunk_scores = (
            self._spell(*chunk) for chunk in self.encoder.encode_words(words)
        )
        return SubwordScores(*map(np.concatenate, zip(*chunk_scores)))

    def _spell(
        self, ids: np.ndarray, ids_per_word: np.ndarray, n_words: np.ndarray
    ) -> SubwordScores:
        word_offsets = lengths_to_offsets(ids_per_word)
        n_ids = np.diff(word_offsets[lengths_to_offsets(n_words)])
        first_ids = ids[word_offsets[:-1]]
        scores, boundary_scores = self.model.token_scores(
            self.model.windows(ids, n_ids), self.encoder.opens
        )
        prefix_sums = np.concatenate([[0], np.cumsum(scores)])
        text_offsets = lengths_to_offsets(n_ids + 1)
        subword_scores = np.diff(prefix_sums[text_offsets])

        # Attribute the word-boundary probability to the current word's suffix, not the next word.
        starts = word_offsets[:-1] + parent_indices(n_words)
        ends = starts + ids_per_word
        suffix_scores = (
            prefix_sums[ends] - prefix_sums[starts + 1] + boundary_scores[ends]
        )
        oov_scores = (
            subword_scores
            - boundary_scores[text_offsets[:-1]]
            + segment_sums((self.log_new - self.log_all)[first_ids], n_words)
        )
        return SubwordScores(
            n_ids + 1,
            subword_scores,
            oov_scores,
            -(self.log_new[first_ids] + suffix_scores).astype(np.float32),
        )


@dataclass(frozen=True)
class AttentionScorer:
    """Combines a subword attention model (``speller``) with a word unigram model (``words``)."""

    speller: SubwordScorer
    words: UnigramModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        words: UnigramModel,
        encoder: WordEncoder,
        config: ModelConfig = ModelConfig(),
        merge_points: Sequence[float] = MERGE_POINTS,
        seed: int = defaults.SEED,
    ) -> "AttentionScorer":
        """Train on every ``text`` in ``docs``, using its word counts in ``words`` as frequencies.

        The output classes are also learned from all texts. With empty input, all token ids are
        equally likely. As with any parallel gradient descent, the parameters depend slightly on
        how the rows are partitioned.
        """
        counts, n_words, n_distinct = _count_subwords(words.counts, encoder)
        rand_col = random_uniform(seed, "doc_id")
        stage_bounds = pairwise([0.0, *merge_points, 1.0])
        stages = [
            docs.filter((rand_col >= start) & (rand_col < end))
            for start, end in stage_bounds
        ]
        classes = learn_classes(docs, encoder, counts + PRIOR_COUNT, config.n_classes)
        model = AttentionModel.untrained(counts, classes, config, seed)
        for stage in stages:
            model = _train_stage(model, stage, encoder, seed)
        subword_scorer = SubwordScorer(
            encoder, model, np.log1p(DISCOUNT * n_distinct), np.log1p(n_words)
        )
        return cls(subword_scorer, words)

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Drop ``text`` and add ``score``, the log10 probability of the full text.

        ``subword_score`` is the attention model's own score over ``n_subwords`` tokens. The
        columns of ``UnigramModel.score`` are also added, overwriting any with the same name. All
        scores include the end-of-text token, which is the only token of a null or empty text.
        Duplicate rows get identical scores, and long texts are not truncated.
        """
        return self.words.score(docs, self.speller)


def _train_stage(
    model: AttentionModel, docs: DataFrame, encoder: WordEncoder, seed: int
) -> AttentionModel:
    """Train one stage and average each parameter row across tasks, weighted by update count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = deepcopy(model)
        rng = np.random.default_rng(seed)
        steps = np.zeros(len(local_model.table), np.int64)
        for batch in batches:
            for ids, counts in encoder.encode(batch["text"]):
                inputs, targets, _ = local_model.windows(ids, counts)
                order = rng.permutation(len(inputs))
                for start in range(0, len(order), WINDOWS_PER_BATCH):
                    minibatch = order[start : start + WINDOWS_PER_BATCH]
                    steps[
                        local_model.learn(
                            inputs[minibatch], targets[minibatch], LEARNING_RATE
                        )
                    ] += 1
        rows = np.flatnonzero(steps)
        state = from_matrix(
            np.column_stack([local_model.table[rows], local_model.squares[rows]])
        )
        yield pa.record_batch({"row": rows, "steps": steps[rows], "state": state})

    updates = docs.select("text").mapInArrow(
        train_partition, "row bigint, steps bigint, state array<float>"
    )
    columns = range(model.shape.width + 1)
    means = (F.sum(col("state")[i] * col("steps")) / F.sum("steps") for i in columns)
    averaged = updates.groupBy("row").agg(array(*means).alias("state")).toArrow()

    merged = deepcopy(model)
    rows = averaged["row"].to_numpy()
    state = to_matrix(averaged["state"], len(columns))
    merged.table[rows], merged.squares[rows] = state[:, :-1], state[:, -1]
    return merged


def _count_subwords(word_counts: DataFrame, encoder: WordEncoder) -> list[np.ndarray]:
    """Count each token id's occurrences, and the total and distinct words that start with it."""
    n_ids = len(encoder.opens)
    names = ("n", "n_words", "n_distinct")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_words, n_distinct = sums = np.zeros((len(names), n_ids), np.int64)
        for batch in batches:
            remaining = batch["n"].to_numpy()
            for ids, lengths in encoder.encode(batch["word"]):
                weights, remaining = np.split(remaining, [len(lengths)])
                first_ids = ids[lengths_to_offsets(lengths)[:-1][lengths > 0]]
                np.add.at(counts, ids, np.repeat(weights, lengths))
                np.add.at(n_words, first_ids, weights[lengths > 0])
                np.add.at(n_distinct, first_ids, 1)
                counts[-1] += weights[lengths == 0].sum()
        seen = np.flatnonzero(counts)
        yield pa.record_batch([seen, *sums[:, seen]], ["id", *names])

    schema = ", ".join(f"{name} bigint" for name in ("id", *names))
    by_id = word_counts.mapInArrow(count_partition, schema).groupBy("id")
    totals = by_id.agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    return [
        np.bincount(totals["id"].to_numpy(), totals[name].to_numpy(), n_ids)
        for name in names
    ]
