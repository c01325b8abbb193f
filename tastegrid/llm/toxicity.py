"""Toxic passage detection using maximal-scoring segments.

1. Each word is scored by its log-odds of coming from toxic rather than clean text, under a
   Dirichlet prior (Monroe, Colaresi and Quinn, 2008). A word that is not informative on its own
   backs off to its longest informative stem, and then to a slightly negative background score.
2. One linear scan finds all maximal segments of those scores (Ruzzo and Tompa, ISMB 1999).
3. In clean text, such segments occur at a fixed rate per word and their scores decay
   exponentially, so the maximum follows a Gumbel distribution (Karlin and Altschul, PNAS 1990).
   This null distribution gives each segment a p-value adjusted for text length.
4. The negative log E-values of the significant segments are summed and calibrated to a probability.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from tastegrid.kernels.arrays import to_list_array
from tastegrid.llm.boosted_trees import sigmoid
from tastegrid.llm.tables import (
    MAX_EXAMPLES,
    materialize_for_join,
    sample_labelled_docs,
)
from tastegrid.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    parent_indices,
    index_in,
    to_struct_array,
    iter_text_slices,
    text_udf,
)
from tastegrid.llm.unigram import MAX_BROADCAST_WORD_BYTES
from tastegrid.storage.scratch import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
MIN_WORDS_PER_STEM = 3
# Pseudocount for each word, split between the classes in proportion to their sizes.
PRIOR_COUNT = 2.0
MIN_LOG_ODDS = 1.5
MAX_BROADCAST_ENTRIES = 100_000
SIGNIFICANCE_LEVEL = 0.01
# Evidence above this cap adds no confidence and would let one mislabelled text skew the fit.
MAX_EVIDENCE = 30.0
# Size of the context window, in words on each side.
CONTEXT_WORDS = 2
# Prior log-odds that a document is toxic, before any labels are seen.
PRIOR_MARGIN = -3.0

_KEY_COLUMNS = ["token", "is_stem"]
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LEXICON_SCHEMA = pa.schema(
    {"token": pa.string(), "is_stem": pa.bool_(), "log_odds": pa.float64()}
)
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCAN_SCHEMA = (
    "n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Informative words and stems, stored as ``token, is_stem, log_odds``.

    ``carried`` holds the most frequent entries and is broadcast to every task. Any overflow stays
    in the ``rest`` DataFrame and is joined to the texts that use it. Words with no matching entry
    get the ``background`` score.
    """

    carried: pa.Table
    rest: DataFrame | None
    background: float

    @classmethod
    def fit(
        cls, examples: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ) -> "Lexicon":
        """Fit to ``text, label`` rows, counting a word at most once per text and once per context.

        This counts near-duplicates and boilerplate only once, while the rest of those texts still
        contributes. An entry's likelihood ratio must exceed the vocabulary size, which rarely
        happens by chance. ``max_broadcast_entries`` does not affect the scores.
        """
        occurrences_df = examples.select("text", "label").mapInArrow(
            _hash_first_contexts, "token string, label bigint, context bigint"
        )
        counts_df = occurrences_df.distinct().selectExpr(
            "token", "label AS toxic", "1 - label AS clean"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        words_df = materialize(counts_df.groupBy("token").agg(*sum_exprs), "words")
        n_toxic, n_clean, vocab_size = words_df.agg(*sum_exprs, F.count("*")).first()
        if not n_toxic or not n_clean:
            return cls(_LEXICON_SCHEMA.empty_table(), None, -1.0)

        prefixes = array_distinct(
            array(*(substring("token", 1, n) for n in STEM_LENGTHS))
        )
        stems_df = (
            words_df.withColumn("token", explode(prefixes))
            .groupBy("token")
            .agg(
                *sum_exprs,
                (count_if(col("toxic") > 0) >= MIN_WORDS_PER_STEM).alias("is_stem"),
            )
        )
        entries_df = words_df.withColumn("is_stem", lit(False)).union(
            stems_df.where("is_stem")
        )
        entries_df = entries_df.withColumns(
            _association_columns(n_toxic / (n_toxic + n_clean))
        )
        lexicon_df = entries_df.where(
            f"log_odds >= {MIN_LOG_ODDS} AND support > {log(vocab_size)}"
        )
        lexicon_df = materialize(lexicon_df, "lexicon")

        # Avoid double counting: a stem's counts already include every entry that starts with it.
        parent_stems_df = lexicon_df.where("is_stem").selectExpr("token AS stem")
        covered_df = lexicon_df.withColumn("stem", explode(prefixes)).join(
            parent_stems_df, "stem", "left_semi"
        )
        disjoint_df = lexicon_df.join(
            covered_df.where("stem != token OR NOT is_stem"), _KEY_COLUMNS, "left_anti"
        )
        toxic_hits, clean_hits = (
            total or 0 for total in disjoint_df.agg(*sum_exprs).first()
        )
        background = log(
            (1 - toxic_hits / (n_toxic + 1)) / (1 - clean_hits / (n_clean + 1))
        )

        short_tokens_df = lexicon_df.where(
            octet_length("token") <= MAX_BROADCAST_WORD_BYTES
        )
        broadcast_entries = short_tokens_df.orderBy(
            -expr("toxic + clean"), *_KEY_COLUMNS
        ).limit(max_broadcast_entries)
        overflow_df = materialize(
            lexicon_df.join(broadcast_entries, _KEY_COLUMNS, "left_anti"), "lexicon"
        )
        broadcast_entries = (
            broadcast_entries.select(*_LEXICON_SCHEMA.names)
            .toArrow()
            .cast(_LEXICON_SCHEMA)
        )
        return cls(
            broadcast_entries,
            None if overflow_df.isEmpty() else overflow_df,
            background,
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``text`` replaced by ``n_words`` and the maximal ``segments``."""
        passthrough_cols = docs.drop("text").columns
        broadcast_entries = self.carried
        background = self.background
        overflow_col = lit(None).cast(
            "array<struct<token: string, is_stem: boolean, log_odds: double>>"
        )
        if self.rest is not None:
            docs = docs.withColumn("digest", sha2("text", 256))
            token_col = explode(
                text_udf(_extract_tokens, "array<string>")("text")
            ).alias("token")
            matched_df = (
                docs.select("digest", token_col).distinct().join(self.rest, "token")
            )
            entries_col = collect_list(struct(*_LEXICON_SCHEMA.names)).alias("more")
            doc_entries_df = materialize(
                matched_df.groupBy("digest").agg(entries_col), "entries"
            )
            docs = docs.join(doc_entries_df, "digest", "left")
            overflow_col = col("more")

        def scan_batch(texts: pa.Array, overflow_entries: pa.Array) -> pa.Array:
            overflow_table = pa.Table.from_struct_array(
                overflow_entries.flatten()
            ).cast(_LEXICON_SCHEMA)
            entries = pa.concat_tables([broadcast_entries, overflow_table])
            lookups = [
                _build_lookup_table(entries, is_stem) for is_stem in (False, True)
            ]
            return pa.concat_arrays(
                [
                    _scan(text_slice, *lookups, background)
                    for text_slice in iter_text_slices(texts)
                ]
            )

        scanned_df = docs.select(
            *passthrough_cols,
            arrow_udf(scan_batch, _SCAN_SCHEMA)("text", overflow_col).alias("scan"),
        )
        return scanned_df.select(*passthrough_cols, "scan.*")


@dataclass(frozen=True)
class ExtremeValues:
    """Null model of clean text: ``rate`` segments per word, with exponential score ``decay``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> "ExtremeValues":
        """Fit to scanned clean texts, smoothed with one pseudo-segment.

        The pseudo-segment has decay 1, the theoretical value for true log-odds scores.
        """
        excess = aggregate(
            "segments.score", lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
        )
        totals = clean_df.agg(
            F.sum(size("segments")), F.sum("n_words"), F.sum(excess)
        ).first()
        n_segments, n_words, total_excess = (1 + (value or 0) for value in totals)
        return cls(n_segments / n_words, n_segments / total_excess)

    def surprise(self, score: Column) -> Column:
        """Return the negative log E-value of ``score``.

        The E-value is the expected number of segments scoring at least this high in a clean text
        of the same length.
        """
        return self.decay * (score - MIN_LOG_ODDS) - F.log(self.rate * col("n_words"))

    def p_value(self, score: Column) -> Column:
        """Return the probability that a clean text of the same length reaches this score."""
        return -expm1(-exp(-self.surprise(score)))

    def passages(self) -> Column:
        """Return the significant ``segments``, each with its ``p_value``."""
        with_p_values = transform(
            "segments", lambda s: s.withField("p_value", self.p_value(s.score))
        )
        return F.filter(
            with_p_values, lambda segment: segment.p_value <= SIGNIFICANCE_LEVEL
        )

    def evidence(self) -> Column:
        """Sum ``surprise`` over the passages, or use the top segment's value if there are none.

        The result is clipped to the range from 0 to ``MAX_EVIDENCE``.
        """
        total_surprise = aggregate(
            self.passages(),
            lit(0.0),
            lambda acc, passage: acc + self.surprise(passage.score),
        )
        max_surprise = self.surprise(array_max("segments.score"))
        return least(greatest(total_surprise, max_surprise), lit(MAX_EVIDENCE))


@dataclass(frozen=True)
class ToxicityModel:
    """A ``lexicon``, a null model (``chance``) and a linear map from evidence to log-odds."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Fit to at most ``max_examples`` documents that have a 0/1 ``label`` in ``labels``.

        Unless both classes are present, the lexicon is empty and every score is the estimated
        toxic base rate, which is about 5% when there are no labels.
        """
        examples = _deduplicate_examples(
            sample_labelled_docs(docs, labels, max_examples)
        )
        lexicon = Lexicon.fit(examples)
        scanned_df = materialize(lexicon.scan(examples), "scanned")
        null_model = ExtremeValues.fit(scanned_df.where("label = 0"))
        calibration_data = scanned_df.groupBy("doc_id", "label").agg(
            F.max(null_model.evidence()).alias("evidence")
        )
        calibration_data = calibration_data.toArrow().sort_by("doc_id")
        coefficients = _fit_platt_scaling(
            calibration_data["evidence"].to_numpy(),
            calibration_data["label"].to_numpy(),
        )
        return cls(lexicon, null_model, *coefficients)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, passages`` for every row, based only on its full ``text``.

        ``score`` is the probability of label 1. ``passages`` lists every significant segment as
        ``start, end, score, p_value``, with offsets in code points and an exclusive end. A null or
        empty text has no passages and gets the zero-evidence score. Very long texts and duplicate
        rows are scored like any other, no other columns are read, and empty input returns no rows.
        """
        margin = self.intercept + self.slope * self.chance.evidence()
        return self.lexicon.scan(docs.select("doc_id", "text")).select(
            "doc_id",
            (1 / (1 + exp(-margin))).alias("score"),
            self.chance.passages().alias("passages"),
        )


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], background: float
) -> list[tuple[int, int, float]]:
    """Return ``(first, last, score)`` for all maximal segments, in linear time.

    The input is a sparse sequence with positive ``scores`` at ascending ``positions`` and the
    negative ``background`` score everywhere else.
    """
    # Each entry holds a segment's first and last positions, the cumulative scores before and after
    # it, and the index of the nearest earlier segment that starts from a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        first, start_total = (
            position,
            total + (position - prev_position - 1) * background,
        )
        total = start_total + score
        prev_position = position
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= start_total:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= total:
                break
            first, _, start_total, _, next_lower_index = stack[lower_index]
            del stack[lower_index:]
            lower_index = next_lower_index
        stack.append((first, position, start_total, total, lower_index))
    return [
        (first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one id per text and label, so that duplicated texts cannot skew the calibration."""
    min_ids_df = examples.groupBy(sha2("text", 256), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        materialize_for_join(min_ids_df.select("doc_id"), "examples"),
        "doc_id",
        "left_semi",
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    words = Words.of(texts, NON_ALPHANUMERIC)
    return Words(pc.utf8_lower(words.values), words.counts)


def _hash_first_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the context window around the first occurrence of each distinct word in each text."""
    for batch in batches:
        for label in (0, 1):
            class_texts = batch["text"].filter(pc.equal(batch["label"], label))
            for words in map(_split_lowercase_words, iter_text_slices(class_texts)):
                dict_encoded = words.values.dictionary_encode()
                text_indices = parent_indices(words.counts)
                codes = dict_encoded.indices.to_numpy()
                _, first_indices = np.unique(
                    codes.astype(np.int64) << 32 | text_indices, return_index=True
                )
                # Zero-pad between texts so that context windows never cross a text boundary.
                positions = np.arange(len(codes)) + CONTEXT_WORDS * (text_indices + 1)
                padded_hashes = np.zeros(
                    len(codes) + CONTEXT_WORDS * (len(words.counts) + 1), np.uint64
                )
                padded_hashes[positions] = hash_array(
                    np.asarray(dict_encoded.dictionary), categorize=False
                )[codes]
                context_hashes = np.zeros(len(first_indices), np.uint64)
                for offset in range(-CONTEXT_WORDS, CONTEXT_WORDS + 1):
                    context_hashes = hash_array(
                        context_hashes
                        ^ padded_hashes[positions[first_indices] + offset]
                    )
                columns = (
                    words.values.take(first_indices),
                    np.full(len(first_indices), label),
                    context_hashes.view(int),
                )
                yield pa.record_batch(list(columns), ["token", "label", "context"])


def _extract_tokens(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems of each text."""
    words = _split_lowercase_words(texts)
    prefix_lengths = (*STEM_LENGTHS, None)
    distinct_words = (
        text_words.values.unique().to_pylist()
        for text_words in to_list_array(words.values, words.counts)
    )
    tokens = [
        {word[:length] for word in text_words for length in prefix_lengths}
        for text_words in distinct_words
    ]
    return pa.array(tokens, pa.list_(pa.string()))


def _build_lookup_table(
    entries: pa.Table, is_stem: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the words or stems and their log-odds, with a trailing 0 for lookup misses."""
    entries = entries.filter(pc.equal(entries["is_stem"], is_stem))
    return entries["token"].combine_chunks(), np.append(
        entries["log_odds"].to_numpy(), 0.0
    )


def _association_columns(toxic_share: float) -> dict[str, Column]:
    """Build ``log_odds`` and ``support``, the log-likelihood ratio against label independence."""
    total_count = col("toxic") + col("clean")
    rates = []
    llr_terms = []
    for count, share in ((col("toxic"), toxic_share), (col("clean"), 1 - toxic_share)):
        rates.append(count / share + PRIOR_COUNT)
        llr_terms.append(
            when(count > 0, count * F.log(count / (total_count * share))).otherwise(0.0)
        )
    return {
        "log_odds": F.log(rates[0] / rates[1]),
        "support": llr_terms[0] + llr_terms[1],
    }


def _scan(
    texts: pa.Array,
    word_lookup: tuple[pa.Array, np.ndarray],
    stem_lookup: tuple[pa.Array, np.ndarray],
    background: float,
) -> pa.Array:
    words = _split_lowercase_words(texts)
    dict_encoded = words.values.dictionary_encode()
    stems = (
        (pc.utf8_slice_codeunits(dict_encoded.dictionary, 0, n), stem_lookup)
        for n in STEM_LENGTHS
    )
    scores = np.zeros(len(dict_encoded.dictionary))
    for tokens, (lexicon_tokens, log_odds) in [
        *stems,
        (dict_encoded.dictionary, word_lookup),
    ]:
        match_scores = log_odds[index_in(tokens, lexicon_tokens)]
        scores = np.where(match_scores > 0, match_scores, scores)
    scores = scores[dict_encoded.indices.to_numpy()]
    word_offsets = lengths_to_offsets(words.counts)
    hit_indices = np.flatnonzero(scores)
    hit_offsets = np.searchsorted(hit_indices, word_offsets)

    segments = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(hit_offsets)):
        row_hits = hit_indices[hit_offsets[row] : hit_offsets[row + 1]]
        word_segments = find_maximal_segments(
            (row_hits - word_offsets[row]).tolist(),
            scores[row_hits].tolist(),
            background,
        )
        spans = [word.span() for word in _WORD_PATTERN.finditer(texts[row].as_py())]
        segments[row] = [
            (spans[first][0], spans[last][1], score)
            for first, last, score in word_segments
        ]
    return to_struct_array(
        n_words=words.counts, segments=pa.array(segments, pa.list_(_SEGMENT_TYPE))
    )


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit the intercept and slope by damped Newton steps, weakly regularized towards the prior."""
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior = np.array([PRIOR_MARGIN, 0.5])
    ridge = np.diag([0.1, 1.0])
    coefficients = prior.copy()
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + ridge @ (coefficients - prior)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + ridge, gradient
        )
        coefficients -= step / (1 + np.abs(step).max())
    return coefficients.tolist()
