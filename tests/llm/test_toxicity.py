"""Tests for toxicity scoring: maximal segments, passages and held-out accuracy."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from math import exp, log

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastegrid.llm import queries, tables
from tastegrid.llm.toxicity import find_maximal_segments

# Insults made up for the tests.
INSULTS = ["grubnik", "grubnak", "grubnuk", "Zwölp", "vexq"]


def reference_max_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    score, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if score <= 0:
        return []
    return [
        *reference_max_segments(scores, start, a),
        (a, b - 1, score),
        *reference_max_segments(scores, b, end),
    ]


def tokenize_text(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def build_reference_lexicon(examples: list[tuple[str, int]]) -> tuple[dict, float]:
    """Return the log-odds of each significant ``token, is_stem`` and the score for other words."""
    contexts = set()
    for text, label in examples:
        padded = [None, None, *tokenize_text(text), None, None]
        first_positions = {padded.index(word) for word in padded if word}
        contexts |= {
            (padded[pos], label, *padded[pos - 2 : pos + 3]) for pos in first_positions
        }
    counts = Counter(ctx[:2] for ctx in contexts)
    totals = Counter(ctx[1] for ctx in contexts)
    vocabulary = {word for word, _ in counts}
    words_by_entry = defaultdict(set)
    for word in vocabulary:
        for entry in [(word, False), *((word[:n], True) for n in range(3, 8))]:
            words_by_entry[entry].add(word)

    priors = [totals[label] / totals.total() for label in (0, 1)]
    lexicon = {}
    for (token, is_stem), words in words_by_entry.items():
        observed = [sum(counts[word, label] for word in words) for label in (0, 1)]
        log_odds = log((observed[1] / priors[1] + 2) / (observed[0] / priors[0] + 2))
        log_likelihood_ratio = sum(
            n * log(n / sum(observed) / prior)
            for n, prior in zip(observed, priors)
            if n
        )
        has_enough_variants = (
            not is_stem or sum(counts[word, 1] > 0 for word in words) >= 3
        )
        if (
            has_enough_variants
            and log_odds >= 1.5
            and log_likelihood_ratio > log(len(vocabulary))
        ):
            lexicon[token, is_stem] = log_odds
    covered_words = set().union(*(words_by_entry[entry] for entry in lexicon))
    n_clean, n_toxic = (
        sum(counts[word, label] for word in covered_words) for label in (0, 1)
    )
    return lexicon, log(
        (1 - n_toxic / (totals[1] + 1)) / (1 - n_clean / (totals[0] + 1))
    )


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [pos for pos, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(positions, [scores[pos] for pos in positions], -2)
    assert actual == reference_max_segments(scores, 0, len(scores))


def test_f1_score_on_held_out_documents(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(tables.read(spark, data_dir, "labels"), "doc_id")
    assert (
        labeled_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.8
    )
