"""Tests for language mixtures: held-out accuracy, estimated proportions and edge cases."""

import random
from zlib import crc32

import numpy as np
import pytest

from tastegrid.llm import queries, tables
from tastegrid.llm.language import EM_ITERATIONS, Segments


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.language_mixtures(spark, data_dir).filter("held_out")
    labeled_df = predictions_df.join(
        tables.read(spark, data_dir, "documents"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_vectorized_language_selection_matches_reference_loop():
    def fit_mixture(
        log_probs: np.ndarray, languages: list[int]
    ) -> tuple[np.ndarray, float]:
        weights = np.isin(range(4), languages) / len(languages)
        for _ in range(EM_ITERATIONS):
            weights = np.mean(
                [weights * probs / (weights @ probs) for probs in np.exp(log_probs.T)],
                axis=0,
            )
        return weights, np.log(weights @ np.exp(log_probs)).sum()

    rng = np.random.default_rng(3)
    docs = [rng.normal(0, 3, (4, n)) for n in rng.integers(1, 40, 60)]
    counts = np.array([log_probs.shape[1] for log_probs in docs])
    selected, unrestricted = Segments(np.hstack(docs), counts).select(penalty=6.0)
    for log_probs, weights, unrestricted_weights in zip(
        docs, selected.T, unrestricted.T
    ):
        chosen, penalty = [log_probs.sum(axis=1).argmax()], 6.0 + np.log(
            log_probs.shape[1]
        ) / 2
        assert unrestricted_weights == pytest.approx(
            fit_mixture(log_probs, [0, 1, 2, 3])[0]
        )
        for candidate in (
            lang for lang in np.argsort(-unrestricted_weights) if lang != chosen[0]
        ):
            if (
                fit_mixture(log_probs, [*chosen, candidate])[1]
                > fit_mixture(log_probs, chosen)[1] + penalty
            ):
                chosen.append(candidate)
        assert weights == pytest.approx(fit_mixture(log_probs, chosen)[0])
    assert len(set((selected > 0).sum(axis=0))) > 2
