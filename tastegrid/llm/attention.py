"""NumPy implementation of a small causal self-attention language model, run within a single task.

The model has one attention head with a learned relative position bias and a residual connection.
With a single head, the query and key projections merge into one matrix. The output is a class-based
softmax (Goodman, ICASSP 2001): the context reweights subword classes, and subwords within a class
keep their corpus frequencies. An untrained model is therefore the subword unigram model.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tastegrid.llm.texts import lengths_to_offsets, factorize_ids, concat_ranges

WINDOWS_PER_BATCH = 128
IGNORE_INDEX = -1
PRIOR_COUNT = 0.1
# Clipping logits to this magnitude keeps the softmax stable without computing each row's maximum.
MAX_LOGIT = 20.0


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    Each window has ``window`` tokens and predicts at the last ``stride`` positions. The remaining
    positions overlap the previous window.
    """

    width: int = 16
    window: int = 24
    stride: int = 16
    n_classes: int = 32


class ContextWindows(NamedTuple):
    """The ``inputs`` and ``targets`` of each window, and the window ``counts`` of each text."""

    inputs: np.ndarray
    targets: np.ndarray
    counts: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass."""

    embedded: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    weights: np.ndarray
    normalizers: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model parameters stacked in one ``table``, with per-row AdaGrad accumulators in ``squares``.

    The rows are the embeddings, then the query, value and output matrices, then the relative
    position biases in the first column. The last token id is the end-of-text token, which is also
    used for left padding.
    """

    shape: ModelConfig
    table: np.ndarray
    squares: np.ndarray
    classes: np.ndarray
    class_shares: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(
        cls,
        token_counts: np.ndarray,
        classes: np.ndarray,
        config: ModelConfig,
        seed: int,
    ) -> "AttentionModel":
        """Initialize a model from the count and class of every token id."""
        unigram_probs = (token_counts + PRIOR_COUNT) / (
            token_counts + PRIOR_COUNT
        ).sum()
        class_priors = np.bincount(classes, unigram_probs, config.n_classes).astype(
            np.float32
        )

        n_random_rows = len(token_counts) + 2 * config.width
        table = np.zeros(
            (n_random_rows + config.n_classes + config.window, config.width), np.float32
        )
        table[:n_random_rows] = np.random.default_rng(seed).normal(
            0, 0.1, (n_random_rows, config.width)
        )
        grad_sq_sums = np.ones(len(table), np.float32)
        return cls(
            config, table, grad_sq_sums, classes, class_priors, np.log(unigram_probs)
        )

    def windows(self, token_ids: np.ndarray, lengths: np.ndarray) -> ContextWindows:
        """Build sliding windows in which every token, including end-of-text, is a target once."""
        stride = self.shape.stride
        eos_id = len(self.classes) - 1
        overlap = self.shape.window - stride
        n_windows = lengths // stride + 1
        offsets = lengths_to_offsets(overlap + 1 + n_windows * stride)
        text_starts = offsets[:-1] + overlap + 1

        padded = np.full(offsets[-1], IGNORE_INDEX)
        padded[concat_ranges(text_starts, lengths)], padded[text_starts + lengths] = (
            token_ids,
            eos_id,
        )
        window_starts = (
            np.repeat(offsets[:-1], n_windows) + concat_ranges(0, n_windows) * stride
        )
        spans = np.lib.stride_tricks.sliding_window_view(padded, self.shape.window + 1)[
            window_starts
        ]
        inputs = np.where(spans[:, :-1] == IGNORE_INDEX, eos_id, spans[:, :-1])
        return ContextWindows(inputs, spans[:, -stride:], n_windows)

    def token_scores(
        self, windows: ContextWindows, vocab_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two natural log-probabilities for each target position, in order.

        The first is for the target token, and the second for any token in ``vocab_mask``.
        """
        mask_priors = np.bincount(
            self.classes, np.exp(self.log_shares) * vocab_mask, self.shape.n_classes
        ).astype(self.table.dtype)
        prob_ratios, mask_probs = np.empty(
            (2, *windows.targets.shape), self.table.dtype
        )
        for start in range(0, len(prob_ratios), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            cache = self._forward(windows.inputs[batch])
            targets = windows.targets[batch].ravel()
            np.divide(
                cache.odds.take(self._cells(targets)),
                cache.norms,
                out=prob_ratios[batch].ravel(),
            )
            np.divide(
                cache.odds @ mask_priors, cache.norms, out=mask_probs[batch].ravel()
            )
        is_valid = windows.targets != IGNORE_INDEX
        log_probs = self.log_shares.take(windows.targets[is_valid]) + np.log(
            prob_ratios[is_valid]
        )
        return log_probs, np.log(mask_probs[is_valid])

    def learn(
        self, inputs: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Apply one AdaGrad step in place and return the indices of the updated rows."""
        row_idx, gradients = self.gradients(inputs, targets)
        grad_sq_sums = self.squares.take(row_idx)
        grad_sq_sums += np.einsum("ij,ij->i", gradients, gradients) / self.shape.width
        self.squares[row_idx] = grad_sq_sums
        updates = _scale_rows(gradients, learning_rate / np.sqrt(grad_sq_sums))
        self.table[row_idx] = self.table.take(row_idx, axis=0) - updates
        return row_idx

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the negative log-likelihood as row indices and values."""
        query, value, output, bias = self._layers()
        cache = self._forward(inputs)
        flat_targets = targets.ravel()
        width = self.shape.width

        # The logit gradient is ``d_logits`` times a per-row scale and a per-column class prior.
        # Both factors are applied to the narrower matrices that it is multiplied with.
        d_logits = cache.odds
        class_priors = self.class_shares[:, None]
        d_logits.ravel()[self._cells(flat_targets)] -= cache.norms / class_priors.take(
            self.classes.take(flat_targets)
        )
        row_scales = (flat_targets != IGNORE_INDEX) / cache.norms
        d_output = class_priors * (d_logits.T @ _scale_rows(cache.hidden, row_scales))
        d_hidden = _scale_rows(d_logits @ (class_priors * output), row_scales)
        d_value = cache.context.reshape(-1, width).T @ d_hidden

        d_context = (d_hidden @ value.T.copy()).reshape(cache.queries.shape)
        d_context *= cache.normalizers
        d_embedded = cache.weights.mT @ d_context
        d_scores = d_context @ cache.keys
        d_context *= cache.context
        d_scores -= _repeated_row_sums(d_context, self.shape.window)
        d_scores *= cache.weights
        d_bias = np.zeros_like(bias)
        np.add.at(d_bias[:, 0], self._distances().ravel(), d_scores.sum(axis=0).ravel())

        d_embedded += d_scores.mT @ cache.queries
        d_queries = (d_scores @ cache.embedded).reshape(-1, width)
        d_hidden += d_queries @ query.T.copy()
        d_embedded[:, -self.shape.stride :] += d_hidden.reshape(cache.queries.shape)
        token_ids, d_embeddings = _sum_by_id(
            inputs.ravel(), d_embedded, len(self.classes)
        )

        gradients = [d_embeddings, cache.own.T @ d_queries, d_value, d_output, d_bias]
        row_idx = np.concatenate(
            [token_ids, np.arange(len(self.classes), len(self.table))]
        )
        return row_idx, np.concatenate(gradients)

    def _forward(self, inputs: np.ndarray) -> _ForwardCache:
        query, value, output, bias = self._layers()
        width = self.shape.width
        stride = self.shape.stride
        embedded = self.table.take(inputs, axis=0)
        keys = embedded.mT.copy()
        residual = embedded[:, -stride:].reshape(-1, width)
        queries = (residual @ query).reshape(-1, stride, width)

        distances = self._distances()
        weights = _exp_inplace(queries @ keys)
        weights *= _exp_inplace(bias[distances, 0]) * (distances >= 0)
        normalizers = np.reciprocal(_repeated_row_sums(weights, width))
        context = weights @ embedded
        context *= normalizers

        hidden = context.reshape(-1, width) @ value
        hidden += residual
        exp_logits = _exp_inplace(hidden @ output.T.copy())
        softmax_denoms = exp_logits @ self.class_shares
        return _ForwardCache(
            embedded,
            keys,
            residual,
            queries,
            weights,
            normalizers,
            context,
            hidden,
            exp_logits,
            softmax_denoms,
        )

    def _layers(self) -> list[np.ndarray]:
        sizes = [
            self.shape.width,
            self.shape.width,
            self.shape.n_classes,
            self.shape.window,
        ]
        offsets = accumulate(sizes, initial=len(self.classes))
        return [self.table[start:end] for start, end in pairwise(offsets)]

    def _distances(self) -> np.ndarray:
        """Return query position minus key position; negative for masked future positions."""
        positions = np.arange(self.shape.window)
        return positions[-self.shape.stride :, None] - positions

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened ``odds`` matrix."""
        row_stride = self.shape.n_classes
        return np.arange(0, len(targets) * row_stride, row_stride) + self.classes.take(
            targets
        )


def _exp_inplace(logits: np.ndarray) -> np.ndarray:
    if logits.max(initial=0) > MAX_LOGIT or logits.min(initial=0) < -MAX_LOGIT:
        logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _scale_rows(matrix: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", matrix, scales)


def _repeated_row_sums(rows: np.ndarray, n_repeats: int) -> np.ndarray:
    """Repeat each row's sum ``n_repeats`` times. Faster on short rows than reduce and broadcast."""
    ones = np.ones((rows.shape[-1], n_repeats), rows.dtype)
    return (rows.reshape(-1, len(ones)) @ ones).reshape(*rows.shape[:-1], n_repeats)


def _sum_by_id(
    ids: np.ndarray, vectors: np.ndarray, n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``ids`` and the sum of the ``vectors`` for each."""
    unique_ids, inverse = factorize_ids(ids, n_ids)
    sums = np.zeros((len(unique_ids), vectors.shape[-1]), vectors.dtype)
    # Viewing pairs of floats as complex numbers halves the number of scatter-adds.
    view_dtype = (
        vectors.dtype if sums.shape[1] % 2 else np.result_type(vectors, np.complex64)
    )
    sums_view = sums.view(view_dtype)
    flat_idx = np.arange(sums_view.size).reshape(sums_view.shape).take(inverse, axis=0)
    np.add.at(sums_view.ravel(), flat_idx.ravel(), vectors.ravel().view(view_dtype))
    return unique_ids, sums
