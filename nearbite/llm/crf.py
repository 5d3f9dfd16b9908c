"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) for BIO span tagging.

Each token has one feature id per template. Sequences are concatenated and processed together, one timestep at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nearbite.arrow import lengths_to_offsets

OUTSIDE, BEGIN, INSIDE = range(3)

# Fixed score for the invalid OUTSIDE -> INSIDE transition.
_IMPOSSIBLE_SCORE = -1e4


@dataclass(frozen=True)
class Crf:
    """``weights[feature]`` scores BEGIN and INSIDE relative to OUTSIDE; ``transitions[a, b]`` scores tag b after a.

    Each sequence is scored as if padded with OUTSIDE at both ends.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score of each tag for each token. ``features`` has one row per template."""
        scores = np.zeros((features.shape[1], 2), self.weights.dtype)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return np.column_stack([np.zeros(len(scores), scores.dtype), scores])

    def decode(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely tags for sequences of the given ``lengths`` using Viterbi decoding.

        Most tokens score so highly for OUTSIDE that the best path tags them OUTSIDE regardless of context.
        Pruning them and decoding only the short segments in between gives the same result.
        """
        tags = np.zeros(len(emissions), np.uint8)
        is_sequence_start = np.zeros(len(emissions) + 1, bool)
        is_sequence_start[lengths_to_offsets(lengths)] = True
        candidates = np.flatnonzero(self._may_be_in_span(emissions))
        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | is_sequence_start[candidates]
        )
        tags[candidates] = viterbi(
            emissions[candidates],
            self.transitions,
            np.diff(starts, append=len(candidates)),
        )
        return tags

    def _may_be_in_span(self, emissions: np.ndarray) -> np.ndarray:
        """Return False where retagging the token OUTSIDE (and a following INSIDE as BEGIN) improves every path."""
        valid_transitions = self.transitions[self.transitions > _IMPOSSIBLE_SCORE]
        # Retagging changes up to three transitions and the next token's emission score.
        max_loss = np.full(
            len(emissions), 3 * np.ptp(valid_transitions), emissions.dtype
        )
        max_loss[:-1] += np.maximum(0, emissions[1:, INSIDE] - emissions[1:, BEGIN])
        return np.maximum(emissions[:, BEGIN], emissions[:, INSIDE]) + max_loss >= 0


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for non-empty sequences, without pruning."""
    timesteps = _timestep_indices(lengths)
    last_tokens = lengths_to_offsets(lengths)[1:] - 1
    best_scores = emissions + transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.uint8)
    for tokens in timesteps:
        scores = best_scores[tokens - 1, :, None] + transitions
        best_scores[tokens], backpointers[tokens] = scores.max(axis=1) + emissions[
            tokens
        ], scores.argmax(axis=1)
    tags = np.zeros(len(emissions), np.uint8)
    tags[last_tokens] = (best_scores[last_tokens] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for tokens in reversed(timesteps):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    *,
    n_steps: int = 60,
    learning_rate: float = 0.6,
    l2: float = 0.3,
) -> Crf:
    """Fit a CRF to non-empty sequences with AdaGrad, maximizing the L2-regularized log-likelihood of ``tags``."""
    model = Crf(np.zeros((n_features, 2), np.float32), np.zeros((3, 3)))
    model.transitions[OUTSIDE, INSIDE] = _IMPOSSIBLE_SCORE
    one_hot_tags = np.eye(3)[tags]
    offsets = lengths_to_offsets(lengths)
    padded_tags = np.insert(tags.astype(np.intp), offsets, OUTSIDE)
    observed_transitions = np.bincount(
        3 * padded_tags[:-1] + padded_tags[1:], minlength=9
    ).reshape(3, 3)
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(n_steps):
        marginals, expected_transitions = posteriors(
            model.emissions(features), model.transitions, lengths
        )
        errors = (one_hot_tags - marginals).T[[BEGIN, INSIDE]]
        weight_grads = [
            np.bincount(features.ravel(), np.tile(error, len(features)), n_features)
            for error in errors
        ]
        gradients = (
            np.column_stack(weight_grads),
            observed_transitions - expected_transitions,
        )
        for params, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            gradient = (gradient - 2 * l2 * params) * (params > _IMPOSSIBLE_SCORE)
            accumulator += gradient**2
            params += learning_rate * gradient / np.sqrt(accumulator)
    return model


def posteriors(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    timesteps = _timestep_indices(lengths)
    offsets = lengths_to_offsets(lengths)
    exp_emit = np.exp(emissions.astype(np.float64))
    exp_trans = np.exp(transitions)
    forward = _normalise_rows(exp_emit * exp_trans[OUTSIDE])
    backward = np.tile(exp_trans[:, OUTSIDE], (len(emissions), 1))
    for tokens in timesteps:
        forward[tokens] = _normalise_rows(
            forward[tokens - 1] @ exp_trans * exp_emit[tokens]
        )
    counts = np.zeros((3, 3))
    for tokens in reversed(timesteps):
        prefix = forward[tokens - 1]
        suffix = exp_emit[tokens] * backward[tokens]
        backward_message = suffix @ exp_trans.T
        counts += exp_trans * (
            (prefix / (prefix * backward_message).sum(axis=1, keepdims=True)).T @ suffix
        )
        backward[tokens - 1] = _normalise_rows(backward_message)
    marginals = _normalise_rows(forward * backward)
    counts[OUTSIDE] += marginals[offsets[:-1]].sum(axis=0)
    counts[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
    return marginals, counts


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of all sequences at each timestep, starting from the second token."""
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    return [starts[:count] + timestep for timestep, count in enumerate(counts, 1)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((3, 1)))
