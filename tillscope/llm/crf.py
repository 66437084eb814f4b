"""Batched inference for a linear-chain conditional random field (CRF).

Sequences are concatenated into one (token, label) score array and delimited by offsets.
"""

from __future__ import annotations

import numpy as np

# Minimum score margin needed to rule out floating-point rounding effects.
_ROUNDING_MARGIN = 0.01


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Return token indices per time step, longest sequence first, so active sequences form a prefix."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order].astype(np.intp)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts.tolist())
    ]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path of its sequence.

    Every optimal path assigns label 0 to unambiguous tokens, so the segments between them are
    independent. Segments are decoded as one batch, each with its unambiguous boundary tokens.
    """
    ambiguous = _find_ambiguous_tokens(scores, transitions)
    # True where a token belongs to the same segment as the previous token.
    same_segment = np.zeros(len(scores) + 1, bool)
    same_segment[1:-1] = ambiguous[:-1] | ambiguous[1:]
    same_segment[offsets] = False
    tokens = np.flatnonzero(ambiguous | same_segment[:-1] | same_segment[1:])
    segment_offsets = np.append(np.flatnonzero(~same_segment[tokens]), len(tokens))
    labels = np.zeros(len(scores), np.intp)
    labels[tokens] = _decode_best_paths(scores[tokens], transitions, segment_offsets)
    return labels


def _find_ambiguous_tokens(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False where label 0 is optimal regardless of the adjacent labels."""
    incoming_gain = (transitions - transitions[:, :1]).max(0, initial=0)
    outgoing_gain = (transitions - transitions[:1]).max(1, initial=0)
    max_gains = incoming_gain + outgoing_gain + _ROUNDING_MARGIN
    ambiguous = np.zeros(len(scores), bool)
    for label in range(1, len(transitions)):
        ambiguous |= scores[:, label] + max_gains[label] >= scores[:, 0]
    return ambiguous


def _decode_best_paths(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Run the Viterbi recursion and backtrack to get the labels. Modifies ``scores`` in place."""
    steps = _steps(offsets)
    for tokens in steps[1:]:
        prev_scores = np.ascontiguousarray(scores.take(tokens - 1, axis=0).T)
        best_scores = (prev_scores[:, None] + transitions[:, :, None]).max(0)
        # Only relative scores matter, and they stay bounded regardless of sequence length.
        scores[tokens] += (best_scores - best_scores[0]).T
    labels = scores.argmax(1)
    for tokens in reversed(steps[1:]):
        incoming_scores = transitions.T.take(labels[tokens], axis=0)
        labels[tokens - 1] = (scores.take(tokens - 1, axis=0) + incoming_scores).argmax(
            1
        )
    return labels


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token marginal label probabilities and expected transition counts."""

    def normalise_rows(rows):
        return rows / rows.sum(1, keepdims=True)

    steps = _steps(offsets)[1:]
    exp_transitions = np.exp(transitions)
    emissions = np.exp(scores - scores.max(1, keepdims=True))
    alpha = normalise_rows(emissions)
    beta = np.ones_like(emissions)
    counts = np.zeros_like(exp_transitions)
    for tokens in steps:
        alpha[tokens] = normalise_rows(
            alpha[tokens - 1] @ exp_transitions * emissions[tokens]
        )
    for tokens in reversed(steps):
        weighted_beta = emissions[tokens] * beta[tokens]
        prev_alpha = alpha[tokens - 1]
        prev_beta = weighted_beta @ exp_transitions.T
        counts += exp_transitions * (
            (prev_alpha / (prev_alpha * prev_beta).sum(1, keepdims=True)).T
            @ weighted_beta
        )
        beta[tokens - 1] = normalise_rows(prev_beta)
    return normalise_rows(alpha * beta), counts
