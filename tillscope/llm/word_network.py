"""A recurrent language model with a class-factored softmax: P(class) * P(member | class)."""

from __future__ import annotations

import numpy as np

from tillscope.llm.recurrent import Adam, Gru, Weights, softmax

NUM_CLASSES = 32
SYMBOLS_PER_CLASS = 32
VOCAB_SIZE = NUM_CLASSES * SYMBOLS_PER_CLASS
# Marks the end of a document, and is also the input used to predict a document's first word.
EOS_ID = 0
WINDOW_SIZE = 16
BATCH_SIZE = 512


def init_weights(symbol_counts: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Initialise the weights so that the network predicts the smoothed unigram distribution."""
    counts = symbol_counts.reshape(NUM_CLASSES, SYMBOLS_PER_CLASS, 1) + 0.5
    return {
        **Gru.initial(np.random.default_rng(seed), "context", VOCAB_SIZE, hidden_size),
        "class": np.zeros((NUM_CLASSES, hidden_size), np.float32),
        "class_bias": np.log(counts.sum(1)).astype(np.float32),
        "member": np.zeros((NUM_CLASSES, SYMBOLS_PER_CLASS, hidden_size), np.float32),
        "member_bias": np.log(counts).astype(np.float32),
    }


def train(
    weights: Weights, optimiser: Adam, tokens: np.ndarray, batch_size: int, lr: float
) -> None:
    """Run one epoch of truncated backpropagation through time over concatenated documents.

    The tokens are split into at most ``batch_size`` sequences, which are processed in parallel.
    """
    batch_size = min(batch_size, -(-len(tokens) // WINDOW_SIZE))
    # The last sequence is padded by wrapping around to the first tokens.
    shape = batch_size, -(-len(tokens) // batch_size)
    inputs = np.resize(np.roll(tokens, 1), shape).T
    targets = np.resize(tokens, shape).T
    state = None
    for start in range(0, len(inputs), WINDOW_SIZE):
        window = slice(start, start + WINDOW_SIZE)
        _, gradients, state = compute_window_loss(
            weights, inputs[window], targets[window], state
        )
        optimiser.step(gradients, lr)


def compute_window_loss(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | None
) -> tuple[float, Weights, np.ndarray]:
    """Return the mean loss, gradients and final hidden state for a (time, batch) window."""
    layer, gradients = Gru(weights, "context"), {}
    carry_mask = np.ascontiguousarray(inputs != EOS_ID, np.float32)
    states = layer.forward(inputs, state, carry_mask, record=True)
    log_probs, d_states = _output(weights, states, targets, gradients)
    return -log_probs.mean(), gradients | layer.backward(d_states), states[-1]


def compute_log10_likelihoods(
    weights: Weights, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each document's log10 likelihood, carrying its hidden state across windows."""
    lengths = np.diff(offsets)
    inputs = np.roll(tokens, 1)
    layer = Gru(weights, "context")
    log_likelihoods = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), BATCH_SIZE):
        docs = longest_first[start : start + BATCH_SIZE]
        steps_done = 0
        state = np.zeros((layer.size, len(docs)), np.float32)
        while len(docs):
            steps = min(
                WINDOW_SIZE * BATCH_SIZE // len(docs), lengths[docs[0]] - steps_done
            )
            positions = steps_done + np.arange(steps)[:, None]
            token_indices = np.minimum(offsets[docs] + positions, len(tokens) - 1)
            states = layer.forward(inputs[token_indices], state)
            log_probs, _ = _output(weights, states, tokens[token_indices])
            log_likelihoods[docs] += log_probs.sum(
                0, np.float64, where=positions < lengths[docs]
            )
            steps_done += steps
            docs = docs[lengths[docs] > steps_done]
            state = states[-1][:, : len(docs)]
    return log_likelihoods / np.log(10)


def _output(weights: Weights, states, targets, gradients: Weights | None = None):
    """Return the targets' log probabilities and the loss gradient with respect to ``states``.

    If ``gradients`` is given, it is updated in place with the output layer's gradients. Otherwise
    the backward pass is skipped and the state gradient is None.
    """
    classes, members = np.divmod(targets.ravel(), SYMBOLS_PER_CLASS)
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    members = members[order]
    num_targets = len(order)
    hidden = states.transpose(0, 2, 1).reshape(num_targets, -1).take(order, axis=0)
    offsets = np.searchsorted(classes, np.arange(NUM_CLASSES + 1))
    class_spans = [
        (c, slice(offsets[c], offsets[c + 1])) for c in np.flatnonzero(np.diff(offsets))
    ]

    class_probs = softmax(weights["class"] @ hidden.T + weights["class_bias"], axis=0)
    member_probs = np.empty((SYMBOLS_PER_CLASS, num_targets), hidden.dtype)
    for c, span in class_spans:
        np.add(
            weights["member"][c] @ hidden[span].T,
            weights["member_bias"][c],
            member_probs[:, span],
        )
    softmax(member_probs, axis=0)
    indices = np.arange(num_targets)
    inverse_order = np.empty(num_targets, np.intp)
    inverse_order[order] = indices
    log_probs = np.log(
        np.maximum(
            class_probs[classes, indices] * member_probs[members, indices], 1e-37
        )
    )
    log_probs = log_probs[inverse_order].reshape(targets.shape)
    if gradients is None:
        return log_probs, None

    class_probs[classes, indices] -= 1
    member_probs[members, indices] -= 1
    grad_sums = {
        name: np.zeros_like(weights[name]) for name in ("member", "member_bias")
    }
    grad_sums |= {
        "class": class_probs @ hidden,
        "class_bias": class_probs.sum(1, keepdims=True),
    }
    d_hidden = class_probs.T @ weights["class"]
    for c, span in class_spans:
        grad_sums["member"][c] = member_probs[:, span] @ hidden[span]
        grad_sums["member_bias"][c] = member_probs[:, span].sum(1, keepdims=True)
        d_hidden[span] += member_probs[:, span].T @ weights["member"][c]
    gradients.update({name: total / num_targets for name, total in grad_sums.items()})
    d_states = (d_hidden.take(inverse_order, axis=0) / num_targets).reshape(
        *targets.shape, -1
    )
    return log_probs, np.ascontiguousarray(d_states.transpose(0, 2, 1))
