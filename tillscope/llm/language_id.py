"""Language identification using a bidirectional GRU over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from tillscope.llm.batches import add_text_columns
from tillscope.llm.recurrent import (
    Adam,
    Gru,
    Weights,
    random_matrix,
    softmax,
    sum_outer_products,
)
from tillscope.llm.samples import sample_bottom_k

UNDETERMINED = "und"
WINDOW_BYTES = 128
BATCH_SIZE = 768
# This byte never occurs in UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class LanguageIdModel:
    """The language labels and network weights of a trained classifier."""

    languages: list[str]
    weights: Weights


def fit_language_id(
    labelled_docs: DataFrame,
    sample_rows: int = 20_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a classifier on ``text`` and ``lang`` using backpropagation through time.

    Samples up to ``sample_rows`` distinct texts by hash and takes one window from each at a
    hash-derived offset. Rows with a null language or no letters are ignored.
    """
    sample_key = xxhash64("text", lit(seed))
    start = 1 + pmod(
        sample_key, greatest(length("text") - WINDOW_BYTES // 2, lit(1))
    ).cast("int")
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    window = substring("text", start, WINDOW_BYTES).alias("text")
    sample = sample_bottom_k(
        valid_docs.select(sample_key.alias("draw"), "lang", window), sample_rows
    )
    if not sample:
        return LanguageIdModel([], {})
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows, _ = _build_windows([row.text.encode()[:WINDOW_BYTES] for row in sample])
    # Oversample rare languages.
    sample_weights = np.bincount(labels)[labels] ** -0.5
    rng = np.random.default_rng(seed)
    weights = {
        **Gru.initial(rng, "rightward", 256, hidden_size),
        **Gru.initial(rng, "leftward", 256, hidden_size),
        "output": random_matrix(rng, len(languages), 2 * hidden_size),
    }
    optimiser = Adam(weights)
    for step, rows in enumerate(
        rng.choice(len(sample), (steps, 64), p=sample_weights / sample_weights.sum())
    ):
        optimiser.step(
            _compute_gradients(weights, windows[rows].T, labels[rows]),
            0.03 * (1 - step / steps),
        )
    return LanguageIdModel(languages.tolist(), weights)


def identify_language(
    docs: DataFrame, model: LanguageIdModel, keep_text: bool = True
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its mean per-byte probability as ``score``.

    The full ``text`` is processed in windows of ``WINDOW_BYTES`` bytes. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no labels. Ties resolve to
    the language that sorts first. Each input row, including duplicates, yields one output row.
    Existing columns with the same names are replaced.
    """

    def predict(batch):
        texts = batch.to_pylist()
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and model.languages:
            probabilities = _pool_probabilities(
                model.weights, [texts[row].encode() for row in valid_rows]
            )
            predictions[valid_rows] = np.array(model.languages, object)[
                probabilities.argmax(1)
            ]
            scores[valid_rows] = probabilities.max(1)
        return predictions, scores

    return add_text_columns(docs, predict, "lang_pred string, score double", keep_text)


def _build_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded windows of all texts and the index of each text's first window."""
    counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, bytes([PADDING])) for text, n in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.cumsum(
        [0, *counts[:-1]]
    )


def _forward_pass(weights: Weights, byte_ids: np.ndarray, record: bool = False):
    layers = Gru(weights, "rightward"), Gru(weights, "leftward")
    forward_states = layers[0].forward(byte_ids, record=record)
    reverse_states = layers[1].forward(byte_ids[::-1], record=record)[::-1]
    states = np.concatenate([forward_states, reverse_states], axis=1)
    return softmax(weights["output"] @ states, axis=1), states, layers


def _pool_probabilities(weights: Weights, texts: list[bytes]) -> np.ndarray:
    windows, window_offsets = _build_windows(texts)
    window_sums = []
    for start in range(0, len(windows), BATCH_SIZE):
        byte_ids = np.ascontiguousarray(windows[start : start + BATCH_SIZE].T)
        probabilities, _, _ = _forward_pass(weights, byte_ids)
        probabilities *= (byte_ids != PADDING)[:, None]
        window_sums.append(probabilities.sum(0).T)
    totals = np.add.reduceat(
        np.concatenate(window_sums, dtype=np.float64), window_offsets
    )
    return totals / totals.sum(1, keepdims=True)


def _compute_gradients(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy loss against each text's language."""
    d_logits, states, (forward_gru, reverse_gru) = _forward_pass(
        weights, byte_ids, record=True
    )
    d_logits[:, labels, np.arange(len(labels))] -= 1
    valid_mask = byte_ids != PADDING
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_states = weights["output"].T @ d_logits
    return {
        "output": sum_outer_products(d_logits, states),
        **forward_gru.backward(d_states[:, : forward_gru.size]),
        **reverse_gru.backward(d_states[::-1, forward_gru.size :]),
    }
