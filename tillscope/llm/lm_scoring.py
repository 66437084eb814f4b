"""Score full-document likelihood with a GRU language model trained on the corpus.

The most frequent words have their own token ids. Every other word maps to a suffix bucket and
receives a fraction of that bucket's probability based on its exact corpus count, so the
vocabulary is open and grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    left,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tillscope.llm import word_network
from tillscope.llm.batches import add_text_columns, iter_bounded_batches, tokenize_words
from tillscope.llm.partial_sums import sum_over_partitions
from tillscope.llm.recurrent import Adam, Weights
from tillscope.llm.samples import sample_bottom_k
from tillscope.scratch import materialize

NUM_SUFFIX_BUCKETS = 509
SHORTLIST_SIZE = word_network.VOCAB_SIZE - NUM_SUFFIX_BUCKETS
MAX_BROADCAST_WORD_LENGTH = 64
WARM_UP_CHARACTERS = 1500


@dataclass(frozen=True)
class CorpusModel:
    """A trained network and the corpus word counts; ``""`` is the end-of-text token."""

    weights: Weights
    shortlist: list[str]
    counts: DataFrame
    tokens: int
    distinct: int
    # For each token id, log10 of the smoothed total count of the words that map to it.
    log_mass: np.ndarray


def fit_language_model(
    docs: DataFrame, hidden_size: int = 16, warm_up_rows: int = 2000, seed: int = 0
) -> CorpusModel:
    """Compute word counts and train a language model on the full ``text`` column.

    A warm-up on excerpts of ``warm_up_rows`` texts provides shared initial weights. Each partition
    then trains on all its texts, and the results are averaged, weighted by token count, so they
    vary slightly with the partitioning. With empty input, the network's predictions stay uniform.
    """
    texts = docs.select("text")
    counts = materialize(
        texts.mapInArrow(_count_words, "word string, ending long, n long")
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n"))
    )
    top_words = _get_most_frequent_words(counts, SHORTLIST_SIZE).to_pylist()
    token_counts, distinct_counts = np.zeros((2, word_network.VOCAB_SIZE), np.int64)
    for suffix_id, num_tokens, num_words in (
        counts.groupBy("ending").agg(F.sum("n"), count("*")).collect()
    ):
        token_counts[suffix_id], distinct_counts[suffix_id] = num_tokens, num_words
    for token_id, row in enumerate(top_words):
        token_counts[token_id], distinct_counts[token_id] = row["n"], 1
        token_counts[row["ending"]] -= row["n"]
        distinct_counts[row["ending"]] -= 1

    shortlist = [row["word"] for row in top_words] or [""]
    weights = word_network.init_weights(token_counts, hidden_size, seed)
    if top_words:
        _warm_up(weights, texts, shortlist, warm_up_rows)
        weights = _train_on_partitions(weights, texts, shortlist)
    log_mass = np.log10(token_counts + distinct_counts + 1)
    return CorpusModel(
        weights,
        shortlist,
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        log_mass,
    )


def score_documents(
    docs: DataFrame, model: CorpusModel, max_broadcast_words: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the full, untruncated text: ``base_score`` under a
    unigram model with add-one smoothing, and ``score`` under the network. Counts for the
    ``max_broadcast_words`` most frequent words are broadcast; the rest are looked up with a join.
    Null or empty text is scored as a single end-of-text token. Each input row, including
    duplicates and rows with a null id, yields one output row. Other columns are ignored.
    """
    top_words = _get_most_frequent_words(
        model.counts, max(max_broadcast_words, len(model.shortlist))
    )
    counts_bc = docs.sparkSession.sparkContext.broadcast(
        top_words.select(["word", "n"])
    )
    weights = model.weights
    shortlist = model.shortlist
    log_mass = model.log_mass

    def score_batch(texts):
        words, tokens, offsets = tokenize_words(texts)
        token_ids = _encode_words(words, shortlist)
        lookup_indices = pc.index_in(words, counts_bc.value["word"].combine_chunks())
        counts = counts_bc.value["n"].take(lookup_indices).fill_null(0).to_numpy()
        log_counts = np.log10(counts + 1)
        in_bucket_log_probs = np.where(
            token_ids >= SHORTLIST_SIZE, log_counts - log_mass[token_ids], 0
        )
        num_known, log_count_sums, in_bucket_scores = (
            np.add.reduceat(word_values[tokens], offsets[:-1])
            for word_values in (np.sign(counts), log_counts, in_bucket_log_probs)
        )
        lengths = np.diff(offsets)
        unmatched_words = words.take(tokens[(counts == 0)[tokens]])
        unmatched_words = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(lengths - num_known)], unmatched_words
        )
        network_scores = word_network.compute_log10_likelihoods(
            weights, token_ids[tokens], offsets
        )
        return (
            lengths,
            num_known,
            log_count_sums,
            network_scores + in_bucket_scores,
            unmatched_words,
        )

    schema = (
        "n_tokens long, known long, log_count double, score double, rest array<string>"
    )
    scored = add_text_columns(
        docs.select("doc_id", "text"), score_batch, schema, False, max_bytes=8 * 1024**2
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", explode("rest").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("rare_log")
        )
    )
    rare_log_sum = zeroifnull("rare_log")
    log_total = np.log10(model.tokens + model.distinct + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (col("log_count") + rare_log_sum - col("n_tokens") * float(log_total)).alias(
            "base_score"
        ),
        (col("score") + rare_log_sum).alias("score"),
    )


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the end-of-text token followed by the most frequent words within the length limit."""
    short_words = counts.filter(octet_length("word") <= MAX_BROADCAST_WORD_LENGTH)
    # Filter by a minimum count first; otherwise every partition would emit its own full top-k.
    count_bin = floor(4 * log2("n"))
    min_bin, cumulative_words = 0, 0
    for min_bin, bin_size in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + bin_size) >= max_words:
            break
    candidates = short_words.filter((count_bin >= min_bin) | (col("word") == ""))
    return (
        candidates.orderBy(col("word") != "", desc("n"), "word")
        .limit(max_words)
        .toArrow()
    )


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    buckets = [
        int.from_bytes(s.encode(), "big") % NUM_SUFFIX_BUCKETS
        for s in suffixes.dictionary.to_pylist()
    ]
    return SHORTLIST_SIZE + np.array(buckets)[suffixes.indices.to_numpy()]


def _encode_words(words: pa.Array, shortlist: list[str]) -> np.ndarray:
    shortlist_ids = pc.index_in(words, pa.array(shortlist)).fill_null(-1).to_numpy()
    return np.where(shortlist_ids >= 0, shortlist_ids, _encode_suffixes(words)).astype(
        np.int16
    )


def _encode_texts(texts: pa.Array, shortlist: list[str]) -> np.ndarray:
    words, tokens, _ = tokenize_words(texts)
    return _encode_words(words, shortlist)[tokens]


def _count_words(batches):
    for _, texts in iter_bounded_batches(batches, max_bytes=8 * 1024**2):
        words, tokens, _ = tokenize_words(texts)
        yield pa.record_batch(
            {"word": words, "ending": _encode_suffixes(words), "n": np.bincount(tokens)}
        )


def _warm_up(
    weights: Weights, texts: DataFrame, shortlist: list[str], sample_rows: int
) -> None:
    excerpt = left(coalesce("text", lit("")), lit(WARM_UP_CHARACTERS))
    sample = sample_bottom_k(
        texts.select(xxhash64("text").alias("draw"), excerpt.alias("text")), sample_rows
    )
    token_ids = _encode_texts(
        pa.array([text for _, text in sample]).unique(), shortlist
    )
    optimiser = Adam(weights)
    for learning_rate in (0.02, 0.005):
        word_network.train(weights, optimiser, token_ids, 64, learning_rate)


def _train_on_partitions(
    initial_weights: Weights, texts: DataFrame, shortlist: list[str]
) -> Weights:
    def train_partition(batches):
        weights = {name: values.copy() for name, values in initial_weights.items()}
        optimiser, num_tokens = Adam(weights), 0
        for _, batch in iter_bounded_batches(batches):
            token_ids = _encode_texts(batch, shortlist)
            word_network.train(
                weights, optimiser, token_ids, word_network.BATCH_SIZE, 0.004
            )
            num_tokens += len(token_ids)
        return num_tokens * np.concatenate(
            [*(values.ravel() for values in weights.values()), [1.0]]
        )

    ends = np.cumsum([values.size for values in initial_weights.values()])
    *weighted_sums, total_tokens = np.split(
        sum_over_partitions(texts, train_partition, int(ends[-1]) + 1), ends
    )
    return {
        name: (weighted_sum / total_tokens)
        .astype(np.float32)
        .reshape(initial_weights[name].shape)
        for name, weighted_sum in zip(initial_weights, weighted_sums)
    }
