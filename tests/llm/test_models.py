"""Test the language model, language identification and the quality classifier."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, words_of
from tillscope.llm import lm_scoring, quality, queries, word_network
from tillscope.llm.language_id import fit_language_id, identify_language
from tillscope.llm.samples import sample_bottom_k


def make_random_weights():
    rng = np.random.default_rng(0)
    weights = word_network.init_weights(np.ones(word_network.VOCAB_SIZE), 4, 0)
    return {name: w + rng.normal(0, 0.3, w.shape) for name, w in weights.items()}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = make_random_weights()
    inputs, targets = rng.integers(0, 5, (2, 6, 3)) * 21
    loss, gradients, _ = word_network.compute_window_loss(
        weights, inputs, targets, None
    )
    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _, _ = word_network.compute_window_loss(
            weights | {name: values + delta}, inputs, targets, None
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_stateful_scoring_matches_single_window():
    weights = make_random_weights()
    token_ids = np.random.default_rng(2).integers(1, 1000, 9005)
    token_ids[[4, -1]] = word_network.EOS_ID
    scores = word_network.compute_log10_likelihoods(
        weights, token_ids, np.array([0, 5, 9005])
    )
    for score, sequence in zip(scores, (token_ids[:5], token_ids[5:])):
        loss, _, _ = word_network.compute_window_loss(
            weights, np.roll(sequence, 1)[:, None], sequence[:, None], None
        )
        assert score == pytest.approx(-loss * len(sequence) / math.log(10))


def test_likelihoods_use_exact_counts_with_and_without_broadcast(odd_docs):
    train_df = odd_docs.filter("doc_id != 5")
    model = lm_scoring.fit_language_model(train_df)
    joined_rows, broadcast_rows = (
        sorted(lm_scoring.score_documents(odd_docs, model, broadcast_limit).collect())
        for broadcast_limit in (0, 9999)
    )
    counts = Counter(
        word for row in train_df.collect() for word in [*words_of(row.text), ""]
    )
    assert len(joined_rows) == len(EDGE_CASE_TEXTS) + 1
    for row, broadcast_row in zip(joined_rows, broadcast_rows):
        token_counts = [
            counts[word] for word in [*words_of(EDGE_CASE_TEXTS[row.doc_id]), ""]
        ]
        unigram_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(unigram_score)
        assert row.score == pytest.approx(broadcast_row.score) and row.score < 0


def test_network_outperforms_unigram_baseline_on_holdout(spark, data_dir):
    holdout_df = queries.document_likelihoods(spark, data_dir).filter("held_out")
    network_score, unigram_score = (
        holdout_df.groupBy().sum("score", "base_score").first()
    )
    assert unigram_score < network_score < 0


def test_language_id_accuracy_on_holdout(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95


def test_language_is_undetermined_for_texts_without_letters(odd_docs):
    rows = identify_language(odd_docs, fit_language_id(odd_docs, steps=2)).collect()
    assert sorted(row.doc_id for row in rows if row.lang_pred == "und") == [0, 1, 2, 5]
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0), ("en", 1)}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1


def test_quality_classifier_accuracy_on_holdout(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        queries.document_quality(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.2 and positive_rates[1] > 0.95


def test_quality_classifier_handles_edge_case_texts(odd_docs):
    features_df = quality.with_document_statistics(odd_docs)
    labels_df = odd_docs.selectExpr(
        "doc_id", "if(doc_id = 5, NULL, int(doc_id > 2)) AS quality"
    )
    rows = quality.score_quality(
        features_df, quality.fit_quality(features_df, labels_df)
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(row.predicted == (row.doc_id > 2) for row in rows if row.doc_id != 5)


def test_isotonic_calibration_pools_adjacent_violators():
    bins = [(0.0, 0, 2), (1.0, 2, 2), (2.0, 0, 2), (3.0, 1, 1)]
    assert quality.fit_isotonic_knots(bins) == ((0, 1.5, 3), (0, 0.5, 1))


def test_models_handle_empty_input(odd_docs):
    empty_df = odd_docs.limit(0)
    single_doc_df = odd_docs.filter("doc_id = 4")
    language_model = lm_scoring.fit_language_model(empty_df)
    language_id_model = fit_language_id(empty_df)
    features_df = quality.with_document_statistics(empty_df)
    quality_model = quality.fit_quality(
        features_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert lm_scoring.score_documents(single_doc_df, language_model).first()[1:5] == (
        7,
        0,
        0,
        0,
    )
    assert (
        identify_language(single_doc_df, language_id_model).first().lang_pred == "und"
    )
    assert (
        quality.score_quality(
            quality.with_document_statistics(single_doc_df), quality_model
        )
        .first()
        .score
        == 0.5
    )
    assert lm_scoring.score_documents(empty_df, language_model).isEmpty()
    assert identify_language(empty_df, language_id_model).isEmpty()
    assert quality.score_quality(features_df, quality_model).isEmpty()


def test_bottom_k_sample_returns_smallest_distinct_hashes(spark):
    hashes_df = spark.range(30_000).selectExpr("xxhash64(least(id, 20000)) AS draw")
    assert sample_bottom_k(hashes_df, 300) == hashes_df.distinct().orderBy("draw").take(
        300
    )
    assert len(sample_bottom_k(hashes_df.limit(7), 300)) == 7
