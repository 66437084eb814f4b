"""Tests for review preparation and triage, using synthetic reviews."""

from __future__ import annotations

import pytest
from tillscope.plans.reviews.preparation import prepare
from tillscope.sources.tables import create_literal_table

SCHEMA = "review_id long, clean_text string, word_count int, negative_probability double, label int"


def test_prepare_normalises_labels_and_accepts_custom_columns(spark):
    labels = [" POS\t", "0", "Negative", "neutral", "1.0", None]
    rows = [
        *[(review_id, "Fine", label) for review_id, label in enumerate(labels)],
        (8, "42!", "1"),
        (9, None, "1"),
    ]
    raw_df = create_literal_table(
        spark, rows, "review_id long, `the.text` string, label string"
    )
    prepared = sorted(prepare(raw_df, "the.text", "label").collect())
    assert [row[:3] for row in prepared] == [
        (0, "pos", 1),
        (1, "0", 0),
        (2, "negative", 0),
    ]
