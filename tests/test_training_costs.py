"""Tests for training optimisations that leave the model unchanged. All data is synthetic."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.sql.functions import raise_error
from tillscope.functions import terms
from tillscope.ml.training import encode, score, train
from tillscope.operators.sampling import holdout_with_folds
from tillscope.operators.summaries import Measure, summarise_repartitioned
from tillscope.scratch import materialize
from tillscope.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = np.random.default_rng(5), []
    for row_id in range(400):
        label = int(row_id % 3 == 0)
        noise = int(rng.integers(9))
        city = f"town {rng.integers(12)}"
        records.append((row_id, label, row_id % 2, rng.normal(label), noise, city))
    return create_literal_table(
        spark,
        records,
        "id long, y int, fold int, signal double, noise int, city string",
    )


def test_mode_skips_counting_when_values_are_all_equal_or_all_distinct(
    spark, monkeypatch
):
    error_expr = raise_error("counted").cast(
        "array<struct<term: string, term_count: bigint>>"
    )
    monkeypatch.setattr(terms, "counted", lambda values: error_expr)
    items_df = create_literal_table(
        spark, zip("aabbbc", [*"yyzxy", None]), "basket string, kind string"
    )
    mode_df = summarise_repartitioned(
        items_df, "basket", {"usual": Measure("commonest", "kind")}
    )
    assert dict(mode_df.collect()) == {"a": "y", "b": "x", "c": None}
