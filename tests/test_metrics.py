from __future__ import annotations

import numpy as np
import pytest

from tests.support import collect_by_key
from tillscope.operators import metrics
from tillscope.sources.tables import create_literal_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_scored_df(spark, **pairs_by_model):
    rows = [(model, *pair) for model, pairs in pairs_by_model.items() for pair in pairs]
    return create_literal_table(
        spark, rows, "model string, label int, probability double"
    )


def generate_noisy_scores(count, decimals):
    rng = np.random.default_rng(decimals)
    labels = (rng.random(count) < 0.3).astype(int)
    scores = (rng.random(count) ** 2 * 0.7 + labels * 0.3).round(decimals)
    return list(zip(labels.tolist(), scores.tolist(), strict=True))


def brute_force_roc_points(pairs):
    labels, scores = np.array(pairs).T
    predicted_positive_masks = [
        scores >= threshold for threshold in np.unique(scores)[::-1]
    ]
    return np.array(
        [(0, 0)]
        + [
            ((1 - labels[mask]).sum(), labels[mask].sum())
            for mask in predicted_positive_masks
        ]
    )


@pytest.mark.parametrize(
    ("cells", "accuracy", "f1"),
    [
        ((5853, 0, 56, 237), 0.990888, 0.894340),
        ((4161, 1692, 95, 198), 0.709242, 0.181402),
        ((4481, 519, 431, 4569), 0.905000, 0.905829),
        ((9, 0, 0, 0), 1, 0),
    ],
)
def test_f1_is_computed_for_positive_class(spark, cells, accuracy, f1):
    counts_df = create_literal_table(
        spark, [cells], "tn long, fp long, fn long, tp long"
    )
    (row,) = metrics.with_decision_metrics(counts_df).collect()
    assert (row.accuracy, row.f1) == pytest.approx((accuracy, f1), abs=1e-6)


def test_confusion_matrix_uses_exclusive_threshold_and_includes_empty_cells(spark):
    counts_df = metrics.confusion_counts_per_model(
        create_scored_df(spark, a=[(1, 0.5), (1, 0.51)]), ["a", "idle"]
    )
    cells = collect_by_key(
        metrics.confusion_matrix(counts_df), "model", "true_label", "predicted_label"
    )
    assert len(cells) == 8
    assert {cell for cell, row in cells.items() if row.row_count} == {
        ("a", 1, 0),
        ("a", 1, 1),
    }


def test_classification_report_computes_macro_and_weighted_averages(spark):
    counts_df = create_literal_table(
        spark, [(6, 2, 1, 1)], "tn long, fp long, fn long, tp long"
    )
    report = collect_by_key(metrics.classification_report(counts_df), "report_line")
    assert report["negative"][1:] == pytest.approx((6 / 7, 0.75, 0.8, 8, 0.7))
    assert report["positive"][1:] == pytest.approx((1 / 3, 0.5, 0.4, 2, 0.7))
    assert report["macro avg"][1:] == pytest.approx((25 / 42, 0.625, 0.6, 10, 0.7))
    assert report["weighted avg"][1:] == pytest.approx((79 / 105, 0.7, 0.72, 10, 0.7))
