"""Evaluation metrics for binary classifiers.

The input is a *scored* DataFrame with ``label`` (0 or 1), the ``probability`` of label 1, and
grouping columns that identify the model or fold. All groups are evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number

from tillscope.operators.roc import roc_auc
from tillscope.sources.tables import create_literal_table

DECISION_THRESHOLD = 0.5

# The cells of a confusion matrix, as (true label, predicted label).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_ACCURACY_SQL = "coalesce(try_divide(tp + tn, tn + fp + fn + tp), 0)"


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability of label 1 exceeds ``DECISION_THRESHOLD``, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def confusion_counts(
    scored_df: DataFrame, group_by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return one row per group with the counts ``tn``, ``fp``, ``fn`` and ``tp``."""
    count_exprs = [
        F.expr(f"count_if(label = {actual} AND predicted = {predicted}) AS {cell}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    predictions_df = scored_df.withColumn(
        "predicted", predicted_label(col("probability"))
    )
    return predictions_df.groupBy(*group_by).agg(*count_exprs)


def confusion_counts_per_model(
    scored_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return confusion counts for the given models, with zeros for those with no scored rows."""
    return _include_all_models(confusion_counts(scored_df), models).fillna(0)


def auc_per_model(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return class counts and ROC AUC for the given models, including those with no scored rows."""
    return _include_all_models(roc_auc(scored_df), models).fillna(
        0, ["positives", "negatives"]
    )


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including cells with a zero count."""
    cells = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        *_get_group_columns(counts_df),
        f"stack(4, {cells}) AS (true_label, predicted_label, row_count)",
    )


def with_decision_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1 to confusion counts."""
    metrics = _class_metrics_sql("tp", "fp", "fn")
    return counts_df.selectExpr(
        "*",
        f"{_ACCURACY_SQL} AS accuracy",
        *[f"{expr} AS {name}" for name, expr in metrics.items()],
    )


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Return each group's per-class precision, recall and F1, with macro and weighted averages."""
    negative_metrics = _class_metrics_sql("tn", "fn", "fp").values()
    positive_metrics = _class_metrics_sql("tp", "fp", "fn").values()
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    total = "tn + fp + fn + tp"
    report_lines = {
        "negative": [*negative_metrics, "tn + fp"],
        "positive": [*positive_metrics, "fn + tp"],
        "macro avg": [*[f"({n} + {p}) / 2" for n, p in metric_pairs], total],
        "weighted avg": [
            *[
                _safe_divide_sql(f"{n} * (tn + fp) + {p} * (fn + tp)", total)
                for n, p in metric_pairs
            ],
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in report_lines.items()
    )
    return counts_df.selectExpr(
        *_get_group_columns(counts_df),
        f"stack(4, {stack_args}) AS (report_line, precision, recall, f1, support)",
        f"{_ACCURACY_SQL} AS accuracy",
    )


def evaluate_models(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per model with its confusion counts, classification metrics and ``roc_auc``."""
    auc_df = roc_auc(scored_df).select("model", "roc_auc")
    return with_decision_metrics(confusion_counts_per_model(scored_df, models)).join(
        auc_df, "model", "left"
    )


def rank_models(metrics_df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Add ``model_rank`` to a DataFrame with one row per model.

    Models are ordered by ``metric_cols`` descending, with nulls last and ties broken by name.
    """
    window = Window.orderBy(*map(desc_nulls_last, metric_cols), "model")
    return metrics_df.withColumn("model_rank", row_number().over(window))


def _include_all_models(metrics_df: DataFrame, models: Sequence[str]) -> DataFrame:
    models_df = create_literal_table(
        metrics_df.sparkSession, zip(models), "model string"
    )
    return models_df.join(metrics_df, "model", "left")


def _get_group_columns(counts_df: DataFrame) -> list[str]:
    return [name for name in counts_df.columns if name not in CONFUSION_CELLS]


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
        "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
        "f1": _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
