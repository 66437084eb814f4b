"""Walk-forward backtest of the repeat-purchase model: train on one period, test on the next."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillscope.ml.training import PipelineSpec, score, train
from tillscope.ml.tuning import CONCURRENT_FITS
from tillscope.operators.metrics import confusion_counts, with_decision_metrics
from tillscope.operators.roc import roc_auc
from tillscope.plans.orders.datasets import build_point_in_time_datasets
from tillscope.plans.orders.snapshot import (
    PREDICTION_DAYS,
    compute_consecutive_horizons,
)
from tillscope.plans.purchase.models import KEY, LABEL, LOGISTIC
from tillscope.sources.orders import OrderTables
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import create_literal_table

NUM_SNAPSHOTS = 5
CUTOFF_COLUMN = "cutoff_date"
SCORES_SCHEMA = f"{KEY} string, label int, probability double, {CUTOFF_COLUMN} date"
SPLIT_SIZES_SCHEMA = (
    f"{CUTOFF_COLUMN} date, train_rows bigint, train_positives bigint, "
    "test_rows bigint, test_positives bigint"
)


def run_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    prediction_days: int = PREDICTION_DAYS,
    snapshots: int = NUM_SNAPSHOTS,
    recipe: PipelineSpec = LOGISTIC,
) -> DataFrame:
    """Retrain the purchase model on each period and evaluate it on the following period.

    ``data_dir`` holds the order tables as Parquet. Each snapshot excludes deliveries and reviews
    after its cutoff. Returns one row per snapshot except the earliest; metrics are null if the
    preceding snapshot does not contain both classes. Outputs in ``output_dir`` are overwritten.
    """
    if snapshots < 2:
        raise ValueError("A backtest needs at least two snapshots.")
    tables = OrderTables.from_parquet(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    horizons = compute_consecutive_horizons(tables.orders, prediction_days, snapshots)
    accounts = output.write_table(
        "snapshots", build_point_in_time_datasets(tables, horizons), [CUTOFF_COLUMN]
    )
    snapshot_counts = (
        accounts.groupBy(CUTOFF_COLUMN).agg(count("*"), F.sum(LABEL)).collect()
    )
    sizes = {horizon.cutoff: (0, 0) for horizon in horizons if horizon.cutoff}
    sizes |= {
        cutoff: (total, positives) for cutoff, total, positives in snapshot_counts
    }

    def fit_and_score(train_cutoff, test_cutoff):
        model = train(
            recipe, accounts.filter(col(CUTOFF_COLUMN) == train_cutoff), KEY, LABEL
        ).model
        scored = score(model, accounts.filter(col(CUTOFF_COLUMN) == test_cutoff))
        return scored.select(KEY, LABEL, "probability", CUTOFF_COLUMN)

    trainable_cutoffs = {
        cutoff for cutoff, (total, positives) in sizes.items() if 0 < positives < total
    }
    # Run fits concurrently: each is a long sequence of short jobs that leaves most cores idle.
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(fit_and_score),
                train_cutoff,
                test_cutoff,
            )
            for train_cutoff, test_cutoff in pairwise(sizes)
            if train_cutoff in trainable_cutoffs
        ]
    score_dfs = [
        create_literal_table(spark, [], SCORES_SCHEMA),
        *(future.result() for future in futures),
    ]
    scored = output.write_table(
        "backtest_scores", reduce(DataFrame.union, score_dfs), [CUTOFF_COLUMN]
    )

    split_sizes = [
        (test_cutoff, *sizes[train_cutoff], *sizes[test_cutoff])
        for train_cutoff, test_cutoff in pairwise(sizes)
    ]
    decision_metrics = with_decision_metrics(confusion_counts(scored, [CUTOFF_COLUMN]))
    metrics = output.write_table(
        "backtest",
        create_literal_table(spark, split_sizes, SPLIT_SIZES_SCHEMA)
        .join(
            decision_metrics.select(CUTOFF_COLUMN, "accuracy", "f1"),
            CUTOFF_COLUMN,
            "left",
        )
        .join(
            roc_auc(scored, [CUTOFF_COLUMN]).select(CUTOFF_COLUMN, "roc_auc"),
            CUTOFF_COLUMN,
            "left",
        ),
    )
    output.write_csv("backtest_figures", metrics.orderBy(CUTOFF_COLUMN))
    return metrics
