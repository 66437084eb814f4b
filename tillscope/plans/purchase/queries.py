"""Queries for the repeat-purchase models and their inputs, over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillscope.ml.training import (
    PipelineSpec,
    TrainingSet,
    encode,
    train,
    train_and_score,
)
from tillscope.operators import profiling, sampling
from tillscope.plans.orders import datasets
from tillscope.plans.orders.snapshot import PERSON_KEY, PREDICTION_DAYS
from tillscope.plans.purchase import models
from tillscope.plans.purchase.backtest import run_backtest
from tillscope.plans.purchase.models import KEY, LABEL
from tillscope.plans.reviews.queries import prepare_reviews
from tillscope.scratch import materialize
from tillscope.sources.orders import OrderTables
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import create_literal_table


def class_balance(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return class distributions and balanced weights for the review and customer datasets."""
    accounts = datasets.build_account_targets(
        OrderTables.from_parquet(spark, data_dir), days
    )
    review_balance = profiling.class_balance(prepare_reviews(spark, data_dir), "label")
    customer_balance = profiling.class_balance(accounts, LABEL)
    return review_balance.selectExpr("'reviews' AS dataset", "*").union(
        customer_balance.selectExpr("'customers' AS dataset", "*")
    )


def customer_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    learned_days: int = 365,
    applied_days: int = PREDICTION_DAYS,
) -> DataFrame:
    """Fit the encoder on an earlier snapshot and encode the accounts of a later snapshot."""
    fit_df, transform_df = (
        _load_account_dataset(spark, data_dir, days)
        for days in (learned_days, applied_days)
    )
    return models.ENCODER.spell_out(fit_df, transform_df, KEY)


def customer_holdout_folds(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split accounts into a stratified 20% test set and stratified cross-validation folds."""
    accounts = _load_account_targets(spark, data_dir, days).drop(PERSON_KEY)
    return sampling.holdout_with_folds(accounts, KEY, LABEL, seed=seed)


def person_holdout_split(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Hold out a stratified 20% of people, keeping each person's accounts in the same split."""
    accounts = _load_account_targets(spark, data_dir, days)
    return sampling.stratified_holdout(
        accounts, PERSON_KEY, LABEL, shared_keys=True, seed=seed
    )


def purchase_logistic(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Fit L1-regularised logistic regression on the training split and score all accounts."""
    return _compute_holdout_scores(
        models.LOGISTIC, _load_account_dataset(spark, data_dir, days)
    )


def purchase_forest(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Fit a random forest on the training split and score all accounts."""
    return _compute_holdout_scores(
        models.FOREST, _load_account_dataset(spark, data_dir, days)
    )


def purchase_boosting(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Fit gradient-boosted trees on the training split and score all accounts."""
    return _compute_holdout_scores(
        models.BOOSTING, _load_account_dataset(spark, data_dir, days)
    )


def purchase_forest_by_person(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Score accounts with a random forest, using a person-level split and point-in-time features.

    A person's accounts share their features and target, so an account-level split leaks test data
    into training. Splitting by person avoids that bias in the performance estimate.
    """
    dataset = _load_account_dataset(
        spark, data_dir, days, point_in_time=True, keep_person=True
    )
    split_df = sampling.stratified_holdout(dataset, PERSON_KEY, LABEL, shared_keys=True)
    scored = train_and_score(models.FOREST, split_df, KEY, LABEL)
    return scored.select(KEY, PERSON_KEY, LABEL, "split", "probability", "prediction")


def repeat_purchase_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression on each of four quarters and evaluate it on the next quarter."""
    return run_backtest(spark, data_dir, output_dir)


def _load_account_dataset(
    spark: SparkSession, data_dir: str, days: int, **options: bool
) -> DataFrame:
    tables = OrderTables.from_parquet(spark, data_dir)
    return materialize(datasets.build_account_dataset(tables, days, **options))


def _load_account_targets(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    return materialize(
        datasets.build_account_targets(OrderTables.from_parquet(spark, data_dir), days)
    )


def _load_training_folds(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    split_df = sampling.holdout_with_folds(
        _load_account_dataset(spark, data_dir, days), KEY, LABEL
    )
    return materialize(split_df.filter("split = 'train'"))


def _compute_holdout_scores(spec: PipelineSpec, dataset: DataFrame) -> DataFrame:
    scored = train_and_score(
        spec, sampling.stratified_holdout(dataset, KEY, LABEL), KEY, LABEL
    )
    return scored.select(KEY, LABEL, "split", "probability", "prediction")
