"""Order analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import profiling, sketches
from tillscope.operators.summaries import summarise
from tillscope.plans.orders import datasets, facts, features, labels, profiles
from tillscope.plans.orders.audit import audit_order_tables
from tillscope.plans.orders.feature_store import FeatureStore
from tillscope.plans.orders.snapshot import (
    PERSON_KEY,
    PREDICTION_DAYS,
    compute_horizons,
    label_periods,
    join_orders_to_customers,
    create_snapshot,
)
from tillscope.scratch import materialize
from tillscope.sources.orders import OrderTables
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import ORDER_TIME_COLUMNS
from tillscope.sources.tables import read_table


def order_time_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage, range, mean and quartiles of each order timestamp column."""
    orders = OrderTables.from_parquet(spark, data_dir).orders
    return profiling.describe_timestamps(orders, ORDER_TIME_COLUMNS)


def order_snapshot(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return each order with its person key, cutoff date and period relative to the cutoff."""
    return label_periods(
        create_snapshot(OrderTables.from_parquet(spark, data_dir), days)
    )


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payment amount, instalments and number of payment types per order."""
    return facts.summarise_payments(OrderTables.from_parquet(spark, data_dir).payments)


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum review score per order."""
    reviews = OrderTables.from_parquet(spark, data_dir).reviews
    return summarise(reviews, "order_id", facts.REVIEW_FACT_MEASURES)


def order_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items into item count, value, distinct counts and main category per order."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return facts.summarise_items(tables.items, tables.products)


def enriched_orders(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Enrich orders before the cutoff with order-level aggregates and delivery metrics.

    Orders with a null person key are included.
    """
    tables = OrderTables.from_parquet(spark, data_dir)
    snapshot = create_snapshot(tables, days)
    history = snapshot.orders.filter(snapshot.horizon.is_history())
    return features.enrich_orders(history, tables).select(
        "order_id",
        PERSON_KEY,
        "order_status",
        "purchased_at",
        *features.ORDER_FACTS,
        "delivery_days",
        "estimated_delay_days",
    )


def customer_features(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute spend, basket, delivery and review features per person from pre-cutoff orders."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return features.customer_features(create_snapshot(tables, days).history(), tables)


def customer_recency_frequency(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute each person's recency, tenure and purchase frequency from pre-cutoff orders."""
    snapshot = create_snapshot(OrderTables.from_parquet(spark, data_dir), days)
    activity = summarise(snapshot.history(), PERSON_KEY, features.ACTIVITY_FEATURES)
    return features.with_time_features(activity, snapshot.horizon).select(
        PERSON_KEY,
        "order_count",
        "recency_days",
        "customer_lifetime_days",
        "customer_age_days",
        "purchase_frequency",
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute delivery and review features, excluding events after the cutoff."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return features.compute_point_in_time_features(
        create_snapshot(tables, days), tables.reviews
    )


def repeat_purchase_labels(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (90, 365)
) -> DataFrame:
    """Build repeat-purchase labels per horizon for each person with an order before its cutoff."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return labels.build_repeat_purchase_labels(
        join_orders_to_customers(tables), compute_horizons(tables.orders, horizons)
    )


def dataset_checks(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 30, 90, 365, 730)
) -> DataFrame:
    """Report whether each horizon yields a trainable dataset, and its positive row count."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return labels.check_horizons(
        join_orders_to_customers(tables),
        tables.customers,
        compute_horizons(tables.orders, horizons),
    )


def order_gaps(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute the mean number of days between each person's consecutive orders."""
    return profiles.compute_order_gaps(_load_order_history(spark, data_dir, days))


def purchase_time_profile(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute each person's mean purchase hour, weekday and month, and weekend order ratio."""
    return profiles.purchase_time_profile(_load_order_history(spark, data_dir, days))


def fulfilment_profile(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute each person's delivery rate and mean approval delay."""
    return profiles.fulfilment_profile(_load_order_history(spark, data_dir, days))


def location_profile(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Summarise the locations each person ordered from."""
    return profiles.location_profile(_load_order_history(spark, data_dir, days))


def last_order_profile(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return the payment type, main category and purchase time of each person's latest order."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return profiles.last_order_profile(create_snapshot(tables, days).history(), tables)


def spend_profile(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute max order value, payment usage, spend per item and review score range per person."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return profiles.spend_profile(
        create_snapshot(tables, days).materialized().history(), tables
    )


def product_profile(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Summarise the attributes and categories of the products each person bought."""
    tables = OrderTables.from_parquet(spark, data_dir)
    return profiles.product_profile(
        create_snapshot(tables, days).materialized().history(), tables
    )


def customer_dataset(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build, validate and write the account-level modelling dataset."""
    dataset = datasets.build_account_dataset(
        OrderTables.from_parquet(spark, data_dir), days, checked=True
    )
    return OutputFolder(spark, output_dir).write_table("customer_dataset", dataset)


def extended_customer_dataset(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the wide person-level modelling dataset."""
    dataset = datasets.build_extended_dataset(
        OrderTables.from_parquet(spark, data_dir), days
    )
    return OutputFolder(spark, output_dir).write_table(
        "extended_customer_dataset", dataset
    )


def refresh_customer_features(
    spark: SparkSession,
    data_dir: str,
    from_days: int = 365,
    to_days: int = PREDICTION_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the feature store as of one cutoff, then a later one, and return the changes."""
    tables = OrderTables.from_parquet(spark, data_dir)
    from_cutoff, to_cutoff = (
        horizon.cutoff or date.min
        for horizon in compute_horizons(tables.orders, [from_days, to_days])
    )
    store = FeatureStore(spark, output_dir)
    store.refresh(tables, from_cutoff)
    store.refresh(tables, to_cutoff)
    return store.changes_since(from_cutoff)


def customer_dataset_profile(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile every column of the modelling dataset and write the result as CSV."""
    profile = materialize(
        profiling.profile_table(
            materialize(_load_account_dataset(spark, data_dir, days))
        )
    )
    OutputFolder(spark, output_dir).write_csv(
        "dataset_profile", profile.orderBy("column_name")
    )
    return profile


def customer_dataset_preview(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS, count: int = 20
) -> DataFrame:
    """Return the first ``count`` rows of the modelling dataset, ordered by ``customer_id``."""
    return profiling.preview(
        _load_account_dataset(spark, data_dir, days), "customer_id", count
    )


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    columns: Sequence[str] = datasets.KEY_METRIC_COLUMNS,
) -> DataFrame:
    """Compute pairwise correlations among the main features and the target."""
    return profiling.correlations(_load_account_dataset(spark, data_dir, days), columns)


def person_feature_correlations(
    spark: SparkSession,
    data_dir: str,
    days: int = PREDICTION_DAYS,
    columns: Sequence[str] = datasets.PERSON_KEY_METRIC_COLUMNS,
) -> DataFrame:
    """Compute person-level feature correlations, so a person with many accounts counts once."""
    person_dataset = datasets.build_buyer_dataset(
        OrderTables.from_parquet(spark, data_dir), days
    )
    return profiling.correlations(person_dataset, columns)


def missing_values(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Rank the columns of the modelling dataset by descending null count."""
    return profiling.count_missing_values(_load_account_dataset(spark, data_dir, days))


def approx_dataset_quartiles(
    spark: SparkSession, data_dir: str, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute approximate quartiles of every numeric feature without sorting."""
    dataset = _load_account_dataset(spark, data_dir, days).select(
        *datasets.FEATURE_COLUMNS
    )
    return sketches.approx_quartiles(dataset, profiling.get_numeric_columns(dataset))


def _load_order_history(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    return create_snapshot(OrderTables.from_parquet(spark, data_dir), days).history()


def _load_account_dataset(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    return datasets.build_account_dataset(
        OrderTables.from_parquet(spark, data_dir), days
    )


def order_bundle_problems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the orders and child rows that are dropped or incomplete in the customer features."""
    return audit_order_tables(lambda table_name: read_table(spark, sf_dir, table_name))
