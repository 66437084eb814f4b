"""Modelling datasets that combine pre-cutoff features with post-cutoff labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillscope.operators.skew import get_bucket_count, split_hot_keys
from tillscope.plans.orders import features, profiles
from tillscope.plans.orders.facts import with_order_facts
from tillscope.plans.orders.labels import (
    expand_to_accounts,
    build_person_targets,
    require_trainable,
)
from tillscope.plans.orders.snapshot import (
    PERSON_KEY,
    PREDICTION_DAYS,
    Horizon,
    Snapshot,
    join_orders_to_customers,
    create_snapshot,
)
from tillscope.scratch import materialize, materialize_bucketed
from tillscope.sources.orders import OrderTables

FEATURE_COLUMNS = (
    *profiles.ADDRESS_COLUMNS,
    *features.BEHAVIOUR_FEATURES,
    "recency_days",
    "customer_lifetime_days",
    "purchase_frequency",
)
DATASET_COLUMNS = (
    "customer_id",
    *FEATURE_COLUMNS,
    "target",
    "cutoff_date",
    "prediction_days",
)

# Default columns for correlation reports.
KEY_METRIC_COLUMNS = (
    "order_count",
    "total_spent",
    "avg_order_value",
    "recency_days",
    "purchase_frequency",
    "target",
)
PERSON_KEY_METRIC_COLUMNS = (
    "order_count",
    "avg_order_value",
    "total_spent",
    "recency_days",
    "customer_lifetime_days",
    "avg_review_score",
    "target",
)


def build_buyer_dataset(
    tables: OrderTables,
    prediction_days: int = PREDICTION_DAYS,
    *,
    checked: bool = False,
    point_in_time: bool = False,
) -> DataFrame:
    """Build the core features and target for each person who ordered before the cutoff.

    ``checked`` raises ``UntrainableDatasetError`` if a classifier cannot be trained on the data.
    ``point_in_time`` excludes deliveries and reviews from after the cutoff.
    """
    snapshot = create_snapshot(tables, prediction_days).materialized(
        *features.ORDER_COLUMNS
    )
    if checked:
        require_trainable(snapshot)
    return _build_buyer_rows(snapshot, tables, point_in_time)


def _build_buyer_rows(
    snapshot: Snapshot, tables: OrderTables, point_in_time: bool
) -> DataFrame:
    person_features = features.customer_features(snapshot.history(), tables)
    if point_in_time:
        as_of_features = features.compute_point_in_time_features(
            snapshot, tables.reviews
        )
        person_features = person_features.drop(*features.LEAKAGE_PRONE_FEATURES).join(
            as_of_features, PERSON_KEY
        )
    return (
        features.with_time_features(person_features, snapshot.horizon)
        .join(build_person_targets(snapshot), PERSON_KEY)
        .withColumn("cutoff_date", snapshot.horizon.cutoff_date())
        .withColumn("prediction_days", lit(snapshot.horizon.days))
    )


def build_account_dataset(
    tables: OrderTables,
    prediction_days: int = PREDICTION_DAYS,
    *,
    checked: bool = False,
    point_in_time: bool = False,
    keep_person: bool = False,
) -> DataFrame:
    """Expand the buyer dataset to one row per account, with its address, features and target.

    See :func:`build_buyer_dataset` for the options. ``keep_person`` adds the person id, which is
    needed to keep all of a person's accounts on the same side of a train/test split.
    """
    buyers = build_buyer_dataset(
        tables, prediction_days, checked=checked, point_in_time=point_in_time
    )
    accounts = expand_to_accounts(buyers, tables.customers)
    return accounts.select(*DATASET_COLUMNS, *([PERSON_KEY] if keep_person else []))


def build_point_in_time_datasets(
    tables: OrderTables, horizons: Sequence[Horizon]
) -> DataFrame:
    """Build the rows of :func:`build_account_dataset` as of each horizon's cutoff and union them.

    Order parsing and item and payment aggregation run once and are reused across horizons.
    """
    orders = join_orders_to_customers(tables).dropna(
        subset=[PERSON_KEY, "purchased_at"]
    )
    orders = orders.select(
        "order_id", PERSON_KEY, "purchased_at", *features.ORDER_COLUMNS
    )
    enriched_orders = materialize(
        with_order_facts(orders, tables, features.ORDER_FACTS)
    )
    buyer_dfs = [
        _build_buyer_rows(
            Snapshot(horizon, enriched_orders), tables, point_in_time=True
        )
        for horizon in horizons
    ]
    return expand_to_accounts(
        reduce(DataFrame.union, buyer_dfs), tables.customers
    ).select(*DATASET_COLUMNS)


def build_account_targets(
    tables: OrderTables, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return the ids and target of :func:`build_account_dataset` from orders and customers only."""
    targets = build_person_targets(create_snapshot(tables, prediction_days))
    return expand_to_accounts(targets, tables.customers).select(
        "customer_id", PERSON_KEY, "target"
    )


def build_scoring_dataset(tables: OrderTables) -> DataFrame:
    """Compute the features of :func:`build_account_dataset` over all orders, for model scoring."""
    (latest_purchase,) = tables.orders.agg(F.max("order_purchase_timestamp")).first()
    history = join_orders_to_customers(tables).dropna(
        subset=[PERSON_KEY, "purchased_at"]
    )
    person_features = features.with_frequency(
        features.with_recency(
            features.customer_features(history, tables), latest_purchase
        )
    )
    return expand_to_accounts(person_features, tables.customers).select(
        "customer_id", PERSON_KEY, *FEATURE_COLUMNS
    )


def build_extended_dataset(
    tables: OrderTables, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Build the core features, all behaviour profiles and the target for each pre-cutoff buyer.

    Per-order facts are computed once and bucketed by person, so the profiles can be computed and
    joined without a shuffle. Hot keys (people with too many orders for one task) are processed
    separately, with every grouping pre-aggregating their orders before the shuffle.
    """
    snapshot = create_snapshot(tables, prediction_days).materialized(
        *features.ORDER_COLUMNS, *profiles.ADDRESS_COLUMNS, "order_approved_at"
    )
    fact_names = (
        *features.ORDER_FACTS,
        *profiles.LAST_ORDER_FACTS,
        *profiles.SPEND_FACTS,
        *profiles.PRODUCT_FACTS,
    )
    enriched_orders = materialize(
        with_order_facts(snapshot.history(), tables, fact_names)
    )
    regular_orders, hot_key_orders = split_hot_keys(enriched_orders, PERSON_KEY)
    bucket_by_person = partial(
        materialize_bucketed, key=PERSON_KEY, buckets=get_bucket_count(regular_orders)
    )
    buyers = _build_extended_buyer_rows(
        regular_orders, snapshot, tables, store=bucket_by_person
    )
    if hot_key_orders is not None:
        buyers = buyers.union(
            _build_extended_buyer_rows(
                hot_key_orders, snapshot, tables, store=materialize
            )
        )
    return buyers.select("*", snapshot.horizon.cutoff_date())


def _build_extended_buyer_rows(
    enriched_orders: DataFrame,
    snapshot: Snapshot,
    tables: OrderTables,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the core features, profiles and target for each person in ``enriched_orders``."""
    history = store(enriched_orders)
    # A task holds the buffers of every profile it joins, so join in two groups to limit memory use.
    partial_profiles = _join_on_person(
        profiles.spend_profile(history, tables),
        profiles.product_profile(history, tables),
        profiles.location_profile(history),
        build_person_targets(snapshot),
    )
    all_profiles = _join_on_person(
        profiles.compute_order_gaps(history).drop("order_count"),
        profiles.last_order_profile(history, tables).drop("last_order_id"),
        profiles.purchase_time_profile(history),
        profiles.fulfilment_profile(history).drop("order_count"),
        store(partial_profiles),
    )
    core_features = features.with_time_features(
        features.customer_features(history, tables), snapshot.horizon
    )
    return _join_on_person(
        core_features.drop("first_order_date", "last_order_date", "purchase_frequency"),
        all_profiles,
    )


def _join_on_person(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, PERSON_KEY), dfs)
