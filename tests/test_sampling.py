from __future__ import annotations

import math
from collections import Counter
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_stratified_holdout, collect_by_key, get_physical_plan
from tillscope.operators import sampling
from tillscope.plans.purchase.queries import (
    customer_holdout_folds,
    person_holdout_split,
)

CLASS_SIZES = st.dictionaries(st.integers(0, 3), st.integers(1, 10**12), min_size=1)


def create_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).selectExpr(
        "id", f"int(id >= {negatives}) AS label"
    )


def assert_balanced(counts):
    assert max(counts) - min(counts) <= 1


@settings(database=None)
@given(CLASS_SIZES)
def test_quotas_sum_to_holdout_size_and_match_class_proportions(sizes):
    total = sum(sizes.values())
    holdout_size = -(-total // 5)
    quotas = sampling.allocate_holdout_quotas(sizes)
    assert sum(quotas.values()) == holdout_size
    assert all(
        quotas[label] - holdout_size * size // total in (0, 1)
        for label, size in sizes.items()
    )


def test_quotas_use_largest_remainder_method():
    assert sampling.allocate_holdout_quotas({0: 29_262, 1: 1_466}) == {0: 5_853, 1: 293}


@settings(database=None)
@given(CLASS_SIZES)
def test_folds_are_balanced_per_class_and_overall(sizes):
    folds = sampling.compute_fold_sizes(sizes)
    assert {label: sum(fold_sizes) for label, fold_sizes in folds.items()} == sizes
    for fold_sizes in [
        *folds.values(),
        [sum(fold) for fold in zip(*folds.values(), strict=True)],
    ]:
        assert_balanced(fold_sizes)


@pytest.mark.parametrize(("smallest", "folds"), [(1, 2), (3, 3), (900, 5)])
def test_smallest_class_determines_fold_count(smallest, folds):
    assert len(sampling.compute_fold_sizes({0: 1000, 1: smallest})[0]) == folds


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (1, 1), (9, 1), (7, 4), (30_001, 1_237)]
)
def test_holdout_and_folds_have_exact_sizes(spark, sizes):
    rows = sampling.holdout_with_folds(
        create_labelled_df(spark, *sizes), "id", "label"
    ).collect()
    assert_stratified_holdout([(row.label, row.split) for row in rows])
    assert all((row.fold is None) == (row.split == "test") for row in rows)
    train_counts = Counter(row.label for row in rows if row.split == "train")
    actual_counts = Counter((row.label, row.fold) for row in rows)
    for label, fold_sizes in sampling.compute_fold_sizes(train_counts).items():
        assert [
            actual_counts[label, fold] for fold in range(len(fold_sizes))
        ] == fold_sizes


def test_holdout_depends_only_on_seed(spark):
    def get_holdout_ids(df, split_fn=sampling.stratified_holdout, **options):
        return {
            row.id
            for row in split_fn(df, "id", "label", **options)
            .filter("split = 'test'")
            .collect()
        }

    df = create_labelled_df(spark, 2000, 2000)
    holdout_ids = get_holdout_ids(df)
    assert (
        get_holdout_ids(df.repartition(5))
        == holdout_ids
        == get_holdout_ids(df, sampling.holdout_with_folds)
    )
    assert len(get_holdout_ids(df, seed=43) & holdout_ids) == pytest.approx(
        len(holdout_ids) / 5, rel=0.3
    )
    assert fmean(row_id % 2000 for row_id in holdout_ids) == pytest.approx(
        1000, abs=4 * 577 / math.sqrt(800)
    )


def test_split_assignment_does_not_shuffle(spark):
    split_df = sampling.stratified_holdout(
        create_labelled_df(spark, 50, 50), "id", "label"
    )
    assert "Exchange" not in get_physical_plan(split_df)


def test_ordered_folds_handle_class_smaller_than_fold_count(spark):
    rows = sorted(
        sampling.assign_ordered_folds(
            create_labelled_df(spark, 7, 2), "id", "label", 3
        ).collect()
    )
    assert [row.fold for row in rows] == [0, 0, 0, 1, 1, 2, 2, 0, 1]


def test_accounts_of_same_person_share_split(spark, awkward_dir):
    accounts = collect_by_key(
        person_holdout_split(spark, awkward_dir), "customer_id"
    ).values()
    people = {(row.customer_unique_id, row.target, row.split) for row in accounts}
    assert (
        len(people) == len({row.customer_unique_id for row in accounts}) < len(accounts)
    )
    assert_stratified_holdout([person[1:] for person in people])
