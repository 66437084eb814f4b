from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from tests.support import collect_by_key
from tillscope.operators import profiling
from tillscope.sources.tables import create_literal_table


def test_describe_numeric_matches_numpy(spark, as_on_a_cluster):
    # The large offset would cause catastrophic cancellation in a one-pass sum-of-squares variance.
    values = 1e9 + np.random.default_rng(1).exponential(size=502).round(1)
    df = create_literal_table(
        spark, zip([*values, None, float("nan")]), "`odd.name` double"
    )
    (row,) = profiling.describe_numeric(df, ["odd.name"]).collect()
    assert row.value_count == 502
    assert row.std_value == pytest.approx(values.std(ddof=1))
    assert row.mean_value == pytest.approx(values.mean(), abs=1e-5)
    assert row[4:] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), abs=1e-6
    )


def test_profile_handles_constant_single_value_and_all_null_columns(spark):
    df = create_literal_table(
        spark,
        [
            (0.1, 5, None, None, "b"),
            (0.1, None, None, None, "a"),
            (0.1, None, None, None, None),
        ],
        "constant double, single int, no_number int, no_text string, tied string",
    )
    profile = collect_by_key(profiling.profile_table(df), "column_name")
    assert (profile["constant"].mean_value, profile["constant"].std_value) == (0.1, 0)
    assert (profile["single"].p25, profile["single"].std_value) == (5, None)
    assert profile["no_number"][1:] == profile["no_text"][1:] == (0, *[None] * 10)
    assert profile["tied"][1:5] == (2, 2, "a", 1)


def test_empty_table_profile_has_one_row_per_column(spark):
    df = create_literal_table(spark, [], "a int, b double")
    assert [row.value_count for row in profiling.profile_table(df).collect()] == [0, 0]
    assert sorted(profiling.count_missing_values(df).collect()) == [
        ("a", "int", 0, 1),
        ("b", "double", 0, 2),
    ]
    correlations = profiling.correlations(df, ["a", "b"]).collect()
    assert [row[2:] for row in correlations] == [(0, None)] * 4


def test_pre_epoch_timestamp_stats_are_floored_to_seconds(spark):
    rows = [(datetime(1969, 12, 31, 23, 59, second), None) for second in (56, 59)]
    df = create_literal_table(spark, rows, "at timestamp_ntz, never timestamp_ntz")
    stats = collect_by_key(profiling.describe_timestamps(df, df.columns), "column_name")
    assert [timestamp.second for timestamp in stats["at"][2:]] == [
        57,
        56,
        56,
        57,
        58,
        59,
    ]
    assert stats["never"][1:] == (0, *[None] * 6)


def test_correlations_use_pairwise_complete_rows(spark):
    values = [(1, 2.0, 0.1), (2, 1.0, 0.1), (3, 7.0, 0.1), (9, None, 4.0)]
    df = create_literal_table(spark, values, "a int, b double, c double")
    cells = collect_by_key(
        profiling.correlations(df, df.columns), "column_a", "column_b"
    )
    assert cells["a", "b"][2:] == pytest.approx(
        (3, np.corrcoef([1, 2, 3], [2, 1, 7])[0, 1])
    )
    assert cells["b", "a"][2:] == cells["a", "b"][2:]
    assert cells["b", "c"][2:] == (3, None)
    assert cells["c", "c"][2:] == (4, 1)


@pytest.mark.parametrize("values", [[3, 3, 3], [0, 1, 2, 5, 6, 7, 8]])
def test_histogram_matches_numpy(spark, values):
    bins = sorted(
        profiling.histogram(
            create_literal_table(spark, zip(values), "v int"), "v", 4
        ).collect()
    )
    counts, edges = np.histogram(values, 4)
    assert [row.row_count for row in bins] == counts.tolist()
    assert [row.lower_edge for row in bins] + [bins[-1].upper_edge] == edges.tolist()


def test_balanced_weights_cover_only_observed_classes(spark):
    def collect_class_balance(*labels):
        return sorted(
            profiling.class_balance(
                create_literal_table(spark, zip(labels), "y int"), "y"
            ).collect()
        )

    assert collect_class_balance(0, 0, 0, 1) == [(0, 3, 0.75, 4 / 6), (1, 1, 0.25, 2)]
    assert collect_class_balance(1, 1) == [(1, 2, 1, 1)]
