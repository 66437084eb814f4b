"""Check that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import collect_by_key
from tillscope.operators import sketches
from tillscope.plans.orders import queries as orders
from tillscope.sources.tables import create_literal_table


def assert_within_rank_error(row, values):
    values = np.array([value for value in values if value is not None], dtype=float)
    assert row.value_count == len(values)
    for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values > estimate).sum() <= (1 - quantile + 0.001) * len(values) + 1


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 0.0005 * total
    } <= set(estimates)
    assert estimates
    for value, row in estimates.items():
        assert row.total_count == total
        assert exact_counts[value] >= 0.0004 * total
        assert 0 <= row.count_estimate - exact_counts[value] <= 0.0001 * total


def test_approx_quartiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr("pow(pmod(hash(id), 100000), 2) AS v")
    (row,) = sketches.approx_quartiles(df, ["v"]).collect()
    assert_within_rank_error(row, df.toArrow()["v"].to_pylist())


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = create_literal_table(
        spark, [("", None), ("a", None), ("A", None)], "some string, none string"
    )
    counts = sorted(sketches.approx_distinct_counts(df, df.columns).collect())
    assert counts == [("none", 0, 0), ("some", 3, 3)]


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "string(if(id % 4 = 0, int(sqrt(pmod(hash(id), 250000))), id + 1000)) AS v"
    )
    df = spark.range(0, 600_000, numPartitions=3).selectExpr(value_expr)
    exact_counts = df.toArrow().to_pandas()["v"].value_counts().to_dict()
    assert_frequency_estimates(
        collect_by_key(sketches.approx_frequent_values(df, "v"), "v"), exact_counts
    )


def test_frequent_values_rejects_error_greater_than_support(spark):
    with pytest.raises(ValueError, match="smaller than the support"):
        sketches.approx_frequent_values(spark.range(1), "id", support=0.01, error=0.02)
