from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, get_physical_plan
from tillscope.operators import skew
from tillscope.operators.summaries import (
    Measure,
    merge_partial_aggregates,
    summarise,
    summarise_repartitioned,
    finalize_partial_aggregates,
    pre_aggregate,
)

MEASURES = {
    "rows": Measure("count", "1"),
    "total": Measure("sum", "amount"),
    "mean": Measure("mean", "amount * 2"),
    "least": Measure("min", "amount"),
    "last_kind": Measure("max", "kind"),
    "amounts": Measure("distinct", "amount"),
    "kinds": Measure("distinct", "kind"),
    "usual": Measure("commonest", "kind", otherwise="'none'"),
}
BUILTIN_AGGREGATES = [
    "count(*)",
    "coalesce(sum(amount), 0)",
    "avg(amount * 2)",
    "min(amount)",
    "max(kind)",
    "count(DISTINCT amount)",
    "count(DISTINCT kind)",
    "coalesce(mode(kind, true), 'none')",
]


@pytest.fixture
def rows(spark):
    """Return rows where key 0 has only null values and other keys have nulls, duplicates and ties."""
    return spark.range(400).selectExpr(
        "id",
        "nullif(id % 23, 22) AS key",
        "if(id % 23 = 0 OR id % 7 = 0, NULL, id % 5) AS amount",
        "if(id % 23 = 0 OR id % 9 = 0, NULL, string(pmod(hash(id), 4))) AS kind",
    )


def test_summarise_matches_builtin_aggregates(rows):
    expected_df = rows.groupBy("key").agg(*map(expr, BUILTIN_AGGREGATES))
    assert_same_rows(summarise(rows, "key", MEASURES).collect(), expected_df.collect())


def test_merged_partial_aggregates_match_full_aggregation(rows):
    first_df, second_df = (
        pre_aggregate(rows.filter(predicate), "key", MEASURES)
        for predicate in ("id < 150", "id >= 150")
    )
    merged_df = finalize_partial_aggregates(
        merge_partial_aggregates(first_df.union(second_df), "key", MEASURES),
        "key",
        MEASURES,
    )
    assert_same_rows(merged_df.collect(), summarise(rows, "key", MEASURES).collect())


def test_small_groups_use_bounded_partitions_without_explode(
    rows, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PARTITION", 20)
    summary_df = summarise_repartitioned(rows, "key", MEASURES)
    assert (
        "Generate" not in get_physical_plan(summary_df)
        and summary_df.rdd.getNumPartitions() == 20
    )
    assert summary_df.dtypes == summarise(rows, "key", MEASURES).dtypes
    assert_same_rows(summary_df.collect(), summarise(rows, "key", MEASURES).collect())
