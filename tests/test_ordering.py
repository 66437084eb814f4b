from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan
from tillscope.operators.ordering import (
    top_n_per_group,
    with_running_totals,
    top_n_rows,
    with_row_number,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Create many small groups and two large ones (one null-keyed) that span range partitions."""
    group_expr = "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN NULL ELSE id % 100 END AS grp"
    return spark.range(3000).selectExpr(
        "id", group_expr, "id % 4 AS tied", "id % 11 - 5 AS amount"
    )


@pytest.mark.parametrize("group_by", [[], ["grp"]])
def test_running_totals_match_window_sums(rows, group_by):
    order_by = [desc("tied"), "id"]
    window = Window.partitionBy(*group_by)
    expected_df = rows.select(
        "*", *[F.sum("amount").over(w) for w in (window.orderBy(*order_by), window)]
    )
    totals_df = with_running_totals(rows, order_by, {"amount": "amount"}, group_by)
    assert_same_rows(totals_df.collect(), expected_df.collect())


def test_global_row_numbering_uses_multiple_partitions(rows):
    numbered_df = with_row_number(rows, "position", ["id"]).withColumn(
        "task", spark_partition_id()
    )
    result = numbered_df.collect()
    assert all(row.position == row.id + 1 for row in result)
    assert len({row.task for row in result}) >= 4


def test_top_n_per_group_applies_limit_before_shuffle(rows):
    top_df = top_n_per_group(rows, "place", ["id"], ["grp"], count=2)
    assert [
        row.id for row in top_df.filter("grp IS NULL").orderBy("place").collect()
    ] == [1, 4]
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("Exchange")[1]


def test_top_n_rows_avoids_global_sort(rows):
    top_df = top_n_rows(rows, "place", [desc("tied"), "id"], 3)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert [(row.place, row.id) for row in top_df.collect()] == [
        (1, 3),
        (2, 7),
        (3, 11),
    ]
