"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillscope.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Neighbours are aggregated, never collected into lists.
    """
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        bidirectional_df = edges_df.union(edges_df.select("root", "node"))
        large_star_df = (
            bidirectional_df.filter("root > node")
            .join(_find_min_neighbours(bidirectional_df), "node")
            .selectExpr("root AS node", "least(node, lowest) AS root")
        )
        min_neighbours_df = _find_min_neighbours(large_star_df)
        small_star_df = large_star_df.join(min_neighbours_df, "node").selectExpr(
            "root AS node", "lowest AS root"
        )
        edges_df = materialize(
            small_star_df.union(min_neighbours_df).filter("node != root").distinct()
        )
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return true if every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr("node", "true AS leaf").union(
        edges_df.selectExpr("root", "false")
    )
    violation_flags_df = endpoints_df.groupBy("node").agg(
        expr("any(leaf) AND count(*) > 1").alias("tangled")
    )
    return violation_flags_df.filter("tangled").isEmpty()
