"""Per-key aggregations that combine sums and means with exact distinct counts and modes.

Spark's ``mode`` keeps every distinct value of a group in one buffer. This module instead uses a
two-stage aggregation with fixed-size buffers: :func:`pre_aggregate` groups by key and counted
value, which spreads a hot key over many tasks, and :func:`finalize_partial_aggregates` reduces
those rows to one per key. Partial aggregates can be stored and merged, so a summary can be updated
incrementally without rereading earlier input.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillscope.functions import terms
from tillscope.operators.skew import repartition_unless_skewed

_ROW_COUNT_COL = "tallied_rows"

# For each measure kind: its partial aggregate functions and the SQL for its final value.
_MEASURE_KINDS = {
    "count": (("count",), "sum({name}__count)"),
    "sum": (("sum",), "coalesce(sum({name}__sum), 0)"),
    "mean": (("sum", "count"), "try_divide(sum({name}__sum), sum({name}__count))"),
    "min": (("min",), "min({name}__min)"),
    "max": (("max",), "max({name}__max)"),
    "distinct": ((), "count({of})"),
    "values": ((), "collect_list({of})"),
    "commonest": (
        (),
        "(min(struct(-{rows}, {of})) FILTER (WHERE {of} IS NOT NULL)).{of}",
    ),
}
# Equivalent SQL that aggregates the input rows directly, without pre-aggregation.
_SINGLE_PASS_SQL = {
    "count": "count({of})",
    "sum": "coalesce(sum({of}), 0)",
    "mean": "try_divide(sum({of}), count({of}))",
    "min": "min({of})",
    "max": "max({of})",
    "distinct": "bigint(size(collect_set({of})))",
    "values": "collect_set({of})",
}
_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


class Measure(NamedTuple):
    """Specification of one output column of a summary. All kinds ignore nulls.

    ``of`` is a SQL expression, or a plain column name for ``distinct`` and ``commonest``. If a key
    has no non-null values, counts and sums are 0, and null results default to the SQL literal
    ``otherwise``. ``commonest`` is the mode, with ties resolved to the smallest value.

    ``values`` collects the distinct values in no particular order. Each key's list is held in
    memory, so use it only for low-cardinality columns, such as a category.
    """

    kind: Literal[
        "count", "sum", "mean", "min", "max", "distinct", "values", "commonest"
    ]
    of: str
    otherwise: str = "NULL"


def summarise(df: DataFrame, key: str, measures: Mapping[str, Measure]) -> DataFrame:
    """Aggregate to one row per ``key``, with a column for each measure."""
    return finalize_partial_aggregates(pre_aggregate(df, key, measures), key, measures)


def summarise_repartitioned(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Measure],
    judged_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the same result as :func:`summarise`, optimized for keys that usually have few rows.

    Partial aggregates for such keys would be several times larger than the input, so they are
    used only if there is a hot key. See :func:`repartition_unless_skewed` for ``judged_by``.
    """
    repartitioned_df = repartition_unless_skewed(df, key, judged_by)
    if repartitioned_df is df:
        return summarise(df, key, measures)
    agg_exprs = [
        coalesce(_direct_aggregate_expr(m), F.expr(m.otherwise)).alias(name)
        for name, m in measures.items()
    ]
    return repartitioned_df.groupBy(key).agg(*agg_exprs)


def pre_aggregate(
    df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Pre-aggregate to one row per key and distinct value of each counted column."""
    counted_columns = _value_count_columns(measures)
    group_by, agg_specs = counted_columns, _partial_aggregate_specs(measures)
    if len(counted_columns) > 1:
        # Replicate each row once per counted column, setting the other counted columns to null.
        # Only the first copy feeds the partial aggregates, which avoids double counting.
        # Unlike grouping sets, this preserves any existing partitioning by key.
        df = df.withColumn("_copy", explode(lit(list(range(len(counted_columns))))))
        group_by = [
            F.expr(f"if(_copy = {i}, {column}, NULL) AS {column}")
            for i, column in enumerate(counted_columns)
        ]
        agg_specs = [
            (function, f"if(_copy = 0, {expr}, NULL)", name)
            for function, expr, name in agg_specs
        ]
    agg_exprs = [
        F.expr(f"{function}({expr}) AS {name}") for function, expr, name in agg_specs
    ]
    return df.groupBy(key, *group_by).agg(count("*").alias(_ROW_COUNT_COL), *agg_exprs)


def merge_partial_aggregates(
    partials_df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge a union of partial aggregates computed over disjoint sets of rows."""
    merge_exprs = [
        f"{_MERGE_FUNCTIONS[function]}({name}) AS {name}"
        for function, _, name in _partial_aggregate_specs(measures)
    ]
    return partials_df.groupBy(key, *_value_count_columns(measures)).agg(
        *map(F.expr, [f"sum({_ROW_COUNT_COL}) AS {_ROW_COUNT_COL}", *merge_exprs])
    )


def finalize_partial_aggregates(
    partials_df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Reduce partial aggregates to one row of final values per key."""
    final_exprs = [
        f"coalesce({_MEASURE_KINDS[kind][1].format(name=name, of=expr, rows=_ROW_COUNT_COL)}, {default}) AS {name}"
        for name, (kind, expr, default) in measures.items()
    ]
    return partials_df.groupBy(key).agg(*map(F.expr, final_exprs))


def _direct_aggregate_expr(measure: Measure) -> Column:
    if measure.kind != "commonest":
        return F.expr(_SINGLE_PASS_SQL[measure.kind].format(of=measure.of))
    values = collect_list(measure.of)
    counts = terms.counted(values)
    sort_keys = transform(
        counts, lambda x: struct(-x.term_count, x.term.alias("value"))
    )
    # For most keys the values are all equal or all distinct, so counting can be skipped.
    all_tied = size(array_distinct(values)).isin(1, size(values))
    return when(all_tied, array_min(values)).otherwise(array_min(sort_keys)["value"])


def _value_count_columns(measures: Mapping[str, Measure]) -> list[str]:
    """Return the columns that need per-value counts."""
    return list(
        dict.fromkeys(
            column
            for kind, column, _ in measures.values()
            if not _MEASURE_KINDS[kind][0]
        )
    )


def _partial_aggregate_specs(
    measures: Mapping[str, Measure],
) -> list[tuple[str, str, str]]:
    """Return ``(function, input expression, output column)`` for each partial aggregate."""
    return [
        (function, expr, f"{name}__{function}")
        for name, (kind, expr, _) in measures.items()
        for function in _MEASURE_KINDS[kind][0]
    ]
