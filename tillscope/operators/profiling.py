"""Exact column-level profiling statistics.

All columns are profiled together: the table is unpivoted and aggregated to one row per column and
distinct value, and quartiles are computed from cumulative counts over those rows. Unlike
``percentile``, this never holds all values of a column in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, least, lit
from pyspark.sql.types import NumericType

from tillscope.functions.times import from_epoch_seconds, to_epoch_seconds
from tillscope.operators.ordering import with_running_totals, top_n_rows
from tillscope.scratch import materialize
from tillscope.sources.schemas import quoted
from tillscope.sources.tables import create_literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot to ``(column_name, value)``, dropping nulls and NaN."""
    if not columns:
        return create_literal_table(
            df.sparkSession, [], f"column_name string, value {data_type}"
        )
    values_df = df.selectExpr(
        *[f"cast({name} AS {data_type})" for name in map(quoted, columns)]
    )
    has_value = "value IS NOT NULL" + (
        " AND NOT isnan(value)" if data_type == "double" else ""
    )
    return (
        values_df.toDF(*columns)
        .unpivot([], None, "column_name", "value")
        .filter(has_value)
    )


def include_empty_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with a ``value_count`` of 0 for each column that has no values."""
    names_df = create_literal_table(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna({"value_count": 0})


def value_counts(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Count each distinct value per column, returning ``(column_name, value, count)``."""
    return (
        unpivot_columns(df, columns, data_type).groupBy("column_name", "value").count()
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per column."""
    cumulative_df = with_running_totals(
        value_counts(df, columns, "double"),
        order_by=["value"],
        amounts={"count": "count", "sum": "value * count"},
        group_by=["column_name"],
    )
    squared_deviations = (
        "if(count = count_in_all, 0, count * pow(value - sum_in_all / count_in_all, 2))"
    )
    stats_df = cumulative_df.groupBy("column_name").agg(
        expr("sum(count) AS value_count"),
        expr(
            "max(if(count = count_in_all, value, sum_in_all / count_in_all)) AS mean_value"
        ),
        expr(
            f"sqrt(try_divide(sum({squared_deviations}), sum(count) - 1)) AS std_value"
        ),
        expr("min(value) AS min_value"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        expr("max(value) AS max_value"),
    )
    return include_empty_columns(stats_df, columns)


def describe_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, min, max and interpolated quartiles per column, floored to seconds."""
    seconds_df = df.select(
        *[to_epoch_seconds(col(quoted(name))).alias(name) for name in columns]
    )
    cumulative_df = with_running_totals(
        value_counts(seconds_df, columns, "bigint"),
        ["value"],
        {"count": "count"},
        ["column_name"],
    )
    # Sum as decimal: a sum of epoch seconds can overflow bigint and loses precision as a double.
    total = "sum(cast(value AS decimal(12, 0)) * count)"
    mean = expr(f"({total} - pmod({total}, sum(count))) div sum(count)")
    stats_df = cumulative_df.groupBy("column_name").agg(
        expr("sum(count) AS value_count"),
        from_epoch_seconds(mean).alias("mean_time"),
        from_epoch_seconds(F.min("value")).alias("min_time"),
        *[
            from_epoch_seconds(_quantile(probability)).alias(name)
            for name, probability in QUARTILES.items()
        ],
        from_epoch_seconds(F.max("value")).alias("max_time"),
    )
    return include_empty_columns(stats_df, columns)


def _quantile(probability: float) -> Column:
    """Interpolate the value at zero-based rank ``probability * (n - 1)`` from cumulative counts."""
    position = f"{probability}D * (count_in_all - 1)"
    lower = f"min(value) FILTER (WHERE count_so_far > floor({position}))"
    upper = f"min(value) FILTER (WHERE count_so_far > ceil({position}))"
    delta = f"if({upper} = {lower}, 0, {upper} - {lower})"
    return expr(f"{lower} + {delta} * max({position} - floor({position}))")


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, distinct count and mode per column, with values cast to string.

    Ties for the mode resolve to the smallest value.
    """
    stats_df = (
        value_counts(df, columns, "string")
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS value_count"),
            expr("count(*) AS distinct_count"),
            expr("min(struct(-count, value)).value AS top_value"),
            expr("max(count) AS top_count"),
        )
    )
    return include_empty_columns(stats_df, columns)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, treating non-numeric columns as categorical."""
    numeric_columns = get_numeric_columns(df)
    categorical_df = describe_categorical(
        df, [name for name in df.columns if name not in numeric_columns]
    )
    return categorical_df.unionByName(
        describe_numeric(df, numeric_columns), allowMissingColumns=True
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count, ranked by descending null count."""
    counts_df = df.selectExpr(
        *[f"count_if({name} IS NULL)" for name in map(quoted, df.columns)]
    )
    null_counts_df = counts_df.toDF(*df.columns).unpivot(
        [], None, "column_name", "null_count"
    )
    types_df = create_literal_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    order_by = [desc("null_count"), "column_name"]
    return top_n_rows(
        types_df.join(null_counts_df, "column_name"),
        "missing_rank",
        order_by,
        len(df.columns),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both have a value.

    The coefficient is null if either column is constant on those rows.
    """
    value_exprs = [f"nanvl(cast({quoted(name)} AS double), NULL)" for name in columns]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    stack_args = ", ".join(
        f"{pair_id}, {value_exprs[a]}, {value_exprs[b]}"
        for pair_id, (a, b) in enumerate(pairs)
    )
    coefficient = "try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))"
    stats_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (couple, x, y)")
        .dropna()
        .groupBy("couple")
        .agg(
            expr("count(*) AS pair_count"),
            expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {coefficient}, NULL) AS correlation"
            ),
        )
    )
    cells = [
        (pair_id, columns[first], columns[second])
        for pair_id, (a, b) in enumerate(pairs)
        for first, second in {(a, b), (b, a)}
    ]
    matrix_df = create_literal_table(
        df.sparkSession, cells, "couple int, column_a string, column_b string"
    )
    return (
        matrix_df.join(stats_df, "couple", "left")
        .drop("couple")
        .fillna({"pair_count": 0})
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count values in equal-width bins between the min and max, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column
    uses a range of width 1. The result is empty if the column has no values.
    """
    counts_df = materialize(value_counts(df, [column], "double"))
    low, high = counts_df.selectExpr("min(value)", "max(value)").first()
    num_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - 0.5, (low or 0) + 0.5
    width = high - low
    # Multiply before dividing so that an integer exactly on a bin edge falls in the upper bin.
    bin_no = least(floor((col("value") - low) * bins / width), lit(bins - 1))
    bin_counts_df = counts_df.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        expr("sum(count) AS row_count")
    )
    edges_df = create_literal_table(
        df.sparkSession,
        [
            (i, low + i * width / bins, low + (i + 1) * width / bins)
            for i in range(num_output_bins)
        ],
        "bin_no int, lower_edge double, upper_edge double",
    )
    return edges_df.join(bin_counts_df, "bin_no", "left").fillna({"row_count": 0})


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the row count, proportion and balanced class weight for each class of a 0/1 label."""
    return (
        df.selectExpr(
            f"count_if({label} = 0) AS zeros", f"count_if({label} = 1) AS ones"
        )
        .selectExpr(
            "stack(2, 0, zeros, 1, ones) AS (class_label, row_count)",
            "zeros + ones AS total",
            "sign(zeros) + sign(ones) AS classes",
        )
        .filter("row_count > 0")
        .selectExpr(
            "class_label",
            "row_count",
            "row_count / total AS class_share",
            "total / (classes * row_count) AS balanced_weight",
        )
    )


def preview(df: DataFrame, key: str, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``."""
    return df.orderBy(key).limit(num_rows)
