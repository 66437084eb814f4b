"""Validation rules for product lines and pre-launch acceptance checks for the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    collect_set,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    sort_array,
    split,
    transform,
    when,
)

from tillscope.functions.text import is_blank, strip
from tillscope.operators.skew import lookup_join

# Maps each validation error to the required field that triggers it when blank.
REQUIRED_FIELDS = {
    "missing_code": "product_code",
    "missing_name": "product_name",
    "missing_description": "long_description",
    "missing_image": "image_urls",
}
VALIDATION_ERRORS = (*REQUIRED_FIELDS, "bad_price", "no_known_category")

# Up to nine ASCII digits, optionally followed by a decimal point and one or two digits.
PRICE_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,2})?\z"

MIN_PRODUCTS = 20
MIN_CATEGORIES = 3

MAX_INLINED_CATEGORIES = 2000


def build_category_table(category_lines: DataFrame) -> DataFrame:
    """Deduplicate categories by trimmed, non-blank name; displayed if any source line is."""
    return (
        category_lines.filter(~is_blank("category_name"))
        .groupBy(strip("category_name").alias("category_name"))
        .agg(
            F.min("category_description").alias("category_description"),
            bool_or(strip("displayed").eqNullSafe("1")).alias("is_displayed"),
        )
    )


def validate_lines(
    lines: DataFrame, categories: DataFrame, max_inlined: int = MAX_INLINED_CATEGORIES
) -> DataFrame:
    """Add each line's sorted ``known_categories`` and its validation errors as ``problems``.

    Up to ``max_inlined`` category names are inlined in the query plan as literals, which avoids
    shuffling the lines. Larger category lists fall back to a join.
    """
    error_conditions = {
        error: is_blank(field) for error, field in REQUIRED_FIELDS.items()
    } | {
        "bad_price": ~strip("price").rlike(PRICE_PATTERN).eqNullSafe(True),
        "no_known_category": array_size("known_categories") == 0,
    }
    errors = array_compact(
        array(*[when(error_conditions[name], name) for name in VALIDATION_ERRORS])
    )
    return _with_known_categories(lines, categories, max_inlined).withColumn(
        "problems", errors
    )


def explode_validation_errors(validated_lines: DataFrame) -> DataFrame:
    """Return one row per line and validation error."""
    exploded = validated_lines.select(
        "line_no", explode_outer("problems").alias("problem")
    )
    return exploded.filter("problem IS NOT NULL")


def run_acceptance_checks(
    validated_lines: DataFrame,
    categories: DataFrame,
    min_products: int = MIN_PRODUCTS,
    min_categories: int = MIN_CATEGORIES,
) -> DataFrame:
    """Check that the catalog has no validation errors and enough products and categories."""
    valid_product_code = when(array_size("problems") == 0, strip("product_code"))
    line_metrics = validated_lines.agg(
        *[
            count_if(array_contains("problems", name)).alias(name)
            for name in VALIDATION_ERRORS
        ],
        count_distinct(valid_product_code).alias("enough_products"),
    ).unpivot([], None, "check_name", "observed")
    category_metrics = categories.selectExpr(
        "'enough_categories' AS check_name", "count(*) AS observed"
    )
    passed_sql = f"""CASE check_name WHEN 'enough_products' THEN observed >= {min_products}
                                 WHEN 'enough_categories' THEN observed >= {min_categories}
                                 ELSE observed = 0 END"""
    return line_metrics.unionByName(category_metrics).withColumn(
        "passed", expr(passed_sql)
    )


def _with_known_categories(
    lines: DataFrame, categories: DataFrame, max_inlined: int
) -> DataFrame:
    raw_entries = split(coalesce("categories", lit("")), ",")
    entries = array_distinct(transform(raw_entries, lambda entry: strip(entry)))
    category_names = categories.select("category_name")
    known_names = [row.category_name for row in category_names.take(max_inlined + 1)]
    if len(known_names) <= max_inlined:
        matches = F.filter(entries, lambda entry: entry.isin(known_names))
        return lines.withColumn("known_categories", sort_array(matches))

    line_categories = lines.select("line_no", explode(entries).alias("category_name"))
    matches_by_line = (
        lookup_join(
            line_categories,
            category_names,
            "category_name",
            "left_semi",
            spread_by=["line_no"],
        )
        .groupBy("line_no")
        .agg(sort_array(collect_set("category_name")).alias("known_categories"))
    )
    return lines.join(matches_by_line, "line_no", "left").withColumn(
        "known_categories", expr("coalesce(known_categories, array())")
    )
