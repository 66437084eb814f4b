"""Read and write the three manually maintained catalog files (semicolon-delimited CSV).

Every field is read as a string to preserve values like a price of ``49.90`` or a code of ``007``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillscope.sources.csv_files import FILE_ORDER_COLUMN, with_line_numbers, read_csv
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import (
    CATEGORY_HEADERS,
    COMMENT_HEADERS,
    PRODUCT_HEADERS,
    quoted,
)

SEPARATOR = ";"


def read_catalog_file(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read the fields in ``headers`` under their column names, plus ``FILE_ORDER_COLUMN``."""
    column_types = dict.fromkeys(headers.values(), "string")
    raw_df = read_csv(spark, path, column_types, separator=SEPARATOR, keep_order=True)
    return raw_df.toDF(*headers, FILE_ORDER_COLUMN)


def write_catalog_file(
    output: OutputFolder, name: str, df: DataFrame, headers: Mapping[str, str]
) -> str:
    """Write the columns in ``headers`` under their CSV headers and return the output path."""
    return output.write_csv(
        name, df.select(*headers).toDF(*headers.values()), SEPARATOR
    )


def read_product_file(spark: SparkSession, path: str) -> DataFrame:
    """Read product rows, numbered in file order. A higher ``line_no`` is a later revision."""
    return with_line_numbers(read_catalog_file(spark, path, PRODUCT_HEADERS), "line_no")


def read_other_product_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read a product file's non-standard columns into an ``other_fields`` map per ``line_no``."""
    raw_df = read_csv(
        spark, path, {}, separator=SEPARATOR, keep_order=True, keep_others=True
    )
    extra_columns = [
        name
        for name in raw_df.columns
        if name not in (*PRODUCT_HEADERS.values(), FILE_ORDER_COLUMN)
    ]
    field_map = create_map(
        *(expr for name in extra_columns for expr in (lit(name), quoted(name)))
    )
    mapped_df = raw_df.select(
        FILE_ORDER_COLUMN, field_map.cast("map<string, string>").alias("other_fields")
    )
    return with_line_numbers(mapped_df, "line_no")


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read category rows."""
    return read_catalog_file(spark, path, CATEGORY_HEADERS).drop(FILE_ORDER_COLUMN)


def read_comment_file(spark: SparkSession, path: str) -> DataFrame:
    """Read customers' product comments, assigning ``comment_id`` in file order."""
    return with_line_numbers(
        read_catalog_file(spark, path, COMMENT_HEADERS), "comment_id"
    )
