"""Read the six order tables from CSV or Parquet, parsing timestamps and replacing NaN with null."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillscope.functions.times import parse_time
from tillscope.sources import files
from tillscope.sources.csv_files import read_csv
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import ORDER_TIME_COLUMNS, REVIEW_TIME_COLUMNS, SCHEMAS
from tillscope.sources.tables import read_table

# Maps each table name to the name of its CSV export.
EXPORT_NAMES = {
    "shop_customers": "customers",
    "shop_orders": "orders",
    "order_items": "order_items",
    "shop_products": "products",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
}
EXPORT_PATTERN = "{name}.csv"

# Exports may omit any product attribute and any timestamp except the purchase timestamp.
OPTIONAL_COLUMNS = frozenset(
    [*ORDER_TIME_COLUMNS, *REVIEW_TIME_COLUMNS, *SCHEMAS["shop_products"]]
) - {"order_purchase_timestamp", "product_id"}

_TIME_COLUMNS = {
    "shop_orders": ORDER_TIME_COLUMNS,
    "order_reviews": REVIEW_TIME_COLUMNS,
}


class OrderTables:
    """Typed order tables, each loaded lazily through ``read_raw(table_name)``."""

    def __init__(self, read_raw: Callable[[str], DataFrame]) -> None:
        self._read_raw = read_raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> OrderTables:
        """Load the tables from a Parquet data directory."""
        # Features depend on which product attributes exist, so infer that schema from the files.
        return cls(
            lambda table: read_table(spark, data_dir, table, table != "shop_products")
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        data_dir: str,
        pattern: str = EXPORT_PATTERN,
        multi_line: bool = False,
    ) -> OrderTables:
        """Load the six comma-delimited exports, reporting any missing ones in a single error.

        ``pattern`` formats a name from ``EXPORT_NAMES`` as a file or directory name. The exports
        contain no free text, so by default large files are split across tasks at line boundaries;
        set ``multi_line`` if quoted values can contain line breaks.
        """
        paths = {
            table: f"{data_dir}/{pattern.format(name=name)}"
            for table, name in EXPORT_NAMES.items()
        }
        missing_paths = [
            path for path in paths.values() if not files.exists(spark, path)
        ]
        if missing_paths:
            raise FileNotFoundError(
                f"Missing order exports: {', '.join(missing_paths)}"
            )
        return cls(
            lambda table: read_csv(
                spark,
                paths[table],
                SCHEMAS[table],
                optional=OPTIONAL_COLUMNS,
                multi_line=multi_line,
            )
        )

    def converted(self) -> OrderTables:
        """Return the tables, each staged as Parquet in the scratch directory on first use.

        Jobs that read the CSV exports repeatedly then parse them once and get column pruning.
        """

        @cache
        def convert_to_parquet(name: str) -> DataFrame:
            typed_df = self.table(name)
            return OutputFolder(typed_df.sparkSession).write_table(name, typed_df)

        return OrderTables(convert_to_parquet)

    def purchased_between(self, start: date, end: date) -> OrderTables:
        """Return the tables with orders filtered to purchase timestamps in ``[start, end)``.

        Valid timestamp strings sort chronologically, so the filter is applied before parsing and
        is pushed down to the scan.
        """

        def read_filtered(name: str) -> DataFrame:
            raw_df = self._read_raw(name)
            purchased_at = col("order_purchase_timestamp")
            in_range = (purchased_at >= start.isoformat()) & (
                purchased_at < end.isoformat()
            )
            return raw_df.filter(in_range) if name == "shop_orders" else raw_df

        return OrderTables(read_filtered)

    def table(self, name: str) -> DataFrame:
        """Read a table and parse its timestamps; NaN and missing or invalid times become null."""
        raw_df = self._read_raw(name)
        column_types = dict(raw_df.dtypes)
        conversions = {
            column: expr(f"nanvl({column}, NULL)")
            for column in SCHEMAS[name]
            if column_types.get(column) == "double"
        }
        for column in _TIME_COLUMNS.get(name, ()):
            if column not in column_types:
                conversions[column] = lit(None).cast("timestamp_ntz")
            elif column_types[column] == "string":
                conversions[column] = parse_time(col(column))
        return raw_df.withColumns(conversions)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per account, with the person it belongs to."""
        return self.table("shop_customers")

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.table("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return self.table("order_items")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("shop_products")

    @cached_property
    def payments(self) -> DataFrame:
        """One row per order payment."""
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        """One row per order review score."""
        return self.table("order_reviews")
