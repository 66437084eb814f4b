"""Import the manually maintained product catalog into the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    desc,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillscope.functions.text import build_image_url, strip
from tillscope.operators.ordering import top_n_per_group
from tillscope.plans.catalog.validation import build_category_table, validate_lines
from tillscope.scratch import materialize
from tillscope.sources.catalog import (
    SEPARATOR,
    read_category_file,
    read_other_product_fields,
    read_product_file,
)
from tillscope.sources.csv_files import FILE_ORDER_COLUMN, read_csv
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import PRODUCT_HEADERS, quoted

IMAGE_BASE_URL = "http://localhost:8081/product-images"

PRODUCT_VALUE_COLUMNS = (
    "product_name",
    "is_active",
    "categories",
    "price",
    "long_description",
    "image_url",
)


def write_import_file(
    spark: SparkSession, source: str, destination: str, base_url: str = IMAGE_BASE_URL
) -> str:
    """Copy the product file, converting image paths to absolute URLs so the shop can fetch them.

    Headers, line order and all other fields are preserved. Writes ``products_import`` to the
    ``destination`` directory and returns its path.
    """
    image_column = PRODUCT_HEADERS["image_urls"]
    lines_df = read_csv(
        spark,
        source,
        {image_column: "string"},
        separator=SEPARATOR,
        keep_order=True,
        keep_others=True,
    )
    rewritten_df = lines_df.withColumn(
        image_column, build_image_url(quoted(image_column), base_url)
    )
    # Materialize first: sorting samples its input, which would otherwise parse the file twice.
    ordered_df = (
        materialize(rewritten_df).orderBy(FILE_ORDER_COLUMN).drop(FILE_ORDER_COLUMN)
    )
    return OutputFolder(spark, destination).write_csv(
        "products_import", ordered_df, SEPARATOR
    )


def get_latest_products(
    validated_df: DataFrame, base_url: str = IMAGE_BASE_URL
) -> DataFrame:
    """Return the latest valid line for each product code, cast to the shop's product schema."""
    valid_df = validated_df.filter(array_size("problems") == 0).select(
        strip("product_code").alias("product_code"),
        "line_no",
        strip("product_name").alias("product_name"),
        strip("active").eqNullSafe("1").alias("is_active"),
        array_join("known_categories", ",").alias("categories"),
        strip("price").try_cast("decimal(11,2)").alias("price"),
        "long_description",
        build_image_url("image_urls", base_url).alias("image_url"),
    )
    return top_n_per_group(valid_df, "place", [desc("line_no")], ["product_code"]).drop(
        "place"
    )


class Shop:
    """The shop's persisted ``categories``, ``products`` and ``rejected_lines`` tables.

    Upserts keep the highest ``line_no`` per product regardless of arrival order, so loads are
    idempotent and lines can be imported in any number of batches, in any order.
    """

    def __init__(self, output: OutputFolder, base_url: str = IMAGE_BASE_URL) -> None:
        self._output = output
        self._base_url = base_url
        self.products = output.keyed_table("products", ["product_code"], "line_no")
        self.rejected_lines = output.keyed_table("rejected_lines", ["line_no"])

    def load_categories(self, category_lines_df: DataFrame) -> DataFrame:
        """Overwrite the category table and return it for validating product lines."""
        return self._output.write_table(
            "categories", build_category_table(category_lines_df)
        )

    def load_products(self, lines_df: DataFrame, categories_df: DataFrame) -> None:
        """Quarantine invalid lines in ``rejected_lines`` and upsert products from the valid ones."""
        validated_df = validate_lines(lines_df, categories_df)
        self.rejected_lines.upsert(_get_rejected_lines(validated_df))
        self.products.upsert(get_latest_products(validated_df, self._base_url))


def import_files(
    spark: SparkSession,
    product_file: str,
    category_file: str,
    output_dir: str,
    base_url: str = IMAGE_BASE_URL,
) -> DataFrame:
    """Upsert a product file into the shop and return all products with their change status.

    A product's ``change_kind`` is 'inserted', 'updated', 'unchanged', or 'kept' if the file has no
    valid line for it. Only inserts and updates are written, so reimporting a file leaves the
    products unchanged. The n-th import writes its import file, rejected lines and change report
    to ``imports/<n>``.
    """
    output = OutputFolder(spark, output_dir)
    shop = Shop(output, base_url)
    # Validate the raw file: in the import file, a missing image has already been replaced by a URL.
    lines_df = read_product_file(spark, product_file)
    validated_df = validate_lines(
        lines_df, shop.load_categories(read_category_file(spark, category_file))
    )
    incoming_df = get_latest_products(validated_df, base_url)

    version = shop.products.latest_version()
    existing_df = incoming_df.limit(0) if version is None else shop.products.read()
    reports = OutputFolder(
        spark, output.path(f"imports/{1 if version is None else version + 2}")
    )
    import_file = write_import_file(spark, product_file, reports.root, base_url)
    reports.write_table("rejected_lines", _get_rejected_lines(validated_df))
    incoming_df = incoming_df.join(
        read_other_product_fields(spark, import_file), "line_no"
    )
    change_report_df = reports.write_table(
        "change_report", _detect_changes(incoming_df, existing_df)
    )

    (last_line_no,) = existing_df.agg(zeroifnull(F.max("line_no"))).first()
    changed_df = change_report_df.filter("change_kind != 'unchanged'")
    line_no = (col("line_no") + last_line_no).alias("line_no")
    shop.products.upsert(
        changed_df.select("product_code", line_no, *PRODUCT_VALUE_COLUMNS)
    )

    unmatched_df = existing_df.join(
        change_report_df, "product_code", "left_anti"
    ).withColumns({"change_kind": lit("kept"), "previous_price": col("price")})
    return change_report_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
        "line_no"
    )


def _get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(array_size("problems") > 0).drop("known_categories")


def _detect_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    previous_df = existing_df.select(
        "product_code", struct(*PRODUCT_VALUE_COLUMNS).alias("before")
    )
    change_kind = (
        when(col("before").isNull(), "inserted")
        .when(col("before").eqNullSafe(struct(*PRODUCT_VALUE_COLUMNS)), "unchanged")
        .otherwise("updated")
    )
    return incoming_df.join(previous_df, "product_code", "left").select(
        "product_code",
        "line_no",
        *PRODUCT_VALUE_COLUMNS,
        change_kind.alias("change_kind"),
        col("before.price").alias("previous_price"),
        "other_fields",
    )
