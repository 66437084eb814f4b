"""Lossless reading and writing of UTF-8 CSV files with a header.

By default, Spark escapes quotes with backslashes, trims values on write and resolves columns by
position. The exports escape quotes by doubling them, contain significant whitespace and have no
fixed column order.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, nullif, regexp_replace

from tillscope.operators.ordering import sort_with_row_number
from tillscope.scratch import materialize
from tillscope.sources.schemas import to_ddl, quoted

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FILE_ORDER_COLUMN = "file_order"
_CR = "\r"


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    *,
    optional: Collection[str] = (),
    separator: str = ",",
    multi_line: bool = True,
    keep_order: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """Read the columns in ``column_types`` (header name to type) from a CSV file or directory.

    Empty fields and values that cannot be cast become null; no rows are dropped. Columns in
    ``optional`` may be missing from the file, in which case they are omitted from the result.

    ``multi_line`` allows line breaks inside quotes. Files are still split across tasks if every
    line is a complete record; otherwise one task parses each file and the rows are repartitioned.
    ``keep_order`` adds ``FILE_ORDER_COLUMN``, a sort key for file name and line. ``keep_others``
    retains undeclared columns as strings and returns all columns in file order.

    Lines may end in LF or CRLF, even within one file. Mixed line endings are rejected only if a
    quoted value at the end of a line ends in CR, which is indistinguishable from the CR of a CRLF.
    """
    options = {
        **CSV_OPTIONS,
        "sep": separator,
        "multiLine": multi_line,
        # Fail on mismatched headers across files instead of silently misaligning columns.
        "enforceSchema": "false",
    }
    try:
        raw_df = (_read_multi_line_fields if multi_line else _read_raw_fields)(
            spark, path, options
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no file at {path}.") from error
        raise
    header = raw_df.columns[:-1]
    missing = [
        name for name in column_types if name not in header and name not in optional
    ]
    if missing:
        raise ValueError(f"{path} lacks these columns: {', '.join(missing)}")

    if keep_others:
        column_types = {name: column_types.get(name, "string") for name in header}
    cast_exprs = [
        _try_cast_sql(name, data_type)
        for name, data_type in column_types.items()
        if name in header
    ]
    return raw_df.selectExpr(*cast_exprs, *([FILE_ORDER_COLUMN] if keep_order else []))


def with_line_numbers(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Replace ``FILE_ORDER_COLUMN`` with a leading line number column counting from ``start``."""
    data_columns = [
        quoted(column) for column in df.columns if column != FILE_ORDER_COLUMN
    ]
    numbered_df = sort_with_row_number(materialize(df), name, [FILE_ORDER_COLUMN])
    return numbered_df.select((col(name) + (start - 1)).alias(name), *data_columns)


def _try_cast_sql(name: str, data_type: str) -> str:
    column = quoted(name)
    if data_type == "string":
        return column
    # Tools that lack nullable integers export 3 as "3.0".
    value_sql = (
        rf"regexp_replace({column}, r'\.0+$', '')"
        if data_type.endswith("int")
        else column
    )
    return f"try_cast({value_sql} AS {data_type}) AS {column}"


def _read_raw_fields(spark: SparkSession, path: str, options: Mapping) -> DataFrame:
    """Read every column as a string and append ``FILE_ORDER_COLUMN``."""
    header = spark.read.options(**options).csv(path).columns
    if not header:
        raise ValueError(f"{path} has no header.")
    raw_df = (
        spark.read.options(**options)
        .schema(to_ddl(dict.fromkeys(header, "string")))
        .csv(path)
    )
    sort_key_sql = (
        "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()"
    )
    return raw_df.selectExpr("*", f"struct({sort_key_sql}) AS {FILE_ORDER_COLUMN}")


def _read_multi_line_fields(
    spark: SparkSession, path: str, options: Mapping
) -> DataFrame:
    """Parse line by line if a scan shows it is safe; otherwise parse whole files and repartition."""
    lines_df = spark.read.text(path, lineSep="\n")
    is_crlf = any(line.value.endswith(_CR) for line in lines_df.take(1))
    if lines_df.filter(
        ~_is_complete_record(col("value"), options["sep"], is_crlf)
    ).isEmpty():
        return _read_raw_fields(spark, path, {**options, "multiLine": False})
    raw_df = _read_whole_file_fields(spark, path, options, lines_df, is_crlf)
    num_splits = lines_df.rdd.getNumPartitions()
    return (
        raw_df.repartition(num_splits)
        if raw_df.rdd.getNumPartitions() < num_splits
        else raw_df
    )


def _is_complete_record(line: Column, separator: str, is_crlf: bool) -> Column:
    """Check whether a line parses the same on its own as it does within its file.

    An even quote count is not enough, since a quote inside an unquoted value is a literal.
    Line-based parsing would also split on a bare CR and skip whitespace-only records.
    """
    sep_regex = "".join(rf"\x{{{ord(character):x}}}" for character in separator)
    field_regex = rf'(?:"(?:[^"\r]++|"")*+"|[^"\r{sep_regex}]*+)'
    is_record = line.rlike(
        rf"\A{field_regex}(?:{sep_regex}{field_regex})*+\r?\z"
    ) & line.rlike(r"[^\x00-\x20]")
    return is_record | line.isin("", _CR if is_crlf else "")


def _read_whole_file_fields(
    spark: SparkSession, path: str, options: Mapping, lines_df: DataFrame, is_crlf: bool
) -> DataFrame:
    """Split records on LF and strip a preceding CR; auto-detection would rewrite quoted CRLF."""
    raw_df = _read_raw_fields(spark, path, {**options, "lineSep": "\n"})
    *header, _ = raw_df.columns
    columns = [col(quoted(name)) for name in header]
    if is_crlf:
        blank_line = array(lit(_CR), *[lit(None)] * (len(header) - 1))
        raw_df = raw_df.filter(~array(*columns).eqNullSafe(blank_line))

    quoted_cr_count = lines_df.filter(col("value").rlike(r'\r"\r?\z')).count()
    if not quoted_cr_count:
        last_column = nullif(regexp_replace(columns[-1], r"\r\z", ""), lit(""))
        return raw_df.select(
            *columns[:-1],
            last_column.alias(header[-1].removesuffix(_CR)),
            FILE_ORDER_COLUMN,
        )
    if is_crlf:
        crlf_df = _read_raw_fields(spark, path, {**options, "lineSep": "\r\n"})
        if crlf_df.count() == raw_df.count():
            return crlf_df
    elif raw_df.filter(columns[-1].endswith(_CR)).count() <= quoted_cr_count:
        return raw_df
    raise ValueError(f"{path} mixes line endings and has values that end in CR.")
