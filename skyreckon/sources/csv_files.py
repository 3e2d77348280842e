"""Read and write UTF-8 CSV with headers, using options that round-trip arbitrary text.

Narratives contain line breaks, so files are not splittable and each is read by a single task.
Writes therefore cap the records per file. Prefer Parquet for data that is read more than once.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyreckon.functions.columns import quoted
from skyreckon.functions.numbers import is_decimal, is_integer, is_string_column
from skyreckon.operators.normalize import coerce_types
from skyreckon.sources.files import exists, safe_overwrite_writer, require_path

# Null markers used by spreadsheet and DataFrame exports. Case-sensitive: NONE is a valid value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ISO_MICROSECONDS = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST = "MM/dd/yyyy HH:mm:ss"
RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Spark reads a quoted empty string as null unless nullValue is set to something else.
# Use a Unicode noncharacter, which should never appear in the data.
_SENTINEL_CHAR = "\ufdd0"
# Holds the raw text of rows whose field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_ragged_row"


def resolve_export_path(spark: SparkSession, export_dir: str, table_name: str) -> str:
    """Return ``<export_dir>/<table_name>`` if it exists, otherwise that path plus ``.csv``."""
    path = f"{export_dir}/{table_name}"
    return path if exists(spark, path) else f"{path}.csv"


def write_csv(
    df: DataFrame, path: str, timestamp_format: str = ISO_MICROSECONDS
) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output."""
    safe_overwrite_writer(df, path).options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=timestamp_format,
        maxRecordsPerFile=RECORDS_PER_FILE,
        # With a single column, an unquoted null or blank is an empty line, which readers skip.
        quoteAll=len(df.columns) == 1,
    ).csv(str(path))


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    timestamp_format: str = ISO_MICROSECONDS,
    keep_empty: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or value that does not match it.

    With ``keep_empty``, quoted empty fields are read as empty strings and unquoted ones as null.
    Single-column tables have no unquoted empty fields, so all their empty fields are read as null.
    """
    require_path(spark, path)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        timestampNTZFormat=timestamp_format,
        nullValue=_SENTINEL_CHAR if keep_empty and len(schema) > 1 else "",
    )
    return reader.csv(str(path))


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every column in the CSV header as a string.

    Rows with too few fields are padded with nulls. Rows with too many raise an error regardless of
    which columns are selected, since their values would otherwise be truncated or misaligned.
    """
    require_path(spark, path)
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": _SENTINEL_CHAR,
    }
    header_df = spark.read.options(**options).csv(str(path))
    if not header_df.columns:
        return header_df
    schema = StructType(
        [*header_df.schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    df = spark.read.options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    ).csv(str(path), schema)
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    delimiter_count = F.length(F.regexp_replace(corrupt_record, '"[^"]*+"|[^,]', ""))
    is_short_row = F.isnull(quoted(header_df.columns[-1])) & (
        delimiter_count < len(header_df.columns)
    )
    error_template = "A row of %s has more fields than its header: %s"
    error_expr = F.raise_error(
        F.format_string(
            error_template, F.input_file_name(), F.left(corrupt_record, F.lit(200))
        )
    )
    return df.filter(
        F.when(corrupt_record.isNull() | is_short_row, True).otherwise(error_expr)
    ).drop(_CORRUPT_RECORD_COLUMN)


def null_missing_tokens(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Replace ``MISSING_TOKENS`` with null in all string columns except those in ``keep``."""
    tokens_sql = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    select_exprs = []
    for name in df.columns:
        expr = quoted(name)
        if is_string_column(df, name) and name not in keep:
            expr = f"if({expr} IN ({tokens_sql}), NULL, {expr}) AS {expr}"
        select_exprs.append(expr)
    return df.selectExpr(*select_exprs)


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with its inferred kind and row, null and character counts.

    ``kind`` is ``empty``, ``number`` or ``text``; ``whole`` is true if all numbers are integers.
    """
    column_stats = []
    for name in df.columns:
        column = F.col(quoted(name))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(column).alias("filled"),
                F.bool_and(is_decimal(column)).alias("numeric"),
                F.bool_and(is_integer(column)).alias("whole"),
                F.sum(F.length(column)).alias("chars"),
            )
        )
    stats_df = df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("fields")
    )
    return stats_df.selectExpr("row_count", "inline(fields)").selectExpr(
        "column_name",
        "CASE WHEN filled = 0 THEN 'empty' WHEN numeric THEN 'number' ELSE 'text' END AS kind",
        "whole",
        "row_count",
        "row_count - filled AS null_count",
        "coalesce(chars, 0) AS text_chars",
    )


class InferredScan(NamedTuple):
    table: DataFrame
    # Column profiles from :func:`profile_string_columns`, used to infer the table's types.
    fields: list[Row]


def csv_scan(spark: SparkSession, path: str) -> InferredScan:
    """Read CSV with schema inference, nulling missing tokens and casting all-numeric columns.

    Types are inferred from all rows in a single pass.
    """
    strings_df = null_missing_tokens(read_csv_as_strings(spark, path))
    profiles = profile_string_columns(strings_df).collect()
    types = {
        p.column_name: "bigint" if p.whole else "double"
        for p in profiles
        if p.kind == "number"
    }
    return InferredScan(coerce_types(strings_df, types), profiles)
