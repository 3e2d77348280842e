"""Load the accident tables from any supported source or format."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.columns import quoted, row_hash
from skyreckon.operators.joins import lookup
from skyreckon.operators.normalize import coerce_types, parse_dates
from skyreckon.operators.ordering import running_totals, sort_and_number
from skyreckon.runtime import materialize_as_parquet
from skyreckon.sources import files
from skyreckon.sources.csv_files import read_csv_as_strings, null_missing_tokens
from skyreckon.sources.stored import StoredTable

Source = DataFrame | str

# Date formats used in CSV exports of the master table.
RECORD_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.S",
    "yyyy-MM-dd",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss.S",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without adding missing columns.

    For known tables, columns stored with a different type are cast to the declared type.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = aviation.TABLE_SCHEMAS.get(name, {})
    files.require_path(spark, path)
    df = spark.read.parquet(path)
    types = {c: schema[c] for c, dtype in df.dtypes if schema.get(c, dtype) != dtype}
    return coerce_types(df, types) if types else df


def write_table(df: DataFrame, path: str) -> None:
    """Write a directory of Parquet files, overwriting any previous output."""
    files.safe_overwrite_writer(df, path).parquet(str(path))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_records")


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect all distinct stop words. They are configuration and do not grow with the data."""
    words_df = read_table(spark, data_dir, "stop_words").select("word")
    return sorted({row.word for row in words_df.collect()})


def load_records(
    spark: SparkSession,
    source: Source,
    typed: Collection[str] = tuple(aviation.RECORDS_SCHEMA),
    strict_dates: bool = False,
    single_pass: bool = False,
    numbered: bool = False,
    null_tokens: bool = False,
) -> DataFrame:
    """Load accident records from a DataFrame, catalog table, ``StoredTable``, Parquet or CSV.

    CSV is read as strings, and ``null_tokens`` converts markers such as ``N/A`` to null. Any
    ``typed`` columns present are then cast to the master table's types. Unparseable values become
    null, except that invalid dates raise an error with ``strict_dates``. Unless ``single_pass`` is
    set, CSV is parsed once and staged as Parquet.

    If ``numbered`` is set, a missing ``record_no`` column is added: in file order for CSV, and in
    ``ev_id`` order for tables, which have no inherent row order.
    """
    if (table_df := _open_table(spark, source)) is not None:
        return with_record_numbers(table_df) if numbered else table_df

    records_df = read_csv_as_strings(spark, source)
    if null_tokens:
        records_df = null_missing_tokens(records_df)
    types = {
        name: aviation.RECORDS_SCHEMA[name]
        for name in typed
        if name in records_df.columns
    }
    if types.pop("ev_date", None):
        records_df = parse_dates(
            records_df, "ev_date", RECORD_DATE_FORMATS, strict=strict_dates
        )
    records_df = coerce_types(records_df, types)
    if numbered and "record_no" not in records_df.columns:
        return _add_file_order_row_numbers(records_df)
    return records_df if single_pass else materialize_as_parquet(records_df)


def _open_table(spark: SparkSession, source: Source) -> DataFrame | None:
    """Resolve ``source`` to a DataFrame, or return None if it is CSV."""
    if isinstance(source, DataFrame):
        return source
    source = str(source).rstrip("/")
    if not files.exists(spark, source):
        if re.fullmatch(r"\w+(\.\w+){0,2}", source) and spark.catalog.tableExists(
            source
        ):
            return spark.table(source)
        raise FileNotFoundError(f"No such table, file or folder: {source}")
    if files.exists(spark, f"{source}/snapshot"):
        return StoredTable(spark, source).read()
    return spark.read.parquet(source) if _contains_parquet(spark, source) else None


def _add_file_order_row_numbers(csv_df: DataFrame) -> DataFrame:
    """Number the rows of a CSV scan from 1, by file name and then by position in the file.

    Each file is read by a single task, so its rows get consecutive IDs. The IDs are materialized,
    then offset by the cumulative row count of the preceding files. This avoids sorting the rows.
    """
    file_name = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    position_columns = {"_file": file_name, "_id": F.monotonically_increasing_id()}
    staged_df = materialize_as_parquet(csv_df.withColumns(position_columns))
    file_stats_df = staged_df.groupBy("_file").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first")
    )
    offsets_df = running_totals(file_stats_df, [], ["_file"], "rows")
    joined_df = lookup(
        staged_df,
        offsets_df.selectExpr("_file", "before + 1 - first AS _shift"),
        ["_file"],
    )
    return joined_df.selectExpr(
        "_id + _shift AS record_no", *map(quoted, csv_df.columns)
    )


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet from the first data file, recursing into partition directories."""
    if path.endswith(".parquet"):
        return True
    first_match = next(files.find(spark, path, "{*.parquet,*=*}"), None)
    return first_match is not None and _contains_parquet(spark, first_match)


def with_record_numbers(records_df: DataFrame) -> DataFrame:
    """Add a deterministic ``record_no`` in ``ev_id`` order if the column is missing.

    Ties are broken by row hash. Only exact duplicates, which are interchangeable, rely on position.
    """
    if "record_no" in records_df.columns:
        return records_df
    hashed_df = records_df.withColumn("_content", row_hash(records_df.columns))
    sort_columns = [name for name in ("ev_id", "_content") if name in hashed_df.columns]
    numbered_df = sort_and_number(hashed_df, sort_columns, into="record_no")
    return numbered_df.selectExpr("record_no", *map(quoted, records_df.columns))
