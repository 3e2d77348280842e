"""Export tables to CSV and import them from CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.columns import to_ddl
from skyreckon.runtime import run_concurrently, create_local_dataframe
from skyreckon.sources.csv_files import (
    MONTH_FIRST,
    csv_scan,
    read_csv_as_strings,
    read_csv_with_schema,
    write_csv,
    resolve_export_path,
)
from skyreckon.sources.stored import StoredTable
from skyreckon.sources.tables import write_table

log = logging.getLogger(__name__)

EXPORT_REPORT_SCHEMA = "table_name string, status string, rows_written bigint, columns_written int, message string"
IMPORT_REPORT_SCHEMA = (
    "table_name string, column_name string, kind string, "
    "row_count bigint, null_count bigint, text_chars bigint"
)


def export_tables(
    spark: SparkSession,
    table_names: Iterable[str] | None,
    out_dir: str,
    reader: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Write each table as CSV to ``<out_dir>/<name>`` and return a per-table status report.

    A failed export is reported and does not stop the others. Tables are read from the catalog
    unless ``reader`` is given. ``table_names`` defaults to all tables in the current database.
    """
    table_names = (
        [table.name for table in spark.catalog.listTables()]
        if table_names is None
        else table_names
    )

    def export_table(name: str) -> tuple:
        try:
            df = (reader or spark.table)(name)
            observation = Observation()
            write_csv(
                df.observe(observation, F.count("*").alias("rows")), f"{out_dir}/{name}"
            )
        except Exception as error:
            log.warning("Could not export %s: %s", name, type(error).__name__)
            return name, "failed", None, None, f"{type(error).__name__}: {error}"
        return name, "ok", observation.get["rows"], len(df.columns), None

    report_rows = run_concurrently(
        spark, [partial(export_table, name) for name in dict.fromkeys(table_names)]
    )
    return create_local_dataframe(spark, report_rows, EXPORT_REPORT_SCHEMA)


def import_tables(
    spark: SparkSession, source_dir: str, out_dir: str, tables: Iterable[str]
) -> DataFrame:
    """Import CSVs to ``<out_dir>/<name>.parquet`` with inferred types and return column statistics."""

    def import_table(name: str) -> list[tuple]:
        df, column_stats = csv_scan(spark, resolve_export_path(spark, source_dir, name))
        write_table(df, f"{out_dir}/{name}.parquet")
        return [
            (name, s.column_name, s.kind, s.row_count, s.null_count, s.text_chars)
            for s in column_stats
        ]

    reports = run_concurrently(
        spark, [partial(import_table, name) for name in dict.fromkeys(tables)]
    )
    return create_local_dataframe(
        spark, chain.from_iterable(reports), IMPORT_REPORT_SCHEMA
    )


def load_master_csv(
    spark: SparkSession, csv_path: str, table_path: str, date_format: str = MONTH_FIRST
) -> StoredTable:
    """Load CSV accident records into a typed table, overwriting any existing data.

    A header or type mismatch raises an error and leaves the existing data unchanged.
    """
    header = read_csv_as_strings(spark, csv_path).columns
    schema = to_ddl(aviation.RECORDS_SCHEMA)
    if header != list(aviation.RECORDS_SCHEMA):
        raise ValueError(
            f"The header of {csv_path} is {header}, not {list(aviation.RECORDS_SCHEMA)}"
        )
    table = StoredTable(spark, table_path, schema)
    table.replace(
        read_csv_with_schema(spark, csv_path, schema, date_format, keep_empty=False)
    )
    return table
