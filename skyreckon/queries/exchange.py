"""Queries that export and import tables as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.plans.exchange import export_tables, import_tables, load_master_csv
from skyreckon.runtime import run_concurrently, new_scratch_path, spread
from skyreckon.sources import csv_files, files
from skyreckon.sources.tables import read_records, read_table

# Tables in the source database. An input dataset may not include all of them.
DATABASE_TABLES = (
    "raw_events",
    "raw_engines",
    "raw_aircraft",
    "raw_injury",
    "raw_narratives",
)


def stage_as_csv(
    spark: SparkSession, data_dir: str, table_names=aviation.SOURCE_TABLES
) -> str:
    """Export tables as CSV to a new staging directory and return its path. Raise if any export fails."""
    staging_dir = new_scratch_path(spark, "exports")

    def export_table(name: str) -> None:
        csv_files.write_csv(read_table(spark, data_dir, name), f"{staging_dir}/{name}")

    run_concurrently(spark, [partial(export_table, name) for name in table_names])
    return staging_dir


def export_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source database's tables, reporting failed exports and missing tables."""
    reader = partial(read_table, spark, data_dir)
    return export_tables(
        spark, DATABASE_TABLES, new_scratch_path(spark, "exports"), reader
    )


def export_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all accident tables found in ``data_dir``."""
    table_names = [
        name
        for name in aviation.TABLE_SCHEMAS
        if files.exists(spark, f"{data_dir}/{name}.parquet")
    ]
    reader = partial(read_table, spark, data_dir)
    return export_tables(spark, table_names, new_scratch_path(spark, "exports"), reader)


def csv_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the source CSV exports with schema inference and profile each column.

    Character counts are reported only for string columns, as other types have no canonical text format.
    """
    staging_dir = stage_as_csv(spark, data_dir)
    out_dir = new_scratch_path(spark, "imports")
    report_df = import_tables(spark, staging_dir, out_dir, aviation.SOURCE_TABLES)
    string_columns = [
        f"{table}.{column}"
        for table in aviation.SOURCE_TABLES
        for column, dtype in aviation.TABLE_SCHEMAS[table].items()
        if dtype == "string"
    ]
    is_string_column = F.concat_ws(".", "table_name", "column_name").isin(
        string_columns
    )
    return report_df.withColumn(
        "text_chars", F.when(is_string_column, F.col("text_chars"))
    )


def aircraft_from_untyped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the aircraft CSV export, inferring numeric types and treating missing-value tokens as null."""
    staging_dir = stage_as_csv(spark, data_dir, ["raw_aircraft"])
    return csv_files.csv_scan(spark, f"{staging_dir}/raw_aircraft").table


def events_from_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events CSV export with an explicit schema, reproducing the original table."""
    return _round_trip_csv(read_table(spark, data_dir, "raw_events"))


def narratives_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the narratives through CSV, preserving all text, including line breaks."""
    return _round_trip_csv(read_table(spark, data_dir, "raw_narratives"))


def records_loaded_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as CSV with month-first dates and load the export into a stored table."""
    scratch_dir = new_scratch_path(spark, "load")
    records_df = spread(read_records(spark, data_dir).select(*aviation.RECORDS_SCHEMA))
    csv_files.write_csv(records_df, f"{scratch_dir}/csv", csv_files.MONTH_FIRST)
    loaded_df = load_master_csv(
        spark, f"{scratch_dir}/csv", f"{scratch_dir}/table"
    ).read()
    return loaded_df.select(
        *(
            "record_no",
            "ev_id",
            "ev_date",
            "ev_time",
            "ev_city",
            "latitude",
            "longitude",
        ),
        *("acft_make", "inj_total", "narr_cause"),
    )


def _round_trip_csv(df: DataFrame) -> DataFrame:
    csv_dir = new_scratch_path(df.sparkSession, "csv")
    csv_files.write_csv(df, csv_dir)
    return csv_files.read_csv_with_schema(df.sparkSession, csv_dir, df.schema)
