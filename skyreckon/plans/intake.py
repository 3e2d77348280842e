"""Ingest an external master CSV for analysis: number records, cast types and encode categories."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.columns import all_of, quoted
from skyreckon.operators.encoding import code_column_name, encode_first_seen
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import run_concurrently, create_local_dataframe
from skyreckon.sources.tables import load_records, write_table

log = logging.getLogger(__name__)

# Maps each categorical column to the output column that holds its code.
CODE_COLUMNS = {
    "light_cond": "light_code",
    "damage": "damage_code",
    "acft_make": "make_code",
    "ev_country": "country_code",
    "ev_type": "type_code",
}


def run(
    spark: SparkSession, source: str, out_dir: str, null_tokens: bool = False
) -> JobResult:
    """Write ``records`` as Parquet, the category ``dictionary`` and a ``columns`` status report.

    Records are numbered in file order. With ``null_tokens``, values such as ``N/A`` are read as null.
    Categories are label-encoded in first-seen order among records that have all five; other records
    get null codes. Master columns missing from the input are reported as ``absent`` and not written.
    """
    records = load_records(spark, source, numbered=True, null_tokens=null_tokens)
    missing_columns = [
        name for name in aviation.MASTER_SCHEMA if name not in records.columns
    ]
    if missing_columns:
        log.warning(
            "%s lacks the master columns %s", source, ", ".join(missing_columns)
        )

    with_categories = records.withColumns(
        {c: F.lit(None).cast("string") for c in CODE_COLUMNS if c in missing_columns}
    )
    is_complete = all_of(F.isnotnull(name) for name in CODE_COLUMNS)
    dictionary = encode_first_seen(
        with_categories.filter(is_complete), list(CODE_COLUMNS), "record_no"
    )
    code_exprs = [
        F.when(is_complete, F.col(code_column_name(name))).alias(alias)
        for name, alias in CODE_COLUMNS.items()
    ]
    source_columns = [
        quoted(name) for name in records.columns if name not in CODE_COLUMNS.values()
    ]
    encoded_df = dictionary.encode(with_categories, list(CODE_COLUMNS)).select(
        *source_columns, *code_exprs
    )

    status_rows = [
        (name, "absent" if name in missing_columns else "ok")
        for name in aviation.MASTER_SCHEMA
    ]
    reports = {
        "dictionary": dictionary.entries.frame.select(
            "column_name", "code", "label", "records"
        ),
        "columns": create_local_dataframe(
            spark, status_rows, "column_name string, status string"
        ).coalesce(1),
    }
    records_path = f"{out_dir}/records"
    writers = [
        partial(write_table, encoded_df, records_path),
        partial(write_outputs, spark, out_dir, reports),
    ]
    run_concurrently(spark, writers)
    stored_df = spark.read.schema(encoded_df.schema).parquet(records_path)
    return JobResult(stored_df, stored_df)
