"""Profile the numeric columns of the records, and summarise persons involved by group."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.operators.distributions import histogram
from skyreckon.operators.profile import (
    describe_numeric,
    group_summaries,
    group_summary,
    numeric_columns,
)
from skyreckon.operators.quantiles import box_stats_from_counts, melt, value_counts
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import run_concurrently, create_local_dataframe
from skyreckon.sources.tables import Source, load_records

_AIRCRAFT_COLUMNS = ("acft_make", "acft_model")
# Columns required by each output in addition to inj_total.
_REQUIRED_COLUMNS = {
    "injury_by_country": ("ev_country",),
    "injury_by_type": ("ev_type",),
    "injury_by_aircraft": ("ev_id", *_AIRCRAFT_COLUMNS),
    "injury_histogram": (),
    "injury_box_stats": ("ev_type",),
}


def run(spark: SparkSession, source: Source, out_dir: str) -> JobResult:
    """Write the profile, the injury summaries and a ``status`` report.

    A summary is skipped if its required columns are missing. An empty output is still written to
    overwrite stale results from a previous run.
    """
    records = load_records(spark, source)
    missing_by_output = {
        name: ", ".join(
            column
            for column in ("inj_total", *required)
            if column not in records.columns
        )
        for name, required in _REQUIRED_COLUMNS.items()
    }
    status_rows = [
        (name, "skipped", f"no column {missing}") if missing else (name, "ok", None)
        for name, missing in missing_by_output.items()
    ]

    def write_injury_outputs() -> None:
        outputs = _injury_outputs(records)
        outputs |= {
            name: outputs[name].limit(0)
            for name, missing in missing_by_output.items()
            if missing
        }
        status_df = create_local_dataframe(
            spark, status_rows, "output string, status string, note string"
        )
        write_outputs(spark, out_dir, outputs | {"status": status_df.coalesce(1)})

    write_profile = partial(
        write_outputs, spark, out_dir, {"profile": partial(profile, records)}
    )
    read_output, _ = run_concurrently(spark, [write_profile, write_injury_outputs])
    return JobResult(read_output("profile"), records)


def _injury_outputs(records: DataFrame) -> dict[str, DataFrame]:
    """Compute the three summaries in one scan, and the histogram and box plot counts in another."""
    missing_columns = [
        name for name in aviation.MASTER_SCHEMA if name not in records.columns
    ]
    records = records.withColumns(
        {c: F.lit(None).cast(aviation.MASTER_SCHEMA[c]) for c in missing_columns}
    )
    groupings = {
        ("ev_country",): "inj_total",
        ("ev_type",): "inj_total",
        _AIRCRAFT_COLUMNS: "ev_id",
    }
    group_columns = ["variable", "ev_type"]
    summaries, counts = run_concurrently(
        records.sparkSession,
        [
            partial(group_summaries, records, groupings, "inj_total", "inj"),
            partial(
                value_counts, melt(records, ["inj_total"], ["ev_type"]), group_columns
            ),
        ],
    )
    frequencies = counts.frame.selectExpr("value AS inj_total", "freq")
    return {
        "injury_by_country": summaries["ev_country",],
        "injury_by_type": summaries["ev_type",],
        "injury_by_aircraft": summaries[_AIRCRAFT_COLUMNS].withColumnRenamed(
            "inj_count", "event_count"
        ),
        "injury_histogram": histogram(frequencies, ["inj_total"], weight="freq"),
        "injury_box_stats": box_stats_from_counts(counts, group_columns),
    }


def profile(records: DataFrame) -> DataFrame:
    """Return summary statistics for every numeric column except ``record_no``."""
    df = records.drop("record_no")
    return describe_numeric(df, numeric_columns(df))


def injuries_by(records: DataFrame, *group_columns: str) -> DataFrame:
    return group_summary(records, group_columns, "inj_total", prefix="inj")


def injuries_by_aircraft(records: DataFrame) -> DataFrame:
    summary = group_summary(
        records, _AIRCRAFT_COLUMNS, "inj_total", prefix="inj", counted="ev_id"
    )
    return summary.withColumnRenamed("inj_count", "event_count")
