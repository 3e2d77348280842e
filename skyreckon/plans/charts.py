"""Compute the data for the seven overview charts. Rendering is left to a plotting tool."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyreckon.operators import distributions
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.joins import filter_top_groups, lookup
from skyreckon.operators.profile import counts_by_year
from skyreckon.operators.quantiles import box_stats_from_counts, melt, value_counts
from skyreckon.plans.outputs import JobResult
from skyreckon.runtime import (
    run_concurrently,
    materialize_with_size,
    create_local_dataframe,
    materialize,
)
from skyreckon.sources.csv_files import write_csv
from skyreckon.sources.tables import Source, load_records, write_table

log = logging.getLogger(__name__)

TOP_TYPES, TOP_MAKES = 8, 10
# Every chart uses a subset of these columns and may add its own.
_MARK_SCHEMA = "label string, x double, y double, value double, is_outlier boolean"


class Chart(NamedTuple):
    columns: tuple[str, ...]
    table: Callable[[DataFrame], DataFrame]


def _count_values(records: DataFrame, column: str) -> DataFrame:
    """Materialize ``freq`` per value of a low-cardinality column, for charts needing two passes."""
    return materialize(records.groupBy(column).agg(F.count("*").alias("freq")))


def _histogram_data(records: DataFrame) -> DataFrame:
    bins = distributions.histogram(
        _count_values(records, "inj_total"), ["inj_total"], weight="freq"
    )
    return bins.selectExpr("lower_edge AS x", "upper_edge AS y", "double(n) AS value")


def _box_plot_data(records: DataFrame) -> DataFrame:
    """Return one row per box, plus one per outlier value with its count in ``records``."""
    non_null = drop_nulls(records, ["ev_type", "inj_total"])
    all_counts = value_counts(melt(non_null, ["inj_total"], ["ev_type"]), ["ev_type"])
    counts = materialize_with_size(
        filter_top_groups(all_counts.frame, "ev_type", TOP_TYPES, weight="freq")
    )
    box_stats = materialize_with_size(box_stats_from_counts(counts, ["ev_type"]))
    outliers = (
        lookup(counts.frame, box_stats, ["ev_type"], "inner")
        .filter("value NOT BETWEEN whisker_low AND whisker_high")
        .selectExpr(
            "ev_type AS label", "value", "true AS is_outlier", "freq AS records"
        )
    )
    return box_stats.frame.selectExpr(
        "ev_type AS label",
        *(
            "q1 AS x",
            "q3 AS y",
            "median AS value",
            "false AS is_outlier",
            "n AS records",
        ),
        *("whisker_low", "whisker_high", "outliers_low", "outliers_high"),
    ).unionByName(outliers, allowMissingColumns=True)


def _top_makes_data(records: DataFrame) -> DataFrame:
    top = distributions.top_categories(records, ["acft_make"], TOP_MAKES)
    return top.selectExpr("slot", "label", "double(records) AS value")


def _type_shares_data(records: DataFrame) -> DataFrame:
    counts = _count_values(records, "ev_type")
    shares = distributions.top_categories_with_other(
        counts, ["ev_type"], TOP_TYPES, weight="freq"
    )
    return shares.selectExpr("slot", "label", "double(records) AS value", "percent")


def _map_data(records: DataFrame) -> DataFrame:
    points = distributions.scaled_points(records, "longitude", "latitude", "inj_total")
    return points.selectExpr("longitude AS x", "latitude AS y", "weight AS value")


def _weather_data(records: DataFrame) -> DataFrame:
    pairs = distributions.numeric_pairs(records, "vis_sm", "wind_vel_kts")
    return pairs.selectExpr("vis_sm AS x", "wind_vel_kts AS y")


def _yearly_counts_data(records: DataFrame) -> DataFrame:
    yearly_counts = counts_by_year(records, "ev_date")
    return yearly_counts.selectExpr("double(year) AS x", "double(records) AS value")


CHARTS = {
    "histogram": Chart(("inj_total",), _histogram_data),
    "box": Chart(("inj_total", "ev_type"), _box_plot_data),
    "makes": Chart(("acft_make",), _top_makes_data),
    "types": Chart(("ev_type",), _type_shares_data),
    "map": Chart(("latitude", "longitude", "inj_total"), _map_data),
    "weather": Chart(("vis_sm", "wind_vel_kts"), _weather_data),
    "years": Chart(("ev_date",), _yearly_counts_data),
}


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    charts: Mapping[str, Chart] = CHARTS,
) -> JobResult:
    """Write one Parquet table per chart to ``chart=<name>``, and a ``status`` report.

    A chart with missing columns or no data is skipped, and a failed chart does not stop the
    others. In both cases its table is emptied so that no stale data remains from an earlier run.
    The result lists the failed charts.
    """
    records = load_records(spark, source)
    paths = {name: f"{out_dir}/chart={name}" for name in charts}
    tasks = [
        partial(_write_chart, records, charts[name], paths[name]) for name in charts
    ]
    results = [
        (name, *result) for name, result in zip(charts, run_concurrently(spark, tasks))
    ]
    for name, status, message in results:
        if status != "ok":
            log.warning("Chart %s %s: %s", name, status, message)
            write_table(create_local_dataframe(spark, [], _MARK_SCHEMA), paths[name])
    report = create_local_dataframe(
        spark, results, "chart string, status string, note string"
    )
    write_csv(report.coalesce(1), f"{out_dir}/status")

    reader = spark.read.schema(f"{_MARK_SCHEMA}, chart string").option(
        "basePath", str(out_dir)
    )
    chart_data = reader.parquet(*paths.values()).filter("is_outlier IS NOT TRUE")
    failures = {
        name: message for name, status, message in results if status == "failed"
    }
    return JobResult(
        chart_data.select("chart", "label", "x", "y", "value"), records, failures
    )


def _write_chart(
    records: DataFrame, chart: Chart, folder: str
) -> tuple[str, str | None]:
    missing_columns = [
        column for column in chart.columns if column not in records.columns
    ]
    if missing_columns:
        return "skipped", f"no column {', '.join(missing_columns)}"
    observation = Observation()
    try:
        write_table(
            chart.table(records).observe(observation, F.count("*").alias("rows")),
            folder,
        )
    except Exception as error:
        return "failed", f"{type(error).__name__}: {error}"
    return ("ok", None) if observation.get["rows"] else ("skipped", "no data")
