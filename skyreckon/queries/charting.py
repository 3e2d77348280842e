"""Queries that prepare chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.operators import distributions, quantiles
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.joins import filter_top_groups
from skyreckon.plans import charts
from skyreckon.runtime import new_scratch_path, materialize
from skyreckon.sources.tables import read_records

TOP_GROUPS = 8
CATEGORY_COLUMNS = (*aviation.CATEGORICAL_COLUMNS, "ev_city", "acft_model")


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on the accident records and return the plot data for all seven charts."""
    out_dir = new_scratch_path(spark, "charts")
    return charts.run(spark, read_records(spark, data_dir), out_dir).complete().table


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each of the ten numeric columns."""
    return distributions.histogram(
        read_records(spark, data_dir), aviation.NUMERIC_COLUMNS
    )


def injury_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of the number of persons involved (``inj_total``)."""
    return distributions.histogram(read_records(spark, data_dir), ["inj_total"])


def box_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for each numeric column by event type."""
    return quantiles.box_stats(
        read_records(spark, data_dir), aviation.NUMERIC_COLUMNS, "ev_type"
    )


def injury_boxes_by_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for ``inj_total`` by damage level."""
    return quantiles.box_stats(read_records(spark, data_dir), ["inj_total"], "damage")


def records_of_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null make or ``inj_total``, then filter to the eight most frequent makes."""
    records = read_records(spark, data_dir).select(
        "record_no", "ev_id", "acft_make", "inj_total"
    )
    return filter_top_groups(
        drop_nulls(records, ["acft_make", "inj_total"]), "acft_make", TOP_GROUPS
    )


def injury_outliers_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records of the top makes whose ``inj_total`` is an outlier within their make."""
    records = materialize(records_of_top_makes(spark, data_dir))
    return quantiles.box_outliers(records, "inj_total", "acft_make")


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent aircraft makes."""
    records = read_records(spark, data_dir)
    return distributions.top_categories(records, ["acft_make"], charts.TOP_MAKES)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's top eight values and an "other" bucket, with percentages."""
    records = read_records(spark, data_dir)
    return distributions.top_categories_with_other(
        records, CATEGORY_COLUMNS, TOP_GROUPS
    )


def injury_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of records by highest injury level."""
    records = read_records(spark, data_dir)
    return distributions.top_categories_with_other(
        records, ["ev_highest_injury"], TOP_GROUPS
    )


def event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that have coordinates, with a marker weight scaled by ``inj_total``."""
    records = read_records(spark, data_dir).select(
        "record_no", *aviation.LOCATION_COLUMNS, "inj_total"
    )
    return distributions.scaled_points(records, "longitude", "latitude", "inj_total")


def event_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event map into one-degree grid cells so it can be plotted at any data volume."""
    records = read_records(spark, data_dir)
    return distributions.density_grid(
        records, "latitude", "longitude", "inj_total", "inj_sum"
    )


def visibility_against_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visibility and wind speed for records that have both values."""
    records = read_records(spark, data_dir).select(
        "record_no", "vis_sm", "wind_vel_kts"
    )
    return distributions.numeric_pairs(records, "vis_sm", "wind_vel_kts")
