"""Data profiling queries, both exact and sketch-based."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.operators import profile, sketches
from skyreckon.operators.quantiles import QUARTILES
from skyreckon.plans import associations, descriptive
from skyreckon.plans.clusters import with_aircraft_age
from skyreckon.runtime import new_scratch_path
from skyreckon.sources.tables import read_records, read_table

# Required columns for each type of analysis.
FEATURE_SETS = {
    "location": aviation.LOCATION_COLUMNS,
    "location_age": aviation.LOCATION_AND_AGE_COLUMNS,
    "categories": aviation.CATEGORICAL_COLUMNS,
    "regression": (*aviation.REGRESSION_FEATURES, "inj_total"),
}


def descriptive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the descriptive statistics job on the archive and return its numeric column profile."""
    out_dir = new_scratch_path(spark, "descriptive")
    return descriptive.run(spark, read_records(spark, data_dir), out_dir).table


def aircraft_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw aircraft engine counts, seats and build years, even if stored as strings."""
    aircraft = read_table(spark, data_dir, "raw_aircraft")
    return profile.describe_numeric(aircraft, aviation.AIRCRAFT_FEATURES)


def numeric_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect numeric columns in the source tables, by data type or by content."""

    def profile_table(table_name: str) -> DataFrame:
        column_report = profile.detect_numeric(read_table(spark, data_dir, table_name))
        return column_report.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(profile_table, aviation.SOURCE_TABLES))


def numeric_archive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect numeric columns in the archive, by data type or by content."""
    return profile.detect_numeric(read_records(spark, data_dir))


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete and incomplete records per analysis and year; null dates map to year -1."""
    records = with_aircraft_age(read_records(spark, data_dir))
    records_with_year = records.withColumn(
        "ev_year", F.expr("coalesce(year(ev_date), -1)")
    )
    return profile.audit_completeness(records_with_year, FEATURE_SETS, ["ev_year"])


def injury_by_country_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate persons involved by country and, separately, by event type in a single scan."""
    records = read_records(spark, data_dir)
    labels = profile.stack_labels(
        records, ["ev_country", "ev_type"], keep=["inj_total"]
    )
    summary = descriptive.injuries_by(labels, "column_name", "label")
    return summary.withColumnRenamed("column_name", "dimension")


def injury_by_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate persons involved by damage level."""
    return descriptive.injuries_by(read_records(spark, data_dir), "damage")


def injury_by_type_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate persons involved for each combination of country and event type."""
    return descriptive.injuries_by(
        read_records(spark, data_dir), "ev_country", "ev_type"
    )


def injury_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and persons involved by aircraft make and model."""
    return descriptive.injuries_by_aircraft(read_records(spark, data_dir))


def records_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per year, omitting years with no records."""
    return profile.counts_by_year(read_records(spark, data_dir), "ev_date")


def event_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event types in order of first appearance, with their counts and the total row count."""
    return profile.distinct_labels(
        read_records(spark, data_dir), "ev_type", "record_no"
    )


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that the analyses count more than once, with their exact duplicate counts."""
    return profile.find_duplicate_keys(
        read_records(spark, data_dir), "ev_id", ignore=["record_no"]
    )


def approx_quartiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each numeric column per event type."""
    records = read_records(spark, data_dir)
    probabilities = QUARTILES | {"p99": 0.99}
    return sketches.approx_quantiles(
        records, aviation.NUMERIC_COLUMNS, probabilities, ["ev_type"]
    )


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event, city, make and model counts, per year and overall (``all``)."""
    records = read_records(spark, data_dir).withColumn("period", F.year("ev_date"))
    columns = ["ev_id", "ev_city", "acft_make", "acft_model"]
    return sketches.approx_distinct(records, columns, "period", whole="all")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correlation job on the archive: Pearson and Spearman for each pair of measures."""
    out_dir = new_scratch_path(spark, "correlations")
    return associations.correlate(spark, read_records(spark, data_dir), out_dir).table


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crosstab job to measure each categorical column's association with event type."""
    out_dir = new_scratch_path(spark, "cross-tables")
    return associations.cross_tabulate(
        spark, read_records(spark, data_dir), out_dir
    ).table
