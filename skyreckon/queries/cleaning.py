"""Queries that parse, validate and filter the accident data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.aviation import EVENT_DATE_FORMATS
from skyreckon.functions.columns import computed_once
from skyreckon.functions.places import is_valid_location
from skyreckon.operators import filters, impute, normalize
from skyreckon.plans import events
from skyreckon.plans.clusters import with_aircraft_age
from skyreckon.plans.master import identify_aircraft
from skyreckon.runtime import new_scratch_path
from skyreckon.sources.tables import read_records, read_table, write_table


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events from 1980 on, with dates and coordinates parsed and missing values imputed."""
    return events.clean_events(read_table(spark, data_dir, "raw_events")).clean


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events rejected during cleaning; return each with its reason and invalid value."""
    raw_df = read_table(spark, data_dir, "raw_events")
    rejected_df = events.quarantine_rejects(
        raw_df, new_scratch_path(spark, "quarantine")
    )
    return rejected_df.select("ev_id", "reason", "bad_value")


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp and year, and flag whether it falls within the study period."""
    raw_df = read_table(spark, data_dir, "raw_events")
    parsed_df = normalize.parse_dates(
        raw_df, "ev_date", EVENT_DATE_FORMATS, "event_ts", year="ev_year"
    )
    in_scope_expr = f"coalesce(event_ts >= TIMESTAMP_NTZ'{aviation.MIN_EVENT_DATE}', false) AS in_scope"
    return parsed_df.selectExpr("ev_id", "event_ts", "ev_year", in_scope_expr)


def update_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event date and year from each update message."""
    updates = read_table(spark, data_dir, "event_updates").select(
        "update_id", "ev_id", "ev_date"
    )
    return normalize.parse_dates(updates, "ev_date", EVENT_DATE_FORMATS, year="ev_year")


def events_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a valid date in 1980 or later."""
    raw_df = read_table(spark, data_dir, "raw_events").select("ev_id", "ev_date")
    parsed_df = computed_once(
        normalize.parse_dates(raw_df, "ev_date", EVENT_DATE_FORMATS), ["ev_date"]
    )
    return filters.filter_since(parsed_df, "ev_date", aviation.MIN_EVENT_DATE)


def event_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event's numeric time as ``HH:MM``; invalid times become null."""
    raw_df = read_table(spark, data_dir, "raw_events").select("ev_id", "ev_time")
    return normalize.normalize_clock(raw_df, "ev_time")


def repaired_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time, imputing missing and invalid values with the mean time."""
    return (
        event_clock_times(spark, data_dir)
        .withColumn("given", F.col("ev_time"))
        .transform(impute.impute_mean_clock, "ev_time")
        .transform(normalize.clock_minutes, "ev_time", "minute_of_day")
        .withColumn("imputed", F.expr("given IS NULL AND ev_time IS NOT NULL"))
        .drop("given")
    )


def record_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's time to minutes since midnight."""
    times_df = read_records(spark, data_dir).select("record_no", "ev_time")
    return normalize.clock_minutes(times_df, "ev_time", "minute_of_day")


def event_latitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw latitude string and its value in decimal degrees."""
    raw_df = read_table(spark, data_dir, "raw_events").select("ev_id", "latitude")
    return normalize.normalize_latitude(raw_df, into="degrees")


def event_longitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw longitude string and its value in decimal degrees."""
    raw_df = read_table(spark, data_dir, "raw_events").select("ev_id", "longitude")
    return normalize.normalize_longitude(raw_df, into="degrees")


def decoded_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's coordinates to decimal degrees and flag whether they are in the valid range."""
    raw_df = read_table(spark, data_dir, "raw_events").select(
        "ev_id", *aviation.LOCATION_COLUMNS
    )
    parsed_df = normalize.normalize_longitude(normalize.normalize_latitude(raw_df))
    return parsed_df.withColumn(
        "in_range", is_valid_location(F.col("latitude"), F.col("longitude"))
    )


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose latitude and longitude are in the valid range."""
    parsed_df = decoded_coordinates(spark, data_dir).drop("in_range")
    return filters.filter_coordinates(
        computed_once(parsed_df, aviation.LOCATION_COLUMNS)
    )


def placed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-blank city and country."""
    raw_df = read_table(spark, data_dir, "raw_events").select(
        "ev_id", "ev_city", "ev_country"
    )
    return filters.drop_blank(raw_df, ["ev_city", "ev_country"])


def master_columns_of_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the master schema columns present in the raw events, in schema order."""
    return filters.select_existing(
        read_table(spark, data_dir, "raw_events"), aviation.MASTER_SCHEMA
    )


def normalized_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast year and seats to double for aircraft with a make and model, counting failed casts per row."""
    raw_df = read_table(spark, data_dir, "raw_aircraft")
    target_types = {
        name: "double"
        for name in ("acft_year", "total_seats")
        if name in raw_df.columns
    }
    non_null_count_expr = " + ".join(
        ["0", *(f"int({name} IS NOT NULL)" for name in target_types)]
    )
    return (
        filters.select_existing(
            raw_df, aviation.AIRCRAFT_SCHEMA, required=["acft_make", "acft_model"]
        )
        .transform(identify_aircraft)
        .withColumn("given", F.expr(non_null_count_expr))
        .transform(normalize.coerce_types, target_types)
        .withColumn("unparsed", F.expr(f"given - ({non_null_count_expr})"))
        .drop("given")
    )


def uppercase_aircraft_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each aircraft's make and model to upper case."""
    label_columns = ["acft_make", "acft_model"]
    raw_df = read_table(spark, data_dir, "raw_aircraft").select(
        "row_no", *label_columns
    )
    return normalize.uppercase_labels(raw_df, label_columns)


def typed_injury_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the injury table's person counts to bigint; non-numeric values become null."""
    raw_df = read_table(spark, data_dir, "raw_injury")
    return normalize.coerce_types(
        raw_df, {"ev_id": "string", "inj_person_count": "bigint"}
    )


def aircraft_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's aircraft age as of the event year."""
    return with_aircraft_age(read_records(spark, data_dir)).select(
        "record_no", "aircraft_age"
    )


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no nulls in the coordinates or the classifier's categorical columns."""
    required_columns = [*aviation.LOCATION_COLUMNS, *aviation.CATEGORICAL_COLUMNS]
    return filters.drop_nulls(
        read_records(spark, data_dir).select("record_no", *required_columns),
        required_columns,
    )


def plausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records within the outlier caps for visibility, seats, wind speed and temperature."""
    records = read_records(spark, data_dir).select("record_no", *aviation.OUTLIER_CAPS)
    return filters.filter_caps(records, aviation.OUTLIER_CAPS)


def cap_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records within all four outlier caps, and report how many rows each cap drops."""
    records = read_records(spark, data_dir)
    write_table(
        filters.filter_caps(records, aviation.OUTLIER_CAPS),
        new_scratch_path(spark, "plausible"),
    )
    return filters.summarise_cap_impact(records, aviation.OUTLIER_CAPS)
