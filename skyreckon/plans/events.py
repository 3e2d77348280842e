"""Clean and validate raw events, and quarantine invalid ones with a rejection reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.places import MAX_LATITUDE, MAX_LONGITUDE, is_blank, within
from skyreckon.operators import filters, impute, normalize
from skyreckon.runtime import materialize
from skyreckon.sources.tables import write_table

ACCEPTED = "accepted"


@dataclass(frozen=True)
class EventStages:
    """The events remaining after each cleaning stage."""

    dated: DataFrame
    placed: DataFrame
    located: DataFrame
    clean: DataFrame


def clean_events(raw_events: DataFrame) -> EventStages:
    """Parse dates, times and coordinates, drop invalid events, and impute missing values.

    Step order affects the result: the mean time is computed over all events that pass the date
    filter, while weather statistics use only those that also pass the location filters.
    """
    required_columns = [name for name in aviation.EVENTS_SCHEMA if name != "ev_state"]
    # Materialize before filtering, or predicate pushdown would duplicate the parsing expressions.
    parsed = materialize(
        filters.select_existing(raw_events, aviation.EVENTS_SCHEMA, required_columns)
        .transform(normalize.parse_dates, "ev_date", aviation.EVENT_DATE_FORMATS)
        .transform(normalize.normalize_clock, "ev_time")
        .transform(normalize.normalize_latitude)
        .transform(normalize.normalize_longitude)
    )
    date_filtered = filters.filter_since(parsed, "ev_date", aviation.MIN_EVENT_DATE)
    time_imputed = impute.impute_mean_clock(date_filtered, "ev_time")
    place_filtered = filters.drop_blank(time_imputed, ["ev_city", "ev_country"])
    coordinate_filtered = filters.filter_coordinates(place_filtered)
    cleaned = (
        fill_light_condition(fill_weather(coordinate_filtered))
        .transform(
            impute.impute_constant, {"ev_highest_injury": "NONE", "inj_tot_t": 0.0}
        )
        .drop("minute_of_day")
    )
    return EventStages(date_filtered, place_filtered, coordinate_filtered, cleaned)


def fill_weather(events: DataFrame) -> DataFrame:
    """Impute temperature with the mean, and visibility and wind (long-tailed) with the median."""
    return impute.impute_median(
        impute.impute_mean(events, ["wx_temp"]), ["vis_sm", "wind_vel_kts"]
    )


def fill_light_condition(events: DataFrame) -> DataFrame:
    """Add ``minute_of_day`` and use it to impute missing light conditions."""
    with_minutes = normalize.clock_minutes(events, "ev_time", "minute_of_day")
    return impute.impute_by_time_band(
        with_minutes,
        "light_cond",
        "minute_of_day",
        aviation.LIGHT_BANDS,
        aviation.NIGHT,
    )


def validate_events(raw_events: DataFrame) -> DataFrame:
    """Validate raw events against the rules of :func:`clean_events`. Supports streaming input.

    Keeps the raw columns and adds ``event_ts``, ``decoded_latitude``, ``decoded_longitude``,
    ``status`` (the first failed check, or ``accepted``) and ``bad_value`` (the invalid value).
    """
    parsed = (
        normalize.parse_dates(
            raw_events, "ev_date", aviation.EVENT_DATE_FORMATS, into="event_ts"
        )
        .transform(normalize.normalize_latitude, into="decoded_latitude")
        .transform(normalize.normalize_longitude, into="decoded_longitude")
    )
    checks = (
        ("bad_date", "ev_date", F.isnull("event_ts")),
        (
            "before_1980",
            "ev_date",
            F.expr(f"event_ts < TIMESTAMP_NTZ'{aviation.MIN_EVENT_DATE}'"),
        ),
        ("no_city", "ev_city", is_blank(F.col("ev_city"))),
        ("no_country", "ev_country", is_blank(F.col("ev_country"))),
        ("bad_latitude", "latitude", ~within(F.col("decoded_latitude"), MAX_LATITUDE)),
        (
            "bad_longitude",
            "longitude",
            ~within(F.col("decoded_longitude"), MAX_LONGITUDE),
        ),
    )
    status = F.coalesce(
        *[F.when(is_invalid, reason) for reason, _, is_invalid in checks],
        F.lit(ACCEPTED),
    )
    when_clauses = " ".join(
        f"WHEN '{reason}' THEN {column}" for reason, column, _ in checks
    )
    return parsed.withColumn("status", status).withColumn(
        "bad_value", F.expr(f"CASE status {when_clauses} END")
    )


def quarantine_rejects(raw_events: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected events with a ``reason`` column and return the stored table."""
    # Filter by exploding an array of zero or one reasons; where() would re-parse every field.
    reason = F.explode(F.array_remove(F.array("status"), ACCEPTED)).alias("reason")
    rejected_events = validate_events(raw_events).select(
        *raw_events.columns, reason, "bad_value"
    )
    write_table(rejected_events, quarantine_path)
    return raw_events.sparkSession.read.schema(rejected_events.schema).parquet(
        quarantine_path
    )
