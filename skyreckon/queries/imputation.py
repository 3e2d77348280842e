"""Queries that impute missing values in the source tables and archived records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.dates import minutes_to_clock
from skyreckon.operators import impute, normalize
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.joins import lookup
from skyreckon.plans import events, fill_quality, master
from skyreckon.runtime import new_scratch_path, materialize
from skyreckon.sources.tables import read_records, read_table

_MODE_ORIGINS = ("given", "model", "default")
_MEDIAN_ORIGINS = ("given", "model", "overall")


def filled_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather values and count the imputed fields per event."""
    raw_df = read_table(spark, data_dir, "raw_events").select(
        "ev_id", *aviation.WEATHER_FEATURES
    )
    non_missing_count_expr = " + ".join(
        f"int(nanvl({name}, NULL) IS NOT NULL)" for name in aviation.WEATHER_FEATURES
    )
    imputed_df = events.fill_weather(
        raw_df.withColumn("given", F.expr(non_missing_count_expr))
    )
    return imputed_df.withColumn(
        "filled", F.expr(f"{non_missing_count_expr} - given")
    ).drop("given")


def filled_light_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's light condition, imputing missing values from the time of day."""
    records_df = read_records(spark, data_dir).withColumn("given", F.col("light_cond"))
    imputed_flag_expr = "given IS NULL AND light_cond IS NOT NULL AS imputed"
    imputed_df = events.fill_light_condition(records_df)
    return imputed_df.selectExpr(
        "record_no", "minute_of_day", "light_cond", imputed_flag_expr
    )


def filled_event_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's light condition, imputing missing values from the event's HHMM time."""
    raw_df = read_table(spark, data_dir, "raw_events").select(
        "ev_id", "ev_time", "light_cond"
    )
    return events.fill_light_condition(normalize.normalize_clock(raw_df, "ev_time"))


def filled_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's damage level, imputing missing values from the event's person count."""
    aircraft_df = read_table(spark, data_dir, "raw_aircraft").select(
        "row_no", "ev_id", "damage"
    )
    injury_totals_df = master.aggregate_injury_totals(
        read_table(spark, data_dir, "raw_injury")
    )
    return (
        lookup(aircraft_df, injury_totals_df.select("ev_id", "inj_total"), ["ev_id"])
        .transform(impute.impute_constant, {"inj_total": 0})
        .withColumn("imputed", F.isnull("damage"))
        .transform(master.fill_damage)
        .select("row_no", "ev_id", "inj_total", "damage", "imputed")
    )


def filled_engine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing engine counts for identified aircraft with the per-model mode, defaulting to 1."""
    aircraft_df = master.identify_aircraft(read_table(spark, data_dir, "raw_aircraft"))
    imputed_df = master.engine_fill(aircraft_df).transform(
        aircraft_df, "origin", _MODE_ORIGINS
    )
    return imputed_df.select("row_no", "acft_model", "num_eng", "origin")


def filled_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing seat counts for identified aircraft with the per-model median, else the global median."""
    aircraft_df = master.identify_aircraft(read_table(spark, data_dir, "raw_aircraft"))
    imputed_df = master.seat_fill(aircraft_df).transform(
        aircraft_df, "origin", _MEDIAN_ORIGINS
    )
    return imputed_df.select("row_no", "acft_model", "total_seats", "origin")


def repaired_build_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute build years for identified aircraft with a valid event date, capped at the event year."""
    aircraft_df = materialize(
        master.identify_aircraft(read_table(spark, data_dir, "raw_aircraft"))
        .select("row_no", "ev_id", "acft_model", "acft_year")
        .transform(master.date_aircraft, read_table(spark, data_dir, "raw_events"))
        .transform(normalize.coerce_types, {"acft_year": "double"})
        .select("row_no", "acft_model", "ev_year", "acft_year")
    )
    return master.build_year_fill(aircraft_df).transform(
        aircraft_df, "origin", _MEDIAN_ORIGINS
    )


def imputation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leave-one-out evaluation job for weather and aircraft imputation."""
    return fill_quality.run(spark, data_dir, new_scratch_path(spark, "fill-quality"))


def archive_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing injury fields and narratives in the archive with the master table's defaults."""
    defaults = {
        "ev_highest_injury": "NONE",
        "inj_tot_t": 0.0,
        "inj_total": 0,
        "narr_cause": aviation.MISSING_NARRATIVE,
    }
    records_df = read_records(spark, data_dir).select("record_no", *defaults)
    return impute.impute_constant(records_df, defaults)


def archive_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures in the archive with the mean."""
    records_df = read_records(spark, data_dir).select("record_no", "wx_temp")
    return impute.impute_mean(records_df, ["wx_temp"])


def archive_visibility_and_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing visibility and wind speed in the archive with their medians."""
    records_df = read_records(spark, data_dir).select(
        "record_no", "vis_sm", "wind_vel_kts"
    )
    return impute.impute_median(records_df, ["vis_sm", "wind_vel_kts"])


def archive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the archive's times as ``HH:MM``, imputing missing or unparseable values with the mean time."""
    parsed_df = normalize.clock_minutes(
        read_records(spark, data_dir), "ev_time", "minute"
    )
    formatted_df = parsed_df.select(
        "record_no", minutes_to_clock(F.col("minute")).alias("ev_time")
    )
    return impute.impute_mean_clock(formatted_df, "ev_time")


def archive_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing damage levels in the archive from the person count."""
    records_df = read_records(spark, data_dir).select(
        "record_no", "inj_total", "damage"
    )
    return master.fill_damage(impute.impute_constant(records_df, {"inj_total": 0}))


def archive_engine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing engine counts in the archive with the mode for each aircraft model."""
    records_df = read_records(spark, data_dir).select(
        "record_no", "acft_model", "num_eng"
    )
    return impute.impute_group_mode(records_df, "num_eng", "acft_model", default=1.0)


def archive_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing seat counts in the archive with the median for each aircraft model."""
    records_df = read_records(spark, data_dir).select(
        "record_no", "acft_model", "total_seats"
    )
    return impute.impute_group_median(records_df, "total_seats", "acft_model")


def archive_build_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """For archived records with an event date, impute build years that are missing or after the event."""
    dated_df = drop_nulls(read_records(spark, data_dir), ["ev_date"])
    records_df = dated_df.selectExpr(
        "record_no", "acft_model", "year(ev_date) AS ev_year", "acft_year"
    )
    return impute.impute_bounded_median(
        records_df, "acft_year", "acft_model", bound="ev_year"
    )
