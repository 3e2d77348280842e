"""Queries that replay a table through a streaming job and return the job's stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.plans import injury_model
from skyreckon.runtime import new_scratch_path
from skyreckon.sources.tables import read_records, read_stop_words, read_table
from skyreckon.streaming import messages, models, regions, totals
from skyreckon.streaming.job import StreamJob, replay


def _run_stream_replay(
    df: DataFrame, job_class: type[StreamJob], *job_args
) -> DataFrame:
    work_dir = new_scratch_path(df.sparkSession, "stream")
    job = job_class(df.sparkSession, work_dir, *job_args)
    replay(df, job, work_dir)
    return job.result()


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update messages and return the latest version of each event."""
    return _run_stream_replay(
        read_table(spark, data_dir, "event_updates"), messages.EventUpsert
    )


def message_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse messages, marking each as accepted or rejected with a reason."""
    return _run_stream_replay(
        read_table(spark, data_dir, "event_updates"), messages.EventIntake
    )


def message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict persons involved per distinct message with a saved model trained on the archive."""
    _, model = injury_model.fit(read_records(spark, data_dir), aviation.OUTLIER_CAPS)
    model_path = f"{new_scratch_path(spark, 'model')}/injury_model.json"
    injury_model.save_model(spark, model, model_path)
    updates = read_table(spark, data_dir, "event_updates")
    aircraft = read_table(spark, data_dir, "raw_aircraft")
    return _run_stream_replay(updates, messages.InjuryScoring, model_path, aircraft)


def running_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count events and persons involved per month."""
    records = read_records(spark, data_dir).select("ev_id", "ev_date", "inj_total")
    return _run_stream_replay(records, totals.MonthlyCounts)


def running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the moments of each numeric column per event type."""
    records = read_records(spark, data_dir).select("ev_type", *aviation.NUMERIC_COLUMNS)
    return _run_stream_replay(records, totals.RunningProfile)


def running_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit the injury regression and return its coefficients and goodness of fit."""
    required_columns = {
        *aviation.REGRESSION_FEATURES,
        *aviation.REGRESSION_CAPS,
        injury_model.TARGET,
    }
    return _run_stream_replay(
        read_records(spark, data_dir).select(*sorted(required_columns)),
        models.InjuryRegression,
    )


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute word frequencies from the raw narratives."""
    narratives = read_table(spark, data_dir, "raw_narratives")
    return _run_stream_replay(
        narratives, totals.WordCounts, read_stop_words(spark, data_dir)
    )


def running_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record that has coordinates, with the cluster assigned to it at ingestion."""
    records = read_records(spark, data_dir).select(
        "record_no", *aviation.LOCATION_COLUMNS
    )
    return _run_stream_replay(records, regions.LocationClusters)
