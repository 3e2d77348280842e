"""Evaluate imputation error for the master table's weather and aircraft columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyreckon.functions.columns import require_columns
from skyreckon.operators import fill_errors
from skyreckon.plans import master
from skyreckon.plans.outputs import write_outputs
from skyreckon.runtime import run_concurrently, create_local_dataframe
from skyreckon.sources.tables import read_table

_REPORT_SCHEMA = "column_name string, gaps bigint, trials bigint, bias double, mae double, rmse double"


def run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the :func:`error_report` for the tables in ``data_dir`` as ``imputation_errors``."""
    sources = [
        read_table(spark, data_dir, name) for name in ("raw_events", "raw_aircraft")
    ]
    outputs = {"imputation_errors": error_report(*sources).coalesce(1)}
    return write_outputs(spark, out_dir, outputs)("imputation_errors")


def error_report(events: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return the missing value count and leave-one-out errors for each imputed numeric column.

    Error is the imputed value minus the observed value, so a negative ``bias`` means underestimation.
    """
    require_columns(
        events, ["ev_id", "ev_date", "vis_sm", "wind_vel_kts", "wx_temp"], "raw_events"
    )
    require_columns(
        aircraft, ["ev_id", "num_eng", "total_seats", "acft_year"], "raw_aircraft"
    )
    aircraft, model_column = master.identify_aircraft(aircraft), "acft_model"
    trial_builders = {
        "vis_sm": partial(fill_errors.median_trials, events),
        "wind_vel_kts": partial(fill_errors.median_trials, events),
        "wx_temp": partial(fill_errors.mean_trials, events),
        "num_eng": partial(
            fill_errors.group_mode_trials,
            aircraft,
            group=model_column,
            default=master.DEFAULT_ENGINES,
        ),
        "total_seats": partial(
            fill_errors.group_median_trials, aircraft, group=model_column
        ),
        "acft_year": lambda column: fill_errors.bounded_median_trials(
            master.date_aircraft(aircraft["ev_id", model_column, column], events),
            column,
            model_column,
            "ev_year",
        ),
    }

    def evaluate_column(column: str) -> tuple:
        return (
            column,
            *fill_errors.summarise_trials(trial_builders[column](column)).first(),
        )

    spark = events.sparkSession
    return create_local_dataframe(
        spark,
        run_concurrently(spark, [partial(evaluate_column, c) for c in trial_builders]),
        _REPORT_SCHEMA,
    )
