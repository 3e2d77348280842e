"""Build the master table, one row per event and narrative, from the four source tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.columns import to_ddl, require_columns
from skyreckon.operators import filters, impute
from skyreckon.operators.children import aggregate_child_counts, first_non_null
from skyreckon.operators.joins import enrich_left, join_fanout, lookup
from skyreckon.operators.normalize import coerce_types, parse_dates, uppercase_labels
from skyreckon.plans.events import clean_events
from skyreckon.runtime import run_concurrently, materialize_as_parquet
from skyreckon.sources import csv_files
from skyreckon.sources.tables import read_table

log = logging.getLogger(__name__)

# Fallback engine count for aircraft models with no observed value.
DEFAULT_ENGINES = 1.0
# Columns read from each source table, followed by the subset that is optional.
_INPUT_COLUMNS = {
    "raw_events": aviation.EVENTS_SCHEMA,
    "raw_aircraft": aviation.AIRCRAFT_SCHEMA,
    "raw_injury": aviation.RAW_INJURY_SCHEMA,
    "raw_narratives": aviation.RAW_NARRATIVES_SCHEMA,
}
_OPTIONAL_COLUMNS = ("ev_state", "row_no", "injury_level", "inj_person_count")
_NARRATIVE_DEFAULTS = {"narr_cause": aviation.MISSING_NARRATIVE}
_ROW_WEIGHT_COLUMN = "master_rows"


class SourceTables(NamedTuple):
    events: DataFrame
    aircraft: DataFrame
    injury: DataFrame
    narratives: DataFrame


@dataclass(frozen=True)
class MasterWriteResult:
    table: DataFrame
    row_count: int
    columns: tuple[str, ...]


def run(spark: SparkSession, source_dir: str, out_path: str) -> MasterWriteResult:
    """Build the master table from the CSV exports in ``source_dir`` and write it as CSV."""
    master_df = build_master(read_exports(spark, source_dir), parse_once=True)
    observation = Observation()
    observed_df = master_df.observe(observation, F.count("*").alias("rows"))
    csv_files.write_csv(observed_df, out_path, csv_files.ISO_SECONDS)
    row_count = observation.get["rows"]
    log.info(
        "Wrote %d master rows to %s, with columns %s",
        row_count,
        out_path,
        master_df.columns,
    )
    return MasterWriteResult(
        read_master(spark, out_path), row_count, tuple(master_df.columns)
    )


def read_master(spark: SparkSession, path: str) -> DataFrame:
    return csv_files.read_csv_with_schema(
        spark, path, to_ddl(aviation.MASTER_SCHEMA), csv_files.ISO_SECONDS
    )


def read_sources(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read ``<table>.parquet`` for each source table."""
    return SourceTables(
        *[read_table(spark, data_dir, name) for name in aviation.SOURCE_TABLES]
    )


def read_exports(spark: SparkSession, source_dir: str) -> SourceTables:
    """Read ``<table>/`` or ``<table>.csv`` for each source table, validating paths and headers.

    If the aircraft export has no ``row_no``, it is derived from file name and line order.
    """

    def read_export(name: str) -> DataFrame:
        path = csv_files.resolve_export_path(spark, source_dir, name)
        raw_df = csv_files.read_csv_as_strings(spark, path)
        require_columns(
            raw_df,
            [
                column
                for column in _INPUT_COLUMNS[name]
                if column not in _OPTIONAL_COLUMNS
            ],
            path,
        )
        selected_df = filters.select_existing(raw_df, _INPUT_COLUMNS[name])
        typed_df = coerce_types(
            selected_df,
            {column: _INPUT_COLUMNS[name][column] for column in selected_df.columns},
        )
        if name == "raw_aircraft" and "row_no" not in typed_df.columns:
            sort_key = F.struct(F.input_file_name(), F.monotonically_increasing_id())
            return typed_df.withColumn("row_no", sort_key)
        return typed_df

    return SourceTables(
        *run_concurrently(
            spark, [partial(read_export, name) for name in aviation.SOURCE_TABLES]
        )
    )


def validate_sources(sources: SourceTables) -> None:
    for (name, columns), df in zip(_INPUT_COLUMNS.items(), sources):
        optional_columns = set(_OPTIONAL_COLUMNS) - {"row_no"}
        require_columns(
            df, [column for column in columns if column not in optional_columns], name
        )


def build_master(sources: SourceTables, parse_once: bool = False) -> DataFrame:
    """Build the 22-column master table.

    Narratives are scanned twice: first for their join keys, then to join their text to the processed
    events. For sources that need parsing, ``parse_once`` materializes the narratives as Parquet.
    """
    stages, narratives = _build_stages_and_narratives(sources, parse_once)
    master_df = join_fanout(
        stages["capped"], narratives, ["ev_id"], _NARRATIVE_DEFAULTS
    )
    return master_df.selectExpr(*aviation.MASTER_SCHEMA)


def build_master_stages(sources: SourceTables) -> dict[str, DataFrame]:
    """Return the events remaining after each build stage, in order.

    From ``joined`` onward, ``master_rows`` holds the number of master rows per event. Outliers are
    deliberately filtered last, so they still contribute to the imputation statistics.
    """
    return _build_stages_and_narratives(sources, parse_once=False)[0]


def _build_stages_and_narratives(
    sources: SourceTables, parse_once: bool
) -> tuple[dict[str, DataFrame], DataFrame]:
    validate_sources(sources)
    sources = SourceTables(
        *[csv_files.null_missing_tokens(df, keep=["ev_id"]) for df in sources]
    )
    raw_narratives = sources.narratives.select("ev_id", "narr_cause")
    event_stages, narratives = run_concurrently(
        raw_narratives.sparkSession,
        [
            lambda: clean_events(sources.events),
            lambda: (
                materialize_as_parquet(raw_narratives) if parse_once else raw_narratives
            ),
        ],
    )
    narrative_counts = narratives.groupBy("ev_id").agg(
        F.count("*").alias(_ROW_WEIGHT_COLUMN)
    )
    enriched = _join_aircraft_and_injuries(
        sources._replace(events=event_stages.clean.drop("ev_state"))
    )
    joined = materialize_as_parquet(
        enrich_left(enriched, narrative_counts, ["ev_id"]).fillna(
            {_ROW_WEIGHT_COLUMN: 1}
        )
    )
    identified = identify_aircraft(joined)
    stages = {
        "loaded": sources.events,
        "dated": event_stages.dated,
        "placed": event_stages.placed,
        "located": event_stages.located,
        "joined": joined,
        "identified": identified,
        "capped": filters.filter_caps(
            impute_aircraft_columns(identified, _ROW_WEIGHT_COLUMN),
            aviation.OUTLIER_CAPS,
        ),
    }
    return stages, narratives


def get_first_aircraft_values(
    aircraft: DataFrame, rows: str | None = None
) -> DataFrame:
    return first_non_null(
        aircraft, "ev_id", "row_no", list(aviation.AIRCRAFT_DETAILS_SCHEMA), rows
    )


def aggregate_injury_totals(injuries: DataFrame) -> DataFrame:
    """Sum person counts per event across all injury levels, including uninjured persons."""
    return aggregate_child_counts(injuries, "ev_id", "inj_person_count", "inj_total")


def join_child_tables(sources: SourceTables) -> DataFrame:
    """Left-join aircraft values, injury totals and narratives, giving one row per event and narrative."""
    narratives = sources.narratives.select("ev_id", "narr_cause")
    return join_fanout(
        _join_aircraft_and_injuries(sources), narratives, ["ev_id"], _NARRATIVE_DEFAULTS
    )


def _join_aircraft_and_injuries(sources: SourceTables) -> DataFrame:
    injury_totals = aggregate_injury_totals(sources.injury).select("ev_id", "inj_total")
    return (
        enrich_left(
            sources.events, get_first_aircraft_values(sources.aircraft), ["ev_id"]
        )
        .transform(enrich_left, injury_totals, ["ev_id"])
        .transform(impute.impute_constant, {"inj_total": 0})
    )


def identify_aircraft(rows: DataFrame) -> DataFrame:
    """Drop rows with a null make or model, and uppercase both for use as grouping keys."""
    key_columns = ["acft_make", "acft_model"]
    return uppercase_labels(filters.drop_nulls(rows, key_columns), key_columns)


def date_aircraft(aircraft: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Add ``ev_year`` to aircraft rows, dropping those without a valid event date."""
    parsed_events = parse_dates(
        raw_events, "ev_date", aviation.EVENT_DATE_FORMATS, year="ev_year"
    )
    joined = lookup(
        aircraft, parsed_events.select("ev_id", "ev_year"), ["ev_id"], "inner"
    )
    return joined.filter("ev_year IS NOT NULL")


def fill_damage(rows: DataFrame) -> DataFrame:
    """Impute missing damage as minor when ``inj_total`` is 0, and as substantial otherwise."""
    return impute.impute_by_rule(
        rows, "damage", [(F.expr("inj_total = 0"), "MINR")], "SUBS"
    )


def engine_fill(rows: DataFrame, weight: str | None = None) -> impute.GroupFill:
    return impute.fit_group_mode(rows, "num_eng", "acft_model", DEFAULT_ENGINES, weight)


def seat_fill(rows: DataFrame, weight: str | None = None) -> impute.GroupFill:
    return impute.fit_group_median(rows, "total_seats", "acft_model", weight)


def build_year_fill(rows: DataFrame, weight: str | None = None) -> impute.GroupFill:
    return impute.fit_bounded_median(rows, "acft_year", "acft_model", "ev_year", weight)


def impute_aircraft_columns(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Impute damage, engines, seats and build year, fitting each imputer on the original rows."""
    rows = rows.withColumn("ev_year", F.year("ev_date"))
    fit_tasks = [
        partial(fit_imputer, rows, weight)
        for fit_imputer in (engine_fill, seat_fill, build_year_fill)
    ]
    imputed = impute.apply_fills(rows, *run_concurrently(rows.sparkSession, fit_tasks))
    return fill_damage(imputed).drop("ev_year")


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and events remaining after each stage of :func:`build_master_stages`."""
    stage_counts = [
        events.selectExpr(
            f"{stage_no} AS stage_no",
            f"'{name}' AS stage",
            f"coalesce(sum({_ROW_WEIGHT_COLUMN if _ROW_WEIGHT_COLUMN in events.columns else 1}), 0) AS row_count",
            "count(1) AS event_count",
        )
        for stage_no, (name, events) in enumerate(stages.items(), start=1)
    ]
    return reduce(DataFrame.unionByName, stage_counts)
