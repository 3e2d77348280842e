"""Queries that build the master table from the source tables and refresh it with updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.operators import children, joins
from skyreckon.plans import master, revisions, study
from skyreckon.queries.exchange import stage_as_csv
from skyreckon.runtime import run_concurrently, new_scratch_path
from skyreckon.sources.tables import read_stop_words, read_table


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables as CSV, build the master table from those files, and read it back."""
    return master.run(
        spark, stage_as_csv(spark, data_dir), new_scratch_path(spark, "master")
    ).table


def master_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and events remaining after each stage of the master table build."""
    return master.count_rows_by_stage(
        master.build_master_stages(master.read_sources(spark, data_dir))
    )


def aircraft_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null aircraft values and the aircraft row count for each event."""
    aircraft = read_table(spark, data_dir, "raw_aircraft")
    return master.get_first_aircraft_values(aircraft, rows="aircraft_rows")


def first_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's first non-null registration and operator, which the master table omits."""
    aircraft = read_table(spark, data_dir, "raw_aircraft")
    return children.first_non_null(
        aircraft, "ev_id", "row_no", ["regis_no", "oper_name"]
    )


def injury_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total person count, injury row count and number of invalid counts per event."""
    totals = master.aggregate_injury_totals(read_table(spark, data_dir, "raw_injury"))
    return totals.withColumnRenamed("rows", "injury_rows")


def persons_by_injury_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum person counts by injury level, as a breakdown of the event totals."""
    injury = read_table(spark, data_dir, "raw_injury")
    return children.aggregate_child_counts(
        injury, "injury_level", "inj_person_count", "persons"
    )


def reported_and_counted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's reported person count and the total aggregated from its injury rows."""
    events = read_table(spark, data_dir, "raw_events").select("ev_id", "inj_tot_t")
    totals = injury_totals(spark, data_dir).select("ev_id", "inj_total")
    return joins.enrich_left(events, totals, ["ev_id"])


def events_with_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to narratives: one row per narrative, or one placeholder row if none match."""
    events = read_table(spark, data_dir, "raw_events").select("ev_id", "ev_type")
    narratives = read_table(spark, data_dir, "raw_narratives")
    return joins.join_fanout(
        events, narratives, ["ev_id"], {"narr_cause": aviation.MISSING_NARRATIVE}
    )


def events_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every raw event to its aircraft details, injury total and narratives."""
    joined_df = master.join_child_tables(master.read_sources(spark, data_dir))
    return joined_df.select(
        "ev_id", "ev_type", "acft_make", "acft_model", "inj_total", "narr_cause"
    )


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each child table's referential integrity with events: orphans, fan-out and duplicates."""
    events, *child_tables = master.read_sources(spark, data_dir)
    tables_by_name = dict(zip(aviation.SOURCE_TABLES[1:], child_tables))
    audit_df = children.audit_referential_integrity(
        events, tables_by_name, "ev_id", ignore=["row_no"]
    )
    return audit_df.toDF(
        *[name.replace("parents", "events") for name in audit_df.columns]
    )


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the events table from the raw events, upsert the updates, and read it back."""
    raw_df = read_table(spark, data_dir, "raw_events")
    events_table = revisions.initialize_events_table(
        raw_df, new_scratch_path(spark, "events")
    )
    revisions.merge_updates(events_table, read_table(spark, data_dir, "event_updates"))
    return events_table.read()


def refreshed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table, refresh it with the updates, and read it back."""
    return _store_and_refresh(spark, data_dir)[0]


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events inserted, replaced or removed in the master table by the updates."""
    return _store_and_refresh(spark, data_dir)[1]


def _store_and_refresh(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = master.read_sources(spark, data_dir)
    store_dir = new_scratch_path(spark, "refresh")
    stored_master = revisions.open_master_table(spark, f"{store_dir}/master")
    events_table, _ = run_concurrently(
        spark,
        [
            lambda: revisions.initialize_events_table(
                sources.events, f"{store_dir}/events"
            ),
            lambda: stored_master.replace(master.build_master(sources)),
        ],
    )
    updates = read_table(spark, data_dir, "event_updates")
    changes = revisions.refresh_master(stored_master, events_table, updates, sources)
    return stored_master.read(), changes


def resumed_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study through the rank test stage, then resume it and run the remaining stages."""
    csv_dir = stage_as_csv(spark, data_dir)
    out_dir = new_scratch_path(spark, "study")
    stop_words = read_stop_words(spark, data_dir)
    study.run(spark, csv_dir, out_dir, stop_words, stop_after="rank_test_report")
    return study.run(spark, csv_dir, out_dir, stop_words)
