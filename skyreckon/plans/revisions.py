"""Upsert new and revised events into the events table and refresh the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.columns import to_ddl, require_columns
from skyreckon.operators.versions import changed_keys, newer_versions
from skyreckon.plans.master import (
    SourceTables,
    build_master,
    read_sources,
    validate_sources,
)
from skyreckon.sources.stored import StoredTable
from skyreckon.sources.tables import read_table

STORED_EVENTS_SCHEMA = aviation.RAW_EVENTS_SCHEMA | {"update_id": "bigint"}
# Rows from the initial load have a null update_id, so updates take precedence when changed_at ties.
VERSION_COLUMNS = ("changed_at", "update_id")
# Event columns that are not required to build the master table.
_OPTIONAL_COLUMNS = ("ev_state", "apt_name")


def run(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Apply ``event_updates`` from ``data_dir`` to ``events`` and ``master`` in ``store_dir``.

    The first run initializes the events table from ``raw_events``. Returns the master table changes.
    """
    sources = read_sources(spark, data_dir)
    events = open_events_table(spark, f"{store_dir}/events")
    updates = _conform_to_stored_schema(
        read_table(spark, data_dir, "event_updates"), "event_updates"
    )
    validate_sources(sources)
    if not events.exists():
        initialize_events_table(sources.events, events.path)
    return refresh_master(
        open_master_table(spark, f"{store_dir}/master"), events, updates, sources
    )


def open_events_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, to_ddl(STORED_EVENTS_SCHEMA), key=["ev_id"])


def open_master_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, to_ddl(aviation.MASTER_SCHEMA))


def initialize_events_table(raw_events: DataFrame, path: str) -> StoredTable:
    """Initialize the events table at ``path`` from a full export."""
    table = open_events_table(raw_events.sparkSession, path)
    initial_df = raw_events.withColumn("update_id", F.lit(None).cast("bigint"))
    table.replace(_conform_to_stored_schema(initial_df, "raw_events"))
    return table


def _conform_to_stored_schema(events: DataFrame, table_name: str) -> DataFrame:
    """Select the stored schema's columns, adding missing optional columns as nulls.

    Input missing a required column is rejected, as it would overwrite complete rows with partial ones.
    """
    require_columns(
        events,
        [column for column in STORED_EVENTS_SCHEMA if column not in _OPTIONAL_COLUMNS],
        table_name,
    )
    null_columns = {
        c: F.lit(None).cast(STORED_EVENTS_SCHEMA[c])
        for c in _OPTIONAL_COLUMNS
        if c not in events.columns
    }
    return events.withColumns(null_columns).selectExpr(*STORED_EVENTS_SCHEMA)


def merge_updates(events: StoredTable, updates: DataFrame) -> None:
    """Upsert events by ``ev_id``, ignoring stale and duplicate updates.

    Reads only the key and version columns of stored events, and writes only new or newer rows.
    """
    updates = _conform_to_stored_schema(updates, "event_updates")
    events.add(newer_versions(updates, events.read(), "ev_id", VERSION_COLUMNS))


def refresh_master(
    master: StoredTable, events: StoredTable, updates: DataFrame, sources: SourceTables
) -> DataFrame:
    """Merge the updates into the events table, then fully rebuild the master table.

    The stored events are used instead of ``sources.events``. A single update can change a mean or
    median used to impute values for any other event, so the master is rewritten as a new snapshot
    that applies inserts, updates and deletes atomically. Readers see the previous snapshot until
    the new one is complete.

    Returns a lazily evaluated DataFrame of each changed ``ev_id`` and its ``change`` type.
    """
    validate_sources(sources._replace(events=events.read()))
    merge_updates(events, updates)
    previous_snapshot = master.read()
    master.replace(build_master(sources._replace(events=events.read())))
    return changed_keys(previous_snapshot, master.read(), "ev_id")
