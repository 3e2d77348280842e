"""Tests for the built-in queries under schema drift: missing, extra or retyped columns."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyreckon import aviation
from skyreckon.functions.columns import MissingColumnError
from skyreckon.plans import revisions
from skyreckon.queries import assembly, cleaning, exchange, modelling
from skyreckon.sources.tables import read_table
from tests.support import load_generated_table, collect_rows


def copy_tables_with_change(
    output_dir: Path, name: str | None = None, transform=None
) -> str:
    """Copy the generated tables, applying ``transform`` to the table called ``name``."""
    for table in aviation.TABLE_SCHEMAS:
        data = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet")
        )
        pq.write_table(
            transform(data) if table == name else data, output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def copy_tables_without_columns(output_dir: Path, name: str, *columns: str) -> str:
    return copy_tables_with_change(
        output_dir, name, lambda data: data.drop_columns(list(columns))
    )


@pytest.mark.parametrize(
    "query, name, column",
    [
        (assembly.injury_totals, "raw_injury", "ev_id"),
        (modelling.injury_regression, "accident_records", "inj_total"),
        (modelling.injury_predictions, "accident_records", "inj_total"),
        (modelling.injury_coefficients, "accident_records", "num_eng"),
        (assembly.master_attrition, "raw_narratives", "narr_cause"),
        (assembly.master_changes, "event_updates", "latitude"),
        (assembly.refreshed_master, "raw_aircraft", "acft_model"),
    ],
)
def test_error_names_missing_required_column(spark, tmp_path, query, name, column):
    with pytest.raises(MissingColumnError, match=column):
        query(spark, copy_tables_without_columns(tmp_path, name, column))


def test_injury_totals_fall_back_to_row_count_without_person_counts(spark, tmp_path):
    totals = assembly.injury_totals(
        spark, copy_tables_without_columns(tmp_path, "raw_injury", "inj_person_count")
    )
    assert (
        totals.toPandas().inj_total.sum()
        == load_generated_table("raw_injury").ev_id.count()
    )


@pytest.mark.parametrize(
    "query", [exchange.export_source_tables, exchange.export_all_tables]
)
def test_extra_column_is_exported(spark, tmp_path, query):
    data_dir = copy_tables_with_change(
        tmp_path, "raw_injury", lambda data: data.append_column("note", data["ev_id"])
    )
    report = query(spark, data_dir).where("table_name = 'raw_injury'")
    assert collect_rows(report["status", "columns_written"]) == [("ok", 4)]


def test_missing_optional_columns_are_omitted_from_output(spark, tmp_path):
    data_dir = copy_tables_without_columns(
        tmp_path, "raw_aircraft", "damage", "acft_year"
    )
    expected_columns = (
        "row_no ev_id acft_make acft_model num_eng total_seats unparsed".split()
    )
    assert (
        list(cleaning.normalized_aircraft(spark, data_dir).toPandas())
        == expected_columns
    )
    events = cleaning.master_columns_of_events(
        spark, copy_tables_without_columns(tmp_path, "raw_events", "wx_temp")
    )
    assert "vis_sm" in events.columns and "wx_temp" not in events.columns


def test_mismatched_column_types_are_cast_to_schema(spark, tmp_path):
    data = pa.table({"num_eng": ["2", "x"], "row_no": pa.array([1, 2], pa.int32())})
    pq.write_table(data, tmp_path / "raw_aircraft.parquet")
    aircraft = read_table(spark, str(tmp_path), "raw_aircraft")
    assert aircraft.dtypes == [("num_eng", "double"), ("row_no", "bigint")]
    assert collect_rows(aircraft) == [(2.0, 1), (None, 2)]


def test_invalid_updates_leave_stored_events_and_master_unchanged(spark, tmp_path):
    store_dir = tmp_path / "store"
    revisions.run(spark, copy_tables_with_change(tmp_path), str(store_dir))
    mtimes_before = {path: path.stat().st_mtime_ns for path in store_dir.rglob("*")}
    for name, column in (("event_updates", "latitude"), ("raw_aircraft", "acft_make")):
        with pytest.raises(
            MissingColumnError, match=f"{name} lacks the column.s. {column}"
        ):
            revisions.run(
                spark,
                copy_tables_without_columns(tmp_path, name, column),
                str(store_dir),
            )
    assert {
        path: path.stat().st_mtime_ns for path in store_dir.rglob("*")
    } == mtimes_before
