"""Run the study end to end: build the master table from CSV exports, then run all eight analyses."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from skyreckon.plans import (
    charts,
    classifier,
    clusters,
    descriptive,
    forecast,
    injury_model,
    master,
    narratives,
    rank_tests,
)
from skyreckon.plans.outputs import JobResult
from skyreckon.runtime import create_local_dataframe
from skyreckon.sources import files
from skyreckon.sources.tables import with_record_numbers

log = logging.getLogger(__name__)

MASTER_STAGE = "build_master"
COMPLETION_MARKER = "_FINISHED.json"


class StudyFailedError(RuntimeError):
    """One or more analyses failed. The others completed, so a restart reruns only the failures."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"These analyses failed: {', '.join(failures)}")
        self.failures = failures


def get_analyses(
    stop_words: Iterable[str] | None = None,
) -> dict[str, Callable[..., JobResult]]:
    """Return the analysis jobs keyed by stage name, in execution order."""
    return {
        "descriptive_report": descriptive.run,
        "chart_tables": charts.run,
        "rank_test_report": rank_tests.run,
        "injury_regression": injury_model.run,
        "event_type_classifier": classifier.run,
        "location_clusters": partial(clusters.run, allow_empty=True),
        "monthly_forecast": forecast.run,
        "narrative_term_report": partial(narratives.run, stop_words=stop_words),
    }


def run(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    stop_words: Iterable[str] | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run each stage with its own output directory; return ``rows_used`` and ``reused`` per stage.

    A stage writes a completion marker after all its outputs. A restart skips stages that have a
    marker and reruns the rest. Markers record the master table's build ID, so rebuilding the master
    invalidates all downstream analyses.
    """
    jobs = get_analyses(stop_words)
    stages = [MASTER_STAGE, *jobs]
    if stop_after is not None:
        stages = stages[: stages.index(stop_after) + 1]
    master_path = f"{out_dir}/{MASTER_STAGE}"

    master_marker = _read_completion_marker(spark, master_path)
    reused = master_marker is not None
    if not reused:
        row_count = master.run(spark, source_dir, master_path).row_count
        master_marker = _write_completion_marker(
            spark, master_path, row_count, build=uuid.uuid4().hex
        )
    report_rows = [(MASTER_STAGE, master_marker["rows_used"], reused)]
    failures = {}

    @cache
    def get_records() -> DataFrame:
        return with_record_numbers(master.read_master(spark, master_path))

    for stage in stages[1:]:
        stage_dir = f"{out_dir}/{stage}"
        marker = _read_completion_marker(spark, stage_dir)
        reused = marker is not None and marker["build"] == master_marker["build"]
        try:
            if not reused:
                result = jobs[stage](spark, get_records(), stage_dir).complete()
                row_count = _count_rows_used(
                    result, get_records(), master_marker["rows_used"]
                )
                marker = _write_completion_marker(
                    spark, stage_dir, row_count, master_marker["build"]
                )
            report_rows.append((stage, marker["rows_used"], reused))
        except Exception as error:
            log.exception("The analysis %s failed", stage)
            failures[stage] = error
    if failures:
        raise StudyFailedError(failures) from next(iter(failures.values()))
    return create_local_dataframe(
        spark, report_rows, "stage string, rows_used bigint, reused boolean"
    )


def _count_rows_used(
    result: JobResult, records: DataFrame, master_row_count: int
) -> int:
    """Return the number of rows an analysis used, calling ``count()`` only if it is not yet known."""
    if result.used is records:
        return master_row_count
    return result.used.count() if result.rows_used is None else result.rows_used


def _read_completion_marker(spark: SparkSession, stage_dir: str) -> dict | None:
    try:
        return files.read_json(spark, f"{stage_dir}/{COMPLETION_MARKER}")
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def _write_completion_marker(
    spark: SparkSession, stage_dir: str, rows_used: int, build: str
) -> dict:
    marker = {"rows_used": rows_used, "build": build}
    files.write_json(spark, f"{stage_dir}/{COMPLETION_MARKER}", marker)
    return marker
