"""Run the jobs from the command line: ``python -m skyreckon <job> <input> <output>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.functions.columns import to_ddl
from skyreckon.plans import (
    associations,
    charts,
    classifier,
    clusters,
    descriptive,
    exchange,
    fatal_causes,
    fill_quality,
    forecast,
    injury_model,
    intake,
    master,
    narratives,
    rank_tests,
    revisions,
    study,
)
from skyreckon.plans.outputs import JobResult, PartialOutputError
from skyreckon.runtime import build_session
from skyreckon.sources.tables import load_records, read_table
from skyreckon.streaming import messages, models, regions, totals
from skyreckon.streaming.job import read_file_stream

_RECORDS_HELP = "accident records: a catalog table, Parquet or headed CSV"
_MASTER_CSV_HELP = "a master table as a headed CSV file or a folder of them"
_TABLES_HELP = "a folder of <table>.parquet"
_LANDING_DIR_HELP = "a folder into which Parquet files arrive"
_EXPORTS_HELP = "a folder with the four source tables as CSV"
_STREAMING_JOBS = {
    "events": messages.EventUpsert,
    "intake": messages.EventIntake,
    "months": totals.MonthlyCounts,
    "profile": totals.RunningProfile,
    "words": totals.WordCounts,
    "regression": models.InjuryRegression,
    "regions": regions.LocationClusters,
}


def _export(
    spark: SparkSession, source: str, output: str, tables: Sequence[str]
) -> DataFrame:
    report_df = exchange.export_tables(
        spark, tables, output, partial(read_table, spark, source)
    )
    if failures := report_df.filter("status = 'failed'").collect():
        raise SystemExit(
            "\n".join(f"{row.table_name} failed: {row.message}" for row in failures)
        )
    return report_df


def _run_analysis(
    job: Callable,
    spark: SparkSession,
    source: str,
    output: str,
    null_tokens: bool,
    **options,
) -> JobResult:
    if null_tokens:
        strict = job is forecast.run
        source = load_records(
            spark, source, strict_dates=strict, numbered=True, null_tokens=True
        )
    return job(spark, source, output, **options).complete()


def _load(spark: SparkSession, source: str, output: str) -> DataFrame:
    return exchange.load_master_csv(spark, source, output).read()


def _run_streaming_job(
    spark: SparkSession, source: str, output: str, keep: str
) -> DataFrame:
    job = _STREAMING_JOBS[keep](spark, output)
    stream_df = read_file_stream(spark, source, to_ddl(job.reads))
    job.start(stream_df, f"{output}/progress-{keep}").awaitTermination()
    return job.result()


def _read_word_list(path: str) -> list[str]:
    return Path(path).read_text(encoding="utf-8").lower().split()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyreckon", description="Analyse accident records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, run: Callable, description: str, source_help: str = _RECORDS_HELP
    ):
        command = subparsers.add_parser(name, help=description, description=description)
        command.add_argument("source", help=source_help)
        command.add_argument("output", help="where to write")
        command.set_defaults(
            run=partial(_run_analysis, run) if source_help == _RECORDS_HELP else run
        )
        if source_help in (_RECORDS_HELP, _MASTER_CSV_HELP):
            null_tokens_help = (
                "read words such as N/A and None in CSV as missing values"
            )
            command.add_argument(
                "--null-tokens", action="store_true", help=null_tokens_help
            )
        return command

    export_cmd = add_job("export", _export, "export tables as CSV", _TABLES_HELP)
    import_cmd = add_job(
        "import",
        exchange.import_tables,
        "store CSV tables with inferred types",
        _EXPORTS_HELP,
    )
    for command in (export_cmd, import_cmd):
        command.add_argument("--tables", nargs="+", default=aviation.SOURCE_TABLES)
    add_job("master", master.run, "build the master table", _EXPORTS_HELP)
    add_job(
        "refresh", revisions.run, "apply event updates to a stored master", _TABLES_HELP
    )
    add_job(
        "fill-errors",
        fill_quality.run,
        "measure the errors of the master's fills",
        _TABLES_HELP,
    )
    add_job(
        "load",
        _load,
        "store CSV records as a typed table",
        "CSV with month-first dates",
    )
    add_job(
        "intake",
        intake.run,
        "number, type and code a master CSV for the analyses",
        _MASTER_CSV_HELP,
    )
    add_job("correlate", associations.correlate, "correlate every two measures")
    add_job(
        "crosstab",
        associations.cross_tabulate,
        "test which categories tell the event type",
    )
    add_job("describe", descriptive.run, "profile the numeric columns")
    add_job("charts", charts.run, "compute the tables behind the overview charts")
    rank_tests_cmd = add_job(
        "rank-tests", rank_tests.run, "test which measures differ between groups"
    )
    rank_tests_cmd.add_argument("--group", default="ev_type")
    regress_cmd = add_job(
        "regress", injury_model.run, "model the number of persons involved"
    )
    diagnose_cmd = add_job(
        "diagnose", injury_model.diagnose, "show how far that model can be trusted"
    )
    diagnose_cmd.add_argument(
        "--cluster", help="a column, such as ev_id, whose records err together"
    )
    for command in (regress_cmd, diagnose_cmd):
        command.add_argument(
            "--master-caps",
            dest="caps",
            action="store_const",
            const=aviation.OUTLIER_CAPS,
            default=aviation.REGRESSION_CAPS,
            help="drop records by the master table's four caps",
        )
    classify_cmd = add_job("classify", classifier.run, "tell accidents from incidents")
    classify_cmd.add_argument(
        "-k", type=int, default=classifier.NEIGHBOURS, help="neighbours"
    )
    cluster_cmd = add_job("cluster", clusters.run, "group events by k-means")
    cluster_cmd.add_argument("-k", type=int, default=clusters.CLUSTERS, help="clusters")
    cluster_cmd.add_argument("--features", nargs="+", default=aviation.LOCATION_COLUMNS)
    forecast_cmd = add_job(
        "forecast", forecast.run, "forecast the monthly number of events"
    )
    forecast_cmd.add_argument(
        "--horizon", type=int, default=forecast.HORIZON, help="months"
    )
    terms_cmd = add_job(
        "terms", narratives.run, "count the words and word pairs of the narratives"
    )
    causes_cmd = add_job(
        "fatal-causes", fatal_causes.run, "find the terms that go with fatal events"
    )
    study_cmd = add_job(
        "study", study.run, "run or resume the master and all analyses", _EXPORTS_HELP
    )
    study_cmd.add_argument(
        "--stop-after", choices=[study.MASTER_STAGE, *study.get_analyses()]
    )
    stream_cmd = add_job(
        "stream",
        _run_streaming_job,
        "take in the files that arrived since the last run",
        _LANDING_DIR_HELP,
    )
    stream_cmd.add_argument(
        "--keep", required=True, choices=_STREAMING_JOBS, help="what to keep current"
    )
    for command in (terms_cmd, causes_cmd, study_cmd):
        command.add_argument(
            "--stop-words", type=_read_word_list, help="a text file of words to skip"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its main output table."""
    options = vars(build_parser().parse_args(argv))
    run = options.pop("run")
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyreckon").setLevel(logging.INFO)
    try:
        result = run(build_session(), source, output, **options)
    except (PartialOutputError, study.StudyFailedError) as exc:
        raise SystemExit(str(exc)) from exc
    (result if isinstance(result, DataFrame) else result.table).show()
    return 0
