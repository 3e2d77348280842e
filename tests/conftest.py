"""Shared Spark session and table fixtures.

Queries are checked on two datasets: the generated tables with default settings, and the edge-case
("awkward") tables with settings that force every operator onto its large-data code path.
"""

import contextlib
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from skyreckon.runtime import ROWS_PER_TASK_KEY, build_session, create_local_dataframe
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import Tables

# The tests run many short jobs, which finish faster without the optimising JIT compiler.
_FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms2g"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of TEST_DATA_DIR, or on 'awkward'; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", None) or ["sf0.001", "awkward"]
        metafunc.parametrize("tables", names, indirect=True)


def pytest_collection_modifyitems(items):
    """Run query tests last, so their results are computed while the other tests run."""
    items.sort(key=lambda item: "tables" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
    }
    # Start in a temp directory so workers cannot import the package, as on a cluster without it.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with auto-broadcast off, a 300-row task limit and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(ROWS_PER_TASK_KEY, "300")
    return session


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a schema and rows; single-column rows may be scalars."""

    def create_df(schema, *rows, session=spark):
        return create_local_dataframe(
            session, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="session", autouse=True)
def open_tables(request, spark, cramped, tmp_path_factory):
    """Yield a Tables lookup by dataset name, eagerly starting the selected tests' queries."""
    pool = ThreadPoolExecutor(max_workers=5)
    runners = {}

    def get_runner(name: str) -> Tables:
        if name not in runners and name == "awkward":
            data_dir = tmp_path_factory.mktemp(name)
            write_tables(data_dir, generate_edge_case_tables(), files=2)
            runners[name] = Tables(cramped, data_dir, pool)
        elif name not in runners:
            runners[name] = Tables(spark, Path(os.environ["TEST_DATA_DIR"], name), pool)
        return runners[name]

    for item in request.session.items:
        for marker in item.iter_markers("checks"):
            get_runner(item.callspec.params["tables"]).start(marker.kwargs["queries"])
    yield get_runner
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(request, open_tables):
    return open_tables(request.param)
