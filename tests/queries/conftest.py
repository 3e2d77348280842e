"""Fixture for running a query against small tables defined by a test."""

import pytest

from tests.awkward import write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        write_tables(tmp_path, tables)
        return query(spark, str(tmp_path))

    return run_query
