"""Test helpers for running queries on a directory of tables and comparing results."""

import inspect
import math
import os
from concurrent.futures import Executor
from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.plans import charts


def checks(*queries):
    """Mark a test as depending on these queries so their results can be precomputed."""
    return pytest.mark.checks(queries=queries)


def covers(*queries):
    """Mark a test as covering queries that it runs itself."""
    return pytest.mark.covers(queries=queries)


def discover_queries(module) -> list:
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and not name.startswith("_")
    ]


def load_generated_table(name: str) -> pd.DataFrame:
    """Load a generated table at the smallest scale factor."""
    return pd.read_parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    )


class Tables:
    """Run queries concurrently on a directory of tables, caching results so each runs once."""

    def __init__(self, spark: SparkSession, data_dir: Path, pool: Executor):
        self.spark = spark
        self.folder = str(data_dir)
        self._pool = pool
        self._results = {}

    def start(self, queries) -> None:
        for query in queries:
            if query not in self._results:
                self._results[query] = self._pool.submit(self._run, query)

    def arrow(self, query) -> pa.Table:
        self.start([query])
        return self._results[query].result()

    def result(self, query) -> pd.DataFrame:
        return self.arrow(query).to_pandas()

    def table(self, name: str) -> pd.DataFrame:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pandas()

    @cached_property
    def records(self) -> pd.DataFrame:
        return self.table("accident_records").sort_values(
            "record_no", ignore_index=True
        )

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._database.sql(statement))

    @cached_property
    def _database(self):
        database = duckdb.connect(config={"threads": 2})
        for name in aviation.TABLE_SCHEMAS:
            path = Path(self.folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return database

    def _run(self, query) -> pa.Table:
        return query(self.spark, self.folder).toArrow()


def collect_rows(table) -> list[tuple]:
    """Collect a Spark, Arrow or pandas table, or a list, as tuples. pandas NaNs become None."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, rel: float = 1e-9, margin: float = 1e-9) -> None:
    """Compare rows in any order, with a tolerance for floating-point values."""

    def sort_key(row: tuple):
        return [f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in row]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=margin)
        return left == right

    actual, expected = (
        sorted(collect_rows(table), key=sort_key) for table in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if len(left) != len(right) or not all(map(values_match, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n got {mismatches[0][0]}\nwant {mismatches[0][1]}"
    assert len(actual) == len(expected)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_csv(output_dir) -> pd.DataFrame:
    """Read a directory of CSV part files with pandas, as a user without Spark would."""
    parts = sorted(Path(output_dir).glob("*.csv"))
    options = {"keep_default_na": False, "na_values": [""], "float_precision": "high"}
    frames = [pd.read_csv(part, **options) for part in parts]
    return pd.concat(
        [frame for frame in frames if len(frame)] or frames[:1], ignore_index=True
    )


def inject_chart_write_failure(
    monkeypatch: pytest.MonkeyPatch, chart_path: str
) -> None:
    """Fail the next write to `chart_path` without affecting queries in other threads."""
    original_write = charts.write_table
    paths_to_fail = {chart_path}

    def fail_once(df: DataFrame, path: str) -> None:
        if path in paths_to_fail:
            paths_to_fail.clear()
            raise OSError("out of space")
        original_write(df, path)

    monkeypatch.setattr(charts, "write_table", fail_once)
