"""Spark session setup, shared scratch storage and materialization with size tracking.

Operators choose between a cheap plan (a broadcast, one window per group) and a fully distributed
one based on the measured size of an intermediate table. Two session settings set the thresholds:

``spark.sql.autoBroadcastJoinThreshold``
    The maximum size of a broadcast table.
``spark.skyreckon.rowsPerTask``
    The maximum number of rows that one task processes as a single group.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skyreckon.functions.columns import quoted
from skyreckon.sources.files import locate

ROWS_PER_TASK_KEY = "spark.skyreckon.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording Python call sites costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single analysis run compiles far more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session; if ``master`` is omitted, ``spark-submit`` determines it.

    ``settings`` override Spark's own configuration, which in turn overrides ``SESSION_DEFAULTS``.
    """
    overrides = (settings or {}) | ({"spark.master": master} if master else {})
    # Settings from spark-submit and spark-defaults.conf are only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    existing_conf = dict(SparkConf().getAll())
    defaults = {
        key: value
        for key, value in SESSION_DEFAULTS.items()
        if key not in existing_conf
    }
    return (
        SparkSession.builder.appName("skyreckon")
        .config(map=defaults | overrides)
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyreckon-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column pruning on wide tables."""
    return _round_trip_parquet(df, new_scratch_path(df.sparkSession, "staged"))


def apply_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each step's output as Parquet.

    Each intermediate output is deleted once the next is written, so only the final one remains.
    """
    spark, previous_path = df.sparkSession, None
    for step in steps:
        output_path = new_scratch_path(spark, "staged")
        df = _round_trip_parquet(step(df), output_path)
        if previous_path:
            fs, hadoop_path = locate(spark, previous_path)
            fs.delete(hadoop_path, True)
        previous_path = output_path
    return df


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame that is cheap to reread, with upper bounds on its row count and byte size."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def broadcastable(self) -> bool:
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    def reduced(self, df: DataFrame) -> SizedTable:
        """Size a table derived from this one by filtering or grouping and adding numeric columns.

        It inherits this table's bounds, and is only materialized and measured if not broadcastable.
        """
        num_added_columns = len(set(df.columns) - set(self.frame.columns))
        estimate = SizedTable(
            df, self.rows, self.size + 8 * num_added_columns * self.rows
        )
        return estimate if estimate.broadcastable else materialize_with_size(df)


def materialize_with_size(table: DataFrame | SizedTable) -> SizedTable:
    """Materialize a table, measuring its row count and byte size in the same pass."""
    if isinstance(table, SizedTable):
        return table
    row_size_expr = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    observation = Observation()
    df = materialize(
        table.observe(
            observation,
            F.expr("count(1) AS rows"),
            F.expr(f"sum({row_size_expr}) AS size"),
        )
    )
    metrics = observation.get
    return SizedTable(df, metrics["rows"], metrics["size"] or 0)


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within an in-memory row."""
    if isinstance(dtype, ArrayType):
        element_type = dtype.elementType
        field_types = (
            [f.dataType for f in element_type]
            if isinstance(element_type, StructType)
            else [element_type]
        )
        if all(isinstance(field_type, NumericType) for field_type in field_types):
            return f"24 + {8 * len(field_types) + 16} * coalesce(array_size({expr}), 0)"
    if isinstance(dtype, AtomicType) and not isinstance(
        dtype, (StringType, BinaryType)
    ):
        return "8"
    return f"16 + coalesce(octet_length(string({expr})), 0)"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert a few Python rows to a DataFrame that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so CPU-heavy work uses all cores; skip larger scans."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or len(df.inputFiles()) > parallelism
        or 2 * df.rdd.getNumPartitions() > parallelism
    ):
        return df
    return df.repartition(parallelism)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
