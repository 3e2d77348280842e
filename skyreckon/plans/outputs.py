"""Shared result type and CSV output writer for jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyreckon.runtime import run_concurrently
from skyreckon.sources.csv_files import read_csv_with_schema, write_csv


class PartialOutputError(RuntimeError):
    """Raised when a job wrote only some of its outputs."""


@dataclass(frozen=True)
class JobResult:
    """A job's main output (``table``) and one row per record it used (``used``). Both are lazy.

    ``failures`` lists outputs that failed without stopping the job. ``rows_used`` is the number
    of used records, if the job already counted them during execution.
    """

    table: DataFrame
    used: DataFrame
    failures: Mapping[str, str] = field(default_factory=dict)
    rows_used: int | None = None

    def complete(self) -> JobResult:
        """Return this result, or raise :class:`PartialOutputError` if any output failed."""
        if self.failures:
            raise PartialOutputError(
                "\n".join(
                    f"{name} failed: {reason}" for name, reason in self.failures.items()
                )
            )
        return self


def write_outputs(
    spark: SparkSession,
    out_dir: str,
    outputs: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> Callable[[str], DataFrame]:
    """Write the outputs concurrently, each as CSV to ``<out_dir>/<name>``.

    An output may be a callable, so that building it also runs concurrently. Returns a function
    that reads an output back by name, which is cheaper than recomputing it.
    """

    def write_output(name: str):
        output = outputs[name]
        df = output if isinstance(output, DataFrame) else output()
        write_csv(df, f"{out_dir}/{name}")
        return df.schema

    schemas = dict(
        zip(
            outputs,
            run_concurrently(spark, [partial(write_output, name) for name in outputs]),
        )
    )
    return lambda name: read_csv_with_schema(spark, f"{out_dir}/{name}", schemas[name])
