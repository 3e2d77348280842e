"""Test which numeric variables differ between accidents and incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.operators import ranktests
from skyreckon.operators.profile import distinct_labels
from skyreckon.operators.quantiles import box_stats_from_counts
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import create_local_dataframe
from skyreckon.sources.tables import Source, load_records


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    variables: Sequence[str] = aviation.NUMERIC_COLUMNS,
    group: str = "ev_type",
) -> JobResult:
    """Write rank test results, per-group counts and box-plot statistics, and distinct group labels.

    Variables missing from the input are reported with status ``absent``.
    """
    records = load_records(spark, source)
    available_variables = [name for name in variables if name in records.columns]
    counts = ranktests.rank_counts(records, available_variables, group)
    group_keys = ["variable", group]

    def build_results() -> DataFrame:
        tests_df = ranktests.rank_tests(counts, group)
        untested_rows = [
            (name, None, None, "absent")
            for name in variables
            if name not in available_variables
        ]
        untested_rows += [
            (name, 0, 0, "error") for name in available_variables if not counts.rows
        ]
        if not untested_rows:
            return tests_df
        untested_df = create_local_dataframe(
            spark, untested_rows, "variable string, n bigint, k bigint, status string"
        )
        return tests_df.unionByName(untested_df, allowMissingColumns=True)

    order_column = "record_no" if "record_no" in records.columns else None
    outputs = {
        "results": build_results,
        "group_counts": lambda: ranktests.group_sizes(counts.frame, group_keys).select(
            *group_keys, "n"
        ),
        "box_stats": lambda: box_stats_from_counts(counts, group_keys),
        "summary": lambda: distinct_labels(records, group, order_column),
    }
    return JobResult(write_outputs(spark, out_dir, outputs)("results"), records)
