"""Kruskal-Wallis rank tests on exact mid-ranks, with effect sizes and Holm's correction.

The input is scanned once to count rows per variable, group and value (:func:`rank_counts`). All
tests are computed from those counts, so heavy ties reduce the work instead of causing data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyreckon.functions import tails
from skyreckon.functions.columns import quoted
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import running_maximum, running_totals
from skyreckon.operators.quantiles import melt, value_counts
from skyreckon.runtime import SizedTable, materialize_with_size, rows_per_task

ALPHA = 0.05
MIN_GROUP_SIZE = 2
_MAX_GROUPS_RANKED_AT_ONCE = 12

_STATUS_SQL = f"""
    CASE WHEN min(n) < {MIN_GROUP_SIZE} THEN 'too_few'
         WHEN count(1) < 2 OR min(low) = max(high) THEN 'error'
         ELSE 'ok' END AS status"""


def rank_counts(
    df: DataFrame, variables: Sequence[str], group: str, by: Sequence[str] = ()
) -> SizedTable:
    """Count rows per ``by``, variable, group and value, excluding null ``group`` or ``by`` keys.

    Null values are counted too, so that groups with no values still appear in the result.
    """
    keys = [*by, group]
    return value_counts(
        melt(drop_nulls(df, keys), variables, keys), [*by, "variable", group]
    )


def group_sizes(counts: DataFrame, keys: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Compute the non-null count ``n``, min, max and any extra SQL aggregates per ``keys``."""
    aggs = (
        "sum(nvl2(value, freq, 0)) AS n",
        "min(value) AS low",
        "max(value) AS high",
        *extra_aggs,
    )
    return counts.groupBy(*keys).agg(*map(F.expr, aggs))


def check_test_eligibility(
    df: DataFrame, variables: Sequence[str], group: str
) -> DataFrame:
    """Return the sample size, whether it is ``enough``, and the test status per variable and group.

    The status is ``too_few`` if any group is too small, ``error`` if there is only one group or one
    distinct value, and ``ok`` otherwise. Variables missing from the input are ``absent``, with n = 0.
    """
    missing_cols = {
        name: F.lit(None).cast("double") for name in variables if name not in df.columns
    }
    df = df.withColumns(missing_cols)
    values_df = melt(drop_nulls(df, [group]), variables, [group]).withColumn(
        "freq", F.lit(1)
    )
    sizes = materialize_with_size(group_sizes(values_df, ["variable", group]))
    statuses = sizes.reduced(sizes.frame.groupBy("variable").agg(F.expr(_STATUS_SQL)))
    status = F.when(F.col("variable").isin(list(missing_cols)), "absent").otherwise(
        F.col("status")
    )
    return lookup(sizes.frame, statuses, ["variable"]).select(
        "variable",
        group,
        "n",
        F.expr(f"n >= {MIN_GROUP_SIZE} AS enough"),
        status.alias("status"),
    )


def _eligible_groups(counts: SizedTable, group: str) -> SizedTable:
    sizes_df = group_sizes(counts.frame, ["variable", group])
    return counts.reduced(
        sizes_df.filter(f"n >= {MIN_GROUP_SIZE}").select("variable", group, "n")
    )


def drop_small_groups(counts: SizedTable, group: str) -> SizedTable:
    """For each variable, drop the groups that would give its test the status ``too_few``."""
    eligible_groups = _eligible_groups(counts, group)
    return materialize_with_size(
        lookup(counts.frame, eligible_groups, ["variable", group], "semi")
    )


def kruskal_wallis(
    counts: DataFrame | SizedTable, group: str, tests: Sequence[str] = ("variable",)
) -> DataFrame:
    """Run one test per key in the ``tests`` columns: ``n``, ``k``, ``status``, ``h`` and ``p_raw``.

    H is computed as (n - 1) times the between-group proportion of rank variance. This form includes
    the tie correction and avoids catastrophic cancellation.
    """
    totals_df = running_totals(counts, tests, ["value"], F.expr("nvl2(value, freq, 0)"))
    centred_df = totals_df.withColumn(
        "rank", F.expr(f"nvl2(value, {_centred_rank_sql()}, 0)")
    )
    return _kruskal_wallis(centred_df, group, tests)


def _centred_rank_sql(suffix: object = "") -> str:
    """Build SQL for a value's mid-rank minus the mean rank, using its running totals."""
    return f"before{suffix} + (tied{suffix} - total{suffix}) / 2"


def _kruskal_wallis(centred: DataFrame, group: str, tests: Sequence[str]) -> DataFrame:
    group_stats_df = group_sizes(
        centred,
        [*tests, group],
        "sum(freq * rank) AS ranks",
        "sum(freq * rank * rank) AS squares",
    )
    results_df = group_stats_df.groupBy(*tests).agg(
        F.expr("sum(n) AS n"),
        F.expr("count(1) AS k"),
        F.expr(_STATUS_SQL),
        F.expr(
            "(sum(n) - 1) * try_divide(sum(try_divide(ranks * ranks, n)), sum(squares)) AS h"
        ),
    )
    return results_df.withColumn("h", F.expr("if(status = 'ok', h, NULL)")).withColumn(
        "p_raw",
        tails.p_value_column(tails.chi_square_tail, F.col("h"), F.expr("k - 1")),
    )


def kruskal_effect_size(tests: DataFrame) -> DataFrame:
    """Add ``eta2``, the proportion of rank variance explained by the groups, floored at 0."""
    eta2 = "if(h IS NOT NULL AND n > k, greatest(0, (h - k + 1) / (n - k)), NULL)"
    return tests.withColumn("eta2", F.expr(eta2))


def holm_adjust(
    tests: DataFrame | SizedTable, family: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Add ``p_holm`` and ``reject`` to a table with one row per test, ignoring null ``p_raw``.

    Each family is sorted in one task. Pass a ``SizedTable`` if the number of tests grows with the
    data: tables too large for one task are then range-partitioned, with the same result.
    """
    tests_df = tests.frame if isinstance(tests, SizedTable) else tests
    is_large = isinstance(tests, SizedTable) and tests.rows > rows_per_task(
        tests_df.sparkSession
    )
    return (
        (_step_down_partitioned if is_large else _step_down)(tests_df, family)
        .withColumn(
            "p_holm", F.when(F.isnotnull("p_raw"), F.least("_raised", F.lit(1.0)))
        )
        .withColumn("reject", F.col("p_holm") <= alpha)
        .drop("_raised")
    )


def _step_down(tests: DataFrame, family: Sequence[str]) -> DataFrame:
    """Add ``_raised``: the running maximum of each p-value times the number of tests remaining."""
    window = Window.partitionBy(*family).orderBy(F.asc_nulls_last("p_raw"))
    family_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_remaining = (
        F.count("p_raw").over(family_window) - F.row_number().over(window) + 1
    )
    scaled_df = tests.withColumn("_raised", num_remaining * F.col("p_raw"))
    return scaled_df.withColumn("_raised", F.max("_raised").over(window))


def _step_down_partitioned(tests: DataFrame, family: Sequence[str]) -> DataFrame:
    """Compute :func:`_step_down` across partitions, using counts of the distinct p-values."""
    counts_df = tests.filter("p_raw IS NOT NULL").groupBy(*family, "p_raw").count()
    totals_df = running_totals(counts_df, family, ["p_raw"], "count")
    scaled_p = F.expr("(total - before) * p_raw")
    join_key = F.struct(*family, "p_raw").alias("_level")
    adjusted_df = running_maximum(
        totals_df, family, ["p_raw"], scaled_p, "_raised"
    ).select(join_key, "_raised")
    return lookup(tests.withColumn("_level", join_key), adjusted_df, ["_level"]).drop(
        "_level"
    )


def rank_tests(counts: SizedTable, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Run tests with effect sizes on :func:`rank_counts` output, Holm-corrected as one family."""
    return holm_adjust(
        kruskal_effect_size(kruskal_wallis(counts, group, [*by, "variable"]))
    )


def pairwise_tests(counts: SizedTable, group: str) -> DataFrame:
    """Test every pair of groups that meet the minimum size, Holm-corrected within each variable.

    Each test ranks only its own two groups, so a group's value counts are replicated for every pair
    it belongs to. Individual records are never cross-joined.

    A value's centred rank within a pair is the sum of its centred ranks in each group. With few
    groups, one sort per variable therefore covers all pairs; otherwise each pair is sorted.
    """
    sizes = materialize_with_size(_eligible_groups(counts, group).frame)
    quoted_group = quoted(group)
    non_null_df = counts.frame.filter("value IS NOT NULL")
    eligible_df = lookup(non_null_df, sizes, ["variable", group], "inner")
    labels = sizes.frame.select(group).distinct().head(_MAX_GROUPS_RANKED_AT_ONCE + 1)
    use_single_sort = 0 < len(labels) <= _MAX_GROUPS_RANKED_AT_ONCE
    if use_single_sort:
        paired_df = _rank_within_pairs(
            counts.reduced(eligible_df), group, [row[0] for row in labels]
        )
    else:
        comparison_groups = sizes.reduced(
            sizes.frame.toDF("variable", "rival", "rival_n")
        )
        paired_df = lookup(
            eligible_df, comparison_groups, ["variable"], "inner", like=non_null_df
        )

    pair_counts_df = paired_df.filter(
        f"{quoted_group} != rival AND rival_n > 0"
    ).withColumns(
        {
            "group_a": F.expr(f"least({quoted_group}, rival)"),
            "group_b": F.expr(f"greatest({quoted_group}, rival)"),
            "n_a": F.expr(f"if({quoted_group} < rival, n, rival_n)"),
        }
    )
    pair_keys = ["variable", "group_a", "group_b", "n_a"]
    tests_df = (_kruskal_wallis if use_single_sort else kruskal_wallis)(
        pair_counts_df, group, pair_keys
    )
    tests_df = tests_df.filter("status = 'ok'").selectExpr(
        *pair_keys, "n - n_a AS n_b", "h", "p_raw"
    )
    return holm_adjust(
        tests_df if use_single_sort else materialize_with_size(tests_df), ["variable"]
    )


def _rank_within_pairs(counts: SizedTable, group: str, labels: Sequence) -> DataFrame:
    """Replicate each count per comparison group (``rival``), with its centred ``rank`` in that pair."""
    in_group = {str(i): F.col(group) == label for i, label in enumerate(labels)}
    weights = {
        i: F.when(is_member, F.col("freq")).otherwise(0)
        for i, is_member in in_group.items()
    }
    own_rank = F.coalesce(
        *[F.when(in_group[i], F.expr(_centred_rank_sql(i))) for i in in_group]
    )
    stack_args = []
    for i, label in enumerate(labels):
        stack_args += [
            F.lit(label),
            F.col(f"total{i}"),
            F.expr(f"own_rank + {_centred_rank_sql(i)}"),
        ]
    stack_expr = F.stack(F.lit(len(labels)), *stack_args).alias(
        "rival", "rival_n", "rank"
    )
    return (
        running_totals(counts, ["variable"], ["value"], weights)
        .withColumn("own_rank", own_rank)
        .select("variable", group, "n", "value", "freq", stack_expr)
    )
