"""Exact quantiles, box plot statistics and ranks, computed from value counts.

Spark's ``percentile`` collects all distinct values of a group in one task. This module keeps them
distributed: duplicates are aggregated before the shuffle, running totals give each value its range
of positions, and a regular aggregate selects the values at the target positions. When only a few
quantiles of a high-cardinality column are needed, an approximate sketch brackets them first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import quoted, require_columns
from skyreckon.functions.numbers import as_double
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import running_totals
from skyreckon.runtime import SizedTable, materialize_with_size, rows_per_task

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
_SKETCH_ACCURACY = 2000


def melt(df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to long format (``by``, ``variable``, ``value``) so all variables share one scan.

    Values are cast to double. Null, NaN and non-numeric values become null.
    """
    require_columns(df, [*variables, *by])
    stack_args = [
        arg for name in variables for arg in (F.lit(name), as_double(df, name))
    ]
    if not stack_args:
        return df.selectExpr(*map(quoted, by), "'' AS variable", "0D AS value").limit(0)
    return df.select(
        *by, F.stack(F.lit(len(variables)), *stack_args).alias("variable", "value")
    )


def value_counts(long: DataFrame, by: Sequence[str]) -> SizedTable:
    """Count the occurrences (``freq``) of each ``value`` per group, including null."""
    return materialize_with_size(
        long.groupBy(*by, "value").agg(F.expr("count(1) AS freq"))
    )


def regroup(counts: SizedTable, by: Sequence[str]) -> SizedTable:
    """Roll up value counts to a coarser grouping."""
    return counts.reduced(
        counts.frame.groupBy(*by, "value").agg(F.expr("sum(freq) AS freq"))
    )


def ranked_values(counts: SizedTable, by: Sequence[str]) -> DataFrame:
    """Return non-null value counts with per-group running totals ``before``, ``tied`` and ``total``."""
    non_null_counts = SizedTable(
        counts.frame.filter("value IS NOT NULL"), counts.rows, counts.size
    )
    return running_totals(non_null_counts, by, ["value"], "freq")


def quantile(p: float) -> Column:
    """Aggregate :func:`ranked_values` to the value interpolated at position ``p * (n - 1)``."""
    position = f"(total - 1) * {p}D"
    low, high = (
        f"max(if(before <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * max({position} % 1)")


def quantiles(
    counts: SizedTable, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and one column per named quantile for each group that has values."""
    quantile_exprs = [quantile(p).alias(name) for name, p in probabilities.items()]
    return (
        ranked_values(counts, by)
        .groupBy(*by)
        .agg(F.expr("sum(freq) AS n"), *quantile_exprs)
    )


def bracketed_quantiles(
    long: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    margin: float = 2 / _SKETCH_ACCURACY,
) -> SizedTable:
    """Compute the :func:`quantiles` output, plus ``extra_aggs``, from unaggregated ``value`` rows.

    The first scan sketches each group and brackets each quantile within ``margin`` of its rank. The
    second counts each distinct value inside the brackets and treats each range outside them as one
    bucket, so only a small fraction of the values is shuffled and ranked. If a quantile falls inside
    such a bucket, the computation is retried with wider brackets, so the result is always exact.
    Rows with a null in ``by`` are excluded.
    """
    values_df = long.filter("value IS NOT NULL")
    bracket_probs = [
        min(max(p + delta, 0.0), 1.0)
        for p in probabilities.values()
        for delta in (-margin, margin)
    ]
    sketch = F.percentile_approx("value", bracket_probs, _SKETCH_ACCURACY).alias(
        "_edges"
    )
    group_stats = materialize_with_size(
        values_df.groupBy(*by).agg(sketch, F.count("*").alias("n"), *extra_aggs)
    )

    lower_bounds_passed = " + ".join(
        f"int(value >= _edges[{2 * i}])" for i in range(len(probabilities))
    )
    upper_bounds_passed = " + ".join(
        f"int(value > _edges[{2 * i + 1}])" for i in range(len(probabilities))
    )
    buckets_df = (
        lookup(
            values_df,
            group_stats.reduced(group_stats.frame.select(*by, "_edges")),
            by,
            "inner",
        )
        .groupBy(
            *by,
            F.expr(upper_bounds_passed),
            F.expr(f"if({lower_bounds_passed} > {upper_bounds_passed}, value, NULL)"),
        )
        .agg(
            F.expr("count(1) AS freq"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .select(*by, "freq", "low", "high")
    )
    quantile_exprs = [
        _quantile_from_ranges(p).alias(name) for name, p in probabilities.items()
    ]
    quantiles_df = (
        running_totals(buckets_df, by, ["low"], "freq")
        .groupBy(*by)
        .agg(*quantile_exprs)
    )
    result = materialize_with_size(
        lookup(quantiles_df, group_stats, by, "inner").drop("_edges")
    )
    unresolved_df = result.frame.filter(
        " OR ".join(f"{quoted(name)} IS NULL" for name in probabilities)
    )
    if margin < 1 and not unresolved_df.isEmpty():
        return bracketed_quantiles(long, by, probabilities, extra_aggs, 16 * margin)
    return result


def _quantile_from_ranges(p: float) -> Column:
    """Compute :func:`quantile` over buckets whose only known values are their min and max."""
    position = f"(total - 1) * {p}D"
    low, high = (
        f"""max(CASE WHEN {round_fn}({position}) = before THEN low
            WHEN {round_fn}({position}) BETWEEN if(low = high, before, before + freq - 1)
                AND before + freq - 1 THEN high END)"""
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * max({position} % 1)")


def _with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add the lower and upper Tukey fences used to detect outliers."""
    return quartiles_df.selectExpr(
        "*",
        f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AS lower_fence",
        f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AS upper_fence",
    )


def compute_fences(counts: SizedTable, by: Sequence[str]) -> SizedTable:
    """Compute quartiles and Tukey fences per group."""
    return counts.reduced(_with_fences(quantiles(counts, by, QUARTILES)))


def box_stats_from_counts(counts: SizedTable, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the extremes within the fences) and outlier counts per group."""
    return _compute_whiskers(counts.frame, compute_fences(counts, by), by)


def _compute_whiskers(
    values_df: DataFrame, fences: SizedTable, by: Sequence[str]
) -> DataFrame:
    joined_df = lookup(values_df, fences, by, "inner")
    return joined_df.groupBy(*by, "n", *QUARTILES).agg(
        F.expr(
            "least(q1, min(value) FILTER (WHERE value >= lower_fence)) AS whisker_low"
        ),
        F.expr(
            "greatest(q3, max(value) FILTER (WHERE value <= upper_fence)) AS whisker_high"
        ),
        F.expr("sum(if(value < lower_fence, freq, 0)) AS outliers_low"),
        F.expr("sum(if(value > upper_fence, freq, 0)) AS outliers_high"),
    )


def box_stats(df: DataFrame, variables: Sequence[str], group: str) -> DataFrame:
    """Compute box plot statistics for each variable and non-null value of ``group``."""
    long_df = melt(df.dropna(subset=[group]), variables, [group])
    by = ["variable", group]
    if df.count() <= rows_per_task(df.sparkSession):
        # Every group is small enough to sort in one task, which saves two scans.
        return box_stats_from_counts(value_counts(long_df, by), by)
    quartiles = bracketed_quantiles(long_df, by, QUARTILES)
    fences = quartiles.reduced(_with_fences(quartiles.frame))
    return _compute_whiskers(long_df.withColumn("freq", F.lit(1)), fences, by)


def box_outliers(df: DataFrame, column: str, group: str) -> DataFrame:
    """Return rows whose value is strictly outside their group's fences, with the fence columns."""
    value = as_double(df, column)
    fences = compute_fences(
        value_counts(df.select(group, value.alias("value")), [group]), [group]
    )
    fences = fences.reduced(fences.frame.select(group, "lower_fence", "upper_fence"))
    within_fences = value.between(F.col("lower_fence"), F.col("upper_fence"))
    return lookup(df, fences, [group], "inner").filter(~within_fences)


def mid_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_rank``, the 1-based rank over the whole table. Ties get their average rank."""
    counts = value_counts(melt(df, columns), ["variable"])
    totals_df = ranked_values(counts, ["variable"])
    ranks = materialize_with_size(
        totals_df.selectExpr("variable", "value", "before + (tied + 1) / 2 AS rank")
    )
    join_keys = {name: f"_value{i}" for i, name in enumerate(columns)}
    ranked_df = keyed_df = df.withColumns(
        {key: as_double(df, name) for name, key in join_keys.items()}
    )
    for name, key in join_keys.items():
        column_ranks_df = ranks.frame.filter(F.col("variable") == name).select(
            "value", "rank"
        )
        ranked_df = lookup(
            ranked_df,
            ranks.reduced(column_ranks_df.toDF(key, f"{name}_rank")),
            [key],
            like=keyed_df,
        )
    return ranked_df.drop(*join_keys.values())
