"""Impute missing values from constants, rules and exact statistics of the input.

NaN counts as missing. Global statistics enter the plan as scalar subqueries; per-group statistics
are joined with :func:`skyreckon.operators.joins.lookup`, since groups may be skewed. When fitting
per-group statistics, an optional ``weight`` column gives each row's frequency weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import all_of, quoted
from skyreckon.functions.dates import clock_to_minutes, minutes_to_clock
from skyreckon.functions.numbers import as_double, nan_to_null
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import running_totals
from skyreckon.operators.quantiles import melt, quantiles, regroup, value_counts
from skyreckon.runtime import SizedTable, materialize_with_size

# Bin size for the range join that matches positions in a sorted group to their values.
_BLOCK_SIZE = 256


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill each named column with a fixed value."""
    return df.fillna(dict(values))


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column with its mean; an all-null column stays null."""
    values = {name: as_double(df, name) for name in columns}
    return df.withColumns(
        {
            name: F.coalesce(value, df.agg(F.avg(value)).scalar())
            for name, value in values.items()
        }
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column with its exact, interpolated median; an all-null column stays null."""
    counts = value_counts(melt(df, columns), ["variable"])
    median_map = F.expr("map_from_entries(collect_list(struct(variable, median)))")
    medians = quantiles(counts, ["variable"], {"median": 0.5}).agg(median_map).scalar()
    imputed = {name: F.coalesce(as_double(df, name), medians[name]) for name in columns}
    return df.withColumns(imputed)


def impute_mean_clock(df: DataFrame, column: str) -> DataFrame:
    """Fill null ``HH:MM`` times with the arithmetic mean minute, rounded half to even."""
    times = df.groupBy(column).count().withColumn("minute", clock_to_minutes(column))
    mean = F.expr("int(bround(sum(minute * count) / sum(nvl2(minute, count, NULL))))")
    return df.withColumn(
        column, F.coalesce(column, times.agg(minutes_to_clock(mean)).scalar())
    )


def impute_by_rule(
    df: DataFrame,
    column: str,
    rules: Sequence[tuple[Column, object]],
    default: object = None,
) -> DataFrame:
    """Fill missing values from the first matching ``(condition, value)`` rule."""
    cases = [F.when(condition, value) for condition, value in rules]
    return df.withColumn(
        column, F.coalesce(nan_to_null(df, column), *cases, F.lit(default))
    )


def impute_by_time_band(
    df: DataFrame,
    column: str,
    minute_col: str,
    bands: Sequence[tuple[int, int, str]],
    default: str,
) -> DataFrame:
    """Fill from half-open ``(start, end, label)`` minute-of-day bands, skipping null minutes."""
    minute = F.col(minute_col)
    rules = [(minute.between(start, end - 1), label) for start, end, label in bands]
    return impute_by_rule(df, column, [*rules, (minute.isNotNull(), default)])


@dataclass(frozen=True)
class GroupFill:
    """Per-group imputation values fitted on ``basis``.

    Fitting is a separate step so that several fills can be fitted on the same unimputed data.
    """

    basis: DataFrame
    column: str
    keys: Sequence[str]
    table: SizedTable
    kept: Column
    fallback: Column

    def transform(
        self,
        df: DataFrame,
        provenance_col: str | None = None,
        labels: tuple[str, str, str] = ("given", "group", "fallback"),
    ) -> DataFrame:
        """Impute the column, optionally recording each value's source in ``provenance_col``."""
        columns = {self.column: F.coalesce(self.kept, "_fill", self.fallback)}
        if provenance_col:
            columns[provenance_col] = (
                F.when(self.kept.isNotNull(), labels[0])
                .when(F.isnotnull("_fill"), labels[1])
                .otherwise(labels[2])
            )
        return (
            lookup(df, self.table, self.keys, like=self.basis)
            .withColumns(columns)
            .drop("_fill")
        )


def apply_fills(df: DataFrame, *fills: GroupFill) -> DataFrame:
    """Apply fills in order. If any is too large to broadcast, complete rows bypass the joins."""

    def apply_all(input_df: DataFrame) -> DataFrame:
        return reduce(lambda acc, fill: fill.transform(acc), fills, input_df)

    if all(fill.table.broadcastable for fill in fills):
        return apply_all(df)
    is_complete = all_of(fill.kept.isNotNull() for fill in fills)
    complete_df = df.filter(is_complete).withColumns(
        {fill.column: fill.kept for fill in fills}
    )
    return apply_all(df.filter(~is_complete)).unionByName(complete_df)


def fit_group_mode(
    df: DataFrame, column: str, group: str, default: object, weight: str | None = None
) -> GroupFill:
    """Fit each group's mode, breaking ties by smallest value and falling back to ``default``."""
    value = nan_to_null(df, column)
    counts = _frequencies(df, group, value, weight).filter("value IS NOT NULL")
    modes = counts.groupBy(group).agg(
        F.expr("min_by(value, struct(-freq, value)) AS _fill")
    )
    return GroupFill(
        df, column, [group], materialize_with_size(modes), value, F.lit(default)
    )


def fit_group_median(
    df: DataFrame, column: str, group: str, weight: str | None = None
) -> GroupFill:
    """Fit each group's exact median, falling back to the overall median for all-null groups."""
    value = as_double(df, column)
    counts = materialize_with_size(_frequencies(df, group, value, weight))
    medians = counts.reduced(quantiles(counts, [group], {"_fill": 0.5}).drop("n"))
    return GroupFill(df, column, [group], medians, value, _overall_median(counts))


def fit_bounded_median(
    df: DataFrame, column: str, group: str, bound: str, weight: str | None = None
) -> GroupFill:
    """Fit replacements for values that are missing or exceed the row's ``bound``.

    The replacement is the median of the group's values at or below that bound, falling back to
    the lesser of the overall median and the bound.
    """
    value, limit = as_double(df, column), F.col(bound)
    valid = F.when(value <= limit, value)
    query_bound = F.when(valid.isNull(), limit.cast("double"))
    stacked = F.stack(
        F.lit(2), value, _weight_column(weight), query_bound, F.lit(0).cast("bigint")
    )
    counts = materialize_with_size(
        df.select(group, stacked.alias("value", "freq"))
        .filter("value IS NOT NULL")
        .groupBy(group, "value")
        .agg(F.expr("sum(freq) AS freq"), F.expr("bool_or(freq = 0) AS is_bound"))
    )
    medians = (
        values_within_bounds(counts, group, ["(_n - 1) div 2", "_n div 2"])
        .groupBy(group, F.col("_bound").cast(df.schema[bound].dataType).alias(bound))
        .agg(F.expr("avg(value) AS _fill"))
    )
    overall_median = _overall_median(counts.reduced(counts.frame.filter("freq > 0")))
    fallback = F.when(overall_median > limit, limit).otherwise(overall_median)
    return GroupFill(
        df, column, [group, bound], materialize_with_size(medians), valid, fallback
    )


def values_within_bounds(
    counts: DataFrame | SizedTable, group: str, positions: Sequence[str]
) -> DataFrame:
    """Return the ``value`` at each position among the ``_n`` sorted values up to each ``_bound``.

    ``counts`` holds the ``freq`` of each ``value`` per group, with bounds flagged by ``is_bound``.
    ``positions`` are zero-based SQL expressions in terms of ``_n``.

    Joining every bound to all values below it would be quadratic within a group. Instead, bounds
    are sorted together with the values, and a running total counts the values within each bound.
    The target value then has a known position in the sorted group and is found by an equi-join.
    """
    cumulative = running_totals(counts, [group], ["value"], "freq")
    group_key = quoted(group)
    target_positions = (
        cumulative.filter("is_bound AND before + tied > 0")
        .selectExpr(group_key, "value AS _bound", "before + tied AS _n")
        .selectExpr("*", f"explode(array({', '.join(positions)})) AS position")
    )
    value_ranges = cumulative.filter("tied > 0").selectExpr(
        group_key,
        "value",
        "before AS first",
        "before + tied - 1 AS last",
        f"explode(sequence(before div {_BLOCK_SIZE}, (before + tied - 1) div {_BLOCK_SIZE})) AS block",
    )
    return (
        target_positions.withColumn("block", F.expr(f"position div {_BLOCK_SIZE}"))
        .join(value_ranges, [group, "block"])
        .filter("position BETWEEN first AND last")
        .select(group, "_bound", "_n", "value")
    )


def _weight_column(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(1)).cast("bigint")


def _frequencies(
    df: DataFrame, group: str, value: Column, weight: str | None
) -> DataFrame:
    return df.groupBy(group, value.alias("value")).agg(
        F.sum(_weight_column(weight)).alias("freq")
    )


def _overall_median(counts: SizedTable) -> Column:
    return quantiles(regroup(counts, []), [], {"median": 0.5}).select("median").scalar()


def impute_group_mode(
    df: DataFrame, column: str, group: str, default: object
) -> DataFrame:
    """Impute missing values with the group mode. See :func:`fit_group_mode`."""
    return apply_fills(df, fit_group_mode(df, column, group, default))


def impute_group_median(df: DataFrame, column: str, group: str) -> DataFrame:
    """Impute missing values with the group median. See :func:`fit_group_median`."""
    return apply_fills(df, fit_group_median(df, column, group))


def impute_bounded_median(
    df: DataFrame, column: str, group: str, bound: str
) -> DataFrame:
    """Replace values that are missing or exceed ``bound``. See :func:`fit_bounded_median`."""
    return apply_fills(df, fit_bounded_median(df, column, group, bound))
