"""Estimate leave-one-out imputation error by holding out each known value and imputing it.

No refitting is needed. Holding out one value shifts a median by at most one position, and a mode at
most to the second most frequent value, so all trials can be derived from the value counts. A trials
table has ``value`` (null if missing), ``freq`` (the row count) and ``refill`` (the imputed value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.numbers import as_double
from skyreckon.operators.impute import values_within_bounds
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import top_per_group
from skyreckon.operators.quantiles import ranked_values, regroup, value_counts
from skyreckon.runtime import SizedTable

# The three positions in ``n`` sorted values that determine every leave-one-out median.
_MIDDLE_POSITIONS = [f"({{n}} - 2) div 2 + {offset}" for offset in range(3)]


def mean_trials(df: DataFrame, column: str) -> DataFrame:
    """Return leave-one-out trials for :func:`skyreckon.operators.impute.impute_mean`."""
    values = df.select(as_double(df, column).alias("value"))
    totals = values.selectExpr("struct(sum(value) AS sum, count(value) AS n)").scalar()
    imputed = "try_divide(totals.sum - value, totals.n - 1) AS refill"
    return values.withColumn("totals", totals).selectExpr(
        "value", "1L AS freq", imputed
    )


def median_trials(df: DataFrame, column: str) -> DataFrame:
    """Return leave-one-out trials for :func:`skyreckon.operators.impute.impute_median`."""
    counts = _count_values(df, column)
    return _build_trials(
        _with_overall_middle_values(counts.frame, counts),
        _leave_one_out_median("overall"),
    )


def group_median_trials(df: DataFrame, column: str, group: str) -> DataFrame:
    """Return leave-one-out trials for :func:`skyreckon.operators.impute.impute_group_median`."""
    counts = _count_values(df, column, key=group)
    joined = lookup(counts.frame, _middle_values(counts, ["key"]), ["key"])
    imputed = F.coalesce(
        _leave_one_out_median("pool"), _leave_one_out_median("overall")
    )
    return _build_trials(_with_overall_middle_values(joined, counts), imputed)


def bounded_median_trials(
    df: DataFrame, column: str, group: str, bound: str
) -> DataFrame:
    """Return leave-one-out trials for :func:`skyreckon.operators.impute.impute_bounded_median`.

    A value above its row's bound counts as missing, but still contributes to other rows' medians.
    """
    counts = _count_values(df, column, key=group, bound=bound)
    with_bounds = (
        counts.frame.selectExpr(
            "key", "stack(2, value, freq, double(bound), 0L) AS (value, freq)"
        )
        .filter("value IS NOT NULL")
        .groupBy("key", "value")
        .agg(F.expr("sum(freq) AS freq"), F.expr("bool_or(freq = 0) AS is_bound"))
    )
    middle_values = (
        values_within_bounds(
            with_bounds,
            "key",
            [position.format(n="_n") for position in _MIDDLE_POSITIONS],
        )
        .filter("_n > 1")
        .groupBy("key", F.col("_bound").cast(df.schema[bound].dataType).alias("bound"))
        .agg(
            F.expr(
                "struct(max(_n) AS n, sort_array(collect_list(value)) AS middle) AS pool"
            )
        )
    )
    joined = _with_overall_middle_values(
        lookup(counts.frame, middle_values, ["key", "bound"]), counts
    )
    overall = _leave_one_out_median("overall")
    limit = F.col("bound")
    imputed = F.coalesce(
        _leave_one_out_median("pool"), F.when(overall > limit, limit).otherwise(overall)
    )
    return _build_trials(
        joined.withColumn("value", F.expr("if(value <= bound, value, NULL)")), imputed
    )


def group_mode_trials(
    df: DataFrame, column: str, group: str, default: float
) -> DataFrame:
    """Return leave-one-out trials for :func:`skyreckon.operators.impute.impute_group_mode`.

    The column must be numeric.
    """
    counts = _count_values(df, column, key=group)
    non_null = counts.frame.filter("value IS NOT NULL")
    top_values = (
        top_per_group(non_null, ["key"], [F.desc("freq"), "value"], 2)
        .groupBy("key")
        .agg(F.expr("collect_list(struct(freq, value)) AS leaders"))
    )
    sort_key = "struct(int(x.value = value) - x.freq AS order, x.value AS mode)"
    candidates = f"transform(leaders, x -> {sort_key})"
    mode = F.expr(f"array_min(filter({candidates}, x -> x.order < 0)).mode")
    return _build_trials(
        lookup(counts.frame, top_values, ["key"]), F.coalesce(mode, F.lit(default))
    )


def summarise_trials(trials: DataFrame) -> DataFrame:
    """Return one row with the missing count (``gaps``), scored ``trials``, bias, MAE and RMSE."""
    errors = trials.selectExpr(
        "*", "refill - value AS error", "nvl2(error, freq, 0) AS tried"
    )
    return errors.selectExpr(
        "coalesce(sum(nvl2(value, 0, freq)), 0) AS gaps",
        "coalesce(sum(tried), 0) AS trials",
        "try_divide(sum(tried * error), sum(tried)) AS bias",
        "try_divide(sum(tried * abs(error)), sum(tried)) AS mae",
        "sqrt(try_divide(sum(tried * error * error), sum(tried))) AS rmse",
    )


def _count_values(df: DataFrame, column: str, **keys: str) -> SizedTable:
    renamed = df.select(*keys.values(), as_double(df, column)).toDF(*keys, "value")
    return value_counts(renamed, list(keys))


def _middle_values(counts: SizedTable, by: list[str]) -> DataFrame:
    """Return the count and middle three values as ``pool`` for each group of two or more values."""
    middle_exprs = [
        f"max(if(before <= {position.format(n='total')}, value, NULL))"
        for position in _MIDDLE_POSITIONS
    ]
    pool = F.expr(
        f"struct(max(total) AS n, array({', '.join(middle_exprs)}) AS middle) AS pool"
    )
    return ranked_values(counts, by).filter("total > 1").groupBy(*by).agg(pool)


def _with_overall_middle_values(df: DataFrame, counts: SizedTable) -> DataFrame:
    return df.withColumn("overall", _middle_values(regroup(counts, []), []).scalar())


def _leave_one_out_median(pool: str) -> Column:
    """Return the median of ``pool`` excluding the row's own ``value``.

    Removing that value shifts all later values down one position in the sort order.
    """
    first, second, third = (f"get({pool}.middle, {i})" for i in range(3))
    low = f"if({first} < value, {first}, {second})"
    high = f"if({second} < value, {second}, {third})"
    return F.expr(f"if({pool}.n % 2 = 0, {low}, ({low} + {high}) / 2)")


def _build_trials(df: DataFrame, imputed: Column) -> DataFrame:
    return df.select("value", "freq", imputed.alias("refill"))
