"""Data profiling: numeric column detection, summary statistics and completeness checks."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from skyreckon.functions.columns import all_of, quoted
from skyreckon.functions.numbers import is_decimal, nan_to_null
from skyreckon.operators.joins import lookup
from skyreckon.operators.quantiles import QUARTILES, bracketed_quantiles, melt
from skyreckon.runtime import create_local_dataframe, materialize

NUMERIC_PERCENT = 90


def detect_numeric(df: DataFrame) -> DataFrame:
    """Return ``row_count``, the ``parsed`` count and ``is_numeric`` per numeric or string column.

    A string column is numeric if more than 90% of all rows, including nulls, hold a decimal number.
    """
    checks = []
    for field in df.schema:
        has_numeric_type = isinstance(field.dataType, NumericType)
        if has_numeric_type or isinstance(field.dataType, StringType):
            value = nan_to_null(df, field.name)
            parsed_count = (
                F.count(value) if has_numeric_type else F.count_if(is_decimal(value))
            )
            checks.append(
                F.struct(F.lit(field.name), parsed_count, F.lit(has_numeric_type))
            )
    if not checks:
        schema = (
            "column_name string, row_count bigint, parsed bigint, is_numeric boolean"
        )
        return create_local_dataframe(df.sparkSession, [], schema)
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*checks).alias("checks"))
        .selectExpr("row_count", "inline(checks) AS (column_name, parsed, typed)")
        .selectExpr(
            "column_name",
            "row_count",
            "parsed",
            f"typed OR parsed * 100 > row_count * {NUMERIC_PERCENT} AS is_numeric",
        )
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of the columns that :func:`detect_numeric` classifies as numeric."""
    return sorted(
        row.column_name for row in detect_numeric(df).filter("is_numeric").collect()
    )


def moments(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, min, max and moment statistics per variable and group. Supports streaming.

    ``std`` and ``variance`` are population statistics. ``skewness`` and ``kurtosis`` are the
    sample-corrected G1 and excess G2: null for fewer than 3 and 4 values respectively, and
    otherwise 0 if all values are equal.
    """
    values_df = melt(df, variables, by).filter("value IS NOT NULL")
    return _apply_sample_correction(
        values_df.groupBy("variable", *by).agg(
            F.expr("count(1) n"), *_moment_aggregates()
        ),
        by,
    )


def _moment_aggregates() -> list[Column]:
    return [
        F.expr("min(value) AS minimum"),
        F.expr("avg(value) AS mean"),
        F.expr("max(value) AS maximum"),
        F.expr("if(min(value) = max(value), 0, var_pop(value)) AS variance"),
        F.expr("skewness(value) AS g1"),
        F.expr("kurtosis(value) AS g2"),
    ]


def _apply_sample_correction(stats_df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Add ``std`` and apply the sample correction to skewness ``g1`` and kurtosis ``g2``."""
    case_template = (
        "CASE WHEN n < {} THEN NULL WHEN minimum = maximum THEN 0 ELSE {} END"
    )
    return stats_df.selectExpr(
        "variable",
        *map(quoted, keep),
        "n",
        "minimum",
        "mean",
        "maximum",
        "sqrt(variance) AS std",
        "variance",
        case_template.format(3, "g1 * sqrt(n * (n - 1D)) / (n - 2)") + " AS skewness",
        case_template.format(4, "((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3)")
        + " AS kurtosis",
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :func:`moments` statistics and exact quartiles for each column that has values.

    Scans the table twice, without a full shuffle or sort of its values.
    """
    stats_df = bracketed_quantiles(
        melt(df, columns), ["variable"], QUARTILES, _moment_aggregates()
    ).frame
    corrected_df = _apply_sample_correction(stats_df, keep=QUARTILES)
    stat_cols = (
        "n minimum q1 median mean q3 maximum std variance skewness kurtosis".split()
    )
    return corrected_df.selectExpr("variable AS column_name", *stat_cols)


def stack_labels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``column_name`` and ``label``, retaining ``keep`` columns."""
    stack_args = [
        arg
        for name in columns
        for arg in (F.lit(name), F.expr(f"string({quoted(name)})"))
    ]
    return df.select(
        *keep, F.stack(F.lit(len(columns)), *stack_args).alias("column_name", "label")
    )


def group_summary(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    prefix: str,
    counted: str | None = None,
) -> DataFrame:
    """Compute a column's count, sum (0 if no values) and mean per group, excluding null keys.

    The count is the number of non-null values in ``counted``, which defaults to ``column``.
    """
    return (
        df.dropna(subset=list(by))
        .groupBy(*by)
        .agg(
            F.count(nan_to_null(df, counted or column)).alias(f"{prefix}_count"),
            F.zeroifnull(F.sum(nan_to_null(df, column))).alias(f"{prefix}_sum"),
            F.avg(nan_to_null(df, column)).alias(f"{prefix}_mean"),
        )
    )


def group_summaries(
    df: DataFrame, groupings: Mapping[tuple[str, ...], str], column: str, prefix: str
) -> dict[tuple[str, ...], DataFrame]:
    """Compute :func:`group_summary` for several grouping sets in one scan.

    ``groupings`` maps each grouping set to the column to count.
    """
    keys = list(dict.fromkeys(name for by in groupings for name in by))
    value = nan_to_null(df, column)
    counts = [F.count(nan_to_null(df, count_col)) for count_col in groupings.values()]
    totals_df = materialize(
        df.groupingSets([list(by) for by in groupings], *keys).agg(
            F.grouping_id().alias("_set"),
            F.array(*counts).alias("_counts"),
            F.zeroifnull(F.sum(value)).alias(f"{prefix}_sum"),
            F.avg(value).alias(f"{prefix}_mean"),
        )
    )
    summaries = {}
    for index, by in enumerate(groupings):
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(keys)) if name not in by
        )
        grouping_df = totals_df.filter(F.col("_set") == grouping_id).dropna(
            subset=list(by)
        )
        count = F.get("_counts", index).alias(f"{prefix}_count")
        summaries[by] = grouping_df.select(
            *by, count, f"{prefix}_sum", f"{prefix}_mean"
        )
    return summaries


def counts_by_year(df: DataFrame, date_col: str) -> DataFrame:
    """Count ``records`` for each ``year`` present in the data, ordered by year."""
    by_year = df.filter(F.isnotnull(date_col)).groupBy(F.year(date_col).alias("year"))
    return by_year.agg(F.count("*").alias("records")).orderBy("year")


def distinct_labels(
    df: DataFrame, column: str, order_col: str | None = None
) -> DataFrame:
    """Count ``records`` per distinct label, including null, and add the table's ``total_records``.

    If ``order_col`` is given, labels are sorted by first occurrence, reported as ``first_seen``.
    """
    first_seen = [F.min(order_col).alias("first_seen")] if order_col else []
    labels_df = materialize(
        df.groupBy(column).agg(*first_seen, F.count("*").alias("records"))
    )
    labels_df = labels_df.withColumn(
        "total_records", labels_df.agg(F.expr("sum(records)")).scalar()
    )
    return labels_df.orderBy("first_seen") if order_col else labels_df


def find_duplicate_keys(
    df: DataFrame, key: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Return duplicate non-null keys with their ``records`` and ``exact_repeats`` counts.

    ``exact_repeats`` counts rows that match an earlier row in every column not in ``ignore``.
    """
    # Count keys first so that full rows are compared only for the few duplicate keys.
    duplicate_keys_df = (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    return (
        lookup(df, duplicate_keys_df, [key], "semi")
        .groupBy(*[quoted(name) for name in df.columns if name not in ignore])
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            F.expr("sum(_copies) AS records"),
            F.expr("sum(_copies - 1) AS exact_repeats"),
        )
    )


def audit_completeness(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``loaded``, complete (``kept``) and incomplete (``lost``) rows per feature set and group."""
    complete_counts = [
        F.struct(
            F.lit(name),
            F.count_if(all_of(F.isnotnull(nan_to_null(df, c)) for c in columns)),
        )
        for name, columns in feature_sets.items()
    ]
    keys = [quoted(name) for name in by]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("loaded"), F.array(*complete_counts).alias("sets"))
        .selectExpr(*keys, "loaded", "inline(sets) AS (feature_set, kept)")
        .selectExpr("feature_set", *keys, "loaded", "kept", "loaded - kept AS lost")
    )
