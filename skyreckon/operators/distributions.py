"""Build chart data: histograms, category shares, scatter points and map grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import row_count
from skyreckon.functions.numbers import as_double
from skyreckon.operators.filters import drop_nulls, filter_coordinates
from skyreckon.operators.normalize import coerce_types
from skyreckon.operators.ordering import top_per_group
from skyreckon.operators.profile import stack_labels
from skyreckon.operators.quantiles import melt
from skyreckon.runtime import materialize

# Chart labels for nulls and for values outside the top categories.
NULL_LABEL = "<NA>"
REMAINDER_LABEL = "Otros"
SMALLEST_MARKER, MARKER_RANGE = 10, 100


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 30, weight: str | None = None
) -> DataFrame:
    """Count values in equal-width bins over each column's range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant column's range
    is padded by 0.5 on each side. A column with no values produces no rows. ``weight`` names a
    column of counts if the rows are already aggregated.
    """
    weighted = df.withColumn("_rows", F.col(weight) if weight else F.lit(1))
    values = melt(weighted, columns, ["_rows"]).filter("value IS NOT NULL")
    padding = "if(min(value) = max(value), 0.5D, 0)"
    column_ranges = materialize(
        values.groupBy("variable").agg(
            F.expr(f"min(value) - {padding} AS low"),
            F.expr(f"max(value) + {padding} AS high"),
        )
    )

    def edge_sql(bin_index: str) -> str:
        return f"low + (high - low) * ({bin_index}) / {bins}"

    # Floating-point division can put a value in the wrong bin, so correct it against the edges.
    correction = (
        f"int(value >= {edge_sql('guess + 1')}) - int(value < {edge_sql('guess')})"
    )
    keys = ("variable", "low", "high")
    binned = (
        values.join(F.broadcast(column_ranges), "variable")
        .withColumn(
            "guess", F.expr(f"floor(try_divide(value - low, high - low) * {bins})")
        )
        .selectExpr(
            *keys, f"int(least(guess + {correction}, {bins - 1})) AS bin", "_rows AS n"
        )
    )
    empty_bins = column_ranges.selectExpr(
        *keys, f"explode(sequence(0, {bins - 1})) bin", "0 AS n"
    )
    counts = (
        binned.unionByName(empty_bins).groupBy(*keys, "bin").agg(F.expr("sum(n) AS n"))
    )
    return counts.selectExpr(
        "variable",
        "bin",
        f"{edge_sql('bin')} AS lower_edge",
        f"{edge_sql('bin + 1')} AS upper_edge",
        "n",
    )


def top_categories(
    df: DataFrame, columns: Sequence[str], n: int, weight: str | None = None
) -> DataFrame:
    """Return each column's ``n`` most frequent labels, with their rank in ``slot``.

    Ties are broken by label, and nulls are labelled ``<NA>``. ``weight`` names a column of counts
    if the rows are already aggregated.
    """
    counts = (
        stack_labels(df, columns, [weight] if weight else [])
        .fillna({"label": NULL_LABEL})
        .groupBy("column_name", "label")
        .agg(row_count(weight).alias("records"))
    )
    top = top_per_group(
        counts, ["column_name"], [F.desc("records"), "label"], n, into="slot"
    )
    return top.select("column_name", "slot", "label", "records")


def top_categories_with_other(
    df: DataFrame,
    columns: Sequence[str],
    n: int,
    other_label: str = REMAINDER_LABEL,
    weight: str | None = None,
) -> DataFrame:
    """Return :func:`top_categories` with percentages and a final bucket for any remaining rows."""
    top_by_column = (
        top_categories(df, columns, n, weight)
        .groupBy("column_name")
        .agg(
            F.expr("collect_list(struct(slot, label, records)) slots"),
            F.expr("sum(records) top"),
        )
        .withColumns(
            {"total": df.agg(row_count(weight)).scalar(), "other": F.lit(other_label)}
        )
    )
    other_bucket = (
        f"named_struct('slot', {n + 1}, 'label', other, 'records', total - top)"
    )
    return (
        top_by_column.selectExpr(
            "column_name", f"inline(concat(slots, array({other_bucket})))", "total"
        )
        .filter("records > 0")
        .withColumn("percent", F.expr("100 * records / total"))
        .drop("total")
    )


def with_marker_weight(df: DataFrame, column: str) -> DataFrame:
    """Add ``weight``: the column (nulls as 0) min-max scaled to 10-110, or 10 if it is constant."""
    value = F.zeroifnull(as_double(df, column))
    min_and_range = df.agg(F.array(F.min(value), F.max(value) - F.min(value))).scalar()
    scaled = F.try_divide((value - min_and_range[0]) * MARKER_RANGE, min_and_range[1])
    return df.withColumn("weight", F.zeroifnull(scaled) + SMALLEST_MARKER)


def numeric_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Cast both columns to double and keep the rows where both are numeric."""
    return drop_nulls(coerce_types(df, {x: "double", y: "double"}), [x, y])


def scaled_points(df: DataFrame, x: str, y: str, size: str) -> DataFrame:
    """Keep the rows with both coordinates and add a marker ``weight`` scaled from ``size``."""
    return with_marker_weight(numeric_pairs(df, x, y), size)


def density_grid(
    df: DataFrame, latitude: str, longitude: str, size: str, into: str
) -> DataFrame:
    """Compute ``records``, total ``size`` and a marker weight per non-empty one-degree cell."""
    cells = (
        filter_coordinates(df, latitude, longitude)
        .groupBy(
            F.floor(latitude).cast("int").alias("cell_latitude"),
            F.floor(longitude).cast("int").alias("cell_longitude"),
        )
        .agg(F.count("*").alias("records"), F.zeroifnull(F.sum(size)).alias(into))
    )
    return with_marker_weight(materialize(cells), into)
