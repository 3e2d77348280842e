"""Per-group means and covariances, computed within whole-stage code generation.

Spark's ``covar_pop`` keeps four aggregation buffer fields per pair of variables, so seven variables
are enough to disable whole-stage code generation. Here the first pass computes each group's means,
and the second sums the products of the deviations from them, using one buffer field per pair. The
deviations are also summed to correct rounding error in the means (the corrected two-pass
algorithm of Chan, Golub and LeVeque, 1983). Both passes partially aggregate before the shuffle, and
neither row order nor outliers in other groups affect a group's result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import computed_once
from skyreckon.operators.joins import lookup
from skyreckon.runtime import materialize_with_size, create_local_dataframe

# Spark generates code for aggregations of up to 100 fields. The pairwise products of 13 values need
# 91 sums and a 9x9 tile needs 81, so both leave room for grouping columns.
_MOST_AT_ONCE, _TILE_SIDE = 13, 9


def centred_moments(
    df: DataFrame,
    variables: Sequence[Column],
    by: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Compute ``n``, ``means`` and population ``covariances`` per group of at least ``min_rows``.

    The variables must be non-null doubles. ``covariances`` is the upper triangle of the covariance
    matrix in row-major order. Rows with a null in ``by`` are excluded.
    """
    names = [f"_v{i}" for i in range(len(variables))]
    values_df = df.select(*by, *variables).toDF(*by, *names)
    means = _array_sql(f"avg({name})" for name in names)
    centroids = values_df.groupBy(*by).agg(
        F.expr("count(1) AS _rows"), F.expr(f"{means} AS _centre")
    )
    centroids = centroids.filter(f"_rows >= {max(min_rows, 1)}").drop("_rows")
    centroid_rows = materialize_with_size(centroids) if by else centroids.collect()

    def add_centroid(input_df: DataFrame) -> DataFrame:
        if by:
            return lookup(input_df, centroid_rows, by, "inner")
        # Unlike literals, a subquery generates the same code for every fit, so it compiles once.
        centroid = create_local_dataframe(
            df.sparkSession, centroid_rows, "centre array<double>"
        ).scalar()
        return (input_df if centroid_rows else input_df.limit(0)).withColumn(
            "_centre", centroid
        )

    # Non-nullable deviations avoid null checks in each product.
    deviations = [f"{name} - nvl(get(_centre, {i}), 0)" for i, name in enumerate(names)]
    sums = _product_sums(add_centroid(values_df), ["1D", *deviations], by)
    pairs = _array_sql(
        map(_array_sql, combinations_with_replacement(range(1, len(names) + 1), 2))
    )
    comoment = (
        f"_sums[i + {len(names) + 1}] - _sums[pair[0]] * _sums[pair[1]] / _sums[0]"
    )
    moment_exprs = (
        "bigint(_sums[0]) AS n",
        "transform(_centre, (centre, i) -> centre + _sums[i + 1] / _sums[0]) AS means",
        f"transform({pairs}, (pair, i) -> ({comoment}) / _sums[0]) AS covariances",
    )
    return add_centroid(sums).select(*by, *map(F.expr, moment_exprs))


def _product_sums(df: DataFrame, values: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Sum pairwise products per group into ``_sums``, an upper triangle in row-major order.

    Uses one scan for any number of values. Above the code generation limit, products are computed
    in square tiles: each row is replicated per tile, with the tile as an extra grouping key.
    """
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    if len(values) <= _MOST_AT_ONCE:
        factors = df.select(
            *by, *[F.expr(f"{value} AS _f{i}") for i, value in enumerate(values)]
        )
        sums = _array_sql(f"sum(_f{a} * _f{b})" for a, b in pairs)
        return factors.groupBy(*by).agg(F.expr(f"{sums} AS _sums"))

    origins = list(combinations_with_replacement(range(0, len(values), _TILE_SIDE), 2))
    tile_keys = ("_top", "_left")
    offsets = range(_TILE_SIDE)

    def to_flat_index(a: int, b: int) -> int:
        row, column = a % _TILE_SIDE, b % _TILE_SIDE
        return (
            origins.index((a - row, b - column)) * _TILE_SIDE + row
        ) * _TILE_SIDE + column

    tiles = _array_sql(
        f"struct({top} AS _top, {left} AS _left)" for top, left in origins
    )
    factors = [
        f"nvl(get(_all, {key} + {i}), 0) AS {key}{i}"
        for key in tile_keys
        for i in offsets
    ]
    sums = _array_sql(f"sum(_top{a} * _left{b})" for a in offsets for b in offsets)
    flattened_tiles = (
        "flatten(sort_array(collect_list(struct(_top, _left, _cells)))._cells)"
    )
    triangle = f"transform({_array_sql(to_flat_index(*pair) for pair in pairs)}, i -> _cells[i])"
    return (
        df.select(*by, F.expr(f"{_array_sql(values)} AS _all"))
        .selectExpr("*", f"inline({tiles})")
        .select(*by, *tile_keys, *map(F.expr, factors))
        .groupBy(*by, *tile_keys)
        .agg(F.expr(f"{sums} AS _cells"))
        .groupBy(*by)
        .agg(F.expr(f"{flattened_tiles} AS _cells"))
        .transform(computed_once, ["_cells"])
        .select(*by, F.expr(f"{triangle} AS _sums"))
    )


def _array_sql(elements: Iterable) -> str:
    return f"array({', '.join(map(str, elements))})"
