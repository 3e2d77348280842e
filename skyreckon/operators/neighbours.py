"""Exact k-nearest-neighbour joins by Euclidean distance, for low-dimensional numeric features.

1. Rows with identical features are deduplicated: each point keeps only its k lowest keys and is
   queried only once. This reduces a heavily duplicated point to k rows.
2. A k-d tree partitions the space into cells of similar row count, at least one per core. Executors
   build it level by level, each splitting one oversized cell using a bounded sample of its points.
3. Points are shuffled to their cells and searched locally, giving each query a search radius.
4. A query whose radius overlaps other cells also searches those cells, and the results are merged.

Sampling uses a hash of the key and affects only partitioning, not the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from skyreckon.functions.columns import quoted
from skyreckon.functions.draws import random_uniform
from skyreckon.functions.geometry import KDTree, as_matrix, find_nearest_neighbours
from skyreckon.operators.filters import filter_finite
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import top_per_group
from skyreckon.runtime import (
    SizedTable,
    run_concurrently,
    materialize_with_size,
    rows_per_task,
    materialize,
)

_SAMPLE_PER_CELL = 256
_CELLS_PER_CUT = 512
_MIN_CELLS = 8
# Limits the broadcast tree to tens of megabytes. Past this limit, cells grow at linear cost.
_MAX_CELLS = 1 << 18
_MAX_TASKS = 20_000


def with_neighbours(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    key: str,
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``neighbours`` to each query row: its ``k`` nearest training rows, nearest first.

    Each is a struct of ``distance2`` (the squared distance), ``key`` and the ``carry`` columns.
    Ties are broken by the lower key. Rows with null or non-finite features are excluded.
    """
    neighbours = neighbours_by_point(queries, train, features, key, k, carry)
    joined = lookup(filter_finite(queries, features), neighbours, features)
    return joined.withColumn("neighbours", F.expr("coalesce(neighbours, array())"))


def neighbours_by_point(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    key: str,
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``neighbours`` as in :func:`with_neighbours`, once per distinct query point."""
    queries, train = filter_finite(queries, features), filter_finite(train, features)
    points, query_points = run_concurrently(
        train.sparkSession,
        [
            lambda: _distinct_points(train, features, key, k, carry),
            lambda: materialize_with_size(queries.select(*features).distinct()),
        ],
    )
    return _find_neighbours(points, query_points, features, k)


def with_neighbours_excluding_self(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int,
    carry: Sequence[str] = (),
    recall: float = 1.0,
) -> DataFrame:
    """Add ``neighbours`` as in :func:`with_neighbours`, from the other rows of the same table.

    ``recall`` is the minimum fraction of true neighbours. Those closer than the cell boundary are
    always exact; if they alone meet a ``recall`` below 1, the cross-cell search is skipped.
    """
    df = filter_finite(df, features)
    points = _distinct_points(df, features, key, k + 1, carry)
    neighbours = _find_neighbours(
        points, None, features, k + 1, int((1 - recall) * points.rows * k)
    )
    without_self = (
        f"slice(filter(neighbours, other -> other.key != {quoted(key)}), 1, {k})"
    )
    return lookup(df, neighbours, features).withColumn(
        "neighbours", F.expr(without_self)
    )


def explode_neighbours(df: DataFrame, key: str) -> DataFrame:
    """Explode ``neighbours`` into rows of ``neighbour_rank``, ``neighbour_no`` and ``distance``."""
    exploded = df.selectExpr(
        quoted(key), "posexplode_outer(neighbours) AS (place, other)"
    )
    return exploded.filter("place IS NOT NULL").selectExpr(
        quoted(key),
        "place + 1 AS neighbour_rank",
        "other.key AS neighbour_no",
        "sqrt(other.distance2) AS distance",
    )


def knn_join(
    queries: DataFrame, train: DataFrame, features: Sequence[str], key: str, k: int
) -> DataFrame:
    """Return one row for each of the ``k`` nearest training rows of each query."""
    return explode_neighbours(with_neighbours(queries, train, features, key, k), key)


def _distinct_points(
    train: DataFrame, features: Sequence[str], key: str, k: int, carry: Sequence[str]
) -> SizedTable:
    rows = train.select(*features, F.col(key).alias("key"), *carry)
    return materialize_with_size(
        top_per_group(rows, features, ["key"], k, into="_copy")
    )


def _find_neighbours(
    points: SizedTable,
    queries: SizedTable | None,
    features: Sequence[str],
    k: int,
    max_misses: int = 0,
) -> DataFrame:
    """Find the ``neighbours`` of each distinct point in ``queries``, or in ``points`` if None.

    Up to ``max_misses`` neighbours in total may differ from the exact result.
    """
    spark = points.frame.sparkSession
    # Approximate results depend on the partitioning, so it must then not depend on cluster size.
    cores = 1 if max_misses else spark.sparkContext.defaultParallelism
    tree = partition_space(points, features, k, max(cores, _MIN_CELLS))
    # Broadcast plain arrays so that executors can deserialize them without our classes.
    cells = spark.sparkContext.broadcast(tuple(tree))
    search = _CellSearch(
        features=tuple(features),
        k=k,
        tasks=min(int(np.count_nonzero(tree.child == 0)), _MAX_TASKS),
        may_crowd=(queries or points).rows > rows_per_task(spark),
    )
    candidates = search.locate(points.frame, cells)
    probes = (
        search.locate(queries.frame, cells)
        if queries
        else candidates.filter("_copy = 1")
    )
    probes = probes.select(
        *features, "_cell", "_clearance2", F.lit(np.inf).alias("_radius2")
    )
    candidates = candidates.drop("_copy")

    local_knn = materialize(search.run(candidates, probes, cells))
    unresolved = local_knn.filter("size(_beyond) > 0")
    if max_misses and _count_unverified_neighbours(unresolved, k) <= max_misses:
        return local_knn.select(*features, "neighbours")

    cross_cell_probes = unresolved.selectExpr(
        *map(quoted, features),
        "explode(_beyond) AS _cell",
        "_clearance2",
        f"coalesce(get(neighbours, {k - 1}).distance2, double('inf')) AS _radius2",
    )
    if points.rows > rows_per_task(spark):
        # Probes lie outside the cell, so prune points further from its boundary than any radius.
        max_radii = cross_cell_probes.groupBy("_cell").agg(
            F.expr("max(_radius2) AS _depth2")
        )
        candidates = (
            lookup(candidates, max_radii, ["_cell"])
            .filter("_clearance2 <= _depth2")
            .drop("_depth2")
        )
    merged = search.merge(
        unresolved.unionByName(search.run(candidates, cross_cell_probes))
    )
    return (
        local_knn.filter("size(_beyond) = 0")
        .unionByName(merged)
        .select(*features, "neighbours")
    )


def _count_unverified_neighbours(neighbours: DataFrame, k: int) -> int:
    """Count neighbours further away than the cell boundary, weighted by rows per query point."""
    rows_at_point = "size(filter(neighbours, other -> other.distance2 = 0))"
    num_verified = "size(filter(neighbours, other -> other.distance2 <= _clearance2))"
    return (
        neighbours.selectExpr(f"sum({rows_at_point} * ({k} - {num_verified}))").first()[
            0
        ]
        or 0
    )


def partition_space(
    points: SizedTable, features: Sequence[str], k: int, fewest: int
) -> KDTree:
    """Build a k-d tree with at least ``fewest`` cells of ``k`` or more points, data permitting."""
    spark = points.frame.sparkSession
    target_size = min(rows_per_task(spark) // 4, 1.1 * points.rows / fewest)
    target_size = max(target_size, 4 * k, points.rows / _MAX_CELLS)
    tree = KDTree.fit(np.zeros((1, len(features))), 1)
    cell_size = points.rows
    while cell_size > target_size:
        cell_size = max(target_size, cell_size / _CELLS_PER_CUT)
        tree = _split_cells(tree, points.frame, features, k, cell_size)
    return tree


def _split_cells(
    tree: KDTree, points: DataFrame, features: Sequence[str], k: int, cell_size: float
) -> KDTree:
    """Split cells down to at most about ``cell_size`` points, collecting only their boundaries."""
    fraction = min(1.0, max(_SAMPLE_PER_CELL, 4 * k) / cell_size)
    broadcast_tree = points.sparkSession.sparkContext.broadcast(tuple(tree))

    def find_cell(*axes: pa.Array) -> pa.Array:
        return pa.array(
            KDTree(*broadcast_tree.value).home(np.column_stack(axes).astype(float))
        )

    def fit_subtree(sample: pa.Table) -> pa.Table:
        subtree = KDTree.fit(
            as_matrix(sample, features), int(cell_size * fraction), fewest=k
        )
        arrays = {name: [values.tolist()] for name, values in subtree._asdict().items()}
        return pa.table({"cell": sample["_cell"][:1]} | arrays)

    sample = points.filter(random_uniform(F.col("key"), 0, "cells") <= fraction).select(
        *features
    )
    cell = (
        F.arrow_udf(find_cell, "long")(*features)
        if len(tree.child) > 1
        else F.lit(0).cast("long")
    )
    schema = """cell long, axis array<long>, cut array<double>, child array<long>,
        lower array<array<double>>, upper array<array<double>>"""
    by_cell = sample.withColumn("_cell", cell).groupBy("_cell")
    subtrees = by_cell.applyInArrow(fit_subtree, schema).collect()
    return tree.refined(
        {cell: KDTree(*map(np.array, arrays)) for cell, *arrays in subtrees}
    )


def _find_hot_cells(probes: DataFrame) -> SizedTable:
    """Return the cells with too many probes for one task, each with its salt count ``_lanes``."""
    salt_count = F.expr(
        f"int(ceil(count(1) / {rows_per_task(probes.sparkSession)})) AS _lanes"
    )
    return materialize_with_size(
        probes.groupBy("_cell").agg(salt_count).filter("_lanes > 1")
    )


@dataclass(frozen=True)
class _CellSearch:
    """Nearest-neighbour search partitioned by cell, with one task per cell."""

    features: tuple[str, ...]
    k: int
    tasks: int
    may_crowd: bool

    def locate(self, rows: DataFrame, cells: Broadcast) -> DataFrame:
        """Add each row's ``_cell`` and its squared distance to the boundary, ``_clearance2``."""

        def locate_batch(*axes: pa.Array) -> pa.Array:
            tree = KDTree(*cells.value)
            coords = np.column_stack(axes).astype(float)
            cell = tree.home(coords)
            arrays = [cell.astype(np.int32), tree.clearance2(coords, cell)]
            return pa.StructArray.from_arrays(arrays, ["_cell", "_clearance2"])

        locate_udf = F.arrow_udf(
            locate_batch, "_cell int, _clearance2 double"
        ).asNondeterministic()
        return rows.withColumn("_home", locate_udf(*self.features)).select(
            *rows.columns, "_home.*"
        )

    def run(
        self, points: DataFrame, probes: DataFrame, cells: Broadcast | None = None
    ) -> DataFrame:
        """Find each probe's ``neighbours`` in its ``_cell``, within squared radius ``_radius2``.

        If ``cells`` is given, ``_beyond`` lists the other cells that may hold closer neighbours.
        """
        features, k = self.features, self.k
        points = points.drop("_clearance2")
        payload = points.drop(*features, "_cell").schema
        entry_type = _struct_type(
            {"distance2": DoubleType()} | {f.name: f.dataType for f in payload}
        )
        rows = points.unionByName(probes, allowMissingColumns=True)
        result_types = {
            "_clearance2": DoubleType(),
            "neighbours": ArrayType(entry_type),
            "_beyond": ArrayType(IntegerType()),
        }
        schema = _struct_type(
            {name: rows.schema[name].dataType for name in features} | result_types
        )

        def search_cell(block: pa.Table) -> pa.Table:
            return _search_block(
                block, features, entry_type.names, k, cells and KDTree(*cells.value)
            )

        if self.may_crowd and (hot_cells := _find_hot_cells(probes)).rows:
            salted = self._in_lanes(rows, hot_cells)
            return salted.groupBy("_cell", "_lane").applyInArrow(search_cell, schema)
        # Cells are small but compute-intensive, so Spark must not coalesce their partitions.
        repartitioned = rows.repartitionById(self.tasks, "_cell")
        return repartitioned.groupBy("_cell").applyInArrow(search_cell, schema)

    def merge(self, partial_results: DataFrame) -> DataFrame:
        """Merge each query's results into its ``k`` nearest, keeping the shortest ``_beyond``."""
        return partial_results.groupBy(*self.features).agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(neighbours))), 1, {self.k}) neighbours"
            ),
            F.expr("min_by(_beyond, size(_beyond)) AS _beyond"),
            F.expr("min(_clearance2) AS _clearance2"),
        )

    def _in_lanes(self, rows: DataFrame, hot_cells: SizedTable) -> DataFrame:
        """Salt each hot cell's probes and replicate the cell's few points for every salt."""
        probe_salt = f"pmod(hash({', '.join(map(quoted, self.features))}), _lanes)"
        salts = f"explode(if(_radius2 IS NULL, sequence(0, _lanes - 1), array({probe_salt})))"
        with_salt_counts = lookup(rows, hot_cells, ["_cell"]).fillna({"_lanes": 1})
        return with_salt_counts.withColumn("_lane", F.expr(salts)).drop("_lanes")


def _struct_type(types: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def _search_block(
    block: pa.Table,
    features: Sequence[str],
    fields: Sequence[str],
    k: int,
    cells: KDTree | None,
) -> pa.Table:
    points = block.filter(pc.is_null(block["_radius2"])).sort_by("key")
    probes = block.filter(pc.is_valid(block["_radius2"]))
    queries = as_matrix(probes, features)
    radius2 = probes["_radius2"].to_numpy().copy()
    probe_idx, point_idx, distance2 = find_nearest_neighbours(
        as_matrix(points, features), queries, k, radius2
    )

    def group_by_probe(indices: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            indices.searchsorted(np.arange(len(queries) + 1)), values
        )

    payload = [points[name].take(point_idx).combine_chunks() for name in fields[1:]]
    neighbours = group_by_probe(
        probe_idx, pa.StructArray.from_arrays([distance2, *payload], fields)
    )
    crossing_idx = cell = np.empty(0, dtype=np.int64)
    if cells is not None:
        current_cell = block["_cell"][0].as_py()
        offsets = neighbours.offsets.to_numpy()
        has_k_neighbours = np.diff(offsets) == k
        radius2[has_k_neighbours] = distance2[offsets[1:][has_k_neighbours] - 1]
        crossing_idx, cell = cells.reach(queries, radius2)
        crossing_idx = crossing_idx[cell != current_cell]
        cell = cell[cell != current_cell]
    results = {
        "neighbours": neighbours,
        "_beyond": group_by_probe(crossing_idx, pa.array(cell, pa.int32())),
    }
    return pa.table(
        {name: probes[name] for name in (*features, "_clearance2")} | results
    )
