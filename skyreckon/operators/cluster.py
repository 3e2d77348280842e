"""k-means clustering using Euclidean distance on unscaled features.

Each iteration scans the cached features once, and every task reduces its rows to per-cluster sums.
Input rows are not shuffled. Because every iteration reads the same cached table, the query plan
does not grow, and losing an executor only requires recomputing its partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from skyreckon.functions.columns import quoted
from skyreckon.functions.draws import random_uniform
from skyreckon.functions.geometry import (
    as_matrix,
    find_nearest_neighbours,
    squared_distance,
)
from skyreckon.operators.filters import filter_finite
from skyreckon.operators.neighbours import with_neighbours
from skyreckon.operators.ordering import top_per_group
from skyreckon.runtime import (
    cached,
    materialize_with_size,
    rows_per_task,
    create_local_dataframe,
)

MAX_ITERATIONS = 15
_SEEDING_STRATA, _POINTS_PER_STRATUM = 32, 128
_MAX_COLLECTED_SUMS = 20_000
_MAX_INLINE_CENTROIDS = 32


@dataclass(frozen=True)
class Clustering:
    """A fitted model; ``centroids`` has one row per cluster and one column per feature."""

    features: tuple[str, ...]
    centroids: np.ndarray

    def label(self) -> Column:
        """Return the index of each row's nearest centroid; ties go to the lowest index."""
        if len(self.centroids) > _MAX_INLINE_CENTROIDS:
            return _search_nearest_centroid(self.centroids, self.features)
        distances = []
        for centroid in self.centroids.tolist():
            diffs = [
                f"({quoted(name)} - ({coord!r}D))"
                for name, coord in zip(self.features, centroid)
            ]
            distances.append(" + ".join(f"{diff} * {diff}" for diff in diffs))
        distance_array = f"array({', '.join(distances) or 'double(NULL)'})"
        return F.expr(
            f"int(array_position({distance_array}, array_min({distance_array}))) - 1"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with ``cluster`` and ``centroid_<feature>`` columns."""
        columns = ", ".join(
            f"{quoted('centroid_' + name)} double" for name in self.features
        )
        rows = [
            (cluster_id, *centroid)
            for cluster_id, centroid in enumerate(self.centroids.tolist())
        ]
        return create_local_dataframe(spark, rows, f"cluster int, {columns}")


@dataclass(frozen=True)
class ClusterSums:
    """Per-cluster aggregates from one assignment step."""

    records: np.ndarray
    cost: np.ndarray
    # Sum of offsets from the centroid; exactly zero when all of a cluster's points equal it.
    pull: np.ndarray

    def means(self, centroids: np.ndarray) -> np.ndarray:
        """Return the mean of each cluster's rows; an empty cluster keeps its centroid."""
        return centroids + self.pull / np.maximum(self.records, 1)[:, None]

    def possible_gain(self) -> float:
        """Return the cost reduction from moving every centroid to its cluster's mean."""
        return float(
            (np.square(self.pull).sum(axis=1) / np.maximum(self.records, 1)).sum()
        )


def cluster_centroids(
    df: DataFrame, features: Sequence[str], cluster: str
) -> DataFrame:
    """Compute the number of ``records`` and the mean of each feature per non-null cluster."""
    means = [F.avg(name).alias(f"centroid_{name}") for name in features]
    members = filter_finite(df, features).filter(F.isnotnull(cluster))
    return members.groupBy(cluster).agg(*means, F.count("*").alias("records"))


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    start: str,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run Lloyd's algorithm from the initial labels 0 to ``k - 1`` in the ``start`` column.

    Each iteration moves the centroids to their cluster means and reassigns the rows, stopping
    early on convergence. A cluster with no initial rows starts at the overall mean.
    """
    with cached(filter_finite(df, features).select(*features, start)) as points:
        labelled = points.filter(F.col(start).between(0, k - 1))
        initial_stats = np.array(
            cluster_centroids(labelled, features, start).collect(), dtype=float
        )
        if not len(initial_stats):
            return Clustering(tuple(features), np.empty((0, len(features))))
        means = initial_stats[:, 1:-1]
        sizes = initial_stats[:, -1]
        overall_mean = means[0] + np.average(means - means[0], axis=0, weights=sizes)
        centroids = np.tile(overall_mean, (k, 1))
        centroids[initial_stats[:, 0].astype(int)] = means
        coordinates = points.select(*features)
        for _ in range(max_iterations - 1):
            updated = compute_cluster_sums(coordinates, [centroids])[0].means(centroids)
            if np.abs(updated - centroids).max() <= 1e-13 * np.abs(centroids).max():
                break
            centroids = updated
    return Clustering(tuple(features), centroids)


def assign_clusters(
    df: DataFrame, model: Clustering, centroids: bool = False
) -> DataFrame:
    """Return the rows with finite features, adding ``cluster`` and optionally its centroid."""
    labelled = filter_finite(df, model.features).withColumn("cluster", model.label())
    if not centroids:
        return labelled
    return labelled.join(F.broadcast(model.table(df.sparkSession)), "cluster", "left")


def cluster_summary(df: DataFrame, model: Clustering) -> DataFrame:
    """Return each cluster's centroid and ``records`` count in order, including empty clusters."""
    sizes = (
        assign_clusters(df, model).groupBy("cluster").agg(F.count("*").alias("records"))
    )
    summary = model.table(df.sparkSession).join(F.broadcast(sizes), "cluster", "left")
    return summary.fillna({"records": 0}).orderBy("cluster")


def assign_nearest(
    df: DataFrame, centroids: DataFrame, features: Sequence[str], cluster: str
) -> DataFrame:
    """Join each row to its nearest centroid in a :func:`cluster_centroids` table.

    Ties go to the lowest ``cluster``. A small table is broadcast to avoid a shuffle; a large one
    uses the nearest-neighbour join.
    """
    spark = df.sparkSession
    centroid_cols = [f"centroid_{name}" for name in features]
    table = materialize_with_size(centroids.select(cluster, *centroid_cols))
    if table.broadcastable and table.rows <= rows_per_task(spark) // 20:
        sorted_centroids = table.frame.toArrow().sort_by(cluster)
        indexed = sorted_centroids.append_column(
            "_number", pa.array(range(table.rows), pa.int32())
        )
        model = Clustering(tuple(features), as_matrix(sorted_centroids, centroid_cols))
        labelled = filter_finite(df, features).withColumn("_number", model.label())
        joined = labelled.join(
            F.broadcast(spark.createDataFrame(indexed)), "_number", "left"
        )
        return joined.drop("_number")
    train = table.frame.withColumns(
        {name: F.col(source) for name, source in zip(features, centroid_cols)}
    )
    nearest = F.get("neighbours", 0)
    joined = with_neighbours(df, train, features, cluster, 1, carry=centroid_cols)
    output_cols = {cluster: nearest["key"]} | {
        name: nearest[name] for name in centroid_cols
    }
    return joined.withColumns(output_cols).drop("neighbours")


def kmeans_sweep(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    tolerance: float = 1e-3,
    seed: int = 0,
) -> list[tuple[Clustering, ClusterSums]]:
    """Fit k-means for each of ``k_values`` up to the number of distinct points, sharing all scans.

    Initial centroids come from :func:`seed_centroids`. A fit has converged when, over all rows, no
    cluster is empty and another update would reduce the cost by at most the relative
    ``tolerance``. Clusters are numbered by their last feature, then by the one before.
    """
    fitted = {}
    with cached(filter_finite(df, features).select(*features)) as points:
        sample, weights = sample_for_seeding(points, seed, max(k_values))
        pending_fits = {
            k: seed_centroids(sample, weights, k, seed)
            for k in k_values
            if k <= len(sample)
        }
        while pending_fits:
            centroid_sets = [
                centroids[np.lexsort(centroids.T)]
                for centroids in pending_fits.values()
            ]
            pending_fits = {}
            for centroids, sums in zip(
                centroid_sets, compute_cluster_sums(points, centroid_sets)
            ):
                k, updated = len(centroids), sums.means(centroids)
                exceeds_tolerance = sums.possible_gain() > tolerance * sums.cost.sum()
                if not sums.records.all():
                    pending_fits[k] = seed_centroids(
                        sample, weights, k, seed, updated[sums.records > 0]
                    )
                elif exceeds_tolerance and (updated != centroids).any():
                    pending_fits[k] = updated
                else:
                    fitted[k] = Clustering(tuple(features), centroids), sums
    return [fitted[k] for k in sorted(fitted)]


def sample_for_seeding(
    points: DataFrame, seed: int, k: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a deterministic priority sample of distinct points and their row-count weights.

    Sampling is stratified by hash so that no single task merges every partition's candidates.
    Each stratum can hold ``k`` points, so the sample has at least ``k`` if the table does.
    """
    features = points.columns
    capacity = max(_POINTS_PER_STRATUM, k)
    priority = F.col("count") / random_uniform(F.struct(*features), seed, "seeding")
    stratum = F.pmod(F.xxhash64(*features), _SEEDING_STRATA)
    distinct = points.groupBy(*features).count()
    candidates = distinct.withColumns({"_priority": priority, "_stratum": stratum})
    order_by = [F.desc("_priority"), *features]
    top = top_per_group(candidates, ["_stratum"], order_by, capacity + 1, into="_at")
    top = top.toArrow().sort_by([("_stratum", "ascending"), ("_at", "ascending")])
    counts, priorities, strata, ranks = as_matrix(
        top, ["count", "_priority", "_stratum", "_at"]
    ).T
    # In each stratum, the highest excluded priority is the minimum weight of the sampled points.
    is_sampled = ranks <= capacity
    strata = strata.astype(int)
    thresholds = np.bincount(
        strata[~is_sampled], priorities[~is_sampled], _SEEDING_STRATA
    )
    return (
        as_matrix(top, features)[is_sampled],
        np.maximum(counts, thresholds[strata])[is_sampled],
    )


def seed_centroids(
    sample: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    given: np.ndarray | None = None,
) -> np.ndarray:
    """Choose up to ``k`` initial centroids by k-means++ on a sample, keeping any ``given`` ones."""
    rng = np.random.default_rng(seed)
    centroids = sample[:0] if given is None else given
    is_cold_start = not len(centroids)
    while len(centroids) < k:
        distances = (
            squared_distance(sample[:, None], centroids).min(axis=1)
            if len(centroids)
            else 1
        )
        sampling_weights = weights * distances
        if not sampling_weights.any():
            break
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(MAX_ITERATIONS if is_cold_start and len(sample) else 0):
        sums = _sum_by_cluster(sample, centroids, weights)
        centroids = ClusterSums(sums[:, 0], sums[:, 1], sums[:, 2:]).means(centroids)
    return centroids


def compute_cluster_sums(
    points: DataFrame, centroid_sets: Sequence[np.ndarray]
) -> list[ClusterSums]:
    """Compute per-cluster sums for several centroid sets in one scan of the feature table."""
    features = points.columns
    offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
    shape = (offsets[-1], 2 + len(features))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = as_matrix(batch, features)
            sums += np.vstack(
                [_sum_by_cluster(rows, centroids) for centroids in centroid_sets]
            )
        yield pa.record_batch({"slot": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = points.mapInArrow(reduce_partition, "slot bigint, amount double")
    totals = np.zeros(shape)
    if points.rdd.getNumPartitions() * totals.size > _MAX_COLLECTED_SUMS:
        partial_sums = partial_sums.groupBy("slot").sum("amount")
    for slot, amount in partial_sums.collect():
        totals.flat[slot] += amount
    return [
        ClusterSums(s[:, 0], s[:, 1], s[:, 2:]) for s in np.split(totals, offsets[:-1])
    ]


def _sum_by_cluster(rows: np.ndarray, centroids: np.ndarray, weights=1.0) -> np.ndarray:
    distances = squared_distance(rows[:, None], centroids)
    labels = distances.argmin(axis=1)
    row_stats = [
        np.ones(len(rows)),
        distances.min(axis=1),
        *(rows - centroids[labels]).T,
    ]
    return np.column_stack(
        [np.bincount(labels, stat * weights, len(centroids)) for stat in row_stats]
    )


def _search_nearest_centroid(centroids: np.ndarray, features: Sequence[str]) -> Column:
    def find_nearest(*feature_arrays: pa.Array) -> pa.Array:
        rows = np.column_stack(feature_arrays).astype(float)
        return pa.array(
            find_nearest_neighbours(centroids, rows, 1, np.full(len(rows), np.inf))[1],
            pa.int32(),
        )

    return F.arrow_udf(find_nearest, IntegerType())(*features)
