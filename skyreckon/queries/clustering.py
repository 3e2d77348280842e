"""Queries that cluster events by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.aviation import LOCATION_COLUMNS, LOCATION_AND_AGE_COLUMNS
from skyreckon.operators import cluster
from skyreckon.plans import clusters
from skyreckon.runtime import new_scratch_path, create_local_dataframe
from skyreckon.sources.tables import read_records

CANDIDATE_CLUSTER_COUNTS = range(2, 9)
# Boundaries between the four longitude bands, from west to east.
BAND_EDGES = (-110, -90, 0)
_CENTROID_COLUMNS = ("centroid_latitude", "centroid_longitude")


def _with_longitude_band(records_df: DataFrame) -> DataFrame:
    band_expr = " + ".join(f"int(longitude >= {edge})" for edge in BAND_EDGES)
    return records_df.withColumn("band", F.expr(band_expr))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on coordinates; return each record's initial cluster, final cluster and centroid."""
    out_dir = new_scratch_path(spark, "clusters")
    result = clusters.run(
        spark, read_records(spark, data_dir), out_dir, allow_empty=True
    )
    return result.table.select(
        "record_no", *LOCATION_COLUMNS, "start_cluster", "cluster", *_CENTROID_COLUMNS
    )


def location_age_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on coordinates and aircraft age."""
    out_dir = new_scratch_path(spark, "clusters")
    result = clusters.run(
        spark, read_records(spark, data_dir), out_dir, features=LOCATION_AND_AGE_COLUMNS
    )
    return result.table.selectExpr(
        *("record_no", "aircraft_age", "start_cluster", "cluster", *_CENTROID_COLUMNS),
        "centroid_aircraft_age AS centroid_age",
    )


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of the four regions."""
    _, model = clusters.fit(read_records(spark, data_dir))
    return model.table(spark)


def records_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the records that have coordinates, adding the region as ``cluster``."""
    records_df = read_records(spark, data_dir)
    return cluster.assign_clusters(records_df, clusters.fit(records_df)[1])


def region_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid and record count of each region."""
    return cluster.cluster_summary(*clusters.fit(read_records(spark, data_dir)))


def country_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates of each country's records."""
    return cluster.cluster_centroids(
        read_records(spark, data_dir), LOCATION_COLUMNS, "ev_country"
    )


def nearest_country_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record with coordinates, return its country and the country with the nearest centroid."""
    records_df = read_records(spark, data_dir).select(
        "record_no", "ev_country", *LOCATION_COLUMNS
    )
    centroids_df = country_centroids(spark, data_dir).withColumnRenamed(
        "ev_country", "nearest_country"
    )
    return cluster.assign_nearest(
        records_df, centroids_df, LOCATION_COLUMNS, "nearest_country"
    ).drop(*LOCATION_COLUMNS)


def nearest_band_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record with coordinates, return its longitude band and the band with the nearest centroid."""
    records_df = _with_longitude_band(
        read_records(spark, data_dir).select("record_no", *LOCATION_COLUMNS)
    )
    centroids_df = cluster.cluster_centroids(records_df, LOCATION_COLUMNS, "band")
    centroids_df = centroids_df.withColumnRenamed("band", "nearest_band")
    return cluster.assign_nearest(
        records_df, centroids_df, LOCATION_COLUMNS, "nearest_band"
    ).drop(*LOCATION_COLUMNS)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return k-means centroids, cluster sizes and costs for k = 2 to 8, to help choose k."""
    records_df = read_records(spark, data_dir)
    rows = []
    for model, stats in cluster.kmeans_sweep(
        records_df, LOCATION_COLUMNS, CANDIDATE_CLUSTER_COUNTS
    ):
        k = len(model.centroids)
        total_records = int(stats.records.sum())
        for i, centroid in enumerate(model.centroids.tolist()):
            rows.append(
                (
                    k,
                    i,
                    *centroid,
                    int(stats.records[i]),
                    float(stats.cost[i]),
                    total_records,
                )
            )
    schema = (
        "k int, cluster int, centroid_latitude double, centroid_longitude double, "
        "records bigint, cost double, total_records bigint"
    )
    return create_local_dataframe(spark, rows, schema)


def cluster_injury_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the longitude bands and return each cluster's injury profile."""
    records_df = _with_longitude_band(read_records(spark, data_dir))
    model = cluster.kmeans(
        records_df, LOCATION_COLUMNS, len(BAND_EDGES) + 1, start="band"
    )
    return clusters.injury_profiles(records_df, model)
