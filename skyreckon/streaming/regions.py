"""Sequential k-means on the locations of a stream of records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.aviation import LOCATION_COLUMNS, RECORDS_SCHEMA
from skyreckon.operators import cluster
from skyreckon.operators.filters import filter_finite
from skyreckon.plans.clusters import CLUSTERS, SEED
from skyreckon.runtime import cached, create_local_dataframe
from skyreckon.sources.stored import StoredTable
from skyreckon.streaming.job import StreamJob

_CENTROID_SCHEMA = "cluster int, centroid_latitude double, centroid_longitude double"
_LABELS_SCHEMA = f"record_no bigint, latitude double, longitude double, batch_no bigint, {_CENTROID_SCHEMA}"


class LocationClusters(StreamJob):
    """Assigns each incoming record to the nearest current centroid.

    After each batch, every centroid is updated to the running mean of its assigned records, using
    only its previous position and count as state. Earlier records are never reread or reassigned.
    Centroids are initialized from the first records that arrive.
    """

    reads = RECORDS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, k: int = CLUSTERS):
        self.table = StoredTable(spark, f"{output_dir}/labels", _LABELS_SCHEMA)
        self.centroids = StoredTable(
            spark, f"{output_dir}/centroids", f"{_CENTROID_SCHEMA}, records bigint"
        )
        self.k = k

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_finite(
            stream_df.select("record_no", *LOCATION_COLUMNS), LOCATION_COLUMNS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_state = np.array(
            sorted(self.centroids.read(before=batch_id).collect())
        ).reshape(-1, 4)
        centroids = previous_state[:, 1:3]
        with cached(batch_df) as records_df:
            points_df = records_df.select(*LOCATION_COLUMNS)
            if len(centroids) < self.k:
                sample, weights = cluster.sample_for_seeding(points_df, SEED)
                centroids = cluster.seed_centroids(
                    sample, weights, self.k, SEED, given=centroids
                )
            if not len(centroids):
                return
            model = cluster.Clustering(LOCATION_COLUMNS, centroids)
            labelled_df = cluster.assign_clusters(records_df, model, centroids=True)
            self.table.add(
                labelled_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")),
                batch_id,
            )
            (cluster_sums,) = cluster.compute_cluster_sums(points_df, [centroids])

        counts = (
            np.pad(previous_state[:, 3], (0, len(centroids) - len(previous_state)))
            + cluster_sums.records
        )
        new_centroids = centroids + cluster_sums.pull / np.maximum(counts, 1)[:, None]
        rows = [
            (i, *coords, int(n))
            for i, (coords, n) in enumerate(zip(new_centroids.tolist(), counts))
        ]
        state_df = create_local_dataframe(
            self.centroids.spark, rows, self.centroids.schema
        )
        self.centroids.replace(state_df.coalesce(1), batch_id)
