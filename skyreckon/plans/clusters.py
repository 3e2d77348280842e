"""Cluster events into regions with k-means on coordinates and, optionally, aircraft age."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyreckon import aviation
from skyreckon.functions.draws import random_label
from skyreckon.operators import cluster
from skyreckon.operators.normalize import coerce_types, derive_age
from skyreckon.operators.profile import audit_completeness
from skyreckon.plans.outputs import JobResult, write_outputs
from skyreckon.runtime import create_local_dataframe
from skyreckon.sources.tables import Source, load_records

log = logging.getLogger(__name__)

CLUSTERS = 4
SEED = 0


def run(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    k: int = CLUSTERS,
    features: Sequence[str] = aviation.LOCATION_COLUMNS,
    allow_empty: bool = False,
) -> JobResult:
    """Cluster the complete records and write assignments, centroids, sizes and a completeness audit.

    Derives ``aircraft_age`` if it is one of the features. Raises ``ValueError`` if no record is
    complete, unless ``allow_empty`` is set.
    """
    records = load_records(spark, source, numbered=True)
    audit_columns = {"features": features}
    if "aircraft_age" in features:
        records, audit_columns["aircraft_age"] = with_aircraft_age(records), [
            "aircraft_age"
        ]
    records = coerce_types(records, dict.fromkeys(features, "double"))

    audit_df = audit_completeness(records, audit_columns)
    audit_rows = audit_df.collect()
    for row in audit_rows:
        log.info("Complete in %s: of %d records, %d kept and %d lost", *row)
    if not (audit_rows[0].kept or allow_empty):
        raise ValueError(
            f"No record has all of {', '.join(features)}, so none can be clustered"
        )

    initial_assignments, model = fit(records, k, features)
    assignments = cluster.assign_clusters(records, model)
    observation = Observation()
    outputs = {
        "records": assignments.observe(observation, F.count("*").alias("rows")),
        "centroids": lambda: cluster.cluster_summary(records, model),
        "completeness": lambda: create_local_dataframe(
            spark, audit_rows, audit_df.schema.toDDL()
        ).coalesce(1),
    }
    write_outputs(spark, out_dir, outputs)
    result_df = cluster.assign_clusters(initial_assignments, model, centroids=True)
    return JobResult(result_df, assignments, rows_used=observation.get["rows"])


def with_aircraft_age(records: DataFrame) -> DataFrame:
    return derive_age(records, "ev_date", "acft_year", "aircraft_age")


def fit(
    records: DataFrame,
    k: int = CLUSTERS,
    features: Sequence[str] = aviation.LOCATION_COLUMNS,
) -> tuple[DataFrame, cluster.Clustering]:
    """Return the records with a random ``start_cluster``, and the k-means model fitted from it."""
    initial_assignments = records.withColumn(
        "start_cluster", random_label("record_no", k, SEED)
    )
    return initial_assignments, cluster.kmeans(
        initial_assignments, features, k, "start_cluster"
    )


def injury_profiles(records: DataFrame, model: cluster.Clustering) -> DataFrame:
    """Return each cluster's centroid, record count, persons involved and most frequent make."""
    assignments = cluster.assign_clusters(records, model)
    stats_by_make = assignments.groupBy("cluster", "acft_make").agg(
        F.expr("count(1) AS n"),
        F.expr("count(inj_total) AS known"),
        F.expr("sum(inj_total) AS persons"),
    )
    profiles = stats_by_make.groupBy("cluster").agg(
        F.expr("sum(n) AS records"),
        F.expr("sum(persons) AS inj_sum"),
        F.expr("try_divide(sum(persons), sum(known)) AS inj_mean"),
        F.expr(
            "min_by(acft_make, nvl2(acft_make, struct(-n, acft_make), NULL)) AS top_make"
        ),
    )
    joined = model.table(records.sparkSession).join(
        F.broadcast(profiles), "cluster", "left"
    )
    return joined.fillna(0, ["records", "inj_sum"])
