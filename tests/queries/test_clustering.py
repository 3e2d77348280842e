import numpy as np
import pytest

from skyreckon.aviation import LOCATION_COLUMNS, LOCATION_AND_AGE_COLUMNS
from skyreckon.queries import clustering, streams
from tests.brute_force import fit_kmeans, compute_squared_distances, with_aircraft_age
from tests.support import assert_same_rows, checks

CENTROID_COLUMNS = ["centroid_latitude", "centroid_longitude"]


@pytest.mark.parametrize(
    ("query", "features"),
    [
        pytest.param(query, list(features), marks=checks(query))
        for query, features in (
            (clustering.location_clusters, LOCATION_COLUMNS),
            (clustering.location_age_clusters, LOCATION_AND_AGE_COLUMNS),
        )
    ],
)
def test_kmeans_matches_reference_with_same_initialisation(tables, query, features):
    actual = tables.result(query).sort_values("record_no")
    df = with_aircraft_age(tables.records).dropna(subset=features)
    assert list(actual.record_no) == list(df.record_no)
    proportions = np.bincount(actual.start_cluster) / len(df)
    assert proportions == pytest.approx([0.25] * 4, abs=2 / len(df) ** 0.5)
    centroids, labels = fit_kmeans(
        df[features].to_numpy(), actual.start_cluster.to_numpy()
    )
    assert list(actual.cluster) == list(labels)
    assert actual.filter(like="centroid_").to_numpy() == pytest.approx(
        centroids[labels], rel=1e-9
    )


@checks(
    clustering.location_clusters,
    clustering.region_centroids,
    clustering.region_sizes,
    clustering.records_by_region,
)
def test_regions_are_consistent_across_runs(tables):
    clustered = tables.result(clustering.location_clusters).sort_values("record_no")
    centroids, labels = fit_kmeans(
        clustered[list(LOCATION_COLUMNS)].to_numpy(), clustered.start_cluster.to_numpy()
    )
    summary = [(i, *centroids[i], (labels == i).sum()) for i in range(4)]
    assert_same_rows(tables.arrow(clustering.region_sizes), summary)
    assert_same_rows(
        tables.arrow(clustering.region_centroids), [row[:3] for row in summary]
    )
    labelled = tables.records.merge(clustered[["record_no", "cluster"]])
    assert_same_rows(tables.result(clustering.records_by_region), labelled)


@checks(clustering.cluster_injury_profiles)
def test_injury_profiles_use_clusters_initialised_from_longitude_bins(tables):
    df = tables.records.dropna(subset=list(LOCATION_COLUMNS))
    longitude_bins = np.digitize(df.longitude, [-110, -90, 0])
    centroids, labels = fit_kmeans(
        df[list(LOCATION_COLUMNS)].to_numpy(), longitude_bins
    )
    expected = []
    for cluster, centroid in enumerate(centroids):
        members = df[labels == cluster]
        injuries = members.inj_total.dropna()
        mean = injuries.mean() if len(injuries) else None
        top_make = min(members.acft_make.mode(), default=None)
        expected.append(
            (cluster, *centroid, len(members), int(injuries.sum()), mean, top_make)
        )
    assert_same_rows(tables.arrow(clustering.cluster_injury_profiles), expected)


@checks(clustering.cluster_count_sweep)
def test_kmeans_converges_for_every_k(tables):
    points = tables.records[list(LOCATION_COLUMNS)].dropna().to_numpy()
    sweep = tables.result(clustering.cluster_count_sweep)
    assert sorted(set(sweep.k)) == list(range(2, 9))
    for k, fit in sweep.groupby("k"):
        fit = fit.sort_values(CENTROID_COLUMNS[::-1])
        assert list(fit.cluster) == list(range(k))
        squared_distances = compute_squared_distances(
            points, fit[CENTROID_COLUMNS].to_numpy()
        )
        labels = squared_distances.argmin(axis=1)
        assert list(fit.records) == list(np.bincount(labels)) and fit.records.all()
        assert list(fit.cost) == pytest.approx(
            np.bincount(labels, squared_distances.min(axis=1))
        )
        assert set(fit.total_records) == {len(points)}
        min_cost = sum(
            points[labels == i].var(axis=0).sum() * n for i, n in enumerate(fit.records)
        )
        assert min_cost >= 0.999 * fit.cost.sum()


@checks(streams.running_location_clusters)
def test_streamed_records_are_assigned_to_nearest_running_centroid(tables):
    labelled = tables.result(streams.running_location_clusters)
    locations = tables.records[["record_no", *LOCATION_COLUMNS]].dropna()
    assert_same_rows(labelled[locations.columns], locations)
    assert labelled.batch_no.nunique() >= 3 and labelled.cluster.nunique() == 4
    for batch_no, batch in labelled.groupby("batch_no"):
        centroids = batch.groupby("cluster")[CENTROID_COLUMNS].first()
        closest = compute_squared_distances(
            batch[list(LOCATION_COLUMNS)].to_numpy(), centroids.to_numpy()
        ).argmin(axis=1)
        assert list(centroids.index[closest]) == list(batch.cluster)
        previous_means = (
            labelled[labelled.batch_no < batch_no]
            .groupby("cluster")[list(LOCATION_COLUMNS)]
            .mean()
        )
        for cluster in previous_means.index.intersection(centroids.index):
            assert list(centroids.loc[cluster]) == pytest.approx(
                list(previous_means.loc[cluster])
            )
