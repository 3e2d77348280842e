import numpy as np
import pytest

from skyreckon.operators import cluster, quantiles
from tests.support import assert_same_rows

PROBABILITIES = {"low": 0.0, "q1": 0.25, "near": 0.2501, "p99": 0.99, "high": 1.0}
DISTRIBUTIONS = {
    "distinct": "tan(id)",
    "tied": "if(id % 10 < 7, 10, id % 13)",
    "few": "if(id < 2, id, NULL)",
    "one": "if(id = 0, 5, NULL)",
}


@pytest.mark.parametrize("margin", [1e-3, 1e-5])
def test_bracketed_quantiles_are_exact_even_when_initial_bounds_miss(spark, margin):
    wide_df = spark.range(0, 250_001, 1, 7).selectExpr(
        *[f"{v} AS `{k}`" for k, v in DISTRIBUTIONS.items()]
    )
    long_df = quantiles.melt(wide_df, list(DISTRIBUTIONS))
    actual = quantiles.bracketed_quantiles(
        long_df, ["variable"], PROBABILITIES, margin=margin
    ).frame
    expected = [
        (
            name,
            *np.quantile(values.dropna(), list(PROBABILITIES.values())).tolist(),
            int(values.count()),
        )
        for name, values in wide_df.toPandas().items()
    ]
    assert_same_rows(actual, expected)


def test_kmeans_sweep_initialises_all_clusters_for_large_k(spark):
    points = spark.range(200).selectExpr("double(id * id) AS x")
    ((model, cluster_stats),) = cluster.kmeans_sweep(points, ["x"], [150])
    assert len(model.centroids) == 150 and cluster_stats.records.all()
