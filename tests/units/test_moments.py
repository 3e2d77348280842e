"""Tests for the correctness, numerical stability and physical plans of regression moments."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyreckon.operators import regression
from skyreckon.operators.moments import centred_moments
from tests.support import assert_same_rows


def make_skewed_groups(session, num_rows: int, width: int, offset: float = 0):
    """Generate skewed data with a third of the rows in group 0 and an offset that grows by group."""
    groups_df = session.range(0, num_rows, 1, 3).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5 + 1) AS g"
    )
    exprs = [
        f"sin(id * {i + 1} + id * id) + {offset}D * (g + 1) AS x{i}"
        for i in range(width)
    ]
    return groups_df.selectExpr("g", *exprs)


def compute_moments(df, by=(), min_rows=1):
    return centred_moments(
        df, [F.zeroifnull(name) for name in df.columns[1:]], by, min_rows
    )


def assert_moments(actual, values: np.ndarray) -> None:
    shifted = values - values[0]
    covariances = np.atleast_2d(np.cov(shifted.T, bias=True))[
        np.triu_indices(values.shape[1])
    ]
    assert actual.n == len(values)
    assert actual.means == pytest.approx(
        values[0] + shifted.mean(axis=0), rel=1e-15, abs=1e-12
    )
    assert actual.covariances == pytest.approx(covariances, abs=1e-12)


@pytest.mark.parametrize(
    ("width", "offset"), [(1, 0), (7, 1e12), (12, 0), (13, 0), (30, 1e9)]
)
def test_moments_match_numpy_across_widths_and_offsets(cramped, width, offset):
    df = make_skewed_groups(cramped, 900, width, offset)
    groups = {key: pdf.to_numpy()[:, 1:] for key, pdf in df.toPandas().groupby("g")}
    actual = compute_moments(df, ["g"]).collect()
    assert sorted(group.g for group in actual) == sorted(groups)
    for group in actual:
        assert_moments(group, groups[group.g])
    assert_moments(compute_moments(df.where("g = 0")).first(), groups[0])


@pytest.mark.parametrize("by", [[], ["g"]])
@pytest.mark.parametrize("width", [7, 12, 40])
def test_partial_aggregation_uses_whole_stage_codegen(spark, width, by):
    assert spark.conf.get("spark.sql.codegen.maxFields") == "100"
    moments = compute_moments(make_skewed_groups(spark, 50, width), by)
    moments.collect()
    plan = moments._jdf.queryExecution().executedPlan().toString()
    (codegen_marker,) = re.findall(r"(\S+) HashAggregate\(keys=.*\[partial_sum", plan)[
        :1
    ]
    assert re.fullmatch(r"\*\(\d+\)", codegen_marker)
    assert not re.search("covar_pop|SortAggregate|Python", plan)


def test_small_groups_null_keys_and_empty_tables_have_no_moments(table):
    df = table(
        "g string, x double", ("a", 1.0), ("a", 3.0), ("b", 5.0), *[(None, 7.0)] * 2
    )
    assert_same_rows(compute_moments(df, ["g"], min_rows=2), [("a", 2, [2.0], [1.0])])
    assert compute_moments(df, min_rows=6).isEmpty()
    assert (
        compute_moments(df.limit(0)).isEmpty()
        and compute_moments(df.limit(0), ["g"]).isEmpty()
    )


def test_constant_feature_is_detected_despite_rounding_error(spark):
    df = spark.range(30_000).selectExpr(
        "0.1D AS flat", "sin(id) AS x", "2 * sin(id) + 1 AS y"
    )
    fit = regression.ols_fit(df, ["flat", "x"], "y").fit
    assert fit.coefficients == pytest.approx((1, 0, 2), abs=1e-12)
    assert fit.unit_variances is None


def test_ols_recovers_coefficients_with_many_features(spark):
    df = make_skewed_groups(spark, 500, 25)
    features = df.columns[1:]
    target = " + ".join(["7", *(f"{i} * {name}" for i, name in enumerate(features))])
    model = regression.ols_fit(df.selectExpr("*", f"{target} AS y"), features, "y")
    assert model.fit.coefficients == pytest.approx([7, *range(25)], abs=1e-8)
