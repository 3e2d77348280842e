"""Hand-computed and degenerate cases for profiling, hypothesis tests, models and clustering."""

from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyreckon.operators import (
    classify,
    cluster,
    distributions,
    profile,
    ranktests,
    regression,
    timeseries,
)
from skyreckon.operators.encoding import encode_first_seen
from skyreckon.operators.sampling import stratified_split
from tests.brute_force import kruskal_wallis
from tests.support import assert_same_rows, collect_rows


def test_numeric_columns_requires_over_90_percent_numeric_values(table):
    assert profile.numeric_columns(table("a string", *["1"] * 9, None)) == []
    assert profile.numeric_columns(table("a string", *["1"] * 10, "x")) == ["a"]


def test_skewness_and_kurtosis_are_bias_corrected_and_require_enough_values(table):
    columns = [
        (1.0, 2.0, 2.0, 3.0, 10.0),
        [0.1] * 5,
        (1.0, 3.0, None, None, None),
        [None] * 5,
    ]
    df = table("a double, flat double, two double, none double", *zip(*columns))
    expected = [
        ("a", 5, 1.0, 2.0, 2.0, 3.6, 3.0, 10.0, 10.64**0.5, 10.64, 2.028699, 4.272147),
        ("flat", 5, *[0.1] * 6, 0.0, 0.0, 0.0, 0.0),
        ("two", 2, 1.0, 1.5, 2.0, 2.0, 2.5, 3.0, 1.0, 1.0, None, None),
    ]
    assert_same_rows(profile.describe_numeric(df, df.columns), expected, margin=1e-6)


def test_histogram_assigns_edges_to_upper_bin_and_widens_constant_range(table):
    df = table("a int, flat int, none int", (0, 7, None), (5, 7, None), (10, 7, None))
    expected = [("a", 0, 0.0, 5.0, 1), ("a", 1, 5.0, 10.0, 2)]
    expected += [("flat", 0, 6.5, 7.0, 0), ("flat", 1, 7.0, 7.5, 3)]
    assert_same_rows(distributions.histogram(df, df.columns, bins=2), expected)


def test_rank_test_statuses(table):
    columns = ["aaabbb", (1, 2, 2, 2, 3, 4), [5] * 6, (1, 2, 3, None, None, None)]
    df = table(
        "g string, ties int, flat int, one_sided int", *zip(*columns), (None, 9, 9, 9)
    )
    tests_df = ranktests.rank_tests(ranktests.rank_counts(df, df.columns[1:], "g"), "g")
    expected = [
        ("ties", 6, 2, "ok", 2.634409, 0.104571, 0.408602, 0.104571, False),
        ("flat", 6, 2, "error", *[None] * 5),
        ("one_sided", 3, 2, "too_few", *[None] * 5),
    ]
    assert_same_rows(tests_df, expected, margin=1e-6)


@pytest.mark.parametrize("groups", [3, 14])
def test_pairwise_tests_match_brute_force_for_few_and_many_groups(spark, groups):
    df = spark.range(200).selectExpr(
        f"id % {groups} AS g", "id * id % 23 + id div 50 AS x"
    )
    pdf, expected = df.toPandas(), []
    for pair in combinations(range(groups), 2):
        pair_pdf = pdf[pdf.g.isin(pair)]
        expected.append((*pair, kruskal_wallis(pair_pdf.x, pair_pdf.g)["h"]))
    tests_df = ranktests.pairwise_tests(ranktests.rank_counts(df, ["x"], "g"), "g")
    assert_same_rows(tests_df["group_a", "group_b", "h"], expected)


def test_holm_adjusted_p_values_are_monotonic(table):
    adjusted_df = ranktests.holm_adjust(table("p_raw double", 0.04, None, 0.01, 0.03))
    expected = [
        (0.01, 0.03, True),
        (0.03, 0.06, False),
        (0.04, 0.06, False),
        (None, None, None),
    ]
    assert_same_rows(adjusted_df, expected)


def test_perfect_fit_has_null_t_values_and_round_trips_through_dict(spark, table):
    model = regression.ols_fit(
        table("x int, y int", (1, 5), (2, 7), (None, 3)), ["x"], "y"
    )
    expected = [
        ("const", 3.0, 0.0, None, None, 3.0, 3.0),
        ("x", 2.0, 0.0, None, None, 2.0, 2.0),
    ]
    assert_same_rows(regression.ols_inference(spark, model), expected)
    assert regression.LinearModel.from_dict(model.to_dict()) == model


def test_holdout_metrics_are_null_for_rank_deficient_training_data(table):
    df = table("fold int, x int, y int", (1, 1, 1), (1, 2, 2), (2, 5, 7), (2, 5, 7))
    expected = [(1, 2, 2, None, None, None), (2, 2, 2, 2.0, 2.0, None)]
    assert_same_rows(regression.ols_holdout(df, ["x"], "y", "fold"), expected)


def make_monthly_series(table, *counts):
    days = [
        datetime(2020, month, 15) for month, n in enumerate(counts, 1) for _ in range(n)
    ]
    events_df = table("day timestamp_ntz", *days)
    return timeseries.resample_monthly(events_df, "day", {"n": F.count("*")})


def test_trend_includes_empty_months(table):
    series_df = make_monthly_series(table, 3, 0, 2, 1)
    assert (date(2020, 2, 29), 1, 0) in collect_rows(series_df)
    forecast_df = timeseries.trend_forecast(timeseries.trend_fit(series_df, "n"), 1)
    actual_df = forecast_df.select("slope", "intercept", "r2", "month_end", "forecast")
    assert_same_rows(actual_df, [(-0.4, 2.1, 0.16, date(2020, 5, 31), 0.5)])


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((2, 2, 2), [(0.0, 0.0, None, None)]),
        ((1, 4, 7, 10), [(3.0, 0.0, None, 1.0)]),
        ((1, 2), []),
    ],
)
def test_trend_coefficients_for_constant_linear_and_short_series(
    table, counts, expected
):
    terms_df = timeseries.trend_coefficients(
        timeseries.trend_fit(make_monthly_series(table, *counts), "n")
    )
    assert_same_rows(
        terms_df.where("term = 't'")["estimate", "std_error", "p_value", "r2"], expected
    )


def test_ordinal_index_uses_numeric_regressor_unchanged(table):
    assert_same_rows(
        timeseries.ordinal_index(table("x int", 7, 3), "x"), [(7, 7), (3, 3)]
    )


def test_ordinal_index_preserves_other_columns(table):
    df = table("name string, total int", ("b", 5), ("a", 9))
    assert_same_rows(timeseries.ordinal_index(df, "name"), [("a", 9, 0), ("b", 5, 1)])


def test_knn_breaks_ties_by_lowest_label_and_predicts_null_without_training_data(table):
    positions = (1, 1, 2, 2, 3, 3)
    labels = (2, 2, 1, 1, 0, 2)
    train_df = table("id int, x int, label int", *zip(range(6), positions, labels))
    query_df = table("id int, x int", (9, 0))
    assert_same_rows(
        classify.knn_classify(query_df, train_df, ["x"], "id", "label", 5),
        [(9, 0, 1, 2)],
    )
    untrained_df = classify.knn_classify(
        query_df, train_df.limit(0), ["x"], "id", "label", 5
    )
    assert_same_rows(untrained_df, [(9, 0, None, 0)])


def test_never_predicted_class_scores_zero(table):
    confusion_df = table(
        "actual string, predicted string, records bigint", ("a", "a", 3), ("b", "a", 1)
    )
    expected = [
        ("class", "a", 0.75, 1.0, 6 / 7, 3, 0.75),
        ("class", "b", 0.0, 0.0, 0.0, 1, 0.75),
        ("macro", "", 0.375, 0.5, 3 / 7, 4, 0.75),
        ("weighted", "", 0.5625, 0.75, 9 / 14, 4, 0.75),
    ]
    assert_same_rows(classify.classification_report(confusion_df), expected)


def test_report_and_split_sizes_for_imbalanced_classes(spark, table):
    df = spark.range(26_123).selectExpr("id", "int(id < 898) AS actual")
    test_counts_df = (
        stratified_split(df, "id", "actual").where("is_test").groupBy("actual").count()
    )
    assert_same_rows(test_counts_df, [(0, 6306), (1, 225)])
    confusion_rows = (0, 0, 6267), (0, 1, 39), (1, 0, 125), (1, 1, 100)
    report_df = classify.classification_report(
        table("actual int, predicted int, records int", *confusion_rows)
    )
    expected = [
        ("1", 0.72, 0.44, 0.55, 225, 0.9749),
        ("", 0.85, 0.72, 0.77, 6531, 0.9749),
    ]
    actual_df = report_df.where("label = '1' OR scope = 'macro'").drop("scope")
    assert_same_rows(actual_df, expected, margin=0.005)


def test_decode_restores_labels_and_marks_unknown_codes(table):
    df = table(
        "id int, colour string", (3, "red"), (1, ""), (2, "Red"), (4, ""), (0, None)
    )
    encoder = encode_first_seen(df, ["colour"], "id")
    encoded_df = (
        encoder.encode(df, ["colour"])
        .drop("colour")
        .union(table("a int, b int", (5, 9)))
    )
    expected = [
        (0, None, None),
        (1, 0, ""),
        (2, 1, "Red"),
        (3, 2, "red"),
        (4, 0, ""),
        (5, 9, "?"),
    ]
    assert_same_rows(encoder.decode(encoded_df, "colour", unknown="?"), expected)


def test_large_stratified_split_is_exact_and_independent_of_partitioning(spark):
    def summarize_split(num_partitions: int):
        df = spark.range(0, 100_001, 1, num_partitions).selectExpr(
            "id", "int(log10(id + 1)) class"
        )
        test_df = stratified_split(df, "id", "class", test_share=0.1).where("is_test")
        return sorted(
            collect_rows(test_df.groupBy("class").agg(F.count("*"), F.sum("id")))
        )

    assert [row[1] for row in summarize_split(2)] == [1, 9, 90, 900, 9001]
    assert summarize_split(7) == summarize_split(2)


def test_initially_empty_cluster_uses_global_mean_as_centroid(table):
    df = table(
        "x double, start int", (0.0, 0), (2.0, 0), (20.0, 1), (22.0, 1), (None, 2)
    )
    summary_df = cluster.cluster_summary(df, cluster.kmeans(df, ["x"], 3, "start"))
    assert collect_rows(summary_df) == [(0, 1.0, 2), (1, 21.0, 2), (2, 11.0, 0)]


@pytest.mark.parametrize("k", [2, 100])
def test_equidistant_point_is_assigned_to_lower_cluster_id(table, k):
    model = cluster.Clustering(("x",), np.arange(k, 0, -1.0)[:, None])
    assert_same_rows(
        cluster.assign_clusters(table("x double", 1.5), model), [(1.5, k - 2)]
    )


def test_seeding_sample_is_bounded_deterministic_and_representative(spark):
    def draw_sample(num_partitions: int):
        df = spark.range(0, 60_000, 1, num_partitions).selectExpr(
            "if(id % 3 = 0, -1D, id) AS x"
        )
        return np.column_stack(cluster.sample_for_seeding(df, seed=0))

    sample = draw_sample(2)
    assert len(sample) == 4096 and np.array_equal(sample, draw_sample(5))
    assert dict(sample)[-1] == 20_000 and sample[:, 1].sum() == pytest.approx(
        60_000, rel=0.05
    )


def test_kmeans_sweep_caps_k_at_distinct_point_count(table):
    df = table("x double", *[0.1] * 7, *[0.7] * 3, 9.0)
    fits = cluster.kmeans_sweep(df, ["x"], range(2, 9))
    assert [list(stats.records) for _, stats in fits] == [[10, 1], [7, 3, 1]]
    assert fits[-1][1].cost.sum() == 0
