import math

import pytest

from skyreckon.functions.columns import MissingColumnError
from skyreckon.operators import children, impute
from skyreckon.plans.events import fill_light_condition
from tests.support import assert_same_rows, collect_rows


def test_median_interpolates_and_all_missing_column_stays_null(table):
    df = table(
        "a double, b double",
        (1.0, None),
        (4.0, math.nan),
        (math.nan, None),
        (None, None),
    )
    expected = [(1.0, None), (4.0, None), (2.5, None), (2.5, None)]
    assert_same_rows(impute.impute_median(df, ["a", "b"]), expected)
    assert_same_rows(impute.impute_mean(df, ["a", "b"]), expected)


@pytest.mark.parametrize(
    ("known", "mean"),
    [(("00:02", "00:03"), "00:02"), (("23:00", "01:00"), "12:00"), ((), None)],
)
def test_mean_time_is_arithmetic_and_rounds_half_to_even(table, known, mean):
    imputed_df = impute.impute_mean_clock(table("at string", *known, None), "at")
    assert_same_rows(imputed_df, zip([*known, mean]))


def test_light_condition_changes_at_time_range_boundaries(table):
    expected = {
        "03:59": "NITE",
        "04:00": "DUSK",
        "05:59": "DUSK",
        "06:00": "DAYL",
        None: None,
    }
    expected |= {"17:59": "DAYL", "18:00": "DUSK", "19:59": "DUSK", "20:00": "NITE"}
    df = table(
        "ev_time string, light_cond string", *[(time, None) for time in expected]
    )
    assert (
        dict(collect_rows(fill_light_condition(df).drop("minute_of_day"))) == expected
    )


def test_group_mode_breaks_ties_by_smallest_value(table):
    observed = [("a", 10.0), ("a", 2.0), ("b", 4.0), ("b", 4.0), ("b", 0.0)]
    df = table(
        "model string, n double", *observed, ("a", None), ("b", math.nan), ("c", None)
    )
    imputed_df = impute.impute_group_mode(df, "n", "model", default=1.0)
    assert_same_rows(imputed_df, [*observed, ("a", 2.0), ("b", 4.0), ("c", 1.0)])


def test_global_median_is_computed_before_imputation(table):
    observed = [("a", 2.0), ("a", 5.0), ("b", 100.0)]
    df = table("model string, seats double", *observed, ("a", None), ("c", None))
    imputed_df = impute.impute_group_median(df, "seats", "model")
    assert_same_rows(imputed_df, [*observed, ("a", 3.5), ("c", 5.0)])


def test_out_of_bounds_year_still_contributes_to_median_for_later_events(table):
    cases = [
        ("a", 1990.0, 2000, 1990.0),
        ("a", 1995.0, 2000, 1995.0),
        ("a", 2010.0, 2005, 1992.5),
        ("a", None, 2015, 1995.0),
        ("a", None, 1985, 1985.0),
        ("b", None, 2020, 1995.0),
    ]
    df = table("model string, built double, year int", *[case[:3] for case in cases])
    imputed_df = impute.impute_bounded_median(df, "built", "model", "year")
    assert_same_rows(
        imputed_df, [(model, expected, year) for model, _, year, expected in cases]
    )


def test_bounded_median_handles_group_spanning_many_partitions(table, cramped):
    observed = [("a", float(value), 2000) for value in range(1, 1201)]
    missing = [("a", None, bound) for bound in (1, 511, 512, 513, 1200)]
    df = table(
        "model string, built double, year int", *observed, *missing, session=cramped
    )
    imputed_df = impute.impute_bounded_median(df, "built", "model", "year")
    assert_same_rows(
        imputed_df,
        observed + [("a", (bound + 1) / 2, bound) for _, _, bound in missing],
    )


def test_child_counts_fall_back_to_row_count_and_require_key_column(table):
    df = table("ev_id string", "a", "a", None)
    assert_same_rows(
        children.aggregate_child_counts(df, "ev_id", "n", "total"), [("a", 2, 2, 0)]
    )
    with pytest.raises(MissingColumnError, match="parent_id"):
        children.aggregate_child_counts(df, "parent_id", "n", "total")
