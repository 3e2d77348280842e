"""The numeric helpers that run inside tasks."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from skyreckon.functions import tails
from skyreckon.functions.geometry import KDTree, find_nearest_neighbours
from skyreckon.functions.least_squares import Moments, solve
from tests import brute_force

deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@pytest.mark.parametrize("freedom", [1, 2, 3, 10, 169, 5001])
def test_chi_square_tail_agrees_with_the_finite_series(freedom):
    for statistic in (
        0,
        1e-9,
        0.5,
        freedom - 0.5,
        freedom + 2,
        1.2 * freedom + 9,
        1300,
        1e6,
    ):
        expected = brute_force.chi_square_p_value(statistic, freedom)
        assert tails.chi_square_tail(statistic, freedom) == pytest.approx(
            expected, 1e-9, 0
        )


@pytest.mark.parametrize("freedom", [1, 2, 7, 238, 99_999, 100_000, 400_000])
def test_student_tail_agrees_with_the_integral(freedom):
    for statistic in (0, 1e-4, -0.7, 1.96, 6, 30, 200):
        expected = brute_force.t_p_value(statistic, freedom)
        assert tails.student_tail(statistic, freedom) == pytest.approx(
            expected, 1e-6, 0
        )


def test_student_critical_values_match_the_printed_tables():
    for freedom, value in {
        1: 12.706205,
        10: 2.228139,
        209: 1.971379,
        10**12: 1.959964,
    }.items():
        assert tails.student_critical(0.05, freedom) == pytest.approx(value, abs=1e-6)


@pytest.mark.parametrize(
    ("upper", "lower"), [(1, 1), (2, 9), (6, 1000), (7, 9_999_999), (7, 10**7)]
)
def test_fisher_tail_agrees_with_the_integral(upper, lower):
    for statistic in (0, 1e-3, 0.8, 1.5, 4, 60):
        expected = brute_force.f_p_value(statistic, upper, lower)
        assert tails.f_distribution_sf(statistic, upper, lower) == pytest.approx(
            expected, 1e-4, 0
        )


@deterministic_settings
@given(st.lists(st.integers(0, 8) | st.integers(0, 600), min_size=4, max_size=4))
def test_hypergeometric_tail_agrees_with_counting(cells):
    hits, misses, marked_left, _ = cells
    table = hits, hits + misses, hits + marked_left, sum(cells)
    expected = brute_force.hypergeometric_p_value(*table)
    assert tails.hypergeometric_sf(*table) == pytest.approx(expected, 1e-10, 0)


def test_hypergeometric_tail_keeps_its_digits_among_a_trillion_items():
    for hits in (1, 40, 41, 90, 200):
        table = hits, 200, 2 * 10**11, 10**12
        expected = brute_force.hypergeometric_p_value(*table)
        assert tails.hypergeometric_sf(*table) == pytest.approx(expected, 1e-10, 0)
    majority = tails.hypergeometric_sf(10**10 + 1, 2 * 10**10 + 1, 5 * 10**11, 10**12)
    assert majority == pytest.approx(0.5, 1e-9)


def test_known_results_far_in_the_tails():
    assert tails.chi_square_tail(618.997019791184, 1) == pytest.approx(
        1.2356685e-136, 1e-7, 0
    )
    assert tails.student_tail(-4.425435, 209) == pytest.approx(1.549152e-05, 1e-5, 0)


@deterministic_settings
@given(
    st.integers(1, 4).flatmap(
        lambda width: arrays(
            float,
            st.tuples(st.integers(2, 300), st.just(width)),
            elements=st.integers(-4, 9),
        )
    ),
    st.integers(1, 20),
    st.sampled_from([0.0, 2.0, np.inf]),
)
def test_cell_search_equals_comparing_everything_even_with_heavy_ties(
    values, k, radius2
):
    points, queries = values[1::2], values[::2]
    expected = []
    for query, squares in enumerate(
        brute_force.compute_squared_distances(queries, points)
    ):
        best = squares.argsort(kind="stable")[:k]
        expected += [
            (query, point, squares[point])
            for point in best
            if squares[point] <= radius2
        ]
    assert (
        list(
            zip(
                *find_nearest_neighbours(
                    points, queries, k, np.full(len(queries), radius2)
                )
            )
        )
        == expected
    )


def test_cell_search_copes_with_queries_that_are_equally_far_from_everything():
    angles = np.linspace(0, 2 * np.pi, 4000, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    queries = np.random.default_rng(0).normal(scale=1e-6, size=(1500, 2))
    _, found, _ = find_nearest_neighbours(
        ring, queries, 2, np.full(len(queries), np.inf)
    )
    expected = brute_force.compute_squared_distances(queries, ring).argsort(
        kind="stable"
    )[:, :2]
    assert list(found) == list(expected.ravel())


def test_cells_stay_balanced_on_clustered_points():
    random = np.random.default_rng(1)
    points = np.vstack(
        [random.normal(0, 1e-6, (4000, 2)), random.normal(0, 100, (8000, 2))]
    )
    sizes = np.bincount(KDTree.fit(points, 500).home(points))
    assert 250 <= sizes[sizes > 0].min() and sizes.max() <= 500


def fit(variables: np.ndarray):
    rows = [Moments(1, row, np.zeros((len(row), len(row)))) for row in variables]
    return solve(reduce(Moments.merge, rows))


def test_a_small_spread_on_a_large_mean_is_still_fitted():
    x = 1.7e9 + np.arange(50.0)
    found = fit(np.column_stack([x, 3 * (x - 1.7e9) + np.resize([1, -1, -1, 1], 50)]))
    assert found.coefficients[1] == pytest.approx(3, abs=0.01) and found.unit_variances


def test_dependent_features_reach_the_least_error_but_allow_no_inference():
    x, noise = np.random.default_rng(2).normal(size=(2, 40))
    variables = np.column_stack([x, 0.1 * x + 7, np.full(40, 57.3), 2 * x + noise])
    found = fit(variables)
    intercept, *slopes = found.coefficients
    residuals = variables[:, -1] - intercept - variables[:, :-1] @ slopes
    least = np.polyfit(x, variables[:, -1], 1, full=True)[1][0]
    assert (found.sse, residuals @ residuals) == pytest.approx((least, least))
    assert found.unit_variances is None


def test_perfect_and_constant_targets():
    x = np.arange(9) / 7
    assert fit(np.column_stack([x, 0.3 * x + 0.1])).sse == 0
    assert fit(np.column_stack([x, np.full(9, 0.1)])).r2 is None
