"""Tail probabilities for test statistics, which Spark SQL lacks.

These functions run on one aggregated row per test, never on raw records. Upper tails are computed
directly rather than as ``1 - CDF`` to preserve precision for very small p-values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Probabilities below this are reported as 0.
MIN_P_VALUE = 1e-300
_EPSILON = 1e-15


def chi_square_tail(statistic: float, freedom: float) -> float:
    """Return the upper-tail chi-square probability of ``statistic`` (DLMF 8.7.1 and 8.9.2)."""
    if statistic <= 0:
        return 1.0
    a, x = freedom / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        terms = ((i * (a - i), x + 1 - a + 2 * i) for i in count(1))
        return _flush_to_zero(scale / _continued_fraction(x + 1 - a, terms))
    term = series = 1 / a
    for i in count(1):
        term *= x / (a + i)
        series += term
        if not term > series * _EPSILON:
            return 1 - scale * series


def student_tail(statistic: float, freedom: float) -> float:
    """Return the two-sided p-value of ``statistic`` under Student's t-distribution."""
    ratio = statistic * statistic / freedom
    if ratio == 0:
        return 1.0
    if freedom >= 1e5:
        # Use Hill's normalising transform, since log-gamma differences would lose precision here.
        z = math.sqrt((freedom - 0.5) * math.log1p(ratio))
        z += (z**3 + 3 * z) / (48 * (freedom - 0.5) ** 2)
        return _flush_to_zero(math.erfc(z / math.sqrt(2)))
    a = freedom / 2
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    if x < (a + 1) / (a + 2.5):
        return _flush_to_zero(_incomplete_beta(a, 0.5, x, one_minus_x))
    return 1 - _incomplete_beta(0.5, a, one_minus_x, x)


def student_critical(alpha: float, freedom: float) -> float:
    """Return the two-sided critical t-value at significance level ``alpha``."""
    low, high = 0.0, 1.0
    while student_tail(high, freedom) > alpha:
        low, high = high, 2 * high
    while high - low > _EPSILON * high:
        mid = (low + high) / 2
        low, high = (mid, high) if student_tail(mid, freedom) > alpha else (low, mid)
    return high


def f_distribution_sf(
    statistic: float, numerator_dof: float, denominator_dof: float
) -> float:
    """Return the upper-tail probability of ``statistic`` under the F-distribution."""
    ratio = statistic * numerator_dof / denominator_dof
    if ratio <= 0:
        return 1.0
    if denominator_dof >= 1e7:
        # Use Bartlett's approximation, since log-gamma differences would lose precision here.
        scaled = (denominator_dof + numerator_dof / 2 - 1) * math.log1p(ratio)
        return chi_square_tail(scaled, numerator_dof)
    a = denominator_dof / 2
    b = numerator_dof / 2
    x = 1 / (1 + ratio)
    one_minus_x = ratio / (1 + ratio)
    if x < (a + 1) / (a + b + 2):
        return _flush_to_zero(_incomplete_beta(a, b, x, one_minus_x))
    return 1 - _incomplete_beta(b, a, one_minus_x, x)


def hypergeometric_sf(
    observed: float, draws: float, successes: float, total: float
) -> float:
    """Return the probability of at least ``observed`` successes in ``draws`` without replacement."""
    observed, draws, successes, total = map(int, (observed, draws, successes, total))
    if observed <= max(0, draws + successes - total):
        return 1.0
    if observed > min(draws, successes):
        return 0.0
    if observed * total <= draws * successes:
        return 1 - hypergeometric_sf(
            draws - observed + 1, draws, total - successes, total
        )

    # Terms decrease monotonically above the mean, so stop summing once they are negligible.
    series = 1.0
    term = 1.0
    start = observed
    stop = min(draws, successes)
    while start < stop and term > series * _EPSILON:
        k = np.arange(start, min(stop, 2 * start - observed + 64), dtype=float)
        ratios = (
            (successes - k)
            * (draws - k)
            / ((k + 1) * (total - successes - draws + k + 1))
        )
        terms = term * np.cumprod(ratios)
        series = series + terms.sum()
        term = terms[-1]
        start = start + len(k)
    log_first_term = (
        _binomial_log_pmf(observed, successes, draws, total)
        + _binomial_log_pmf(draws - observed, total - successes, draws, total)
        - _binomial_log_pmf(draws, total, draws, total)
    )
    return _flush_to_zero(math.exp(log_first_term + math.log(series)))


def p_value_column(
    func: Callable[[float, float], float], value: Column, freedom: Column
) -> Column:
    """Apply ``func`` as a pandas UDF; null unless ``value`` is finite and ``freedom`` is positive."""

    def apply(values: pd.Series, dofs: pd.Series) -> pd.Series:
        pairs = list(zip(values.astype(float), dofs.astype(float)))
        results = {p: func(*p) for p in set(pairs) if math.isfinite(p[0]) and p[1] > 0}
        return pd.Series([results.get(pair) for pair in pairs], dtype=float)

    return F.pandas_udf(apply, DoubleType())(value, freedom)


def _binomial_log_pmf(
    successes: int, trials: int, numerator: int, denominator: int
) -> float:
    """Return the binomial log-PMF with ``p = numerator / denominator`` (Loader, 2000).

    The leading factorial terms cancel analytically, preserving precision for billions of trials.
    """
    result = _log_factorial_remainder(trials)
    for observed, weight in (
        (successes, numerator),
        (trials - successes, denominator - numerator),
    ):
        if observed:
            relative_deviation = (observed * denominator - trials * weight) / (
                trials * weight
            )
            result -= _log_factorial_remainder(observed) + observed * math.log1p(
                relative_deviation
            )
    return result


def _log_factorial_remainder(n: int) -> float:
    """Return ``log(n!) - (n * log(n) - n)``, using Stirling's series where it is accurate."""
    if n < 100:
        return math.lgamma(n + 1) - n * math.log(n) + n
    return (
        math.log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function (DLMF 8.17.22)."""

    def iter_terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    scale = math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta)
    return scale / (a * _continued_fraction(1.0, iter_terms()))


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    value, c, d = b0, b0, 0.0
    for a, b in terms:
        c = (b + a / c) or MIN_P_VALUE
        d = 1 / ((b + a * d) or MIN_P_VALUE)
        value *= c * d
        if not abs(c * d - 1) > _EPSILON:
            return value


def _flush_to_zero(p: float) -> float:
    return p if p >= MIN_P_VALUE else 0.0
