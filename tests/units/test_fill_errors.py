"""Tests for leave-one-out imputation trials against a brute-force reference implementation."""

import random
from collections import Counter
from statistics import mean, median

import pytest

from skyreckon.operators import fill_errors
from tests.support import assert_same_rows

SCHEMA = "g string, limit int, x double"


def group_median(own: tuple, others: list[tuple]) -> float | None:
    values = [x for g, _, x in others if g and g == own[0]] or [x for *_, x in others]
    return median(values) if values else None


def bounded_median(own: tuple, others: list[tuple]) -> float | None:
    if values := [x for g, _, x in others if g and g == own[0] and x <= own[1]]:
        return median(values)
    return float(min(own[1], median(x for *_, x in others))) if others else None


def group_mode(own: tuple, others: list[tuple]) -> float:
    counts = Counter(x for g, _, x in others if g and g == own[0])
    return min(counts, key=lambda x: (-counts[x], x), default=-1.0)


FILL_STRATEGIES = [
    (fill_errors.mean_trials, (), lambda _, others: mean(x for *_, x in others)),
    (fill_errors.median_trials, (), lambda _, others: median(x for *_, x in others)),
    (fill_errors.group_median_trials, ("g",), group_median),
    (fill_errors.bounded_median_trials, ("g", "limit"), bounded_median),
    (fill_errors.group_mode_trials, ("g", -1.0), group_mode),
]


@pytest.mark.parametrize(("trials", "options", "refill"), FILL_STRATEGIES)
def test_trials_match_brute_force_leave_one_out(
    table, cramped, trials, options, refill
):
    rng = random.Random(0)
    groups = ["hot"] * 150 + [None] * 5 + [f"g{rng.randrange(120)}" for _ in range(300)]
    rows = [
        (g, rng.randint(3, 12), rng.choice([None, *map(float, range(12))]))
        for g in groups
    ]
    observed = [row for row in rows if row[2] is not None]
    expected = []
    for i, held_out in enumerate(observed):
        if "limit" not in options or held_out[2] <= held_out[1]:
            expected.append(
                (held_out[2], refill(held_out, observed[:i] + observed[i + 1 :]))
            )

    trial_rows = trials(table(SCHEMA, *rows, session=cramped), "x", *options).collect()
    actual = [(row.value, row.refill) for row in trial_rows for _ in range(row.freq)]
    assert len(actual) == len(rows)
    assert_same_rows([trial for trial in actual if trial[0] is not None], expected)


def test_single_held_out_value_cannot_be_imputed_without_default(table):
    df = table(SCHEMA, ("a", 9, 4.0), ("a", 9, None), ("b", 9, float("nan")))
    summaries = [
        fill_errors.summarise_trials(f(df, "x", *args)).first()
        for f, args, _ in FILL_STRATEGIES
    ]
    assert list(map(tuple, summaries)) == [(2, 0, None, None, None)] * 4 + [
        (2, 1, -5.0, 5.0, 5.0)
    ]
