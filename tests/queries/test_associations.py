import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from skyreckon.aviation import (
    CATEGORICAL_COLUMNS,
    CATEGORICAL_FEATURES,
    NUMERIC_COLUMNS,
)
from skyreckon.functions.tails import chi_square_tail
from skyreckon.operators import association
from skyreckon.queries import profiling
from tests.support import assert_same_rows, checks


@checks(profiling.measure_correlations)
def test_correlations_use_pairwise_complete_records(tables):
    expected = []
    for a, b in combinations(NUMERIC_COLUMNS, 2):
        pair_df = tables.records[[a, b]].dropna()
        expected.append(
            (a, b, len(pair_df), *(df.corr()[a][b] for df in (pair_df, pair_df.rank())))
        )
    assert_same_rows(
        tables.arrow(profiling.measure_correlations), pd.DataFrame(expected)
    )


def test_correlation_is_null_when_column_is_constant_within_pair(table):
    df = table(
        "a int, b double, c int", (1, 0.1, 5), (2, 0.1, None), (9, None, 3), (3, 0.1, 4)
    )
    expected = [("a", "b", 3, None, None), ("a", "c", 3, -((12 / 13) ** 0.5), -1.0)]
    assert_same_rows(
        association.correlations(df, "abc"), [*expected, ("b", "c", 2, None, None)]
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_correlations_handle_missing_duplicate_and_infinite_values(
    request, table, session
):
    df = table(
        "a double, b double, c double, d double",
        (-0.0, 1e9 + 1, 1.0, None),
        (0.0, 1e9 + 1, math.inf, None),
        (3.0, 1e9 + 4, 2.0, math.nan),
        (3.0, 1e9 + 4, 2.0, math.nan),
        (math.inf, None, None, 5.0),
        (None, None, None, None),
        session=request.getfixturevalue(session),
    )
    expected = [
        ("a", "b", 4, 1.0, 1.0),
        ("a", "c", 4, math.nan, 0.0),
        ("a", "d", 1, None, None),
        ("b", "c", 4, math.nan, 0.0),
        ("b", "d", 0, None, None),
        ("c", "d", 0, None, None),
    ]
    assert_same_rows(association.correlations(df, "abcd"), expected)
    assert_same_rows(
        association.correlations(df.limit(0), "ab"), [("a", "b", 0, None, None)]
    )


def test_correlations_do_not_explode_rows_per_column_pair(table):
    df = table("a int, b int, c int", (1, 2, 3), (2, 1, 5), (3, 3, 4))
    plan = (
        association.correlations(df, "abc")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Generate" not in plan


@checks(profiling.category_associations)
def test_chi_square_includes_zero_count_cells(tables):
    complete = tables.records.dropna(subset=list(CATEGORICAL_COLUMNS))
    expected = []
    for feature in CATEGORICAL_FEATURES:
        counts = pd.crosstab(complete[feature], complete.ev_type).to_numpy()
        expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / len(
            complete
        )
        chi2, (levels, k) = (
            float(((counts - expected_counts) ** 2 / expected_counts).sum()),
            counts.shape,
        )
        p_value = chi_square_tail(chi2, (levels - 1) * (k - 1))
        cramers_v = (chi2 / len(complete) / (min(levels, k) - 1)) ** 0.5
        n_sparse = int((expected_counts < 5).sum())
        expected.append(
            (feature, len(complete), levels, k, chi2, p_value, cramers_v, n_sparse)
        )
    assert_same_rows(tables.arrow(profiling.category_associations), expected)


def test_contingency_table_matches_hand_computed_values(table):
    df = table(
        "light string, same int, type string", *[("day", 1, "A")] * 3, ("night", 1, "I")
    )
    cells = association.contingency_cells(df, ["light", "same"], "type")
    assert_same_rows(
        cells.where("variable = 'light'").drop("variable"),
        [
            ("day", "A", 3, 2.25, 1.0),
            ("day", "I", 0, 0.75, 0.0),
            ("night", "A", 0, 0.75, 0.0),
            ("night", "I", 1, 0.25, 1.0),
        ],
    )
    assert_same_rows(
        association.independence_tests(cells, ["light", "same"]),
        [
            ("light", 4, 2, 2, 4.0, 0.0455002639, 1.0, 4),
            ("same", 4, 1, 2, None, None, None, None),
        ],
    )
