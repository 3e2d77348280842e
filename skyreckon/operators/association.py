"""Measures of association: numeric correlations and categorical contingency tests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions import tails
from skyreckon.functions.columns import quoted, require_columns
from skyreckon.functions.numbers import as_double
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import running_totals
from skyreckon.operators.profile import stack_labels
from skyreckon.runtime import SizedTable, materialize_with_size, create_local_dataframe

# The chi-square approximation is unreliable when a cell's expected count is below this.
MIN_EXPECTED_COUNT = 5


def correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` per variable pair over pairwise-complete rows.

    Both coefficients are null if either variable is constant in those rows. Ranks are exact and
    computed within each pair's rows, but each variable's distinct values are sorted only once:
    they carry a count per paired variable, whose running totals give the ranks for that pair.

    The counts also give each mean and spread, so the final scan only sums two products per pair.
    """
    require_columns(df, variables)
    names = [f"v{i}" for i in range(len(variables))]
    values = df.select(
        *[as_double(df, v).alias(name) for v, name in zip(variables, names)]
    )
    pairs = list(combinations(range(len(names)), 2))
    counts = _pairwise_value_counts(values)
    marginals = _compute_marginal_stats(counts.frame, names)

    def deviation_sql(i: int, j: int) -> str:
        return f"(v{i} - double('{marginals[i, j].mean!r}'))"

    # A product is null if either value is null, so the sums skip incomplete rows.
    pearson_sums = [
        f"sum({deviation_sql(a, b)} * {deviation_sql(b, a)})" for a, b in pairs
    ]
    spearman_sums = [f"sum(r{a}[{b}] * r{b}[{a}])" for a, b in pairs]
    totals = [f"array({', '.join(sums)})" for sums in (pearson_sums, spearman_sums)]
    products, rank_products = (
        _with_pairwise_ranks(values, counts).selectExpr(*totals).first()
    )

    results = []
    for (a, b), product, rank_product in zip(pairs, products, rank_products):
        x, y = marginals[a, b], marginals[b, a]
        spread = x.spread * y.spread
        rank_spread = x.rank_spread * y.rank_spread
        pearson = product / spread if rank_spread and spread else None
        spearman = rank_product / rank_spread if rank_spread else None
        results.append((variables[a], variables[b], x.n, pearson, spearman))
    schema = "variable_a string, variable_b string, n bigint, pearson double, spearman double"
    return create_local_dataframe(df.sparkSession, results, schema)


class _MarginalStats(NamedTuple):
    """Statistics of a variable over the rows where its paired variable is also non-null.

    A spread is the square root of the sum of squared deviations. ``rank_spread`` is exactly zero
    if and only if the variable is constant.
    """

    n: int = 0
    mean: float = 0.0
    spread: float = 0.0
    rank_spread: float = 0.0


def _pairwise_value_counts(values: DataFrame) -> SizedTable:
    """Count the non-null values of each ``v<j>`` column per ``variable`` and ``value``."""
    names = values.columns
    stack_args = ", ".join(f"{i}, {name}" for i, name in enumerate(names))
    return materialize_with_size(
        values.selectExpr(
            "*", f"stack({len(names)}, {stack_args}) AS (variable, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("variable", "value")
        .agg(*[F.count(name).alias(name) for name in names])
    )


def _compute_marginal_stats(
    counts: DataFrame, names: Sequence[str]
) -> dict[tuple[int, int], _MarginalStats]:
    """Compute marginal statistics per ordered variable pair from :func:`_pairwise_value_counts`."""
    keys = ["variable", "partner"]
    stack_args = ", ".join(f"{j}, {name}" for j, name in enumerate(names))
    stack_expr = f"stack({len(names)}, {stack_args}) AS (partner, freq)"
    unpivoted = counts.selectExpr("variable", "value", stack_expr).filter("freq > 0")
    means = unpivoted.groupBy(*keys).agg(
        F.expr("sum(freq) AS n"), F.expr("sum(freq * value) / sum(freq) AS mean")
    )
    spreads = (
        unpivoted.join(F.broadcast(means), keys)
        .groupBy(*keys, "n", "mean")
        .agg(
            F.expr("sqrt(sum(freq * (value - mean) * (value - mean)))"),
            # The sum of squared centred mid-ranks is (n^3 - sum(freq^3)) / 12.
            F.expr("sqrt(sum(double(freq) * (n - freq) * (n + freq)) / 12)"),
        )
    )
    marginals = {(i, j): _MarginalStats(*stats) for i, j, *stats in spreads.collect()}
    return defaultdict(_MarginalStats, marginals)


def _with_pairwise_ranks(values: DataFrame, counts: SizedTable) -> DataFrame:
    """Add ``r<i>``, whose entry ``j`` is the mid-rank of ``v<i>`` where ``v<j>`` is non-null.

    Ranks are centred on zero.
    """
    names = values.columns
    cumulative = running_totals(
        counts, ["variable"], ["value"], {name: name for name in names}
    )
    centred_ranks = ", ".join(
        f"before{name} + (tied{name} - total{name}) / 2" for name in names
    )
    ranks = materialize_with_size(
        cumulative.selectExpr("variable", "value", f"array({centred_ranks}) AS ranks")
    )

    # The largest tables may need a shuffle, so join them first, while the rows are still narrow.
    sizes = dict(ranks.frame.groupBy("variable").count().collect())
    ranked = values
    for i in sorted(range(len(names)), key=lambda i: -sizes.get(i, 0)):
        variable_ranks = ranks.frame.filter(f"variable = {i}").selectExpr(
            f"value AS v{i}", f"ranks AS r{i}"
        )
        num_rows = sizes.get(i, 0)
        table = SizedTable(
            variable_ranks, num_rows, num_rows and ranks.size * num_rows // ranks.rows
        )
        ranked = lookup(ranked, table, [f"v{i}"], like=values)
    return ranked


def contingency_cells(df: DataFrame, variables: Sequence[str], group: str) -> DataFrame:
    """Cross-tabulate each variable with ``group`` over complete rows, including empty cells.

    Each cell has its ``records``, the count ``expected`` under independence, and the group's
    ``share`` of the records with that ``label``. All tables are computed in one scan.
    """
    labelled = stack_labels(drop_nulls(df, [*variables, group]), variables, [group])
    keys = ["variable", "label", group]
    grouped = labelled.withColumnRenamed("column_name", "variable").groupBy(*keys)
    counts = materialize_with_size(grouped.agg(F.expr("count(1) AS records")))
    label_totals = counts.frame.groupBy("variable", "label").agg(
        F.expr("sum(records) AS of_label")
    )
    group_totals = counts.frame.groupBy("variable", group).agg(
        F.expr("sum(records) AS of_group")
    )
    grand_total = counts.frame.selectExpr(f"sum(records) / {len(variables)}").scalar()
    return (
        lookup(label_totals, counts.reduced(group_totals), ["variable"], "inner")
        .join(counts.frame, keys, "left")
        .fillna({"records": 0})
        .withColumn(
            "expected",
            F.col("of_label").cast("double") * F.col("of_group") / grand_total,
        )
        .selectExpr(
            *map(quoted, keys), "records", "expected", "records / of_label AS share"
        )
    )


def independence_tests(cells: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square test and Cramer's V for each :func:`contingency_cells` table.

    The statistics are null for a table with fewer than two labels or groups.
    """
    per_label = cells.groupBy("variable", "label").agg(
        F.expr("sum(records) AS n"),
        F.expr("count(1) AS k"),
        F.expr("sum(pow(records - expected, 2) / expected) AS chi2"),
        F.expr(f"count_if(expected < {MIN_EXPECTED_COUNT}) AS sparse"),
    )
    is_testable = "count(1) > 1 AND max(k) > 1"
    tests = per_label.groupBy("variable").agg(
        F.expr("sum(n) AS n"),
        F.expr("count(1) AS levels"),
        F.expr("max(k) AS k"),
        F.expr(f"if({is_testable}, sum(chi2), NULL) AS chi2"),
        F.expr(f"if({is_testable}, sum(sparse), NULL) AS sparse_cells"),
    )
    variables_df = create_local_dataframe(
        cells.sparkSession, [(name,) for name in variables], "variable string"
    )
    tests = variables_df.join(tests, "variable", "left").fillna(0, ["n", "levels", "k"])
    p_value = tails.p_value_column(
        tails.chi_square_tail, F.col("chi2"), F.expr("(levels - 1) * (k - 1)")
    )
    cramers_v = F.expr(
        "sqrt(try_divide(chi2, n * (least(levels, k) - 1))) AS cramers_v"
    )
    return tests.select(
        "variable",
        "n",
        "levels",
        "k",
        "chi2",
        p_value.alias("p_value"),
        cramers_v,
        "sparse_cells",
    )
