"""A deterministic train/test split with exact sizes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import quoted
from skyreckon.functions.draws import random_bits
from skyreckon.operators.filters import drop_nulls
from skyreckon.operators.joins import lookup
from skyreckon.operators.ordering import number_rows, running_totals
from skyreckon.runtime import SizedTable, materialize_with_size


def stratified_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Drop unlabelled rows and add ``is_test``, preserving class proportions.

    The test set has exactly ``test_share`` of the rows, rounded up: in each class, those with the
    lowest seeded random values derived from the unique ``key``. No full sort is needed. The values
    are uniform, so each class's cutoff lies in a narrow known range, and only that range is ranked.
    """
    labelled = drop_nulls(df, [label]).withColumn(
        "_draw", random_bits(key, seed, "split")
    )
    # A cutoff over 5 / sqrt(size) from the expected fraction has probability < 1e-21 (Hoeffding).
    bound = "try_cast((quota / size - 0.5 + {} / sqrt(size)) * pow(2, 64) AS bigint)"
    draw_counts = (
        lookup(
            labelled.select(label, "_draw"),
            _allocate_test_quotas(labelled, label, test_share),
            [label],
            "inner",
        )
        .withColumn(
            "_draw",
            F.expr(f"least(greatest(_draw, {bound.format(-5)}), {bound.format(5)})"),
        )
        .groupBy(label, "quota", "_draw")
        .count()
    )
    draw_counts = materialize_with_size(draw_counts)
    cutoff = "if(before + tied = quota, _draw, raise_error('The split key is not unique')) AS _cut"
    class_cutoffs = (
        running_totals(draw_counts, [label], ["_draw"], "count")
        .filter("before < quota AND quota <= before + tied")
        .selectExpr(quoted(label), cutoff)
    )
    return (
        lookup(labelled, class_cutoffs, [label])
        .withColumn("is_test", F.expr("coalesce(_draw <= _cut, false)"))
        .drop("_draw", "_cut")
    )


def _allocate_test_quotas(df: DataFrame, label: str, test_share: float) -> SizedTable:
    """Return each class's ``size`` and test row ``quota``, using the largest remainder method."""
    ratio = Fraction(str(test_share)).limit_denominator(10**6)
    if not 0 <= ratio <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    class_sizes = materialize_with_size(
        df.groupBy(label).agg(F.count("*").alias("size"))
    )
    test_size = f"(all_rows * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    product = f"CAST({test_size} AS decimal(19)) * CAST(size AS decimal(18))"
    total_rows = class_sizes.frame.agg(F.sum("size")).scalar()
    allocations = class_sizes.frame.withColumn("all_rows", total_rows).selectExpr(
        quoted(label),
        "size",
        f"{test_size} AS places",
        f"{product} div all_rows AS whole",
        f"bigint({product} % all_rows) AS remainder",
    )
    allocations = materialize_with_size(allocations)
    unallocated = allocations.frame.selectExpr("max(places) - sum(whole)").scalar()
    ranked = number_rows(allocations, [F.desc("remainder"), label], into="turn")
    quota = F.col("whole") + (F.col("turn") < unallocated).cast("int")
    return allocations.reduced(ranked.select(label, "size", quota.alias("quota")))
