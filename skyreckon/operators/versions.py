"""Select the latest version of each entity from late, duplicate and out-of-order revisions.

Versions are ordered by the ``order_by`` columns, with nulls treated as older than any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import row_hash
from skyreckon.operators.joins import prefilter_by_keys
from skyreckon.operators.ordering import top_per_group
from skyreckon.runtime import materialize_with_size


def latest_versions(
    versions: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, preserving its null values."""
    return top_per_group(
        versions, [key], [F.desc_nulls_last(name) for name in order_by], 1
    )


def newer_versions(
    revisions: DataFrame, current: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest revision if it is new or newer than its row in ``current``."""
    latest = materialize_with_size(latest_versions(revisions, key, order_by))
    version = F.struct(*order_by)
    existing = prefilter_by_keys(current, latest.reduced(latest.frame.select(key)))
    return (
        latest.frame.join(existing.select(key, version.alias("_current")), key, "left")
        .filter(F.isnull("_current") | (version > F.col("_current")))
        .drop("_current")
    )


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return keys whose rows differ, with ``change``: ``inserted``, ``replaced`` or ``removed``.

    A key may have many rows. They are compared by the sum of their hashes, which allows partial
    aggregation before the shuffle.
    """
    digest = row_hash(after.columns).cast("decimal(19)")
    old = before.select(key, (-digest).alias("digest"), F.lit(False).alias("is_new"))
    new = after.select(key, digest.alias("digest"), F.lit(True).alias("is_new"))
    change = """CASE WHEN every(is_new) THEN 'inserted' WHEN NOT any(is_new) THEN 'removed'
        WHEN sum(digest) != 0 THEN 'replaced' END AS change"""
    return (
        old.unionByName(new)
        .groupBy(key)
        .agg(F.expr(change))
        .filter("change IS NOT NULL")
    )
