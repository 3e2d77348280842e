"""Single-pass, bounded-memory estimates for when exact profiling is too expensive."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import quoted
from skyreckon.operators.quantiles import melt
from skyreckon.runtime import materialize

# 2^14 retained hashes: exact up to 16,384 values, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    variables: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return count ``n`` and quantiles within ``rank_error * n`` ranks, per variable and group."""
    sketch = F.percentile_approx(
        "value", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        melt(df, variables, by)
        .dropna()
        .groupBy("variable", *by)
        .agg(F.count("*").alias("n"), sketch.alias("_estimates"))
        .withColumns(
            {name: F.get("_estimates", i) for i, name in enumerate(probabilities)}
        )
        .drop("_estimates")
    )


def approx_distinct(
    df: DataFrame, columns: Sequence[str], period: str, whole: str
) -> DataFrame:
    """Return non-null and approximate distinct counts per column, by period and overall.

    The overall row is labelled ``whole`` and includes rows with a null period. It is computed by
    merging the per-period sketches rather than rescanning the data.
    """
    summaries = []
    for name in columns:
        # Hash first because the sketch would skip empty strings, which count as values here.
        sketch = F.theta_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )
        summaries.append(F.struct(F.lit(name), F.count(name), sketch))
    labels = F.array_compact(F.array(F.col(period).cast("string"), F.lit(whole)))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
    # An all-null row does not affect the counts, but ensures overall rows even for empty input.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return (
        df.select(*dict.fromkeys([period, *columns]))
        .unionByName(null_row, allowMissingColumns=True)
        .groupBy(period)
        .agg(F.array(*summaries).alias("summaries"))
        .selectExpr(
            quoted(period), "inline(summaries) AS (column_name, non_null, sketch)"
        )
        .withColumn(period, F.explode(labels))
        .groupBy("column_name", period)
        .agg(F.sum("non_null").alias("non_null"), estimate.alias("distinct_estimate"))
    )


def frequent_terms(documents: DataFrame, share: float) -> DataFrame:
    """Find ``terms`` with at least ``share`` of all occurrences, without building a vocabulary.

    Each task keeps a fixed-size Misra-Gries summary, and the summaries are merged (Agarwal
    et al., "Mergeable summaries", 2012). An ``estimate`` never overcounts, and undercounts by at
    most ``share * total / 4``. Terms below ``0.75 * share`` of all occurrences are never returned.
    """
    capacity = math.ceil(4 / share)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"term": pa.string(), "count": pa.int64()})
        summary, total_terms = schema.empty_table(), 0
        for batch in batches:
            terms = batch["terms"].flatten().cast(pa.string())
            total_terms += len(terms)
            batch_counts = pa.table(pc.value_counts(terms).flatten(), schema=schema)
            combined = pa.concat_tables([summary, batch_counts])
            aggregated = combined.group_by("term", use_threads=False).aggregate(
                [("count", "sum")]
            )
            counts = aggregated["count_sum"].to_numpy()
            if len(counts) > capacity:
                counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
            summary = pa.table([aggregated["term"], counts], schema=schema).filter(
                counts > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total_terms]], schema=schema)

    summaries = documents.select("terms").mapInArrow(
        summarise_partition, "term string, count bigint"
    )
    merged = materialize(
        summaries.groupBy("term").agg(F.sum("count").alias("estimate"))
    )
    total = merged.filter("term IS NULL").select("estimate").scalar()
    return merged.withColumn("total", total).filter(
        f"term IS NOT NULL AND estimate >= total * {0.75 * share}D"
    )
