"""Running aggregates over streams of records and narratives.

These jobs reuse the batch operators. Spark maintains the aggregation state, and each micro-batch
writes only the updated rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skyreckon import aviation
from skyreckon.functions.dates import month_end, months_since_epoch
from skyreckon.operators import profile, text, timeseries
from skyreckon.operators.filters import drop_nulls
from skyreckon.plans import forecast, narratives
from skyreckon.sources.stored import StoredTable
from skyreckon.streaming.job import StreamJob


class MonthlyCounts(StreamJob):
    """Counts events and persons involved by event month, including arbitrarily late records."""

    reads = aviation.RECORDS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "month_end date, event_count bigint, inj_sum bigint"
        self.table = StoredTable(
            spark, f"{output_dir}/months", schema, key=["month_end"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        totals_df = timeseries.monthly_totals(
            stream_df, "ev_date", forecast.monthly_measures()
        )
        return totals_df.withColumn("month_end", month_end("month")).drop("month")

    def result(self) -> DataFrame:
        """Return monthly totals, filling gaps between the first and last month."""
        totals_df = (
            self.table.read()
            .withColumn("month", months_since_epoch("month_end"))
            .drop("month_end")
        )
        return timeseries.fill_months(totals_df).drop("t")


class RunningProfile(StreamJob):
    """Tracks count, min, max, mean, std, skewness and kurtosis of each measure by event type."""

    reads = aviation.RECORDS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "variable string, ev_type string, n bigint, minimum double, mean double, "
            "maximum double, std double, skewness double, kurtosis double"
        )
        self.table = StoredTable(
            spark, f"{output_dir}/profile", schema, key=["variable", "ev_type"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        filtered_df = drop_nulls(stream_df, ["ev_type"])
        return profile.moments(filtered_df, aviation.NUMERIC_COLUMNS, ["ev_type"]).drop(
            "variance"
        )


class WordCounts(StreamJob):
    """Tracks the term and document frequency of each word in the cleaned narratives."""

    reads = aviation.RAW_NARRATIVES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stop_words: Iterable[str] | None = None,
    ):
        schema = "word string, occurrences bigint, document_count bigint"
        self.table = StoredTable(spark, f"{output_dir}/words", schema, key=["word"])
        self.stop_words = narratives.resolve_stop_words(stop_words)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        counts_df = text.term_counts(narratives.documents(stream_df, self.stop_words))
        return counts_df.withColumnRenamed("term", "word")
