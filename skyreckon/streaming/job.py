"""Base class for streaming jobs, and helpers to start them and replay a table through them."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from skyreckon.sources import files
from skyreckon.sources.stored import StoredTable

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write the results to ``table``."""

    # Expected input schema, as a mapping of column name to type.
    reads: Mapping[str, str]
    table: StoredTable

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of new and updated rows."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. A batch ID retried after a restart must overwrite its old output."""
        self.table.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the results written so far."""
        return self.table.read()

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_dir: str,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint in ``checkpoint_dir``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first run. A state store provider set on the session takes precedence over RocksDB.
        """
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        with _temporary_session_conf(spark, settings):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=str(checkpoint_dir)
            )


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a starting query clones the session."""
    with _QUERY_START_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(str(input_dir))


def replay(df: DataFrame, job: StreamJob, work_dir: str, num_batches: int = 3) -> None:
    """Replay a DataFrame's rows, unchanged, through a streaming job in several batches.

    The job is stopped before the last batch and restarted from its checkpoint, simulating a
    scheduled incremental run. ``work_dir`` must be a new directory.
    """
    spark = df.sparkSession
    input_dir = f"{work_dir}/inbox"
    staging_dir = f"{work_dir}/outbox"
    batched_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    batch_dirs = sorted(files.find(spark, staging_dir, "delivery=*"))
    files_per_batch = (
        len(list(files.find(spark, batch_dirs[0], "*.parquet"))) if batch_dirs else 1
    )
    # Every state partition commits files in every batch, so use few partitions for small tables.
    num_partitions = min(
        2 * files_per_batch, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    files.make_folder(spark, input_dir)
    for run_batch_dirs in filter(None, (batch_dirs[:-1], batch_dirs[-1:])):
        for batch_dir in run_batch_dirs:
            files.rename(
                spark, batch_dir, f"{input_dir}/{batch_dir.rpartition('=')[2]}"
            )
        stream_df = read_file_stream(spark, input_dir, df.schema, files_per_batch)
        job.start(
            stream_df, f"{work_dir}/progress", state_partitions=num_partitions
        ).awaitTermination()
