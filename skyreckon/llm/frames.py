"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from skyreckon.functions.columns import quoted
from skyreckon.llm import ragged
from skyreckon.operators.joins import lookup
from skyreckon.runtime import SizedTable, get_broadcast_threshold, materialize_with_size

CHUNK_BYTES = 2 << 20
# Broadcasting is worthwhile well above Spark's default threshold if it avoids shuffling the texts.
BROADCAST_THRESHOLD_BYTES = 16 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col(quoted(name))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def add_columns_from_text(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Iterable],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of complete texts.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in ragged.iter_row_chunks(
                ragged.from_arrow(texts)[1], chunk_bytes
            ):
                results = zip(compute(texts[chunk]), arrow_type, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    udf = F.arrow_udf(compute_in_chunks, output_schema).asNondeterministic()
    result_col = temp_column_name()
    new_columns = {name: F.col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, udf(sanitize_text(text)))
        .withColumns(new_columns)
        .drop(result_col)
    )


def rebalance_parquet_scan(scan: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores if it has few non-empty splits.

    Uses only the DataFrame API. Counting the splits reads no columns, and is skipped for tables
    with many files.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    splits = scan.select(F.spark_partition_id()).distinct()
    if len(scan.inputFiles()) > cores or 2 * splits.count() > cores:
        return scan
    return scan.repartition(cores)


def fits_broadcast(table: SizedTable) -> bool:
    """Return whether a table is small enough to broadcast in a join with the corpus."""
    limit = get_broadcast_threshold(table.frame.sparkSession)
    return limit >= 0 and table.size <= max(limit, BROADCAST_THRESHOLD_BYTES)


def broadcast_if_small(table: DataFrame | SizedTable) -> DataFrame:
    """Materialize a narrow table for a corpus join, and broadcast it if its measured size allows."""
    table = materialize_with_size(table)
    return F.broadcast(table.frame) if fits_broadcast(table) else table.frame


def skew_safe_left_join(
    df: DataFrame, table: DataFrame | SizedTable, on: Sequence[str]
) -> DataFrame:
    """Left join ``table``, broadcasting it if its measured size allows and salting hot keys if not."""
    table = materialize_with_size(table)
    if fits_broadcast(table) or not table.rows:
        return df.join(F.broadcast(table.frame), list(on), "left")
    return lookup(df, table, on)


def deduplicate_by_id(df: DataFrame, key: str, content: str) -> DataFrame:
    """Keep the row with the maximum ``content`` for each id, and drop rows with a null id.

    Checks for duplicate ids first, to avoid shuffling a table whose ids are already unique.
    """
    df = df.where(column(key).isNotNull())
    if df.groupBy(column(key).alias("id")).count().where("count > 1").isEmpty():
        return df
    max_row = F.max_by(F.struct(*map(column, df.columns)), F.struct(column(content)))
    return df.groupBy(column(key).alias("id")).agg(max_row.alias("row")).select("row.*")


def filter_by_operator(
    df: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    condition: Column,
    text: str = "text",
) -> DataFrame:
    """Filter on the columns added by ``operator``, returning only the original columns unchanged."""
    temp_names = [name if name == text else temp_column_name() for name in df.columns]
    return (
        operator(df.toDF(*temp_names))
        .where(condition)
        .select(*map(column, temp_names))
        .toDF(*df.columns)
    )


def hash_uniform(*values: Column) -> Column:
    """Hash values to a deterministic uniform number in [0, 1), regardless of partition or row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *values), 11) / float(1 << 53)
