"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the output of a complete or partial Spark write, plus a job's JSON metadata files.
_OUTPUT_FILE_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,_*.json}"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(directory))
    fs, hadoop_path = locate(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def find(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Return the paths under ``directory`` that match a glob pattern."""
    return (status.getPath().toString() for status in _glob(spark, directory, pattern))


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` holds anything but previous output.

    Spark's overwrite mode deletes everything at the target, so a mistyped path could lose data.
    """
    spark = df.sparkSession
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path) and (
        fs.isFile(hadoop_path)
        or len(_glob(spark, path, "*")) > len(_glob(spark, path, _OUTPUT_FILE_GLOB))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return df.write.mode("overwrite")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document, such as a model or progress metadata."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    require_path(spark, path)
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
