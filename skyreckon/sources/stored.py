"""A versioned Parquet table that supports overwrite, append and upsert with concurrent readers.

Each write goes to a new version directory and is committed by Spark's ``_SUCCESS`` marker, so a
failed job leaves the previous version intact. Upserts write only the changed rows, which are
merged with the latest snapshot on read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyreckon.operators.ordering import top_per_group
from skyreckon.runtime import create_local_dataframe
from skyreckon.sources import files

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``. If ``key`` is set, added rows are upserted on that key.

    If ``schema`` is omitted, it is inferred from the files, so the table must already exist.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    # Compact a keyed table into a new snapshot after this many change versions.
    compact_after: int = 16

    def exists(self) -> bool:
        return bool(self._complete())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state, or the state before a version. An unwritten table is empty."""
        snapshot_versions, change_versions = self._current(before)
        if not change_versions:
            return self._scan(_SNAPSHOT, snapshot_versions).drop("_version")
        df = self._scan(_CHANGES, change_versions)
        if self.key and len(change_versions) > 1:
            df = top_per_group(df, self.key, [F.desc("_version")], 1)
        if snapshot_versions:
            snapshot_df = self._scan(_SNAPSHOT, snapshot_versions)
            if self.key:
                snapshot_df = snapshot_df.join(
                    df.select(*self.key), list(self.key), "left_anti"
                )
            df = df.unionByName(snapshot_df)
        return df.drop("_version")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, _SNAPSHOT, self._next_version() if version is None else version)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows, or upsert them if the table has a key (which must be non-null and unique).

        Streaming jobs pass the batch ID as ``version`` so that a retried batch overwrites its
        previous attempt.
        """
        version = self._next_version() if version is None else version
        self._write(df, _CHANGES, version)
        if self.key and len(self._current()[1]) >= self.compact_after:
            self._write(self.read(), _SNAPSHOT, version)

    def superseded(self) -> list[str]:
        """List the version directories that new readers no longer need, for retention cleanup."""
        snapshot_versions, change_versions = self._current()
        active = {_SNAPSHOT: snapshot_versions, _CHANGES: change_versions}
        return [
            self._folder(kind, v)
            for kind, v in self._complete()
            if v not in active[kind]
        ]

    def _complete(self) -> list[tuple[str, int]]:
        markers = files.find(self.spark, self.path, "*/_version=*/_SUCCESS")
        matches = (
            re.search(r"(\w+)/_version=(\d+)/_SUCCESS$", marker) for marker in markers
        )
        return sorted((match[1], int(match[2])) for match in matches)

    def _current(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions that follow it."""
        committed = [
            (kind, v) for kind, v in self._complete() if before is None or v < before
        ]
        snapshot_versions = [v for kind, v in committed if kind == _SNAPSHOT][-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            v for kind, v in committed if kind == _CHANGES and v > base_version
        ]

    def _next_version(self) -> int:
        return 1 + max((version for _, version in self._complete()), default=-1)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/_version={version}"

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        version_dir = self._folder(kind, version)
        writer = files.safe_overwrite_writer(df, version_dir)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            version_dir
        )

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        if not versions and not self.schema:
            raise FileNotFoundError(f"No complete version of the table {self.path}")
        if not versions:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.option("basePath", f"{self.path}/{kind}")
        if self.schema:
            reader = reader.schema(f"{self.schema}, _version bigint")
        return reader.parquet(*[self._folder(kind, version) for version in versions])
