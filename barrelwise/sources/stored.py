"""Parquet tables with idempotent appends and merges.

A *load* is a batch of rows identified by a name that is stable across retries, such as a run date
or a streaming micro-batch ID.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise import filesystem
from barrelwise.operators.layout import cluster_for_writing
from barrelwise.session import set_utc_timezone
from barrelwise.sources.tables import no_rows
from barrelwise.workspace import cached

# Streaming load names consist of the query ID and the monotonically increasing batch ID.
_STREAM_BATCH_PATTERN = re.compile(
    r"([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})-([0-9]+)"
)


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by load. Rewriting a load overwrites only its partition."""

    path: str
    schema: str

    def write(self, rows: DataFrame, load: str) -> None:
        columns = no_rows(rows.sparkSession, self.schema).columns
        rows.select(columns).write.mode("overwrite").parquet(f"{self.path}/load={load}")

    def read(self, spark: SparkSession) -> DataFrame:
        set_utc_timezone(spark)
        if not filesystem.exists(spark, self.path):
            return no_rows(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self.path).drop("load")


@dataclass(frozen=True)
class MergeTable:
    """A copy-on-write table that rewrites only the partitions affected by a change.

    `part` is the SQL partition expression, typically a date or a hash bucket. Its values must be
    low-cardinality and valid in directory names. By default there is a single partition.

    Spark cannot overwrite files it is reading, and a failure mid-overwrite would lose data.
    Rewritten partitions therefore go to a new directory, and a small commit manifest then records
    the current directory of every partition. Until that manifest exists, readers and reruns see the
    previous version. Nothing is ever deleted: `superseded` lists what a retention job may remove.
    """

    path: str
    schema: str
    part: str = "'all'"

    def read(
        self, spark: SparkSession, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        return self.snapshot(spark).read(parts)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        load: str | None = None,
    ) -> set[str]:
        """Overwrite the partitions affected by `changes` with `combine(existing rows, changes)`.

        An already merged `load` is skipped, so replaying a batch does not double-count.
        Returns the rewritten partitions.
        """
        snapshot = self.snapshot(changes.sparkSession)
        if load and snapshot.has_merged(load):
            return set()
        with cached(changes):
            parts = self.parts_of(changes)
            if parts:
                snapshot.replace(parts, combine(snapshot.read(parts), changes), load)
        return parts

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {
            row.part for row in self.with_part(rows).select("part").distinct().collect()
        }

    def with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.expr(f"coalesce(string({self.part}), 'none')"))

    def snapshot(self, spark: SparkSession) -> Snapshot:
        set_utc_timezone(spark)
        version, manifest = filesystem.read_latest_commit(spark, f"{self.path}/commits")
        return Snapshot(
            spark, self, version, manifest.get("folders", {}), manifest.get("loads", [])
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List unreferenced partition directories, safe to delete while no job uses the table."""
        current_folders = self.snapshot(spark).folders
        return [
            f"{self.path}/data/{folder}/part={part}"
            for folder in filesystem.list_names(spark, f"{self.path}/data")
            for part in _list_partitions(spark, f"{self.path}/data/{folder}")
            if current_folders.get(part) != folder
        ]


@dataclass(frozen=True)
class Snapshot:
    """One version of a `MergeTable`: the directory of each partition and the loads merged so far.

    Only the latest load of each streaming query is recorded.
    """

    spark: SparkSession
    table: MergeTable
    version: int
    folders: dict[str, str]
    loads: list[str]

    def has_merged(self, load: str) -> bool:
        writer_id, batch_id = _parse_load_name(load)
        return dict(map(_parse_load_name, self.loads)).get(writer_id, -1) >= batch_id

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        selected_parts = (
            self.folders.keys() if parts is None else self.folders.keys() & parts
        )
        return self._read({part: self.folders[part] for part in selected_parts})

    def replace(
        self,
        parts: Collection[str],
        rows: DataFrame,
        load: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit a new version, replacing `parts` and any other partitions present in `rows`.

        `verify` receives the written rows and may raise to abort the commit. The commit also
        fails if another job has modified the table since this snapshot.
        """
        folder = f"{self.version + 1}-{uuid.uuid4().hex[:12]}"
        target_path = f"{self.table.path}/data/{folder}"
        clustered_df = cluster_for_writing(self.table.with_part(rows), "part")
        clustered_df.write.partitionBy("part").parquet(target_path)
        written = dict.fromkeys(_list_partitions(self.spark, target_path), folder)
        if verify:
            verify(self._read(written))
        retained = {
            part: dirname for part, dirname in self.folders.items() if part not in parts
        }
        latest_loads = {
            _parse_load_name(name)[0]: name for name in (*self.loads, load) if name
        }
        manifest = {"folders": retained | written, "loads": list(latest_loads.values())}
        filesystem.write_commit(
            self.spark, f"{self.table.path}/commits", self.version + 1, manifest
        )

    def _read(self, folders: dict[str, str]) -> DataFrame:
        paths = [
            f"{self.table.path}/data/{folder}/part={part}"
            for part, folder in folders.items()
        ]
        if not paths:
            return no_rows(self.spark, self.table.schema)
        return self.spark.read.schema(self.table.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _parse_load_name(load: str) -> tuple[str, int]:
    match = _STREAM_BATCH_PATTERN.fullmatch(load)
    return (match[1], int(match[2])) if match else (load, 0)


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [name.removeprefix("part=") for name in filesystem.list_names(spark, folder)]
