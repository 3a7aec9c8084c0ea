"""Incremental export of the SQL readings table to date-partitioned Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise import filesystem
from barrelwise.operators.layout import cluster_for_writing
from barrelwise.sources.sql import SqlTable
from barrelwise.sources.tables import SCHEMAS, no_rows

_EXPORT_SCHEMA = f"{SCHEMAS['kri_readings']}, day date, run int"


@dataclass(frozen=True)
class ReadingsExport:
    """A dataset partitioned as `day=<date>/run=<n>/`, with a commit log of each run's highest ID.

    Progress is tracked by ID rather than timestamp, so late-arriving readings are never missed. A
    failed run writes no commit; the next run reuses its number and overwrites its partial output.
    """

    path: str

    def run(self, spark: SparkSession, source: SqlTable) -> None:
        """Export the rows inserted since the last run."""
        last_run, commit = filesystem.read_latest_commit(spark, self._notes)
        increment = source.read_after(spark, "reading_id", commit.get("highest_id"))
        if increment.highest is None:
            return
        new_readings = increment.rows.withColumns(
            {"day": F.to_date("ts"), "run": F.lit(last_run + 1)}
        )
        writer = cluster_for_writing(new_readings, "day").write.partitionBy(
            "day", "run"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        filesystem.write_commit(
            spark, self._notes, last_run + 1, {"highest_id": increment.highest}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the readings from all committed runs, including the `day` partition column."""
        last_run, _ = filesystem.read_latest_commit(spark, self._notes)
        if not last_run:
            return no_rows(spark, _EXPORT_SCHEMA).drop("run")
        readings = spark.read.schema(_EXPORT_SCHEMA).parquet(self.path)
        return readings.where(F.col("run") <= last_run).drop("run")

    @property
    def _notes(self) -> str:
        return f"{self.path}/_runs"
