"""Incrementally maintained volume tables that handle late-arriving and redelivered files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.operators.ranking import last_per_key
from barrelwise.plans.volumes.records import (
    TOTAL_VOLUME_TYPE,
    daily_totals,
    parse_valid_records,
    parse_records,
)
from barrelwise.sources.stored import AppendTable, MergeTable
from barrelwise.sources.volume_csv import FIELDS, parse_deliveries
from barrelwise.workspace import materialize

_DELIVERY_COLUMNS = ("file_name", "arrived_at", "file_id")
_REGISTER = "register"


@dataclass(frozen=True)
class CurrentVolumes:
    """Table of parsed records from the latest delivery of each file name.

    Records are partitioned by file arrival date, so a merge rewrites the partitions of new files
    and of the files they replace. An extra `register` partition holds one metadata row, with a
    null line number, per current delivery. This also tracks empty files, and storing it in the
    same table means it is committed atomically with the records.
    """

    path: str

    @property
    def table(self) -> MergeTable:
        return MergeTable(
            self.path,
            "file_name string, arrived_at timestamp, file_id bigint, line_no int,"
            " ts timestamp, volume decimal(18,5), province string, city string",
            part=f"if(line_no IS NULL, '{_REGISTER}', string(to_date(arrived_at)))",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        records = self.table.read(spark).where("line_no IS NOT NULL")
        return records.select("file_name", "line_no", "file_id", *FIELDS)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries in any order, ignoring those no newer than the stored version."""
        snapshot = self.table.snapshot(deliveries.sparkSession)
        changes = materialize(
            _find_newer_deliveries(deliveries, snapshot.read([_REGISTER]))
        )
        affected_dates = changes.select(
            F.explode(F.array_compact(F.array("arrived_at", "replaced_at"))).alias(
                "arrived_at"
            ),
            F.lit(1).alias("line_no"),
        )
        partitions = self.table.parts_of(affected_dates)
        if not partitions:
            return
        partitions.add(_REGISTER)
        unchanged = snapshot.read(partitions).join(
            changes.select("file_name"), "file_name", "left_anti"
        )
        newer_deliveries = deliveries.join(
            changes.select("file_id"), "file_id", "left_semi"
        )
        records = parse_records(parse_deliveries(newer_deliveries)).select(
            unchanged.columns
        )
        metadata = changes.select(*_DELIVERY_COLUMNS)
        snapshot.replace(
            partitions,
            unchanged.union(records).unionByName(metadata, allowMissingColumns=True),
        )


def _find_newer_deliveries(deliveries: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the latest delivery per file name, unless the same or a newer one is already stored.

    `replaced_at` is the arrival time of the stored delivery it supersedes, if any.
    """
    latest = last_per_key(
        deliveries.select(*_DELIVERY_COLUMNS), ["file_name"], ["arrived_at", "file_id"]
    )
    existing = metadata.select(
        "file_name", F.struct("arrived_at", "file_id").alias("stored")
    )
    return (
        latest.join(existing, "file_name", "left")
        .where("stored IS NULL OR struct(arrived_at, file_id) > stored")
        .select(*_DELIVERY_COLUMNS, F.col("stored.arrived_at").alias("replaced_at"))
    )


@dataclass(frozen=True)
class DailyTotals:
    """Volume totals per date and province: an initial baseline plus incrementally loaded files.

    A refresh stores each file's contribution to each date, then recomputes the affected dates
    from their baseline and all their contributions. Both steps are idempotent, so an interrupted
    refresh can be rerun. Files are marked as applied only after both steps succeed, and later
    refreshes skip them.
    """

    path: str

    @property
    def totals(self) -> MergeTable:
        return MergeTable(
            f"{self.path}/totals",
            f"day date, province string, reports bigint, total_volume {TOTAL_VOLUME_TYPE},"
            f" new_reports bigint, new_volume {TOTAL_VOLUME_TYPE}",
            part="day",
        )

    @property
    def contributions(self) -> MergeTable:
        return MergeTable(
            f"{self.path}/contributions",
            "day date, province string, file_id bigint,"
            f" reports bigint, total_volume {TOTAL_VOLUME_TYPE}",
            part="day",
        )

    @property
    def applied(self) -> AppendTable:
        return AppendTable(f"{self.path}/applied", "file_id bigint")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.totals.read(spark).drop("new_volume")

    def initialize(self, records: DataFrame) -> None:
        """Write the baseline totals, unless the table is already initialized."""
        snapshot = self.totals.snapshot(records.sparkSession)
        if snapshot.version == 0:
            zero_increments = (
                "0L AS new_reports",
                f"CAST(0 AS {TOTAL_VOLUME_TYPE}) AS new_volume",
            )
            snapshot.replace(
                [],
                daily_totals(parse_valid_records(records)).selectExpr(
                    "*", *zero_increments
                ),
            )

    def refresh(self, deliveries: DataFrame) -> None:
        """Add unprocessed files to the totals. If there are none, nothing is parsed or written."""
        applied = self.applied.read(deliveries.sparkSession)
        new_files = materialize(
            deliveries.select("file_id", "arrived_at").join(applied, "file_id", "anti")
        )
        min_arrival_micros = new_files.agg(F.min(F.unix_micros("arrived_at"))).first()[
            0
        ]
        if min_arrival_micros is not None:
            recent = deliveries.where(
                F.col("arrived_at") >= F.timestamp_micros(F.lit(min_arrival_micros))
            )
            self._add(recent.join(new_files, "file_id", "semi"))
            self.applied.write(new_files, uuid.uuid4().hex)

    def _add(self, deliveries: DataFrame) -> None:
        spark = deliveries.sparkSession
        affected_days = self.contributions.merge(
            daily_totals(parse_valid_records(parse_deliveries(deliveries)), "file_id"),
            lambda existing, incoming: existing.unionByName(incoming).distinct(),
        )
        snapshot = self.totals.snapshot(spark)
        baseline = snapshot.read(affected_days).selectExpr(
            "day",
            "province",
            "reports - new_reports",
            "total_volume - new_volume",
            "0",
            "0",
        )
        increments = self.contributions.read(spark, affected_days).select(
            "day", "province", "reports", "total_volume", "reports", "total_volume"
        )
        combined = baseline.union(increments).toDF(*snapshot.read([]).columns)
        refreshed = combined.groupBy("day", "province").agg(
            F.sum("reports").alias("reports"),
            F.sum("total_volume").cast(TOTAL_VOLUME_TYPE).alias("total_volume"),
            F.sum("new_reports").alias("new_reports"),
            F.sum("new_volume").cast(TOTAL_VOLUME_TYPE).alias("new_volume"),
        )
        snapshot.replace(affected_days, refreshed)
