"""Version history of daily province totals, for reproducible point-in-time reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.plans.volumes.records import (
    TOTAL_VOLUME_TYPE,
    daily_totals,
    parse_valid_records,
)
from barrelwise.sources.stored import MergeTable

_VERSION_KEY = ("day", "province", "known_from")
_TOTAL_COLUMN_TYPES = {"reports": "bigint", "total_volume": TOTAL_VOLUME_TYPE}


@dataclass(frozen=True)
class VersionedTotals:
    """SCD Type 2 table of daily province totals, versioned by load date, including late arrivals.

    A version is valid from `known_from` (inclusive) to `known_to` (exclusive, null for the current
    version). Loads may be applied in any order, and each rewrites only the affected month partitions.
    """

    path: str

    @property
    def table(self) -> MergeTable:
        return MergeTable(
            self.path,
            "day date, province string, known_from date, known_to date,"
            f" reports bigint, total_volume {TOTAL_VOLUME_TYPE}",
            part="trunc(day, 'month')",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def as_known_on(self, spark: SparkSession, as_of_date: date) -> DataFrame:
        """Return the totals of all rows loaded on or before `as_of_date`."""
        is_superseded = (F.col("known_to") <= as_of_date).eqNullSafe(True)
        active_versions = self.read(spark).where(
            (F.col("known_from") <= as_of_date) & ~is_superseded
        )
        return active_versions.drop("known_from", "known_to")

    def apply(self, records: DataFrame, load: str) -> None:
        """Merge valid records, versioned by their `loaded_at` date. Idempotent for a given `load`."""
        valid_records = parse_valid_records(records).withColumn(
            "known_from", F.to_date("loaded_at")
        )
        self.table.merge(daily_totals(valid_records, "known_from"), _apply_deltas, load)


def _apply_deltas(versions: DataFrame, gains: DataFrame) -> DataFrame:
    """Convert `versions` to deltas, add the new deltas in `gains` and recompute cumulative totals."""
    # Each (day, province) has at most one row per load date, which bounds the window size.
    version_window = Window.partitionBy("day", "province").orderBy("known_from")
    delta_columns = {
        name: F.col(name) - F.lag(name, default=0).over(version_window)
        for name in _TOTAL_COLUMN_TYPES
    }
    existing_deltas = versions.withColumns(delta_columns).drop("known_to")
    grouped_deltas = existing_deltas.unionByName(gains).groupBy(*_VERSION_KEY)
    return grouped_deltas.agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMN_TYPES)
    ).select(
        *_VERSION_KEY,
        F.lead("known_from").over(version_window).alias("known_to"),
        *(
            F.sum(name).over(version_window).cast(dtype).alias(name)
            for name, dtype in _TOTAL_COLUMN_TYPES.items()
        ),
    )
