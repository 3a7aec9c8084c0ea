"""Parse and filter raw volume records with string columns `ts`, `volume`, `province`, `city`."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions import numbers
from barrelwise.functions.expressions import compute_once
from barrelwise.functions.times import parse_time

PLACE_COLUMNS = ("province", "city")
LANDED_COLUMNS = ("ts", "volume", "province")
TOTAL_VOLUME_TYPE = "decimal(28,5)"


class VolumeMode(Enum):
    """Volume parsing mode. `12.75` parses to 12.75 if exact, 12 if truncated and null if strict."""

    EXACT = "exact"
    TRUNCATED = "truncated"
    STRICT = "strict"

    def __str__(self) -> str:
        return self.value

    @property
    def data_type(self) -> str:
        return numbers.VOLUME_DECIMAL_TYPE if self is VolumeMode.EXACT else "int"

    def parse(self, text: Column) -> Column:
        match self:
            case VolumeMode.EXACT:
                return numbers.to_exact(text)
            case VolumeMode.TRUNCATED:
                return numbers.to_truncated(text)
            case VolumeMode.STRICT:
                return numbers.to_strict(text)


def cast_volumes(records: DataFrame, mode: VolumeMode) -> DataFrame:
    """Cast `volume` to a numeric type. Invalid values become null and no rows are dropped."""
    return records.withColumn("volume", mode.parse(F.col("volume")))


def parse_records(records: DataFrame, mode: VolumeMode = VolumeMode.EXACT) -> DataFrame:
    """Parse `ts` and `volume`. Invalid values become null and no rows are dropped."""
    return cast_volumes(records, mode).withColumn("ts", parse_time(F.col("ts")))


def prepare_for_landing(
    records: DataFrame, mode: VolumeMode = VolumeMode.EXACT
) -> DataFrame:
    """Parse records and select `LANDED_COLUMNS`, which excludes `city`."""
    return parse_records(records, mode).select(*LANDED_COLUMNS)


def landed_schema(mode: VolumeMode = VolumeMode.EXACT) -> str:
    return f"ts timestamp, volume {mode.data_type}, province string"


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Parse records and keep those with both a valid timestamp and a valid exact volume."""
    parsed = compute_once(
        records, ts=parse_time(F.col("ts")), volume=numbers.to_exact(F.col("volume"))
    )
    return parsed.where("ts IS NOT NULL AND volume IS NOT NULL")


def filter_known_places(records: DataFrame) -> DataFrame:
    return records.where("province IS NOT NULL AND city IS NOT NULL")


def filter_liftings(records: DataFrame) -> DataFrame:
    """Return valid records with a known place and a positive volume, which excludes reversals."""
    return parse_valid_records(filter_known_places(records)).where("volume > 0")


def daily_totals(volumes: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate parsed records into `reports` and `total_volume` per `day` and province."""
    return volumes.groupBy(F.to_date("ts").alias("day"), "province", *extra_keys).agg(
        F.count("*").alias("reports"), F.sum("volume").alias("total_volume")
    )
