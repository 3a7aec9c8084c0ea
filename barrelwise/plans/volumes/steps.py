"""Intermediate steps of the volume jobs, exposed for tracing how a result is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.times import date_partition_columns, parse_time
from barrelwise.operators.layout import sort_balanced
from barrelwise.operators.profiling import summarize, profile_table
from barrelwise.plans.volumes import report
from barrelwise.plans.volumes.ordering import ORDER, smallest, truncate_to_whole_barrels
from barrelwise.plans.volumes.records import LANDED_COLUMNS, VolumeMode, cast_volumes
from barrelwise.sources.tables import read_table
from barrelwise.sources.volume_csv import FIELDS, parse_deliveries
from barrelwise.workspace import new_scratch_path


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_deliveries(read_table(spark, data_dir, "volume_files")).select(*FIELDS)


def delivered_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and schema of the delivered records."""
    return profile_table(_read_records(spark, data_dir))


def truncated_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered records with volumes truncated to integers, as in the batch report."""
    return cast_volumes(_read_records(spark, data_dir), VolumeMode.TRUNCATED)


def strict_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered records with fractional volumes set to null, as with an integer schema."""
    return cast_volumes(_read_records(spark, data_dir), VolumeMode.STRICT)


def ascending_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all delivered records by ascending volume, nulls first."""
    return sort_balanced(
        truncate_to_whole_barrels(_read_records(spark, data_dir)), *ORDER
    )


def first_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 delivered records by ascending volume, as logged by the report."""
    return smallest(truncate_to_whole_barrels(_read_records(spark, data_dir)))


def city_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum delivered volume per city."""
    return summarize(truncated_volumes(spark, data_dir), ["city"], "max")


def province_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total delivered volume per province."""
    return summarize(truncated_volumes(spark, data_dir), ["province"], "sum")


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all delivered volumes."""
    return summarize(truncated_volumes(spark, data_dir), [], "sum")


def city_maxima_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's city maxima CSV file and read it back."""
    folder = new_scratch_path(spark, "volume_report")
    place_stats = report.aggregate_by_place(truncated_volumes(spark, data_dir))
    report.write_city_maxima(place_stats, folder)
    return report.read_city_maxima(spark, folder)


def landed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the landing columns from the delivered records as unparsed strings."""
    return _read_records(spark, data_dir).select(*LANDED_COLUMNS)


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each delivered record."""
    raw_ts = F.col("ts")
    return _read_records(spark, data_dir).select(
        raw_ts.alias("ts_text"), parse_time(raw_ts).alias("ts")
    )


def landing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing partition (year, month, day) of each delivered record."""
    return parsed_times(spark, data_dir).withColumns(
        date_partition_columns(F.col("ts"))
    )
