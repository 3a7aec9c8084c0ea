"""Batch volume report: maximum per city, sum per province and grand total, in whole barrels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.operators.profiling import format_schema, summarize
from barrelwise.plans.volumes.ordering import smallest, truncate_to_whole_barrels
from barrelwise.plans.volumes.records import PLACE_COLUMNS
from barrelwise.sources.volume_csv import read_drop_folder
from barrelwise.workspace import materialize

log = logging.getLogger(__name__)

_CITY_MAXIMA_FOLDER = "max_by_city"


def aggregate_by_place(volumes: DataFrame) -> DataFrame:
    """Compute the `records` count and the `peak` and `total` volume per province and city."""
    return volumes.groupBy(*PLACE_COLUMNS).agg(
        F.count("*").alias("records"),
        F.max("volume").cast("bigint").alias("peak"),
        F.sum("volume").alias("total"),
    )


def build_report_sections(place_stats: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_by_place` into (section, name, volume) rows.

    The sections are `city_max`, `province_sum` and `total`.
    """
    cities = summarize(place_stats, ["city"], "max")
    provinces = summarize(place_stats, ["province"], "sum")
    return (
        cities.selectExpr("'city_max' AS section", "city AS name", "max_peak AS volume")
        .union(provinces.selectExpr("'province_sum'", "province", "sum_total"))
        .union(
            summarize(place_stats, [], "sum").selectExpr("'total'", "NULL", "sum_total")
        )
    )


def write_city_maxima(place_stats: DataFrame, output_folder: str) -> None:
    """Write the city maxima to a single CSV file with a header under `output_folder`.

    Overwrites any previous output. A single partition is safe because there is one row per city.
    """
    maxima = place_stats.groupBy("city").agg(F.max("peak").alias("max_volume"))
    maxima.repartition(1).sortWithinPartitions("city").write.csv(
        f"{output_folder}/{_CITY_MAXIMA_FOLDER}",
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_city_maxima(spark: SparkSession, output_folder: str) -> DataFrame:
    schema = "city string, max_volume int"
    return spark.read.csv(
        f"{output_folder}/{_CITY_MAXIMA_FOLDER}", schema, header=True, escape='"'
    )


def run_volume_report(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Run the report on a folder of volume CSV files and return the report sections.

    Logs the input's size, schema and 20 smallest volumes, and writes the city maxima to a CSV
    file under `output_folder`.
    """
    records = read_drop_folder(spark, input_folder)
    volumes = truncate_to_whole_barrels(records)
    place_stats = materialize(aggregate_by_place(volumes))
    row_count = place_stats.agg(F.sum("records")).first()[0] or 0
    log.info(
        "%d rows, %d columns (%s)",
        row_count,
        len(records.columns),
        format_schema(records),
    )
    for row in smallest(volumes).collect():
        log.info("%2d. volume %s at %s in %s, %s", *row)
    write_city_maxima(place_stats, output_folder)
    return build_report_sections(place_stats)
