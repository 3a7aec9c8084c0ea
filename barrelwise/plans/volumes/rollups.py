"""Periodic volume reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.functions.numbers import VOLUME_DECIMAL_TYPE
from barrelwise.functions.times import month_start
from barrelwise.operators.ranking import top_n_per_key
from barrelwise.plans.volumes.records import (
    PLACE_COLUMNS,
    TOTAL_VOLUME_TYPE,
    daily_totals,
    landed_schema,
    filter_liftings,
    parse_valid_records,
)
from barrelwise.sources.landed import LandedFolder

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_UNITS_PER_BARREL = 100_000
# A KLL sketch of this size has a rank error of at most 0.07% with 99% confidence.
_SKETCH_SIZE = 4096


def read_landed_totals(
    spark: SparkSession, landed: LandedFolder, start_date: date, end_date: date
) -> DataFrame:
    """Return daily province totals for a date range, reading only those dates' landed files."""
    records = landed.read_range(spark, landed_schema(), start_date, end_date)
    return daily_totals(records.select("ts", "province", "volume"))


def compute_monthly_rollup(records: DataFrame) -> DataFrame:
    """Aggregate monthly volumes at city, province and total grain, with month-over-month change."""
    monthly = parse_valid_records(records).withColumn(
        "month_start", month_start(F.col("ts"))
    )
    # Pre-aggregate by city so the grouping sets don't process every record three times.
    city_stats = monthly.groupBy("month_start", *PLACE_COLUMNS).agg(
        F.count("*").alias("reports"),
        F.sum("volume").alias("total"),
        F.max("volume").alias("peak"),
    )
    grouping_sets = [
        ["month_start", *PLACE_COLUMNS],
        ["month_start", "province"],
        ["month_start"],
    ]
    grain = F.when(F.grouping("province") == 1, "total").when(
        F.grouping("city") == 1, "province"
    )
    rollup = city_stats.groupingSets(grouping_sets, "month_start", *PLACE_COLUMNS).agg(
        grain.otherwise("city").alias("grain"),
        F.sum("reports").alias("reports"),
        F.sum("total").cast(TOTAL_VOLUME_TYPE).alias("total_volume"),
        F.max("peak").alias("max_volume"),
    )
    window = Window.partitionBy("grain", *PLACE_COLUMNS).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    change = F.when(
        is_consecutive, F.col("total_volume") - F.lag("total_volume").over(window)
    )
    return rollup.select(
        "month_start",
        "grain",
        *PLACE_COLUMNS,
        "reports",
        "total_volume",
        "max_volume",
        change.alias("total_change"),
    )


def get_top_cities(records: DataFrame, n: int = 3) -> DataFrame:
    """Return each province's top `n` cities by monthly volume, with their share of its total."""
    group_keys = ["month_start", "province"]
    city_totals = (
        filter_liftings(records)
        .groupBy(month_start(F.col("ts")).alias("month_start"), *PLACE_COLUMNS)
        .agg(F.sum("volume").alias("total_volume"))
    )
    top_cities = top_n_per_key(
        city_totals, group_keys, [F.desc("total_volume"), "city"], n, "city_rank"
    )
    province_totals = city_totals.groupBy(*group_keys).agg(
        F.sum("total_volume").alias("whole")
    )
    share = F.col("total_volume").cast("double") / F.col("whole").cast("double")
    return top_cities.join(province_totals, group_keys).select(
        *group_keys, "city_rank", "city", "total_volume", share.alias("share")
    )


def estimate_quantiles(records: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 volumes per province, by month and across all months.

    Monthly sketches are merged for the all-time rows, so the input is scanned once. Volumes are
    scaled losslessly to integers, so every quantile is a value that was actually reported.
    """
    scaled_volume = (F.col("volume") * _UNITS_PER_BARREL).cast("bigint")
    monthly_sketches = (
        parse_valid_records(records)
        .groupBy("province", month_start(F.col("ts")).alias("month_start"))
        .agg(F.kll_sketch_agg_bigint(scaled_volume, _SKETCH_SIZE).alias("sketch"))
    )
    grouping_sets = [["province", "month_start"], ["province"]]
    merged_sketches = monthly_sketches.groupingSets(
        grouping_sets, "province", "month_start"
    ).agg(F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"))
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(_QUANTILES.values()))
    )
    return merged_sketches.select(
        "province",
        "month_start",
        F.kll_sketch_get_n_bigint("sketch").alias("reports"),
        *(
            (quantiles[index].cast("decimal(19,0)") / _UNITS_PER_BARREL)
            .cast(VOLUME_DECIMAL_TYPE)
            .alias(name)
            for index, name in enumerate(_QUANTILES)
        ),
    )
