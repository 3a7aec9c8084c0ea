"""Scheduled job that aggregates data from the rates and risk databases into one report table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.operators.ranking import last_per_key
from barrelwise.plans.indicators.rules import filter_timestamped_readings
from barrelwise.plans.market import filter_valid_rates
from barrelwise.sources.sql import SqlTable, InRanges
from barrelwise.workspace import materialize

SUMMARY_SCHEMA = (
    "summary_date date, kind string, series string, observations bigint, low_value double,"
    " mean_value double, high_value double, close_value double, run_date date, source_mark bigint"
)
_SUMMARY_KEY = ("summary_date", "kind", "series")


def summarize_days(midrates: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute daily count, range, mean and close per currency and indicator, deduplicating rates."""
    rates = filter_valid_rates(midrates).selectExpr(
        "'midrate' AS kind",
        "curr AS series",
        "ts",
        "0L AS reading_id",
        "midrate AS value",
    )
    indicators = filter_timestamped_readings(readings).selectExpr(
        "'indicator'", "kri_id", "ts", "reading_id", "value"
    )
    observations = (
        rates.distinct().union(indicators).withColumn("summary_date", F.to_date("ts"))
    )
    return observations.groupBy(*_SUMMARY_KEY).agg(
        F.count("*").alias("observations"),
        F.min("value").alias("low_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("high_value"),
        F.max(F.struct("ts", "reading_id", "value"))["value"].alias("close_value"),
    )


def run_daily_summary(
    spark: SparkSession,
    midrates: SqlTable,
    readings: SqlTable,
    target: SqlTable,
    run_date: date,
) -> None:
    """Summarize dates before `run_date` that are new or have received rows, however late.

    The three tables may be in different databases, and both sources must be append-only. Each
    summary stores a high-water mark in `source_mark`, which the next run uses to detect new data:
    the date's mid-rate row count, or the highest reading ID. A run is safe to retry at any point,
    because its rows and watermarks are committed atomically and exactly once.
    """
    target.create(spark, SUMMARY_SCHEMA)
    prior_summaries = target.read(spark).where(F.col("run_date") < run_date)
    changed_rates, rate_counts = _find_changed_rates(
        midrates, prior_summaries.where("kind = 'midrate'"), run_date
    )
    changed_readings, highest_id = _find_changed_readings(
        readings, prior_summaries.where("kind = 'indicator'"), run_date
    )
    watermark = F.when(F.col("kind") == "midrate", F.col("n_rows")).otherwise(
        highest_id
    )
    summaries = (
        summarize_days(changed_rates, changed_readings)
        .join(F.broadcast(rate_counts), "summary_date", "left")
        .withColumns({"run_date": F.lit(run_date), "source_mark": watermark})
    )
    target.append_once(summaries.drop("n_rows"), run_date.isoformat())


def read_latest_summaries(spark: SparkSession, target: SqlTable) -> DataFrame:
    """Return the most recent summary for each date and series."""
    return last_per_key(
        target.read(spark).drop("source_mark"), _SUMMARY_KEY, ["run_date"]
    )


def _find_changed_rates(
    midrates: SqlTable, prior_summaries: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and daily counts for dates whose row count differs from their watermark."""
    spark = prior_summaries.sparkSession
    time_column = "timestamp" if "timestamp" in midrates.columns(spark) else "ts"
    counts = midrates.daily_counts(spark, time_column).toDF("summary_date", "n_rows")
    past_counts = counts.where(F.col("summary_date") < run_date)
    changed_counts = materialize(
        past_counts.subtract(
            prior_summaries.select("summary_date", "source_mark").distinct()
        )
    )
    date_ranges = _to_date_ranges(row.summary_date for row in changed_counts.collect())
    changed_rates = midrates.read(spark, InRanges(time_column, date_ranges))
    return changed_rates.withColumnRenamed(time_column, "ts"), changed_counts


def _find_changed_readings(
    readings: SqlTable, prior_summaries: DataFrame, run_date: date
) -> tuple[DataFrame, int | None]:
    """Return the rows for dates that are newly due or have new reading IDs, and the highest ID."""
    spark = prior_summaries.sparkSession
    last_run_date, watermark = prior_summaries.agg(
        F.max("run_date"), F.max("source_mark")
    ).first()
    increment = readings.read_after(spark, "reading_id", watermark)
    late_dates = (
        increment.rows.where(F.col("ts") < last_run_date)
        .selectExpr("to_date(ts) AS day")
        .distinct()
    )
    date_ranges = [
        *_to_date_ranges(row.day for row in late_dates.collect()),
        (last_run_date or date.min, run_date),
    ]
    return readings.read(spark, InRanges("ts", date_ranges)), (
        watermark if increment.highest is None else increment.highest
    )


def _to_date_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Merge consecutive dates into half-open [start, end) ranges."""
    days = set(days)
    next_days = {day + timedelta(days=1) for day in days}
    return list(zip(sorted(days - next_days), sorted(next_days - days)))
