"""Price reports and jobs over the tables in a data directory."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barrelwise.operators.grids import TimeGrid
from barrelwise.plans.prices import archive, bars, risk, series
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.sources.topics import FolderTopic
from barrelwise.workspace import new_scratch_path

HOURS_OF_2023 = TimeGrid(
    datetime(2023, 1, 1, tzinfo=timezone.utc), datetime(2024, 1, 1, tzinfo=timezone.utc)
)
FORECAST_FROM = date(2023, 10, 1)


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC bars per grade, with the return since the previous close."""
    return bars.build_daily_bars(read_table(spark, data_dir, "price_ticks"))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's forward-filled price for every hour of 2023."""
    return bars.build_price_grid(
        read_table(spark, data_dir, "price_ticks"), HOURS_OF_2023
    )


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tick-to-tick moves of 5% or more, which indicate price shocks or bad data."""
    return series.detect_price_jumps(read_table(spark, data_dir, "price_ticks"))


def price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and range at every tick timestamp."""
    return series.compute_moving_average(read_table(spark, data_dir, "price_ticks"))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean price per grade, time-weighted so bursts of ticks don't bias it."""
    return series.compute_monthly_twap(read_table(spark, data_dir, "price_ticks"))


def ticks_in_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick to local currency using the latest mid-rate as of its timestamp."""
    return series.convert_to_local_currency(
        *read_tables(spark, data_dir, "price_ticks", "midrates")
    )


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's maximum drawdown and its recovery timestamp."""
    return series.compute_max_drawdowns(read_table(spark, data_dir, "price_ticks"))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's rolling volatility over its last 20 daily returns."""
    return risk.compute_rolling_volatility(read_table(spark, data_dir, "price_ticks"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's exponentially weighted tick-to-tick volatility, reported daily."""
    return risk.compute_ewma_volatility(read_table(spark, data_dir, "price_ticks"))


def price_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical 95% value at risk and expected shortfall of local-currency barrel prices."""
    return risk.value_at_risk(*read_tables(spark, data_dir, "price_ticks", "midrates"))


def benchmark_hedge_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grade's hedge ratio by regressing its daily returns on the benchmark's."""
    return risk.compute_hedge_ratios(read_table(spark, data_dir, "price_ticks"))


def price_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close from October 2023 on, with a forecast and 90% prediction interval."""
    return risk.forecast_closes(
        read_table(spark, data_dir, "price_ticks"), FORECAST_FROM
    )


def quote_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing hours in a copy of the archive from quote pages and return the new ticks."""
    archive_copy_dir = new_scratch_path(spark, "tick_archive")
    read_table(spark, data_dir, "price_ticks").write.parquet(archive_copy_dir)
    return archive.backfill(
        archive_copy_dir, read_table(spark, data_dir, "quote_pages")
    )


def tick_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick archive to a topic in the live feed format."""
    topic = FolderTopic(new_scratch_path(spark, "replayed_ticks"))
    return archive.republish(
        read_table(spark, data_dir, "price_ticks"), topic, load="all"
    )
