"""Currency reports and jobs over the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelwise.plans.currencies import comovement, quotes, rates
from barrelwise.plans.currencies.upsert import KeyedMidrates
from barrelwise.sources.tables import read_table
from barrelwise.workspace import new_scratch_path

DAYS_OF_2023 = (date(2023, 1, 1), date(2023, 12, 31))


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's closing mid-rate for every day of 2023, forward-filling gaps."""
    return rates.forward_fill_daily_rates(
        read_table(spark, data_dir, "midrates"), *DAYS_OF_2023
    )


def fx_snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing currencies, duplicate rows and conflicting rates in each stored snapshot."""
    return rates.snapshot_completeness(read_table(spark, data_dir, "midrates"))


def fx_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bid-ask spreads and crossed-quote counts per currency."""
    return quotes.spreads(read_table(spark, data_dir, "fx_pages"))


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cross rates for all quoted currencies, normalizing quotes per 100 units."""
    return quotes.cross_rates(read_table(spark, data_dir, "fx_pages"))


def fx_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each currency pair."""
    return comovement.return_correlations(read_table(spark, data_dir, "midrates"))


def fx_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's loadings on the top three principal components of daily returns."""
    return comovement.risk_factors(read_table(spark, data_dir, "midrates"))


def midrate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored mid-rates by currency and timestamp, then upsert the topic's quotes."""
    target = KeyedMidrates(new_scratch_path(spark, "keyed_midrates"))
    target.initialize(read_table(spark, data_dir, "midrates"))
    target.upsert(read_table(spark, data_dir, "feed_messages"))
    return target.read(spark)
