"""Entry points for volume reports and jobs that read tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelwise.operators.profiling import profile_columns
from barrelwise.plans.volumes import (
    index,
    models,
    ordering,
    quality,
    rollups,
    valuation,
)
from barrelwise.plans.volumes.history import VersionedTotals
from barrelwise.plans.volumes.maintenance import CurrentVolumes, DailyTotals
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.workspace import new_scratch_path

FORECAST_FROM = date(2023, 12, 1)


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw volume table: size, schema, and column completeness and cardinality."""
    return profile_columns(read_table(spark, data_dir, "volume_rows"))


def volume_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all volume rows by ascending volume, each with its sort position."""
    records = read_table(spark, data_dir, "volume_rows")
    return ordering.export_sorted(records, new_scratch_path(spark, "sorted_volumes"))


def smallest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 smallest volumes, with and without unparseable values."""
    return ordering.list_smallest_volumes(read_table(spark, data_dir, "volume_rows"))


def volume_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered files and return the quarantined lines with their rejection reasons."""
    folder = new_scratch_path(spark, "validated_volumes")
    quality.run_quarantine(
        read_table(spark, data_dir, "volume_files"), folder, load="all"
    )
    return quality.quarantine_table(folder).read(spark)


def volume_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's volume totals under exact, truncated and strict casting."""
    return quality.audit_volume_casts(read_table(spark, data_dir, "volume_files"))


def volume_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which redelivered files are duplicates and what changed in the others."""
    return quality.find_restatements(read_table(spark, data_dir, "volume_files"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants that would aggregate separately to their most frequent spelling."""
    return quality.find_city_name_variants(read_table(spark, data_dir, "volume_rows"))


def volume_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's reporting gaps of a week or more."""
    return quality.find_reporting_gaps(read_table(spark, data_dir, "volume_rows"))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume outliers per place, such as values reported in the wrong unit."""
    return quality.detect_outliers(read_table(spark, data_dir, "volume_rows"))


def volume_redelivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into a table that keeps only the latest version of each file."""
    current = CurrentVolumes(new_scratch_path(spark, "current_volumes"))
    current.merge(read_table(spark, data_dir, "volume_files"))
    return current.read(spark)


def volume_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize daily province totals from historical rows, then refresh them with new files."""
    totals = DailyTotals(new_scratch_path(spark, "daily_totals"))
    totals.initialize(read_table(spark, data_dir, "volume_rows"))
    totals.refresh(read_table(spark, data_dir, "volume_files"))
    return totals.read(spark)


def volume_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly volumes by place, by province and overall, with month-over-month change."""
    return rollups.compute_monthly_rollup(read_table(spark, data_dir, "volume_rows"))


def top_cities_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's top three cities by monthly volume to show supply concentration."""
    return rollups.get_top_cities(read_table(spark, data_dir, "volume_rows"))


def volume_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of volume per province, by month and overall."""
    return rollups.estimate_quantiles(read_table(spark, data_dir, "volume_rows"))


def volume_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each province's daily volume at the benchmark price and exchange rate."""
    tables = read_tables(spark, data_dir, "volume_rows", "price_ticks", "midrates")
    return valuation.compute_daily_valuation(*tables)


def valuation_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each province's monthly value change into volume, price and currency effects."""
    tables = read_tables(spark, data_dir, "volume_rows", "price_ticks", "midrates")
    return valuation.decompose_value_change(*tables)


def like_for_like_volume_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly volume index unaffected by places that start or stop reporting."""
    return index.compute_like_for_like_index(read_table(spark, data_dir, "volume_rows"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each place's daily mean volume from December 2023 onward using earlier data."""
    return models.forecast(read_table(spark, data_dir, "volume_rows"), FORECAST_FROM)


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into four clusters by their weekday volume distribution."""
    return models.cluster_weekday_profiles(read_table(spark, data_dir, "volume_rows"))


def volume_as_reported_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full version history of daily province totals in two incremental runs."""
    records = read_table(spark, data_dir, "volume_rows")
    history = VersionedTotals(new_scratch_path(spark, "reported_totals"))
    history.apply(records.where("loaded_at < '2023-12-01'"), "until-november")
    history.apply(records.where("loaded_at >= '2023-12-01'"), "since-december")
    return history.read(spark)
