"""Indicator reports and jobs that run against the tables in a data directory."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barrelwise.plans.indicators import (
    breaches,
    digests,
    drift,
    incidents,
    latest,
    limits,
    models,
)
from barrelwise.plans.indicators.daily_summary import (
    read_latest_summaries,
    run_daily_summary,
)
from barrelwise.plans.indicators.export import ReadingsExport
from barrelwise.plans.indicators.reconciliation import reconcile_breaches
from barrelwise.plans.indicators.templates import run_templated_digests
from barrelwise.sources.outbox import Outbox
from barrelwise.sources.sql import scratch_sql_table, open_table_view
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.workspace import new_scratch_path

REPORT_DATE = date(2024, 2, 1)
AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)
BASELINE_END = datetime(2023, 10, 1, tzinfo=timezone.utc)
TRAIN_UNTIL = datetime(2024, 1, 1, tzinfo=timezone.utc)
DIGEST_RECIPIENT = "risk.desk@example.org"
DIGEST_TEMPLATE = '<p>{date}</p><table><tbody class="content-row"></tbody></table>'


def _read_readings_and_rules(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "kri_readings", "kri_rules")


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings for each indicator."""
    return latest.latest_readings(read_table(spark, data_dir, "kri_readings"))


def indicator_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each indicator's latest reading against its threshold."""
    return latest.flag_current_breaches(*_read_readings_and_rules(spark, data_dir))


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complete watchlist entry to its indicator's ten latest readings."""
    watchlist, readings = read_tables(spark, data_dir, "kri_watchlist", "kri_readings")
    return latest.with_history(watchlist.dropna(), readings)


def stale_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators that cannot alert because of stale data, no readings or no valid rule."""
    return latest.find_unmonitored_indicators(
        *_read_readings_and_rules(spark, data_dir), AS_OF
    )


def indicator_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily digest of the latest watchlist entries to an outbox and return its rows."""
    table_names = ("kri_watchlist", "kri_readings", "kri_rules")
    tables = (open_table_view(spark, data_dir, name) for name in table_names)
    outbox = Outbox(new_scratch_path(spark, "outbox"))
    return digests.run_watchlist_digest(
        spark, *tables, REPORT_DATE, DIGEST_RECIPIENT, outbox
    )


def templated_digest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an outbox with a templated digest for every date in the watchlist."""
    watchlist = open_table_view(spark, data_dir, "kri_watchlist")
    outbox = Outbox(new_scratch_path(spark, "outbox"))
    return run_templated_digests(
        spark, watchlist, DIGEST_TEMPLATE, DIGEST_RECIPIENT, outbox
    )


def watchlist_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged and missed breaches, logging delays and unmatched watchlist entries."""
    return reconcile_breaches(
        *read_tables(spark, data_dir, "kri_readings", "kri_rules", "kri_watchlist")
    )


def recipient_breach_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each recipient's digest of currently breaching indicators to an outbox."""
    outbox = Outbox(new_scratch_path(spark, "outbox"))
    return digests.run_breach_digests(
        *_read_readings_and_rules(spark, data_dir), REPORT_DATE, outbox
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's breach episodes with their start, worst value and recovery."""
    return breaches.find_breach_episodes(*_read_readings_and_rules(spark, data_dir))


def city_breach_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly scorecard of breaching readings and indicators per city."""
    return breaches.build_city_scorecard(*_read_readings_and_rules(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each indicator would have raised with a higher or lower threshold."""
    return breaches.backtest_thresholds(*_read_readings_and_rules(spark, data_dir))


def threshold_calibration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a threshold for each rule that gives a historical breach rate of about 5%."""
    return breaches.calibrate_thresholds(*_read_readings_and_rules(spark, data_dir))


def co_breach_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indicators that repeatedly breach together so each incident is handled once."""
    return incidents.co_breach_groups(*_read_readings_and_rules(spark, data_dir))


def indicator_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained drift from each indicator's pre-October 2023 baseline."""
    return drift.detect_drift(read_table(spark, data_dir, "kri_readings"), BASELINE_END)


def indicator_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's control limits after iteratively removing outliers."""
    return limits.compute_control_limits(read_table(spark, data_dir, "kri_readings"))


def breach_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the one-step-ahead breach probability for each reading from 2024 onward."""
    return models.predict_breaches(
        *_read_readings_and_rules(spark, data_dir), TRAIN_UNTIL
    )


def indicator_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its indicator's baseline and its peers in the same city."""
    return models.score_anomalies(read_table(spark, data_dir, "kri_readings"))


def readings_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings table to date-partitioned files and read them back."""
    export = ReadingsExport(new_scratch_path(spark, "exported_readings"))
    export.run(spark, open_table_view(spark, data_dir, "kri_readings"))
    return export.read(spark)


def daily_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily summaries of the mid-rate and readings tables into a SQL table in two runs."""
    midrates = open_table_view(spark, data_dir, "midrates")
    readings = open_table_view(spark, data_dir, "kri_readings")
    target = scratch_sql_table(spark, "daily_summary")
    for run_date in (date(2024, 1, 1), REPORT_DATE):
        run_daily_summary(spark, midrates, readings, target, run_date)
    return read_latest_summaries(spark, target)
