"""Intermediate steps of the watchlist digest, for debugging why a row is included or excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.operators.joins import lookup_join
from barrelwise.operators.ranking import latest_first_order, top_n_per_key
from barrelwise.plans.indicators import digests, latest
from barrelwise.plans.indicators.queries import DIGEST_RECIPIENT, REPORT_DATE
from barrelwise.plans.indicators.rules import is_breach
from barrelwise.sources.outbox import Outbox
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.workspace import new_scratch_path


def newest_watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest watchlist entries."""
    return digests.get_latest_entries(read_table(spark, data_dir, "kri_watchlist"))


def complete_watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ten latest entries and drop any that contain a null or NaN."""
    return newest_watchlist_entries(spark, data_dir).dropna()


def newest_entries_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest watchlist entries for each indicator."""
    entries = read_table(spark, data_dir, "kri_watchlist").where("kri_id IS NOT NULL")
    order = latest_first_order("entry_id")
    return top_n_per_key(
        entries, ["kri_id"], order, digests.MAX_DIGEST_LINES, "recency"
    )


def digest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each digest entry to its indicator's latest readings."""
    entries = complete_watchlist_entries(spark, data_dir)
    in_digest = F.col("kri_id").isin([entry.kri_id for entry in entries.collect()])
    return latest.with_history(
        entries, read_table(spark, data_dir, "kri_readings").where(in_digest)
    )


def newest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's latest value, which is the one checked against its rule."""
    latest_readings = latest.get_latest_reading_per_indicator(
        read_table(spark, data_dir, "kri_readings").drop("city")
    )
    return latest_readings.select("kri_id", "ts", "value")


def reading_breach_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every reading against its threshold. `breach` is false for readings without a rule."""
    readings, rules = read_tables(spark, data_dir, "kri_readings", "kri_rules")
    breach = is_breach(F.col("value"), F.col("threshold")).alias("breach")
    with_rule = lookup_join(readings, rules.drop("recipient"), ["kri_id"], "left")
    return with_rule.select(
        "reading_id", "kri_id", "value", "threshold", "kri_type", breach
    )


def rendered_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the digest's table rows as HTML, oldest first."""
    return digests.render_rows(
        complete_watchlist_entries(spark, data_dir), [], "entry_id"
    )


def outbox_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the digest email to an outbox and return the outbox contents."""
    with_recipient = rendered_digest(spark, data_dir).withColumn(
        "recipient", F.lit(DIGEST_RECIPIENT)
    )
    outbox = Outbox(new_scratch_path(spark, "outbox"))
    outbox.replace(REPORT_DATE, digests.render_email(with_recipient, REPORT_DATE))
    return outbox.read(spark)
