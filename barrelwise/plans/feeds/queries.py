"""Audit queries for the shared topic, run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.plans.feeds import audits
from barrelwise.sources.tables import read_table, read_tables


def tick_split_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and price that splitting each payload on delimiters would produce."""
    return audits.split_tokens(read_table(spark, data_dir, "feed_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the topic, which consumers skip silently."""
    return audits.find_offset_gaps(read_table(spark, data_dir, "feed_messages"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how late volumes and ticks arrive and how many past dates they affect."""
    return audits.summarize_late_arrivals(
        *read_tables(spark, data_dir, "volume_rows", "feed_messages")
    )


def feed_distinct_payloads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct messages to measure the overhead of duplicates."""
    return audits.distinct_payloads(read_table(spark, data_dir, "feed_messages"))


def split_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tick times and prices lost per date by splitting payloads instead of parsing them."""
    return audits.count_split_errors(read_table(spark, data_dir, "feed_messages"))


def feed_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by day and reason to detect a producer that has started sending bad data."""
    return audits.count_rejects_by_reason(read_table(spark, data_dir, "feed_messages"))
