"""Page extraction jobs and audits over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.plans.pages import audits, publish
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.sources.topics import FolderTopic
from barrelwise.workspace import new_scratch_path

_PAGE_TABLES = ("fx_pages", "policy_pages", "quote_pages")


def fx_midrates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mid-rate quotes from exchange-rate pages and publish one message per quote."""
    pages = read_table(spark, data_dir, "fx_pages")
    output_dir = new_scratch_path(spark, "fx_quotes")
    topic = FolderTopic(f"{output_dir}/topic")
    return publish.publish_fx_quotes(pages, topic, f"{output_dir}/rejects", load="all")


def policy_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the date and rate records of all policy-rate pages as JSON."""
    pages = read_table(spark, data_dir, "policy_pages")
    return publish.export_policy_history(
        pages, new_scratch_path(spark, "policy_history"), load="all"
    )


def quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price ticks from quote pages and publish one message per tick."""
    pages = read_table(spark, data_dir, "quote_pages")
    output_dir = new_scratch_path(spark, "page_ticks")
    topic = FolderTopic(f"{output_dir}/topic")
    return publish.publish_page_ticks(pages, topic, f"{output_dir}/rejects", load="all")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records from all three page types to one shared topic."""
    topic = FolderTopic(new_scratch_path(spark, "shared_topic"))
    return publish.publish_all_feeds(
        *read_tables(spark, data_dir, *_PAGE_TABLES), topic, load="all"
    )


def page_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages per day that failed or lack the element required for extraction."""
    return audits.audit_page_layouts(*read_tables(spark, data_dir, *_PAGE_TABLES))


def fx_caption_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each rate page's caption date at capture time, to detect stale rates."""
    return audits.audit_caption_staleness(read_table(spark, data_dir, "fx_pages"))


def quote_feed_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quote page prices with the live feed's prices as of the same time."""
    return audits.compare_quotes_to_feed(
        *read_tables(spark, data_dir, "quote_pages", "feed_messages")
    )
