"""Individual page extraction steps, for debugging failures caused by layout changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.numbers import local_amount
from barrelwise.functions.text import trim_white_space
from barrelwise.functions.times import format_report_date, format_wire_time
from barrelwise.plans.feeds.decode import decode_utf8
from barrelwise.plans.pages import extract, publish
from barrelwise.plans.pages.extract import filter_accepted
from barrelwise.sources.tables import read_table
from barrelwise.sources.topics import FolderTopic
from barrelwise.workspace import new_scratch_path

_ROW_KEY = ("page_id", "row_no")


def _read_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(extract.fx_quotes(read_table(spark, data_dir, "fx_pages")))


def fx_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of every row in each exchange-rate table."""
    rows = extract.extract_table_cells(
        read_table(spark, data_dir, "fx_pages"), extract.FX_CONTAINER
    )
    return filter_accepted(rows).select(*_ROW_KEY, "cells")


def fx_table_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caption above each exchange-rate table."""
    return extract.extract_fx_captions(read_table(spark, data_dir, "fx_pages")).drop(
        "fetched_at"
    )


def fx_named_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw currency, unit, sell and buy text of each exchange-rate row."""
    rows = extract.extract_fx_cells(read_table(spark, data_dir, "fx_pages"))
    return filter_accepted(rows).drop("fetched_at", "cells")


def fx_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange-rate rows, excluding headers."""
    return extract.drop_headers(fx_named_cells(spark, data_dir))


def fx_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data row's currency code with whitespace trimmed."""
    code = trim_white_space(F.col("currency")).alias("currency")
    return fx_data_rows(spark, data_dir).select(*_ROW_KEY, code)


def fx_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data row's sell and buy amounts, returning null for malformed values."""
    amounts = (local_amount(F.col(side)).alias(side) for side in ("sell", "buy"))
    return fx_data_rows(spark, data_dir).select(*_ROW_KEY, *amounts)


def fx_mid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's sell rate, buy rate and mid-rate."""
    return _read_fx_quotes(spark, data_dir).select(*_ROW_KEY, "sell", "buy", "mid_rate")


def fx_capture_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's page-level capture timestamp and the timestamp one day earlier."""
    day_before = F.expr("captured_at - INTERVAL 1 DAY").alias("day_before")
    return _read_fx_quotes(spark, data_dir).select(*_ROW_KEY, "captured_at", day_before)


def fetch_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange-rate page's fetch time in the message and report formats."""
    fetched_at = F.col("fetched_at")
    return read_table(spark, data_dir, "fx_pages").select(
        "page_id",
        format_wire_time(fetched_at).alias("time_text"),
        format_report_date(fetched_at).alias("date_text"),
    )


def policy_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of every body row in each policy-rate table."""
    pages = read_table(spark, data_dir, "policy_pages")
    rows = extract.extract_table_cells(pages, extract.POLICY_CONTAINER, body_only=True)
    return filter_accepted(rows).select(*_ROW_KEY, "cells")


def policy_data_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy-rate rows without their layout cells."""
    return extract.drop_layout_cells(policy_table_cells(spark, data_dir))


def policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and rates from all policy-rate pages, without deduplication."""
    records = extract.extract_policy_records(
        read_table(spark, data_dir, "policy_pages")
    )
    return filter_accepted(records).select(*_ROW_KEY, "date_text", "rate_text")


def quote_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each quote page's price span, or null if the span is missing."""
    ticks = extract.page_ticks(read_table(spark, data_dir, "quote_pages"))
    return ticks.select("page_id", "price_text")


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote page's parsed price or its rejection reason."""
    ticks = extract.page_ticks(read_table(spark, data_dir, "quote_pages"))
    return ticks.select("page_id", "price", "reason")


def published_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quote page ticks to a topic and read back the message keys and payloads."""
    pages = read_table(spark, data_dir, "quote_pages")
    output_dir = new_scratch_path(spark, "page_ticks")
    topic = FolderTopic(f"{output_dir}/topic")
    publish.publish_page_ticks(pages, topic, f"{output_dir}/rejects", load="all")
    return decode_utf8(topic.read(spark)).select("key_text", "value_text")
