"""Individual message processing steps, for inspecting how consumers interpret the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.plans.feeds import audits
from barrelwise.plans.feeds.decode import (
    MESSAGE_ID_COLUMNS,
    decode_utf8,
    decode,
    to_midrate_rows,
    get_valid_quotes,
)
from barrelwise.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's key and payload as text."""
    return decode_utf8(_read_messages(spark, data_dir))


def unquoted_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload with double quotes stripped, before tokenization."""
    return audits.strip_payload_quotes(_read_messages(spark, data_dir))


def payload_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and price tokens from splitting each payload on delimiters."""
    return audits.split_tokens(_read_messages(spark, data_dir)).drop("ts")


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload type and typed fields, whether single- or double-encoded."""
    fields = ("shape", "encoded_twice", "symbol", "currency", "ts", "value")
    return decode(_read_messages(spark, data_dir)).select(*MESSAGE_ID_COLUMNS, *fields)


def midrate_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL mid-rate table row for each valid quote."""
    return to_midrate_rows(decode(_read_messages(spark, data_dir)))


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quote with the number of times it was sent."""
    quotes = get_valid_quotes(_read_messages(spark, data_dir))
    return quotes.groupBy("currency", "captured_at", "mid_rate").agg(
        F.count("*").alias("sent")
    )
