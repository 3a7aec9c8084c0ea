"""Jobs that convert fetched pages to messages and records, and quarantine rejected input."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions import payloads
from barrelwise.functions.times import format_wire_time
from barrelwise.plans.pages import extract
from barrelwise.plans.pages.extract import filter_accepted, filter_rejected
from barrelwise.sources.stored import AppendTable
from barrelwise.sources.topics import Topic, to_envelopes
from barrelwise.workspace import materialize

log = logging.getLogger(__name__)

_QUOTE_COLUMNS = (
    "page_id",
    "row_no",
    "currency",
    "unit",
    "sell",
    "buy",
    "mid_rate",
    "captured_at",
)


def rejected_rows(folder: str) -> AppendTable:
    """Return the table of rejected rows. `row_no` is null when an entire page was rejected."""
    return AppendTable(
        folder, "page_id bigint, row_no int, reason string, cells array<string>"
    )


def rejected_quote_pages(folder: str) -> AppendTable:
    return AppendTable(
        folder, "page_id bigint, symbol string, reason string, price_text string"
    )


def publish_fx_quotes(
    pages: DataFrame,
    destination: Topic,
    rejects_folder: str,
    load: str,
    container_id: str = extract.FX_CONTAINER,
) -> DataFrame:
    """Publish one unkeyed message per valid exchange-rate quote and return the quotes."""
    extracted = materialize(extract.fx_quotes(pages, container_id))
    route_fx_quotes(extracted, destination, rejects_folder, load)
    return filter_accepted(extracted).select(*_QUOTE_COLUMNS, "message")


def route_fx_quotes(
    extracted: DataFrame, destination: Topic, rejects_folder: str, load: str
) -> None:
    """Route `fx_quotes` rows to the topic or rejects table. The input is scanned once per sink."""
    rejected_rows(rejects_folder).write(filter_rejected(extracted), load)
    destination.publish(to_envelopes(filter_accepted(extracted), "message"), load)


def publish_page_ticks(
    pages: DataFrame,
    destination: Topic,
    rejects_folder: str,
    load: str,
    price_class: str = extract.PRICE_CLASS,
) -> DataFrame:
    """Publish one message per page with a valid price, keyed by symbol, and return the ticks."""
    extracted = materialize(extract.page_ticks(pages, price_class))
    rejected_quote_pages(rejects_folder).write(filter_rejected(extracted), load)
    ticks = filter_accepted(extracted).drop("fetched_at", "price_text")
    destination.publish(to_envelopes(ticks, "message", key="symbol"), load)
    return ticks


def export_policy_history(
    pages: DataFrame,
    output_folder: str,
    load: str,
    container_id: str = extract.POLICY_CONTAINER,
) -> DataFrame:
    """Write the rows of all policy-rate pages as JSON Lines, and return them.

    Records are written under `records` with their page ID and row number. Pages without history
    rows are written under `rejects`, and their count is logged.
    """
    extracted = materialize(extract.extract_policy_records(pages, container_id))
    rejected_rows(f"{output_folder}/rejects").write(filter_rejected(extracted), load)
    log.info("%d pages have no history rows", extracted.where("row_no IS NULL").count())
    records = filter_accepted(extracted).select(
        "page_id", "row_no", "date_text", "rate_text", "message"
    )
    column_mapping = {"date_text": payloads.DATE, "rate_text": payloads.RATE}
    records.drop("message").withColumnsRenamed(column_mapping).write.json(
        f"{output_folder}/records/load={load}", mode="overwrite", ignoreNullFields=False
    )
    return records.withColumnRenamed("message", "record")


def build_all_feed_messages(
    fx_pages: DataFrame, policy_pages: DataFrame, quote_pages: DataFrame
) -> DataFrame:
    """Union the messages from all three feeds, with their type (`shape`), lineage and key."""

    def to_messages(
        message_type: str,
        rows: DataFrame,
        row_no: Column,
        key: Column,
        time_text: Column,
    ) -> DataFrame:
        return (
            filter_accepted(rows)
            .select(F.lit(message_type), "page_id", row_no, key, time_text, "message")
            .toDF("shape", "page_id", "row_no", "key_text", "time_text", "message")
        )

    row_number = F.col("row_no")
    null_key = F.lit(None).cast("string")
    fetch_time = format_wire_time(F.col("fetched_at"))
    fx = to_messages(
        "fx", extract.fx_quotes(fx_pages), row_number, null_key, fetch_time
    )
    policy = to_messages(
        "policy",
        extract.extract_policy_records(policy_pages),
        row_number,
        null_key,
        F.col("date_text"),
    )
    ticks = to_messages(
        "tick", extract.page_ticks(quote_pages), F.lit(1), F.col("symbol"), fetch_time
    )
    return fx.union(policy).union(ticks)


def publish_all_feeds(
    fx_pages: DataFrame,
    policy_pages: DataFrame,
    quote_pages: DataFrame,
    destination: Topic,
    load: str,
) -> DataFrame:
    """Publish the messages from `build_all_feed_messages` to one shared topic and return them."""
    messages = materialize(build_all_feed_messages(fx_pages, policy_pages, quote_pages))
    destination.publish(to_envelopes(messages, "message", key="key_text"), load)
    return messages
