"""Extract rows from exchange-rate, policy-rate and quote pages, in batch or streaming mode.

Extractors keep invalid pages and rows in their output and tag them with a rejection `reason`,
which is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions import markup, payloads
from barrelwise.functions.expressions import compute_once
from barrelwise.functions.numbers import local_amount, mid_rate, percentage, to_double
from barrelwise.functions.text import trim_white_space
from barrelwise.functions.times import (
    parse_long_date,
    truncate_to_seconds,
    format_wire_time,
)

# Default HTML container IDs and CSS class that locate the data. Jobs can override them.
FX_CONTAINER = "fx"
POLICY_CONTAINER = "history"
PRICE_CLASS = "px(a) big"

# Heading of the sell column, used to detect header rows.
_SELL_HEADING = "Kurs Jual"


def filter_accepted(extracted: DataFrame) -> DataFrame:
    return extracted.where("reason IS NULL").drop("reason")


def filter_rejected(extracted: DataFrame) -> DataFrame:
    return extracted.where("reason IS NOT NULL")


def is_blank(html: Column) -> Column:
    return html.isNull() | (html == "")


def fill_missing_fetch_time(pages: DataFrame) -> DataFrame:
    """Default a missing `fetched_at` to the current timestamp, which is constant within a batch."""
    existing_cols = [F.col("fetched_at")] if "fetched_at" in pages.columns else []
    return pages.withColumn(
        "fetched_at", F.coalesce(*existing_cols, F.current_timestamp())
    )


def extract_table_cells(
    pages: DataFrame, container_id: str, body_only: bool = False
) -> DataFrame:
    """Extract (page_id, fetched_at, row_no, cells, reason) from the container's first table.

    `row_no` is 1-based. A page with no table rows yields one placeholder row with a `reason`.
    """
    html = F.col("html")
    table = markup.extract_first_table(F.col("html"), container_id)
    table_rows = markup.extract_table_rows(table, body_only)
    parsed = compute_once(
        fill_missing_fetch_time(pages), blank=is_blank(html), rows=table_rows
    )
    reason = (
        F.when(F.col("blank"), "blank_page")
        .when(F.isnull("rows"), "no_table")
        .when(F.size("rows") == 0, "no_rows")
    )
    rows = parsed.withColumn("reason", reason).select(
        "page_id", "fetched_at", "reason", F.posexplode_outer("rows")
    )
    return compute_once(rows, cells=markup.cell_texts(F.col("col"))).selectExpr(
        "page_id", "fetched_at", "pos + 1 AS row_no", "cells", "reason"
    )


def cells_to_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Unpack the leading `cells` into the named columns, using null for missing cells."""
    return rows.withColumns(
        {name: F.get("cells", index) for index, name in enumerate(names)}
    )


def drop_layout_cells(rows: DataFrame) -> DataFrame:
    """Remove `cells` that contain a newline. They hold links and counters, not data."""
    return rows.withColumn(
        "cells", F.filter("cells", lambda cell: ~cell.contains("\n"))
    )


def extract_fx_cells(pages: DataFrame, container_id: str = FX_CONTAINER) -> DataFrame:
    """Extract exchange-rate table rows, with the first four cells as raw string columns."""
    return cells_to_columns(
        extract_table_cells(pages, container_id), "currency", "unit", "sell", "buy"
    )


def drop_headers(rows: DataFrame) -> DataFrame:
    """Drop header rows from `extract_fx_cells` output. Headers can repeat anywhere in a table."""
    return rows.where(~trim_white_space(F.col("sell")).eqNullSafe(_SELL_HEADING))


def fx_quotes(pages: DataFrame, container_id: str = FX_CONTAINER) -> DataFrame:
    """Parse exchange-rate pages into typed quotes with a `mid_rate` and an encoded `message`."""
    parsed = compute_once(
        drop_headers(extract_fx_cells(pages, container_id)),
        currency=trim_white_space(F.col("currency")),
        sell=local_amount(F.col("sell")),
        buy=local_amount(F.col("buy")),
    )
    validation_error = (
        F.when(F.size("cells") < 4, "short_row")
        .when(F.col("currency") == "", "no_currency")
        .when(F.isnull("sell") | F.isnull("buy"), "bad_amount")
    )
    quotes = parsed.withColumns(
        {
            "mid_rate": mid_rate(F.col("sell"), F.col("buy")),
            "captured_at": truncate_to_seconds(F.col("fetched_at")),
            "reason": F.coalesce("reason", validation_error),
        }
    )
    fields = map(F.col, ("currency", "unit", "sell", "buy", "mid_rate", "captured_at"))
    return quotes.withColumn("message", payloads.encode_quote_payload(*fields))


def extract_fx_captions(
    pages: DataFrame, container_id: str = FX_CONTAINER
) -> DataFrame:
    """Extract the date `caption` (the container's second span) from pages with the container."""
    with_spans = compute_once(
        pages, spans=markup.extract_container_spans(F.col("html"), container_id)
    )
    caption = trim_white_space(markup.extract_nth_span_text(F.col("spans"), 2))
    captions = compute_once(with_spans.where("spans IS NOT NULL"), caption=caption)
    return captions.select("page_id", "fetched_at", "caption")


def extract_policy_records(
    pages: DataFrame, container_id: str = POLICY_CONTAINER
) -> DataFrame:
    """Extract policy-rate history rows with raw `date_text`, raw `rate_text` and a `message`."""
    rows = drop_layout_cells(extract_table_cells(pages, container_id, body_only=True))
    records = cells_to_columns(rows, "date_text", "rate_text")
    return records.withColumns(
        {
            "reason": F.coalesce("reason", F.when(F.isnull("date_text"), "empty_row")),
            "message": payloads.encode_policy_payload(
                F.col("date_text"), F.col("rate_text")
            ),
        }
    )


def extract_policy_decisions(
    pages: DataFrame, container_id: str = POLICY_CONTAINER
) -> DataFrame:
    """Return history rows with a valid `decision_date` and `rate_pct`, plus lineage columns."""
    parsed = compute_once(
        extract_policy_records(pages, container_id),
        decision_date=parse_long_date(trim_white_space(F.col("date_text"))),
        rate_pct=percentage(F.col("rate_text")),
    )
    return parsed.select(
        "decision_date", "rate_pct", "fetched_at", "page_id", "row_no"
    ).dropna()


def page_ticks(pages: DataFrame, price_class: str = PRICE_CLASS) -> DataFrame:
    """Extract one tick per quote page, with `symbol`, `ts`, `price_text`, `price` and `message`."""
    html = F.col("html")
    price_text = trim_white_space(markup.extract_span_text_by_class(html, price_class))
    parsed = compute_once(
        fill_missing_fetch_time(pages), blank=is_blank(html), price_text=price_text
    )
    price = to_double(F.col("price_text"))
    reason = (
        F.when(F.col("blank"), "blank_page")
        .when(F.isnull("price_text"), "no_price_span")
        .when(price.isNull(), "bad_price")
    )
    return parsed.select(
        "page_id",
        "symbol",
        "fetched_at",
        truncate_to_seconds(F.col("fetched_at")).alias("ts"),
        "price_text",
        price.alias("price"),
        payloads.encode_tick_payload(
            format_wire_time(F.col("fetched_at")), F.col("price_text")
        ).alias("message"),
        reason.alias("reason"),
    )
