"""Render HTML indicator digests to an outbox. A separate mail system handles delivery."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.functions.markup import escape_html
from barrelwise.functions.numbers import is_finite, format_two_decimals
from barrelwise.functions.times import format_report_date, format_wire_time
from barrelwise.operators.ranking import latest_first_order, top_n_per_key
from barrelwise.plans.indicators.latest import (
    HISTORY_LENGTH,
    latest_readings,
    get_latest_reading_per_indicator,
)
from barrelwise.plans.indicators.rules import is_breach
from barrelwise.sources.outbox import Outbox
from barrelwise.sources.sql import SqlTable
from barrelwise.workspace import materialize

log = logging.getLogger(__name__)

MAX_DIGEST_LINES = 10

_SUBJECT_TEMPLATE = "Risk indicators, %s"
_ROW_TEMPLATE = "<tr><td>%d</td><td>%s</td><td>%s</td><td>%s</td></tr>"
_PAGE_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"></head><body><h1>%s</h1><table>'
    "<thead><tr><th>No</th><th>Value</th><th>City</th><th>Date</th></tr></thead>"
    "<tbody>%s</tbody></table></body></html>"
)


def format_html_rows(lines: Column) -> Column:
    """Format an array of structs with `value`, `city` and `ts` as numbered HTML table rows."""

    def format_row(line: Column, index: Column) -> Column:
        cells = (
            format_two_decimals(line.value),
            escape_html(line.city),
            format_wire_time(line.ts),
        )
        return F.format_string(
            _ROW_TEMPLATE, index + 1, *(F.coalesce(cell, F.lit("")) for cell in cells)
        )

    return F.array_join(F.transform(lines, format_row), "")


def format_subject(report_date: Column) -> Column:
    return F.format_string(_SUBJECT_TEMPLATE, format_report_date(report_date))


def render_rows(lines: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Aggregate `lines` per key, oldest first, into `kri_ids` and numbered rows in `rows_html`.

    All lines for a key are collected into a single array, so limit them first.
    """
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("ts", id_column, "kri_id", "value", "city"))
    )
    return lines.groupBy(*keys).agg(
        sorted_lines["kri_id"].alias("kri_ids"),
        format_html_rows(sorted_lines).alias("rows_html"),
    )


def render_email(rendered: DataFrame, report_date: date) -> DataFrame:
    """Add the `subject` and the full `html` page that wraps `rows_html`."""
    subject = format_subject(F.lit(report_date))
    return rendered.withColumns(
        {
            "subject": subject,
            "html": F.format_string(_PAGE_TEMPLATE, subject, "rows_html"),
        }
    )


def get_latest_entries(watchlist: DataFrame, n: int = MAX_DIGEST_LINES) -> DataFrame:
    return watchlist.orderBy(*latest_first_order("entry_id")).limit(n)


def build_digest_lines(
    entries: DataFrame, history: DataFrame, rules: DataFrame
) -> DataFrame:
    """Enrich entries with their indicator's `history` row count and latest breach status."""
    summary = history.groupBy("kri_id").agg(
        F.max("recency").alias("history_rows"),
        F.min_by("value", "recency").alias("newest"),
    )
    status = summary.join(rules, "kri_id", "left").select(
        "kri_id",
        "history_rows",
        is_breach(F.col("newest"), F.col("threshold")).alias("breach"),
    )
    lines = entries.join(status, "kri_id", "left").fillna(
        {"history_rows": 0, "breach": False}
    )
    return lines.select(
        "entry_id", "kri_id", "value", "city", "ts", "history_rows", "breach"
    )


def run_watchlist_digest(
    spark: SparkSession,
    watchlist: SqlTable,
    readings: SqlTable,
    rules: SqlTable,
    report_date: date,
    recipient: str,
    outbox: Outbox,
    breaches_only: bool = False,
) -> DataFrame:
    """Write a digest of the latest watchlist entries to the outbox and return its lines.

    Incomplete entries are dropped after the limit is applied, so older entries never replace
    them. The latest readings for each entry's indicator are logged. Both limits are pushed down
    to the database.
    """
    entries = materialize(
        watchlist.newest(spark, MAX_DIGEST_LINES, "entry_id").dropna()
    )
    # Collects at most one ID per line. Unlike a join, literals are pushed down to the database.
    kri_ids = [entry.kri_id for entry in entries.collect()]
    recent_readings = readings.newest_of_each(
        spark, HISTORY_LENGTH, "reading_id", "kri_id", kri_ids
    )
    history = materialize(latest_readings(recent_readings))
    for reading in sorted(history.collect()):
        log.info("%s #%d: reading %s at %s is %s in %s", *reading)

    lines = build_digest_lines(
        entries, history, rules.read(spark).where(F.col("kri_id").isin(kri_ids))
    )
    if breaches_only:
        lines = lines.where("breach")
    rendered = render_rows(lines, [], "entry_id").withColumn(
        "recipient", F.lit(recipient)
    )
    outbox.replace(report_date, render_email(rendered, report_date))
    return lines.select(
        F.row_number().over(Window.orderBy("ts", "entry_id")).alias("line_no"),
        "*",
        format_report_date(F.lit(report_date)).alias("report_date"),
    )


def breach_digests(
    readings: DataFrame, rules: DataFrame, n: int = MAX_DIGEST_LINES
) -> DataFrame:
    """Count the indicators currently in breach per recipient and render the latest `n`."""
    latest = get_latest_reading_per_indicator(readings.where("ts IS NOT NULL"))
    value = F.col("value")
    threshold = F.col("threshold")
    breaches = latest.join(rules.where("recipient IS NOT NULL"), "kri_id").where(
        is_finite(value) & is_finite(threshold) & is_breach(value, threshold)
    )
    latest_breaches = top_n_per_key(
        breaches, ["recipient"], latest_first_order("reading_id"), n, "recency"
    )
    counts = breaches.groupBy("recipient").agg(F.count("*").alias("breaches"))
    return counts.join(
        render_rows(latest_breaches, ["recipient"], "reading_id"), "recipient"
    )


def run_breach_digests(
    readings: DataFrame, rules: DataFrame, report_date: date, outbox: Outbox
) -> DataFrame:
    """Write the `breach_digests` to the outbox under `report_date` and return them."""
    digests = materialize(breach_digests(readings, rules))
    outbox.replace(report_date, render_email(digests, report_date))
    report_date_column = F.lit(report_date).alias("report_date")
    return digests.select(
        "recipient", report_date_column, "breaches", "kri_ids", "rows_html"
    )
