"""Backfill watchlist digests from a caller-supplied HTML template."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.functions.times import format_report_date
from barrelwise.operators.ranking import latest_first_order, top_n_per_key
from barrelwise.plans.indicators.digests import (
    MAX_DIGEST_LINES,
    format_subject,
    format_html_rows,
)
from barrelwise.plans.market import forward_fill_closes
from barrelwise.sources.outbox import Outbox
from barrelwise.sources.sql import SqlTable, InRanges
from barrelwise.workspace import local_table, materialize

ROWS_CLASS = "content-row"
DATE_PLACEHOLDER = "{date}"


def run_templated_digests(
    spark: SparkSession,
    watchlist: SqlTable,
    template: str,
    recipient: str,
    outbox: Outbox,
    report_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write one digest per date to the outbox and return (report_date, entry_ids, html).

    `report_dates` defaults to every date in the watchlist. Each digest takes the ten latest entries
    as of its date and drops incomplete ones. The rows are appended to the template's first element
    with class `content-row`, and `{date}` is replaced with the report date.
    """
    prefix, suffix = map(_fill_date_placeholder, split_template(template))
    daily_entries = _get_latest_entries_by_day(
        _get_candidate_entries(spark, watchlist, report_dates)
    )
    if report_dates is not None:
        days = local_table(
            spark, pd.DataFrame({"day": list(report_dates)}, dtype=object), "day date"
        )
        daily_entries = forward_fill_closes(days, daily_entries).join(
            days, "day", "semi"
        )
    complete_entries = F.filter(F.coalesce("entries", F.array()), _is_complete)
    digests = materialize(
        daily_entries.select(
            F.col("day").alias("report_date"),
            complete_entries["entry_id"].alias("entry_ids"),
            F.concat(prefix, format_html_rows(complete_entries), suffix).alias("html"),
        )
    )
    headers = {
        "recipient": F.lit(recipient),
        "subject": format_subject(F.col("report_date")),
    }
    outbox.replace_dates(digests.withColumns(headers))
    return digests


def split_template(template: str) -> tuple[str, str]:
    """Split the template at the row insertion point, raising `ValueError` if there is none."""
    parser = _InsertionPointParser()
    parser.feed(template)
    if parser.place is None:
        raise ValueError(f"the template has no element of the class {ROWS_CLASS!r}")
    line, column = parser.place
    offset = sum(len(text) + 1 for text in template.split("\n")[: line - 1]) + column
    return template[:offset], template[offset:]


class _InsertionPointParser(HTMLParser):
    """Locate the row container's closing tag, or the end of its opening tag if it is unclosed."""

    place: tuple[int, int] | None = None
    _tag, _depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self.place is None
            and ROWS_CLASS in (dict(attrs).get("class") or "").split()
        ):
            line, column = self.getpos()
            self.place = line, column + len(self.get_starttag_text())
            self._tag, self._depth = tag, 1
        elif self._depth and tag == self._tag:
            self._depth += 1

    def handle_endtag(self, tag: str) -> None:
        if self._depth and tag == self._tag:
            self._depth -= 1
            if not self._depth:
                self.place = self.getpos()


def _fill_date_placeholder(text: str) -> Column:
    return F.replace(
        F.lit(text), F.lit(DATE_PLACEHOLDER), format_report_date(F.col("day"))
    )


def _get_candidate_entries(
    spark: SparkSession, watchlist: SqlTable, days: Sequence[date] | None
) -> DataFrame:
    """Read the ten latest entries as of the first date, plus all later ones through the last."""
    if not days:
        return watchlist.read(spark).where("ts IS NOT NULL")
    start, end = (day + timedelta(days=1) for day in (min(days), max(days)))
    initial_entries = watchlist.newest(
        spark, MAX_DIGEST_LINES, "entry_id", InRanges("ts", [(date.min, start)])
    )
    if start == end:
        return initial_entries
    return initial_entries.union(watchlist.read(spark, InRanges("ts", [(start, end)])))


def _get_latest_entries_by_day(entries: DataFrame) -> DataFrame:
    """Return the latest `entries` as of each `day` in the input, sorted oldest first."""
    with_day = entries.withColumn("day", F.to_date("ts"))
    entry = F.struct("ts", "entry_id", "kri_id", "value", "city")
    daily = (
        top_n_per_key(
            with_day,
            ["day"],
            latest_first_order("entry_id"),
            MAX_DIGEST_LINES,
            "recency",
        )
        .groupBy("day")
        .agg(F.collect_list(entry).alias("own"))
    )
    # An unpartitioned window is safe here because there is only one row per date.
    window = Window.orderBy("day").rowsBetween(1 - MAX_DIGEST_LINES, Window.currentRow)
    latest_first = F.sort_array(
        F.flatten(F.collect_list("own").over(window)), asc=False
    )
    return daily.select(
        "day", F.reverse(F.slice(latest_first, 1, MAX_DIGEST_LINES)).alias("entries")
    )


def _is_complete(entry: Column) -> Column:
    not_null = (
        entry["kri_id"].isNotNull()
        & entry["city"].isNotNull()
        & entry["value"].isNotNull()
    )
    return not_null & ~F.isnan(entry["value"])
