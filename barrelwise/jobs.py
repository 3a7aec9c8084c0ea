"""Jobs for oil volumes and prices, currency and policy rates, and risk indicators.

A topic is kafka://servers/name or a folder. A SQL table is database:name or a name in Spark's
catalog. A trigger is an interval such as '30 minutes', or 'catch-up' to process the available data
and stop. `load` identifies a batch run, and must stay the same when that run is retried.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from barrelwise import filesystem
from barrelwise.catalog import get_all_queries
from barrelwise.plans.currencies.upsert import KeyedMidrates
from barrelwise.plans.indicators import digests
from barrelwise.plans.indicators.daily_summary import run_daily_summary
from barrelwise.plans.indicators.export import ReadingsExport
from barrelwise.plans.indicators.templates import run_templated_digests
from barrelwise.plans.pages import publish
from barrelwise.plans.pages.extract import FX_CONTAINER, POLICY_CONTAINER, PRICE_CLASS
from barrelwise.plans.policy.history import PolicyHistory
from barrelwise.plans.prices import archive
from barrelwise.plans.volumes.history import VersionedTotals
from barrelwise.plans.volumes.maintenance import CurrentVolumes, DailyTotals
from barrelwise.plans.volumes.quality import run_quarantine
from barrelwise.plans.volumes.records import VolumeMode
from barrelwise.plans.volumes.report import run_volume_report
from barrelwise.plans.volumes.rollups import read_landed_totals
from barrelwise.sources.landed import RECORDS_PER_FILE, LandedFolder
from barrelwise.sources.outbox import Outbox
from barrelwise.sources.sql import open_sql_table
from barrelwise.sources.tables import read_parquet, stream_parquet
from barrelwise.sources.topics import open_topic
from barrelwise.sources.volume_csv import read_deliveries
from barrelwise.streaming import (
    alerts,
    landing,
    market,
    midrates,
    prices,
    routing,
    snapshots,
    tail,
)
from barrelwise.streaming.drop_folder import DropFolder
from barrelwise.streaming.runner import HALF_HOURLY, await_queries
from barrelwise.streaming.volumes import start_folder_totals_stream


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data folder; show its first rows, or write the result as Parquet."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def volume_report(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Report on a folder of volume CSV files, and write each city's peak volume."""
    report_df = run_volume_report(spark, input_folder, output_folder)
    report_df.orderBy("section", "name", ascending=[False, True]).show(
        100, truncate=False
    )


def volume_range(
    spark: SparkSession, landed: str, first: date, last: date, output: str
) -> None:
    """Write daily province totals for a date range, read from landed volumes."""
    read_landed_totals(spark, LandedFolder(landed), first, last).write.parquet(output)


def validate_volumes(
    spark: SparkSession, input_folder: str, output_folder: str, load: str
) -> None:
    """Validate volume CSV files, splitting them into accepted and quarantined records."""
    run_quarantine(read_deliveries(spark, input_folder), output_folder, load)


def merge_deliveries(spark: SparkSession, input_folder: str, table: str) -> None:
    """Merge volume CSV files into a table that holds the latest version per file name."""
    CurrentVolumes(table).merge(read_deliveries(spark, input_folder))


def refresh_totals(
    spark: SparkSession, input_folder: str, table: str, opening_rows: str | None = None
) -> None:
    """Incrementally update the stored daily province totals from volume CSV files."""
    totals = DailyTotals(table)
    if opening_rows:
        totals.initialize(read_parquet(spark, opening_rows, "volume_rows"))
    totals.refresh(read_deliveries(spark, input_folder))


def revise_totals(spark: SparkSession, rows: str, table: str, load: str) -> None:
    """Apply loaded volume rows to the versioned history of daily province totals."""
    VersionedTotals(table).apply(read_parquet(spark, rows, "volume_rows"), load)


def totals_as_known(
    spark: SparkSession, table: str, known_on: date, output: str
) -> None:
    """Write a point-in-time snapshot of the daily province totals as of a past date."""
    VersionedTotals(table).as_known_on(spark, known_on).write.parquet(output)


def land_volumes(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    mode: VolumeMode = VolumeMode.EXACT,
    header: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
    file_format: str = "json",
) -> None:
    """Stream volume CSV files into a landing folder partitioned by date.

    The mode is exact, truncated or strict.
    """
    sink = LandedFolder(output_folder, records_per_file, file_format)
    await_queries(
        landing.land_volumes(
            spark, input_folder, sink, checkpoint, trigger, mode, header
        )
    )


def weekly_volumes(
    spark: SparkSession,
    input_folder: str,
    table: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Stream a folder of volume CSV files and maintain seven-day totals per province."""
    await_queries(
        start_folder_totals_stream(
            spark, DropFolder(input_folder), table, checkpoint, trigger
        )
    )


def land_ticks(
    spark: SparkSession,
    topic: str,
    output_folder: str,
    rejects: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    records_per_file: int = RECORDS_PER_FILE,
    file_format: str = "json",
) -> None:
    """Stream a topic's price ticks into a landing folder partitioned by date."""
    sink = LandedFolder(output_folder, records_per_file, file_format)
    source = open_topic(spark, topic)
    await_queries(landing.land_ticks(spark, source, sink, rejects, checkpoint, trigger))


def continue_archives(
    spark: SparkSession,
    volume_archive: str,
    tick_archive: str,
    input_folder: str,
    topic: str,
    rejects: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Append volume files and ticks to the two legacy archives, preserving their layouts."""
    archives = (volume_archive, tick_archive)
    sources = (input_folder, open_topic(spark, topic))
    landing.append_to_legacy_archives(
        spark, *archives, *sources, rejects, checkpoint, trigger
    )


def compact_ticks(spark: SparkSession, landed: str, table: str) -> None:
    """Compact landed ticks into a few large files per date, collapsing exact duplicates."""
    archive.run_compaction(spark, LandedFolder(landed), table)


def backfill_ticks(spark: SparkSession, tick_archive: str, quote_pages: str) -> None:
    """Backfill the missing hours of a tick archive with prices from stored quote pages."""
    archive.backfill(tick_archive, read_parquet(spark, quote_pages, "quote_pages"))


def republish_ticks(
    spark: SparkSession, tick_archive: str, topic: str, load: str
) -> None:
    """Replay a tick archive to a topic."""
    destination = open_topic(spark, topic)
    archive.republish(
        read_parquet(spark, tick_archive, "price_ticks"), destination, load
    )


def publish_ticks(
    spark: SparkSession,
    pages: str,
    topic: str,
    rejects: str,
    load: str,
    span_class: str = PRICE_CLASS,
) -> None:
    """Publish the price on each fetched quote page as a tick."""
    pages_df = read_parquet(spark, pages, "quote_pages")
    publish.publish_page_ticks(
        pages_df, open_topic(spark, topic), rejects, load, span_class
    )


def publish_quotes(
    spark: SparkSession,
    pages: str,
    topic: str,
    rejects: str,
    load: str,
    container_id: str = FX_CONTAINER,
) -> None:
    """Publish the quotes extracted from fetched exchange-rate pages."""
    pages_df = read_parquet(spark, pages, "fx_pages")
    publish.publish_fx_quotes(
        pages_df, open_topic(spark, topic), rejects, load, container_id
    )


def load_midrates(
    spark: SparkSession,
    topic: str,
    sql_table: str,
    rejects: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Append a topic's currency quotes to a SQL table."""
    source = open_topic(spark, topic)
    target = open_sql_table(spark, sql_table)
    await_queries(
        midrates.load_midrates(spark, source, target, rejects, checkpoint, trigger)
    )


def currency_path(
    spark: SparkSession,
    pages: str,
    topic: str,
    sql_table: str,
    rejects: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    container_id: str = FX_CONTAINER,
) -> None:
    """Publish quotes from a stream of exchange-rate pages, and load them into a SQL table."""
    page_stream = stream_parquet(spark, pages, "fx_pages")
    target = open_sql_table(spark, sql_table)
    midrates.run_currency_path(
        page_stream,
        open_topic(spark, topic),
        target,
        rejects,
        checkpoint,
        trigger,
        container_id,
    )


def market_path(
    spark: SparkSession,
    topic: str,
    rejects: str,
    checkpoint: str,
    fx_pages: str | None = None,
    policy_pages: str | None = None,
    quote_pages: str | None = None,
    table: str | None = None,
    trigger: str = HALF_HOURLY,
) -> None:
    """Publish any of the three page feeds to a topic, and maintain a daily table from that topic.

    Without page folders it only loads the table, and without a table it only publishes.
    """
    folders = {"fx": fx_pages, "policy": policy_pages, "tick": quote_pages}
    page_streams = {
        feed: stream_parquet(spark, folder, market.PAGE_TABLES[feed])
        for feed, folder in folders.items()
        if folder
    }
    market_topic = open_topic(spark, topic)
    market.run_market_pipeline(
        spark, page_streams, market_topic, table, rejects, checkpoint, trigger
    )


def upsert_midrates(
    spark: SparkSession, topic: str, table: str, opening_rates: str | None = None
) -> None:
    """Upsert a topic's quotes into a table keyed by currency and capture time."""
    target = KeyedMidrates(table)
    if opening_rates:
        target.initialize(read_parquet(spark, opening_rates, "midrates"))
    target.upsert(open_topic(spark, topic).read(spark))


def export_policy_rates(
    spark: SparkSession,
    pages: str,
    output_folder: str,
    load: str,
    container_id: str = POLICY_CONTAINER,
) -> None:
    """Write the rows of fetched policy-rate pages as JSON records."""
    pages_df = read_parquet(spark, pages, "policy_pages")
    publish.export_policy_history(pages_df, output_folder, load, container_id)


def merge_policy_crawl(
    spark: SparkSession, pages: str, table: str, container_id: str = POLICY_CONTAINER
) -> None:
    """Update the stored policy-rate periods from a crawl."""
    PolicyHistory(table).load_crawl(
        read_parquet(spark, pages, "policy_pages"), container_id
    )


def route_feeds(
    spark: SparkSession,
    topic: str,
    output_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Route a topic's messages to tables of quotes, ticks, policy-rate records and rejects."""
    source = open_topic(spark, topic)
    await_queries(
        routing.route_feeds(spark, source, output_folder, checkpoint, trigger)
    )


def tail_topic(
    spark: SparkSession,
    topic: str,
    output_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    joined_at: datetime | None = None,
) -> None:
    """Store a topic's messages as text, starting from now or from a given UTC time."""
    start_time = joined_at or datetime.now(timezone.utc)
    source = open_topic(spark, topic)
    await_queries(
        tail.follow_topic(spark, source, output_folder, checkpoint, trigger, start_time)
    )


def unique_quotes(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Deduplicate a topic's quotes and write them to a table."""
    source = open_topic(spark, topic)
    await_queries(
        snapshots.keep_unique_quotes(spark, source, table, checkpoint, trigger)
    )


def price_bars(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Maintain half-hour price bars from a topic."""
    await_queries(
        prices.keep_bars(spark, open_topic(spark, topic), table, checkpoint, trigger)
    )


def feed_sessions(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Sessionize each grade's feed on a topic to track when it was active."""
    await_queries(
        prices.keep_sessions(
            spark, open_topic(spark, topic), table, checkpoint, trigger
        )
    )


def latest_rates(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Maintain the latest mid-rates and prices from a topic."""
    await_queries(
        prices.keep_latest_rates(
            spark, open_topic(spark, topic), table, checkpoint, trigger
        )
    )


def local_prices(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Maintain each grade's daily closing price in local currency from a topic."""
    await_queries(
        prices.keep_local_prices(
            spark, open_topic(spark, topic), table, checkpoint, trigger
        )
    )


def watchlist_digest(
    spark: SparkSession,
    watchlist: str,
    readings: str,
    rules: str,
    report_date: date,
    recipient: str,
    outbox: str,
    breaches_only: bool = False,
) -> None:
    """Render a digest of the latest entries of a SQL watchlist into an outbox."""
    digests.run_watchlist_digest(
        spark,
        open_sql_table(spark, watchlist, split_column="entry_id"),
        open_sql_table(spark, readings, split_column="reading_id"),
        open_sql_table(spark, rules),
        report_date,
        recipient,
        Outbox(outbox),
        breaches_only,
    )


def templated_digests(
    spark: SparkSession,
    watchlist: str,
    template_file: str,
    recipient: str,
    outbox: str,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Render historical daily digests from an HTML template into an outbox.

    Covers the date --first, the range --first to --last, or by default all dates on the watchlist.
    """
    if last and not first:
        raise SystemExit("--last needs --first")
    dates = first and [
        first + timedelta(n) for n in range(((last or first) - first).days + 1)
    ]
    watchlist_table = open_sql_table(spark, watchlist, split_column="entry_id")
    template = filesystem.read_text(spark, template_file)
    run_templated_digests(
        spark, watchlist_table, template, recipient, Outbox(outbox), dates
    )


def breach_digests(
    spark: SparkSession, readings: str, rules: str, report_date: date, outbox: str
) -> None:
    """Render a digest of currently breached indicators for each recipient into an outbox."""
    readings_df = open_sql_table(spark, readings, split_column="reading_id").read(spark)
    rules_df = open_sql_table(spark, rules).read(spark)
    digests.run_breach_digests(readings_df, rules_df, report_date, Outbox(outbox))


def breach_alerts(
    spark: SparkSession,
    readings_folder: str,
    rules: str,
    output_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Raise and clear alerts as Parquet files of readings arrive."""
    readings_stream = stream_parquet(spark, readings_folder, "kri_readings")
    rules_df = open_sql_table(spark, rules).read(spark)
    await_queries(
        alerts.start_alert_stream(
            readings_stream, rules_df, output_folder, checkpoint, trigger
        )
    )


def export_readings(spark: SparkSession, readings: str, output_folder: str) -> None:
    """Incrementally export new rows from a SQL readings table to files partitioned by date."""
    ReadingsExport(output_folder).run(spark, open_sql_table(spark, readings))


def daily_summary(
    spark: SparkSession, rates: str, readings: str, target: str, run_date: date
) -> None:
    """Summarize the new and changed days of SQL mid-rate and readings tables into a target table."""
    run_daily_summary(
        spark,
        open_sql_table(spark, rates, split_column="timestamp"),
        open_sql_table(spark, readings, split_column="reading_id"),
        open_sql_table(spark, target),
        run_date,
    )
