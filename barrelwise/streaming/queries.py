"""Queries that replay tables from a data directory through a streaming job and return its output."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barrelwise.sources.landed import LandedFolder
from barrelwise.sources.sql import scratch_sql_table
from barrelwise.sources.tables import (
    SCHEMAS,
    read_table,
    stream_parquet,
    stream_table,
    table_path,
)
from barrelwise.sources.topics import FolderTopic
from barrelwise.sources.volume_csv import parse_deliveries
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
from barrelwise.streaming.runner import CATCH_UP, await_queries
from barrelwise.streaming.volumes import start_weekly_totals_stream, weekly_totals_table
from barrelwise.workspace import new_scratch_path

CONSUMER_START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _archived_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "feed_messages"))


def _replay(spark: SparkSession, data_dir: str, job, **options) -> str:
    """Run a job over all available messages in the archived topic and return its output folder."""
    folder = new_scratch_path(spark, job.__name__)
    output = f"{folder}/output"
    checkpoint = f"{folder}/checkpoint"
    await_queries(
        job(spark, _archived_topic(data_dir), output, checkpoint, CATCH_UP, **options)
    )
    return output


def price_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's price ticks as date-partitioned JSON."""
    folder = new_scratch_path(spark, "landed_ticks")
    output = LandedFolder(f"{folder}/output")
    rejects_folder = f"{folder}/rejects"
    checkpoint = f"{folder}/checkpoint"
    await_queries(
        landing.land_ticks(
            spark,
            _archived_topic(data_dir),
            output,
            rejects_folder,
            checkpoint,
            CATCH_UP,
        )
    )
    return output.read(spark, SCHEMAS["price_ticks"])


def midrate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's currency quotes into a SQL table."""
    folder = new_scratch_path(spark, "midrate_load")
    target = scratch_sql_table(spark, "midrates")
    topic = _archived_topic(data_dir)
    rejects_folder = f"{folder}/rejects"
    checkpoint = f"{folder}/checkpoint"
    await_queries(
        midrates.load_midrates(
            spark, topic, target, rejects_folder, checkpoint, CATCH_UP
        )
    )
    return target.read(spark).withColumnRenamed("timestamp", "ts")


def fx_pages_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the currency pipeline from incoming pages through a topic into a SQL table."""
    folder = new_scratch_path(spark, "currency_path")
    target = scratch_sql_table(spark, "midrates")
    pages = stream_table(spark, data_dir, "fx_pages")
    topic = FolderTopic(f"{folder}/topic")
    rejects_folder = f"{folder}/rejects"
    checkpoint = f"{folder}/checkpoint"
    midrates.run_currency_path(
        pages, topic, target, rejects_folder, checkpoint, CATCH_UP
    )
    return target.read(spark).withColumnRenamed("timestamp", "ts")


def pages_to_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three page feeds through one topic into a table of daily aggregates."""
    folder = new_scratch_path(spark, "market_path")
    pages = {
        shape: stream_table(spark, data_dir, table_name)
        for shape, table_name in market.PAGE_TABLES.items()
    }
    topic = FolderTopic(f"{folder}/topic")
    table_folder = f"{folder}/table"
    market.run_market_pipeline(
        spark,
        pages,
        topic,
        table_folder,
        f"{folder}/rejects",
        f"{folder}/checkpoint",
        CATCH_UP,
    )
    return market.market_table(table_folder).read(spark)


def feed_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to quotes, ticks, policy records or rejects, and return each message's route."""
    return routing.read_routes(spark, _replay(spark, data_dir, routing.route_feeds))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offsets and return the messages as text."""
    return tail.read_received(spark, _replay(spark, data_dir, tail.follow_topic))


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, as text, the messages received by a consumer that subscribed at the start of 2024."""
    output = _replay(spark, data_dir, tail.follow_topic, joined_at=CONSUMER_START_TIME)
    return tail.read_received(spark, output)


def stream_snapshot_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currency quotes deduplicated across hourly snapshot resends."""
    output = _replay(spark, data_dir, snapshots.keep_unique_quotes)
    return snapshots.read_unique_quotes(spark, output)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-minute OHLC bars per grade, including corrections from late ticks."""
    return prices.read_bars(spark, _replay(spark, data_dir, prices.keep_bars))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed activity sessions per grade. Gaps between sessions are outages."""
    return prices.read_sessions(spark, _replay(spark, data_dir, prices.keep_sessions))


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mid-rate per currency and the latest price per grade."""
    return prices.read_latest_rates(
        spark, _replay(spark, data_dir, prices.keep_latest_rates)
    )


def stream_local_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grade's daily close in local currency by joining the price and currency streams."""
    return prices.read_local_prices(
        spark, _replay(spark, data_dir, prices.keep_local_prices)
    )


def stream_weekly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding seven-day volume totals per province, updated incrementally as files arrive."""
    folder = new_scratch_path(spark, "weekly_volumes")
    output = f"{folder}/output"
    checkpoint = f"{folder}/checkpoint"
    records = parse_deliveries(stream_table(spark, data_dir, "volume_files"))
    await_queries(start_weekly_totals_stream(records, output, checkpoint, CATCH_UP))
    return weekly_totals_table(output).read(spark)


def stream_breach_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised and cleared as indicators enter and leave breach."""
    folder = new_scratch_path(spark, "breach_alerts")
    output = f"{folder}/output"
    checkpoint = f"{folder}/checkpoint"
    # The table's files may not be ordered by reading ID, so process them in a single micro-batch.
    num_files = len(read_table(spark, data_dir, "kri_readings").inputFiles())
    readings = stream_parquet(
        spark, table_path(data_dir, "kri_readings"), "kri_readings", num_files
    )
    rules = read_table(spark, data_dir, "kri_rules")
    await_queries(
        alerts.start_alert_stream(readings, rules, output, checkpoint, CATCH_UP)
    )
    return alerts.alert_table(output).read(spark)
