"""Market pipeline: publish all three page feeds to one topic and aggregate the messages by day."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.functions import payloads
from barrelwise.functions.expressions import compute_once
from barrelwise.functions.numbers import percentage
from barrelwise.functions.text import trim_white_space
from barrelwise.functions.times import parse_long_date, parse_time, truncate_to_seconds
from barrelwise.plans.feeds.decode import REJECT_SCHEMA, decode
from barrelwise.plans.pages import extract
from barrelwise.plans.pages.publish import rejected_quote_pages, rejected_rows
from barrelwise.sources.stored import AppendTable, MergeTable
from barrelwise.sources.topics import Topic, to_envelopes
from barrelwise.streaming.runner import (
    CATCH_UP,
    HALF_HOURLY,
    start_foreach_batch,
    await_queries,
)
from barrelwise.workspace import cached

# Source page table for each message shape.
PAGE_TABLES = {"fx": "fx_pages", "policy": "policy_pages", "tick": "quote_pages"}

# A folder topic numbers its segments sequentially, so feeds must not publish concurrently.
_publish_lock = Lock()


def market_table(folder: str) -> MergeTable:
    """Return the table of observation counts and latest captured values per kind, name and day."""
    return MergeTable(
        folder,
        "kind string, name string, day date, observations bigint, value double,"
        " captured_at timestamp",
        part="if(kind = 'policy', kind, string(trunc(day, 'month')))",
    )


def publish_feed(
    shape: str,
    pages: DataFrame,
    destination: Topic,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Publish records from one feed's page stream, storing rejected pages and rows with a reason."""
    rejects_table = (rejected_quote_pages if shape == "tick" else rejected_rows)(
        rejects_folder
    )
    extractors = {
        "fx": extract.fx_quotes,
        "policy": _extract_timestamped_policy_records,
        "tick": extract.page_ticks,
    }
    key_col = "symbol" if shape == "tick" else None

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(extractors[shape](batch_df)) as extracted:
            rejects_table.write(extract.filter_rejected(extracted), load_id)
            with _publish_lock:
                destination.publish(
                    to_envelopes(
                        extract.filter_accepted(extracted), "message", key_col
                    ),
                    load_id,
                )

    return start_foreach_batch(pages, publish_batch, checkpoint, trigger)


def start_market_table_stream(
    spark: SparkSession,
    source: Topic,
    folder: str,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Merge a topic's quotes, ticks and policy decisions into the `market_table` exactly once.

    Policy decisions are keyed by decision date, so later crawls correct earlier ones. All other
    messages are written raw to `rejects_folder` with a rejection reason.
    """
    table = market_table(folder)
    rejects_table = AppendTable(rejects_folder, REJECT_SCHEMA)

    def merge_batch(messages: DataFrame, load_id: str) -> None:
        with cached(_parse_observations(messages)) as observations:
            rejects_table.write(extract.filter_rejected(observations), load_id)
            daily_aggregates = _aggregate_daily(extract.filter_accepted(observations))
            table.merge(
                daily_aggregates,
                lambda existing, updates: _aggregate_daily(
                    existing.unionByName(updates)
                ),
                load_id,
            )

    return start_foreach_batch(source.stream(spark), merge_batch, checkpoint, trigger)


def run_market_pipeline(
    spark: SparkSession,
    pages: Mapping[str, DataFrame],
    topic: Topic,
    table_folder: str | None,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Run `publish_feed` for each shape in `pages`, plus `start_market_table_stream`, until all terminate.

    The stages share only the topic, and each has its own checkpoint under `checkpoint`. Every stage
    is optional: omit a feed from `pages` to skip it, or set `table_folder` to None to skip the table.
    """
    with ExitStack() as stack:
        queries = []
        for shape, page_stream in pages.items():
            folders = f"{rejects_folder}/{PAGE_TABLES[shape]}", f"{checkpoint}/{shape}"
            queries.append(publish_feed(shape, page_stream, topic, *folders, trigger))
            stack.callback(queries[-1].stop)
        if trigger == CATCH_UP:
            await_queries(*queries)
        if table_folder:
            folders = table_folder, f"{rejects_folder}/messages", f"{checkpoint}/table"
            queries.append(start_market_table_stream(spark, topic, *folders, trigger))
        await_queries(*queries)


def _extract_timestamped_policy_records(pages: DataFrame) -> DataFrame:
    message = payloads.encode_policy_payload(
        *map(F.col, ("date_text", "rate_text", "fetched_at"))
    )
    return extract.extract_policy_records(pages).withColumn("message", message)


def _parse_observations(messages: DataFrame) -> DataFrame:
    """Parse each message into a market table row, setting `reason` if it is invalid.

    Policy records without a capture time fall back to the broker timestamp.
    """
    is_policy = F.col("shape") == "policy"

    def when_policy(policy_value: Column, default: Column) -> Column:
        return F.when(is_policy, policy_value).otherwise(default)

    crawled_at = F.coalesce(
        parse_time(F.col("time_text")), truncate_to_seconds(F.col("appended_at"))
    )
    parsed = compute_once(
        decode(messages),
        day=when_policy(
            parse_long_date(trim_white_space(F.col("date_text"))), F.to_date("ts")
        ),
        value=when_policy(percentage(F.col("rate_text")), F.col("value")),
        captured_at=when_policy(crawled_at, F.col("ts")),
    )
    parse_error = F.when(F.isnull("day"), "bad_date").when(
        F.isnull("value"), "bad_number"
    )
    return parsed.select(
        *messages.columns,
        "shape",
        F.coalesce("reason", parse_error).alias("reason"),
        F.col("shape").alias("kind"),
        F.expr(
            "CASE shape WHEN 'fx' THEN currency WHEN 'tick' THEN symbol END AS name"
        ),
        "day",
        F.lit(1).alias("observations"),
        "value",
        "captured_at",
    )


def _aggregate_daily(df: DataFrame) -> DataFrame:
    latest_observation = F.max(F.struct("captured_at", "value"))
    return df.groupBy("kind", "name", "day").agg(
        F.sum("observations").alias("observations"),
        latest_observation["value"].alias("value"),
        latest_observation["captured_at"].alias("captured_at"),
    )
