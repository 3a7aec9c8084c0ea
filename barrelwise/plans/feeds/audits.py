"""Data quality and delivery checks for the topic and incoming feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.expressions import compute_once
from barrelwise.functions.text import split_part, strip_pattern, utf8_text
from barrelwise.functions.times import parse_hour, parse_time
from barrelwise.operators.slices import Slices
from barrelwise.plans.feeds.decode import (
    MESSAGE_ID_COLUMNS,
    decode,
    decode_shape,
    valid_ticks,
)

# A sketch with 2**14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _unquoted_text() -> Column:
    return strip_pattern(utf8_text(F.col("msg_value")), '"')


def _token_columns() -> dict[str, Column]:
    price = split_part(split_part(_unquoted_text(), ", ", 1), ":", 1)
    return {
        "time_token": split_part(split_part(_unquoted_text(), ",", 0), ":", 1),
        "price_token": F.trim(strip_pattern(price, "}")),
    }


def strip_payload_quotes(messages: DataFrame) -> DataFrame:
    """Return each message's id and its payload with double quotes removed, as `bare_text`."""
    return messages.select(*MESSAGE_ID_COLUMNS, _unquoted_text().alias("bare_text"))


def split_tokens(messages: DataFrame) -> DataFrame:
    """Extract the time and price by splitting each payload on delimiters instead of parsing it.

    This reproduces the legacy tick ingestion to show what to expect in older files. It drops
    minutes and seconds, and the price of any payload without a space after its comma.
    """
    tokens = messages.withColumns(_token_columns()).select(
        *MESSAGE_ID_COLUMNS, "time_token", "price_token"
    )
    return tokens.withColumn("ts", parse_hour(F.col("time_token")))


def count_split_errors(messages: DataFrame) -> DataFrame:
    """Count the valid ticks that `split_tokens` misparses per date, to find dates to backfill."""
    ticks = (
        decode_shape(messages, "tick")
        .where("route = 'ticks'")
        .withColumns(_token_columns())
    )
    split_ts = parse_hour(F.col("time_token"))
    split_price = F.col("price_token").try_cast("double")
    return ticks.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("ticks"),
        F.count_if(split_ts.isNull()).alias("times_lost"),
        F.count_if(split_ts != F.col("ts")).alias("times_altered"),
        F.count_if(~split_price.eqNullSafe(F.col("value"))).alias("prices_lost"),
    )


def count_rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Count rejected messages by arrival date, shape and reason, with an example message id."""
    rejects = decode(messages).where("route = 'rejects'")
    example = F.min(F.struct(*MESSAGE_ID_COLUMNS))
    return rejects.groupBy(
        F.to_date("appended_at").alias("day"), "shape", "reason"
    ).agg(
        F.count("*").alias("messages"),
        *(example[name].alias(name) for name in MESSAGE_ID_COLUMNS),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    offsets = messages.select(*MESSAGE_ID_COLUMNS, "appended_at")
    return (
        Slices.plan(offsets, ["partition_id"], ["msg_offset"])
        .with_previous(offsets, "appended_at")
        .where("msg_offset - previous.msg_offset > 1")
        .selectExpr(
            "partition_id",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "previous.appended_at AS before_at",
            "appended_at AS after_at",
        )
    )


def summarize_late_arrivals(volume_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Report row count, affected event dates and cumulative arrival share by feed and days late."""
    volumes = compute_once(volume_rows, ts=parse_time(F.col("ts"))).where(
        "ts IS NOT NULL"
    )
    arrivals = volumes.selectExpr(
        "'volume' AS feed", "ts", "loaded_at AS arrived_at"
    ).union(valid_ticks(messages).selectExpr("'tick'", "ts", "appended_at"))
    days_late = F.datediff("arrived_at", "ts").alias("days_late")
    delay_counts = (
        arrivals.groupBy("feed", days_late, F.to_date("ts"))
        .count()
        .groupBy("feed", "days_late")
        .agg(F.sum("count").alias("arrivals"), F.count("*").alias("event_dates"))
    )
    window = Window.partitionBy("feed")
    num_arrivals = F.sum("arrivals")
    cumulative_share = num_arrivals.over(
        window.orderBy("days_late")
    ) / num_arrivals.over(window)
    return delay_counts.withColumn("share_arrived", cumulative_share)


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct payloads per day, per month and in total.

    Payloads are hashed once into daily HyperLogLog sketches, which are merged for longer periods.
    """
    daily_sketches = (
        messages.where("msg_value IS NOT NULL")
        .groupBy(F.to_date("appended_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(F.xxhash64("msg_value"), _SKETCH_BITS).alias("sketch"),
        )
    )
    message_count = F.coalesce(F.sum("messages"), F.lit(0))
    approx_distinct = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), message_count
    )
    metrics = message_count.alias("messages"), approx_distinct.alias(
        "distinct_payloads"
    )
    periods = daily_sketches.selectExpr(
        "*",
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)",
    )
    total = daily_sketches.agg(F.lit("total"), F.lit(None).cast("date"), *metrics)
    return periods.groupBy("grain", "period_start").agg(*metrics).union(total)


def summarize_consumer_progress(messages: DataFrame) -> DataFrame:
    """Report the consumed message count, last offset and skipped offset count per partition."""
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    message_count = F.count("*")
    return messages.groupBy("partition_id").agg(
        message_count.alias("received"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset + 1 - message_count).alias("lost_offsets"),
    )
