"""Live price tables, updated incrementally from the shared topic, including late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.functions.times import MICROS_PER_HOUR, period_start
from barrelwise.operators.ranking import last_per_key
from barrelwise.plans.feeds.decode import ARRIVAL_ORDER, decode, valid_ticks
from barrelwise.plans.market import OIL_CURRENCY, usable_ticks
from barrelwise.plans.prices.bars import BAR_COLUMNS, combine_bars, to_single_tick_bars
from barrelwise.sources.stored import MergeTable
from barrelwise.sources.topics import Topic
from barrelwise.streaming.runner import (
    HALF_HOURLY,
    start_foreach_batch,
    start_incremental_reduce,
)

_HALF_HOUR_MICROS = MICROS_PER_HOUR // 2


def _bars_table(folder: str) -> MergeTable:
    return MergeTable(
        folder,
        "symbol string, window_start timestamp, open_price double, high_price double,"
        " low_price double, close_price double, ticks bigint,"
        " open_ts timestamp, close_ts timestamp",
        part="to_date(window_start)",
    )


def keep_bars(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Maintain an OHLC bar for each symbol and 30-minute event-time window."""
    ticks = usable_ticks(valid_ticks(source.stream(spark)))
    bars = to_single_tick_bars(
        ticks, period_start(F.col("ts"), _HALF_HOUR_MICROS).alias("window_start")
    )
    return start_incremental_reduce(
        bars,
        lambda df: combine_bars(df, "window_start"),
        _bars_table(folder),
        checkpoint,
        trigger,
    )


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _bars_table(folder).read(spark).select("symbol", "window_start", *BAR_COLUMNS)
    )


def _activity_table(folder: str) -> MergeTable:
    schema = "symbol string, first_ts timestamp, last_ts timestamp, ticks bigint"
    return MergeTable(folder, schema, part="to_date(first_ts)")


def _merge_intervals(intervals: DataFrame, group_key) -> DataFrame:
    grouped = intervals.withColumn("group", group_key).groupBy("symbol", "group")
    return grouped.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("ticks").alias("ticks"),
    ).drop("group")


def keep_sessions(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Maintain each symbol's feed activity intervals for `read_sessions`.

    Ticks in the same 30-minute tumbling window always share a session, so one interval is stored
    per window. A late tick then updates a single row, even if it merges two long sessions.
    """
    ticks = valid_ticks(source.stream(spark)).where("symbol IS NOT NULL")
    intervals = ticks.selectExpr(
        "symbol", "ts AS first_ts", "ts AS last_ts", "1L AS ticks"
    )
    window_start = period_start(F.col("first_ts"), _HALF_HOUR_MICROS)
    return start_incremental_reduce(
        intervals,
        lambda df: _merge_intervals(df, window_start),
        _activity_table(folder),
        checkpoint,
        trigger,
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each symbol's ticks, starting a new session after a gap of more than 30 minutes."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_ts")
    gap_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(symbol_window)
    )
    intervals = (
        _activity_table(folder)
        .read(spark)
        .withColumn("after_outage", gap_micros > _HALF_HOUR_MICROS)
    )
    return _merge_intervals(intervals, F.count_if("after_outage").over(symbol_window))


def _latest_values_table(folder: str) -> MergeTable:
    return MergeTable(
        folder,
        "kind string, name string, ts timestamp, value double,"
        " appended_at timestamp, partition_id bigint, msg_offset bigint",
        part="kind",
    )


def keep_latest_rates(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Maintain the latest mid-rate per currency and the latest price per symbol.

    Messages are ordered by event time, with arrival order as the tiebreaker, so a late or resent
    older value never overwrites a newer one.
    """
    valid_messages = decode(source.stream(spark)).where("route IN ('quotes', 'ticks')")
    observations = valid_messages.selectExpr(
        "shape AS kind",
        "if(shape = 'fx', currency, symbol) AS name",
        "ts",
        "value",
        *ARRIVAL_ORDER,
    ).where("name IS NOT NULL")

    def get_latest_values(df: DataFrame) -> DataFrame:
        return last_per_key(df, ["kind", "name"], ["ts", *ARRIVAL_ORDER])

    return start_incremental_reduce(
        observations,
        get_latest_values,
        _latest_values_table(folder),
        checkpoint,
        trigger,
    )


def read_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_values_table(folder).read(spark).drop("appended_at")


def _local_prices_table(folder: str) -> MergeTable:
    """Return the table of daily closes per symbol. A null-symbol row holds the rate for later ticks."""
    close_type = "struct<ts: timestamp, value: double>"
    return MergeTable(
        folder,
        f"day date, symbol string, tick {close_type}, rate {close_type}",
        part="day",
    )


def keep_local_prices(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Join the two feeds to maintain each symbol's daily close and that day's closing exchange rate."""
    table = _local_prices_table(folder)

    def get_daily_closes(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "symbol").agg(
            *(F.max(name).alias(name) for name in ("tick", "rate"))
        )

    def merge_daily_closes(existing: DataFrame, updates: DataFrame) -> DataFrame:
        daily_closes = get_daily_closes(existing.unionByName(updates))
        rates = daily_closes.where("symbol IS NULL").select("day", "rate")
        return daily_closes.drop("rate").join(rates, "day", "left")

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(get_daily_closes(batch_df), merge_daily_closes, load_id)

    is_tick = F.expr("route = 'ticks' AND symbol IS NOT NULL")
    is_rate = (F.col("route") == "quotes") & (F.col("currency") == OIL_CURRENCY)
    observations = (
        decode(source.stream(spark))
        .where((is_tick | is_rate) & (F.col("value") > 0))
        .select(
            F.to_date("ts").alias("day"),
            F.when(is_tick, F.col("symbol")).alias("symbol"),
            F.when(is_tick, F.struct("ts", "value")).alias("tick"),
            F.when(is_rate, F.struct("ts", "value")).alias("rate"),
        )
    )
    return start_foreach_batch(observations, merge_batch, checkpoint, trigger)


def read_local_prices(spark: SparkSession, folder: str) -> DataFrame:
    daily_closes = _local_prices_table(folder).read(spark).where("symbol IS NOT NULL")
    return daily_closes.selectExpr(
        "symbol",
        "day",
        "tick.value AS price",
        "rate.value AS midrate",
        "tick.value * rate.value AS local_price",
    )
