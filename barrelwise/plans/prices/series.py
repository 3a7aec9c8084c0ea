"""Tick-level calculations, computed in slices to handle skew when one grade has most ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.times import MICROS_PER_SECOND, month_start
from barrelwise.operators.joins import as_of_join
from barrelwise.operators.ranking import first_per_key
from barrelwise.operators.slices import RunningAggregate, Slices
from barrelwise.plans.market import get_oil_currency_rates, usable_ticks


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the highest price for each symbol and timestamp."""
    return ticks.groupBy(*ticks.drop("price").columns).agg(
        F.max("price").alias("price")
    )


def detect_price_jumps(
    ticks: DataFrame, upper_ratio: float = 1.05, lower_ratio: float = 0.95
) -> DataFrame:
    """Return distinct ticks where price / previous price is >= `upper_ratio` or <= `lower_ratio`."""
    valid_ticks = usable_ticks(ticks)
    previous_price = F.col("previous.price")
    return (
        Slices.plan(valid_ticks, ["symbol"], ["ts", "price"])
        .with_previous(valid_ticks.distinct())
        .where(
            (F.col("price") >= upper_ratio * previous_price)
            | (F.col("price") <= lower_ratio * previous_price)
        )
        .selectExpr(
            *valid_ticks.columns,
            "previous.ts AS previous_ts",
            "previous.price AS previous_price",
            "price / previous.price AS ratio",
        )
    )


def compute_moving_average(
    ticks: DataFrame, window_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the trailing count, mean and range of a symbol's distinct ticks at each timestamp.

    A sliding frame would make Spark re-aggregate the whole window for every row. Instead, time is
    split into blocks of `window_duration`. Each window is then a prefix of the current block plus a
    suffix of the previous one: two running aggregates whose per-row cost does not grow with tick
    density.
    """
    window_micros = window_duration // timedelta(microseconds=1)

    def assign_blocks(df: DataFrame) -> DataFrame:
        """Emit each row twice: once for its `own` block and once as lookback for the next block."""
        offset_expr = f"pmod(unix_micros(ts), {window_micros})"
        block_expr = f"(unix_micros(ts) - {offset_expr}) div {window_micros}"
        stack_expr = (
            f"stack(2, {block_expr}, true, {block_expr} + 1, false) AS (block, own)"
        )
        return df.selectExpr("*", f"{offset_expr} AS phase", stack_expr)

    valid_ticks = usable_ticks(ticks)
    measures = {"n": "sum", "total": "sum", "low": "min", "high": "max"}
    timestamp_stats = (
        valid_ticks.distinct()
        .groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    running_aggs = {}
    for name, aggregate in measures.items():
        running_aggs[f"new_{name}"] = RunningAggregate(
            aggregate, F.expr(f"if(own, {name}, NULL)")
        )
        running_aggs[f"old_{name}"] = RunningAggregate(
            aggregate, F.expr(f"if(own, NULL, {name})"), "after"
        )
    return (
        Slices.plan(assign_blocks(valid_ticks), ["symbol", "block"], ["phase", "own"])
        .with_running(assign_blocks(timestamp_stats), **running_aggs)
        .where("own")
        .selectExpr(
            "symbol",
            "ts",
            "new_n + coalesce(old_n, 0) AS ticks",
            "(new_total + coalesce(old_total, 0)) / ticks AS mean_price",
            "least(new_low, old_low) AS low_price",
            "greatest(new_high, old_high) AS high_price",
        )
    )


def compute_monthly_twap(ticks: DataFrame) -> DataFrame:
    """Compute the monthly time-weighted average price (TWAP) per symbol.

    Each price is weighted by the time until the next tick or month end, whichever comes first.
    """
    key_columns = ["symbol", "month_start"]
    valid_ticks = usable_ticks(ticks).withColumn(
        "month_start", month_start(F.col("ts"))
    )
    with_next_ts = Slices.plan(valid_ticks, key_columns, ["ts"]).with_running(
        deduplicate_ticks(valid_ticks),
        next_ts=RunningAggregate("min", F.col("ts"), "after"),
    )
    end_ts = F.coalesce("next_ts", F.add_months("month_start", 1).cast("timestamp"))
    duration_micros = F.unix_micros(end_ts) - F.unix_micros("ts")
    return with_next_ts.groupBy(*key_columns).agg(
        (F.sum(F.col("price") * duration_micros) / F.sum(duration_micros)).alias(
            "weighted_price"
        ),
        (F.sum(duration_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
        (F.max(duration_micros) / MICROS_PER_SECOND).alias("longest_hold_seconds"),
    )


def convert_to_local_currency(ticks: DataFrame, midrates: DataFrame) -> DataFrame:
    """Add `local_price` using the latest mid-rate at or before each tick, or null if there is none."""
    rates = get_oil_currency_rates(midrates).withColumnRenamed("ts", "rate_ts")
    ticks_with_rates = as_of_join(usable_ticks(ticks), rates, "ts", "rate_ts")
    return ticks_with_rates.withColumn("local_price", F.col("price") * F.col("midrate"))


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery timestamp, taking the earliest on ties.

    Ticks are grouped by the last preceding tick at the running peak (`spell`). Each group contains
    the ticks below that peak and the recovery tick, so finding the recovery needs no second pass.
    """
    valid_ticks = usable_ticks(ticks)
    negated_ts = (-F.unix_micros("ts")).alias("age")
    ticks_with_peaks = Slices.plan(
        valid_ticks, ["symbol"], ["ts", "price"]
    ).with_running(
        valid_ticks.distinct(),
        peak=RunningAggregate("max", F.struct("price", negated_ts)),
        spell=RunningAggregate("max", F.struct("price", "ts"), "before"),
    )
    drawdown = (F.col("price") / F.col("peak.price") - 1).alias("depth")
    drawdown_periods = ticks_with_peaks.groupBy("symbol", "spell").agg(
        F.min(F.struct(drawdown, "ts", "price", "peak")).alias("trough"),
        F.expr("min(ts) FILTER (WHERE price >= spell.price)").alias("ended_at"),
    )
    max_drawdowns = first_per_key(
        drawdown_periods.drop("spell"), ["symbol"], ["trough"]
    )
    return max_drawdowns.selectExpr(
        "symbol",
        "1 - trough.price / trough.peak.price AS max_drawdown",
        "timestamp_micros(-trough.peak.age) AS peak_ts",
        "trough.peak.price AS peak_price",
        "trough.ts AS trough_ts",
        "trough.price AS trough_price",
        "if(trough.depth < 0, ended_at, NULL) AS recovered_at",
    )
