"""Open, high, low and close (OHLC) bars and resampled prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.grids import TimeGrid
from barrelwise.plans.market import daily_window, usable_ticks

BAR_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "ticks")


def to_single_tick_bars(ticks: DataFrame, period: Column) -> DataFrame:
    """Convert each tick to a single-tick bar in `period`, as input to `combine_bars`."""
    price_columns = (F.col("price").alias(name) for name in BAR_COLUMNS[:-1])
    timestamp_columns = (F.col("ts").alias(name) for name in ("open_ts", "close_ts"))
    return ticks.select(
        "symbol", period, *price_columns, F.lit(1).alias("ticks"), *timestamp_columns
    )


def combine_bars(bars: DataFrame, period: str) -> DataFrame:
    """Aggregate bars by symbol and period, keeping open and close timestamps for re-aggregation."""
    first_tick = F.min(F.struct("open_ts", "open_price"))
    last_tick = F.max(F.struct("close_ts", "close_price"))
    return bars.groupBy("symbol", period).agg(
        first_tick["open_price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        last_tick["close_price"].alias("close_price"),
        F.sum("ticks").alias("ticks"),
        first_tick["open_ts"].alias("open_ts"),
        last_tick["close_ts"].alias("close_ts"),
    )


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC date, with the return since the symbol's previous close."""
    bars = combine_bars(
        to_single_tick_bars(usable_ticks(ticks), F.to_date("ts").alias("day")), "day"
    )
    close_ratio = F.col("close_price") / F.lag("close_price").over(
        daily_window("symbol")
    )
    return bars.select(
        "symbol", "day", *BAR_COLUMNS, (close_ratio - 1).alias("daily_return")
    )


def build_price_grid(ticks: DataFrame, grid: TimeGrid) -> DataFrame:
    """Resample each symbol's prices to the hourly grid, forward-filling hours with no ticks."""
    return grid.carry_forward(
        usable_ticks(ticks), "symbol", "price", F.count("*")
    ).selectExpr(
        "symbol",
        "step_start AS hour_start",
        "observed AS ticks",
        "price",
        "ts AS price_ts",
    )
