"""Risk metrics per oil grade."""

from __future__ import annotations

import math
import sys
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.operators.slices import SLICE_COLUMN, Slices
from barrelwise.plans.market import (
    BENCHMARK,
    daily_window,
    correlation,
    get_daily_closes,
    forward_fill_closes,
    log_return,
    get_oil_currency_rates,
    usable_ticks,
    is_non_constant,
)
from barrelwise.plans.prices.series import deduplicate_ticks
from barrelwise.workspace import materialize

# Keeps the prediction interval finite for a series whose history consists entirely of bad prices.
_MAX_LOG_HALF_WIDTH = 20.0


def _get_symbol_closes(ticks: DataFrame) -> DataFrame:
    return get_daily_closes(usable_ticks(ticks), ["symbol"], "price")


def compute_rolling_volatility(ticks: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily log returns and their rolling sample standard deviation.

    Volatility is null until `window_size` returns are available.
    """
    rolling_window = daily_window("symbol").rowsBetween(1 - window_size, 0)
    is_full_window = F.count("log_return").over(rolling_window) == window_size
    return (
        _get_symbol_closes(ticks)
        .withColumn("log_return", log_return("symbol", "price"))
        .withColumn(
            "volatility",
            F.when(is_full_window, F.stddev_samp("log_return").over(rolling_window)),
        )
        .where("log_return IS NOT NULL")
        .withColumnRenamed("price", "close_price")
    )


def compute_ewma_volatility(ticks: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute end-of-day exponentially weighted volatility over each symbol's full tick history.

    The variance v is seeded with the first squared log return, and each later return r updates it
    to decay * v + (1 - decay) * r^2. A segment of n updates is also linear: decay^n * v + added.
    Ticks are therefore aggregated in parallel into one segment per day and slice, and only the
    segments are combined in order.
    """
    valid_ticks = usable_ticks(ticks)
    slices = Slices.plan(valid_ticks, ["symbol"], ["ts"])
    lagged_ticks = slices.with_previous(deduplicate_ticks(valid_ticks), "price")
    segment_key = ["symbol", SLICE_COLUMN, "day"]
    returns = lagged_ticks.where("previous IS NOT NULL").selectExpr(
        "symbol",
        SLICE_COLUMN,
        "to_date(ts) AS day",
        "ts",
        "pow(ln(price / previous.price), 2) AS square",
    )
    remaining_steps = (
        F.row_number().over(Window.partitionBy(*segment_key).orderBy(F.desc("ts"))) - 1
    )
    segments = (
        returns.withColumn("weight", (1 - decay) * F.pow(decay, remaining_steps))
        .groupBy(*segment_key)
        .agg(
            F.count("*").alias("steps"),
            F.expr("sum(weight * square)").alias("added"),
            F.min_by("square", "ts").alias("opening"),
        )
    )
    return (
        _prefix_scan_variance(segments, decay)
        .groupBy("symbol", "day")
        .agg(
            F.max("steps_taken").alias("steps_taken"),
            F.sqrt(F.max_by("variance", "steps_taken")).alias("volatility"),
        )
    )


def _prefix_scan_variance(segments: DataFrame, decay: float) -> DataFrame:
    """Add cumulative `steps_taken` and the `variance` after each segment using a prefix scan.

    The lag offset doubles on each pass. The scan stops at the offset where the decay weight falls
    below the smallest positive normal double.
    """
    segment_window = Window.partitionBy("symbol").orderBy("day", SLICE_COLUMN)
    seed = F.when(F.row_number().over(segment_window) == 1, F.col("opening")).otherwise(
        0
    )
    accumulated = segments.withColumns(
        {
            "steps_taken": F.sum("steps").over(segment_window),
            "variance": F.col("added") + F.pow(decay, "steps") * seed,
        }
    )
    for power in range(math.ceil(math.log(sys.float_info.min, decay)).bit_length()):
        elapsed_steps = F.col("steps_taken") - F.lag("steps_taken", 2**power, 0).over(
            segment_window
        )
        decayed_variance = F.pow(decay, elapsed_steps) * F.lag(
            "variance", 2**power, 0
        ).over(segment_window)
        accumulated = accumulated.withColumn(
            "variance", F.col("variance") + decayed_variance
        )
    return accumulated


def value_at_risk(
    ticks: DataFrame, midrates: DataFrame, tail_divisor: int = 20
) -> DataFrame:
    """Compute historical value at risk and expected shortfall of daily local-currency returns.

    The tail is the largest ceil(n / `tail_divisor`) of a symbol's n losses. Value at risk is the
    minimum tail loss, and expected shortfall is the mean tail loss.
    """
    closes = materialize(_get_symbol_closes(ticks))
    rates = forward_fill_closes(
        closes, get_daily_closes(get_oil_currency_rates(midrates), [], "midrate")
    )
    local_price = F.col("price") * F.col("midrate")
    symbol_window = Window.partitionBy("symbol")
    return (
        closes.join(rates.where("midrate IS NOT NULL"), "day")
        .withColumn(
            "loss", 1 - local_price / F.lag(local_price).over(daily_window("symbol"))
        )
        .where("loss IS NOT NULL")
        .withColumn("observations", F.count("*").over(symbol_window))
        .withColumn("place", F.row_number().over(symbol_window.orderBy(F.desc("loss"))))
        .where(F.col("place") <= F.ceil(F.col("observations") / tail_divisor))
        .groupBy("symbol", "observations")
        .agg(
            F.min("loss").alias("value_at_risk"),
            F.avg("loss").alias("expected_shortfall"),
        )
    )


def compute_hedge_ratios(ticks: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Fit an OLS regression of each grade's log returns on the benchmark's, over shared dates."""
    is_benchmark = F.col("symbol") == benchmark
    benchmark_closes = _get_symbol_closes(ticks.where(is_benchmark)).selectExpr(
        "day", "price AS benchmark"
    )
    paired_returns = (
        _get_symbol_closes(ticks.where(~is_benchmark))
        .join(benchmark_closes, "day")
        .withColumns(
            {"y": log_return("symbol", "price"), "x": log_return("symbol", "benchmark")}
        )
    )
    slope = F.when(
        is_non_constant("x"), F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    )
    fitted = paired_returns.groupBy("symbol").agg(
        F.count("x").alias("observations"),
        slope.alias("hedge_ratio"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
        (correlation("x", "y") ** 2).alias("r_squared"),
    )
    return fitted.where("observations >= 3 AND hedge_ratio IS NOT NULL")


def forecast_closes(
    ticks: DataFrame,
    start_date: date,
    min_history: int = 20,
    scale_lookback: int = 10,
    quantile_lookback: int = 250,
) -> DataFrame:
    """Return each close from `start_date` on, with its forecast and a 90% prediction interval.

    The forecast is the previous close. To account for volatility clustering, the interval is
    scaled by the median of the last `scale_lookback` absolute daily log returns, and by the square
    root of the days since that close. Its half-width in those units is the 90th percentile of the
    last `quantile_lookback` standardized absolute returns. Only symbols with at least `min_history`
    closes before `start_date` are forecast.
    """
    symbol_window = daily_window("symbol")

    def trailing_quantile(column: str, window_size: int, quantile: float) -> Column:
        trailing_window = symbol_window.rowsBetween(-window_size, -1)
        sample_size = F.count(column).over(trailing_window)
        rank = F.least(sample_size, F.ceil(quantile * (sample_size + 1)))
        return F.get(
            F.sort_array(F.collect_list(column).over(trailing_window)), rank - 1
        )

    history_count = F.count_if(F.col("day") < start_date).over(
        Window.partitionBy("symbol")
    )
    interval_factor = F.exp(
        F.least(
            F.expr("coalesce(bound * scale * horizon, 0)"), F.lit(_MAX_LOG_HALF_WIDTH)
        )
    )
    return (
        _get_symbol_closes(ticks)
        .withColumn("forecast", F.lag("price").over(symbol_window))
        .withColumn(
            "horizon", F.sqrt(F.datediff("day", F.lag("day").over(symbol_window)))
        )
        .withColumn("move", F.expr("abs(ln(price / forecast)) / horizon"))
        .withColumn("scale", trailing_quantile("move", scale_lookback, 0.5))
        .withColumn("surprise", F.try_divide("move", "scale"))
        .withColumns(
            {
                "bound": trailing_quantile("surprise", quantile_lookback, 0.9),
                "known": history_count,
            }
        )
        .where((F.col("day") >= start_date) & (F.col("known") >= min_history))
        .select(
            "symbol",
            "day",
            F.col("price").alias("close_price"),
            "forecast",
            (F.col("forecast") / interval_factor).alias("lower_bound"),
            (F.col("forecast") * interval_factor).alias("upper_bound"),
        )
    )
