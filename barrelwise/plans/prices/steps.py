"""Individual steps of the price jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.numbers import price_text
from barrelwise.plans.market import has_valid_price, usable_ticks
from barrelwise.plans.prices.archive import build_tick_messages
from barrelwise.plans.prices.queries import HOURS_OF_2023
from barrelwise.sources.tables import read_table


def symbol_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour of 2023 for every grade that has a price."""
    symbols = (
        usable_ticks(read_table(spark, data_dir, "price_ticks"))
        .select("symbol")
        .distinct()
    )
    return HOURS_OF_2023.expand(symbols).withColumnRenamed("step_start", "hour_start")


def wire_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived price alongside its two-decimal message representation."""
    ticks = read_table(spark, data_dir, "price_ticks").where(has_valid_price())
    return ticks.withColumn("price_text", price_text(F.col("price")))


def tick_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived tick's JSON payload and the symbol used as its message key."""
    return build_tick_messages(read_table(spark, data_dir, "price_ticks")).select(
        "symbol", "message"
    )
