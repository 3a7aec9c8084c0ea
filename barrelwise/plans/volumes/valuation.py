"""Valuation of lifted volumes at the benchmark price, in the oil currency and local currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.times import month_start
from barrelwise.plans.market import (
    BENCHMARK,
    get_daily_closes,
    forward_fill_closes,
    get_oil_currency_rates,
    usable_ticks,
)
from barrelwise.plans.volumes.records import daily_totals, parse_valid_records
from barrelwise.workspace import materialize


def compute_daily_valuation(
    records: DataFrame,
    ticks: DataFrame,
    midrates: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Value each province's daily volume at the latest price and exchange rate as of end of day."""
    totals = materialize(daily_totals(parse_valid_records(records)).drop("reports"))
    prices = get_daily_closes(
        usable_ticks(ticks).where(F.col("symbol") == benchmark), [], "price"
    )
    rates = get_daily_closes(get_oil_currency_rates(midrates), [], "midrate")
    return totals.join(forward_fill_closes(totals, prices, rates), "day").selectExpr(
        "*",
        "total_volume * price AS value_dlr",
        "total_volume * price * midrate AS value_local",
    )


def decompose_value_change(
    records: DataFrame,
    ticks: DataFrame,
    midrates: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Split each province's monthly change in local value into volume, price and currency effects.

    Factors are substituted sequentially, so the effects sum exactly to the total change.
    """
    month = month_start(F.col("ts")).alias("month_start")
    volumes = (
        parse_valid_records(records)
        .groupBy("province", month)
        .agg(F.sum("volume").alias("volume"))
    )
    benchmark_ticks = usable_ticks(ticks).where(F.col("symbol") == benchmark).distinct()
    prices = benchmark_ticks.groupBy(month).agg(F.avg("price").alias("price"))
    rates_by_month = get_oil_currency_rates(midrates).distinct().groupBy(month)
    factors = volumes.join(prices, "month_start").join(
        rates_by_month.agg(F.avg("midrate").alias("rate")), "month_start"
    )
    window = Window.partitionBy("province").orderBy("month_start")
    prev_factors = F.lag(F.struct("month_start", "volume", "price", "rate")).over(
        window
    )
    return (
        factors.withColumn("old", prev_factors)
        .where("old.month_start = add_months(month_start, -1)")
        .selectExpr(
            "province",
            "month_start",
            "volume * price * rate AS value_local",
            "(volume - old.volume) * old.price * old.rate AS volume_effect",
            "volume * (price - old.price) * old.rate AS price_effect",
            "volume * price * (rate - old.rate) AS currency_effect",
        )
    )
