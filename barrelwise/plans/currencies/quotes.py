"""Reports on two-sided quotes extracted from exchange-rate pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.numbers import to_double
from barrelwise.functions.text import trim_white_space
from barrelwise.operators.ranking import last_per_key
from barrelwise.plans.pages.extract import filter_accepted, fx_quotes


def _priced_quotes(fx_pages: DataFrame) -> DataFrame:
    quotes = filter_accepted(fx_quotes(fx_pages)).where("sell > 0 AND buy > 0")
    return quotes.withColumn("day", F.to_date("fetched_at"))


def spreads(fx_pages: DataFrame) -> DataFrame:
    """Compute daily spreads per currency in basis points.

    Crossed quotes are counted but excluded from the spread statistics.
    """
    spread_bps = F.expr("if(sell >= buy, 10000 * (sell - buy) / mid_rate, NULL)")
    return (
        _priced_quotes(fx_pages)
        .groupBy("currency", "day")
        .agg(
            F.count("*").alias("quotes"),
            F.expr("count_if(sell < buy)").alias("crossed"),
            F.min(spread_bps).alias("min_spread"),
            F.avg(spread_bps).alias("mean_spread"),
            F.max(spread_bps).alias("max_spread"),
        )
    )


def cross_rates(fx_pages: DataFrame) -> DataFrame:
    """Compute daily cross rates from each currency's last per-unit quote of the day.

    Quotes are deduplicated to one per currency and date before the self-join, so the join produces
    only the output rows and does not grow with the number of pages.
    """
    unit = to_double(trim_white_space(F.col("unit")))
    order_by = ["fetched_at", "page_id", "row_no"]
    unit_rates = (
        _priced_quotes(fx_pages)
        .where(unit > 0)
        .select("day", "currency", *order_by, (F.col("mid_rate") / unit).alias("rate"))
    )
    closing_rates = last_per_key(unit_rates, ["day", "currency"], order_by)
    base = closing_rates.selectExpr(
        "day", "currency AS base_currency", "rate AS base_rate"
    )
    quote = closing_rates.selectExpr(
        "day", "currency AS quote_currency", "rate AS quote_rate"
    )
    pairs = base.join(quote, "day").where("base_currency <> quote_currency")
    return pairs.selectExpr(
        "day", "base_currency", "quote_currency", "base_rate / quote_rate AS cross_rate"
    )
