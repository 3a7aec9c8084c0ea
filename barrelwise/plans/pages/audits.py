"""Data quality checks for fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions import markup
from barrelwise.functions.times import parse_long_date, truncate_to_seconds
from barrelwise.operators.joins import as_of_join
from barrelwise.plans.feeds.decode import valid_ticks
from barrelwise.plans.market import usable_ticks
from barrelwise.plans.pages import extract
from barrelwise.workspace import materialize


def audit_page_layouts(
    fx_pages: DataFrame, policy_pages: DataFrame, quote_pages: DataFrame
) -> DataFrame:
    """Count pages per source and day that are blank, contain the expected element or lack it."""
    html = F.col("html")

    def classify_pages(source: str, pages: DataFrame, element: Column) -> DataFrame:
        return pages.select(
            F.lit(source).alias("source"),
            F.to_date("fetched_at").alias("day"),
            F.when(extract.is_blank(html), "blank")
            .when(element.isNotNull(), "matched")
            .otherwise("unmatched")
            .alias("outcome"),
        )

    fx = classify_pages(
        "fx", fx_pages, markup.extract_first_table(html, extract.FX_CONTAINER)
    )
    policy = classify_pages(
        "policy",
        policy_pages,
        markup.extract_first_table(html, extract.POLICY_CONTAINER),
    )
    quote = classify_pages(
        "quote",
        quote_pages,
        markup.extract_span_text_by_class(html, extract.PRICE_CLASS),
    )
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("blank", "matched", "unmatched")
    )
    grouped = fx.union(policy).union(quote).groupBy("source", "day")
    return grouped.agg(F.count("*").alias("fetched"), *counts)


def audit_caption_staleness(fx_pages: DataFrame, max_age_days: int = 1) -> DataFrame:
    """Flag stale exchange-rate pages by comparing the caption date with the fetch date."""
    captions = extract.extract_fx_captions(fx_pages).select(
        "page_id",
        "caption",
        parse_long_date(F.col("caption")).alias("caption_date"),
        truncate_to_seconds(F.col("fetched_at")).alias("captured_at"),
    )
    age_days = F.datediff("captured_at", "caption_date")
    return captions.withColumns(
        {"age_days": age_days, "stale": age_days > max_age_days}
    )


def compare_quotes_to_feed(
    quote_pages: DataFrame,
    messages: DataFrame,
    tolerance: float = 0.02,
    max_age_seconds: int = 3600,
) -> DataFrame:
    """Compare each scraped price with the symbol's latest live feed tick as of the fetch time.

    `diverges` flags relative differences above `tolerance` and is null without a recent tick.
    The sources are independent, so a divergence suggests a wrong page element or a bad tick.
    """
    scraped_ticks = extract.page_ticks(quote_pages).where("price > 0")
    feed_ticks = usable_ticks(valid_ticks(messages)).toDF(
        "symbol", "feed_ts", "feed_price"
    )
    # Materialize both inputs: they are expensive to parse and the join scans them several times.
    join_inputs = materialize(
        scraped_ticks.select("page_id", "symbol", "ts", "price")
    ), materialize(feed_ticks)
    is_recent = F.unix_seconds("ts") - F.unix_seconds("feed_ts") <= max_age_seconds
    deviation = F.col("price") / F.col("feed_price") - 1
    return as_of_join(*join_inputs, "ts", "feed_ts", ["symbol"]).withColumns(
        {
            "deviation": deviation,
            "diverges": F.when(is_recent, F.abs(deviation) > tolerance),
        }
    )
