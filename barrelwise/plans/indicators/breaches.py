"""Breach analysis over the full history of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.times import month_start
from barrelwise.operators.slices import RunningAggregate, Slices
from barrelwise.plans.indicators.rules import (
    READING_ORDER,
    has_floor,
    is_breach,
    flag_breaches,
    filter_valid_readings,
    filter_timestamped_readings,
)
from barrelwise.workspace import materialize

BACKTEST_PERCENTAGES = (90, 95, 100, 105, 110)


def with_breach_run_ids(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Flag breaches and add `run`, the count of earlier non-breaching readings (null if none).

    Consecutive breaches and the non-breaching reading that ends them share the same `run`.
    """
    slices = Slices.plan(
        filter_timestamped_readings(readings), ["kri_id"], READING_ORDER
    )
    prior_non_breaches = RunningAggregate("sum", F.when(~F.col("breach"), 1), "before")
    return slices.with_running(flag_breaches(readings, rules), run=prior_non_breaches)


def find_breach_episodes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find runs of consecutive breaches, numbered per indicator, with their end and worst value."""
    runs = (
        with_breach_run_ids(readings, rules)
        .groupBy("kri_id", "run", has_floor().alias("has_floor"))
        .agg(
            F.expr("min(ts) FILTER (WHERE breach)").alias("started_at"),
            F.expr("max(ts) FILTER (WHERE breach)").alias("last_breach_at"),
            F.count_if("breach").alias("readings"),
            F.when(has_floor(), F.min("value"))
            .otherwise(F.max("value"))
            .alias("worst_value"),
            F.expr("min(ts) FILTER (WHERE NOT breach)").alias("recovered_at"),
        )
    )
    episodes = materialize(runs.where("readings > 0"))
    return (
        Slices.plan(episodes, ["kri_id"], ["run"])
        .with_running(episodes, episode=RunningAggregate("sum", F.lit(1)))
        .select(
            "kri_id", "episode", *episodes.drop("kri_id", "run", "has_floor").columns
        )
    )


def build_city_scorecard(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return breach counts and the most frequently breached indicator per city and month."""
    indicator_counts = (
        flag_breaches(readings, rules)
        .groupBy("city", month_start(F.col("ts")).alias("month_start"), "kri_id")
        .agg(F.count("*").alias("n"), F.count_if("breach").alias("breached"))
    )
    most_breached = F.min(
        F.when(F.col("breached") > 0, F.struct(-F.col("breached"), "kri_id"))
    )
    return indicator_counts.groupBy("city", "month_start").agg(
        F.sum("n").alias("readings"),
        F.sum("breached").alias("breaches"),
        (F.sum("breached") / F.sum("n")).alias("breach_rate"),
        F.count("*").alias("indicators"),
        F.count_if(F.col("breached") > 0).alias("breached_indicators"),
        most_breached["kri_id"].alias("worst_kri_id"),
    )


def backtest_thresholds(
    readings: DataFrame,
    rules: DataFrame,
    percentages: Sequence[int] = BACKTEST_PERCENTAGES,
) -> DataFrame:
    """Count breaches and alerts per indicator with its threshold scaled to each percentage.

    An alert is a breach whose previous reading was not a breach. Readings are sorted once, before
    being exploded across the trial thresholds.
    """
    trial_threshold = F.col("trial_threshold")
    breach = is_breach(F.col("value"), trial_threshold)
    previous_breach = is_breach(F.col("previous.value"), trial_threshold)
    return (
        Slices.plan(filter_timestamped_readings(readings), ["kri_id"], READING_ORDER)
        .with_previous(flag_breaches(readings, rules), "value")
        .withColumn("pct", F.explode(F.lit(list(percentages))))
        .withColumn(
            "trial_threshold", F.expr("if(pct = 100, threshold, threshold * pct / 100)")
        )
        .groupBy("kri_id", "pct", "trial_threshold")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(breach).alias("breaches"),
            F.count_if(breach & ~previous_breach).alias("alerts"),
        )
    )


def calibrate_thresholds(
    readings: DataFrame, rules: DataFrame, breach_rate: float = 0.05
) -> DataFrame:
    """Suggest a threshold per rule: a past value that about `breach_rate` of readings breach."""
    tails = F.percentile_approx(
        "value", [breach_rate, 1 - breach_rate], accuracy=2000
    ).alias("tails")
    stats = (
        filter_valid_readings(readings)
        .groupBy("kri_id")
        .agg(F.count("*").alias("readings"), tails)
    )
    return stats.join(rules, "kri_id").select(
        "kri_id",
        "threshold",
        "readings",
        F.when(has_floor(), "low").otherwise("high").alias("side"),
        F.when(has_floor(), F.col("tails")[0])
        .otherwise(F.col("tails")[1])
        .alias("suggested"),
    )
