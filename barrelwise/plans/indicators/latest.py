"""Latest readings and current status of indicators."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.numbers import is_finite
from barrelwise.operators.joins import lookup_join
from barrelwise.operators.ranking import last_per_key, latest_first_order, top_n_per_key
from barrelwise.plans.indicators.rules import READING_ORDER, is_breach
from barrelwise.workspace import materialize

HISTORY_LENGTH = 10


def latest_readings(readings: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return each indicator's latest `n` readings, valid or not, with a 1-based `recency` rank."""
    keyed_readings = readings.where("kri_id IS NOT NULL")
    ranked = top_n_per_key(
        keyed_readings, ["kri_id"], latest_first_order("reading_id"), n, "recency"
    )
    return ranked.select("kri_id", "recency", "reading_id", "ts", "value", "city")


def get_latest_reading_per_indicator(readings: DataFrame) -> DataFrame:
    """Return each indicator's latest reading, even if its value is null."""
    return last_per_key(readings.where("kri_id IS NOT NULL"), ["kri_id"], READING_ORDER)


def flag_current_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each indicator's latest reading to its rule and add a `breach` flag."""
    joined = get_latest_reading_per_indicator(readings.drop("city")).join(
        rules, "kri_id", "left"
    )
    breach = is_breach(F.col("value"), F.col("threshold")).alias("breach")
    return joined.select(
        "kri_id", "reading_id", "ts", "value", "threshold", "kri_type", breach
    )


def with_history(
    entries: DataFrame, readings: DataFrame, n: int = HISTORY_LENGTH
) -> DataFrame:
    """Left join entries to their indicator's `latest_readings`. Unmatched entries get recency 0."""
    history = latest_readings(readings, n).selectExpr(
        "kri_id", "recency", "reading_id", "ts AS reading_ts", "value AS reading_value"
    )
    joined = lookup_join(
        entries.select("entry_id", "kri_id"), materialize(history), ["kri_id"], "left"
    )
    return joined.fillna({"recency": 0}).select(
        "entry_id", "recency", "kri_id", "reading_id", "reading_ts", "reading_value"
    )


def find_unmonitored_indicators(
    readings: DataFrame,
    rules: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Find indicators with no rule, no threshold, no readings or only stale readings.

    The first problem that applies, in that order, is reported.
    """
    is_valid = is_finite(F.col("value")) & (F.col("ts") <= as_of)
    by_indicator = readings.where("kri_id IS NOT NULL").groupBy("kri_id")
    last_seen = by_indicator.agg(F.max(F.when(is_valid, F.col("ts"))).alias("last_ts"))
    problem = (
        F.when(F.isnull("has_rule"), "no_rule")
        .when(F.isnull("threshold") | F.isnan("threshold"), "no_threshold")
        .when(F.isnull("last_ts"), "no_readings")
        .when(F.col("last_ts") < as_of - max_age, "silent")
    )
    return (
        last_seen.join(rules.withColumn("has_rule", F.lit(True)), "kri_id", "full")
        .select("kri_id", problem.alias("problem"), "last_ts", "recipient")
        .where("problem IS NOT NULL")
    )
