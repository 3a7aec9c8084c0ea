"""Threshold rules and breach detection for indicator readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.numbers import is_finite
from barrelwise.operators.joins import lookup_join

# Rule type whose threshold is a lower bound. Any other value, including null, means an upper bound.
HIGHER_BETTER = "Higher Better"
READING_ORDER = ("ts", "reading_id")


def has_floor() -> Column:
    return F.col("kri_type").eqNullSafe(HIGHER_BETTER)


def is_breach(value: Column, threshold: Column) -> Column:
    """Check whether `value` reaches or crosses `threshold` in the direction set by `kri_type`.

    Returns false if either is null or NaN. The NaN check is needed because Spark orders NaN last.
    """
    breached = F.when(has_floor(), value <= threshold).otherwise(value >= threshold)
    return F.coalesce(breached & ~F.isnan(value) & ~F.isnan(threshold), F.lit(False))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `kri_id` and a finite value."""
    return readings.where(F.isnotnull("kri_id") & is_finite(F.col("value")))


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Keep readings that pass `filter_valid_readings` and have a non-null timestamp."""
    return filter_valid_readings(readings).where("ts IS NOT NULL")


def flag_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Join valid timestamped readings to rules with a finite threshold and add a `breach` flag."""
    valid_rules = rules.where(is_finite(F.col("threshold"))).select(
        "kri_id", "threshold", "kri_type"
    )
    with_rule = lookup_join(
        filter_timestamped_readings(readings), valid_rules, ["kri_id"]
    )
    return with_rule.withColumn("breach", is_breach(F.col("value"), F.col("threshold")))
