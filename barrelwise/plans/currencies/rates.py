"""Reports on the mid-rates table."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.numbers import is_finite
from barrelwise.operators.grids import TimeGrid
from barrelwise.operators.slices import Slices
from barrelwise.plans.market import filter_valid_rates, is_non_constant


def is_complete() -> Column:
    """Check that a mid-rate row has a currency, a timestamp and a finite rate (zero is allowed)."""
    has_required_fields = (
        F.isnotnull("curr") & F.isnotnull("ts") & F.isnotnull("midrate")
    )
    return has_required_fields & is_finite(F.col("midrate"))


def forward_fill_daily_rates(midrates: DataFrame, first: date, last: date) -> DataFrame:
    """Return each currency's daily closing rate from `first` to `last`, forward-filling gaps."""
    day = timedelta(days=1)
    start, end = (
        datetime.combine(bound, time(), timezone.utc) for bound in (first, last + day)
    )
    deduped = (
        filter_valid_rates(midrates)
        .groupBy("curr", "ts")
        .agg(F.max("midrate").alias("midrate"))
    )
    return (
        TimeGrid(start, end, day)
        .carry_forward(deduped, "curr", "midrate", F.count("*"))
        .selectExpr(
            "curr",
            "to_date(step_start) AS day",
            "midrate",
            "ts AS rate_ts",
            "datediff(step_start, ts) AS age_days",
            "observed AS captures",
        )
    )


def snapshot_completeness(midrates: DataFrame) -> DataFrame:
    """Report each snapshot's row count, rate conflicts and currencies missing since the last."""
    complete_rates = midrates.where(is_complete())
    snapshots = (
        complete_rates.groupBy("ts", "curr")
        .agg(
            F.count("*").alias("copies"),
            is_non_constant("midrate").alias("conflicting"),
        )
        .groupBy("ts")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("currencies"),
            F.count_if("conflicting").alias("conflicts"),
            F.sort_array(F.collect_list("curr")).alias("codes"),
        )
    )
    missing_codes = F.coalesce(F.array_except("previous.codes", "codes"), F.array())
    return (
        Slices.plan(complete_rates, [], ["ts"])
        .with_previous(snapshots, "codes")
        .select(
            "ts",
            "stored_rows",
            "currencies",
            "conflicts",
            missing_codes.alias("missing"),
        )
    )
