"""Policy-rate reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.plans.policy.history import PolicyHistory, compute_currency_response
from barrelwise.sources.tables import read_table, read_tables
from barrelwise.workspace import new_scratch_path


def policy_rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all crawls into a persisted table of policy-rate validity periods."""
    history = PolicyHistory(new_scratch_path(spark, "policy_periods"))
    history.load_crawl(read_table(spark, data_dir, "policy_pages"))
    return history.read(spark)


def policy_change_fx_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each currency's mean mid-rate in the week before and after each policy-rate change."""
    return compute_currency_response(
        *read_tables(spark, data_dir, "policy_pages", "midrates")
    )
