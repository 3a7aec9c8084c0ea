"""Build a single policy-rate history from overlapping crawls.

Records are first deduplicated to one decision per date. The unpartitioned windows run over that
result, so their size is bounded by the number of dates, regardless of how many pages were crawled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.operators.ranking import last_per_key
from barrelwise.plans.market import filter_valid_rates
from barrelwise.plans.pages.extract import POLICY_CONTAINER, extract_policy_decisions
from barrelwise.sources.stored import MergeTable


def deduplicate_decisions(decisions: DataFrame) -> DataFrame:
    """Keep the most recently fetched decision per date, so later crawls correct earlier errors."""
    return last_per_key(
        decisions, ["decision_date"], ["fetched_at", "page_id", "row_no"]
    )


def build_rate_periods(decisions: DataFrame) -> DataFrame:
    """Collapse consecutive decisions with the same rate into validity periods.

    Expects the output of `deduplicate_decisions`. `valid_to` is exclusive, and null for the
    latest period.
    """
    date_window = Window.orderBy("decision_date")
    numbered = decisions.withColumns(
        {
            "change_pct": F.col("rate_pct") - F.lag("rate_pct").over(date_window),
            "remaining": F.count("*").over(Window.orderBy(F.desc("decision_date"))),
        }
    )
    return numbered.where("change_pct IS NULL OR change_pct <> 0").select(
        F.col("decision_date").alias("valid_from"),
        F.lead("decision_date").over(date_window).alias("valid_to"),
        "rate_pct",
        (F.col("remaining") - F.lead("remaining", 1, 0).over(date_window)).alias(
            "decisions"
        ),
        "change_pct",
    )


@dataclass(frozen=True)
class PolicyHistory:
    """Persisted rate periods and the decisions table used to rebuild them after each crawl."""

    path: str

    @property
    def decisions(self) -> MergeTable:
        return MergeTable(
            f"{self.path}/decisions",
            "decision_date date, rate_pct double, fetched_at timestamp, page_id bigint, row_no int",
        )

    @property
    def periods(self) -> MergeTable:
        return MergeTable(
            f"{self.path}/periods",
            "valid_from date, valid_to date, rate_pct double, decisions bigint, change_pct double",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.periods.read(spark)

    def load_crawl(
        self, pages: DataFrame, container_id: str = POLICY_CONTAINER
    ) -> None:
        """Upsert a crawl's decisions and rebuild the periods. Idempotent and order-independent."""
        spark = pages.sparkSession
        self.decisions.merge(
            deduplicate_decisions(extract_policy_decisions(pages, container_id)),
            lambda existing, updates: deduplicate_decisions(
                existing.unionByName(updates)
            ),
        )
        self.periods.snapshot(spark).replace(
            [], build_rate_periods(self.decisions.read(spark))
        )


def compute_currency_response(
    pages: DataFrame, midrates: DataFrame, days: int = 7
) -> DataFrame:
    """Compare each currency's mean rate over the `days` before and after each policy-rate change.

    The decision date is included in the period after the change.
    """
    changes = build_rate_periods(
        deduplicate_decisions(extract_policy_decisions(pages))
    ).where("change_pct IS NOT NULL")
    event_window_dates = changes.selectExpr(
        "valid_from AS decision_date",
        "change_pct",
        f"explode(sequence(valid_from - {days}, valid_from + {days - 1})) AS day",
    )
    daily_rate_totals = (
        filter_valid_rates(midrates)
        .distinct()
        .groupBy("curr", F.to_date("ts").alias("day"))
        .agg(F.sum("midrate").alias("total"), F.count("*").alias("n"))
    )
    mean_template = "sum(total) FILTER (WHERE {0}) / sum(n) FILTER (WHERE {0})"
    mean_rates = (
        daily_rate_totals.join(event_window_dates, "day")
        .groupBy("decision_date", "curr", "change_pct")
        .agg(
            F.expr(mean_template.format("day < decision_date")).alias("mean_before"),
            F.expr(mean_template.format("day >= decision_date")).alias("mean_after"),
        )
    )
    return mean_rates.dropna().withColumn(
        "ratio", F.col("mean_after") / F.col("mean_before")
    )
