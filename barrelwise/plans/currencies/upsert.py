"""A mid-rate table keyed by currency and capture time, with upserts from the feed topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.plans.currencies.rates import is_complete
from barrelwise.plans.feeds.decode import ARRIVAL_ORDER, get_valid_quotes
from barrelwise.sources.stored import AppendTable, MergeTable
from barrelwise.sources.tables import SCHEMAS

_MERGE_KEYS = ("curr", "ts")
_QUOTE_SCHEMA = "struct<appended_at timestamp, partition_id bigint, msg_offset bigint, mid_rate double>"


@dataclass(frozen=True)
class KeyedMidrates:
    """A mid-rate table that stores each key's initial rate and most recently received quote.

    Arrival metadata is stored with each quote, so merges are idempotent and tolerate out-of-order
    messages. Only the partitions (by `month`, `week` or `day`) with incoming quotes are
    rewritten.
    """

    path: str
    period: str = "month"

    @property
    def table(self) -> MergeTable:
        schema = f"curr string, ts timestamp, old_midrate double, quote {_QUOTE_SCHEMA}"
        return MergeTable(
            f"{self.path}/rates", schema, f"date(date_trunc('{self.period}', ts))"
        )

    @property
    def set_aside(self) -> AppendTable:
        return AppendTable(f"{self.path}/set_aside", SCHEMAS["midrates"])

    def initialize(self, midrates: DataFrame) -> None:
        """Load the initial rates, unless the table is already initialized.

        Incomplete rows are quarantined, and duplicate keys keep their highest rate.
        """
        snapshot = self.table.snapshot(midrates.sparkSession)
        if snapshot.version == 0:
            self.set_aside.write(midrates.where(~is_complete()), "initial")
            grouped = midrates.where(is_complete()).groupBy(*_MERGE_KEYS)
            snapshot.replace([], grouped.agg(F.max("midrate").alias("old_midrate")))

    def upsert(self, messages: DataFrame) -> None:
        """Upsert the valid quotes from `messages`."""
        incoming = (
            get_valid_quotes(messages)
            .groupBy(F.col("currency").alias("curr"), F.col("captured_at").alias("ts"))
            .agg(F.max(F.struct(*ARRIVAL_ORDER, "mid_rate")).alias("quote"))
        )
        self.table.merge(incoming, _merge_latest_quote)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each key's current rate, initial rate and merge `action`."""
        action = (
            F.when(F.isnull("quote"), "kept")
            .when(F.isnull("old_midrate"), "inserted")
            .when(F.col("quote.mid_rate") == F.col("old_midrate"), "unchanged")
            .otherwise("updated")
        )
        midrate = F.coalesce("quote.mid_rate", "old_midrate").alias("midrate")
        return self.table.read(spark).select(
            *_MERGE_KEYS, midrate, "old_midrate", action.alias("action")
        )


def _merge_latest_quote(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    grouped = stored.unionByName(incoming, allowMissingColumns=True).groupBy(
        *_MERGE_KEYS
    )
    return grouped.agg(
        F.max("old_midrate").alias("old_midrate"), F.max("quote").alias("quote")
    )
