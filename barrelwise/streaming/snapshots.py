"""Deduplicate currency snapshots that are resent hourly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barrelwise.operators.ranking import first_per_key
from barrelwise.plans.feeds.decode import ARRIVAL_ORDER, get_valid_quotes
from barrelwise.sources.stored import MergeTable
from barrelwise.sources.topics import Topic
from barrelwise.streaming.runner import HALF_HOURLY, start_incremental_reduce

_QUOTE_KEY = ["currency", "captured_at"]


def read_unique_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshot_table(folder).read(spark).drop("appended_at")


def keep_unique_quotes(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Store the earliest copy of each quote by topic arrival order, regardless of read order.

    The target table serves as the deduplication state, so duplicates are detected however late
    they arrive. Each batch reads only the date partitions it touches.
    """

    def deduplicate(quotes: DataFrame) -> DataFrame:
        return first_per_key(quotes, _QUOTE_KEY, ARRIVAL_ORDER)

    quotes = get_valid_quotes(source.stream(spark))
    return start_incremental_reduce(
        quotes, deduplicate, _snapshot_table(folder), checkpoint, trigger
    )


def _snapshot_table(folder: str) -> MergeTable:
    return MergeTable(
        folder,
        "currency string, captured_at timestamp, mid_rate double,"
        " appended_at timestamp, partition_id bigint, msg_offset bigint",
        part="to_date(captured_at)",
    )
