"""Tick archive maintenance: compaction, backfill and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.functions.numbers import price_text
from barrelwise.functions.payloads import encode_tick_payload
from barrelwise.functions.times import (
    MICROS_PER_HOUR,
    date_partition_columns,
    period_start,
    format_wire_time,
)
from barrelwise.operators.ranking import first_per_key
from barrelwise.plans.market import has_valid_price, usable_ticks
from barrelwise.plans.pages.extract import page_ticks
from barrelwise.sources.landed import DATE_COLUMNS, LandedFolder
from barrelwise.sources.stored import MergeTable
from barrelwise.sources.tables import SCHEMAS, read_parquet
from barrelwise.sources.topics import Topic, to_envelopes
from barrelwise.workspace import materialize

TICK_SCHEMA = SCHEMAS["price_ticks"]


class CompactionError(RuntimeError):
    """Raised when the compacted files fail row count reconciliation against the landed data."""


def compacted_table(path: str) -> MergeTable:
    """Return the date-partitioned table of distinct ticks, with source row counts in `copies`."""
    schema = f"{TICK_SCHEMA}, copies bigint, year int, month int, day int"
    return MergeTable(path, schema, part="to_date(ts)")


def compact_ticks(landed_ticks: DataFrame, output_dir: str) -> None:
    """Deduplicate landed ticks and overwrite their date partitions in the `compacted_table`.

    The new files are read back and committed only if their `copies` sum to the source row count
    for each date. Landed files are never modified, so an interrupted or failed run can be retried.
    """
    ticks = landed_ticks.select("symbol", "ts", "price").withColumns(
        date_partition_columns(F.col("ts"))
    )
    deduplicated = ticks.groupBy(*ticks.columns).agg(F.count("*").alias("copies"))

    def validate_row_counts(written: DataFrame) -> None:
        negated_source_counts = ticks.select(*DATE_COLUMNS, F.lit(-1))
        signed_counts = written.select(*DATE_COLUMNS, "copies").union(
            negated_source_counts
        )
        count_diffs = signed_counts.groupBy(*DATE_COLUMNS).agg(
            F.sum("copies").alias("surplus")
        )
        if mismatches := count_diffs.where("surplus <> 0").take(5):
            raise CompactionError(f"row counts differ, for example: {mismatches}")

    compacted_table(output_dir).snapshot(ticks.sparkSession).replace(
        [], deduplicated, verify=validate_row_counts
    )


def run_compaction(
    spark: SparkSession, source: LandedFolder, output_dir: str
) -> DataFrame:
    """Compact all ticks in a landing folder and return the compacted table."""
    compact_ticks(source.read(spark, TICK_SCHEMA), output_dir)
    return compacted_table(output_dir).read(spark)


def find_missing_ticks(ticks: DataFrame, quote_pages: DataFrame) -> DataFrame:
    """Return the earliest valid page quote for each symbol and clock hour with no usable tick."""
    key_columns = ["symbol", "hour_start"]
    hour_start = period_start(F.col("ts"), MICROS_PER_HOUR).alias("hour_start")
    candidates = page_ticks(quote_pages).where("price > 0")
    earliest = first_per_key(
        candidates.select("symbol", hour_start, "fetched_at", "page_id", "ts", "price"),
        key_columns,
        ["fetched_at", "page_id"],
    )
    existing_hours = usable_ticks(ticks).select("symbol", hour_start).distinct()
    return earliest.drop("fetched_at").join(existing_hours, key_columns, "left_anti")


def backfill(archive_dir: str, quote_pages: DataFrame) -> DataFrame:
    """Append the ticks from `find_missing_ticks` to a Parquet archive and return them.

    Hours that already have a usable tick are skipped, so an interrupted run can be retried safely.
    """
    existing = read_parquet(quote_pages.sparkSession, archive_dir, "price_ticks")
    new_ticks = materialize(find_missing_ticks(existing, quote_pages))
    new_ticks.select(existing.columns).write.mode("append").parquet(archive_dir)
    return new_ticks


def build_tick_messages(ticks: DataFrame) -> DataFrame:
    """Serialize ticks with a timestamp and valid price in the live feed format. Symbol may be null."""
    formatted = ticks.where(has_valid_price()).select(
        "symbol",
        format_wire_time(F.col("ts")).alias("time_text"),
        price_text(F.col("price")).alias("price_text"),
    )
    return formatted.withColumn(
        "message", encode_tick_payload(F.col("time_text"), F.col("price_text"))
    )


def republish(ticks: DataFrame, destination: Topic, load: str) -> DataFrame:
    """Publish the messages from `build_tick_messages`, keyed by symbol, and return them."""
    messages = build_tick_messages(ticks)
    destination.publish(to_envelopes(messages, "message", key="symbol"), load)
    return messages
