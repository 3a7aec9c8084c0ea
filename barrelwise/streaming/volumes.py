"""Sliding seven-day volume totals per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.operators.ranking import last_per_key
from barrelwise.plans.volumes.records import TOTAL_VOLUME_TYPE, parse_valid_records
from barrelwise.sources.stored import MergeTable
from barrelwise.streaming.drop_folder import DropFolder
from barrelwise.streaming.runner import HALF_HOURLY, start_foreach_batch


def weekly_totals_table(folder: str) -> MergeTable:
    schema = f"window_start date, province string, reports bigint, total_volume {TOTAL_VOLUME_TYPE}"
    return MergeTable(folder, schema, part="trunc(window_start, 'month')")


def compute_weekly_totals(records: DataFrame) -> DataFrame:
    """Aggregate valid records per province over seven-day windows that slide by one day."""
    windows = parse_valid_records(records).groupBy(
        F.window("ts", "7 days", "1 day"), "province"
    )
    totals = windows.agg(
        F.count("*").alias("reports"), F.sum("volume").alias("total_volume")
    )
    return totals.select(
        F.to_date("window.start").alias("window_start"),
        "province",
        "reports",
        "total_volume",
    )


def start_weekly_totals_stream(
    records: DataFrame, folder: str, checkpoint: str, trigger: str = HALF_HOURLY
) -> StreamingQuery:
    """Incrementally update `weekly_totals_table` from a stream of volume records.

    Running totals are held in Spark's state store. No watermark is needed because the state
    grows by only one row per province per day.
    """
    table = weekly_totals_table(folder)

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # A window's report count only increases, so the row with the highest count is the latest.
        return last_per_key(
            existing_df.unionByName(updates_df),
            ["window_start", "province"],
            ["reports"],
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # Do not skip replayed batches: Spark commits its state only when the batch is consumed.
        table.merge(batch_df, upsert)

    return start_foreach_batch(
        compute_weekly_totals(records),
        write_batch,
        checkpoint,
        trigger,
        output_mode="update",
    )


def start_folder_totals_stream(
    spark: SparkSession,
    source: DropFolder,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Incrementally update `weekly_totals_table` from a drop folder, adding each delivery once."""
    table = weekly_totals_table(folder)

    def sum_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("window_start", "province")
            .agg(
                F.sum("reports").alias("reports"),
                F.sum("total_volume").cast(TOTAL_VOLUME_TYPE).alias("total_volume"),
            )
        )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(compute_weekly_totals(batch_df), sum_totals, load_id)

    return source.watch(spark, write_batch, checkpoint, trigger)
