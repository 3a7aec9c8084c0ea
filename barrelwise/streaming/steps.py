"""Replay archived data to demonstrate the behavior of the streaming sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.plans.volumes.records import prepare_for_landing, landed_schema
from barrelwise.sources.landed import DATE_COLUMNS, RECORDS_PER_FILE, LandedFolder
from barrelwise.sources.tables import stream_table
from barrelwise.sources.volume_csv import parse_deliveries
from barrelwise.streaming.runner import CATCH_UP, start_foreach_batch, await_queries
from barrelwise.workspace import new_scratch_path


def _land_and_read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "landed_deliveries")
    sink = LandedFolder(f"{scratch_dir}/output")
    records = prepare_for_landing(
        parse_deliveries(stream_table(spark, data_dir, "volume_files"))
    )
    await_queries(
        start_foreach_batch(records, sink.append, f"{scratch_dir}/checkpoint", CATCH_UP)
    )
    return sink.read(spark, landed_schema()).withColumn("path", F.input_file_name())


def landed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived deliveries and return each record with its partition directory."""
    partition_dir = F.regexp_extract(
        "path", r"(year=[^/]+/month=[^/]+/day=[^/]+)/[^/]+\z", 1
    )
    landed_df = _land_and_read_deliveries(spark, data_dir)
    return landed_df.select("ts", "volume", "province", partition_dir.alias("folder"))


def landed_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived deliveries and count records and files over the row limit per date."""
    file_counts = (
        _land_and_read_deliveries(spark, data_dir)
        .groupBy(*DATE_COLUMNS, "path")
        .count()
    )
    return file_counts.groupBy(*DATE_COLUMNS).agg(
        F.sum("count").alias("records"),
        F.count_if(F.col("count") > RECORDS_PER_FILE).alias("oversized_files"),
    )
