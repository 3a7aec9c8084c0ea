"""Sort and export records by ascending volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.operators.ranking import with_global_row_number, top_n
from barrelwise.plans.volumes.records import VolumeMode, cast_volumes

ORDER = ("volume", "ts_text", "province", "city")


def truncate_to_whole_barrels(records: DataFrame) -> DataFrame:
    """Select the `ORDER` columns, truncating volume to an integer and leaving the rest unparsed."""
    volumes = cast_volumes(records, VolumeMode.TRUNCATED)
    return volumes.withColumnRenamed("ts", "ts_text").select(*ORDER)


def smallest(volumes: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` rows with the smallest volumes and their `sort_position`, nulls first.

    Expects the output of `truncate_to_whole_barrels`.
    """
    return top_n(volumes, ORDER, n, "sort_position").select("sort_position", *ORDER)


def list_smallest_volumes(records: DataFrame, n: int = 20) -> DataFrame:
    """List the `n` smallest volumes among `all` rows and among `numeric` (non-null) rows.

    Nulls sort first, so the `all` listing may not contain any numeric volumes.
    """
    volumes = truncate_to_whole_barrels(records)
    all_listing = smallest(volumes, n).select(F.lit("all").alias("listing"), "*")
    numeric_listing = smallest(volumes.where("volume IS NOT NULL"), n).select(
        F.lit("numeric"), "*"
    )
    return all_listing.union(numeric_listing)


def export_sorted(records: DataFrame, output_folder: str) -> DataFrame:
    """Write all records with their `sort_position`, globally sorted in file name order."""
    output_path = f"{output_folder}/by_volume"
    numbered = with_global_row_number(
        truncate_to_whole_barrels(records), ORDER, "sort_position"
    )
    numbered.write.mode("overwrite").parquet(output_path)
    return records.sparkSession.read.schema(numbered.schema).parquet(output_path)
