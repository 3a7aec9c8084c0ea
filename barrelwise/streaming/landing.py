"""Ingest volume files and price ticks into date-partitioned landing folders exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.functions.times import truncate_to_seconds
from barrelwise.plans.feeds.decode import (
    ARRIVAL_ORDER,
    REJECT_SCHEMA,
    decode,
    get_rejected_messages,
)
from barrelwise.plans.volumes.records import (
    VolumeMode,
    prepare_for_landing,
    landed_schema,
)
from barrelwise.sources.landed import (
    LEGACY_TICK_LAYOUT,
    LEGACY_VOLUME_LAYOUT,
    LandedFolder,
)
from barrelwise.sources.stored import AppendTable
from barrelwise.sources.tables import SCHEMAS
from barrelwise.sources.topics import Topic
from barrelwise.streaming.drop_folder import DropFolder
from barrelwise.streaming.runner import HALF_HOURLY, start_foreach_batch, await_queries
from barrelwise.workspace import cached


def land_volumes(
    spark: SparkSession,
    input_folder: str,
    output: LandedFolder,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    mode: VolumeMode = VolumeMode.EXACT,
    header: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Watch a folder of volume CSV files and ingest every record, including malformed ones.

    If `header` is false, header lines are ingested as data. The legacy layout stores integers, so
    appending to an output in that layout always uses `VolumeMode.STRICT`.
    """
    output = output.with_fixed_layout(spark, landed_schema(mode))
    if output.layout == LEGACY_VOLUME_LAYOUT:
        mode = VolumeMode.STRICT

    def write_batch(records: DataFrame, load_id: str) -> None:
        output.append(prepare_for_landing(records, mode), load_id)

    return DropFolder(input_folder, header, files_per_batch).watch(
        spark, write_batch, checkpoint, trigger
    )


def land_ticks(
    spark: SparkSession,
    source: Topic,
    output: LandedFolder,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Ingest valid ticks from the topic and write raw rejected messages to Parquet.

    Quotes and policy-rate records are skipped. Each batch is fetched and decoded once.
    """
    output = output.with_fixed_layout(spark, SCHEMAS["price_ticks"])
    rejects_table = AppendTable(rejects_folder, REJECT_SCHEMA)

    def write_batch(messages: DataFrame, load_id: str) -> None:
        rejected_payload = F.when(
            F.col("route") == "rejects", F.col("msg_value")
        ).alias("msg_value")
        required_cols = (
            *ARRIVAL_ORDER,
            "shape",
            "route",
            "reason",
            "msg_key",
            rejected_payload,
            "symbol",
            "ts",
            "value",
        )
        decoded = decode(messages).where("shape NOT IN ('fx', 'policy')")
        with cached(decoded.select(*required_cols)) as ticks_and_rejects:
            ticks = ticks_and_rejects.where("route = 'ticks'").selectExpr(
                "symbol", "ts", "value AS price"
            )
            output.append(ticks, load_id)
            rejects_table.write(
                get_rejected_messages(ticks_and_rejects, "tick"), load_id
            )

    return start_foreach_batch(source.stream(spark), write_batch, checkpoint, trigger)


def append_to_legacy_archives(
    spark: SparkSession,
    volume_archive: str,
    tick_archive: str,
    input_folder: str,
    source: Topic,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> None:
    """Append incoming volume files and ticks to the two legacy archives, preserving their layouts."""
    volume_output, tick_output = _legacy_archives(volume_archive, tick_archive)
    volume_query = land_volumes(
        spark, input_folder, volume_output, f"{checkpoint}/volumes", trigger
    )
    try:
        await_queries(
            volume_query,
            land_ticks(
                spark,
                source,
                tick_output,
                rejects_folder,
                f"{checkpoint}/ticks",
                trigger,
            ),
        )
    finally:
        volume_query.stop()


def read_legacy_archives(
    spark: SparkSession, volume_archive: str, tick_archive: str
) -> DataFrame:
    """Union all rows of both archives, tagged by `feed`, with timestamps truncated to seconds."""
    schema = "ts timestamp, volume int, province string, price double"
    volumes, ticks = (
        archive.read(spark, schema).select(F.lit(feed).alias("feed"), "*")
        for feed, archive in zip(
            ("volume", "tick"), _legacy_archives(volume_archive, tick_archive)
        )
    )
    return volumes.union(ticks).withColumn("ts", truncate_to_seconds(F.col("ts")))


def _legacy_archives(
    volume_archive: str, tick_archive: str
) -> tuple[LandedFolder, LandedFolder]:
    return LandedFolder(volume_archive, layout=LEGACY_VOLUME_LAYOUT), LandedFolder(
        tick_archive, layout=LEGACY_TICK_LAYOUT
    )
