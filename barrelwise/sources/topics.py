"""Message topics backed by Kafka or by a directory of Parquet files.

Both expose messages with the `feed_messages` schema: `partition_id`, `msg_offset`,
`appended_at`, `msg_key` and `msg_value`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise import filesystem
from barrelwise.session import (
    get_max_messages_per_batch,
    get_kafka_options,
    set_utc_timezone,
)
from barrelwise.sources.tables import read_parquet, stream_parquet

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_SEGMENT = 2**33


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offsets."""

    def stream_since(
        self, spark: SparkSession, start_time: datetime, notes: str
    ) -> DataFrame:
        """Stream messages after each partition's last offset as of `start_time`.

        Only the stream's first run sets the offsets. They may be saved in the `notes` directory.
        """

    def publish(self, messages: DataFrame, load: str) -> None:
        """Publish `to_envelopes` output. `load` names the batch and is stable across retries."""


def to_envelopes(
    df: DataFrame, value: Column | str, key: Column | str | None = None
) -> DataFrame:
    """Encode string columns as UTF-8 `msg_key` and `msg_value` for publishing."""
    return (
        df.select(F.lit(None) if key is None else key, value)
        .toDF("msg_key", "msg_value")
        .select(F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary"))
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    Spark's Kafka writer is at-least-once: a retried task may publish duplicate messages.
    """

    servers: str
    name: str
    fail_on_data_loss: bool = False
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.load(format="kafka", **self.read_options()))

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.readStream.load(format="kafka", **self.read_options()))

    def stream_since(
        self, spark: SparkSession, start_time: datetime, notes: str
    ) -> DataFrame:
        return from_kafka(
            spark.readStream.load(format="kafka", **self.read_options(start_time))
        )

    def publish(self, messages: DataFrame, load: str) -> None:
        to_kafka(messages).write.format("kafka").options(**self.write_options()).save()

    def read_options(self, start_time: datetime | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if start_time:
            options["startingTimestamp"] = str(int(start_time.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = "earliest"
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**options, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the `feed_messages` schema."""
    set_utc_timezone(records.sparkSession)
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Map `to_envelopes` output to the columns expected by Spark's Kafka sink."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as a replayable archive or a durable queue between two jobs.

    Each load is committed as a numbered segment directory by a single rename, so consumers never
    see a partial load. Republishing a load is a no-op. Offsets increase across segments but are
    not contiguous. Streams skip expired segments. Concurrent publishers are not supported.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, "feed_messages")

    def stream(self, spark: SparkSession) -> DataFrame:
        filesystem.ensure_exists(spark, self.path)
        return stream_parquet(
            spark,
            self.path,
            "feed_messages",
            self.files_per_batch,
            ignoreMissingFiles=True,
        )

    def stream_since(
        self, spark: SparkSession, start_time: datetime, notes: str
    ) -> DataFrame:
        messages = self.stream(spark)
        version, last_offsets = filesystem.read_latest_commit(spark, notes)
        if not version:
            prior_messages = self.read(spark).where(F.col("appended_at") < start_time)
            # Collects only one row per topic partition.
            last_offsets = dict(
                prior_messages.groupBy("partition_id").max("msg_offset").collect()
            )
            filesystem.write_commit(spark, notes, 1, last_offsets)
        offset_map = F.from_json(F.lit(json.dumps(last_offsets)), "map<string,bigint>")
        last_offset = F.try_element_at(offset_map, F.col("partition_id").cast("string"))
        return messages.where(
            last_offset.isNull() | (F.col("msg_offset") > last_offset)
        )

    def publish(self, messages: DataFrame, load: str) -> None:
        spark = messages.sparkSession
        segments = [
            name.partition("-") for name in filesystem.list_names(spark, self.path)
        ]
        if any(segment_load == load for _, _, segment_load in segments):
            return
        segment_id = 1 + max(
            (int(seq) for seq, _, _ in segments if seq.isdigit()), default=-1
        )
        relative_offset = F.monotonically_increasing_id() % _OFFSETS_PER_SEGMENT
        staging_dir = f"{self.path}/.pending-{uuid.uuid4().hex}"
        messages.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            (relative_offset + segment_id * _OFFSETS_PER_SEGMENT).alias("msg_offset"),
            F.current_timestamp().alias("appended_at"),
            "msg_key",
            "msg_value",
        ).write.parquet(staging_dir)
        filesystem.rename(spark, staging_dir, f"{self.path}/{segment_id:09d}-{load}")


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/topic`, else a `FolderTopic`."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://servers/topic, got {address!r}")
    max_messages = get_max_messages_per_batch(spark)
    options = get_kafka_options(spark)
    return KafkaTopic(servers, name, messages_per_batch=max_messages, options=options)
