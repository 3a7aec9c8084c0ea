"""Consume a topic starting from the time a consumer joins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barrelwise.plans.feeds.decode import decode_utf8
from barrelwise.sources.topics import Topic
from barrelwise.streaming.runner import HALF_HOURLY, start

_SCHEMA = "partition_id bigint, msg_offset bigint, key_text string, value_text string"


def follow_topic(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    joined_at: datetime | None = None,
) -> StreamingQuery:
    """Decode a topic's messages as UTF-8 and stream them to Parquet.

    If `joined_at` is set, start from each partition's end offset at that time; otherwise read all
    messages. Starting offsets are resolved on the first run and saved with the checkpoint, so a
    restart resumes where it stopped, even with a later `joined_at`.
    """
    if joined_at:
        messages = source.stream_since(spark, joined_at, notes=f"{checkpoint}/start")
    else:
        messages = source.stream(spark)
    writer = decode_utf8(messages).writeStream.format("parquet").option("path", folder)
    return start(writer, f"{checkpoint}/stream", trigger)


def read_received(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(folder)
