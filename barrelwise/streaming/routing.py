"""Route each message from the shared topic to exactly one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.plans.feeds.decode import MESSAGE_ID_COLUMNS, decode
from barrelwise.sources.stored import AppendTable
from barrelwise.sources.topics import Topic
from barrelwise.streaming.runner import HALF_HOURLY, start_foreach_batch
from barrelwise.workspace import cached

_COMMON_SCHEMA = (
    "partition_id bigint, msg_offset bigint, appended_at timestamp,"
    " shape string, encoded_twice boolean"
)
ROUTE_SCHEMAS = {
    "quotes": (
        "currency string, unit string, sell double, buy double, mid_rate double,"
        " captured_at timestamp"
    ),
    "ticks": "symbol string, ts timestamp, price double",
    "policy": "date_text string, rate_text string",
    "rejects": "reason string, msg_key binary, msg_value binary",
}


def route_table(folder: str, route: str) -> AppendTable:
    return AppendTable(f"{folder}/{route}", f"{_COMMON_SCHEMA}, {ROUTE_SCHEMAS[route]}")


def route_feeds(
    spark: SparkSession,
    source: Topic,
    folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Decode each batch once and write each message to its `route_table`."""

    def route_batch(messages: DataFrame, load_id: str) -> None:
        routed = decode(messages).withColumns(
            {
                "captured_at": F.col("ts"),
                "mid_rate": F.col("value"),
                "price": F.col("value"),
                "msg_value": F.when(F.col("route") == "rejects", F.col("msg_value")),
            }
        )
        with cached(routed):
            for route in ROUTE_SCHEMAS:
                route_table(folder, route).write(
                    routed.where(F.col("route") == route), load_id
                )

    return start_foreach_batch(source.stream(spark), route_batch, checkpoint, trigger)


def read_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Union the four route tables and return each message's route."""
    route_dfs = (
        route_table(folder, route)
        .read(spark)
        .select(
            *MESSAGE_ID_COLUMNS, "shape", "encoded_twice", F.lit(route).alias("route")
        )
        for route in ROUTE_SCHEMAS
    )
    return reduce(lambda left, right: left.union(right), route_dfs)
