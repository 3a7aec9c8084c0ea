"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barrelwise.sources.stored import MergeTable
from barrelwise.workspace import tidy

# A trigger is a processing-time interval, or CATCH_UP to process all available data and stop.
HALF_HOURLY = "30 minutes"
CATCH_UP = "catch-up"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True} if trigger == CATCH_UP else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def load_name(spark: SparkSession, batch_id: int) -> str:
    """Return the load ID for a batch of the running streaming query.

    It includes the query ID that Spark stores in the checkpoint, so batches from a new checkpoint
    are not mistaken for replays.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(batch_df, load_id)` for each micro-batch. Replays reuse the same load ID.

    A batch's intermediate results are cleaned up after it has been processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tidy(batch_df.sparkSession):
            batch_handler(batch_df, load_name(batch_df.sparkSession, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, checkpoint, trigger)


def start_incremental_reduce(
    stream_df: DataFrame,
    reducer: Callable[[DataFrame], DataFrame],
    table: MergeTable,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Incrementally maintain `table` as the result of applying `reducer` to all rows seen so far.

    `reducer` must preserve the columns and give the same result on raw or partially reduced input.
    Each batch is reduced on its own, then merged with the existing partitions it affects.
    """

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(
            reducer(batch_df),
            lambda existing, updates: reducer(existing.unionByName(updates)),
            load_id,
        )

    return start_foreach_batch(stream_df, merge_batch, checkpoint, trigger)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and propagate its exception."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
