"""Currency pipeline: publish quotes from rate pages and load them into the SQL mid-rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelwise.plans.feeds.decode import (
    MESSAGE_ID_COLUMNS,
    MIDRATE_TABLE_SCHEMA,
    REJECT_SCHEMA,
    decode,
    to_midrate_rows,
    get_rejected_messages,
)
from barrelwise.plans.pages.extract import FX_CONTAINER, fx_quotes
from barrelwise.plans.pages.publish import route_fx_quotes
from barrelwise.sources.sql import SqlTable
from barrelwise.sources.stored import AppendTable
from barrelwise.sources.topics import Topic
from barrelwise.streaming.runner import (
    CATCH_UP,
    HALF_HOURLY,
    start_foreach_batch,
    await_queries,
)
from barrelwise.workspace import cached


def load_midrates(
    spark: SparkSession,
    source: Topic,
    target: SqlTable,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
) -> StreamingQuery:
    """Append one row per valid quote to `target`, committing each batch exactly once.

    Resent quotes are separate messages and are not deduplicated. Ticks and policy-rate records are
    skipped; all other messages are written raw to `rejects_folder`. Quotes whose currency exceeds
    the column's length limit are also rejected, as they would fail the batch on every replay.
    """
    target.create(spark, MIDRATE_TABLE_SCHEMA)
    rejects_table = AppendTable(rejects_folder, REJECT_SCHEMA)
    max_currency_length = target.text_limit(spark, "curr")
    currency_too_long = (F.col("route") == "quotes") & (
        F.octet_length("currency") > max_currency_length
    )
    rejection_cols = {
        "route": F.when(currency_too_long, "rejects").otherwise(F.col("route")),
        "reason": F.when(currency_too_long, "long_currency").otherwise(F.col("reason")),
    }

    def load_batch(messages: DataFrame, load_id: str) -> None:
        quotes_and_rejects = decode(messages).where("shape NOT IN ('tick', 'policy')")
        with cached(quotes_and_rejects.withColumns(rejection_cols)) as decoded:
            rejects_table.write(get_rejected_messages(decoded, "fx"), load_id)
            target.append_once(
                to_midrate_rows(decoded), load_id, row_id=MESSAGE_ID_COLUMNS
            )

    return start_foreach_batch(source.stream(spark), load_batch, checkpoint, trigger)


def publish_pages(
    pages: DataFrame,
    destination: Topic,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    container_id: str = FX_CONTAINER,
) -> StreamingQuery:
    """Extract and publish quotes from a stream of exchange-rate pages."""

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(fx_quotes(batch_df, container_id)) as extracted:
            route_fx_quotes(extracted, destination, rejects_folder, load_id)

    return start_foreach_batch(pages, publish_batch, checkpoint, trigger)


def run_currency_path(
    pages: DataFrame,
    topic: Topic,
    target: SqlTable,
    rejects_folder: str,
    checkpoint: str,
    trigger: str = HALF_HOURLY,
    container_id: str = FX_CONTAINER,
) -> None:
    """Run `publish_pages` and `load_midrates` until both terminate.

    The stages share only the topic. Either can also run independently from its own checkpoint, the
    `publish` or `load` subdirectory of `checkpoint`.
    """
    publish_query = publish_pages(
        pages,
        topic,
        f"{rejects_folder}/pages",
        f"{checkpoint}/publish",
        trigger,
        container_id,
    )
    try:
        if trigger == CATCH_UP:
            publish_query.awaitTermination()
        spark = pages.sparkSession
        message_rejects_folder = f"{rejects_folder}/messages"
        load_query = load_midrates(
            spark, topic, target, message_rejects_folder, f"{checkpoint}/load", trigger
        )
        await_queries(publish_query, load_query)
    finally:
        publish_query.stop()
