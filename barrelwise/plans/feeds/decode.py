"""Classify and parse messages from the shared topic. Works on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelwise.functions import payloads
from barrelwise.functions.expressions import compute_once
from barrelwise.functions.payloads import number_field, string_field, time_field
from barrelwise.functions.text import utf8_text

MESSAGE_ID_COLUMNS = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("appended_at", *MESSAGE_ID_COLUMNS)
MIDRATE_TABLE_SCHEMA = "timestamp timestamp, midrate double, curr string"
REJECT_SCHEMA = (
    "partition_id bigint, msg_offset bigint, appended_at timestamp,"
    " shape string, reason string, msg_key binary, msg_value binary"
)


def decode_utf8(messages: DataFrame) -> DataFrame:
    """Return each message's ID, `key_text` and `value_text`. Invalid UTF-8 decodes to null."""
    return messages.select(
        *MESSAGE_ID_COLUMNS,
        utf8_text(F.col("msg_key")).alias("key_text"),
        utf8_text(F.col("msg_value")).alias("value_text"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's payload type (`shape`), typed fields and `route`.

    The route is `quotes` for a quote with a currency, a time and a mid-rate, `ticks` for a tick
    with a time and a price, and `policy` for any policy-rate record. All other messages go to
    `rejects` with a `reason`. `ts` and `value` hold a quote's capture time and mid-rate, or a
    tick's time and price.
    """
    payload = F.col("payload")
    parsed = compute_once(
        messages.withColumn("text", utf8_text(F.col("msg_value"))),
        payload=payloads.parse_payload(F.col("text")),
    ).withColumn("shape", payloads.classify_payload(payload))
    is_fx = F.col("shape") == "fx"
    is_tick = F.col("shape") == "tick"
    raw_time = F.when(is_fx, payload[payloads.DATE]).when(
        is_tick, payload[payloads.TICK_TIME]
    )
    raw_value = F.when(is_fx, payload[payloads.RATE]).when(
        is_tick, payload[payloads.TICK_PRICE]
    )
    typed = compute_once(
        parsed,
        ts=time_field(raw_time),
        value=number_field(raw_value),
        currency=string_field(payload[payloads.CURRENCY]),
    )
    reason = (
        F.when(F.col("shape") == "corrupt", "no_object")
        .when(F.col("shape") == "unknown", "unknown_fields")
        .when(F.col("shape") == "policy", None)
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("value"), "bad_number")
        .when(is_fx & (F.coalesce("currency", F.lit("")) == ""), "no_currency")
    )
    route = (
        F.when(reason.isNotNull(), "rejects")
        .when(is_fx, "quotes")
        .when(is_tick, "ticks")
    )
    return typed.withColumns(
        {
            "reason": reason,
            "route": route.otherwise("policy"),
            "encoded_twice": payload.isNotNull()
            & payloads.is_json_string(F.col("text")),
            "symbol": utf8_text(F.col("msg_key")),
            "unit": payload[payloads.UNIT].try_cast("string"),
            "sell": number_field(payload[payloads.SELL]),
            "buy": number_field(payload[payloads.BUY]),
            "date_text": payload[payloads.DATE].try_cast("string"),
            "rate_text": payload[payloads.RATE].try_cast("string"),
            "time_text": payload[payloads.TICK_TIME].try_cast("string"),
        }
    ).drop("text", "payload")


def decode_shape(messages: DataFrame, payload_type: str) -> DataFrame:
    """Decode messages of one payload type. A prefilter skips most others before parsing."""
    candidates = messages.where(
        payloads.may_match_payload_type(F.col("msg_value").cast("string"), payload_type)
    )
    return decode(candidates).where(F.col("shape") == payload_type)


def valid_ticks(messages: DataFrame) -> DataFrame:
    """Return valid ticks as (symbol, ts, price) plus the arrival order columns.

    `symbol` is null for messages without a key.
    """
    ticks = decode_shape(messages, "tick").where("route = 'ticks'")
    return ticks.selectExpr("symbol", "ts", "value AS price", *ARRIVAL_ORDER)


def get_valid_quotes(messages: DataFrame) -> DataFrame:
    """Return valid quotes as (currency, captured_at, mid_rate) plus the arrival order columns."""
    quotes = decode_shape(messages, "fx").where("route = 'quotes'")
    return quotes.selectExpr(
        "currency", "ts AS captured_at", "value AS mid_rate", *ARRIVAL_ORDER
    )


def to_midrate_rows(decoded: DataFrame) -> DataFrame:
    """Map valid quotes to the SQL mid-rate table schema, keeping the message ID columns."""
    quotes = decoded.where("route = 'quotes'")
    return quotes.selectExpr(
        "ts AS timestamp", "value AS midrate", "currency AS curr", *MESSAGE_ID_COLUMNS
    )


def get_rejected_messages(decoded: DataFrame, payload_type: str) -> DataFrame:
    """Return a consumer's rejects: invalid messages of `payload_type` and any of no known type."""
    other_types = [other for other in payloads.PAYLOAD_TYPES if other != payload_type]
    rejects = decoded.where(
        (F.col("route") == "rejects") & ~F.col("shape").isin(other_types)
    )
    return rejects.select(
        *MESSAGE_ID_COLUMNS, "appended_at", "shape", "reason", "msg_key", "msg_value"
    )
