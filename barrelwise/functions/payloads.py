"""Serialize and parse the JSON payloads that the feeds publish to the shared topic."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.functions.numbers import is_finite, to_double
from barrelwise.functions.times import parse_time, format_wire_time

# Wire-format field names: six for currency quotes (two shared with policy-rate records) and
# two for price ticks.
CURRENCY = "Mata Uang"
UNIT = "Nilai"
SELL = "Kurs Jual"
BUY = "Kurs Beli"
RATE = "Middle Rate"
DATE = "Tanggal"
TICK_TIME = "timestamp"
TICK_PRICE = "price"

# A payload is classified as the first type whose required fields are all present.
PAYLOAD_TYPES = {
    "fx": (CURRENCY, DATE, RATE),
    "policy": (DATE, RATE),
    "tick": (TICK_TIME, TICK_PRICE),
}

_FIELDS = (CURRENCY, UNIT, SELL, BUY, RATE, DATE, TICK_TIME, TICK_PRICE)
# Randomly generated so that producers cannot forge it in a payload.
_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _encode(fields: dict[str, Column]) -> Column:
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})


def encode_quote_payload(
    currency: Column,
    unit: Column,
    sell: Column,
    buy: Column,
    rate: Column,
    captured_at: Column,
) -> Column:
    time_text = format_wire_time(captured_at)
    return _encode(
        {
            CURRENCY: currency,
            UNIT: unit,
            SELL: sell,
            BUY: buy,
            RATE: rate,
            DATE: time_text,
        }
    )


def encode_policy_payload(
    date_text: Column, rate_text: Column, captured_at: Column | None = None
) -> Column:
    """Serialize a policy-rate record. The optional `captured_at` lets consumers order crawls."""
    time_fields = (
        {} if captured_at is None else {TICK_TIME: format_wire_time(captured_at)}
    )
    return _encode({DATE: date_text, RATE: rate_text, **time_fields})


def encode_tick_payload(time_text: Column, price_text: Column) -> Column:
    return _encode({TICK_TIME: time_text, TICK_PRICE: price_text})


def _parse_json_strict(
    text: Column, data_type: str, sentinel: str, get_sentinel: Callable
) -> Column:
    """Parse `text` as exactly one JSON value, returning null otherwise.

    `from_json` ignores content after the first value, so the text is wrapped in an array between
    two copies of `sentinel`. Input that adds an element, closes the array or opens another one is
    rejected because it does not leave exactly one value between the sentinels.
    """

    def unwrap(parsed: Column) -> Column:
        first, value, last = (F.get(parsed.found, index) for index in range(3))
        has_sentinels = (get_sentinel(first) == _SENTINEL) & (
            get_sentinel(last) == _SENTINEL
        )
        return F.when(parsed.malformed.isNull() & has_sentinels, value)

    wrapped = F.concat(F.lit(f'{{"found":[{sentinel},'), text, F.lit(f",{sentinel}]}}"))
    parsed = F.from_json(
        wrapped, f"found array<{data_type}>, malformed string", _STRICT_JSON_OPTIONS
    )
    return let(parsed, unwrap)


def is_json_string(text: Column) -> Column:
    return text.rlike(r'^\s*+"')


def may_match_payload_type(text: Column, payload_type: str) -> Column:
    """Cheaply pre-filter for `payload_type`, allowing false positives but no false negatives.

    A field name appears verbatim in the text unless it contains Unicode escapes.
    """
    return text.contains(PAYLOAD_TYPES[payload_type][0]) | text.contains("\\u")


def parse_payload(text: Column) -> Column:
    """Parse the known fields of a plain or double-encoded JSON object; null for any other input.

    Fields are variants, which distinguish a missing field from JSON null and numbers from strings.
    """
    inner_json = _parse_json_strict(
        text, "string", f'"{_SENTINEL}"', lambda sentinel: sentinel
    )
    fields_ddl = "".join(f"`{name}`: variant, " for name in _FIELDS)
    return _parse_json_strict(
        F.when(is_json_string(text), inner_json).otherwise(text),
        f"struct<{fields_ddl}`{_SENTINEL}`: string>",
        json.dumps({_SENTINEL: _SENTINEL}),
        lambda sentinel: sentinel[_SENTINEL],
    )


def classify_payload(payload: Column) -> Column:
    """Return the matching `PAYLOAD_TYPES` key, `unknown` if none matches, or `corrupt` if null."""
    payload_type = F.when(payload.isNull(), "corrupt")
    for name, fields in PAYLOAD_TYPES.items():
        has_all_fields = F.lit(True)
        for field in fields:
            has_all_fields &= payload[field].isNotNull()
        payload_type = payload_type.when(has_all_fields, name)
    return payload_type.otherwise("unknown")


def string_field(field: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def time_field(field: Column) -> Column:
    """Parse the field as a timestamp; null unless it is a string that `parse_time` accepts."""
    return parse_time(field.try_cast("string"))


def number_field(field: Column) -> Column:
    """Parse the field as a double; null unless it is a finite JSON number or a numeric string."""
    number = field.try_cast("double")
    is_number = is_finite(number) & ~F.schema_of_variant(field).isin(
        "STRING", "BOOLEAN"
    )
    # Most JSON numbers also parse as numeric strings, which is cheaper than checking their type.
    return F.coalesce(to_double(field.try_cast("string")), F.when(is_number, number))
