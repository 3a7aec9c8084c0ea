"""Edge-case tests for column functions."""

from __future__ import annotations

import csv
import html
import io
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barrelwise.functions import markup, numbers, payloads, text, times
from barrelwise.session import setting
from tests.support import evaluate_column_function

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def assert_cases(spark, function, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_exact_truncated_and_strict_volume_parsing(spark, ansi):
    cases = {
        " +500 ": ("500", 500, 500),
        "12.0": ("12", 12, None),
        "-12.75": ("-12.75", -12, None),
        "0.999999": ("1", 0, None),
        "-0.000005": ("-0.00001", 0, None),
        "2147483648": ("2147483648", None, None),
        **dict.fromkeys(
            ["", "n/a", "1e3", "NaN", ".5", "5\n", "1" * 13, None], (None, None, None)
        ),
    }
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_cases(
            spark,
            numbers.to_exact,
            {k: v[0] and Decimal(v[0]) for k, v in cases.items()},
        )
        assert_cases(spark, numbers.to_truncated, {k: v[1] for k, v in cases.items()})
        assert_cases(spark, numbers.to_strict, {k: v[2] for k, v in cases.items()})


def test_parses_localized_amounts_and_percentages(spark):
    assert_cases(
        spark,
        numbers.local_amount,
        {"\xa014.345,50\n": 14345.5, "1.2": 12.0, "1,2,3": None},
    )
    assert_cases(
        spark,
        numbers.percentage,
        {"7.25 %": 7.25, " 7,25\xa0%": 7.25, "7.25": None, "%": None},
    )


def test_price_text_avoids_scientific_notation(spark):
    cases = {
        61.5: "61.5",
        62.0: "62.0",
        61.254: "61.25",
        0.001: "0.0",
        1e10: "10000000000.0",
    }
    assert_cases(
        spark, numbers.price_text, cases | {1e40: "1" + "0" * 40 + ".0"}, "double"
    )


def test_parses_timestamps_and_dates(spark):
    invalid = dict.fromkeys(
        ["2023-02-29", "2023-1-5", "0000-01-01", "2024-01-01T07", "today", None]
    )
    midnight = {" 2024-02-29 ": datetime(2024, 2, 29)}
    timestamps = {
        "2024-03-09 07:45:10": datetime(2024, 3, 9, 7, 45, 10),
        "2024-03-09 07:45:60": None,
    }
    assert_cases(
        spark,
        times.parse_time,
        invalid | midnight | timestamps | {"2024-03-09 07": None},
    )
    assert_cases(
        spark,
        times.parse_hour,
        invalid | midnight | {"2024-03-09 07": datetime(2024, 3, 9, 7)},
    )
    long_dates = {
        "7 Maret 2023": date(2023, 3, 7),
        "31 April 2023": None,
        "7 March 2023": None,
    }
    assert_cases(spark, times.parse_long_date, invalid | long_dates)


def test_fold_name_lowercases_and_trims_but_preserves_accents(spark):
    assert_cases(
        spark, text.fold_name, {"\xa0ÎLE  Bo\t": "île  bo", "ΟΔΟΣ": "οδος", " ": ""}
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_column_function(spark, text.csv_fields, buffer.getvalue().splitlines())
        == records
    )


@few_examples
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_single_and_double_encoded_payloads_round_trip(spark, values):
    def extract_date(payload):
        return payloads.string_field(payloads.parse_payload(payload)[payloads.DATE])

    encoded = evaluate_column_function(
        spark, lambda value: payloads.encode_policy_payload(value, value), values
    )
    double_encoded = [json.dumps(payload) for payload in encoded]
    assert (
        evaluate_column_function(spark, extract_date, encoded + double_encoded)
        == values * 2
    )


def test_payload_classification_requires_standard_json_object(spark):
    cases = {
        '{"timestamp": null, "price": null}': "tick",
        '{"timestamp": 1, "price": 1, "note": 1, "note": 2}': "tick",
        '{"timestamp": 1}': "unknown",
        '{"timestamp": 1, "price": NaN}': "corrupt",
        '{"timestamp": 1, "price": 1,}': "corrupt",
        '{"timestamp": 1, "price": 1}}': "corrupt",
        '{"timestamp": 1, "price": 1}]': "corrupt",
        '"{}" "{}"': "corrupt",
    }
    assert_cases(
        spark,
        lambda payload: payloads.classify_payload(payloads.parse_payload(payload)),
        cases,
    )


def test_decode_entities_matches_html_unescape(spark):
    named = [
        "a&nbsp;b",
        "&amp;lt;",
        "&",
        "&nosuch; R&D",
        "&percnt;&eacute;&nbsp1&copy 2",
    ]
    numeric = [
        "&#65;&#x1F600;&#0000066",
        "&#0;&#xD800;&#99999999999;",
        "&#xFEFF;&#150;",
    ]
    assert_cases(
        spark,
        markup.decode_entities,
        {raw: html.unescape(raw) for raw in named + numeric},
    )


def table_texts(page):
    return F.transform(
        markup.extract_table_rows(markup.extract_first_table(page, "fx")),
        markup.cell_texts,
    )


def test_table_extraction_is_scoped_to_container_and_requires_closing_tag(spark):
    table = "<table><tr><td class=a><b>1</b><td><div a>2</div><tr><th>3</table>"
    cases = {
        f"<div id=fx><div><div></div></div>{table}</div>": [["1", "2"], ["3"]],
        f"<div id=fx><div id=fx></div></div>{table}": None,
        f"<a title='<div id=\"fx\">'>{table}</a>": None,
        f"<div id='other' id='fx'>{table}</div>": None,
        "<div id=fx><table><tr><td>9.4": None,
    }
    assert_cases(spark, table_texts, cases)


def test_large_pages_are_parsed_without_truncation(spark):
    filler = f"<!--{'-' * 300_000}--><a {'x=1 ' * 50_000}>{'<div></div>' * 20_000}{' ' * 300_000}"
    page = f"{filler}<div id=fx>{filler}<table>{'<tr><td>1</td></tr>' * 20_000}</table></div>"
    assert evaluate_column_function(spark, table_texts, [page]) == [[["1"]] * 20_000]


def classify_payloads(spark, raw_payloads: list[str]) -> list[str]:
    return evaluate_column_function(
        spark,
        lambda payload: payloads.classify_payload(payloads.parse_payload(payload)),
        raw_payloads,
    )


def test_payload_cannot_escape_json_wrapper(spark):
    # The payloads are deliberately malformed.
    tick = '{"timestamp":"2024-01-01","price":1}'
    quote = '{"Mata Uang":"DLR","Tanggal":"2024-01-01","Middle Rate":1}'
    raw_payloads = [
        tick + "]} junk",
        tick + '],"x":[1',
        quote + "]}",
        f'{tick}],"found":[{tick},{tick}',
    ]
    raw_payloads += [*map(json.dumps, raw_payloads), json.dumps(tick) + "]}"]
    assert classify_payloads(spark, raw_payloads) == ["corrupt"] * len(raw_payloads)


JSON_FRAGMENTS = [
    "]",
    "}",
    "[",
    "{",
    ",",
    " ",
    "\n",
    '"',
    ":",
    "1",
    '"found"',
    "{}",
    "null",
]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join), min_size=60
    )
)
def test_classification_matches_strict_json_parser_for_any_suffix(spark, suffixes):
    def classify_strictly(payload: str) -> str:
        try:
            json.loads(payload)
        except ValueError:
            return "corrupt"
        return "tick"

    tick = '{"timestamp":"2024-01-01","price":1}'
    raw_payloads = [
        prefix + suffix for prefix in (tick, json.dumps(tick)) for suffix in suffixes
    ]
    assert classify_payloads(spark, raw_payloads) == list(
        map(classify_strictly, raw_payloads)
    )
