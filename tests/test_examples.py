"""Boundary-case tests with hand-calculated expected results."""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barrelwise.catalog import get_all_queries
from barrelwise.plans.feeds.audits import summarize_consumer_progress
from barrelwise.plans.indicators.breaches import find_breach_episodes
from barrelwise.plans.indicators.rules import is_breach
from barrelwise.plans.prices import series
from barrelwise.plans.volumes.ordering import export_sorted
from barrelwise.plans.volumes.quality import find_reporting_gaps
from barrelwise.plans.volumes.steps import ascending_volumes
from barrelwise.sources.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.support import create_df, utc, write_tables


def hour(n: float):
    return utc("2024-01-31") + timedelta(hours=n)


def ticks(spark, prices_by_hour: dict):
    return create_df(
        spark, "price_ticks", [("A", hour(n), x) for n, x in prices_by_hour.items()]
    )


def test_is_breach_includes_threshold_in_both_directions_and_excludes_nan(spark):
    floor_flags = [True, True, False, False, False]
    ceiling_flags = [False, True, True, False, False]
    expected = {
        "Higher Better": floor_flags,
        "higher better": ceiling_flags,
        None: ceiling_flags,
    }
    rows = [
        (kri_type, x)
        for kri_type in expected
        for x in (99.0, 100.0, 101.0, math.nan, None)
    ]
    breach = is_breach(F.col("value"), F.lit(100.0)).alias("breach")
    result = create_df(spark, "kri_type string, value double", rows).select(breach)
    assert collect_rows(result) == [
        (flag,) for flags in expected.values() for flag in flags
    ]


def test_null_value_does_not_end_breach_episode(spark):
    values = [5.0, 11.0, None, 14.0, 9.0, 10.0]
    rows = [(n, "k", hour(n), value, None) for n, value in enumerate(values)]
    rules = create_df(spark, "kri_rules", [("k", 10.0, "Lower Better", None)])
    expected = [
        ("k", 1, hour(1), hour(3), 2, 14.0, hour(4)),
        ("k", 2, hour(5), hour(5), 1, 10.0, None),
    ]
    assert_rows(
        find_breach_episodes(create_df(spark, "kri_readings", rows), rules), expected
    )


def test_moving_average_excludes_tick_exactly_one_day_old(spark):
    result = series.compute_moving_average(ticks(spark, {6: 10.0, 29: 20.0, 30: 60.0}))
    expected = {
        6: (1, 10.0, 10.0, 10.0),
        29: (2, 15.0, 10.0, 20.0),
        30: (2, 40.0, 20.0, 60.0),
    }
    assert_rows(result, [("A", hour(n), *row) for n, row in expected.items()])


def test_twap_caps_price_duration_at_month_end(spark):
    result = series.compute_monthly_twap(ticks(spark, {20: 10.0, 21: 30.0, 25: 99.0}))
    expected = ("A", date(2024, 1, 1), 25.0, 4 * 3600.0, 3 * 3600.0)
    assert_rows(result.where("month(month_start) = 1"), [expected])


def test_drawdown_starts_at_first_occurrence_of_peak(spark):
    prices = dict(enumerate([80.0, 100.0, 90.0, 100.0, 50.0, 99.0, 100.0, 50.0]))
    expected = ("A", 0.5, hour(1), 100.0, hour(4), 50.0, hour(6))
    assert_rows(series.compute_max_drawdowns(ticks(spark, prices)), [expected])


def test_reporting_gap_requires_seven_missing_days(spark):
    rows = [(f"2024-01-{day}", None, "P", "C", None) for day in ("01", "08", "16")]
    expected = ("P", "C", date(2024, 1, 9), date(2024, 1, 15), 7)
    assert_rows(find_reporting_gaps(create_df(spark, "volume_rows", rows)), [expected])


def test_exported_file_names_follow_sort_order(spark, awkward_dir, tmp_path):
    records = read_table(spark, awkward_dir, "volume_rows")
    export_sorted(records, str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    positions = [row[0] for file in files for row in collect_rows(pq.read_table(file))]
    assert len(files) > 1
    assert positions == list(range(1, records.count() + 1))


def test_volumes_sort_ascending_with_nulls_first(spark, awkward_dir):
    volumes = [row[0] for row in collect_rows(ascending_volumes(spark, awkward_dir))]
    assert volumes == sorted(
        volumes, key=lambda volume: -math.inf if volume is None else volume
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables."""
    return lambda name, **tables: get_all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_value_at_risk_is_second_worst_of_21_losses_in_local_currency(answer):
    # The first price predates all FX rates. Later the price drops once by 20% and the rate by 10%.
    prices = [1000.0] + [100.0] * 10 + [80.0] * 12
    result = answer(
        "price_value_at_risk",
        price_ticks=[("A", hour(24 * day), price) for day, price in enumerate(prices)],
        midrates=[
            (hour(24 + 23), 10.0, "DLR"),
            (hour(24 * 15), 9.0, "DLR"),
            (hour(0), 1.0, "EUR"),
        ],
    )
    assert_rows(result, [("A", 21, 0.1, 0.15)])


def test_valuation_change_decomposes_into_volume_price_and_currency_effects(answer):
    volumes = [("2024-01-05", "10"), ("2024-02-05", "6"), ("2024-02-05", "6")]
    prices = [(0, 50.0), (24, 70.0), (24, 70.0), (25, 50.0)]
    result = answer(
        "valuation_change_effects",
        volume_rows=[(day, volume, "P", "c", hour(0)) for day, volume in volumes],
        price_ticks=[("CRUDE", hour(n), price) for n, price in prices],
        midrates=[(hour(0), 2.0, "DLR"), (hour(24), 3.0, "DLR")],
    )
    # Volume x price x FX rate changes from 10 x 50 x 2 to 12 x 60 x 3.
    assert_rows(result, [("P", date(2024, 2, 1), 2160.0, 200.0, 240.0, 720.0)])


def test_lower_threshold_can_raise_fewer_alerts(answer):
    values = [104.0, 96.0, 110.0, 92.0, 100.0]
    result = answer(
        "threshold_backtest",
        kri_readings=[(n, "k", hour(n), value, None) for n, value in enumerate(values)],
        kri_rules=[("k", 100.0, "Lower Better", None)],
    )
    expected = {90: (5, 1), 95: (4, 2), 100: (3, 3), 105: (1, 1), 110: (1, 1)}
    assert_rows(
        result, [("k", pct, float(pct), 5, *counts) for pct, counts in expected.items()]
    )


def test_outlier_is_more_than_ten_deviations_from_lower_median(answer):
    volumes = {"varied": [8, 9, 10, 10, 11, 12, 20, 20.5], "steady": [5, 5, 5, 6, 6]}
    rows = [
        ("2024-01-01", str(v), "P", city, hour(0))
        for city in volumes
        for v in volumes[city]
    ]
    result = answer("volume_outliers", volume_rows=rows).drop("province", "ts")
    assert_rows(
        result, [("steady", 6, 5, 0), ("steady", 6, 5, 0), ("varied", 20.5, 10, 1)]
    )


def test_restatement_compares_first_and_last_deliveries(answer):
    deliveries = [("a", [1, 1, 2]), ("a", [99]), ("a", [1, "2.0", 5]), ("b", [7])]
    files = [
        (
            n,
            name,
            hour(n),
            "header" + "".join(f"\n2024-01-01,{volume},P,c" for volume in volumes),
        )
        for n, (name, volumes) in enumerate(deliveries)
    ]
    assert_rows(
        answer("volume_restatements", volume_files=files), [("a", 3, 0, 2, 1, 1, 4)]
    )


def make_topic_messages(*payloads) -> list[tuple]:
    return [
        (0, n, hour(0), b"A", json.dumps(payload).encode())
        for n, payload in enumerate(payloads)
    ]


def test_colon_split_parsing_truncates_minutes_and_depends_on_field_order(answer):
    messages = make_topic_messages(
        {"timestamp": "2024-01-01 05:00:00", "price": "1.5"},
        {"timestamp": "2024-01-01 05:30:00", "price": "1.5"},
        {"price": "1.5", "timestamp": "2024-01-01 05:00:00"},
    )
    result = answer("split_parse_losses", feed_messages=messages)
    assert_rows(result, [(date(2024, 1, 1), 3, 1, 1, 1)])


def test_rejects_are_counted_by_first_failed_check(answer):
    messages = make_topic_messages(
        {"timestamp": "2024-01-01", "price": 1},
        {"timestamp": "soon", "price": "n/a"},
        {"timestamp": None, "price": 1},
        {"Mata Uang": "", "Tanggal": "2024-01-01", "Middle Rate": 1},
        {"Tanggal": "soon", "Middle Rate": "n/a"},
        [],
    )
    result = answer("feed_reject_reasons", feed_messages=messages).drop(
        "day", "partition_id"
    )
    expected = [
        ("tick", "bad_time", 2, 1),
        ("fx", "no_currency", 1, 3),
        ("corrupt", "no_object", 1, 5),
    ]
    assert_rows(result, expected)


def test_watchlist_entry_at_recovery_time_does_not_match_episode(answer):
    values = [(0, 5.0), (2, 0.0), (3, 5.0), (3, 0.0), (3, 5.0)]
    result = answer(
        "watchlist_reconciliation",
        kri_readings=[
            (n, "k", hour(h), value, None) for n, (h, value) in enumerate(values)
        ],
        kri_rules=[("k", 1.0, None, None)],
        kri_watchlist=[
            (n, "k", hour(h), None, None) for n, h in enumerate([1.5, 1, 2, 900], 10)
        ],
    )
    assert_rows(
        result.drop("kri_id", "ts"),
        [
            ("logged", 0, 11, 2, 3600.0),
            ("missed", 2, None, 0, None),
            ("logged", 4, 13, 1, 897 * 3600.0),
            ("unmatched", None, 12, None, None),
        ],
    )


def test_consumer_progress_counts_missing_offsets(spark):
    received = create_df(
        spark, "partition_id long, msg_offset long", [(0, 3), (0, 4), (0, 9), (1, 0)]
    )
    assert_rows(summarize_consumer_progress(received), [(0, 3, 9, 4), (1, 1, 0, 0)])
