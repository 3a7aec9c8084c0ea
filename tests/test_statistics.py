"""Test sequential, iterative and approximate results against brute-force implementations."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from itertools import count, pairwise
from statistics import fmean, pstdev, stdev

import numpy as np
import pytest

from barrelwise.equivalent_sql import load_equivalent_sql
from barrelwise.plans.currencies.comovement import risk_factors
from barrelwise.plans.currencies.queries import fx_risk_factors
from barrelwise.plans.feeds.queries import feed_distinct_payloads_approx
from barrelwise.plans.indicators import queries as indicators
from barrelwise.plans.indicators.drift import CusumChart, detect_drift
from barrelwise.plans.prices.queries import ewma_volatility
from barrelwise.plans.volumes import queries as volumes
from barrelwise.plans.volumes.index import compute_like_for_like_index
from barrelwise.session import MAX_SLICE_ROWS, setting
from barrelwise.sources.tables import read_table
from tests.compare import assert_rows, collect_rows, run_sql
from tests.support import add_file, create_df, group_by, load_rows, utc, write_tables


def sql_rows(name: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(load_equivalent_sql(name), data_dir))


def finite_readings(data_dir: str) -> dict[str, list]:
    non_null = (
        r
        for r in load_rows(data_dir, "kri_readings")
        if None not in (r.kri_id, r.value)
    )
    return group_by((r for r in non_null if math.isfinite(r.value)), lambda r: r.kri_id)


def assert_near_quantile(estimate, values: list, quantile: float) -> None:
    sorted_values, n = sorted(values), len(values)
    ranks = range(
        bisect_left(sorted_values, estimate) + 1,
        bisect_right(sorted_values, estimate) + 1,
    )
    assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_ewma_volatility(spark, data_dir):
    sorted_ticks = sorted(sql_rows("usable_ticks", data_dir))
    expected = {}
    for symbol, ticks in group_by(sorted_ticks, lambda tick: tick[0]).items():
        prices = {ts: price for _, ts, price in ticks}
        variance = None
        for step, ((_, prev_price), (ts, price)) in enumerate(
            pairwise(prices.items()), 1
        ):
            squared_return = math.log(price / prev_price) ** 2
            variance = (
                squared_return
                if variance is None
                else 0.94 * variance + 0.06 * squared_return
            )
            expected[symbol, ts.date()] = step, math.sqrt(variance)
    assert_rows(
        ewma_volatility(spark, data_dir),
        [key + value for key, value in expected.items()],
    )


def sequential_alarms(data_dir: str):
    for readings in finite_readings(data_dir).values():
        sorted_readings = sorted(
            (r for r in readings if r.ts), key=lambda r: (r.ts, r.reading_id)
        )
        baseline = [r.value for r in sorted_readings if r.ts < datetime(2023, 10, 1)]
        if len(baseline) < 10 or len(set(baseline)) == 1:
            continue
        mean = fmean(baseline)
        stddev = stdev(baseline)
        cusum_up = 0
        cusum_down = 0
        for reading in sorted_readings[len(baseline) :]:
            z = (reading.value - mean) / stddev
            cusum_up = max(0, cusum_up + z - 0.5)
            cusum_down = max(0, cusum_down - z - 0.5)
            if max(cusum_up, cusum_down) > 5:
                yield (
                    *reading[:3],
                    "up" if cusum_up > 5 else "down",
                    max(cusum_up, cusum_down),
                )
                cusum_up = cusum_down = 0


def test_drift_alarms(spark, data_dir):
    assert_rows(
        indicators.indicator_drift_alarms(spark, data_dir), sequential_alarms(data_dir)
    )


def test_drift_alarms_for_stuck_sensors_where_cusum_depends_on_initial_state(
    spark, tmp_path
):
    levels = {"slow": 0.8, "fast": 1.7, "falling": 0.05}
    baseline = [("2023-09-01", float(n % 2)) for n in range(10)]
    series = [
        (k, *point)
        for k, x in levels.items()
        for point in [*baseline, *[("2023-10-01", x)] * 500]
    ]
    readings = [
        (n, k, utc(day), value, None) for n, (k, day, value) in enumerate(series)
    ]
    data_dir = write_tables(tmp_path, kri_readings=readings)
    expected = list(sequential_alarms(data_dir))
    assert len(expected) > 3
    assert_rows(indicators.indicator_drift_alarms(spark, data_dir), expected)


def test_constant_baselines_across_three_files_raise_no_alarms(spark, tmp_path):
    ids = count()
    levels = [round(0.37 * n + 0.1, 2) for n in range(60)]
    for size in (3, 7, 5):
        days = ["2023-09-01"] * size + ["2023-10-02"]
        rows = [
            (next(ids), str(x), utc(day), x + (day > "2023-1"), None)
            for x in levels
            for day in days
        ]
        add_file(tmp_path / "kri_readings.parquet", "kri_readings", rows)
    assert indicators.indicator_drift_alarms(spark, str(tmp_path)).isEmpty()


def test_skewed_key_is_split_into_bounded_slices_without_changing_results(
    spark, tmp_path
):
    noise = np.random.default_rng(1).normal(size=6000) + np.arange(6000) // 2000 * 0.6
    noise[3000] = 1e15
    days = (utc("2023-09-01" if n < 500 else "2023-10-01") for n in count())
    rows = [
        (n, "k", day, value, None) for n, (value, day) in enumerate(zip(noise, days))
    ]
    data_dir = write_tables(tmp_path, kri_readings=rows)
    original_outcomes = CusumChart.outcomes
    expected_limits = collect_rows(indicators.indicator_control_limits(spark, data_dir))

    class SizeLimitedChart(CusumChart):
        def outcomes(self, key, readings):
            if len(readings) > 200:
                raise MemoryError("a slice is over the limit")
            return original_outcomes(self, key, readings)

    with (
        setting(spark, "spark.sql.shuffle.partitions", 1),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 77),
        setting(spark, MAX_SLICE_ROWS, 200),
    ):
        readings_df = read_table(spark, data_dir, "kri_readings")
        alarms_df = detect_drift(
            readings_df, indicators.BASELINE_END, SizeLimitedChart()
        )
        assert_rows(alarms_df, sequential_alarms(data_dir))
        assert_rows(
            indicators.indicator_control_limits(spark, data_dir), expected_limits
        )


def test_control_limits(spark, data_dir):
    expected = []
    for kri_id, readings in finite_readings(data_dir).items():
        values, iterations = [reading.value for reading in readings], 0
        while True:
            mean, three_sigma = fmean(values), 3 * pstdev(values)
            inliers = [
                value
                for value in values
                if not three_sigma or abs(value - mean) <= three_sigma
            ]
            if len(inliers) == len(values):
                break
            values, iterations = inliers, iterations + 1
        counts = len(values), len(readings) - len(values), iterations
        expected.append((kri_id, *counts, mean, mean - three_sigma, mean + three_sigma))
    assert_rows(indicators.indicator_control_limits(spark, data_dir), expected)


def test_control_limits_keep_identical_values_despite_rounding_error_in_mean(
    spark, tmp_path
):
    values = [0.1] * 200 + [10.0**power for power in range(1, 6)]
    readings = [(n, "k", None, value, None) for n, value in enumerate(values)]
    data_dir = write_tables(tmp_path, kri_readings=readings)
    result_df = indicators.indicator_control_limits(spark, data_dir)
    assert_rows(result_df, [("k", 200, 5, 5, 0.1, 0.1, 0.1)])


def test_like_for_like_index_matches_dummy_variable_regression(spark, data_dir):
    rows = (
        r for r in sql_rows("readable_volumes", data_dir) if None not in r and r[-1] > 0
    )
    cells = group_by(rows, lambda row: (row[:2], row[4]))
    locations, months = (sorted({cell[dim] for cell in cells}) for dim in (0, 1))
    design_matrix = np.array(
        [[x in cell for x in months[1:] + locations] for cell in cells], float
    )
    log_means = [math.log(fmean(row[-1] for row in cell)) for cell in cells.values()]
    effects = [0, *np.linalg.lstsq(design_matrix, log_means)[0]] if cells else []
    expected = [
        (month, sum(month in cell for cell in cells), 100 * math.exp(effect))
        for month, effect in zip(months, effects)
    ]
    assert_rows(volumes.like_for_like_volume_index(spark, data_dir), expected)


def test_index_is_null_for_month_not_connected_to_base_month(spark):
    reports = [
        ("01", "10", "A"),
        ("02", "20", "A"),
        ("02", "5", "B"),
        ("04", "15", "B"),
    ]
    rows = [
        (f"2023-{m}-01", v, "P", city, None)
        for m, v, city in [*reports, ("03", "7", "C")]
    ]
    result_df = compute_like_for_like_index(create_df(spark, "volume_rows", rows))
    expected = [(1, 1, 100.0), (2, 2, 200.0), (3, 1, None), (4, 1, 600.0)]
    assert_rows(result_df, [(date(2023, month, 1), *rest) for month, *rest in expected])


def test_risk_factors(spark, data_dir):
    closes = (
        run_sql(load_equivalent_sql("rate_closes"), data_dir)
        .to_pandas()
        .sort_values("day")
    )
    closes["move"] = np.log(closes.midrate / closes.groupby("curr").midrate.shift())
    log_returns = (
        closes.dropna().pivot(index="day", columns="curr", values="move").fillna(0)
    )
    expected = []
    if len(log_returns):
        _, singular_values, components = np.linalg.svd(
            log_returns - log_returns.mean(), full_matrices=False
        )
        for factor, (sigma, component) in enumerate(
            zip(singular_values[:3], components), 1
        ):
            loadings, variance_ratio = component * np.sign(
                max(component, key=abs)
            ), sigma**2 / sum(singular_values**2)
            expected += [
                (factor, *entry, variance_ratio)
                for entry in zip(log_returns.columns, loadings)
            ]
    assert_rows(fx_risk_factors(spark, data_dir), expected)


def test_risk_factors_with_over_1000_currencies(spark, tmp_path):
    normal = np.random.default_rng(0).normal
    rates = np.exp(
        np.cumsum(
            normal(size=(300, 5)) @ normal(size=(5, 1001)) + normal(size=(300, 1001)), 0
        )
        / 99
    )
    days = [utc("2023-01-01") + timedelta(days=n) for n in range(300)]
    rows = [
        (days[day], rate, f"C{code}") for (day, code), rate in np.ndenumerate(rates)
    ]
    test_risk_factors(spark, write_tables(tmp_path, midrates=rows))


@pytest.mark.parametrize(
    ("rates", "factors"), [([1, 2, 3, 9], 1), ([5, 5, 5], 0), ([1, 2], 0)]
)
def test_zero_variance_factors_are_excluded(spark, rates, factors):
    days = (utc("2023-01-01") + timedelta(days=n) for n in range(len(rates)))
    rows = [
        (day, float(rate), curr) for day, rate in zip(days, rates) for curr in "ABC"
    ]
    assert risk_factors(create_df(spark, "midrates", rows)).count() == 3 * factors


def test_volume_quantiles(spark, data_dir):
    valid_rows = sql_rows("readable_volumes", data_dir)
    groups = group_by(valid_rows, lambda r: (r[0], r[4])) | group_by(
        valid_rows, lambda r: (r[0], None)
    )
    result = collect_rows(volumes.volume_quantiles_approx(spark, data_dir))
    assert_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in result:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(
                estimate, [record[-1] for record in groups[row[:2]]], quantile
            )


def test_threshold_calibration(spark, data_dir):
    readings = finite_readings(data_dir)
    result = collect_rows(indicators.threshold_calibration_approx(spark, data_dir))
    expected = [
        (
            *rule[:2],
            len(readings[rule[0]]),
            "low" if rule.kri_type == "Higher Better" else "high",
        )
        for rule in load_rows(data_dir, "kri_rules")
        if rule.kri_id in readings
    ]
    assert_rows([row[:4] for row in result], expected)
    for kri_id, _, _, side, threshold in result:
        values = [reading.value for reading in readings[kri_id]]
        assert_near_quantile(threshold, values, 0.05 if side == "low" else 0.95)


def test_distinct_payload_estimates(spark, data_dir):
    messages = [
        m for m in load_rows(data_dir, "feed_messages") if m.msg_value is not None
    ]
    periods = {
        ("total", None): messages,
        **group_by(messages, lambda m: ("day", m.appended_at.date())),
        **group_by(messages, lambda m: ("month", m.appended_at.date().replace(day=1))),
    }
    result = collect_rows(feed_distinct_payloads_approx(spark, data_dir))
    assert_rows(
        [row[:3] for row in result],
        [(*key, len(rows)) for key, rows in periods.items()],
    )
    for grain, start, message_count, estimate in result:
        exact = len({message.msg_value for message in periods[grain, start]})
        assert estimate <= message_count
        assert abs(estimate - exact) <= max(3, 0.05 * exact)
