"""Physical plan properties that queries rely on to perform well at scale."""

from __future__ import annotations

import re

import pytest

from barrelwise.catalog import get_all_queries

QUERIES = get_all_queries()


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "price_jumps",
        "price_moving_average",
        "time_weighted_price",
        "ticks_in_local_currency",
        "price_drawdown",
        "threshold_backtest",
        "topic_offset_gaps",
        "fx_snapshot_completeness",
    ],
)
def test_windows_run_within_slices_or_over_slice_summaries(plan, name):
    plan_text = plan(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan_text)
    assert windows and all("slice#" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)


@pytest.mark.parametrize(
    "name", ["hourly_price_grid", "fx_daily_rates", "volume_cast_audit"]
)
def test_gaps_are_filled_without_a_join(plan, name):
    assert not re.search("Join|CartesianProduct", plan(name))


@pytest.mark.parametrize("name", ["latest_readings", "top_cities_per_province"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan(name))


def test_smallest_volumes_avoids_global_sort(plan):
    plan_text = plan("smallest_volumes")
    assert "TakeOrderedAndProject" in plan_text
    assert "Exchange" not in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("valuation_change_effects")
    assert "EqualTo(symbol,CRUDE)" in plan_text
    assert "EqualTo(curr,DLR)" in plan_text
    assert "ReadSchema: struct<ts:string,volume:string,province:string>" in plan_text


def test_pages_are_parsed_once_and_in_the_jvm(plan):
    plan_text = plan("fx_spreads")
    assert plan_text.count("(script|style)") == 1
    assert "Python" not in plan_text


def test_payloads_are_parsed_once_per_encoding_level(plan):
    assert plan("distinct_quotes").count("from_json(") == 2
