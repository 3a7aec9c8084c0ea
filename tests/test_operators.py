"""Skew-resistant operators match their naive equivalents and balance rows across partitions."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barrelwise.equivalent_sql import load_equivalent_sql
from barrelwise.operators import medians
from barrelwise.operators.components import connected_components
from barrelwise.operators.grids import TimeGrid
from barrelwise.operators.joins import as_of_join, lookup_join
from barrelwise.operators.medians import median_and_deviation
from barrelwise.operators.ranking import with_global_row_number
from barrelwise.operators.slices import SLICE_COLUMN, RunningAggregate, Slices
from barrelwise.plans.indicators.incidents import co_breach_groups
from barrelwise.session import (
    MAX_BROADCAST_BYTES,
    MAX_SLICE_ROWS,
    MIN_SLICE_ROWS,
    setting,
)
from barrelwise.sources.tables import read_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support import create_df, group_by, utc, write_tables

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key `hot` and two thirds of those tie on `at`."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 101)) AS key",
        "if(id % 3 = 0, id * 7 % 1000, 500) AS at",
        "if(id % 5 = 0 OR id < 2000, NULL, id * 13 % 97) AS value",
    )


def max_partition_rows(df) -> int:
    sizes = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(size["counts"].as_py() for size in sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("min_rows", [5, 10**9])
def test_sliced_windows_match_native_windows(spark, skewed, keys, min_rows):
    with setting(spark, MIN_SLICE_ROWS, min_rows):
        slices = Slices.plan(skewed, keys, ["at", "id"])
    window = Window.partitionBy(*keys).orderBy("at", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frames = {
        "before": (start, -1),
        "through": (start, 0),
        "after": (1, end),
        "all": (start, end),
    }
    cases = [(agg, frame) for agg in ("sum", "min", "max") for frame in frames]
    aggregates = {
        agg + frame: RunningAggregate(agg, F.col("value"), frame)
        for agg, frame in cases
    }
    native_cols = [
        F.expr(f"{agg}(value)").over(window.rowsBetween(*frames[f])) for agg, f in cases
    ]
    sliced = slices.with_running(skewed, **aggregates).drop(SLICE_COLUMN)
    assert_rows(sliced, collect_rows(skewed.select("*", *native_cols)))
    lagged = skewed.select("id", F.lag("id").over(window), F.lag("value").over(window))
    previous = slices.with_previous(skewed, "value")
    assert_rows(
        previous.selectExpr("id", "previous.id AS a", "previous.value"),
        collect_rows(lagged),
    )


def test_slices_are_balanced_with_hot_key_and_sort_ties(skewed):
    sliced = Slices.plan(skewed, ["key"], ["at", "id"]).assign(skewed)
    assert (
        sliced.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < ROWS / 12
    )


def test_global_row_number_is_ordered_and_balanced_with_many_duplicates(skewed):
    numbered = with_global_row_number(skewed.select("at"), ["at"], "place")
    assert collect_rows(numbered) == list(
        enumerate(sorted(row.at for row in skewed.collect()), 1)
    )
    assert max_partition_rows(numbered) < ROWS / 6


def test_medians_are_exact_for_hot_and_ordinary_keys(skewed):
    expected = []
    for key, rows in group_by(skewed.collect(), lambda row: row.key).items():
        median = median_low(row.id for row in rows)
        expected.append((key, median, median_low(abs(row.id - median) for row in rows)))
    assert_rows(median_and_deviation(skewed, ["key"], "id"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, skewed, how):
    facts = skewed.withColumn("key", F.expr("nullif(key, '7')"))
    lookup = create_df(
        spark, "key string, label int", [("hot", 1), ("3", 2), ("3", 3), (None, 4)]
    )
    with (
        setting(spark, MAX_BROADCAST_BYTES, 0),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined = lookup_join(facts, lookup, ["key"], how)
        assert_rows(joined, collect_rows(facts.join(lookup, "key", how)))
        assert max_partition_rows(joined) < ROWS / 3


def test_as_of_join_matches_latest_row_at_or_before_event(spark):
    events = create_df(spark, "t int", [(0,), (1,), (1,), (2,), (9,), (None,)])
    series = create_df(
        spark, "since int, rate int", [(1, 10), (1, 11), (3, 30), (10, 99), (None, 0)]
    )
    unmatched = [(0, None, None), (None, None, None)]
    matched = [(1, 1, 11), (1, 1, 11), (2, 1, 11), (9, 3, 30)]
    assert_rows(as_of_join(events, series, "t", "since"), unmatched + matched)


@pytest.mark.parametrize(
    "minutes, hours", [(120, [0, 1]), (121, [0, 1, 2]), (0, []), (-90, [])]
)
def test_time_grid_end_is_exclusive(spark, minutes, hours):
    start = utc("2024-01-01")
    grid = TimeGrid(start, start + timedelta(minutes=minutes)).expand(spark.range(1))
    assert_rows(grid, [(0, datetime(2024, 1, 1, hour)) for hour in hours])


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_batch):
    chain = Random(1).sample(range(1000), 1000)
    star = [(1500, n) for n in range(1000, 1500)]
    cycle = [(2001, 2000), (2000, 2001)]
    edges = create_df(
        spark, "a int, b int", [*zip(chain, chain[1:]), *star, *cycle, (7, 7)]
    )
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch
    ):
        components = connected_components(edges)
    assert_rows(components, [(n, n // 1000 * 1000) for n in (*range(1501), 2000, 2001)])


def scattered_breaches(random: Random) -> list[tuple]:
    """Generate breaches for indicators in a few cities (some identical) and two spanning 100 cities."""
    breaches = [
        (kri_id, city % 9, f"c{city}") for kri_id in ("r1", "r2") for city in range(100)
    ]
    breaches += [("r1", day, "A") for day in range(9)]
    for series in range(50):
        cities = random.sample(
            "ABCD" if series % 2 else "EFG", random.choice([1, 1, 2, 3])
        )
        events = [
            (random.randrange(9), random.choice(cities))
            for _ in range(random.randrange(9))
        ]
        for copy in range(random.choice([1, 1, 1, 3])):
            breaches += [(f"k{copy}{series}", day, city) for day, city in events]
    return breaches


def crowded_city(random: Random) -> list[tuple]:
    return [
        (f"k{n}", day, "A") for n in range(2500) for day in random.sample(range(130), 4)
    ]


def long_chain(random: Random) -> list[tuple]:
    nodes = enumerate(random.sample(range(400), 400))
    return [
        (f"k{node_id}", day, f"c{position + offset}")
        for position, node_id in nodes
        for day in (1, 2, 3)
        for offset in (0, 1)
    ]


@pytest.mark.parametrize(
    ("shape", "block_size"),
    [(scattered_breaches, 4), (crowded_city, 512), (long_chain, 512)],
)
def test_co_breach_groups(spark, tmp_path, shape, block_size):
    breaches = shape(Random(2))
    data_dir = write_tables(
        tmp_path,
        kri_readings=[
            (n, kri_id, utc("2024-01-01") + timedelta(days=20 * day), 2.0, city)
            for n, (kri_id, day, city) in enumerate(breaches)
        ],
        kri_rules=[
            (kri_id, 1.0, None, None) for kri_id in {breach[0] for breach in breaches}
        ],
    )
    tables = read_tables(spark, data_dir, "kri_readings", "kri_rules")
    groups = co_breach_groups(*tables, block_size=block_size)
    assert_matches_sql(groups, load_equivalent_sql("co_breach_groups"), data_dir)


def test_slices_respect_max_rows_with_one_shuffle_partition(spark):
    df = spark.range(200_000).selectExpr("id % 2 AS k", "id")
    with setting(spark, "spark.sql.shuffle.partitions", 1), setting(
        spark, MAX_SLICE_ROWS, 1000
    ):
        sliced = Slices.plan(df, ["k"], ["id"]).assign(df)
    assert (
        max(row["count"] for row in sliced.groupBy("k", "slice").count().collect())
        <= 1000
    )


def test_hot_key_medians_are_exact_despite_pre_aggregation(spark):
    random = Random(4)
    distributions = {
        "even": lambda: random.randrange(10**7),
        "skewed": lambda: int(random.lognormvariate(12, 2)),
        "two humps": lambda: random.choice([-(10**9), 10**9]) + random.randrange(10**6),
        "huge": lambda: 10**17 + random.randrange(1000),
        "tied": lambda: random.choice([5, 5, random.randrange(10**6)]),
    }
    samples = {
        key: [draw() for _ in range(8000)] for key, draw in distributions.items()
    }
    df = create_df(
        spark,
        "k string, v long",
        [(key, v) for key, values in samples.items() for v in values],
    )
    median_by_key = {key: median_low(values) for key, values in samples.items()}
    expected = [
        (k, m, median_low(abs(v - m) for v in samples[k]))
        for k, m in median_by_key.items()
    ]
    assert_rows(medians.median_and_deviation(df.repartition(5), ["k"], "v"), expected)
    assert medians._value_counts(df, ["k"], "v").where("k = 'even'").count() < 1000


def test_median_parallelism_scales_with_row_count_regardless_of_shuffle_partitions(
    spark,
):
    df = spark.range(8000).selectExpr("id % 400 AS k", "id div 400 AS v")
    with setting(spark, "spark.sql.shuffle.partitions", 1), setting(
        spark, MAX_SLICE_ROWS, 1000
    ):
        stats = median_and_deviation(df, ["k"], "v")
        assert_rows(stats, [(key, 9, 5) for key in range(400)])
        assert 20 * max_partition_rows(stats) <= 1000
