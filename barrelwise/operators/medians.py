"""Exact medians per key. The median of n sorted values is the value at position ceil(n/2)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.operators.layout import estimate_num_tasks
from barrelwise.session import (
    get_max_slice_rows,
    get_min_slice_rows,
    get_shuffle_partitions,
)
from barrelwise.workspace import materialize

_QUANTILES_PER_PARTITION = 64
# Safety margin on each bound, in quantiles, to allow for sketch error and rank rounding.
_SLACK = 3


def median_and_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `median` and median absolute `deviation` of the non-null `value_col` per key.

    Spark's exact percentiles cast decimals to doubles and hold a whole group in memory. This
    derives both medians from cumulative counts, scaling the number of tasks with the row count.
    """
    window = Window.partitionBy(*keys)
    num_tasks = estimate_num_tasks(df.sparkSession, df.count())
    value_counts = _value_counts(df, list(keys), value_col).repartition(
        num_tasks, *keys
    )
    with_totals = value_counts.withColumn("total", F.sum("count").over(window))

    def keep_upper_half(name: str) -> Column:
        return F.when(
            2 * F.sum("count").over(window.orderBy(name)) >= F.col("total"), F.col(name)
        )

    return (
        with_totals.withColumn("upper_half", keep_upper_half(value_col))
        .withColumn("median", F.min("upper_half").over(window))
        .withColumn("distance", F.abs(F.col(value_col) - F.col("median")))
        .withColumn("outer_half", keep_upper_half("distance"))
        .groupBy(*keys, "median")
        .agg(F.min("outer_half").alias("deviation"))
    )


def _value_counts(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return values with their row `count`, collapsing most values of a hot key into four buckets.

    Only values near the median, or about one deviation from it, must stay exact. The rest fall into
    buckets around those ranges, each represented by one value without changing either median.

    Rows of non-hot keys pass through with a count of 1. Aggregating them would hold all of a task's
    distinct input values in memory for little gain.
    """
    value = F.col(value_col).cast("double")
    min_distance = F.greatest(F.col("median_from") - value, value - F.col("median_to"))
    max_distance = F.greatest(F.col("median_to") - value, value - F.col("median_from"))
    bucket = F.signum(value - F.col("median_from")) * (
        F.when(min_distance > F.col("deviation_to"), 2).when(
            (min_distance > 0) & (max_distance < F.col("deviation_from")), 1
        )
    )
    bounds = F.broadcast(materialize(_hot_key_median_bounds(df, keys, value)))
    non_hot = df.join(bounds, keys, "left_anti").select(
        *keys, value_col, F.lit(1).alias("count")
    )
    return non_hot.unionByName(
        df.join(bounds, keys)
        .withColumn("stretch", bucket)
        .groupBy(
            *keys,
            "stretch",
            F.when(F.isnull("stretch"), F.col(value_col)).alias("exact"),
        )
        .agg(F.min(value_col).alias(value_col), F.count("*").alias("count"))
        .drop("stretch", "exact")
    )


def _hot_key_median_bounds(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Compute guaranteed bounds on both medians per hot key from a bounded-error quantile sketch.

    A key is hot if it would fill a quarter of a shuffle partition or of `get_max_slice_rows`, so
    the result is small enough to broadcast.
    """
    spark, num_rows = df.sparkSession, df.count()
    partitions = max(
        get_shuffle_partitions(spark), math.ceil(num_rows / get_max_slice_rows(spark))
    )
    hot_threshold = max(get_min_slice_rows(spark), num_rows // (4 * partitions))
    hot_keys = df.groupBy(*keys).count().where(F.col("count") > hot_threshold)
    steps = _QUANTILES_PER_PARTITION * partitions
    half = steps // 2
    probabilities = F.expr(
        f"array({', '.join(f'{n / steps}d' for n in range(steps + 1))})"
    )
    quantiles = F.col("quantiles")
    low = quantiles[half - _SLACK]
    high = quantiles[half + _SLACK]

    def min_radius(width: int, start_ref: Column, end_ref: Column) -> Column:
        """Return the smallest radius around the median that spans `width` consecutive quantiles."""
        num_spans = steps + 1 - width
        starts = F.slice(quantiles, 1, num_spans)
        ends = F.slice(quantiles, width + 1, num_spans)
        return F.array_min(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.greatest(start_ref - start, end - end_ref),
            )
        )

    max_deviation = min_radius(half + 2 * _SLACK, high, low)
    tolerance = 1e-12 * (F.abs(low) + F.abs(high) + max_deviation)
    return (
        df.join(F.broadcast(hot_keys), keys, "semi")
        .groupBy(*keys)
        .agg(F.percentile_approx(value, probabilities, 2 * steps).alias("quantiles"))
        .select(
            *keys,
            (low - tolerance).alias("median_from"),
            (high + tolerance).alias("median_to"),
            (min_radius(half - 2 * _SLACK, low, high) - tolerance).alias(
                "deviation_from"
            ),
            (max_deviation + tolerance).alias("deviation_to"),
        )
    )
