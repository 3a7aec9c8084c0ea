"""Partitioning helpers for distributing rows across tasks and output files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from barrelwise.session import get_max_slice_rows, get_shuffle_partitions

# Keys are never evenly distributed, so the target task size is the row limit divided by this.
_HEADROOM = 4


def scatter(df: DataFrame) -> Column:
    """Return a per-row hash for salting a hot key.

    Duplicate rows hash differently in different input partitions. Unlike `rand`, the value is
    stable when a retried task reads its rows in a different order.
    """
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def sort_balanced(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort by `order_by` with a hash tie-breaker, so a large group of ties can span tasks."""
    return (
        df.withColumn("scatter", scatter(df))
        .orderBy(*order_by, "scatter")
        .drop("scatter")
    )


def group_for_python_udf(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by `keys`, so Spark doesn't coalesce small but expensive partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the tasks needed to use the cores and keep each within `get_max_slice_rows`."""
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, math.ceil(_HEADROOM * num_rows / get_max_slice_rows(spark)))


def cluster_for_writing(
    df: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Repartition for `partitionBy(*columns)`: small partitions get one task, large ones several.

    Rows with the same input and output partition stay together, which limits small files.
    """
    tasks = tasks or get_shuffle_partitions(df.sparkSession)
    with_origin = df.withColumn("origin", F.spark_partition_id())
    return with_origin.repartitionByRange(tasks, *columns, "origin").drop("origin")
