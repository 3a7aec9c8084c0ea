"""First, last and top-N row selection, and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.operators.slices import SLICE_COLUMN, Slices
from barrelwise.workspace import materialize


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("picked")
    )
    return selected.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order_by`, nulls first. Tasks shuffle one row per key."""
    return _pick_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order_by`, nulls first. Tasks shuffle one row per key."""
    return _pick_per_key(df, keys, order_by, F.min)


def latest_first_order(id_col: str) -> list[Column]:
    """Return a sort order of `ts` descending, nulls last, with ties broken by latest insert."""
    return [F.desc_nulls_last("ts"), F.desc(id_col)]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first `n` rows by `order_by`, numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so each task shuffles only `n` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, numbered from 1. Each task keeps only `n` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort the whole table and prepend a consecutive, 1-based row number as `output_col`.

    Output partitions follow the same order. Rows are first materialized with a unique id, so even
    a large group of duplicates can be split across tasks, deterministically across retries.
    """
    with_ids = materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
    slices = Slices.plan(with_ids, [], [*order_by, "row_id"])
    sliced = slices.assign(with_ids)
    preceding = Window.orderBy(SLICE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(SLICE_COLUMN)
        .count()
        .select(
            SLICE_COLUMN,
            F.coalesce(F.sum("count").over(preceding), F.lit(0)).alias("offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*slices.order)
    )
    return (
        sliced.join(F.broadcast(offsets), SLICE_COLUMN)
        .repartitionById(slices.most_slices, SLICE_COLUMN)
        .withColumn(output_col, F.col("offset") + local_row_number)
        .sortWithinPartitions(SLICE_COLUMN, *slices.order)
        .select(output_col, *df.columns)
    )
