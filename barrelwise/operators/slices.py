"""Skew-resistant ordered window functions that split hot keys across tasks.

`Window.partitionBy(key)` sends all rows of a key to one task, which doesn't scale when one oil
grade or indicator makes up a third of a table. This module detects hot keys from a small sample and
range-partitions each into consecutive *slices* of similar size. Windows run per slice. Values
needed from other slices (their sum, min/max or last row) come from a second, map-side aggregated
pass over the hot keys only. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelwise.session import (
    get_max_slice_rows,
    get_min_slice_rows,
    get_shuffle_partitions,
)

SLICE_COLUMN = "slice"

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 2**20
_SAMPLES_PER_SLICE = 24
# At that sample size, a slice reaches this multiple of its target size with probability < 1e-18.
_MAX_OVERSIZE_FACTOR = 4
_SAMPLE_SEED = 7


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Aggregate name -> (aggregate function, null-safe function to merge two partial results).
_AGGREGATES = {
    "sum": (F.sum, _add),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a series `before`, `through` or `after` the current row."""

    aggregate: Literal["sum", "min", "max"]
    value: Column
    reach: Literal["before", "through", "after", "all"] = "through"


def _window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str
) -> WindowSpec:
    window = Window.partitionBy(*partition_by)
    if frame == "all":
        return window
    # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort instead.
    sort_cols = [F.desc(name) if frame == "after" else F.asc(name) for name in order_by]
    frame_end = Window.currentRow if frame == "through" else -1
    return window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the hot keys of a table.

    A series is the set of rows sharing the non-null `keys`, sorted ascending by `order` with nulls
    first. With no keys, the whole table is one series. Rows that tie on `order` stay in one slice,
    so aggregate duplicates first or end `order` with a unique id.

    `cuts` has one row per hot key, holding the sort keys at which its slices start, or is None if
    no key is hot. It holds about four boundaries per shuffle partition, or more if needed to keep
    every slice within `get_max_slice_rows`, capped at about 2**20 in total. That cap makes it safe
    to broadcast the boundaries and the per-slice summaries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_slices: int = 1

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
    ) -> Slices:
        """Choose slice boundaries from a sample. They apply to any rows with the same columns.

        Each slice gets about `size` rows, which defaults to a value derived from session settings.
        """
        sample, samples_per_slice = sample_for_slices(
            rows.select(*keys, F.struct(*order_by).alias("position")), size
        )
        if sample is None:
            return cls(tuple(keys), tuple(order_by))
        row_index = (
            F.row_number().over(Window.partitionBy(*keys).orderBy("position")) - 1
        )
        boundaries = (
            sample.withColumn("before", row_index)
            .where(f"before > 0 AND before % {samples_per_slice} = 0")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("position")).alias("cuts"))
            .where("size(cuts) > 0")
        )
        # Collect once so that every use and every task retry sees the same boundaries.
        collected = boundaries.toArrow()
        if collected.num_rows == 0:
            return cls(tuple(keys), tuple(order_by))
        cuts = rows.sparkSession.createDataFrame(collected, boundaries.schema)
        return cls(
            tuple(keys), tuple(order_by), cuts, 1 + max(map(len, collected["cuts"]))
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `slice`, the 0-based index of each row's slice within its series."""
        if self.cuts is None:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        return self._search(rows, "left")

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of hot keys, with their `slice` index."""
        if self.cuts is None:
            return self.assign(rows).where(F.lit(False))
        return self._search(rows, "inner")

    def ordinary_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of keys that fit in a single slice."""
        if self.cuts is None:
            return rows
        return rows.join(F.broadcast(self.cuts), list(self.keys), "left_anti")

    def with_running(
        self, rows: DataFrame, /, **columns: RunningAggregate
    ) -> DataFrame:
        """Add `slice` and running aggregates, which are null where the frame has no values."""
        local, summary, carry, combine = {}, {}, {}, {}
        for name, spec in columns.items():
            agg_fn, combine[name] = _AGGREGATES[spec.aggregate]
            summary[name] = agg_fn(spec.value)
            local[name] = summary[name].over(
                _window_spec([*self.keys, SLICE_COLUMN], self.order, spec.reach)
            )
            carry_frame = "before" if spec.reach == "through" else spec.reach
            carry[name] = agg_fn(name).over(
                _window_spec(self.keys, [SLICE_COLUMN], carry_frame)
            )
            if spec.reach == "all":
                combine[name] = F.coalesce
        return self._stitch(rows, local, summary, carry, combine)

    def with_previous(self, rows: DataFrame, *value_cols: str) -> DataFrame:
        """Add `slice` and `previous`: the prior row's sort columns and `value_cols`, or null."""
        row = F.struct(*self.order, *value_cols)
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        return self._stitch(
            rows,
            local={"previous": F.lag(row).over(window)},
            summary={"previous": F.max(row)},
            carry={
                "previous": F.max("previous").over(
                    _window_spec(self.keys, [SLICE_COLUMN], "before")
                )
            },
            combine={"previous": lambda carried, lagged: F.coalesce(lagged, carried)},
        )

    def _search(self, rows: DataFrame, how: str) -> DataFrame:
        """Count the boundaries at or below each row by binary search, unrolled for codegen."""
        if self.keys:
            sliced = rows.join(F.broadcast(self.cuts), list(self.keys), how)
        else:
            sliced = rows.withColumn("cuts", self.cuts.scalar())
        sliced = sliced.withColumns(
            {SLICE_COLUMN: F.lit(0), "position": F.struct(*self.order)}
        )
        for power in reversed(range((self.most_slices - 1).bit_length())):
            step = 2**power
            increment = (
                f"if(get(cuts, {SLICE_COLUMN} + {step - 1}) <= position, {step}, 0)"
            )
            sliced = sliced.withColumn(
                SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + {increment}")
            )
        return sliced.select(*rows.columns, SLICE_COLUMN)

    def _stitch(
        self, rows: DataFrame, local: dict, summary: dict, carry: dict, combine: dict
    ) -> DataFrame:
        """Evaluate `local` per slice, then `combine` it with `carry` over the slice summaries."""
        result = self.assign(rows).withColumns(local)
        if self.cuts is None:
            return result
        keys = [*self.keys, SLICE_COLUMN]
        carried = (
            self.hot_rows(rows)
            .groupBy(*keys)
            .agg(*(column.alias(name) for name, column in summary.items()))
            .select(
                *keys,
                *(column.alias(f"carried_{name}") for name, column in carry.items()),
            )
        )
        combined = {
            name: combine[name](F.col(f"carried_{name}"), F.col(name)) for name in local
        }
        return (
            result.join(F.broadcast(carried), keys, "left")
            .withColumns(combined)
            .select(*result.columns)
        )


def slice_size(rows: DataFrame, target: int | None = None) -> int | None:
    """Return the number of rows per slice, or None if the whole table fits in one slice."""
    spark, num_rows = rows.sparkSession, rows.count()
    avg_size = math.ceil(
        num_rows / (_SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    )
    default_size = min(
        max(get_min_slice_rows(spark), avg_size),
        get_max_slice_rows(spark) // _MAX_OVERSIZE_FACTOR,
    )
    size = max(1, target or default_size, num_rows // _MAX_SLICES)
    return size if num_rows > size else None


def sample_for_slices(
    rows: DataFrame, target: int | None = None
) -> tuple[DataFrame | None, int]:
    """Return a sample and its row count per slice, or `(None, 0)` if one slice holds all rows."""
    size = slice_size(rows, target)
    if size is None:
        return None, 0
    samples_per_slice = min(_SAMPLES_PER_SLICE, size)
    return rows.sample(samples_per_slice / size, _SAMPLE_SEED), samples_per_slice
