"""Text column expressions, and helpers that add columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.operators.joins import fits_broadcast, fully_salted_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ResultsFn = Callable[[Column], Mapping[str, Column]]
Predicate = Callable[[Column], Column]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def index_range(count: Column, step: int = 1) -> Column:
    """Return `range(0, count, step)` as an array. Unlike Spark's `sequence`, it never descends."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def map_sliding_windows(
    items: Column, window_size: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each sliding window. Bind an expensive `items` with `let` first."""
    return F.transform(
        index_range(F.size(items) - (window_size - 1)),
        lambda start: combine(
            *(items[start + offset] for offset in range(window_size))
        ),
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling. Appending would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def scan(values: Column) -> Column:
        powers = F.expr(f"array({', '.join(str(2**power) for power in range(31))})")
        strides = F.filter(powers, lambda stride: stride < F.size(values))
        return F.aggregate(strides, values, add_shifted)

    return let(numbers, scan)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_derived_columns(
    df: DataFrame, value: Column, derive: ResultsFn, predicate: Predicate | None = None
) -> DataFrame:
    """Compute `value` once per row, filter on it with `predicate` and add the columns from `derive`.

    The value comes from a single-row generator, so Catalyst cannot inline it into later filters.
    """
    temp_col = temp_column_name(df)
    return _filter_and_derive(
        df.withColumn(temp_col, F.explode(F.array(value))), temp_col, derive, predicate
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: ResultsFn,
    predicate: Predicate | None = None,
) -> DataFrame:
    """Like `with_derived_columns`, but join `value` from `lookup_df` on `key` (null if unmatched).

    Uses a broadcast join if the lookup table is small enough, and a salted join otherwise.
    """
    temp_col = temp_column_name(df)
    keyed_df = df.select(F.struct("*").alias("row"), key.alias("key"))
    if fits_broadcast(lookup_df):
        joined_df = keyed_df.join(F.broadcast(lookup_df), "key", "left")
    else:
        joined_df = fully_salted_join(
            keyed_df, lookup_df, ["key"], F.col("row.doc_id"), "left"
        )
    return _filter_and_derive(
        joined_df.select("row.*", F.col("value").alias(temp_col)),
        temp_col,
        derive,
        predicate,
    )


def _filter_and_derive(
    df: DataFrame, temp_col: str, derive: ResultsFn, predicate: Predicate | None
) -> DataFrame:
    filtered_df = df.where(predicate(F.col(temp_col))) if predicate else df
    return filtered_df.withColumns(dict(derive(F.col(temp_col)))).drop(temp_col)
