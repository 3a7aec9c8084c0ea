"""Generic table profiling and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, column count and schema."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(format_schema(df)).alias("table_schema"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count and exact distinct count, in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("described")).select(
        F.inline("described")
    )


def summarize(
    df: DataFrame, keys: Sequence[str], agg_name: Literal["max", "sum"]
) -> DataFrame:
    """Compute the maximum or sum of every numeric column per key, with names like `max_volume`.

    Nulls are ignored. With no keys, the result always has exactly one row.
    """
    agg_exprs = [
        F.call_function(agg_name, field.name).alias(f"{agg_name}_{field.name}")
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
