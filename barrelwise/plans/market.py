"""Shared helpers for price and currency reports: validity filters, daily closes and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelwise.functions.numbers import is_positive

# The benchmark oil grade and the currency in which oil is priced.
BENCHMARK = "CRUDE"
OIL_CURRENCY = "DLR"


def has_valid_price() -> Column:
    """Check whether a tick has a timestamp and a finite positive price."""
    return F.isnotnull("ts") & is_positive(F.col("price"))


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return (symbol, ts, price) for ticks with a symbol, timestamp and finite positive price."""
    return ticks.where(F.isnotnull("symbol") & has_valid_price()).select(
        "symbol", "ts", "price"
    )


def filter_valid_rates(midrates: DataFrame) -> DataFrame:
    """Keep mid-rates with a currency, a timestamp and a finite positive rate."""
    non_null_rates = midrates.where("curr IS NOT NULL AND ts IS NOT NULL")
    return non_null_rates.where(is_positive(F.col("midrate")))


def get_oil_currency_rates(midrates: DataFrame) -> DataFrame:
    """Return the valid (ts, midrate) rows for converting oil prices to local currency."""
    return (
        filter_valid_rates(midrates)
        .where(F.col("curr") == OIL_CURRENCY)
        .select("ts", "midrate")
    )


def get_daily_closes(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each series' latest value per UTC `day`, breaking timestamp ties by highest value."""
    close = F.max(F.struct("ts", value_col))[value_col]
    return series.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        close.alias(value_col)
    )


def forward_fill_closes(dates: DataFrame, *closes: DataFrame) -> DataFrame:
    """Forward-fill each series across every `day` that appears in `dates` or `closes`."""
    calendar = dates.select("day").distinct()
    for series in closes:
        calendar = calendar.join(series, "day", "full")
    # An unpartitioned window is safe here because there is only one row per date.
    window = Window.orderBy("day")
    value_cols = calendar.drop("day").columns
    return calendar.withColumns(
        {name: F.last(name, True).over(window) for name in value_cols}
    )


def daily_window(key: str) -> WindowSpec:
    """Return a per-key window over daily rows. Partition size is bounded by the number of days."""
    return Window.partitionBy(key).orderBy("day")


def log_return(key: str, value_col: str) -> Column:
    """Compute the log return since the series' previous daily value, regardless of date gaps."""
    return F.log(F.col(value_col) / F.lag(value_col).over(daily_window(key)))


def is_non_constant(value_col: str) -> Column:
    """Check whether a group's values differ, using min/max to avoid variance rounding errors."""
    return F.min(value_col) < F.max(value_col)


def correlation(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant."""
    denominator = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), denominator),
    )
