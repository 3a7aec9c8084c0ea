"""Parse and format the timestamps and dates used by the feeds. The session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Formats for message timestamps and digest dates.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_DATE_FORMAT = "dd MMMM, yyyy"

# Indonesian month names, as printed on the rate pages.
MONTH_NAMES = (
    "Januari Februari Maret April Mei Juni Juli Agustus September Oktober November Desember"
).split()

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LONG_DATE = r"^([0-9]{1,2}) ([A-Za-z]+) (?!0000)([0-9]{4})\z"


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`, allowing surrounding spaces; null if invalid."""
    pattern = rf"^ *+{_DATE}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})? *+\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def parse_hour(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH`, allowing surrounding spaces; null if invalid."""
    return F.when(
        text.rlike(rf"^ *+{_DATE}(?: [0-9]{{2}})? *+\z"), text.try_cast("timestamp")
    )


def parse_long_date(text: Column) -> Column:
    """Parse an Indonesian long-form date such as `7 Maret 2023`; null if invalid."""
    day, month_name, year = (
        F.regexp_extract(text, _LONG_DATE, group) for group in (1, 2, 3)
    )
    month = F.find_in_set(month_name, F.lit(",".join(MONTH_NAMES)))
    return F.concat_ws("-", year, month.cast("string"), day).try_cast("date")


def truncate_to_seconds(timestamp: Column) -> Column:
    return F.date_trunc("second", timestamp)


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)))


def format_wire_time(timestamp: Column) -> Column:
    return F.date_format(timestamp, WIRE_TIME_FORMAT)


def format_report_date(report_date: Column) -> Column:
    return F.date_format(report_date, REPORT_DATE_FORMAT)


def date_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Return the `year`, `month` and `day` partition columns for landed data."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
    }
