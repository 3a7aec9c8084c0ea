"""Parse and format the numeric values used by the feeds.

A *numeric string* is an optional sign, 1 to 12 digits and an optional fractional part, optionally
surrounded by spaces. Exponents, `NaN` and thousands separators, which a plain cast would accept or
misread, are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelwise.functions.text import WHITE_SPACE, trim_white_space

VOLUME_DECIMAL_TYPE = "decimal(18,5)"

_INTEGER_PATTERN = r"[+-]?[0-9]{1,12}"
_NUMBER_PATTERN = rf"^ *+{_INTEGER_PATTERN}(?:\.[0-9]++)? *+\z"
_PERCENTAGE_PATTERN = rf"^({_INTEGER_PATTERN}(?:[.,][0-9]++)?){WHITE_SPACE}*+%\z"
_INFINITY = float("inf")


def is_finite(number: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity.

    `abs` prevents predicate pushdown: databases have no literal for infinity, and Parquet
    statistics exclude NaN.
    """
    return F.abs(number) < _INFINITY


def is_positive(number: Column) -> Column:
    """Check that a value is finite and greater than zero."""
    return (number > 0) & is_finite(number)


def is_numeric_string(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def to_double(text: Column) -> Column:
    """Parse a numeric string as a double."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")


def to_exact(text: Column) -> Column:
    """Parse a numeric string as a decimal, rounded half away from zero to five places."""
    return F.when(is_numeric_string(text), text.try_cast(VOLUME_DECIMAL_TYPE))


def to_truncated(text: Column) -> Column:
    """Truncate a numeric string toward zero to a signed 32-bit integer; null on overflow."""
    return F.when(
        is_numeric_string(text), F.substring_index(text, ".", 1).try_cast("int")
    )


def to_strict(text: Column) -> Column:
    """Parse a numeric string as a signed 32-bit integer; null on a decimal point or overflow."""
    return F.when(text.rlike(rf"^ *+{_INTEGER_PATTERN} *+\z"), text.try_cast("int"))


def local_amount(text: Column) -> Column:
    """Parse an amount with `.` thousands separators and a decimal comma: `9.412,50` is 9412.5."""
    return to_double(F.translate(trim_white_space(text), ",.", "."))


def percentage(text: Column) -> Column:
    """Parse a percentage such as `7.25 %` or `7,25%`, both of which yield 7.25."""
    number = F.regexp_extract(trim_white_space(text), _PERCENTAGE_PATTERN, 1)
    return F.translate(number, ",", ".").try_cast("double")


def mid_rate(sell: Column, buy: Column) -> Column:
    """Return the unrounded midpoint of the sell and buy rates, per quoted unit."""
    return (sell + buy) / 2


def format_two_decimals(number: Column) -> Column:
    """Format a number of any magnitude with two decimals, without exponent or digit grouping."""
    as_decimal = number.try_cast("decimal(38,2)").cast("string")
    return F.coalesce(as_decimal, F.format_string("%.2f", number))


def price_text(price: Column) -> Column:
    """Round a price to two decimals and render it in the feed's format: `61.25`, `61.5`, `62.0`."""
    return F.regexp_replace(format_two_decimals(price), r"0\z", "")
