"""Decoding, trimming and splitting of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"

# The lookbehind keeps matching linear when the text contains a long run of interior whitespace.
_PADDING = rf"^{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+)?+[^,]*+)'


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, _PADDING, "")


def fold_name(name: Column) -> Column:
    """Trim and lowercase a name, independently of the JVM locale."""
    lowercased = F.lower(F.collate(trim_white_space(name), "UNICODE"))
    return F.collate(lowercased, "UTF8_BINARY")


def strip_pattern(text: Column, pattern: str) -> Column:
    """Remove every match of a regular expression."""
    return F.regexp_replace(text, pattern, "")


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split on a regex and return the part at the zero-based `index`, or null if out of range."""
    return F.get(F.split(text, separator, index + 2), index)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields. A field may be double-quoted, with `""` as an escaped quote."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(strip_pattern(field, r'^"|"\z'), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
