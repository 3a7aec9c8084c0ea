"""Extract tables and spans from fetched HTML with Spark's regular expressions.

A single pass reduces a page to *simplified HTML*: its text plus only the tags needed for the search.
Comments, scripts, attributes and all other tags are stripped, so they cannot be mistaken for
content and downstream expressions stay simple. An unclosed table or span is treated as missing,
because a truncated page may end in the middle of a number.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.functions.text import strip_pattern

_NAME_END = r"(?=[\s/>])"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_TAG_ATTRIBUTES = rf"(?:[^>=]++|=\s*+(?:{_QUOTED})?+)*+"
_TABLE_TAGS = "table|thead|tbody|tfoot|tr|td|th"

_LEGACY_ENTITY_NAMES = "|".join(name for name in html5 if not name.endswith(";"))
_ENTITY = rf"^&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++;|{_LEGACY_ENTITY_NAMES})"
# Browsers decode numeric character references 128 to 159 as Windows-1252.
_CP1252_CHARS = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)
# Spark map lookups are linear scans, so the most common entities come first.
_COMMON_ENTITIES = {
    name: html5[name] for name in ("nbsp;", "amp;", "lt;", "gt;", "quot;")
}
_ENTITIES_JSON = json.dumps(_COMMON_ENTITIES | html5)


def _simplify_html(
    html: Column, tag: str, attribute: str, value: str, allowed_tags: str
) -> Column:
    """Reduce HTML to its text and `allowed_tags`, with attributes stripped.

    A `tag` whose `attribute` equals `value` is rewritten as a marker such as `<divid>`.
    """
    other_attribute = (
        rf"[\s/]*+(?!{attribute}[\s=/>])[^\s=/>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
    )
    escaped = rf"\Q{value}\E"
    value_patterns = [f'"{escaped}"', f"'{escaped}'"] + (
        [] if " " in value else [rf"{escaped}(?=[\s>])"]
    )
    target_attribute = rf"[\s/]*+({attribute})\s*+=\s*+(?-i:{'|'.join(value_patterns)})"
    # Capture groups 2 and up are preserved in the replacement.
    markup_patterns = (
        r"<!--.*?(?:-->|\z)",
        rf"<(script|style){_NAME_END}.*?(?:</\1{_NAME_END}[^>]*+>|\z)",
        rf"(<{tag}){_NAME_END}(?:{other_attribute})*+{target_attribute}{_TAG_ATTRIBUTES}(>)",
        rf"(</?(?:{allowed_tags})){_NAME_END}{_TAG_ATTRIBUTES}(>)",
        rf"<(?:/?[a-z]{_TAG_ATTRIBUTES}|[!?][^>]*+)(?:>|\z)",
    )
    needs_rewrite = f"(?=<(?!/?(?:{allowed_tags})>))"
    return F.regexp_replace(
        html, f"(?is){needs_rewrite}(?:{'|'.join(markup_patterns)})", "$2$3$4$5$6"
    )


def _after_nth_tag(simplified_html: Column, opening_tag: str, nth: int = 1) -> Column:
    """Return everything after the nth `<opening_tag>`, or null if there are fewer matches."""
    return F.get(F.split(simplified_html, f"(?i)<{opening_tag}>", nth + 1), nth)


def _until_closing_tag(fragment: Column, tag: str, opening_tag: str) -> Column:
    """Return `fragment` up to the `</tag>` of its enclosing element, or null if it is unclosed."""

    def update_depth(acc: Column, piece: Column) -> Column:
        depth = acc.depth + F.regexp_count(piece, F.lit(f"(?i)<{opening_tag}>")) - 1
        next_state = F.struct(depth.alias("depth"), (acc.taken + 1).alias("taken"))
        return F.when(acc.depth > 0, next_state).otherwise(acc)

    def extract_content(segments: Column) -> Column:
        initial_state = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("taken"))
        return let(
            F.aggregate(segments, initial_state, update_depth).taken,
            lambda count: F.when(
                count < F.size(segments),
                F.array_join(F.slice(segments, 1, count), f"</{tag}>"),
            ),
        )

    return let(F.split(fragment, f"(?i)</{tag}>"), extract_content)


def _extract_div_content(html: Column, div_id: str, allowed_tags: str) -> Column:
    """Return the simplified HTML inside the first `div` with id `div_id`.

    An unclosed `div` extends to the end of the page.
    """
    fragment = _after_nth_tag(
        _simplify_html(html, "div", "id", div_id, f"div|{allowed_tags}"), "divid"
    )
    inner_html = let(
        fragment,
        lambda text: F.coalesce(_until_closing_tag(text, "div", "div(?:id)?"), text),
    )
    return strip_pattern(inner_html, "(?i)</?div(?:id)?>")


def _extract_span_text(fragment: Column) -> Column:
    inner_html = _until_closing_tag(fragment, "span", "span(?:class)?")
    return decode_entities(strip_pattern(inner_html, "(?i)</?span(?:class)?>"))


def _decode_code_point(code: Column) -> Column:
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        F.when(
            code.between(128, 159), F.substr(F.lit(_CP1252_CHARS), code - 127, F.lit(1))
        )
        .when(is_valid, F.decode(utf32, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def _decode_leading_entity(piece: Column) -> Column:
    def replace_entity(entity: Column) -> Column:
        decimal = F.regexp_extract(entity, r"^#0*([0-9]{1,7});?\z", 1)
        hexadecimal = F.conv(
            F.regexp_extract(entity, r"^#[xX]0*(\w{1,6});?\z", 1), 16, 10
        )
        code = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
        named_entities = F.from_json(F.lit(_ENTITIES_JSON), "map<string,string>")
        character = F.when(
            entity.startswith("#"), let(code, _decode_code_point)
        ).otherwise(F.try_element_at(named_entities, entity))
        return F.coalesce(
            F.concat(character, F.substr(piece, F.length(entity) + 2)), piece
        )

    entity = F.regexp_extract(piece, _ENTITY, 1)
    return F.when(piece.startswith("&"), let(entity, replace_entity)).otherwise(piece)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass."""

    def decode(raw: Column) -> Column:
        segments = F.transform(F.split(raw, "(?=&)"), _decode_leading_entity)
        return F.when(raw.contains("&"), F.array_join(segments, "")).otherwise(raw)

    return let(text, decode)


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def extract_first_table(html: Column, div_id: str) -> Column:
    """Return the first table in the first `div` with id `div_id` as simplified HTML, or null."""
    return _until_closing_tag(
        _after_nth_tag(_extract_div_content(html, div_id, _TABLE_TAGS), "table"),
        "table",
        "table",
    )


def extract_table_rows(table: Column, body_only: bool = False) -> Column:
    """Return the rows of a table from `extract_first_table`, in document order.

    If `body_only` is set, only rows inside a `tbody` are returned.
    """
    section = "t(?:head|body|foot)"
    if body_only:
        bodies = F.regexp_extract_all(
            table, F.lit(rf"(?is)<tbody>(.*?)(?=</?{section}>|\z)")
        )
        table = F.array_join(bodies, "</tbody>")
    return F.regexp_extract_all(
        table, F.lit(rf"(?is)<tr>(.*?)(?=</?(?:tr|{section})>|\z)")
    )


def cell_texts(row: Column) -> Column:
    """Return the untrimmed text of each `td` and `th` cell in a row from `extract_table_rows`."""
    cells = F.regexp_extract_all(row, F.lit(r"(?is)<t[dh]>(.*?)(?=</?t[dh]>|\z)"))
    return F.transform(cells, decode_entities)


def extract_span_text_by_class(html: Column, css_class: str) -> Column:
    """Return the text of the first `span` whose class is exactly `css_class`, or null."""
    return _extract_span_text(
        _after_nth_tag(
            _simplify_html(html, "span", "class", css_class, "span"), "spanclass"
        )
    )


def extract_container_spans(html: Column, div_id: str) -> Column:
    """Return the text and `span` tags of the first `div` with id `div_id`, or null if missing.

    The result is the input to `extract_nth_span_text`.
    """
    return _extract_div_content(html, div_id, "span")


def extract_nth_span_text(spans: Column, nth: int) -> Column:
    """Return the text of the nth span (1-based, at any depth) from `extract_container_spans`."""
    return _extract_span_text(_after_nth_tag(spans, "span", nth))
