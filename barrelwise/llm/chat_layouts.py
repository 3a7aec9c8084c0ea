"""Normalize JSON records of many layouts to canonical turns, detecting the layout by fingerprint.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. Each distinct
fingerprint is matched to a `Layout` once, and that layout's mapping is applied to all its records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import compute_once, let
from barrelwise.llm.columns import null_to_empty
from barrelwise.operators.joins import lookup_join
from barrelwise.operators.slices import SLICE_COLUMN, Slices
from barrelwise.workspace import materialize

ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
MAX_TURNS_PER_PART = 2048

# Text prefix length used in a conversation's split points. These are broadcast, so keep it short.
_PREFIX_CHARS = 32
# Fields and arrays nested more deeply than this are excluded from the fingerprint.
_MAX_DEPTH = 6


@dataclass(frozen=True)
class TurnSpec:
    """Specifies how to extract one turn from a record, or one per element of the array at `each`.

    The non-empty values at the `text` paths are joined with blank lines. The role is either fixed,
    or read from `role_at` and then mapped through `ROLE_ALIASES` if `aliased`. `optional` turns are
    omitted if they have no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    aliased: bool = False
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """A chat schema: records that have all the `required` paths are mapped to turns by `parts`."""

    name: str
    required: tuple[str, ...]
    parts: tuple[TurnSpec, ...]


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), role="system", optional=True)


def _multi_turn_layout(
    field: str, role_path: str, *text_paths: str, aliased: bool = False
) -> Layout:
    spec = TurnSpec(text_paths, role_at=role_path, aliased=aliased, each=f"{field}[]")
    required = f"{field}[].{role_path}", f"{field}[].{text_paths[0]}"
    return Layout(field, required, (_SYSTEM_TURN, spec))


def _single_turn_layout(answer_path: str, *prompt_paths: str) -> Layout:
    specs = (
        _SYSTEM_TURN,
        TurnSpec(prompt_paths, role="user"),
        TurnSpec((answer_path,), role="assistant"),
    )
    return Layout(
        f"{prompt_paths[0]}/{answer_path}", (prompt_paths[0], answer_path), specs
    )


# Order matters: the first matching layout is used.
LAYOUTS = (
    _multi_turn_layout("turns", "role", "text"),
    _multi_turn_layout("messages", "role", "content", "content[].text"),
    _multi_turn_layout("conversations", "from", "value", aliased=True),
    _multi_turn_layout("contents", "role", "parts[].text", aliased=True),
    _single_turn_layout("output", "instruction", "input"),
    _single_turn_layout("response", "instruction", "context"),
    _single_turn_layout("completion", "prompt"),
    _single_turn_layout("response", "prompt"),
    _single_turn_layout("answer", "question"),
)


def collect_turns(
    conversations: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, part, is_whole, turns).

    Turns are ordered by `turn` (nulls last), then by role and text; duplicate rows are preserved.
    Null roles and texts become empty strings, and rows with a null id form one conversation.

    A typical conversation yields one row with `is_whole` set. A longer one is split into rows of
    about `part_turns` turns; concatenating their formatted texts in `part` order gives the full
    text. Only rows with the same turn, role and text prefix are guaranteed to share a part.
    """
    turns_df = conversations.select(
        # Wrap the key in a struct for null-safe equality.
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("is_last"),
        "turn",
        null_to_empty("role").alias("role"),
        F.left(null_to_empty("text"), F.lit(_PREFIX_CHARS)).alias("opening"),
        null_to_empty("text").alias("text"),
    )
    slices = Slices.plan(
        turns_df, ["key"], ["is_last", "turn", "role", "opening"], part_turns
    )
    content = F.struct("role", "text").alias("content")
    sorted_turns = F.sort_array(F.collect_list(F.struct("is_last", "turn", content)))
    parts_df = (
        slices.assign(turns_df)
        .groupBy("key", SLICE_COLUMN)
        .agg(sorted_turns["content"].alias("turns"))
    )
    if slices.cuts is None:
        is_whole = F.lit(True)
    else:
        parts_df = parts_df.join(F.broadcast(slices.cuts), "key", "left")
        is_whole = F.isnull("cuts")
    return parts_df.select(
        "key.conv_id",
        F.col(SLICE_COLUMN).alias("part"),
        is_whole.alias("is_whole"),
        "turns",
    )


def profile_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return `paths`, `layout` and `n_records` for each `fingerprint` of the JSON in `record`."""

    def matches(layout: Layout) -> Column:
        return F.size(F.array_except(F.lit(list(layout.required)), "paths")) == 0

    return (
        compute_once(
            records.select("record"), paths=_field_paths(F.try_parse_json("record"))
        )
        .groupBy("paths")
        .agg(F.count("*").alias("n_records"))
        .withColumn("fingerprint", _fingerprint(F.col("paths")))
        .withColumn(
            "layout",
            F.coalesce(*(F.when(matches(layout), layout.name) for layout in layouts)),
        )
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Map each (conv_id, record) row to (conv_id, fingerprint, layout, turns).

    Each turn is a (role, text) struct. Ids may be null or duplicated. Null roles and texts become
    empty strings, and fields not in the layout are ignored. A record that is null, is invalid JSON
    or matches no layout gets null `layout` and `turns`; use `profile_layouts` to inspect these.
    """

    def apply_layout(record: Column) -> Column:
        turns = (
            F.concat(*(_extract_turns(record, spec) for spec in layout.parts))
            for layout in layouts
        )
        conditions = (F.col("layout") == layout.name for layout in layouts)
        return F.coalesce(*map(F.when, conditions, turns))

    profile_df = profile_layouts(records, layouts).where("layout IS NOT NULL")
    layout_lookup_df = materialize(profile_df.select("fingerprint", "layout"))
    fingerprint = _fingerprint(_field_paths(F.try_parse_json("record")))
    fingerprinted_df = compute_once(
        records.select("conv_id", "record"), fingerprint=fingerprint
    )
    return lookup_join(
        fingerprinted_df, layout_lookup_df, ["fingerprint"], "left"
    ).select(
        "conv_id",
        "fingerprint",
        "layout",
        let(F.try_parse_json("record"), apply_layout).alias("turns"),
    )


def _fingerprint(paths: Column) -> Column:
    return F.sha2(F.to_json(paths), 256)


def _field_paths(record: Column) -> Column:
    """Return the sorted, distinct paths of all fields and array elements."""

    def collect_paths(value: Column, path: Column, depth: int) -> Column:
        def make_field_node(entry: Column) -> Column:
            escaped_name = F.regexp_replace(entry["key"], r"[.\[\\]", r"\\$0")
            return make_node(F.concat_ws(".", path, escaped_name), entry["value"])

        def make_node(child_path: Column, child_value: Column) -> Column:
            return F.struct(child_path.alias("path"), child_value.alias("value"))

        def collect_subtree_paths(node: Column) -> Column:
            node_path = F.array(node["path"])
            if depth == 1:
                return node_path
            return F.concat(
                node_path, collect_paths(node["value"], node["path"], depth - 1)
            )

        children = F.coalesce(
            F.transform(
                F.map_entries(value.try_cast("map<string, variant>")), make_field_node
            ),
            F.transform(
                _array_elements(value),
                lambda x: make_node(F.concat_ws("", path, F.lit("[]")), x),
            ),
        )
        return F.array_distinct(F.flatten(F.transform(children, collect_subtree_paths)))

    root_path = F.lit(None).cast("string")
    return F.sort_array(
        let(record, lambda value: collect_paths(value, root_path, _MAX_DEPTH))
    )


def _array_elements(value: Column) -> Column:
    return F.coalesce(value.try_cast("array<variant>"), F.array())


def _values_at(value: Column, path: str) -> Column:
    """Return all values at a path, in order, where `[]` matches every element of an array."""
    field, is_array, rest = path.removeprefix(".").partition("[]")
    field_value = F.try_variant_get(value, f"$.{field}", "variant") if field else value
    if not is_array:
        return F.array(field_value)
    return F.flatten(
        F.transform(_array_elements(field_value), lambda x: _values_at(x, rest))
    )


def _extract_turns(record: Column, spec: TurnSpec) -> Column:
    def cast_to_string(value: Column) -> Column:
        return F.when(
            value.try_cast("array<variant>").isNull(), value.try_cast("string")
        )

    def build_turn(source: Column) -> Column:
        values = F.concat(*(_values_at(source, path) for path in spec.text))
        texts = F.filter(F.transform(values, cast_to_string), lambda text: text != "")
        return F.struct(
            _resolve_role(source, spec).alias("role"),
            F.array_join(texts, "\n\n").alias("text"),
        )

    turns = F.transform(_values_at(record, spec.each or ""), build_turn)
    return F.filter(turns, lambda turn: turn["text"] != "") if spec.optional else turns


def _resolve_role(source: Column, spec: TurnSpec) -> Column:
    if spec.role_at is None:
        return F.lit(spec.role)
    role = null_to_empty(F.try_variant_get(source, f"$.{spec.role_at}", "string"))
    aliases = ROLE_ALIASES.items() if spec.aliased else ()
    return F.coalesce(*(F.when(role == alias, name) for alias, name in aliases), role)
