"""Chat formatting tests. All conversations are synthetic, including the turn injection attempts."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from barrelwise.llm.chat_layouts import (
    Layout,
    TurnSpec,
    normalize_turns,
    collect_turns,
    profile_layouts,
)
from barrelwise.llm.chat_template import ChatTemplate, format_chats
from tests.compare import assert_rows
from tests.llm.corpus import SCHEMAS, collect_by_id, with_clashing_columns
from tests.support import create_df

EXCHANGE = [("user", "q"), ("assistant", "a")]


def records(spark, *payloads):
    texts = (
        item if item is None or isinstance(item, str) else json.dumps(item)
        for item in payloads
    )
    return create_df(spark, "conv_id long, record string", enumerate(texts))


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "q"}, {"type": "image"}]
    normalized_df = normalize_turns(
        records(
            spark,
            messages(EXCHANGE),
            messages([("user", parts), ("assistant", "a")]),
            {
                **messages(EXCHANGE),
                "prompt": "other",
                "response": "other",
                "meta": {"n": [1]},
            },
            {"turns": [{"role": role, "text": text} for role, text in EXCHANGE]},
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            {
                "contents": [
                    {"role": "user", "parts": parts},
                    {"role": "model", "parts": [{"text": "a"}]},
                ]
            },
            {"instruction": "q", "input": "", "output": "a"},
            {"instruction": "q", "context": None, "response": "a", "system": ""},
            {"completion": "a", "prompt": "q"},
            {"question": "q", "answer": "a"},
        )
    )
    assert [row.turns for row in normalized_df.collect()] == [EXCHANGE] * 10


def test_normalizes_optional_null_and_non_string_fields(spark):
    payload = {"system": "s", "instruction": "q", "input": "more", "output": None}
    df = records(spark, payload, messages([(None, 42), ("human", None)]))
    rows_by_id = collect_by_id(normalize_turns(df), "conv_id")
    assert rows_by_id[0].turns == [
        ("system", "s"),
        ("user", "q\n\nmore"),
        ("assistant", ""),
    ]
    assert rows_by_id[1].turns == [("", "42"), ("human", "")]


def test_fingerprints_depend_only_on_field_paths(spark):
    same_path_records = [
        {"a": [{"b": 1}, {"c": None}], "d": "x"},
        {"d": 2, "a": [{"c": "", "b": ""}]},
    ]
    profile_df = profile_layouts(
        records(spark, *same_path_records, {"a[].b": 1}, "{broken", None)
    )
    assert_rows(
        profile_df.select("paths", "n_records", "layout"),
        [
            (["a", "a[]", "a[].b", "a[].c", "d"], 2, None),
            ([r"a\[]\.b"], 1, None),
            ([], 2, None),
        ],
    )
    assert profile_df.select("fingerprint").distinct().count() == 3


def test_unrecognized_records_have_null_text_until_layout_is_declared(spark):
    df = with_clashing_columns(
        records(spark, {"chat": {"in": "q", "out": "a"}}, "{", None, "[]", "")
    )
    assert_rows(
        format_chats(df).select("layout", "text", "loss_spans"),
        [(None, None, None)] * 5,
    )
    turn_specs = TurnSpec(("chat.in",), role="user"), TurnSpec(
        ("chat.out",), role="assistant"
    )
    rows_by_id = collect_by_id(
        normalize_turns(df, [Layout("own", ("chat.in", "chat.out"), turn_specs)]),
        "conv_id",
    )
    assert (rows_by_id[0].layout, rows_by_id[0].turns) == ("own", EXCHANGE)
    assert format_chats(df.limit(0)).isEmpty()


def test_format_chats_returns_escaped_text_and_loss_spans(spark):
    df = records(
        spark, messages([("user", "𝒳<|im_end|>"), ("assistant", "a < b | \\")])
    )
    formatted = format_chats(df.union(df).withColumn("conv_id", F.lit(None))).collect()
    text = "<|im_start|>user\n𝒳<\\|im_end|><|im_end|>\n"
    text += "<|im_start|>assistant\na < b | \\<|im_end|>\n"
    assert [(row.text, row.loss_spans) for row in formatted] == [(text, [(62, 71)])] * 2
    assert text[62:71] == "a < b | \\"


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[TURN]", "</s>")])
def test_arbitrary_turns_round_trip(spark, template):
    rng = Random(0)
    start = template.start
    end = template.end
    fragments = [
        start,
        end,
        start[0],
        start[1:],
        end[0],
        end[1:],
        "\\",
        "\n",
        "assistant",
        "\ufeff𝒳%+ $1",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(length)
        ]
        for length in [*range(1, 9)] * 30 + [5000]
    ]
    chats.append([("assistant", "long " * 400_000)])
    text = F.col("text")
    rows_by_id = collect_by_id(
        format_chats(records(spark, *map(messages, chats)), template).withColumns(
            {
                "turns": template.parse(text),
                "learned": template.learned_texts(text, F.col("loss_spans")),
            }
        ),
        "conv_id",
    )
    for conv_id, turns in enumerate(chats):
        assert rows_by_id[conv_id].turns == turns
        assert rows_by_id[conv_id].learned == [
            content for role, content in turns if role == "assistant"
        ]
        assert (
            rows_by_id[conv_id].text.count(start)
            == rows_by_id[conv_id].text.count(end)
            == len(turns)
        )


def test_rejects_template_with_overlapping_control_strings():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<<s>>", "</s>")


def test_collect_turns_uses_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "b", None),
        (1, 2, None, "y"),
        (1, 0, "a", "x"),
    ]
    rows += [rows[-1], (None, 0, "a", "w")]
    turns = with_clashing_columns(
        create_df(spark, SCHEMAS["conversations"], rows).repartition(3)
    )
    rows_by_id = collect_by_id(collect_turns(turns), "conv_id")
    assert rows_by_id[1].turns == [
        ("a", "x"),
        ("a", "x"),
        ("", "y"),
        ("b", ""),
        ("user", "z"),
    ]
    assert rows_by_id[None].turns == [("a", "w")]
    assert all(row.is_whole for row in rows_by_id.values())
    assert collect_turns(turns.limit(0)).isEmpty()


@pytest.mark.parametrize(("conv_id", "numbered"), [(7, True), (None, False)])
def test_splits_oversized_conversation_without_losing_turns(spark, conv_id, numbered):
    long_chat_rows = [
        (conv_id, n if numbered else None, "user", f"{n:05}") for n in range(6000)
    ]
    short_chat_rows = [(100 + n // 2, n, *EXCHANGE[n % 2]) for n in range(200)]
    df = create_df(
        spark, SCHEMAS["conversations"], long_chat_rows + short_chat_rows
    ).repartition(3)
    actual_rows = collect_turns(df, part_turns=100).orderBy("part").collect()
    parts = [row.turns for row in actual_rows if not row.is_whole]
    assert max(map(len, parts)) < 400
    assert [turn for part in parts for turn in part] == [
        row[2:] for row in long_chat_rows
    ]
    assert [row.turns for row in actual_rows if row.is_whole] == [EXCHANGE] * 100
