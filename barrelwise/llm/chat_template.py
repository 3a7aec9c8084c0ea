"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import compute_once, let
from barrelwise.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from barrelwise.llm.columns import prefix_sums


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `start`, its role, a line feed, its text, `end` and a line feed.

    Special tokens within a text are escaped with a backslash after their first character, even if
    they already have backslashes there. All other text is unchanged. Roles are URL-encoded.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {self.start[:1], self.end[:1]}
        suffixes = (self.start[1:], self.end[1:])
        conflicting_chars = (first_chars | {"\\", "\n"}) & set("".join(suffixes))
        if conflicting_chars or not all(suffixes) or not first_chars <= set("<[{"):
            raise ValueError(
                "a control string must begin with a bracket, and go on without that bracket,"
                " backslashes and line feeds"
            )

    def render(self, turns: Column) -> Column:
        """Return a struct of `text` and `loss_spans`, as 0-based (start, end) code point offsets."""

        def build_segment(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), F.url_encode(turn["role"]), F.lit("\n")
            )
            return F.struct(
                header.alias("head"),
                self._escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.learned_roles).alias("is_learned"),
            )

        def build_loss_span(segment: Column, turn_end: Column) -> Column:
            end = turn_end - len(self._tail)
            span = F.struct(
                (end - F.length(segment["body"])).alias("start"), end.alias("end")
            )
            return F.when(segment["is_learned"], span)

        def assemble(segments: Column) -> Column:
            texts = F.transform(
                segments, lambda s: F.concat(s["head"], s["body"], F.lit(self._tail))
            )
            turn_ends = prefix_sums(F.transform(texts, lambda text: F.length(text)))
            spans = F.filter(
                F.zip_with(segments, turn_ends, build_loss_span),
                lambda span: span.isNotNull(),
            )
            return F.struct(
                F.array_join(texts, "").alias("text"), spans.alias("loss_spans")
            )

        return let(F.transform(turns, build_segment), assemble)

    def parse(self, text: Column) -> Column:
        """Parse text produced by `render` back into turns."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, "\n", 1)
            body = F.substring_index(
                F.substr(segment, F.length(header) + 2), self.end, 1
            )
            return F.struct(
                F.url_decode(header).alias("role"), self._unescape(body).alias("text")
            )

        segments = F.filter(F.split(text, re.escape(self.start)), lambda _, i: i > 0)
        return F.transform(segments, parse_turn)

    def learned_texts(self, text: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span. Fixed-width UTF-32 avoids a scan per span."""

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = F.substr(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            # The decoder strips one byte-order mark, so prepend one to preserve any in the text.
            with_bom = F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes)
            return self._unescape(F.decode(with_bom, "UTF-32"))

        return let(
            F.encode(text, "UTF-32"),
            lambda utf32: F.transform(loss_spans, lambda s: extract_span(utf32, s)),
        )

    @property
    def _tail(self) -> str:
        return f"{self.end}\n"

    def _escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_heads(""), r"$1$2\\")

    def _unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_heads(r"\\"), "$1$2")

    def _control_heads(self, escape_pattern: str) -> str:
        """Matches the first character of either control string, as a group, and `then`."""
        return "|".join(
            rf"({re.escape(token[0])}){escape_pattern}(?=\\*+{re.escape(token[1:])})"
            for token in (self.start, self.end)
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Render each (conv_id, record) row as (conv_id, fingerprint, layout, text, loss_spans).

    JSON records are parsed as described in `normalize_turns`. The text is null for a record that
    matches no layout, and empty for a record with no turns.
    """
    turns_df = normalize_turns(records, layouts)
    rendered_df = compute_once(turns_df, turns=template.render(F.col("turns")))
    return rendered_df.select("conv_id", "fingerprint", "layout", "turns.*")
