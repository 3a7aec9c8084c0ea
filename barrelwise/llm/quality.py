"""Quality rules: thresholds on cheap text statistics, compiled into a single projection.

The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.llm.columns import (
    null_to_empty,
    map_sliding_windows,
    with_derived_columns,
    words,
)

REPEAT_WINDOW = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutter_words",
    "n_letterless_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of the `COUNT_COLUMNS`, or on its ratio to another.

    The rule is skipped when the denominator is below `min_per`, as ratios over only a few words
    or lines are noisy.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")
    min_per: int = 1

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. A null count can yield null, which passes."""
        denominator = counts[self.per] if self.per else F.lit(1)
        metric = F.try_divide(counts[self.count], denominator)
        return (denominator >= self.min_per) & ~metric.between(
            self.at_least, self.at_most
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.2),
    Rule("letterless_words", "n_letterless_words", per="n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.03, min_per=50),
    Rule("stutter", "n_stutter_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, min_per=3),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, min_per=4),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `broken_rules` (violated rule names) and `kept` (no violations).

    Each row is evaluated independently on its full text, so ids may be null or duplicated and no
    shuffle is needed. Null or empty text has zero words and fails `too_short`. Stop words from all
    configured languages are counted; the count is null if a `lang` column names another language.
    """

    def build_output_columns(verdict: Column) -> dict[str, Column]:
        columns = {name: verdict[name] for name in (*COUNT_COLUMNS, "broken_rules")}
        return {**columns, "kept": _passes_rules(verdict)}

    return with_derived_columns(
        documents, _evaluate_rules(documents, rules, stop_words), build_output_columns
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with their columns unchanged."""
    return with_derived_columns(
        documents,
        _evaluate_rules(documents, rules, stop_words),
        lambda _: {},
        _passes_rules,
    )


def _passes_rules(verdict: Column) -> Column:
    return F.size(verdict["broken_rules"]) == 0


def _evaluate_rules(
    documents: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        )
        return counts.withField(
            "broken_rules", F.array_compact(violations.cast("array<string>"))
        )

    language = (
        F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None)
    )
    return let(
        _compute_counts(null_to_empty("text"), language, stop_words), apply_rules
    )


def _compute_counts(
    text: Column, language: Column, stop_words: Mapping[str, str]
) -> Column:
    stop_list = _stop_word_variants(stop_words)
    has_stop_list = language.isNull() | language.isin(*stop_words)

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        consecutive_duplicates = F.filter(
            tokens, lambda word, i: word == F.get(tokens, i - 1)
        )
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutter_words": F.size(consecutive_duplicates),
            "n_letterless_words": F.regexp_count(
                text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
            ),
            "n_stop_words": F.when(
                has_stop_list, F.size(F.filter(tokens, lambda w: w.isin(stop_list)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(F.struct(words(text).alias("words"), lines.alias("lines")), build_counts)


def _stop_word_variants(stop_words: Mapping[str, str]) -> list[str]:
    """List stop word case and punctuation variants; cheaper than normalizing every token."""
    base_words = {word for line in stop_words.values() for word in line.split()}
    case_variants = {
        form for word in base_words for form in (word, word.capitalize(), word.upper())
    }
    return sorted(word + suffix for word in case_variants for suffix in ("", ".", ","))


def _is_bullet(line: Column) -> Column:
    return F.left(F.ltrim(line, F.lit(" \t")), F.lit(1)).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated n-grams. A hash pre-check skips the sort for most texts."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def double_hash_window(values: Column, width: int) -> Column:
        return let(
            values,
            lambda arr: F.zip_with(
                arr, F.slice(arr, width + 1, F.size(arr)), hash_pair
            ),
        )

    def hash_pair(first: Column, second: Column) -> Column:
        return F.xxhash64(first, second)

    hashes = reduce(
        double_hash_window,
        (2**n for n in range(REPEAT_WINDOW.bit_length() - 1)),
        tokens,
    )
    may_have_duplicates = F.size(F.array_distinct(hashes)) < F.size(tokens)
    ngrams = F.transform(
        map_sliding_windows(
            tokens, REPEAT_WINDOW, lambda *window: F.concat_ws(" ", *window)
        ),
        lambda text, start: F.struct(text.alias("text"), start.alias("start")),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(may_have_duplicates, exact_count).otherwise(0)
