"""Secret scanning: detect known credential patterns and high-entropy strings.

The scan is a single projection of built-in expressions. Spans are `(start, end, kind)`, with
zero-based code point offsets and an exclusive end.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.llm.columns import (
    index_range,
    null_to_empty,
    prefix_sums,
    with_derived_columns,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex that ends with its only capture group, which matches the secret.

    Secrets shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for runs of characters from `alphabet`.

    A run is flagged if any `window` consecutive characters have at least `min_bits` bits of entropy
    per character. A `fallback` class skips runs contained in a span from an earlier class.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    fallback: bool = False


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{12,})"),
    SecretPattern("hex", "([0-9a-f]{32,})"),
)
_BASE64 = string.ascii_letters + string.digits + "+/_-"
_LOWER_BASE36 = string.ascii_lowercase + string.digits
# Random windows average 3.5, 3.8, 4.2, 3.8 and 4.0 bits per character, respectively.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_base64", _BASE64, 24, 4.0),
    CharacterClass("entropy_base36_lower", _LOWER_BASE36, 20, 3.5, fallback=True),
    CharacterClass("entropy_base64", _BASE64, 20, 3.75, fallback=True),
)
# Known false positives of the entropy check.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^sha(?:256|384|512)-",  # Subresource Integrity hashes
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",  # placeholders and sequences
    r"^[A-Z/_-]+$",  # uppercase identifiers
    r"^(?!.*[A-Z]{2})[A-Za-z/_-]+$",  # words, paths and camelCase identifiers
)


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the spans found in each full text, sorted by start and then by rule order.

    Each pattern yields its leftmost non-overlapping matches. Each character class yields its
    high-entropy runs, with the peak window entropy in `bits`, unless the enclosing candidate string
    matches an `allowed` regex. The allowlist never suppresses pattern matches. Rows are scanned
    independently, so ids may be null or duplicated. Null or empty text has no spans.

    A pattern's span covers only the secret, or the full match if `whole_matches` is set.
    """
    text = null_to_empty("text")
    span_arrays = [
        _find_pattern_spans(text, pattern, rank, whole_matches)
        for rank, pattern in enumerate(patterns)
    ]
    if char_classes:
        span_arrays.append(
            _find_high_entropy_spans(
                text, char_classes, allowed, first_rank=len(patterns)
            )
        )
    spans = F.transform(
        F.sort_array(F.concat(*span_arrays)), lambda span: span.dropFields("rank")
    )
    return with_derived_columns(documents, spans, lambda secrets: {"secrets": secrets})


def peak_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy over a run's sliding windows, in bits per character.

    With c as the count of a character in the window, entropy is log2(window) - sum(c log2 c) /
    window. Each slide increments one count and decrements one, so the sum is updated incrementally.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            counts = acc["counts"]
            min_total = F.least(acc["least"], F.when(i >= window, acc["total"]))
            decrement = F.when(
                i >= window, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            delta = term_deltas[counts[incoming]] - decrement
            updated_counts = F.transform(
                counts,
                lambda count, symbol: F.when(symbol == incoming, count + 1)
                .when(symbol == outgoing, count - 1)
                .otherwise(count),
            )
            unchanged = F.when(
                incoming == outgoing, make_state(counts, acc["total"], min_total)
            )
            return unchanged.otherwise(
                make_state(updated_counts, acc["total"] + delta, min_total)
            )

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        return F.aggregate(
            index_range(F.size(symbols)),
            initial_state,
            slide_window,
            lambda acc: F.least(acc["least"], acc["total"]),
        )

    symbols = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return F.round(math.log2(window) - let(symbols, compute_min_total) / window, 6)


def _find_pattern_spans(
    text: Column, rule: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    def build_span(secret: Column, span_text: Column) -> Column:
        length = F.length(secret["value"])
        start = secret["start"] + length - F.length(span_text)
        match = F.struct(span_text.alias("value"), start.alias("start"))
        return F.when(
            length >= rule.min_length, _span(match, F.lit(0), rank, rule.kind)
        )

    def build_spans(secrets: Column) -> Column:
        span_texts = F.regexp_extract_all(
            text, F.lit(rule.pattern), 0 if whole_matches else 1
        )
        spans = F.filter(
            F.zip_with(secrets, span_texts, build_span), lambda span: span.isNotNull()
        )
        return F.when(F.size(secrets) == 0, F.array()).otherwise(spans)

    return let(_find_matches(text, rule.pattern), build_spans)


def _find_high_entropy_spans(
    text: Column,
    char_classes: Sequence[CharacterClass],
    allowed: Sequence[str],
    first_rank: int,
) -> Column:
    """Find long candidate runs over the union of all alphabets, then scan them with each class."""

    def find_class_spans(
        candidate: Column, rank: int, char_class: CharacterClass
    ) -> Column:
        def score_run(run: Column) -> Column:
            bits = peak_entropy(run["value"], char_class.alphabet, char_class.window)
            return _span(run, candidate["start"], rank, char_class.kind).withField(
                "bits", bits
            )

        runs = _find_matches(
            candidate["value"], _run_pattern(char_class.alphabet, char_class.window)
        )
        return F.filter(
            F.transform(runs, score_run),
            lambda span: span["bits"] >= char_class.min_bits,
        )

    def drop_redundant_spans(spans: Column) -> Column:
        def is_redundant(span: Column) -> Column:
            def is_covered_by(other: Column) -> Column:
                is_contained = (other["start"] <= span["start"]) & (
                    span["end"] <= other["end"]
                )
                return (other["rank"] < span["rank"]) & is_contained

            return span["rank"].isin(fallback_ranks) & F.exists(spans, is_covered_by)

        fallback_ranks = [
            rank
            for rank, char_class in enumerate(char_classes, first_rank)
            if char_class.fallback
        ]
        return F.filter(spans, lambda span: ~is_redundant(span))

    def scan_candidate(candidate: Column) -> Column:
        spans = F.concat(
            *(
                find_class_spans(candidate, *pair)
                for pair in enumerate(char_classes, first_rank)
            )
        )
        is_allowed = (
            candidate["value"].rlike("|".join(allowed)) if allowed else F.lit(False)
        )
        return F.when(is_allowed, F.array()).otherwise(spans)

    alphabets = "".join(char_class.alphabet for char_class in char_classes)
    pattern = _run_pattern(
        alphabets, min(char_class.window for char_class in char_classes)
    )
    return F.flatten(
        F.transform(
            F.transform(_find_matches(text, pattern), scan_candidate),
            drop_redundant_spans,
        )
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    return f"([{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}})"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value` and `start` offset of each match's trailing capture group.

    Spark does not return match offsets. The segments from the end of one match to the end of the
    next are contiguous, so the prefix sums of their lengths give the end offsets.
    """

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(value.alias("value"), (end - F.length(value)).alias("start"))

    segments = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), 0)
    ends = prefix_sums(F.transform(segments, lambda segment: F.length(segment)))
    return let(
        F.regexp_extract_all(text, F.lit(pattern), 1),
        lambda values: F.when(F.size(values) == 0, F.array()).otherwise(
            F.zip_with(values, ends, build_match)
        ),
    )


def _span(match: Column, offset: Column, rank: int, kind: str) -> Column:
    start = offset + match["start"]
    return F.struct(
        start.alias("start"),
        F.lit(rank).alias("rank"),
        (start + F.length(match["value"])).alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(None).cast("double").alias("bits"),
    )
