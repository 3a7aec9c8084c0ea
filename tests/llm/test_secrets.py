"""Tests for secret scanning. All keys, tokens and passwords are fake."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

import pytest

from barrelwise.llm.queries import secret_spans
from barrelwise.llm.secrets import ALLOWLIST_PATTERNS, peak_entropy, scan_secrets
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    document_rows,
    documents,
    prose,
    write_corpus,
)
from tests.support import evaluate_column_function, load_rows

FAKE_SECRET = "q7Zr2LmX9vTk4BhW8nYc3PdJ6sGf1KaU"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("()(AKIA[A-Z0-9]+)", 16),
    "hex": ("()([0-9a-f]+)", 32),
}


def reference_find_secrets(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_pattern_detection_matches_reference(spark, sample_dir, tmp_path):
    rng = Random(0)
    fragments = "token|SeCrEt|api_key|to\u212aen|=|: |\"|'| |\n|𝒳|x".split("|")
    fragments += ["AKIA", "ABCDEF12", "0123456789abcdef"]
    random_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(200)]
    sample_texts = [row.text for row in load_rows(sample_dir, "documents")]
    many_secrets_text = f"é {prose(1, 5)} password={'f' * 32} " * 3000
    texts = [
        *ODD_TEXTS,
        "token=secret : longenough",
        *random_texts,
        *sample_texts,
        many_secrets_text,
    ]
    results = collect_by_id(
        secret_spans(spark, write_corpus(tmp_path, documents=document_rows(texts)))
    )
    for doc_id, text in enumerate(texts):
        spans, row = reference_find_secrets(text), results[doc_id]
        kind_counts = Counter(span.partition(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            kind_counts[kind] for kind in SECRET_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in SECRET_PATTERNS
        ] == spans


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [f'𝒳 token = "{"f" * 32}"', "password = 1234567", "API_KEY:12345678"]
    results = collect_by_id(
        secret_spans(spark, write_corpus(tmp_path, documents=document_rows(texts)))
    )
    for doc_id, spans in enumerate(["assign:2:43,hex:11:43", "", "assign:0:16"]):
        assert results[doc_id].spans == spans
        assert results[doc_id].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_incremental_entropy_matches_full_recomputation(spark):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng, alphabet = Random(1), string.ascii_lowercase
    tokens = [
        "".join(rng.choices(alphabet[:size], k=n))
        for size in (1, 2, 26)
        for n in (12, 13, 900)
    ]
    expected = [
        max(compute_entropy(token[i : i + 12]) for i in range(len(token) - 11))
        for token in tokens
    ]
    actual = evaluate_column_function(
        spark, lambda token: peak_entropy(token, alphabet, 12), tokens
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def detect_secret_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    results = collect_by_id(scan_secrets(documents(spark, texts), **options))
    return [
        [(span.kind, text[span.start : span.end]) for span in results[doc_id].secrets]
        for doc_id, text in enumerate(texts)
    ]


def test_classifies_high_entropy_strings_even_with_low_entropy_padding(spark):
    short_hex = "9f3a7c1e5b2d8046afc39e71d"
    padded = f"{'z' * 200}{FAKE_SECRET}{'z' * 200}"
    assert detect_secret_spans(
        spark, [f"𝒳 use {FAKE_SECRET}.", f"({short_hex})", padded]
    ) == [
        [("entropy_base64", FAKE_SECRET)],
        [("entropy_hex", short_hex)],
        [("entropy_base64", padded)],
    ]


def test_short_and_lowercase_keys_produce_one_span_each(spark):
    # Fake keys. The second has less than 4 bits of entropy per character.
    lowercase_keys = ["k3x9q7m2z8w4v6t1r5np", "k3x9q7m2z8w4v6k3x9q7m2z8"]
    mixed_case_keys = [FAKE_SECRET[:length] for length in range(20, 24)]
    assert detect_secret_spans(
        spark, [f"𝒳 use {key}." for key in (*lowercase_keys, *mixed_case_keys)]
    ) == [
        *([("entropy_base36_lower", key)] for key in lowercase_keys),
        *([("entropy_base64", key)] for key in mixed_case_keys),
    ]


def test_suppresses_false_positives_but_never_known_patterns(spark):
    benign_texts = [
        "3f2b8c1e-9d47-4a60-b5e3-7c0a1d9e8f26",
        f"sha384-{FAKE_SECRET}",
        string.ascii_letters + string.digits,
        "createDefaultMappingForQuickJobView",
        "3141592653589793238462643383279",
        prose(1, 500),
    ]
    assert detect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)
    assert all(detect_secret_spans(spark, benign_texts[1:4], allowed=()))
    assert detect_secret_spans(
        spark,
        [f"{FAKE_SECRET} token: {FAKE_SECRET}"],
        allowed=(*ALLOWLIST_PATTERNS, FAKE_SECRET),
    ) == [[("assign", FAKE_SECRET)]]
