from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barrelwise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_item_matches,
)
from barrelwise.llm.queries import benchmark_contamination
from barrelwise.llm.suffix_array import sort_suffixes
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents, tokenize, prose
from tests.support import create_df, load_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_decontamination(data_dir: str) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item in load_rows(data_dir, "benchmark"):
        words = tokenize(item.text, WORD_PATTERN)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(
                f"{item.item_id}".replace("None", "")
            )
    lengths, rows = set(map(len, ngram_index)), []
    for document in load_rows(data_dir, "documents"):
        words = tokenize(document.text, WORD_PATTERN)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        rows.append(
            (
                document.doc_id,
                len(words),
                len(matched_positions),
                len(matched_items),
                digest,
                is_contaminated,
            )
        )
    return rows


def items(spark, *texts: str):
    return create_df(spark, corpus.SCHEMAS["benchmark"], enumerate(texts))


@given(st.lists(st.integers(0, 2), max_size=200), st.sampled_from([3, 2**20, 2**40]))
def test_suffixes_are_sorted(symbols, sentinel):
    text = [*symbols, sentinel]
    assert sort_suffixes(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("broadcast_bytes", [1500, 2**25])
def test_contamination_matches_reference(spark, tmp_path, broadcast_bytes):
    rng = Random(0)

    def make_random_text(length: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "b-"], k=length))

    benchmark = [(length, make_random_text(length)) for length in range(7, 30, 2)]
    benchmark += [
        (1, None),
        (2, "?!"),
        (3, "ÜNÏ ünï"),
        (None, "One"),
        (9, "a " * 40),
        benchmark[0],
    ]
    texts = [
        *ODD_TEXTS,
        *map(make_random_text, range(0, 600, 7)),
        "ÜnÏ ünï",
        "ünï ünï",
        prose(1, 400_000) + " one",
    ]
    corpus_dir = corpus.write_corpus(
        tmp_path, documents=corpus.document_rows(texts), benchmark=benchmark
    )
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        result_df = benchmark_contamination(spark, corpus_dir).drop("longest_match")
    assert_rows(result_df, reference_decontamination(corpus_dir))


def test_contamination_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_decontamination(sample_dir)
    assert any(row[-1] for row in expected)
    assert_rows(
        benchmark_contamination(spark, sample_dir).drop("longest_match"), expected
    )


def test_matches_are_maximal_and_stop_at_document_and_item_boundaries(spark):
    words = [f"w{i}" for i in range(60)]

    def join_words(start: int, end: int) -> str:
        return " ".join(words[start:end])

    texts = [
        f"x {join_words(5, 50)} x {join_words(0, 13)}",
        join_words(0, 12),
        join_words(12, 24),
    ]
    docs_df = create_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(1)
    results = collect_by_id(
        find_contamination(docs_df, items(spark, join_words(0, 30), join_words(30, 60)))
    )
    assert (
        results[0].matches == [(1, 26), (26, 46), (47, 60)]
        and results[0].longest_match == 25
    )
    assert results[1].matches == results[2].matches == []


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark_text = " ".join(f"w{i}" for i in range(13))
    docs_df = documents(
        spark,
        [
            f"{prose(1, 247)} {benchmark_text}",
            f"{prose(1, 248)} {benchmark_text}",
            None,
        ],
    )
    assert collect_by_id(
        drop_contaminated(docs_df, items(spark, benchmark_text))
    ).keys() == {1, 2}
    assert drop_contaminated(docs_df, items(spark)).count() == 3


def test_finds_longest_match_per_benchmark_item(spark):
    docs_df = documents(spark, ["a b c", "x x b c d e y", "e f", None])
    result_df = find_longest_item_matches(
        docs_df, items(spark, "a b c d e f", "q", "q f")
    )
    assert_rows(result_df, [("0", 4, 1, 1, 2), ("2", 1, 1, 2, 1)])
