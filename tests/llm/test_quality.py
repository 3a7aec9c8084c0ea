from __future__ import annotations

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from barrelwise.llm.quality import Rule, assess_quality, drop_low_quality
from barrelwise.llm.queries import quality_verdicts
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    document_rows,
    documents,
    prose,
    write_corpus,
)
from tests.support import load_rows


def counted_by_hand(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark, sample_dir, tmp_path):
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "# "], k=n)) for n in range(5, 400, 9)
    ]
    sample_texts = [row.text for row in load_rows(sample_dir, "documents")]
    texts = [
        *ODD_TEXTS,
        *repetitive_texts,
        *sample_texts,
        f"{prose(1, 60_000)} {prose(1, 9)}",
    ]
    results = collect_by_id(
        quality_verdicts(spark, write_corpus(tmp_path, documents=document_rows(texts)))
    )
    assert [results[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(counted_by_hand, texts)
    )
    assert not any(row.kept and row.base_failed for row in results.values())


def test_each_rule_flags_only_its_target_text(spark):
    words = prose(1).split()
    lines = [prose(seed, 8) for seed in range(10)]
    text_by_rule = {
        "too_short": prose(1, 19),
        "repeated_passages": f"{prose(1, 20)} {prose(2, 40)} {prose(1, 20)}",
        "word_length": " ".join(
            word if i % 4 == 0 else word * 4 for i, word in enumerate(words)
        ),
        "symbols": " ".join(word + "#" * (i % 2) for i, word in enumerate(words)),
        "letterless_words": " ".join(
            str(i) if i % 2 else word for i, word in enumerate(words)
        ),
        "stop_words": " ".join(word for i, word in enumerate(words) if i % 4),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": prose(1) + "\nagain" * 5,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    results = collect_by_id(
        assess_quality(documents(spark, [*text_by_rule.values(), prose(1, 20)]))
    )
    assert [results[doc_id].broken_rules for doc_id in sorted(results)] == [
        *([rule] for rule in text_by_rule),
        [],
    ]


def test_ratio_equal_to_threshold_passes(spark):
    passage = " ".join(prose(1, 13).split()[1:])
    texts = [
        f"{passage} x {prose(2, filler_length)} y {passage}"
        for filler_length in (54, 53)
    ]
    results = collect_by_id(assess_quality(documents(spark, texts)))
    assert [
        (results[i].n_repeat_words, results[i].n_words, results[i].kept) for i in (0, 1)
    ] == [
        (24, 80, True),
        (24, 79, False),
    ]


def test_stop_word_rule_is_skipped_for_unsupported_languages(spark):
    docs_df = documents(spark, [" ".join(f"kata{i}" for i in range(50))])
    assert drop_low_quality(docs_df).isEmpty()
    assert drop_low_quality(docs_df.drop("lang")).isEmpty()
    assert drop_low_quality(docs_df.withColumn("lang", F.lit("id"))).count() == 1


def test_short_texts_are_exempt_from_stop_word_and_ellipsis_rules(spark):
    texts = [" ".join(f"kata{i}" for i in range(49)), f"- {prose(1)}..."]
    assert drop_low_quality(documents(spark, texts)).count() == 2


def test_custom_rules_replace_defaults(spark):
    filtered_df = drop_low_quality(
        documents(spark, ["a b", "a b c"]), [Rule("long", "n_words", at_most=2)]
    )
    assert [row.text for row in filtered_df.collect()] == ["a b"]


def test_quality_filter_agrees_with_manual_labels(spark, sample_dir):
    results = collect_by_id(quality_verdicts(spark, sample_dir))
    labelled_rows = [
        (results[row.doc_id], row.quality) for row in load_rows(sample_dir, "labels")
    ]
    assert all(
        row.kept for row, is_good in labelled_rows if is_good and not row.base_failed
    )
    assert sum(row.kept for row, is_good in labelled_rows if not is_good) <= 1
