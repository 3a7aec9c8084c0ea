from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from barrelwise.llm.queries import language_model_scores
from barrelwise.llm.scoring import score_documents
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from tests.compare import assert_rows
from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents, tokenize, prose
from tests.support import load_rows


class SequentialContextTreeWeighting:
    """Textbook context-tree weighting that updates the context path one bit at a time."""

    def __init__(self, depth: int):
        self.depth = depth
        # Each node holds zero and one counts, then the logs of its Krichevsky-Trofimov (KT)
        # estimate, the product of its children's probabilities, and the mean of those two.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def code(self, text: str | None, learn: bool) -> float:
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        log_probability = 0.0
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (bits[:bit_index], data[pos - n : pos])
                    for n in range(self.depth, -1, -1)
                ]
                log_probability += self._step(path, int(bits[bit_index]), learn)
        return log_probability / math.log(10)

    def _step(self, path: list, bit: int, learn: bool) -> float:
        delta = None
        for key in path:
            zeros, ones, log_kt, log_children, prev_log_weighted = self.nodes[key]
            log_kt += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
            log_children = log_kt if delta is None else log_children + delta
            log_weighted = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            delta = log_weighted - prev_log_weighted
            if learn:
                self.nodes[key] = (
                    zeros + 1 - bit,
                    ones + bit,
                    log_kt,
                    log_children,
                    log_weighted,
                )
        return delta


def word_count_scores(rows: list[tuple]) -> list[tuple]:
    """Score (doc_id, text, held_out) rows with a Laplace-smoothed unigram model.

    Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) for each row.
    """
    tokenized_docs = [[*tokenize(text), None] for _, text, _ in rows]
    counts = Counter(
        token
        for tokens, row in zip(tokenized_docs, rows)
        if not row[2]
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens, (doc_id, _, held_out) in zip(tokenized_docs, rows)
    ]


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(2, 0), (4, 2000), (6, 2**25)])
def test_scores_match_sequential_reference_models(spark, depth, broadcast_bytes):
    texts = [text and text[:300] for text in ODD_TEXTS] + [
        prose(n % 9, 30).title() for n in range(14)
    ]
    rows = [(doc_id, text, doc_id % 3 == 2) for doc_id, text in enumerate(texts)]
    model = SequentialContextTreeWeighting(depth)
    for _, text, held_out in rows:
        model.code(text, learn=not held_out)
    expected = [
        (*baseline, model.code(text, False))
        for baseline, text in zip(word_count_scores(rows), texts)
    ]
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        scores_df = score_documents(
            documents(spark, texts), F.col("doc_id") % 3 != 2, depth
        )
    assert_rows(scores_df.drop("bits_per_byte"), expected)


def test_held_out_scores_are_close_to_training_scores_on_sample_data(spark, sample_dir):
    rows = [
        (row.doc_id, row.text, zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in load_rows(sample_dir, "documents")
    ]
    scores_df = language_model_scores(spark, sample_dir)
    assert_rows(scores_df.drop("score", "bits_per_byte"), word_count_scores(rows))
    medians = dict(
        scores_df.groupBy("held_out").agg(F.median("bits_per_byte")).collect()
    )
    assert medians[False] < medians[True] < min(3, 1.1 * medians[False])


def test_long_text_is_not_truncated_and_noise_lowers_score(spark):
    long_text, noise = prose(1, 300_000), "".join(
        Random(0).choices("QXZJ0123+#", k=2000)
    )
    results = collect_by_id(
        score_documents(
            documents(spark, [long_text, long_text, long_text + noise]),
            F.col("doc_id") == 0,
        )
    )
    assert results[0].score == pytest.approx(results[1].score)
    assert results[2].score < results[1].score - 2000 * math.log10(256)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        documents(spark, ["abc", None]), F.lit(None).cast("boolean")
    )
    assert_rows(
        scores_df.select("held_out", "base_score", "bits_per_byte"),
        [(True, 0.0, 8.0)] * 2,
    )
