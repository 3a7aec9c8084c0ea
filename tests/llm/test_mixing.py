from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from barrelwise.llm.mixing import MixConfig, mix_sources, plan_mix
from barrelwise.llm.queries import source_mix
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import ODD_TEXTS, document_rows, documents, tokenize, write_corpus
from tests.support import group_by, load_rows


def reference_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while active_weights := {
        name: weight for name, weight in weights.items() if name not in targets
    }:
        shares = {
            name: remaining * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        capped_shares = {
            name: max_epochs * sizes[name]
            for name in shares
            if shares[name] > max_epochs * sizes[name]
        }
        targets |= capped_shares or shares
        remaining -= sum(capped_shares.values())
    return targets


def assert_mix_matches_reference(spark, data_dir: str) -> None:
    sizes = {
        row.doc_id: len(tokenize(row.text)) for row in load_rows(data_dir, "documents")
    }
    mix = source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in mix) == sorted(sizes.items())
    rows_by_source = group_by(mix, lambda row: row.source)
    totals = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    for name, target in reference_mixing_targets(totals, weights, 1.5, 2).items():
        rows = rows_by_source[name]
        assert all(
            (r.source_size, r.target) == (totals[name], pytest.approx(target))
            for r in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_matches_reference_on_sample_data(spark, sample_dir):
    assert_mix_matches_reference(spark, sample_dir)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_handles_skewed_null_and_zero_token_sources(spark, tmp_path, broadcast_bytes):
    rng = Random(0)
    texts = [
        *ODD_TEXTS,
        *("w " * rng.randrange(60) for _ in range(3000)),
        "w " * 20_000,
    ]
    sources = ("hot",) * 12 + ("B", "B", "B", "a", "é", "\uffff", "𝒳", "", None, None)
    rows = [*document_rows(texts, sources), (-1, None, None, "wordless", None)]
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        assert_mix_matches_reference(spark, write_corpus(tmp_path, documents=rows))


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ["a b"] * 200, ("x", "y"))

    def collect_mix(seed: int, num_partitions: int) -> list[tuple]:
        config = MixConfig({"x": 3, "y": 1}, max_epochs=2, seed=seed)
        mix_df = mix_sources(docs_df.repartition(num_partitions), config)
        return sorted(collect_rows(mix_df.select("source", "epoch", "doc_id")))

    mix = collect_mix(1, 1)
    assert mix == collect_mix(1, 7) != collect_mix(2, 1)
    counts = {
        key: len(group) for key, group in group_by(mix, lambda row: row[:2]).items()
    }
    assert counts == {("x", 0): 100, ("x", 1): 50, ("y", 0): 50}


def test_infeasible_budget_caps_weighted_sources_at_max_epochs(spark):
    docs_df = documents(spark, ["w"] * 30, ("x", None, "unnamed"))
    plan_df = plan_mix(
        docs_df, MixConfig({"x": 9, None: 1}, budget=5, max_epochs=2.5), size=F.lit(4)
    )
    totals_df = plan_df.groupBy("source", "target").agg(F.sum("copies"))
    assert_rows(totals_df, [("x", 100.0, 25), (None, 100.0, 25), ("unnamed", 0.0, 0)])
