from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from barrelwise.llm import jaccard_join
from barrelwise.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_pairs,
)
from barrelwise.llm.queries import duplicate_classes
from barrelwise.llm.shingles import SimilaritySettings
from barrelwise.session import MAX_BROADCAST_BYTES, setting
from tests.compare import assert_rows
from tests.llm.corpus import ODD_TEXTS, documents, mutate_text, tokenize, prose
from tests.support import create_df, group_by, load_rows


def build_shingle_sets(rows, shingle_size: int = 5) -> dict[int, set]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = tokenize(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    return shingle_sets


def find_similar_pairs(
    shingle_sets: dict[int, set], min_percent: int = 75
) -> Iterator[tuple]:
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (overlap := len(left & right)) and 100 * overlap >= min_percent * len(
            left | right
        ):
            yield a, b, overlap / len(left | right)


def reference_near_duplicates(
    rows, shingle_size: int = 5, min_percent: int = 75
) -> list[tuple]:
    shingle_sets = build_shingle_sets(rows, shingle_size)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in find_similar_pairs(shingle_sets, min_percent):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold groups, a chain of edits, texts sharing a passage, and duplicates."""
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        "ONE",
        "one two",
        "two one",
        "É a b c d e",
        "é a b c d e",
    ]
    for seed in range(12):
        base_text = prose(seed, 30 + 15 * seed)
        texts += [
            mutate_text(base_text, variant % (2 + seed // 2), variant)
            for variant in range(2 + seed)
        ]
    texts += [mutate_text(prose(50, 100), 1 + seed % 3, seed) for seed in range(120)]
    texts += [f"{prose(60, 60)} {prose(100 + seed, seed % 25)}" for seed in range(60)]
    texts += [prose(70, 40)] * 30
    for step in range(40):
        texts.append(mutate_text(texts[-1] if step else prose(80, 100), 2, step))
    Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("settings", "broadcast_bytes"),
    [
        (SimilaritySettings(), 2**25),
        (SimilaritySettings(common=3, cell_shingles=700), 0),
        (
            SimilaritySettings(
                shingle_words=2, min_percent=30, orders=1, cell_shingles=2000
            ),
            2**25,
        ),
    ],
)
def test_clusters_match_reference(spark, settings, broadcast_bytes):
    texts = make_near_duplicate_texts()
    expected = reference_near_duplicates(
        enumerate(texts), settings.shingle_words, settings.min_percent
    )
    with setting(spark, MAX_BROADCAST_BYTES, broadcast_bytes):
        assert_rows(
            cluster_near_duplicates(documents(spark, texts), settings), expected
        )


@pytest.mark.parametrize(
    "settings", [SimilaritySettings(), SimilaritySettings(common=3, cell_shingles=300)]
)
def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark, settings):
    texts = make_near_duplicate_texts()
    shingle_sets = build_shingle_sets(enumerate(texts))
    duplicate_groups = group_by(
        filter(shingle_sets.get, shingle_sets),
        lambda doc_id: frozenset(shingle_sets[doc_id]),
    ).values()
    exact_pairs = [
        (first, other, 1.0) for first, *others in duplicate_groups for other in others
    ]
    similar_pairs = find_similar_pairs(
        {first: shingle_sets[first] for first, *_ in duplicate_groups}
    )
    assert_rows(
        find_near_duplicate_pairs(documents(spark, texts), settings),
        [*exact_pairs, *similar_pairs],
    )


def test_clusters_match_reference_on_sample_data(spark, sample_dir):
    rows = [(row.doc_id, row.text) for row in load_rows(sample_dir, "documents")]
    assert_rows(duplicate_classes(spark, sample_dir), reference_near_duplicates(rows))


def test_similarity_threshold_is_exact_for_very_long_texts(spark):
    text_specs = [(1, 40_004), (1, 30_004), (2, 40_004), (2, 30_003)]
    result_df = cluster_near_duplicates(
        documents(spark, [prose(*spec) for spec in text_specs])
    )
    assert_rows(
        result_df, [(0, 40_000, 0), (1, 30_000, 0), (2, 40_000, 2), (3, 29_999, 3)]
    )


def test_large_cluster_scales_linearly_and_is_split_across_tiles(spark):
    base_text = prose(1, 200)
    num_docs = 3000
    tile_sizes = []

    def record_tile_sizes(tiles, settings, original_links=jaccard_join._links):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_links(tiles, settings)

    docs_df = documents(
        spark, [mutate_text(base_text, 1, seed) for seed in range(num_docs)]
    )
    with patch.object(jaccard_join, "_links", record_tile_sizes):
        result_df = cluster_near_duplicates(
            docs_df, SimilaritySettings(cell_shingles=10_000)
        )
    assert_rows(result_df.groupBy("component_id").count(), [(0, num_docs)])
    # Comparing all pairs of the cluster's 60 cells would replicate each document 60 times.
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 12 * num_docs


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second = prose(1), prose(2)
    rows = [
        (5, first),
        (3, mutate_text(first, 1, 0)),
        (9, first),
        (7, second),
        (7, second),
        (8, second),
    ]
    rows += [(None, first), (None, first), (1, None), (2, None), (4, "b"), (4, "a")]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", rows)
    )
    assert_rows(deduplicated_df, [rows[1], (7, second), *rows[6:10], (4, "a")])
