"""Task-local operations for building, ordering and comparing word shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barrelwise.llm.batches import (
    RaggedArray,
    iter_chunks,
    hash_words,
    ranges,
    splitmix64,
    limit_arrow_batch_size,
)
from barrelwise.operators.components import component_roots

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching `shingle_words`-word shingle sets at Jaccard threshold `min_percent`.

    The other fields only affect performance, never the result: `orders` is the number of token
    orderings used for prefix filtering, `common` is the number of sets a shingle must appear in to
    count as common, and `cell_shingles` is the maximum number of shingles per cell.
    """

    shingle_words: int = 5
    min_percent: int = 75
    orders: int = 3
    common: int = 16
    cell_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")


def build_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, shingles) with each text's distinct 64-bit shingle hashes, ascending."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                sets = _distinct_shingles(hash_words(batch["text"][chunk]), width)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "shingles": sets.to_arrow()}
                )

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.selectExpr("CAST(doc_id AS long)", "text")
    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _distinct_shingles(words: RaggedArray, width: int) -> RaggedArray:
    # Zero-pad each text to complete the single shingle of a text shorter than `width` words.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = hashes * 0x2545F4914F6CDD1D + padded[offset : offset - width]
    counts = np.maximum(words.sizes - (width - 1), words.sizes > 0)
    starts = words.offsets[:-1] + width * np.arange(len(counts))
    shingles = RaggedArray.of_sizes(splitmix64(hashes[ranges(starts, counts)]), counts)
    for doc_shingles in shingles.lists():
        doc_shingles.sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


def rank_shingles(
    batches: Iterator[pa.RecordBatch], settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Sort each set by the first global ordering (frequency level, then hash) and pick its anchor.

    The input lists the `positions` and `levels` of common shingles; all others have level 0. The
    anchor is the minimum shingle within one frequency level of the last prefix shingle. Near
    duplicates usually share an anchor, while passages merely embedded in unrelated texts are
    skipped.
    """
    for batch in batches:
        sets = RaggedArray.from_arrow(batch["shingles"])
        positions = RaggedArray.from_arrow(batch["positions"])
        levels = np.zeros(len(sets.values), np.int8)
        set_indices = sets.owners
        common_indices = sets.offsets[positions.owners] + positions.values
        levels[common_indices] = RaggedArray.from_arrow(batch["levels"]).values
        order = np.argsort(set_indices << 8 | levels, kind="stable")
        shingles = sets.values[order]
        levels = levels[order]
        last_level = levels[sets.offsets[:-1] + _prefix_sizes(sets.sizes, settings) - 1]
        candidates = RaggedArray(shingles, sets.offsets).where(
            np.abs(levels - last_level[set_indices]) <= 1
        )
        columns = {
            "doc_id": batch["doc_id"],
            "size": sets.sizes,
            "anchor": np.minimum.reduceat(candidates.values, candidates.offsets[:-1]),
            "shingles": RaggedArray(shingles, sets.offsets).to_arrow(),
            "levels": RaggedArray(levels, sets.offsets).to_arrow(),
        }
        yield pa.record_batch(columns)


def find_tile_pairs(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return similar pairs (a, b, jaccard) between the tile's `is_left` and `is_right` sets.

    Uses prefix filtering: the prefixes of two similar sets overlap under any global ordering, so
    only pairs whose prefixes overlap under every ordering are verified.
    """
    sets = RaggedArray.from_arrow(tile["shingles"])
    levels = RaggedArray.from_arrow(tile["levels"]).values
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    sizes = sets.sizes
    group_keys = sets.owners << 8 | levels
    prefix_sizes = _prefix_sizes(sizes, settings)
    prefix_positions = ranges(sets.offsets[:-1], prefix_sizes)

    # Compare each pair only once when sets appear on both sides.
    candidates = (left[:, None] < right) | ~np.isin(right, left)
    for seed in range(settings.orders):
        shingle_indices = prefix_positions
        if seed:
            shingle_indices = np.lexsort((splitmix64(sets.values + seed), group_keys))[
                prefix_positions
            ]
        prefixes = RaggedArray.of_sizes(sets.values[shingle_indices], prefix_sizes)
        candidates &= _intersection_sizes(prefixes, left, right) > 0
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]
        if not candidates.size:
            break

    intersection = _intersection_sizes(sets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(
        candidates & (100 * intersection >= settings.min_percent * union)
    )
    a, b = np.sort(tile["doc_id"].to_numpy()[[left[rows], right[columns]]], axis=0)
    return pa.table(
        {"a": a, "b": b, "jaccard": intersection[rows, columns] / union[rows, columns]}
    )


def spanning_edges(edges: pa.Table) -> pa.Table:
    """Reduce `edges` to at most one edge (a, b) per id, preserving connected components."""
    codes, ids = pd.factorize(np.concatenate([edges["a"], edges["b"]]), sort=True)
    roots = ids[component_roots(len(ids), *np.split(codes, 2))]
    return pa.table({"a": roots, "b": ids}).filter(roots != ids)


def _prefix_sizes(sizes: np.ndarray, settings: SimilaritySettings) -> np.ndarray:
    """Return prefix lengths: one more than the number of shingles a similar set can be missing."""
    return sizes * (100 - settings.min_percent) // 100 + 1


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left/right pair by multiplying binary matrices."""
    set_indices = np.union1d(left, right)
    sizes = sets.sizes[set_indices]
    values = sets.values[ranges(sets.offsets[set_indices], sizes)]
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = np.repeat(set_indices, sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_shared = is_shared.sum()
    block_width = max(1, _MATRIX_CELLS // len(sets.offsets))
    for start in range(0, n_shared, block_width):
        block = np.zeros(
            (len(sets.offsets), min(block_width, n_shared - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + block_width)
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block[left] @ block[right].T).astype(np.int64)
    return overlaps
