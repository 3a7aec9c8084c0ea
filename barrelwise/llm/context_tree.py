"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Bytes are predicted bit by bit, and each of the 255 possible bit prefixes has its own context tree
over the preceding bytes. Every node mixes its Krichevsky-Trofimov (KT) estimate equally with the
product of its children. The model depends only on the training counts of n-grams (a byte plus its
context), so the trees are built from distinct n-grams and assign each one a code length.

Subtrees rooted at two context bytes are independent and are partitioned across tasks. The top two
levels have fewer than 2**16 nodes for any corpus, and are mixed on the driver.

A node ID is an integer that packs a leading 1, the bit prefix, and the context bytes from newest to
oldest. Shifting out the lowest byte gives the parent ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barrelwise.llm.batches import RaggedArray, sliding_uint64, to_lowercase_bytes
from barrelwise.session import get_shuffle_partitions
from barrelwise.workspace import materialize

DEPTHS = range(2, 7)

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY = b"\xff"
_GRAMS_PER_TASK = 2**19


class _Level(NamedTuple):
    """Nodes at one depth, their bit counts, and the log of their children's weighted product."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    @property
    def estimate(self) -> np.ndarray:
        """The Krichevsky-Trofimov probability that the next bit is 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def byte_grams(texts: pa.Array, depth: int) -> RaggedArray:
    """Return a packed integer n-gram for each byte of each text, including its end marker.

    The `depth` preceding bytes occupy the low bits, with the predicted byte above them.
    """
    data, ends = to_lowercase_bytes(texts, _BOUNDARY * depth)
    ngrams = sliding_uint64(data)[:-depth] & np.uint64(256 ** (depth + 1) - 1)
    is_valid = np.ones(len(ngrams), bool)
    is_valid[ends[:, None] - np.arange(1, depth)] = False
    return RaggedArray.of_sizes(
        ngrams[is_valid].view(np.int64), np.diff(ends, prepend=0) - depth + 1
    )


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Map n-grams (key, uses, count) to (key, uses, weight), with code length in bits as weight."""
    num_partitions = max(
        get_shuffle_partitions(ngram_counts.sparkSession),
        ngram_counts.count() // _GRAMS_PER_TASK,
    )
    subtree_key = ngram_counts["key"].bitwiseAND(0xFFFF << 8 * (depth - 2))
    subtrees = ngram_counts.repartitionByRange(num_partitions, subtree_key)

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition in _concat_batches(batches):
            for bit_position in range(8):
                leaves, _, _ = _build_leaves(partition, depth, bit_position)
                yield pa.record_batch(_mix_levels(leaves, depth - 1)[2]._asdict())

    partial_sums = subtrees.mapInArrow(
        aggregate_subtrees, "node long, zeros double, ones double, log_children double"
    )
    totals = (
        partial_sums.groupBy("node")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("node")
    )
    top_level = _Level(*(column.to_numpy() for column in totals.columns))
    top_offset, top_scale, _ = _mix_levels(top_level, 2)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in _concat_batches(batches):
            code_lengths = np.zeros(len(partition))
            for bit_position in range(8):
                leaves, leaf_idx, is_one = _build_leaves(partition, depth, bit_position)
                offset, scale, _ = _mix_levels(leaves, depth - 1)
                top_idx = np.searchsorted(
                    top_level.node, leaves.node >> 8 * (depth - 1)
                )
                prob_one = top_offset[top_idx] + top_scale[top_idx] * (
                    offset + scale * leaves.estimate
                )
                code_lengths -= np.log2(
                    np.where(is_one, prob_one[leaf_idx], 1 - prob_one[leaf_idx])
                )
            yield pa.record_batch(
                {
                    "key": partition["key"],
                    "uses": partition["uses"],
                    "weight": code_lengths,
                }
            )

    return materialize(
        subtrees.mapInArrow(score_partition, "key long, uses long, weight double")
    )


def _concat_batches(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    batch_list = list(batches)
    return [pa.concat_batches(batch_list)] if batch_list else []


def _build_leaves(
    ngrams: pa.RecordBatch, depth: int, bit_position: int
) -> tuple[_Level, np.ndarray, np.ndarray]:
    """Return the leaves that predict `bit_position`, and each n-gram's leaf index and bit value."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    byte, context = np.divmod(keys, 256**depth)
    bit_prefix = (byte + 256) >> (8 - bit_position)
    bit = (byte >> (7 - bit_position)) & 1
    leaf_idx, nodes = pd.factorize(bit_prefix << 8 * depth | context)
    zeros = np.bincount(leaf_idx, counts * (1 - bit))
    ones = np.bincount(leaf_idx, counts * bit)
    # A leaf has no children. Using its own estimate in their place makes mixing a no-op.
    return _Level(nodes, zeros, ones, _log_kt_estimate(zeros, ones)), leaf_idx, bit


def _mix_levels(
    level: _Level, num_levels: int
) -> tuple[np.ndarray, np.ndarray, _Level]:
    """Mix `num_levels` levels bottom-up from `level`, and return (offset, scale, next level up).

    If deeper contexts predict a 1 with probability p, the mixed probability is offset + scale * p.
    """
    offset = 0.0
    scale = 1.0
    ancestor_idx = np.arange(len(level.node))
    for _ in range(num_levels):
        log_kt = _log_kt_estimate(level.zeros, level.ones)
        log_sum = np.logaddexp(log_kt, level.log_children)
        weight = np.exp(log_kt - log_sum)[ancestor_idx]
        offset = weight * level.estimate[ancestor_idx] + (1 - weight) * offset
        scale = (1 - weight) * scale
        parent_idx, parents = pd.factorize(level.node >> 8)
        child_stats = level.zeros, level.ones, log_sum - math.log(2)
        level = _Level(
            parents, *(np.bincount(parent_idx, values) for values in child_stats)
        )
        ancestor_idx = parent_idx[ancestor_idx]
    return offset, scale, level


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_denominator = _log_gamma(zeros + ones + 1) + math.log(math.pi)
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - log_denominator


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, unique_values = pd.factorize(values)
    return np.fromiter(map(math.lgamma, unique_values), float)[codes]
