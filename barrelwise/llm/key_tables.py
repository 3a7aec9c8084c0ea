"""Lookup-table models: count 64-bit keys over a corpus, then sum their weights for each text.

A table grows with the corpus and stays distributed. Only a bounded number of its most frequent keys
are broadcast. This resolves most lookups locally and removes hot keys from the join that resolves
the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.batches import RaggedArray, iter_chunks
from barrelwise.session import get_max_broadcast_bytes
from barrelwise.workspace import materialize

KeyExtractor = Callable[[pa.Array], RaggedArray]

_KEYS_PER_TASK = 2**21
# Memory for one key, its weight and its hash table slots.
_BYTES_PER_KEY = 32


@dataclass(frozen=True)
class KeyTable:
    """Lookup table of (key, uses, weight) `rows`. `keys_of` returns at least one key per text."""

    keys_of: KeyExtractor
    rows: DataFrame


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each `key` in rows (text, trains): `uses` over all rows, `count` over training rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for counts in _count_keys_per_chunk(batches, extract_keys):
            buffer.append(counts)
            if sum(map(len, buffer)) > _KEYS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _KEYS_PER_TASK // 2:
                    yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = texts.select("text", "trains").mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )
    return materialize(totals)


def sum_weights(texts: DataFrame, **tables: KeyTable) -> DataFrame:
    """Replace `text` with one struct column per table.

    Its fields are `n_keys`, `n_positive` (count of positive weights) and `total` (sum of weights).
    """
    is_frequent = {name: _is_frequent_key(table.rows) for name, table in tables.items()}
    frequent_sums = {
        name: _sum_frequent_weights(table, is_frequent[name])
        for name, table in tables.items()
    }
    partial_sums = materialize(
        texts.withColumns(frequent_sums)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    result = partial_sums
    for name, table in tables.items():
        rare_sums = (
            partial_sums.select("row", F.explode(F.col(name)["rare_keys"]).alias("key"))
            .join(table.rows.where(~is_frequent[name]), "key")
            .groupBy("row")
            .agg(
                F.count_if(F.col("weight") > 0).alias("n_positive"),
                F.sum("weight").alias("total"),
            )
        )
        merged_fields = (
            (F.col(name)[field] + F.zeroifnull(field)).alias(field)
            for field in ("n_positive", "total")
        )
        totals = F.struct(F.col(name)["n_keys"].alias("n_keys"), *merged_fields)
        result = (
            result.join(rare_sums, "row", "left")
            .withColumn(name, totals)
            .select(partial_sums.columns)
        )
    return result.drop("row")


def _count_keys_per_chunk(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_training in (True, False):
            texts = batch["text"].filter(pc.equal(batch["trains"], is_training))
            for chunk in iter_chunks(texts):
                keys, counts = np.unique(
                    extract_keys(texts[chunk]).values, return_counts=True
                )
                yield pa.record_batch(
                    {"key": keys, "uses": counts, "count": counts * is_training}
                )


def _merge_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    counts = pa.concat_batches(batches)
    codes, keys = pd.factorize(counts["key"].to_numpy())
    sums = {
        name: np.bincount(codes, counts[name]).astype(np.int64)
        for name in ("uses", "count")
    }
    return pa.record_batch({"key": keys, **sums})


def _is_frequent_key(keys_df: DataFrame) -> Column:
    """Return a predicate for the most frequent keys that fit within the broadcast limit.

    The cutoff is chosen from a log-scale histogram of `uses`.
    """
    frequency_bin = F.floor(4 * F.log2("uses"))
    remaining_capacity = get_max_broadcast_bytes(keys_df.sparkSession) // _BYTES_PER_KEY
    for bin_idx, num_keys in sorted(
        keys_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining_capacity -= num_keys
        if remaining_capacity < 0:
            return frequency_bin > bin_idx
    return F.lit(True)


def _sum_frequent_weights(table: KeyTable, is_frequent: Column) -> Column:
    """Sum each text's frequent-key weights by broadcast lookup, and collect its `rare_keys`."""
    frequent_weights = table.rows.where(is_frequent).select("key", "weight").toArrow()
    broadcast_weights = table.rows.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent_weights.columns]
    )
    extract_keys = table.keys_of

    def sum_chunk_weights(
        texts: pa.Array, index: pd.Index, weights: np.ndarray
    ) -> pa.Array:
        keys = extract_keys(texts)
        key_idx = index.get_indexer(keys.values)
        key_weights = weights[key_idx]
        start_offsets = keys.offsets[:-1]
        columns = {
            "n_keys": keys.sizes,
            "n_positive": keys.sizes - keys.where(key_weights <= 0).sizes,
            "total": np.add.reduceat(key_weights, start_offsets),
            "rare_keys": keys.where(key_idx < 0).to_arrow(),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf("n_keys long, n_positive long, total double, rare_keys array<long>")
    def lookup_weights(texts: pa.Array) -> pa.Array:
        keys, weights = broadcast_weights.value
        # Missing keys get index -1, which selects the appended zero weight.
        index, weights = pd.Index(keys), np.append(weights, 0.0)
        return pa.concat_arrays(
            [
                sum_chunk_weights(texts[chunk], index, weights)
                for chunk in iter_chunks(texts)
            ]
        )

    return lookup_weights("text")
