"""Benchmark decontamination using suffix arrays over the training texts.

Each task splits its texts into shards, builds a suffix array per shard, and binary-searches it for
every benchmark suffix. The corpus is never shuffled. The benchmark is broadcast in blocks that fit
the broadcast limit, and each block requires one pass over the corpus.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.functions.expressions import let
from barrelwise.llm.batches import (
    RaggedArray,
    iter_chunks,
    hash_words,
    limit_arrow_batch_size,
)
from barrelwise.llm.columns import (
    Predicate,
    ResultsFn,
    null_to_empty,
    temp_column_name,
    with_derived_columns,
)
from barrelwise.llm.suffix_array import SuffixArray
from barrelwise.session import get_max_broadcast_bytes
from barrelwise.workspace import materialize

WINDOW = 13
MIN_PERCENT = 5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SHARD_BYTES = 2**21
_RESULT_COLUMNS = (
    "n_words",
    "matches",
    "item_ids",
    "n_hit",
    "longest_match",
    "contaminated",
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Add columns describing each full text's verbatim overlap with the benchmark (item_id, text).

    A match spans at least `window` words of an item, or all of a shorter item. `matches` holds the
    maximal matches as zero-based, half-open word ranges (start, end), and `longest_match` is their
    maximum length. They cover `n_hit` of the text's `n_words`. `item_ids` lists the matched items,
    sorted as strings. A text is `contaminated` if matches cover at least `min_percent` of it.

    Rows are evaluated independently, so IDs may be null or duplicated. Null or empty texts and
    items have no words and never match. Item IDs are deduplicated, with null as the empty string.
    """

    def get_result_columns(summary: Column) -> dict[str, Column]:
        return {name: summary[name] for name in _RESULT_COLUMNS}

    return _with_contamination(
        documents, benchmark, window, min_percent, get_result_columns
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the columns unchanged."""
    return _with_contamination(
        documents,
        benchmark,
        window,
        min_percent,
        lambda _: {},
        lambda row: ~row["contaminated"],
    )


def find_longest_item_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one occurrence of each item's longest verbatim match in the corpus, of any length.

    The columns are item_id, length, item_word, doc_id and doc_word. Items that share no word with
    the corpus are omitted.
    """
    texts = documents.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"item_id string, length long, item_word long, doc_id {id_type}, doc_word long"
    )
    block_matches = (
        texts.mapInArrow(partial(_find_longest_matches, block), schema)
        for block in _broadcast_benchmark_blocks(benchmark)
    )
    longest_match = F.max(F.struct("length", "item_word", "doc_id", "doc_word")).alias(
        "best"
    )
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("item_id")
        .agg(longest_match)
        .select("item_id", "best.*")
    )


def _broadcast_benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast the benchmark in blocks of (item IDs, word hashes, offsets).

    The size estimate assumes at least two bytes of text per 8-byte word hash.
    """
    items = benchmark.select(
        null_to_empty(F.col("item_id").cast("string")), null_to_empty("text")
    )
    items = items.toDF("item_id", "text")
    estimated_bytes = items.selectExpr(
        "sum(4L * octet_length(text) + octet_length(item_id) + 16)"
    ).first()[0]
    num_blocks = math.ceil(
        (estimated_bytes or 1) / max(1, get_max_broadcast_bytes(benchmark.sparkSession))
    )
    for block_idx in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        word_hashes = hash_words(block["text"].combine_chunks(), _SEPARATORS)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (block["item_id"].to_numpy(), *word_hashes)
        )


def _with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    results_fn: ResultsFn,
    predicate: Predicate | None = None,
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    overlaps_col = temp_column_name(documents)
    df = documents.withColumn(overlaps_col, F.array())
    for block_idx, block in enumerate(_broadcast_benchmark_blocks(benchmark)):
        # Materialize between passes, or Spark would load all the blocks into one worker.
        df = materialize(df) if block_idx else df
        df = df.withColumn(
            overlaps_col, F.concat(overlaps_col, F.array(_block_overlap(block, window)))
        )
    return with_derived_columns(
        df, _merge_overlaps(F.col(overlaps_col), min_percent), results_fn, predicate
    ).drop(overlaps_col)


def _merge_overlaps(overlaps: Column, min_percent: int) -> Column:
    """Merge a text's per-block overlaps into one contamination summary."""

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["end"])
        newly_covered = end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), (acc["words"] + newly_covered).alias("words"))

    def with_contaminated_flag(summary: Column) -> Column:
        num_matched = summary["n_hit"]
        is_contaminated = (num_matched > 0) & (
            100 * num_matched >= min_percent * summary["n_words"]
        )
        return summary.withField("contaminated", is_contaminated)

    matches = F.array_sort(F.array_distinct(F.flatten(overlaps["matches"])))
    lengths = F.transform(matches, lambda match: match["end"] - match["start"])
    initial_coverage = F.expr("struct(0L AS end, 0L AS words)")
    summary = F.struct(
        overlaps[0]["n_words"].alias("n_words"),
        matches.alias("matches"),
        F.sort_array(F.array_distinct(F.flatten(overlaps["item_ids"]))).alias(
            "item_ids"
        ),
        F.aggregate(matches, initial_coverage, accumulate_coverage)["words"].alias(
            "n_hit"
        ),
        F.zeroifnull(F.array_max(lengths)).alias("longest_match"),
    )
    return let(summary, with_contaminated_flag)


def _block_overlap(block: Broadcast, window: int) -> Column:
    @F.arrow_udf(
        "n_words long, matches array<struct<start long, end long>>, item_ids array<string>"
    )
    def search_shards(texts: pa.Array) -> pa.Array:
        item_ids, *item_arrays = block.value
        shards = (
            hash_words(texts[shard], _SEPARATORS)
            for shard in iter_chunks(texts, _SHARD_BYTES)
        )
        overlaps = [
            _shard_overlap(words, item_ids, RaggedArray(*item_arrays), window)
            for words in shards
        ]
        return pa.concat_arrays(overlaps)

    return search_shards("text")


def _shard_overlap(
    words: RaggedArray, item_ids: np.ndarray, items: RaggedArray, window: int
) -> pa.Array:
    suffix_array = SuffixArray(words)
    word_to_item = items.owners
    min_lengths = np.minimum(items.sizes, window)[word_to_item]
    match_lengths = np.zeros(len(words.values), np.int64)
    pair_frames = [pd.DataFrame({"text": [], "item": []}, dtype=np.int64)]
    for length, starts, low, high in suffix_array.search(items):
        meets_min_length = min_lengths[starts] <= length
        if not meets_min_length.any():
            continue
        # Ranges for one match length are identical or disjoint, so each occurrence is listed once.
        lows, first_idx = np.unique(low[meets_min_length], return_index=True)
        highs = high[meets_min_length][first_idx]
        text_idx, positions = suffix_array.locate(lows, highs)
        match_lengths[words.offsets[text_idx] + positions] = length
        if (is_min_length := min_lengths[starts] == length).any():
            text_matches = pd.DataFrame(
                {"low": np.repeat(lows, highs - lows), "text": text_idx}
            )
            item_matches = pd.DataFrame(
                {"low": low[is_min_length], "item": word_to_item[starts[is_min_length]]}
            )
            pair_frames.append(
                text_matches.drop_duplicates().merge(item_matches.drop_duplicates())[
                    ["text", "item"]
                ]
            )
    pairs = pd.concat(pair_frames).drop_duplicates().sort_values("text")
    offsets = np.searchsorted(pairs["text"], np.arange(len(words.offsets)))
    columns = {
        "n_words": words.sizes,
        "matches": _maximal_matches(RaggedArray(match_lengths, words.offsets)),
        "item_ids": pa.ListArray.from_arrays(
            offsets, pa.array(item_ids[pairs["item"]], pa.string())
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _maximal_matches(match_lengths: RaggedArray) -> pa.Array:
    """Given the longest match at each word, return the spans not contained in an earlier match."""
    starts = np.flatnonzero(match_lengths.values)
    running_max_end = np.maximum.accumulate(starts + match_lengths.values[starts])
    starts = starts[np.diff(running_max_end, prepend=0) > 0]
    starts_by_text = RaggedArray(starts, np.searchsorted(starts, match_lengths.offsets))
    relative_starts = starts - match_lengths.offsets[starts_by_text.owners]
    spans = pa.record_batch(
        {
            "start": relative_starts,
            "end": relative_starts + match_lengths.values[starts],
        }
    )
    return pa.ListArray.from_arrays(starts_by_text.offsets, spans.to_struct_array())


def _find_longest_matches(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids = block.value[0]
    items = RaggedArray(*block.value[1:])
    word_to_item = items.owners
    max_lengths = np.zeros(len(item_ids), np.int64)
    for batch in batches:
        for shard in iter_chunks(batch["text"], _SHARD_BYTES):
            suffix_array = SuffixArray(hash_words(batch["text"][shard], _SEPARATORS))
            lengths, starts, suffix_ranks = np.zeros((3, len(item_ids)), np.int64)
            for matches in suffix_array.search(items):
                item_idx, first_idx = np.unique(
                    word_to_item[matches.starts], return_index=True
                )
                lengths[item_idx] = matches.length
                starts[item_idx], suffix_ranks[item_idx] = (
                    matches.starts[first_idx],
                    matches.low[first_idx],
                )
            is_longer = lengths > max_lengths
            max_lengths = np.maximum(max_lengths, lengths)
            text_idx, positions = suffix_array.locate(
                suffix_ranks[is_longer], suffix_ranks[is_longer] + 1
            )
            columns = {
                "item_id": pa.array(item_ids[is_longer], pa.string()),
                "length": lengths[is_longer],
                "item_word": (starts - items.offsets[:-1])[is_longer],
                "doc_id": batch["doc_id"][shard].take(text_idx),
                "doc_word": positions,
            }
            yield pa.record_batch(columns)
