"""Language model scoring with context-tree weighting and a unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelwise.llm.batches import RaggedArray, hash_words
from barrelwise.llm.context_tree import DEPTHS, byte_grams, compute_code_lengths
from barrelwise.llm.key_tables import KeyTable, count_keys, sum_weights

_END_TOKEN = 0


def score_documents(
    documents: DataFrame, is_training: Column, depth: int = 4
) -> DataFrame:
    """Score each full text with models trained on all rows where `is_training` is true.

    Both models lowercase A-Z and append a dedicated end-of-text symbol.

    * `score` is the log10 probability under context-tree weighting with `depth` bytes of context.
      `bits_per_byte` is the code length per byte, including the end symbol. Scoring does not
      update the model.
    * `base_score` is the log10 probability under a unigram model with add-one smoothing.
      `n_tokens` counts the words plus the end token, `n_known` counts those seen in training, and
      `train_tokens` is the total number of training tokens.

    Returns one row per input row, with its `doc_id` (which may be null or duplicated) and
    `held_out`, which is true for rows not used in training. Null text is treated as empty and has
    only the end symbol. With no training rows, each bit is equally likely to be 0 or 1.
    """
    if depth not in DEPTHS:
        raise ValueError(f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes")
    texts = documents.select(
        "doc_id", "text", is_training.eqNullSafe(True).alias("trains")
    )
    extract_ngrams = partial(byte_grams, depth=depth)
    context_tree = KeyTable(
        extract_ngrams, compute_code_lengths(count_keys(texts, extract_ngrams), depth)
    )

    vocabulary = count_keys(texts, _tokenize)
    total_tokens, vocab_size = vocabulary.selectExpr(
        "ifnull(sum(count), 0)", "count_if(count > 0)"
    ).first()
    unigrams = KeyTable(
        _tokenize, vocabulary.withColumn("weight", F.log10(F.col("count") + 1))
    )

    tokens = F.col("tokens")
    bits = F.col("bytes")["total"]
    return sum_weights(texts, tokens=unigrams, bytes=context_tree).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        tokens["n_keys"].alias("n_tokens"),
        tokens["n_positive"].alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            tokens["total"]
            - tokens["n_keys"] * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        (bits / F.col("bytes")["n_keys"]).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    return RaggedArray.of_sizes(
        np.insert(words.values, words.offsets[1:], _END_TOKEN), words.sizes + 1
    )
