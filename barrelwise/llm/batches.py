"""Vectorized helpers that process Arrow text batches as flat NumPy arrays, not word by word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WHITESPACE_BYTES = b" \t\n\v\f\r"
CHUNK_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """A variable-length list of numbers per text: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        sizes = pc.list_value_length(list_array).fill_null(0)
        return cls.of_sizes(pc.list_flatten(list_array).to_numpy(), sizes.to_numpy())

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def lists(self) -> list[np.ndarray]:
        """Return a view of each row's values."""
        return [
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks instead of 64 MB, unless the session already sets a limit.

    Both the JVM and Python buffer each batch off-heap, where executors have little memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 7 * CHUNK_BYTES)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, each at most `max_bytes` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def to_lowercase_bytes(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Return ASCII-lowercased UTF-8 with `separator` around each text, and the text end offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    end_offsets = np.cumsum(
        [len(separator) + len(part) for part in parts], dtype=np.int64
    )
    return separator.join([b"", *parts, b""]).lower(), end_offsets


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> RaggedArray:
    """Hash each ASCII-lowercased word to 64 bits. Separators must be ASCII and include space."""
    data, text_ends = to_lowercase_bytes(texts, b" ")
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    blocks = sliding_uint64(data)

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to 8 bytes, mixing in the word's remaining length to encode their position."""
        unused_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return splitmix64(splitmix64(blocks[positions] << unused_bits) + remaining)

    hashes = hash_block(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_blocks)
    offsets = 8 * ranges(np.ones_like(long_words), extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_block(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return RaggedArray(
        hashes, np.searchsorted(starts, np.concatenate([[0], text_ends]))
    )
