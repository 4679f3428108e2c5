"""Executor-side helpers for chunking Arrow batches by size and representing words as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text `i` are `distinct[indices[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    def distinct_bytes(self) -> np.ndarray:
        return self.distinct.to_numpy(zero_copy_only=False)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks, each exceeding `max_bytes` by at most its last text."""
    starts = sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    return [slice(*run) for run in pairwise(run_bounds(starts // max_bytes).tolist())]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def split_at_boundaries(
    data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray
) -> EncodedWords:
    """Split flattened texts into words, preserving every byte. `split_mask[i]` marks a boundary after byte `i`."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        unflatten_bytes(data, word_bounds), np.searchsorted(word_bounds, bounds)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(as_unchecked_strings(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    bounds = sizes_to_bounds(is_word)[
        sizes_to_bounds(word_lists.value_lengths().to_numpy())
    ]
    return _dictionary_encode(words.filter(is_word).view(pa.large_binary()), bounds)


def as_unchecked_strings(texts: pa.Array) -> pa.Array:
    """View bytes as strings without validation, for Arrow's ASCII functions, which tolerate invalid UTF-8.

    Offsets are rebased to 0. Casting a slice leaves a nonzero first offset, which `ascii_lower` mishandles.
    """
    return unflatten_bytes(*flatten_bytes(texts)).view(pa.large_string())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0, and booleans count as 0 or 1."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int32)
    )
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _dictionary_encode(words: pa.Array, bounds: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)
