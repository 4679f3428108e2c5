"""Count the word bigrams of a corpus, partitioned into the cells of a square grid.

The vocabulary is sharded. A bigram's row is the shard of its first word (the context), and its column is the
shard of its second. This spreads a frequent word over a whole row and column, while a cell needs only two shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemill.llm.arrays import as_unchecked_strings, chunk_batches, split_words
from tidemill.llm.blocks import (
    Columns,
    concat_columns,
    partition_into_blocks,
    coalesce_blocks,
    pack,
    unpack_block,
)
from tidemill.llm.workers import repartition_by_slot
from tidemill.runtime import materialize

CHUNK_BYTES = 8 << 20
# Maximum number of frequent words to broadcast, so that they can be shuffled as compact ranks instead of hashes.
MAX_RANKED_WORDS = 1 << 20
_MIN_SIDE, _MAX_SIDE = 2, 2048


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: text `i` is `hashes[indices[bounds[i]:bounds[i + 1]]]`. Hashes are always negative."""

    hashes: np.ndarray
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize each text into ASCII-lowercased words followed by an end token (the empty string)."""
        words = split_words(pc.ascii_lower(as_unchecked_strings(texts)))
        hashes = np.fromiter(
            map(xxh64_intdigest, [*words.distinct_bytes(), b""]), np.uint64
        ) | np.uint64(1 << 63)
        indices = np.insert(words.indices, words.bounds[1:], len(hashes) - 1)
        return cls(
            hashes.view(np.int64), indices, words.bounds + np.arange(len(words.bounds))
        )

    @property
    def context_indices(self) -> np.ndarray:
        """The dictionary index of each token's predecessor. A text's first token is preceded by the end token."""
        return np.roll(self.indices, 1)


class Cell(NamedTuple):
    """Sparse bigram counts for one cell. `keys` are flat indices into the sorted distinct `contexts` x `words` ids."""

    contexts: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Cell:
        (contexts, rows), (words, columns) = (
            np.unique(ids, return_inverse=True) for ids in (contexts, words)
        )
        keys, key_indices = np.unique(rows * len(words) + columns, return_inverse=True)
        return cls(contexts, words, keys, sum_by_index(key_indices, counts, len(keys)))

    @classmethod
    def unpacked(cls, block: bytes) -> Cell:
        contexts, words, key_deltas, counts = unpack_block(block)
        return cls(contexts, words, np.cumsum(key_deltas), counts)

    def packed(self) -> bytes:
        return pack(
            self.contexts, self.words, np.diff(self.keys, prepend=0), self.counts
        )

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's indices into `contexts` and `words`."""
        return np.divmod(self.keys, max(len(self.words), 1))

    def entries(self) -> Columns:
        rows, columns = self.places()
        return self.contexts[rows], self.words[columns], self.counts


EMPTY_CELL = Cell(*np.empty((4, 0), np.int64))


@dataclass(frozen=True)
class GridLayout:
    """Grid layout for a corpus with `n_tokens` tokens and a vocabulary size of `n_words`.

    The most frequent words use their frequency rank as their id, and all others use their hash.
    """

    side: int
    n_tokens: int
    n_words: int
    ranked: Broadcast

    @property
    def cells(self) -> int:
        return self.side**2

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ranked_hashes, ranks = self.ranked.value
        indices = find(ranked_hashes, hashes)
        ids = hashes.copy()
        is_ranked = indices < len(ranked_hashes)
        ids[is_ranked] = ranks[indices[is_ranked]]
        return ids

    def cell_of(self, entries: Columns) -> np.ndarray:
        """Return the cell index of each entry. The first two columns must be the context and word ids."""
        return entries[0] % self.side * self.side + entries[1] % self.side


def plan_grid(texts: DataFrame, tokens_per_cell: int) -> GridLayout:
    """Count all words, rank the most frequent, and size the grid for about `tokens_per_cell` tokens per cell."""
    partial_counts = texts.mapInArrow(_count_words, "hash bigint, count bigint")
    counts = materialize(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")), "word-counts"
    )
    frequency_bucket = F.floor(4 * F.log2("count"))
    histogram = (
        counts.groupBy(frequency_bucket).agg(F.count("*"), F.sum("count")).collect()
    )
    n_words = 0
    n_tokens = 0
    min_ranked_bucket = math.inf
    for bucket, word_count, token_count in sorted(histogram, reverse=True):
        n_words = n_words + word_count
        n_tokens = n_tokens + token_count
        min_ranked_bucket = bucket if n_words <= MAX_RANKED_WORDS else min_ranked_bucket

    frequent_words = counts.where(frequency_bucket >= min_ranked_bucket).toArrow()
    hashes = frequent_words.sort_by([("count", "descending"), ("hash", "ascending")])[
        "hash"
    ].to_numpy()
    ranks = np.argsort(hashes).astype(np.int32)
    side = min(
        max(math.ceil(math.sqrt(n_tokens / tokens_per_cell)), _MIN_SIDE), _MAX_SIDE
    )
    return GridLayout(
        side,
        n_tokens,
        n_words,
        texts.sparkSession.sparkContext.broadcast((hashes[ranks], ranks)),
    )


def count_pairs(texts: DataFrame, grid: GridLayout) -> DataFrame:
    """Count bigrams into one row per non-empty cell: its index (`slot`), packed `Cell` (`block`) and `n_tokens`.

    Each task pre-aggregates its counts before the shuffle, so frequent bigrams do not cause skew.
    """

    def count_partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            tokens = Tokens.of(chunk["text"])
            ids = grid.ids(tokens.hashes)
            keys, counts = np.unique(
                tokens.context_indices.astype(np.int64) << 32 | tokens.indices,
                return_counts=True,
            )
            yield ids[keys >> 32], ids[keys & 0xFFFFFFFF], counts

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["slot"].to_pylist(), batch["block"], strict=True)
        )
        for slot, slot_rows in groupby(rows, itemgetter(0)):
            cell = EMPTY_CELL
            for entries in coalesce_blocks(block for _, block in slot_rows):
                cell = Cell.of(*concat_columns([cell.entries(), entries]))
            yield pa.record_batch(
                {
                    "slot": np.int32([slot]),
                    "block": [cell.packed()],
                    "n_tokens": [cell.counts.sum()],
                }
            )

    blocks = repartition_by_slot(
        partition_into_blocks(texts, count_partition_pairs, grid.cell_of, grid.cells),
        grid.cells,
    ).sortWithinPartitions("slot")
    return materialize(
        blocks.mapInArrow(merge_blocks, "slot int, block binary, n_tokens bigint"),
        "word-pairs",
    )


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the distinct `sorted_values`, or `len(sorted_values)` if it is missing."""
    # Searching for each distinct value once, in sorted order, avoids most cache misses.
    distinct, inverse = np.unique(values, return_inverse=True)
    indices = np.searchsorted(sorted_values, distinct)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != distinct] = len(
            sorted_values
        )
    return indices[inverse]


def sum_by_index(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(indices, values, length).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, CHUNK_BYTES):
        tokens = Tokens.of(chunk["text"])
        yield pa.record_batch(
            {"hash": tokens.hashes, "count": np.bincount(tokens.indices)}
        )
