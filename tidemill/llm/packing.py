"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each task packs its partition as a stream, so there is no shuffle and memory use is bounded by the open bins.
The algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First"
(2001): each piece goes into the fullest bin with enough free space, and the fullest bin is closed first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import chunk_batches
from tidemill.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from tidemill.llm.documents import select_id_and_text
from tidemill.llm.workers import arrow_schema, broadcast_with_code, to_batches

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"
)


class Piece(NamedTuple):
    """A slice of `length` token ids beginning at `start`. `number` is the piece's index within its document."""

    doc_id: int | None
    number: int
    start: int
    length: int
    token_ids: bytes


class OpenBins:
    """A pool of up to `max_open` partially filled sequences. Bit `n` of a bitset is set if any has `n` free slots."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._free_spaces = 0
        self._by_free_space: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open = 0

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Assign each piece to a bin on arrival, without repacking, and yield bins as they close."""
        for piece in pieces:
            free_space, contents = self._take_fullest(piece.length) or (
                self._capacity,
                [],
            )
            contents.append(piece)
            self._put(free_space - piece.length, contents)
            if free_space == piece.length or self._open > self._max_open:
                yield self._take_fullest()[1]
        while self._open:
            yield self._take_fullest()[1]

    def _put(self, free_space: int, contents: list[Piece]) -> None:
        self._by_free_space[free_space].append(contents)
        self._free_spaces |= 1 << free_space
        self._open += 1

    def _take_fullest(self, min_free_space: int = 0) -> tuple[int, list[Piece]] | None:
        candidate_mask = self._free_spaces >> min_free_space
        if not candidate_mask:
            return None
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        contents = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return free_space, contents


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int = 2048,
    eos_id: int = 0,
    open_bins: int = 4096,
) -> DataFrame:
    """Return one row per packed sequence, with its `token_ids` as little-endian 32-bit integers and its `pieces`.

    `eos_id` is appended to every document, so null or empty text yields only that token. Only documents longer
    than `max_tokens` are split: the first piece takes the remainder and the rest are full length. Every row is
    packed, including duplicates and null ids. Ties between equally full bins go to the most recently used.
    """
    if max_tokens < 1 or open_bins < 1:
        raise ValueError("max_tokens and open_bins must be positive.")
    tokenizer = broadcast_with_code(documents.sparkSession, ByteBpe(tokenizer_path))
    schema = arrow_schema(SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for chunk in chunk_batches(batches)
            for piece in _split_into_pieces(chunk, tokenizer.value, max_tokens, eos_id)
        )
        sequences = enumerate(
            OpenBins(max_tokens, open_bins).pack(pieces),
            TaskContext.get().partitionId() << 32,
        )
        return to_batches(
            (_build_sequence_row(*sequence) for sequence in sequences), schema
        )

    return select_id_and_text(documents).mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of the sequence's `token_ids`."""
    offset, length = (
        F.col(name).cast("int") * TOKEN_ID_DTYPE.itemsize
        for name in ("offset", "length")
    )
    piece_token_ids = F.substring("token_ids", offset + 1, length)
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).withColumn(
        "token_ids", piece_token_ids
    )


def _split_into_pieces(
    chunk: pa.RecordBatch, tokenizer: ByteBpe, max_tokens: int, eos_id: int
) -> list[Piece]:
    """Tokenize a chunk of a few megabytes and split it into pieces, sorted longest first so short ones fill gaps."""
    token_ids, bounds = tokenizer.encode(chunk["text"])
    token_ids = np.insert(token_ids, bounds[1:], eos_id)
    bounds = bounds + np.arange(len(bounds))
    pieces = []
    for doc_id, (doc_start, doc_end) in zip(
        chunk["doc_id"].to_pylist(), pairwise(bounds.tolist()), strict=True
    ):
        piece_ends = reversed(range(doc_end, doc_start, -max_tokens))
        for piece_index, (start, end) in enumerate(pairwise([doc_start, *piece_ends])):
            pieces.append(
                Piece(
                    doc_id,
                    piece_index,
                    start - doc_start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sorted(pieces, key=lambda piece: -piece.length)


def _build_sequence_row(sequence_id: int, pieces: Sequence[Piece]) -> dict:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "token_ids": b"".join(piece.token_ids for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
            for piece, offset in zip(pieces, offsets, strict=True)
        ],
    }
