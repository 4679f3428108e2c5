"""Shuffle large numbers of small entries, such as word pairs, as compressed blocks of integer columns.

Using one row per entry would make the shuffle several times larger than the source text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import sizes_to_bounds, run_bounds

Columns = Sequence[np.ndarray]
BLOCK_SCHEMA = "slot int, block binary"
# Limit the fan-out per task: with more slots than this, each block would hold only a few entries.
MAX_DIRECT_SLOTS = 1024
_ENTRIES_PER_BATCH = 1 << 20


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of arbitrary lengths, byte-shuffling them so that small values compress well."""
    header = np.array([len(columns), *map(len, columns)], "<i8")
    # `tobytes` would also materialize the transpose, but is several times slower at it than `copy`.
    byte_planes = (
        np.concatenate(columns, dtype="<i8").view(np.uint8).reshape(-1, 8).T.copy()
    )
    return header.tobytes() + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def unpack_block(block: bytes) -> Columns:
    n_columns = int.from_bytes(block[:8], "little")
    bounds = sizes_to_bounds(np.frombuffer(block, "<i8", n_columns, 8))
    byte_planes = pa.decompress(
        memoryview(block)[8 + 8 * n_columns :], 8 * bounds[-1], "zstd", asbytes=True
    )
    values = (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1)
        .ravel()
        .view("<i8")
    )
    return np.split(values, bounds[1:-1])


def coalesce_blocks(
    blocks: Iterable[pa.Scalar], entries_per_batch: int = _ENTRIES_PER_BATCH
) -> Iterator[Columns]:
    """Unpack and concatenate blocks into bounded batches that are large enough to process efficiently."""
    pending, n_entries = [], 0
    for block in blocks:
        pending.append(unpack_block(block.as_py()))
        n_entries += len(pending[-1][0])
        if n_entries >= entries_per_batch:
            yield concat_columns(pending)
            pending, n_entries = [], 0
    if pending:
        yield concat_columns(pending)


def concat_columns(parts: Iterable[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def pack_blocks(slots: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Pack entries into one `BLOCK_SCHEMA` row per non-empty slot."""
    order = np.argsort(
        slots.astype(np.min_scalar_type(slots.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(slots[order])
    blocks = [
        pack(*(column[order[start:end]] for column in columns))
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "slot": slots[order[bounds[:-1]]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def partition_into_blocks(
    rows: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    assign_slots: Callable[[Columns], np.ndarray],
    n_slots: int,
) -> DataFrame:
    """Pack entries extracted from `rows` into blocks by slot. High slot counts use two stages to avoid small blocks."""
    slots_per_bucket = 1 if n_slots <= MAX_DIRECT_SLOTS else math.isqrt(n_slots)

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in extract_entries(batches):
            yield pack_blocks(assign_slots(columns) // slots_per_bucket, columns)

    def repack_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in coalesce_blocks(
            block for batch in batches for block in batch["block"]
        ):
            yield pack_blocks(assign_slots(columns), columns)

    blocks = rows.mapInArrow(pack_by_bucket, BLOCK_SCHEMA)
    if slots_per_bucket == 1:
        return blocks
    shuffled = blocks.repartition(
        "slot", F.crc32("block") % slots_per_bucket
    ).sortWithinPartitions("slot")
    return shuffled.mapInArrow(repack_by_slot, BLOCK_SCHEMA)
