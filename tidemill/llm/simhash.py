"""Find near-duplicate documents using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, some segment differs in
at most one bit. Masking that bit gives both the same variant of the segment, so an equi-join on these
variants finds every edge. Only distinct fingerprints are joined, so exact duplicates add no join cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemill.llm.documents import document_key, filter_by_keys, to_utf8_bytes
from tidemill.operators.identity import connected_components
from tidemill.operators.joins import broadcast_if_small, look_up
from tidemill.runtime import materialize
from tidemill.session import task_count

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 32
_HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in the XXH64 of more than half of the word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `fingerprint` and `component_id`, the lowest `doc_id` in its connected component.

    Null and empty texts share fingerprint zero, which is matched like any other. Duplicate rows are preserved.
    Null ids are ignored when choosing `component_id`, which is null only if every id in the group is null.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the row with the lowest `doc_id` and all its columns.

    Ties are broken by text hash. Among rows with the same id and text hash, an arbitrary one is kept.
    """
    key_counts = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("key", "keeper")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where("key != keeper OR count > 1"), "duplicates"
    )
    unique_rows = filter_by_keys(documents, duplicate_keys, "anti")
    tied_keys = duplicate_keys.where("key = keeper")
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = filter_by_keys(documents, tied_keys, "semi")
    deduplicated = tied_rows.select(
        document_key(tied_rows).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_rows.union(deduplicated.select("row.*"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (`node` > `parent`) between fingerprints within Hamming distance `max_distance`.

    The input must be distinct and materialized. Signature buckets of at most `max_bucket` fingerprints are
    compared pairwise. Larger buckets are connected without pairwise comparison, which omits only edges
    that are implied transitively.
    """
    signatures = _with_signatures(fingerprints, max_distance)
    # Spark applies the rank limit in each task before the shuffle, so a hot bucket sends only enough rows to detect overflow.
    bucket_window = Window.partitionBy("signature")
    ranked = signatures.withColumn(
        "rank", F.row_number().over(bucket_window.orderBy("fingerprint"))
    )
    capped = ranked.where(F.col("rank") <= max_bucket + 1).withColumn(
        "count", F.count("*").over(bucket_window)
    )
    bucket_members = materialize(capped.where("count > 1"), "buckets")

    small_buckets = bucket_members.where(F.col("count") <= max_bucket)
    left = small_buckets.select("signature", "bit", F.col("fingerprint").alias("node"))
    right = small_buckets.select("signature", F.col("fingerprint").alias("parent"))
    diff_bits = F.col("node").bitwiseXOR(F.col("parent"))
    # Identical segments match on every variant, so keep only the match on the first.
    is_canonical_match = F.col("bit").isin(_segment_boundaries(max_distance)) | (
        F.getbit(diff_bits, "bit") == 1
    )
    verified = left.join(right, "signature").where(
        is_canonical_match & (F.bit_count(diff_bits) <= max_distance)
    )
    edges = verified.select("node", "parent")

    hot_signatures = bucket_members.where(F.col("rank") > max_bucket).select(
        "signature"
    )
    if count := hot_signatures.count():
        hot_fingerprints = (
            signatures.join(
                broadcast_if_small(hot_signatures, count), "signature", "semi"
            )
            .select("fingerprint")
            .distinct()
        )
        edges = edges.union(_find_edges_by_midpoints(hot_fingerprints, max_distance))
    return edges.where("node > parent")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the key of its group's canonical document as `keeper`."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance not negative."
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [
                    compute_simhash(text.as_py(), shingle_words)
                    for text in batch["text"]
                ],
                pa.int64(),
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    keyed = documents.select(
        document_key(documents).alias("key"), to_utf8_bytes(F.col("text")).alias("text")
    )
    fingerprints = keyed.mapInArrow(
        compute_fingerprints,
        "key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint",
    )
    doc_fingerprints = materialize(fingerprints, "fingerprints")

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    components = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = materialize(components, "components")
    canonical_keys = components.groupBy("root").agg(
        F.min("first")["key"].alias("keeper")
    )
    canonical_keys = materialize(
        look_up(components, canonical_keys, ["root"], "fingerprint").select(
            "fingerprint", "keeper"
        ),
        "keepers",
    )
    return look_up(
        doc_fingerprints.withColumn("spread", F.xxhash64("key")),
        canonical_keys,
        ["fingerprint"],
        "spread",
    )


def _segment_boundaries(max_distance: int) -> list[int]:
    n_segments = max_distance // 2 + 1
    return [BITS * segment // n_segments for segment in range(n_segments + 1)]


def _with_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and `bit`, whose `signature` hashes the bit's segment with that bit masked."""
    segments = pairwise(_segment_boundaries(max_distance))
    masks = [
        (1 << end) - (1 << start) - (1 << bit)
        for start, end in segments
        for bit in range(start, end)
    ]
    # The input is small but explodes into many rows, so repartition it across all tasks first.
    repartitioned = fingerprints.repartition(
        task_count(fingerprints.sparkSession), "fingerprint"
    )
    variants = repartitioned.select(
        "fingerprint", F.posexplode(_bitmask_array(masks)).alias("bit", "mask")
    )
    signature = F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return variants.select("fingerprint", "bit", signature.alias("signature"))


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same components as an all-pairs comparison, with work linear in the input size.

    Two fingerprints match if and only if some midpoint is within half of `max_distance` of both, rounded down
    for one and up for the other. Each neighbor of a midpoint is linked to the lowest one in its inner radius.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(BITS), count)
    ]
    neighbors = fingerprints.select(
        "fingerprint", F.explode(_bitmask_array(flip_masks)).alias("flip")
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))).over(
        midpoint_window
    )
    return neighbors.select(
        F.greatest("fingerprint", hub).alias("node"),
        F.least("fingerprint", hub).alias("parent"),
    )


def _bitmask_array(unsigned_masks: Sequence[int]) -> Column:
    return F.lit(np.array(unsigned_masks, np.uint64).view(np.int64))
