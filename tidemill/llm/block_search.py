"""Exact top-k search by integer inner product, with block-level pruning.

Implements block-max pruning from Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max
Pruning" (2024), with one term per sign of each dimension. Documents are hash-partitioned into shards and
queries into groups. Each task searches one shard for one group, and only the local top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.workers import repartition_by_slot
from tidemill.runtime import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_BATCH_SIZE = 2_048


class SearchResults(NamedTuple):
    """Top-k index rows and scores for each query, in rank order. Missing results are padded with row `len(index)`."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_scored: int


class BlockIndex:
    """Index that clusters similar vectors into blocks and stores each block's per-dimension minimum and maximum.

    A vector's row number is the rank of its id, regardless of its block. Blocks are ordered by their lowest row.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids)
        self.ids, vectors = ids[order], vectors[order]
        self._members = sorted(
            _bisect_into_blocks(
                vectors.astype(np.float64), np.arange(len(ids)), block_rows
            ),
            key=np.min,
        )
        self._forward = [vectors[members] for members in self._members]
        self._term_maxima = np.array(
            [
                np.append(block.max(axis=0), -block.min(axis=0))
                for block in self._forward
            ]
        )

    def __len__(self) -> int:
        return len(self.ids)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> SearchResults:
        """Scan each query's blocks by descending upper bound until no remaining block can improve its top k.

        Queries are processed together in rounds of doubling size, so a single matrix product scores a
        block for all queries that visit it in that round.
        """
        upper_bounds = _clip_to_int64(
            np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
            @ self._term_maxima.T
        )
        block_ranks = np.argsort(
            np.argsort(~upper_bounds, axis=1, kind="stable"), axis=1
        )
        rounds = np.ascontiguousarray(np.log2(block_ranks + 1).astype(np.int8).T)
        rows = np.full((len(queries), k), len(self))
        scores = np.full((len(queries), k), _LOWEST)
        blocks_scored = 0
        for current_round in range(rounds.max() + 1):
            scored_before = blocks_scored
            for block in np.flatnonzero((rounds == current_round).any(axis=1)):
                active = np.flatnonzero(rounds[block] == current_round)
                active = active[
                    _ranks_higher(
                        upper_bounds[active, block],
                        self._members[block][0],
                        scores[active, -1],
                        rows[active, -1],
                    )
                ]
                if len(active):
                    rows[active], scores[active] = self._offer(
                        block,
                        query_ids[active],
                        queries[active],
                        rows[active],
                        scores[active],
                    )
                    blocks_scored += len(active)
            if blocks_scored == scored_before:
                break
        return SearchResults(rows, scores, blocks_scored)

    def _offer(
        self,
        block: int,
        query_ids: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score a block using its forward index and merge the results into each query's running top k."""
        members = self._members[block]
        block_scores = _clip_to_int64(queries @ self._forward[block].T)
        to_update = np.flatnonzero(block_scores.max(axis=1) >= scores[:, -1])
        is_not_self = self.ids[members] != query_ids[to_update, None]
        all_rows = np.hstack(
            [rows[to_update], np.where(is_not_self, members, len(self))]
        )
        all_scores = np.hstack(
            [scores[to_update], np.where(is_not_self, block_scores[to_update], _LOWEST)]
        )
        top_indices = np.lexsort((all_rows, ~all_scores))[:, : rows.shape[1]]
        rows[to_update], scores[to_update] = np.take_along_axis(
            all_rows, top_indices
        ), np.take_along_axis(all_scores, top_indices)
        return rows, scores


def quantize(vector: Column, scale: int = 256) -> Column:
    """Scale and floor each component. Return null if the vector is null or has a null or non-finite component."""
    vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda component: F.floor(component * scale))
    )


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    block_rows: int = 32,
    task_rows: int = 32_768,
) -> DataFrame:
    """Return the top `k` documents by inner product for each `query_id`, with 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Self-matches are excluded, ties go to the lower id,
    and queries with fewer than `k` candidates return them all. Rows with a null id or vector are dropped, and
    ids are deduplicated by keeping the greatest vector. Missing and null components are treated as zero. Scores
    are exact and saturate at the int64 limits. Each task holds about `task_rows` rows from each input.
    """
    if min(k, block_rows, task_rows) < 1:
        raise ValueError("k, block_rows and task_rows must be positive.")
    queries = _deduplicate_vectors(queries)
    documents = _deduplicate_vectors(documents)
    n_shards = max(1, math.ceil(documents.count() / task_rows))
    n_groups = max(1, math.ceil(queries.count() / task_rows))
    n_shards = max(
        n_shards,
        math.ceil(documents.sparkSession.sparkContext.defaultParallelism / n_groups),
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(bucket_col, F.pmod(F.hash("vec_id"), n_buckets))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return repartition_by_slot(
            df.withColumn("slot", F.col("group") * n_shards + F.col("shard")),
            n_groups * n_shards,
        )

    def search(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_group, shard, k, block_rows)

    candidates = (
        partition_and_replicate(queries, "group", n_groups, "shard", n_shards)
        .groupBy("slot")
        .cogroup(
            partition_and_replicate(
                documents, "shard", n_shards, "group", n_groups
            ).groupBy("slot")
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return materialize(
        typed.groupBy("vec_id").agg(F.max("vector").alias("vector")).dropna(), "vectors"
    )


def _search_shard(
    query_group: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_group) and len(shard):
        queries, vectors = _to_exact_matrices(query_group["vector"], shard["vector"])
        index = BlockIndex(shard["vec_id"].to_numpy(), vectors, block_rows)
        query_ids = query_group["vec_id"].to_numpy()
        for start in range(0, len(query_group), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            rows, scores, _ = index.search(
                query_ids[batch_slice], queries[batch_slice], min(k, len(index))
            )
            hits = np.nonzero(rows < len(index))
            results.append(
                np.stack(
                    [
                        query_ids[batch_slice][hits[0]],
                        index.ids[rows[hits]],
                        scores[hits],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _bisect_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Recursively split rows into blocks of similar vectors, so that score bounds are tight enough for pruning.

    Vectors are projected onto the axis between two distant pivots and split at the largest gap near the median.
    """
    if len(rows) <= block_rows:
        yield np.sort(rows)
        return
    points = vectors[rows]
    pivot_a = points[np.square(points - points[0]).sum(axis=1).argmax()]
    pivot_b = points[np.square(points - pivot_a).sum(axis=1).argmax()]
    projections = points @ (pivot_b - pivot_a)
    order = np.argsort(projections, kind="stable")
    margin = len(rows) // 4
    split_index = (
        margin + 1 + np.diff(projections[order[margin : len(rows) - margin]]).argmax()
    )
    for child_rows in np.split(rows[order], [split_index]):
        yield from _bisect_into_blocks(vectors, child_rows, block_rows)


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vector columns to equal-width matrices: float64 if inner products stay exact, else Python integers."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = int(max(length.max() for length in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = (
            pc.list_flatten(column).fill_null(0).to_numpy()
        )
    max_abs_score = width * math.prod(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    return [
        matrix.astype(np.float64 if max_abs_score < 2**53 else object)
        for matrix in matrices
    ]


def _clip_to_int64(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(_LOWEST, _HIGHEST) if products.dtype == object else products
    ).astype(np.int64)


def _ranks_higher(
    score: np.ndarray, row: int, other_score: np.ndarray, other_row: np.ndarray
) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (row < other_row))
