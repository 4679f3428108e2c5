"""Scores documents with a distributed Pitman-Yor model, which is never collected or broadcast.

Each token is shuffled to the grid cell that holds its bigram, and only per-document sums are shuffled back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import sizes_to_bounds, chunk_batches, run_bounds, segment_ids
from tidemill.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    pack_blocks,
    partition_into_blocks,
    coalesce_blocks,
    unpack_block,
)
from tidemill.llm.documents import select_id_and_text
from tidemill.llm.pitman_yor import ParentState, PitmanYorModel, SamplingConfig
from tidemill.llm.word_pairs import (
    CHUNK_BYTES,
    EMPTY_CELL,
    Cell,
    GridLayout,
    Tokens,
    find,
)
from tidemill.llm.workers import repartition_by_slot
from tidemill.operators.joins import broadcast_if_small, look_up
from tidemill.runtime import materialize, union_all

_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
# Log probabilities are summed as fixed-point integers, which pack compactly and make sums order-independent.
_FIXED_POINT_SCALE = 2.0**30
# Base score rounding error would grow with each repeat of a word, so the residual is summed separately at a finer scale.
_PARTIAL_SUM_COLUMNS = (*_SUM_COLUMNS, "base_rest")
_PARTIAL_SUM_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, base_rest double"
_MAX_RETURN_SLOTS = 4096
_MAX_SHARES = 1 << 22
_TOKENS_PER_BATCH = 1 << 18


def score_documents(documents: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return each row's log10 probability (`score`), `perplexity` and token counts (`n_tokens`, `n_known`).

    A token's probability is the mean prediction over the model's samples. `base_score` is the log10 probability
    under a unigram model with add-0.5 smoothing. Both scores treat all out-of-vocabulary words as a single word.
    Null or empty text consists of only the end token. Duplicate rows and rows with a null or non-unique id each
    produce their own output row, scored on their own text.
    """
    texts = select_id_and_text(documents)
    id_counts = texts.groupBy(F.col("doc_id").alias("shared_id")).count()
    ambiguous_ids = materialize(
        id_counts.where("count > 1 OR shared_id IS NULL").drop("count"), "shared-ids"
    )
    scored_by_text = []
    if n_ambiguous := ambiguous_ids.count():
        ambiguous_ids = broadcast_if_small(ambiguous_ids, n_ambiguous)
        join_condition = F.col("doc_id").eqNullSafe(F.col("shared_id"))
        scored_by_text.append(
            _score_by_text(texts.join(ambiguous_ids, join_condition, "semi"), model)
        )
        texts = texts.join(ambiguous_ids, join_condition, "anti")
    sums = union_all([_score_by_id(texts, model), *scored_by_text])
    return sums.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _score_by_text(texts: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Score each distinct text once, keyed by its hash. The hash takes more space per token than an id does."""
    hashed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "place": F.monotonically_increasing_id()}
    )
    rows = materialize(hashed, "shared-id-texts")
    distinct_texts = rows.select(
        F.col("text_hash").alias("doc_id"), "text"
    ).dropDuplicates(["doc_id"])
    sums = _score_by_id(distinct_texts, model).withColumnRenamed("doc_id", "text_hash")
    return look_up(rows.drop("text"), sums, ["text_hash"], "place").select(
        "doc_id", *_SUM_COLUMNS
    )


def _score_by_id(texts: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Compute the `_SUM_COLUMNS` for texts that each have a unique `doc_id`."""
    grid = model.grid
    sampling = model.sampling
    parents = model.parents
    slot_bounds = _slot_bounds(model, texts.count())
    n_slots = int(slot_bounds[-1])
    broadcast_bounds = texts.sparkSession.sparkContext.broadcast(slot_bounds)
    n_return_slots = min(n_slots, _MAX_RETURN_SLOTS)

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, CHUNK_BYTES):
            tokens = Tokens.of(chunk["text"])
            word_ids = grid.ids(tokens.hashes)
            doc_ids = chunk["doc_id"].to_numpy()
            yield word_ids[tokens.context_indices], word_ids[tokens.indices], np.repeat(
                doc_ids, np.diff(tokens.bounds)
            )

    def assign_slots(bigrams: Columns) -> np.ndarray:
        cells = grid.cell_of(bigrams)
        bounds = broadcast_bounds.value
        return bounds[cells] + _hash_ids(bigrams[2]) % (
            bounds[cells + 1] - bounds[cells]
        )

    def score_slot(requests: pa.Table, parts: pa.Table) -> pa.Table:
        scorer = _CellScorer(parts, sampling, parents, grid)
        responses = [pack_blocks(np.empty(0, np.int64), [])]
        for contexts, words, doc_ids in coalesce_blocks(
            requests["block"], _TOKENS_PER_BATCH
        ):
            sums = _sum_runs(doc_ids, scorer.score(contexts, words))
            responses.append(pack_blocks(_hash_ids(sums[0]) % n_return_slots, sums))
        return pa.Table.from_batches(responses)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, *partial_sums in coalesce_blocks(
            block for batch in batches for block in batch["block"]
        ):
            order = np.argsort(doc_ids, kind="stable")
            *ids_and_counts, base_score, score, residual = _sum_runs(
                doc_ids[order], [sums[order] for sums in partial_sums]
            )
            yield pa.record_batch(
                [
                    *ids_and_counts,
                    base_score / _FIXED_POINT_SCALE,
                    score / _FIXED_POINT_SCALE,
                    residual / _FIXED_POINT_SCALE**2,
                ],
                ["doc_id", *_PARTIAL_SUM_COLUMNS],
            )

    requests = repartition_by_slot(
        partition_into_blocks(texts, extract_bigrams, assign_slots, n_slots), n_slots
    )
    model_blocks = repartition_by_slot(
        _model_blocks_by_slot(model, slot_bounds), n_slots
    )
    responses = (
        requests.groupBy("slot")
        .cogroup(model_blocks.groupBy("slot"))
        .applyInArrow(score_slot, BLOCK_SCHEMA)
    )
    return (
        repartition_by_slot(responses, n_return_slots)
        .mapInArrow(merge_partial_sums, _PARTIAL_SUM_SCHEMA)
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in _PARTIAL_SUM_COLUMNS])
        .withColumn("base_score", F.col("base_score") + F.col("base_rest"))
        .drop("base_rest")
    )


class _CellScorer:
    """Scores bigrams using one cell and its two shards. Count arrays end in a zero sentinel for unseen keys."""

    def __init__(
        self,
        parts: pa.Table,
        sampling: SamplingConfig,
        parents: Sequence[ParentState],
        grid: GridLayout,
    ):
        self._sampling, self._parents = sampling, parents
        blocks = dict(zip(parts["part"].to_pylist(), parts["block"], strict=True))
        empty_shard = np.empty((2 + 3 * len(parents), 0), np.int64)
        # A view of one column would keep its whole block in memory, so each step copies the columns it retains.
        self._take_contexts(
            *(
                unpack_block(blocks["contexts"].as_py())
                if "contexts" in blocks
                else empty_shard
            )
        )
        self._take_words(
            grid,
            *(
                unpack_block(blocks["words"].as_py())
                if "words" in blocks
                else empty_shard
            ),
        )
        cell = (
            Cell.unpacked(blocks["pairs"].as_py()) if "pairs" in blocks else EMPTY_CELL
        )
        self._take_pairs(
            cell,
            *(
                unpack_block(blocks["tables"].as_py())
                if "tables" in blocks
                else [cell.counts]
            ),
        )

    def _take_contexts(
        self, ids: np.ndarray, counts: np.ndarray, *samples: np.ndarray
    ) -> None:
        self._contexts = ids.copy()
        self._context_customers, *self._context_tables = map(
            _append_unseen_sentinel, [counts, *samples[::3]]
        )

    def _take_words(
        self,
        grid: GridLayout,
        ids: np.ndarray,
        counts: np.ndarray,
        *samples: np.ndarray,
    ) -> None:
        self._words, vocab_size = ids.copy(), grid.n_words + 1
        frequencies = (_append_unseen_sentinel(counts) + 0.5) / (
            grid.n_tokens + 0.5 * vocab_size
        )
        self._base_scores, self._base_rests = _to_fixed_point_log(
            frequencies
        ), _fixed_point_residual(frequencies)
        self._parent_probabilities = [
            self._sampling.parent.predict(
                _append_unseen_sentinel(customers),
                _append_unseen_sentinel(tables),
                *totals[:2],
                1 / vocab_size,
            )
            for customers, tables, totals in zip(
                samples[1::3], samples[2::3], self._parents, strict=True
            )
        ]

    def _take_pairs(self, cell: Cell, table_sums: np.ndarray) -> None:
        rows, columns = cell.places()
        self._keys = self._key(
            find(self._contexts, cell.contexts)[rows],
            find(self._words, cell.words)[columns],
        )
        self._customers, self._mean_tables = _append_unseen_sentinel(
            cell.counts
        ), _append_unseen_sentinel(table_sums) / len(self._parents)

    def score(self, contexts: np.ndarray, words: np.ndarray) -> Columns:
        """Return each token's contribution to its document's `_PARTIAL_SUM_COLUMNS`."""
        rows = find(self._contexts, contexts)
        columns = find(self._words, words)
        bigram_indices = find(self._keys, self._key(rows, columns))
        # A prediction is linear in the bigram's table count, so the mean count can be used for every sample.
        seating_counts = (
            self._customers[bigram_indices],
            self._mean_tables[bigram_indices],
            self._context_customers[rows],
        )
        predictions = (
            self._sampling.contexts.predict(
                *seating_counts, tables[rows], parent_probabilities[columns]
            )
            for tables, parent_probabilities in zip(
                self._context_tables, self._parent_probabilities, strict=True
            )
        )
        scores = _to_fixed_point_log(sum(predictions) / len(self._parents))
        is_known = columns < len(self._words)
        return (
            np.ones(len(words), bool),
            is_known,
            self._base_scores[columns],
            scores,
            self._base_rests[columns],
        )

    def _key(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return rows * (len(self._words) + 1) + columns


def _slot_bounds(model: PitmanYorModel, n_documents: int) -> np.ndarray:
    """Return each cell's slot range. Skewed cells expecting far more tokens than one task should score get several."""
    token_counts = model.cells.select("slot", "n_tokens").toArrow()
    expected_tokens = np.full(model.grid.cells, n_documents / model.grid.cells)
    expected_tokens[token_counts["slot"].to_numpy()] += token_counts[
        "n_tokens"
    ].to_numpy() * (n_documents / max(model.n_documents, 1))
    tokens_per_slot = max(
        2 * model.tokens_per_cell, expected_tokens.sum() / _MAX_SHARES
    )
    return sizes_to_bounds(1 + (expected_tokens // tokens_per_slot).astype(np.int64))


def _model_blocks_by_slot(model: PitmanYorModel, slot_bounds: np.ndarray) -> DataFrame:
    """Return the blocks of each slot's cell and of that cell's two shards, labelled by `part`."""
    cells = segment_ids(slot_bounds).astype(np.int32)
    rows, columns = np.divmod(cells, model.grid.side)
    layout = pa.table(
        {
            "slot": np.arange(len(cells), dtype=np.int32),
            "cell": cells,
            "row": rows,
            "column": columns,
        }
    )
    slots = broadcast_if_small(
        model.cells.sparkSession.createDataFrame(layout), len(cells)
    )
    sources = {
        "pairs": (model.cells, "cell", "block"),
        "tables": (model.cells, "cell", "tables"),
        "contexts": (model.shards, "row", "block"),
        "words": (model.shards, "column", "block"),
    }
    return union_all(
        source_df.select(
            F.col("slot").alias(join_key),
            F.lit(part).alias("part"),
            F.col(column).alias("block"),
        )
        .join(slots, join_key)
        .select("slot", "part", "block")
        for part, (source_df, join_key, column) in sources.items()
    )


def _sum_runs(doc_ids: np.ndarray, columns: Columns) -> Columns:
    """Return the id and the column sums for each run of consecutive equal ids."""
    starts = run_bounds(doc_ids)[:-1]
    return [
        doc_ids[starts],
        *(np.add.reduceat(column, starts, dtype=np.int64) for column in columns),
    ]


def _hash_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash ids to non-negative integers that are evenly distributed regardless of patterns in the ids."""
    return (
        doc_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    ).view(np.int64)


def _append_unseen_sentinel(values: np.ndarray) -> np.ndarray:
    return np.append(values, 0)


def _to_fixed_point_log(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * _FIXED_POINT_SCALE).astype(np.int64)


def _fixed_point_residual(probabilities: np.ndarray) -> np.ndarray:
    """Return the rounding residual of `_to_fixed_point_log`, scaled by `_FIXED_POINT_SCALE` a second time."""
    return np.rint(
        (
            np.log10(probabilities) * _FIXED_POINT_SCALE
            - _to_fixed_point_log(probabilities)
        )
        * _FIXED_POINT_SCALE
    ).astype(np.int32)
